"""Remove passages that stand in more than one place of a corpus, keeping the first.

Any 20 words in a row that start earlier too, in a smaller document or before in the same one, are
repeated. Every such window holds a marked phrase: of its 5-word phrases, the one with the least
hash. Equal windows have equal marked phrases, so a passage can only recur where one recurs.

1. All documents report their marked phrases; those met twice or more are confirmed as recurring.
2. Documents are dealt into shards of a few megabytes. Each shard compiles the recurring phrases of
   its documents into one Aho-Corasick automaton and streams them through it. Around each phrase
   found, the windows that it marks form a run, described by digests.
3. A run whose words all stand earlier goes as a whole. Of the rest, the windows of runs that share a
   phrase are compared one by one.
4. Each document drops the words that its repeated windows cover.

No step gathers the places of a passage: they meet as minimums, so a passage in a third of all
documents is no special case. Phrases, runs and windows are compared by digests of 64 bits, made from
digests of their words.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrina.llm.frames import documents, scratch, stored
from vitrina.llm.words import Words

WINDOW = 20
PHRASE = 5
#: Bytes of text that share an automaton.
SHARD_BYTES = 2 << 20
#: Tasks among which the runs of one phrase are dealt.
SALTS = 16
PLACE_BITS = np.uint64(28)


def marked_phrases(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """For each window the place of its marked phrase, the first of equals; and all phrase digests."""
    phrases = words.digests(PHRASE)
    least = (phrases >> PLACE_BITS << PLACE_BITS) | np.arange(len(phrases), dtype=np.uint64)
    width, span = 1, WINDOW - PHRASE + 1
    while width < span:
        step = min(width, span - width)
        least, width = np.minimum(least[:-step], least[step:]), width + step
    return (least & np.uint64((1 << 28) - 1)).astype(np.int64), phrases


def _phrase_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found: dict[int, list[np.ndarray]] = {}
        for shard, text in zip(batch.column(0).to_pylist(), batch.column(1)):
            words = Words(text.as_py())
            if len(words.words) >= WINDOW:
                places, phrases = marked_phrases(words)
                found.setdefault(shard, []).append(phrases[np.unique(places)])
        for shard, parts in found.items():
            phrases, counts = np.unique(np.concatenate(parts), return_counts=True)
            yield pa.RecordBatch.from_arrays(
                [pa.array(phrases.view(np.int64)), pa.array(np.full(len(phrases), shard, np.int32)),
                 pa.array(np.minimum(counts, 2).astype(np.int32))], names=["phrase", "shard", "times"])


def _recurring(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Of rows sorted by phrase, those whose phrase was met twice or more.

    A second row settles that a phrase recurs, so at most one row is held back between batches.
    """
    held = known = None
    for batch in batches:
        if not batch.num_rows:
            continue
        table = pa.Table.from_batches([batch] if held is None else [held, batch])
        phrases, times = table["phrase"].to_numpy(), table["times"].to_numpy()
        firsts = np.concatenate([[0], np.nonzero(np.diff(phrases))[0] + 1])
        often = np.add.reduceat(times, firsts) > 1
        often[0] |= phrases[0] == known
        held, known = (None, phrases[-1]) if often[-1] else (batch.slice(batch.num_rows - 1), None)
        often = np.repeat(often, np.diff([*firsts, len(phrases)]))
        yield from table.select(["shard", "phrase"]).filter(pa.array(often)).to_batches()


class _Shard:
    """Documents that share an automaton, gathered until the next shard begins."""

    def __init__(self, number: int):
        self.number = number
        self.recurring: list[np.ndarray] = []
        #: Key, words, marked phrase of each window and phrase digests.
        self.documents: list[tuple[object, Words, np.ndarray, np.ndarray]] = []

    def automaton(self) -> ahocorasick.Automaton:
        """All recurring phrases that are marked in the shard's documents."""
        recurring = np.sort(np.concatenate(self.recurring))
        automaton = ahocorasick.Automaton(ahocorasick.STORE_LENGTH)
        for _, words, marked, phrases in self.documents if len(recurring) else ():
            marked = marked[np.concatenate([[0], np.nonzero(np.diff(marked))[0] + 1])]
            own = phrases[marked].view(np.int64)
            known = marked[recurring[np.minimum(np.searchsorted(recurring, own), len(recurring) - 1)] == own]
            for a, b in zip(words.edges[known].tolist(), words.edges[known + PHRASE].tolist()):
                automaton.add_word(" " + words.joined[a:b].decode("latin-1"))
        return automaton

    def runs(self) -> Iterator[tuple[object, np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
        """Of each document: its key, the starts, sizes, digests and phrases of its runs, and their windows' digests."""
        automaton = self.automaton()
        if not len(automaton):
            return
        automaton.make_automaton()
        for key, words, marked, phrases in self.documents:
            found = [end - length + 1 for end, length in automaton.iter(" " + words.joined.decode("latin-1"))]
            if not found:
                continue
            located = np.zeros(len(words.edges), bool)
            located[np.searchsorted(words.edges, found)] = True
            firsts = np.concatenate([[0], np.nonzero(np.diff(marked))[0] + 1])
            sizes = np.diff(firsts, append=len(marked))
            known = located[marked[firsts]]
            windows = words.digests(WINDOW)[np.repeat(known, sizes)]
            firsts, sizes = firsts[known], sizes[known]
            whole = words.between(firsts, firsts + sizes + WINDOW - 1)
            yield key, firsts, sizes, whole, phrases[marked[firsts]], windows


def _locate(key_type: pa.DataType):
    """Runs of windows around recurring phrases, shard by shard; phrases of a shard come before its documents."""
    def rows(shard: _Shard | None) -> Iterator[pa.RecordBatch]:
        found = list(shard.runs()) if shard else []
        if found:
            keys, *parts = zip(*found)
            starts, sizes, whole, phrases, windows = map(np.concatenate, parts)
            owner = np.repeat(np.arange(len(keys)), [len(p) for p in parts[0]])
            ends = np.concatenate([[0], np.cumsum(sizes)]).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [pa.array(keys, key_type).take(pa.array(owner)), pa.array(starts.astype(np.int32)),
                 pa.array(whole.view(np.int64)), pa.array(phrases.view(np.int64)),
                 pa.ListArray.from_arrays(pa.array(ends), pa.array(windows.view(np.int64)))],
                names=["key", "start", "whole", "phrase", "windows"])

    def locate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard = None
        for batch in batches:
            numbers = batch.column(0).to_numpy()
            cuts = [0, *(np.nonzero(np.diff(numbers))[0] + 1).tolist(), len(numbers)]
            for a, b in zip(cuts, cuts[1:]):
                if a == b:
                    continue
                if shard is None or shard.number != numbers[a]:
                    yield from rows(shard)
                    shard = _Shard(int(numbers[a]))
                part = batch.slice(a, b - a)
                is_phrase = part.column(1).is_valid()
                shard.recurring.append(part.column(1).filter(is_phrase).to_numpy())
                for key, text, phrase in zip(part.column(2), part.column(3), is_phrase.to_pylist()):
                    if not phrase:
                        words = Words(text.as_py())
                        if len(words.words) >= WINDOW:
                            shard.documents.append((key.as_py(), words, *marked_phrases(words)))
        yield from rows(shard)

    return locate


def repeated_spans(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Columns: the key, start and size (in words) of repeated passages; spans may overlap."""
    spark, kind = docs.sparkSession, docs.schema[key].dataType
    total = docs.agg(F.sum(F.octet_length(text))).first()[0] or 0
    shards = math.ceil((total + 1) / SHARD_BYTES)
    dealt = docs.where(F.col(key).isNotNull() & F.col(text).isNotNull()).select(
        F.pmod(F.xxhash64(key), F.lit(shards)).cast("int").alias("shard"), F.col(key).alias("key"), F.col(text).alias("text"))
    recurring = (dealt.select("shard", "text").mapInArrow(_phrase_counts, "phrase long, shard int, times int")
                 .repartition("phrase").sortWithinPartitions("phrase")
                 .mapInArrow(_recurring, "shard int, phrase long"))
    inputs = recurring.unionByName(dealt, allowMissingColumns=True).select("shard", "phrase", "key", "text")
    from pyspark.sql.pandas.types import to_arrow_type
    found = (inputs.repartition("shard").sortWithinPartitions("shard", F.col("phrase").isNull())
             .mapInArrow(_locate(to_arrow_type(kind)),
                         f"key {kind.simpleString()}, start int, whole long, phrase long, windows array<long>"))
    with scratch(spark, "passages") as keep:
        return stored(_repeated(keep(found), keep).withColumnRenamed("key", key), "passages")


def _repeated(runs: DataFrame, keep: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Key, start and size of the runs that repeat as a whole, and of single windows of the others."""
    here = F.struct("key", "start")
    # Runs with the same digest have the same words, so any one's phrase and windows stand for all.
    different = keep(runs.groupBy("whole").agg(
        F.min(here).alias("first"), F.first("phrase").alias("phrase"), F.first("windows").alias("windows")))
    again = (runs.select("key", "start", "whole", F.size("windows").alias("n"))
             .join(different.select("whole", "first"), "whole").where(here != F.col("first"))
             .select("key", "start", (F.col("n") + WINDOW - 1).alias("size")))

    # A phrase may stand in very many different runs, so each meets its runs in several tasks.
    salt = F.pmod("whole", F.lit(SALTS)).cast("int")
    shared = (different.groupBy("phrase").count().where("count > 1")
              .select("phrase", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))).alias("salt")))
    windows = (different.withColumn("salt", salt).join(shared, ["phrase", "salt"], "left_semi")
               .select("first.key", "first.start", F.posexplode("windows").alias("shift", "window"))
               .select("window", "key", (F.col("start") + F.col("shift")).alias("start")))
    earliest = windows.groupBy("window").agg(F.min(here).alias("first"))
    partly = (windows.join(earliest, "window").where(here != F.col("first"))
              .select("key", "start", F.lit(WINDOW).alias("size")))
    return again.union(partly)


def without_repeats(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Add kept_text, n_words and n_removed to documents, whose other columns stay as they are.

    Words stand between ASCII white space; ``kept_text`` joins the remaining ones by one space. Null
    and empty texts have no words, texts under 20 words stay whole, and rows that repeat a key count as
    one document. Rows with a null key stay whole. Columns of the added names are replaced.
    """
    docs = docs.drop("kept_text", "n_words", "n_removed")
    spans = repeated_spans(docs, key, text).groupBy(F.col(key).alias("span_key")).agg(
        F.collect_list(F.struct("start", "size")).alias("spans"))

    @F.arrow_udf("text string, n_words long, n_removed long")
    def drop(texts: pa.Array, spans: pa.Array) -> pa.Array:
        kept, sizes, removed = [], [], []
        for value, gone in zip(texts.to_pylist(), spans.to_pylist()):
            words = (value or "").encode().split()
            if gone:
                depth = np.zeros(len(words) + 1, np.int64)
                np.add.at(depth, [s["start"] for s in gone], 1)
                np.add.at(depth, [s["start"] + s["size"] for s in gone], -1)
                stay = [w for w, covered in zip(words, np.cumsum(depth).tolist()) if not covered]
            else:
                stay = words
            kept.append(b" ".join(stay).decode())
            sizes.append(len(words))
            removed.append(len(words) - len(stay))
        return pa.StructArray.from_arrays([pa.array(kept, pa.string()), pa.array(sizes, pa.int64()), pa.array(removed, pa.int64())],
                                          names=["text", "n_words", "n_removed"])

    result = docs.join(spans, docs[key] == F.col("span_key"), "left").withColumn("span_key", drop(text, "spans"))
    return result.select(*(docs[c] for c in docs.columns), F.col("span_key.text").alias("kept_text"),
                         F.col("span_key.n_words").alias("n_words"), F.col("span_key.n_removed").alias("n_removed"))


def shortened(docs: DataFrame, key: str = "doc_id", text: str = "text", size: str = "n_chars") -> DataFrame:
    """Documents with their columns, where repeated passages are cut out of the text.

    Texts without repeats keep their white space. A column ``size``, if there is one, gets the new
    number of characters. Documents of which nothing is left stay as empty texts.
    """
    names = ("kept_text", "n_words", "n_removed")
    spared = {c: f"input {c}" for c in docs.columns if c in names}
    left = without_repeats(docs.withColumnsRenamed(spared), key, text)
    cut = left.withColumn(text, F.when(F.col("n_removed") > 0, F.col("kept_text")).otherwise(F.col(text))).drop(*names)
    if size in docs.columns:
        cut = cut.withColumn(size, F.char_length(text).cast(docs.schema[size].dataType))
    return cut.withColumnsRenamed({new: old for old, new in spared.items()})


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of each document: doc_id, n_words, n_removed and the digest of the remaining text."""
    left = without_repeats(documents(spark, folder).select("doc_id", "text"))
    return left.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))
