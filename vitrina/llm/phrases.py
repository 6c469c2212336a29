"""Phrases of two and three words that stand together more often than their parts would by chance.

Every place in a text begins a suffix, cut off after three words. A tree of all suffixes holds the count of
every phrase: a node's count is the total of the leaves below it. The tree is far larger than memory, so it
is built in parts that never need each other:

1. Words are counted, each language on its own. They are the first level of the tree.
2. Groups of word prefixes get as many suffixes as fit a memory budget. A word too frequent for that is
   extended by the next word, and a pair of two such words by a third, so no group depends on how often one
   phrase occurs.
3. Each task receives the suffixes of one group, builds its subtree and reads the counts off it.

Frequent phrases are then compared with their parts.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vitrina.llm.frames import documents, stored

#: Words of the longest phrase.
LONGEST = 3
#: Suffixes of one subtree that a task holds in memory, and words that a task gathers before it sends them on.
BUDGET = 1 << 20
CHUNK = 1 << 20
#: Bytes of text that are split into words at a time, unless a single text is longer.
PART_BYTES = 1 << 22
#: Frequent words are known to every task; no more than this many words can each be this part of all words.
FREQUENT_PART = 1 << 17
#: Language of texts without one.
UNKNOWN = "und"
#: Stands wherever a piece of text ends. It separates pieces itself, so no word is equal to it.
END = "."
PIECE_GAP = r"[.,;:!?\n-\r]"


def _parts(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """A batch in slices of about PART_BYTES."""
    before = np.cumsum(pc.fill_null(pc.binary_length(batch.column(1)), 0).to_numpy(zero_copy_only=False), dtype=np.int64)
    cuts = [0, *(np.nonzero(np.diff(before // PART_BYTES))[0] + 1).tolist(), batch.num_rows]
    for a, b in zip(cuts, cuts[1:]):
        yield batch.slice(a, b - a)


def _words(texts: pa.Array) -> pa.Array:
    """All words of the texts in order, with an END after each piece; only A to Z are lower-cased."""
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    closed = pc.binary_join_element_wise(pc.ascii_lower(texts), *pa.array([END, ""], pa.large_string()))
    spaced = pc.replace_substring_regex(closed, PIECE_GAP, f" {END} ")
    words = pc.ascii_split_whitespace(spaced).flatten()
    return words.filter(pc.not_equal(words, ""))


def _chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, pa.Array, np.ndarray]]:
    """Different words of about CHUNK words of one language, and the number of each word in order."""
    gathered: dict[str, list[pa.Array]] = {}
    size = 0

    def flush() -> Iterator[tuple[str, pa.Array, np.ndarray]]:
        for lang, parts in gathered.items():
            coded = pa.concat_arrays(parts).dictionary_encode()
            numbers = coded.indices.to_numpy(zero_copy_only=False)
            # Phrases end where a piece ends, so even one long text can be cut there.
            ends = np.nonzero(numbers == pc.index(coded.dictionary, END).as_py())[0] + 1
            cuts = [0, *ends[np.nonzero(np.diff(ends // CHUNK))[0] + 1].tolist(), len(numbers)]
            for a, b in zip(cuts, cuts[1:]):
                if a < b:
                    yield lang, coded.dictionary, numbers[a:b]
        gathered.clear()

    for batch in batches:
        for part in _parts(batch):
            langs = part.column(0).dictionary_encode()
            for number, lang in enumerate(langs.dictionary.to_pylist()):
                words = _words(part.column(1).filter(pc.equal(langs.indices, number)))
                gathered.setdefault(lang, []).append(words)
                size += len(words)
            if size >= CHUNK:
                yield from flush()
                size = 0
    yield from flush()


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for lang, words, numbers in _chunks(batches):
        yield pa.RecordBatch.from_arrays(
            [pa.array([lang] * len(words), pa.string()), words.cast(pa.string()), pa.array(np.bincount(numbers, minlength=len(words)))],
            names=["lang", "word", "times"])


def _suffixes(groups: int, frequent: dict[str, set[str]]):
    """Suffixes of two words or more, as one text of sorted lines per group, with the times of each line."""
    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for lang, words, numbers in _chunks(batches):
            order = pc.array_sort_indices(words).to_numpy()
            words, rank = words.take(pa.array(order)), np.empty(len(order), np.int64)
            rank[order] = np.arange(len(order))
            line = rank[numbers]
            texts, often = words.to_pylist(), frequent.get(lang, ())
            end = texts.index(END)
            line = np.concatenate([line, [end]])
            first, second, third = line[:-2], line[1:-1], line[2:]
            whole = (first != end) & (second != end)
            pair, third = first[whole] * len(words) + second[whole], third[whole]
            # Sorted by the three words, equal suffixes lie together.
            places = np.lexsort((third, pair))
            pair, third = pair[places], third[places]
            starts = np.nonzero(np.concatenate([[True], (np.diff(pair) != 0) | (np.diff(third) != 0)]))[0] if len(pair) else np.empty(0, np.int64)
            times = np.diff(starts, append=len(pair))
            (first, second), third = np.divmod(pair[starts], len(words)), third[starts]

            seed = zlib.crc32(lang.encode())
            mark = np.array([zlib.crc32(w.encode(), seed) for w in texts], np.uint64)
            is_often = np.array([w in often for w in texts], bool)
            deeper = is_often[first]
            dealt = mark[first] * np.uint64(0x9E3779B97F4A7C15)
            dealt = np.where(deeper, (dealt ^ mark[second]) * np.uint64(0xC2B2AE3D27D4EB4F), dealt)
            deeper = deeper & is_often[second]
            dealt = np.where(deeper, (dealt ^ mark[third]) * np.uint64(0x165667B19E3779F9), dealt)
            group = ((dealt >> np.uint64(33)) % np.uint64(groups)).astype(np.int64)

            order = np.argsort(group, kind="stable")
            group, times = group[order], times[order]
            lines = pc.binary_join_element_wise(*(words.take(pa.array(w[order])) for w in (first, second, third)), pa.scalar(" ", words.type))
            cuts = np.nonzero(np.concatenate([[True], np.diff(group) != 0]))[0] if len(group) else np.empty(0, np.int64)
            offsets = pa.array(np.append(cuts, len(group)).astype(np.int32))
            if len(cuts):
                joined = pc.binary_join(pa.LargeListArray.from_arrays(offsets.cast(pa.int64()), lines), pa.scalar("\n", lines.type))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(group[cuts].astype(np.int32)), pa.array([lang] * len(cuts), pa.string()), joined.cast(pa.string()),
                     pa.ListArray.from_arrays(offsets, pa.array(times.astype(np.int32)))], names=["group", "lang", "lines", "times"])

    return deal


def _subtrees(least: int, frequent: dict[str, set[str]]):
    """Counts of the phrases of one group, read off the subtree of its suffixes.

    Phrases of frequent words only may have parts in other groups, so their counts are returned whatever they are.
    """
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        gathered: dict[str, list[tuple[pa.Array, np.ndarray]]] = {}
        for batch in batches:
            for lang, lines, times in zip(batch.column(1).to_pylist(), batch.column(2), batch.column(3)):
                words = pc.ascii_split_whitespace(pa.array([lines.as_py()], pa.large_string())).flatten()
                gathered.setdefault(lang, []).append((words.dictionary_encode(), times.values.to_numpy()))
        for lang, parts in gathered.items():
            coded = pa.chunked_array([p[0] for p in parts]).unify_dictionaries()
            words = coded.chunk(0).dictionary
            first, second, third = np.concatenate([c.indices.to_numpy() for c in coded.chunks]).astype(np.int64).reshape(-1, LONGEST).T
            times = np.concatenate([p[1] for p in parts]).astype(np.int64)
            pair = first * len(words) + second
            order = np.lexsort((third, pair))
            pair, third, times = pair[order], third[order], times[order]
            inner = np.concatenate([[True], np.diff(pair) != 0])
            leaves = np.nonzero(inner | np.concatenate([[True], np.diff(third) != 0]))[0]
            totals = np.add.reduceat(times, leaves)
            nodes = np.nonzero(inner[leaves])[0]
            pairs, pair_totals = np.divmod(pair[leaves[nodes]], len(words)), np.add.reduceat(totals, nodes)

            often = pc.is_in(words, pa.array(sorted(frequent.get(lang, ())), words.type)).to_numpy(zero_copy_only=False)
            end = pc.index(words, END).as_py()
            triples = (*np.divmod(pair[leaves], len(words)), third[leaves])
            kept = (totals >= least) & (triples[2] != end)
            split = (pair_totals >= least) | (often[pairs[0]] & often[pairs[1]])
            for parts_, counts in (([w[split] for w in pairs], pair_totals[split]), ([w[kept] for w in triples], totals[kept])):
                phrases = pc.binary_join_element_wise(*(words.take(pa.array(w)) for w in parts_), pa.scalar(" ", words.type))
                yield pa.RecordBatch.from_arrays(
                    [pa.array([lang] * len(phrases), pa.string()), phrases.cast(pa.string()), pa.array(counts)], names=["lang", "phrase", "times"])

    return read


def phrase_counts(docs: DataFrame, least: int = 10, text: str = "text", lang: str = "lang") -> tuple[DataFrame, DataFrame]:
    """How often phrases of one to three words occur, and the number of words of each language.

    The first table has the columns lang, phrase and times, for phrases that occur ``least`` times or more;
    the second has lang and n. Occurrences may overlap and never cross the end of a piece. Null texts count
    as empty, texts without a language as UNKNOWN.
    """
    texts = docs.select(F.coalesce(F.col(lang).cast("string"), F.lit(UNKNOWN)).alias("lang"), F.col(text).alias("text"))
    words = stored(texts.mapInArrow(_count_words, "lang string, word string, times long").where(F.col("word") != END)
                   .groupBy("lang", F.col("word").alias("phrase")).agg(F.sum("times").alias("times")), "words")
    sizes = stored(words.groupBy("lang").agg(F.sum("times").alias("n")), "words")
    total = sizes.agg(F.sum("n")).first()[0] or 0
    frequent: dict[str, set[str]] = {}
    for row in words.where(F.col("times") > max(BUDGET // 8, total // FREQUENT_PART)).select("lang", "phrase").collect():
        frequent.setdefault(row.lang, set()).add(row.phrase)
    groups = math.ceil((total + 1) / BUDGET)
    longer = (texts.mapInArrow(_suffixes(groups, frequent), "group int, lang string, lines string, times array<int>")
              .repartitionById(groups, "group")
              .mapInArrow(_subtrees(least, frequent), "lang string, phrase string, times long")
              .groupBy("lang", "phrase").agg(F.sum("times").alias("times")))
    return stored(words.union(longer).where(F.col("times") >= least), "phrases"), sizes


def _words_of(phrase: Column, start: int, size: Column | int) -> Column:
    return F.array_join(F.slice(F.split(phrase, " "), start, size), " ")


def collocations(docs: DataFrame, least: int = 10, top: int = 2000, text: str = "text", lang: str = "lang") -> DataFrame:
    """The ``top`` phrases of each language by how much more often they occur than their parts suggest.

    A phrase that occurs a times, cut into parts that occur l and r times, scores a million times
    a * a / (l * r), rounded down; its lowest-scoring cut counts, of equals the first. Phrases of which
    half the occurrences or more stand within one longer phrase are left out. Columns: lang, rank, phrase,
    a, l, r, n (words of the language) and score. Empty tables give no rows.
    """
    counts, sizes = phrase_counts(docs, least, text, lang)
    found = counts.where(F.instr("phrase", " ") > 0).withColumn("size", F.size(F.split("phrase", " ")))

    within = (found.where("size = 3").select("lang", "times", F.explode(F.array(_words_of(F.col("phrase"), 1, 2), _words_of(F.col("phrase"), 2, 2))).alias("phrase"))
              .groupBy("lang", "phrase").agg(F.max("times").alias("longer")))
    alone = (found.join(within, ["lang", "phrase"], "left")
             .where(F.col("longer").isNull() | (100 * F.col("longer") < 50 * F.col("times"))))

    cuts = alone.select("lang", "phrase", F.col("times").alias("a"), "size", F.explode(F.sequence(F.lit(1), F.col("size") - 1)).alias("cut"))
    cuts = cuts.select("lang", "phrase", "a", "cut", _words_of(F.col("phrase"), 1, F.col("cut")).alias("left"),
                       _words_of(F.col("phrase"), F.col("cut") + 1, F.col("size") - F.col("cut")).alias("right"))
    left, right = (counts.select("lang", F.col("phrase").alias(side), F.col("times").alias(name)) for side, name in (("left", "l"), ("right", "r")))
    # Whole numbers of up to 38 digits: the division drops the remainder exactly.
    wide = {c: F.col(c).cast("decimal(19,0)") for c in "alr"}
    cuts = (cuts.join(left, ["lang", "left"]).join(right, ["lang", "right"])
            .withColumn("top", (wide["a"] * wide["a"]).cast("decimal(31,0)") * F.lit(1000000).cast("decimal(7,0)"))
            .withColumn("score", F.call_function("div", F.col("top"), wide["l"] * wide["r"])))
    lowest = (cuts.groupBy("lang", "phrase").agg(F.min(F.struct("score", "cut", "a", "l", "r")).alias("best"))
              .select("lang", "phrase", "best.*"))

    order = [F.col("score").desc(), F.col("a").desc(), F.col("phrase")]
    # Each language is cut in parts first, so its last ranking sees no more than ``top`` rows of each.
    part = F.pmod(F.xxhash64("phrase"), F.lit(64))
    first = lowest.withColumn("rank", F.row_number().over(Window.partitionBy("lang", part).orderBy(*order))).where(F.col("rank") <= top)
    ranked = first.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order)).cast("long")).where(F.col("rank") <= top)
    return ranked.join(sizes, "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score")


def document_phrases(spark: SparkSession, folder: str) -> DataFrame:
    """The 2000 strongest phrases of each language in the documents of a folder."""
    return collocations(documents(spark, folder).select("lang", "text"))
