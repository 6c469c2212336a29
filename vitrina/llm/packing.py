"""Pack tokenised documents into as few training sequences of a fixed length as possible.

A plan needs only how many pieces there are of each length, so it is made from one small table
whatever the corpus holds. Sequences are begun with the longest pieces left. The gap behind each is
looked up among sums of one, two and three available lengths and closed exactly where it can be. The
remaining pieces, and a share of each length that was held back so that short ones are among them, go
to the fullest sequence that has room. Pieces are then numbered within their length and take the places
that the plan has for that length.
"""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrina.llm.bpe import codec, default_vocabulary
from vitrina.llm.frames import documents, numbered, stored

CAPACITY = 1024
#: Shares of each length that may be held back for best fit, and the least number of pieces.
HELD_BACK = (0, 0.2, 0.5, 0.8, 1)
LEAST_HELD_BACK = 5
#: Tokens after which a task passes its pieces on.
TOKENS_AT_ONCE = 1 << 18
#: The id that ends a document.
END_ID = 2


@dataclass
class Pattern:
    """Sequences that hold pieces of the same lengths."""

    lengths: list[int]
    copies: int


class _Gaps:
    """Finds one, two or three available lengths with a given sum."""

    def __init__(self, available: Counter):
        self.available = available
        self.pairs: dict[int, list[int]] = {}

    def _enough(self, *lengths: int) -> bool:
        return all(self.available[n] >= lengths.count(n) for n in set(lengths))

    def pair(self, total: int, beside: tuple[int, ...] = ()) -> tuple[int, ...] | None:
        """Two lengths with the sum, larger first. Larger parts whose pair is used up leave the index for good."""
        larger = self.pairs.get(total)
        if larger is None:
            larger = self.pairs[total] = [a for a in range((total + 1) // 2, total)
                                          if self.available[a] and self.available[total - a]]
        while larger and not self._enough(larger[-1], total - larger[-1]):
            larger.pop()
        for a in reversed(larger):
            if self._enough(a, total - a, *beside):
                return a, total - a
        return None

    def fill(self, gap: int) -> tuple[int, ...] | None:
        """Up to three lengths with the sum ``gap``, the fewest that do; none for no gap."""
        if not gap:
            return ()
        if self.available[gap]:
            return (gap,)
        if pair := self.pair(gap):
            return pair
        for a in range(gap - 2, gap // 3 - 1, -1):
            if a > 0 and self.available[a] and (rest := self.pair(gap - a, (a,))):
                return a, *rest
        return None


def plan(counts: dict[int, int], capacity: int = CAPACITY) -> list[Pattern]:
    """Patterns that use every piece once, given the number of pieces of each length.

    Lengths lie between 1 and ``capacity``. Of the shares that may be held back, the one with the fewest
    sequences counts, so there are never more than best fit alone needs.
    """
    pieces = Counter({n: c for n, c in counts.items() if c > 0})
    if any(not 0 < n <= capacity for n in pieces):
        raise ValueError(f"piece lengths must lie between 1 and {capacity}")
    plans = (_exact_then_best_fit(pieces, share, capacity) for share in HELD_BACK)
    return min(plans, key=lambda patterns: sum(p.copies for p in patterns))


def _exact_then_best_fit(pieces: Counter, share: float, capacity: int) -> list[Pattern]:
    """Each step uses up a length or a kind of gap, so the time and the number of patterns depend on the
    capacity and hardly on the number of pieces."""
    left = Counter({n: min(c, max(LEAST_HELD_BACK, int(c * share))) for n, c in pieces.items()})
    available = pieces - left
    gaps, patterns = _Gaps(available), []
    for longest in range(capacity, 0, -1):
        while available[longest]:
            available[longest] -= 1
            filling = gaps.fill(capacity - longest)
            available[longest] += 1
            if filling is None:
                left[longest] += available.pop(longest)
                break
            lengths = [longest, *filling]
            copies = min(available[n] // k for n, k in Counter(lengths).items())
            for n in lengths:
                available[n] -= copies
            patterns.append(Pattern(lengths, copies))
    return patterns + _best_fit(left, capacity)


def _best_fit(left: Counter, capacity: int) -> list[Pattern]:
    """Longest first, each piece goes to the fullest open sequence with room for it."""
    open_by_gap: dict[int, list[Pattern]] = {}
    for length in sorted(left, reverse=True):
        count = left[length]
        while count:
            gap = min((g for g, found in open_by_gap.items() if g >= length and found), default=capacity)
            into = open_by_gap[gap].pop() if open_by_gap.get(gap) else Pattern([], count)
            each = min(gap // length, count)
            copies = min(into.copies, count // each)
            if copies < into.copies and into.lengths:
                open_by_gap[gap].append(Pattern(into.lengths, into.copies - copies))
            open_by_gap.setdefault(gap - each * length, []).append(Pattern(into.lengths + [length] * each, copies))
            count -= each * copies
    return [p for found in open_by_gap.values() for p in found]


def places(patterns: Iterable[Pattern]) -> Iterator[tuple[int, int, int, int, int, int]]:
    """Rows (length, first, after, each, sequence, offset): pieces ``first`` to ``after`` - 1 of a
    length go to consecutive sequences from ``sequence`` on, ``each`` to one, from ``offset`` on."""
    used: Counter = Counter()
    sequence = 0
    for pattern in patterns:
        offset = 0
        for length, each in Counter(pattern.lengths).items():
            first = used[length]
            used[length] += each * pattern.copies
            yield length, first, used[length], each, sequence, offset
            offset += length * each
        sequence += pattern.copies


def pack(pieces: DataFrame, spread: list[str], capacity: int = CAPACITY) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to a stored table of pieces with a column ``length``.

    ``spread`` names columns that tell pieces apart. An empty table gives an empty one. The plan is
    made on the driver from at most ``capacity`` counts.
    """
    spark = pieces.sparkSession
    counts = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}
    table = spark.createDataFrame(
        list(places(plan(counts, capacity))),
        "length long, first long, after long, each long, start_sequence long, start_offset long")
    ranked = numbered(pieces, ["length"], spread, "place", buckets=256)
    fits = [ranked["length"] == table["length"], ranked["place"] >= table["first"], ranked["place"] < table["after"]]
    nth = F.col("place") - F.col("first")
    # The plan has a few rows per length, and there are no more lengths than a sequence has places.
    return ranked.join(F.broadcast(table), fits).select(
        *(ranked[c] for c in pieces.columns),
        (F.col("start_sequence") + F.floor(nth / F.col("each"))).cast("long").alias("sequence_id"),
        (F.col("start_offset") + (nth % F.col("each")) * ranked["length"]).alias("offset"))


class _Pieces:
    """Pieces of texts, gathered column by column."""

    def __init__(self, keys: pa.Array, key: str, with_ids: bool):
        self.keys, self.key, self.with_ids = keys, key, with_ids
        self.row, self.piece, self.start, self.length, self.crc, self.ids = [], [], [], [], [], []

    def add(self, row: int, piece: int, start: int, length: int, ids: bytes) -> None:
        for column, value in ((self.row, row), (self.piece, piece), (self.start, start), (self.length, length), (self.crc, zlib.crc32(ids))):
            column.append(value)
        if self.with_ids:
            self.ids.append(ids)

    def batch(self) -> pa.RecordBatch:
        columns = {self.key: self.keys.take(pa.array(self.row, pa.int32())), "piece": pa.array(self.piece, pa.int32()),
                   "start": pa.array(self.start, pa.int64()), "length": pa.array(self.length, pa.int64()), "ids_crc32": pa.array(self.crc, pa.int64())}
        if self.with_ids:
            ends = pa.array(np.cumsum([0, *self.length]), pa.int32())
            columns["ids"] = pa.ListArray.from_arrays(ends, pa.array(np.frombuffer(b"".join(self.ids), "<i4")))
        return pa.RecordBatch.from_arrays(list(columns.values()), names=list(columns))


def token_pieces(rows: DataFrame, key: str, text: str, vocabulary: str, capacity: int = CAPACITY,
                 end_id: int = END_ID, with_ids: bool = False) -> DataFrame:
    """Tokenise texts, end each with ``end_id`` and cut those longer than a sequence.

    Columns: the key, piece, start, length, ids_crc32 and, if wanted, the token ids. Of a cut text only the first piece may be
    shorter than a sequence. Null texts count as empty and give one piece that holds the end alone.
    Other columns are left out; repeated rows give their pieces again.
    """
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ending = np.array([end_id], "<u4").tobytes()
        for batch in batches:
            found, held = _Pieces(batch.column(0), key, with_ids), 0
            for i, value in enumerate(batch.column(1)):
                ids = codec(vocabulary).encode(value.as_py()).tobytes() + ending
                total = len(ids) // 4
                edges = [0, *range((total - 1) % capacity + 1, total + 1, capacity)]
                for n, (a, b) in enumerate(zip(edges, edges[1:])):
                    found.add(i, n, a, b - a, ids[4 * a:4 * b])
                held += total
                if held > TOKENS_AT_ONCE:
                    yield found.batch()
                    found, held = _Pieces(batch.column(0), key, with_ids), 0
            yield found.batch()

    kind = rows.schema[key].dataType.simpleString()
    return rows.select(key, text).mapInArrow(
        cut, f"`{key}` {kind}, piece int, start long, length long, ids_crc32 long{', ids array<int>' if with_ids else ''}")


def pack_documents(docs: DataFrame, vocabulary: str | None = None) -> DataFrame:
    """Pack documents (doc_id, text): one row per piece with the sequence that holds it and its place there."""
    pieces = stored(token_pieces(docs, "doc_id", "text", vocabulary or default_vocabulary()), "packing")
    return pack(pieces, ["doc_id", "piece", "start"])


def training_sequences(docs: DataFrame, vocabulary: str | None = None) -> DataFrame:
    """What ``pack_documents`` returns, with the token ids of each piece.

    A sequence is the ids of its pieces in the order of their offsets.
    """
    pieces = token_pieces(docs, "doc_id", "text", vocabulary or default_vocabulary(), with_ids=True)
    pieces = stored(pieces.withColumn("row_no", F.monotonically_increasing_id()), "packing")
    placed = pack(pieces.drop("ids"), ["doc_id", "piece", "start"])
    return placed.join(pieces.select("row_no", "ids"), "row_no").drop("row_no")


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Pack all documents into sequences of at most 1024 tokens.

    Columns: doc_id, piece, start, length, ids_crc32, sequence_id, offset.
    """
    return pack_documents(documents(spark, folder))
