"""Find near-duplicate documents by 64-bit similarity fingerprints (SimHash).

Texts that share most word shingles get fingerprints that differ in few bits. To find all pairs
within four bits without comparing all, a fingerprint is read as three segments of 22, 22 and 20
bits. Two fingerprints within four bits differ by at most one bit in the first segment, or at most
one in the second, or not at all in the third: otherwise they would differ in five. So each
fingerprint looks up a small Hamming ball around its segments in a table of all segments, and the
join verifies the complete distance.
"""

from __future__ import annotations

from itertools import accumulate

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrina.llm.components import components
from vitrina.llm.frames import documents, stored

SEED = 42
#: Words in a shingle, and the most bits in which linked fingerprints differ.
SHINGLE = 4
DISTANCE = 4


def fingerprint_of(text: str | None, shingle: int = SHINGLE) -> int:
    """The fingerprint as a signed 64-bit number; 0 for a text without words."""
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = list(accumulate(map(len, words), lambda end, n: end + 1 + n))
    starts = [0, *(end + 1 for end in ends)]
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[a:b], SEED) for a, b in zip(starts, ends[shingle - 1:] or ends[-1:])], ">u8")
    ones = np.unpackbits(hashes.view(np.uint8)).reshape(-1, 64).sum(0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes)).view(">i8")[0])


def fingerprint(text: Column | str, shingle: int = SHINGLE) -> Column:
    """64-bit fingerprint of a text column over word shingles, A-Z lower-cased, repeats included.

    A bit is set if over half of the shingle hashes have it. A text with fewer words than a shingle
    is one shingle; a text without words, or a null one, has fingerprint 0.
    """
    @F.arrow_udf("long")
    def of(texts: pa.Array) -> pa.Array:
        return pa.array([fingerprint_of(t.as_py(), shingle) for t in texts], pa.int64())

    return of(text)


#: Of each segment: its lowest bit in the fingerprint, its width, and whether one bit of it may differ.
SEGMENTS = ((42, 22, True), (20, 22, True), (0, 20, False))


def _segment(print_: Column, low: int, width: int) -> Column:
    return F.shiftrightunsigned(print_, low).bitwiseAND(F.lit((1 << width) - 1))


def near_pairs(prints: DataFrame, distance: int = DISTANCE) -> DataFrame:
    """Pairs of nodes (a, b) whose fingerprints differ in at most ``distance`` bits, each once.

    ``prints`` has the columns node and print, each fingerprint once. ``distance`` is at most 4.
    """
    if not 0 <= distance <= DISTANCE:
        raise ValueError(f"the segments find distances up to {DISTANCE}")
    def entry(i: int, bits: Column, moved: bool) -> Column:
        return F.struct(F.lit(i).alias("segment"), bits.alias("bits"), F.lit(moved).alias("moved"))

    def around(i: int, segment: Column, width: int) -> Column:
        """Of two segments that differ in one bit, one has a 0 there. That one looks for the other."""
        zeros = F.filter(F.array(*(F.lit(1 << b) for b in range(width))), lambda bit: segment.bitwiseAND(bit) == 0)
        return F.transform(zeros, lambda bit: entry(i, segment.bitwiseOR(bit), True))

    segments = [(_segment(F.col("print"), low, width), width, ball) for low, width, ball in SEGMENTS]
    own = F.array(*(entry(i, segment, False) for i, (segment, _, _) in enumerate(segments)))
    balls = [around(i, segment, width) for i, (segment, width, ball) in enumerate(segments) if ball]
    table = prints.select("node", "print", F.inline(own)).drop("moved")
    asked = prints.select(F.col("node").alias("asker"), F.col("print").alias("asked"),
                          F.inline(F.concat(own, *balls)))

    differ = F.col("asked").bitwiseXOR(F.col("print"))
    close = [F.bit_count(_segment(differ, low, width)) <= int(ball) for low, width, ball in SEGMENTS]
    # A pair that several segments find comes from the first of them, and one with equal segments from one side.
    first = (F.when(F.col("segment") == 0, True).when(F.col("segment") == 1, ~close[0])
             .otherwise(~close[0] & ~close[1]))
    return (asked.join(table, ["segment", "bits"])
            .where((F.bit_count(differ) <= distance) & first & (F.col("moved") | (F.col("asked") < F.col("print"))))
            .select(F.col("asker").alias("a"), F.col("node").alias("b")))


def near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text", shingle: int = SHINGLE,
                    distance: int = DISTANCE) -> DataFrame:
    """Columns: the key, fingerprint (long) and component_id, the smallest key of its group, for every row.

    Two documents are in one group if a chain of fingerprints, each within ``distance`` bits of the
    next, joins them. Copies share a fingerprint and enter the search once. Rows with a null key get
    the group of their fingerprint, or null where it has no other row. Further columns are left out.
    """
    prints = stored(docs.select(F.col(key).alias("key"), fingerprint(text, shingle).alias("print")), "simhash")
    nodes = prints.groupBy("print").agg(F.min("key").alias("node"))
    groups = components(near_pairs(stored(nodes.where("node is not null"), "simhash"), distance))
    of_print = (nodes.join(groups, "node", "left")
                .select("print", F.coalesce("component", "node").alias("component_id")))
    return (prints.join(of_print, "print")
            .select(F.col("key").alias(key), F.col("print").alias("fingerprint"), "component_id"))


def one_of_each_group(docs: DataFrame, key: str = "doc_id", text: str = "text", shingle: int = SHINGLE,
                      distance: int = DISTANCE) -> DataFrame:
    """The document with the smallest key of every group, with all its columns.

    Of rows that repeat a key one stays. Rows with a null key are no document of a group and stay.
    """
    leading = near_duplicates(docs, key, text, shingle, distance).where(F.col(key) == F.col("component_id")).select(key)
    return (docs.join(leading.distinct(), key, "left_semi").dropDuplicates([key])
            .union(docs.where(F.col(key).isNull())))


def document_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of near-duplicate documents: doc_id, fingerprint (16 hexadecimal digits), component_id."""
    found = near_duplicates(documents(spark, folder))
    return found.withColumn("fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0"))
