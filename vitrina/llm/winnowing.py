"""Fingerprints of texts that keep matching after parts of a text change (winnowing).

Every four words in a row have a hash, built from the hashes of the pairs they consist of. Of every
eight such hashes in a row, the smallest is kept, the rightmost of equal ones, with its place. Two
texts that share eleven words in a row therefore share at least one kept hash, wherever the words
stand. All steps are built-in array functions on whole texts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vitrina.llm.frames import WORD_GAP, documents, stored

WHITE = " \t\n\v\f\r"
#: Words in a hash and hashes in a window; both are powers of two, since they are built by doubling.
GRAM = 4
WINDOW = 8
#: A mark is a number below 2^63 with the hash in its upper bits and, counted down, the place in the lower.
PLACE_BITS = 30
LAST_PLACE = (1 << PLACE_BITS) - 1
HASH_MASK = ((1 << 63) - 1) ^ LAST_PLACE


def _joined(name: str, step: int, join) -> Column:
    """Combine every value with the one ``step`` places on. Those at the end stay as they are."""
    return F.zip_with(name, F.slice(name, step + 1, F.size(name)), join)


def _full(values: Column, size: int) -> Column:
    """Without the shorter runs at the end, unless there is no other."""
    return F.slice(values, 1, F.greatest(F.size(values) - (size - 1), F.least(F.size(values), F.lit(1))))


def _doublings(size: int) -> list[int]:
    return [1 << i for i in range(size.bit_length() - 1)]


def with_marks(df: DataFrame, text: str, name: str) -> DataFrame:
    """Add the kept hashes of a text column with their places, as an array of marks in text order.

    A text of fewer words than a hash takes has one mark; null and empty texts have none.
    """
    trimmed = F.btrim(F.coalesce(text, F.lit("")), F.lit(WHITE))
    words = F.when(trimmed == "", F.array().cast("array<string>")).otherwise(F.split(trimmed, WORD_GAP))
    # Each step is a column of its own, because a repeated expression would be computed again.
    df = df.withColumn(name, F.transform(words, lambda w: F.xxhash64(w)))
    for step in _doublings(GRAM):
        df = df.withColumn(name, _joined(name, step, lambda a, b: F.xxhash64(a, b)))
    df = df.withColumn(name, _full(F.col(name), GRAM)).withColumn(
        name, F.transform(name, lambda h, i: h.bitwiseAND(HASH_MASK).bitwiseOR(F.lit(LAST_PLACE) - i)))
    for step in _doublings(WINDOW):
        df = df.withColumn(name, _joined(name, step, lambda a, b: F.least(a, b)))
    return df.withColumn(name, F.array_distinct(_full(F.col(name), WINDOW)))


def places(marks: Column | str) -> Column:
    """Places, in words from 0, of the marks of a text."""
    return F.transform(marks, lambda m: (F.lit(LAST_PLACE) - m.bitwiseAND(LAST_PLACE)).cast("int"))


def hashes(marks: Column | str) -> Column:
    """The different hashes of a text's marks, by their upper 32 bits."""
    return F.array_distinct(F.transform(marks, lambda m: (F.shiftright(m, 31) - (1 << 31)).cast("int")))


def likeness(a: Column | str, b: Column | str) -> Column:
    """Share of common hashes among all of two texts, from 0 to 1. Two texts without words are alike."""
    common = F.size(F.array_intersect(a, b))
    either = F.size(a) + F.size(b) - common
    return F.when(either == 0, 1.0).otherwise(common / either)


def next_keys(rows: DataFrame, key: str) -> DataFrame:
    """Columns key, following (the next greater key; after the last the first) for each different key.

    Keys are sorted into ranges; only the first key of each range leaves it.
    """
    ranged = stored(rows.where(F.col(key).isNotNull()).select(F.col(key).alias("key")).distinct()
                    .repartitionByRange("key").withColumn("part", F.spark_partition_id()), "winnowing")
    # One row per range: as many as there are tasks.
    firsts = ranged.groupBy("part").agg(F.min("key").alias("first"))
    overall = Window.orderBy("part")
    starts = firsts.select("part", F.coalesce(
        F.lead("first").over(overall),
        F.min("first").over(overall.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))).alias("beyond"))
    within = Window.partitionBy("part").orderBy("key")
    return ranged.join(F.broadcast(starts), "part").select(
        "key", F.coalesce(F.lead("key").over(within), "beyond").alias("following"))


def compare_with_edits(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Fingerprint each text and a copy whose last quarter is replaced by the start of the next document.

    Columns: the key, n_chars, edited, marks, edited_marks, near_edited and near_next. The next document
    is the one with the next greater key, after the last the first; of rows that repeat a key the
    least text stands for the key. Null texts count as empty. Rows with a null key have no next
    document: their copy just loses its last quarter. Further columns are left out.
    """
    size = F.char_length("text")
    everything = docs.select(F.col(key).alias("key"), F.coalesce(text, F.lit("")).alias("text"))
    texts = everything.where("key is not null")
    sizes = texts.groupBy("key").agg(F.max(size).alias("size"))
    order = next_keys(texts, "key")
    # Each document sends the one before it as much of its start as that one may need, and its hashes.
    asked = order.join(sizes, "key").select(F.col("key").alias("before"), F.col("following").alias("key"),
                                            F.floor(F.col("size") / 4).cast("int").alias("needed"))
    once = Window.partitionBy("before").orderBy("start")
    sent = (with_marks(texts.join(asked, "key"), "text", "marks")
            .select("before", F.left("text", F.col("needed")).alias("start"), hashes("marks").alias("next_hashes"))
            .withColumn("nth", F.row_number().over(once)).where("nth = 1").drop("nth"))
    nothing = [F.lit(None).cast("string").alias("start"), F.lit(None).cast("array<int>").alias("next_hashes")]
    paired = (texts.join(sent, texts["key"] == sent["before"], "left").select("key", "text", "start", "next_hashes")
              .union(everything.where("key is null").select("key", "text", *nothing)))
    quarter = F.floor(size / 4).cast("int")
    joined = paired.select(
        "key", "text", size.alias("n_chars"),
        F.concat(F.left("text", size - quarter), F.coalesce(F.left("start", quarter), F.lit(""))).alias("edited"),
        "next_hashes")
    marked = with_marks(with_marks(joined, "text", "marks").drop("text"), "edited", "edited_marks")
    hashed = marked.withColumns({"hashes": hashes("marks"), "edited_hashes": hashes("edited_marks")})
    return hashed.select(
        F.col("key").alias(key), F.col("n_chars").cast("long").alias("n_chars"), "edited", "marks", "edited_marks",
        likeness("hashes", "edited_hashes").alias("near_edited"),
        F.coalesce(likeness("hashes", "next_hashes"), F.lit(0.0)).alias("near_next"))


def _written(marks: str) -> Column:
    """A fingerprint as text: the kept hashes in text order, in hexadecimal digits."""
    return F.array_join(F.transform(marks, lambda m: F.hex(F.shiftright(m, PLACE_BITS))), " ")


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprints of all documents and of edited copies, and how alike they are.

    Columns: doc_id, n_chars, edited_sha256, fingerprint, edited_fingerprint, near_edited, near_next and
    places (of the fingerprint's hashes, in words).
    """
    found = compare_with_edits(documents(spark, folder))
    return found.select(
        "doc_id", "n_chars", F.sha2("edited", 256).alias("edited_sha256"), _written("marks").alias("fingerprint"),
        _written("edited_marks").alias("edited_fingerprint"), "near_edited", "near_next", places("marks").alias("places"))
