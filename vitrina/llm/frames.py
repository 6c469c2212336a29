"""Steps that several corpus operations share: stored intermediate tables and numbering of rows."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from itertools import count

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vitrina.session import new_run_folder

#: Words are what stands between the six ASCII white-space characters.
WORD_GAP = r"[\x20\x09-\x0D]+"


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write a table to the shared scratch folder and read it back.

    Later steps then start from files that every executor reaches, so a lost executor costs only its
    own tasks, and a table that is used twice is computed once.
    """
    path = new_run_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@contextmanager
def scratch(spark: SparkSession, name: str) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Gives a function that stores tables as ``stored`` does; all of them are removed at the end.

    What outlives the block must be stored elsewhere before it ends.
    """
    folder, tables = new_run_folder(spark, name), count()

    def keep(df: DataFrame) -> DataFrame:
        path = f"{folder}/{next(tables)}"
        df.write.parquet(path)
        return spark.read.schema(df.schema).parquet(path)

    try:
        yield keep
    finally:
        path = spark._jvm.org.apache.hadoop.fs.Path(folder)
        path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)


def free_name(df: DataFrame, base: str) -> str:
    """A column name that the table doesn't have yet, whatever its case."""
    taken = {c.lower() for c in df.columns}
    while base.lower() in taken:
        base += "_"
    return base


def documents(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/documents.parquet")


def words_of(text: Column) -> Column:
    """The words of a text in order; none for a null text."""
    return F.filter(F.split(F.coalesce(text, F.lit("")), WORD_GAP), lambda w: w != "")


def numbered(df: DataFrame, groups: list[str], spread: list[str], name: str, buckets: int = 1024) -> DataFrame:
    """Number the rows of each group from 0 without gaps, without gathering a group in one task.

    Rows are dealt by a hash of the ``spread`` columns into buckets that are numbered on their own;
    each bucket starts where the ones before it end. The table of bucket sizes has at most
    ``groups x buckets`` rows. ``df`` is read twice, so it should be a stored table.
    """
    bucket, before = free_name(df, "bucket"), free_name(df, "before")
    dealt = df.withColumn(bucket, F.pmod(F.xxhash64(*spread), F.lit(buckets)).cast("int"))
    within = [*groups, bucket]
    earlier = Window.partitionBy(*groups).orderBy(bucket).rowsBetween(Window.unboundedPreceding, -1)
    starts = (dealt.groupBy(*within).agg(F.count("*").alias(before))
              .withColumn(before, F.coalesce(F.sum(before).over(earlier), F.lit(0))))
    order = Window.partitionBy(*within).orderBy(*spread)
    return (dealt.withColumn(name, F.row_number().over(order).cast("long") - 1)
            .join(starts, within)
            .withColumn(name, F.col(name) + F.col(before))
            .drop(bucket, before))
