"""Reading the tables these operators work on, and keeping intermediate tables in the shared folder."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from forkline.session import new_workspace

#: A word: a run of characters other than space, tab, line feed, vertical tab, form feed and return.
WORD = r"[^\x20\x09-\x0D]+"
#: Settings that hold while a table is written. Spark removes the shuffle files of a write when it ends: what is written is read back, so
#: nothing needs them any more. Rows go to Python in batches of about so many bytes, or texts alone would take a good part of an executor's memory.
WRITING = {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true", "spark.sql.execution.arrow.maxBytesPerBatch": "8m"}


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


@contextmanager
def settings_held(spark: SparkSession, settings: dict[str, str]) -> Iterator[None]:
    """Let the session have these settings in this block, and then those of before."""
    before = {name: spark.conf.get(name, None) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in before.items():
            spark.conf.unset(name) if value is None else spark.conf.set(name, value)


def _write(rows: DataFrame, path: str, key: str | None = None, parts: int = 0) -> DataFrame:
    """Write rows and read them back, bucketed by a key if one is given.

    Spark writes buckets to named tables only. The name is taken out of the catalog at once; the files stay.
    """
    spark, writer = rows.sparkSession, rows.write.option("compression", "zstd")
    if key is None:
        with settings_held(spark, WRITING):
            writer.parquet(path)
        return spark.read.schema(rows.schema).parquet(path)
    name = path.rsplit("/", 1)[1].replace("-", "_")
    with settings_held(spark, WRITING):
        writer.format("parquet").option("path", path).bucketBy(parts, key).saveAsTable(name)
    table = spark.read.table(name)
    spark.sql(f"DROP TABLE {name}")
    return table


def stored(rows: DataFrame, label: str) -> DataFrame:
    """Write rows to the shared checkpoint folder and read them back, so that a lost executor costs no earlier work."""
    return _write(rows, new_workspace(rows.sparkSession, label))


def stored_by(rows: DataFrame, key: str, parts: int, label: str) -> DataFrame:
    """Like stored, with the rows bucketed by a key, so that a later grouping or join by it leaves them in place."""
    return _write(rows, new_workspace(rows.sparkSession, label), key, parts)


class Steps:
    """Tables of which each is made from the one before, kept like stored_by. When one is written, the files of the one before are removed.

    What else is needed of a table must be stored by itself before the next one.
    """

    def __init__(self, spark: SparkSession, key: str, parts: int) -> None:
        self._spark, self._key, self._parts, self._path = spark, key, parts, None

    def store(self, rows: DataFrame, label: str) -> DataFrame:
        path = new_workspace(self._spark, label)
        table = _write(rows, path, self._key, self._parts)
        if self._path:
            before = self._spark._jvm.org.apache.hadoop.fs.Path(self._path)
            before.getFileSystem(self._spark._jsc.hadoopConfiguration()).delete(before, True)
        self._path = path
        return table


def join_on(left: DataFrame, right: DataFrame, keys: list[str], how: str = "inner") -> DataFrame:
    """Join on equal keys where null equals null, keeping the left side's keys."""
    renamed = right.withColumnsRenamed({k: f"_right_{k}" for k in keys})
    on = [F.col(k).eqNullSafe(F.col(f"_right_{k}")) for k in keys]
    return left.join(renamed, on, how).drop(*(f"_right_{k}" for k in keys))


def let(value: Column, body) -> Column:
    """body(value), with value computed once per row although body names it often or inside a lambda."""
    return F.transform(F.array(value), body)[0]


def count_words(text: Column) -> Column:
    """Number of words; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")
