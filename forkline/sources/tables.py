"""Scans of the source systems with declared schemas.

Every read names its schema, so no inference pass runs over the data and types never drift between
batches. Filters and projections applied later by callers reach the Parquet scan
(PushedFilters / ReadSchema) because the reads stay declarative.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from forkline import schemas


def read_source(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Read one exported source table (Parquet) with its declared schema."""
    return spark.read.schema(schemas.SOURCES[name]).parquet(f"{source_dir.rstrip('/')}/{name}.parquet")


def read_documents_json(spark: SparkSession, path: str, schema: T.StructType,
                        timestamp_format: str = schemas.TS_TEXT_FORMAT) -> DataFrame:
    """Read exported documents in JSON lines form; malformed lines raise instead of turning NULL.

    Times are expected with microseconds (`yyyy-MM-dd HH:mm:ss.SSSSSS` by default).
    """
    return (spark.read.schema(schema).option("mode", "FAILFAST").option("timestampNTZFormat", timestamp_format)
            .json(path))


def read_jdbc_table(spark: SparkSession, url: str, table: str, columns: list[str], partition_column: str | None = None,
                    lower_bound: int | None = None, upper_bound: int | None = None, num_partitions: int = 1,
                    properties: dict | None = None) -> DataFrame:
    """Snapshot chosen columns of a relational table, split into ranges of a numeric column."""
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", table)
    for key, value in (properties or {}).items():
        reader = reader.option(key, value)
    if partition_column is not None:
        reader = (reader.option("partitionColumn", partition_column).option("lowerBound", lower_bound)
                  .option("upperBound", upper_bound).option("numPartitions", num_partitions))
    return reader.load().select(*columns)


@dataclass
class Sources:
    """The source tables of one export folder, read lazily with declared schemas."""

    spark: SparkSession
    source_dir: str
    _cache: dict = field(default_factory=dict)

    def __post_init__(self) -> None:
        # Of a key that a JSON payload repeats, the last value counts; by default the payload would be malformed.
        self.spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")

    @classmethod
    def of(cls, spark: SparkSession, **frames: DataFrame) -> "Sources":
        """Sources from DataFrames in hand; tables not given are empty."""
        cache = {name: frames.get(name, spark.createDataFrame([], schema)) for name, schema in schemas.SOURCES.items()}
        return cls(spark, "", cache)

    def table(self, name: str) -> DataFrame:
        if name not in self._cache:
            self._cache[name] = read_source(self.spark, self.source_dir, name)
        return self._cache[name]

    @property
    def loyalty_ranks(self) -> DataFrame:
        return self.table("loyalty_ranks")

    @property
    def bonus_users(self) -> DataFrame:
        return self.table("bonus_users")

    @property
    def user_docs(self) -> DataFrame:
        return self.table("user_docs")

    @property
    def restaurant_docs(self) -> DataFrame:
        return self.table("restaurant_docs")

    @property
    def order_docs(self) -> DataFrame:
        return self.table("order_docs")

    @property
    def document_deletes(self) -> DataFrame:
        return self.table("document_deletes")

    @property
    def outbox(self) -> DataFrame:
        return self.table("outbox")
