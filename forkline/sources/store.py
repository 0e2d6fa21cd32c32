"""Warehouse tables on plain Parquet, made restartable by an append-only cursor log.

Every write of a table goes to a new generation folder (`<root>/<table>/gen=<n>`); nothing is
overwritten or deleted, so a job never writes a path it is reading. A generation becomes visible
only when a row naming it is appended to the cursor log, together with the cursor of the
workflow that produced it. Data is always written before its cursor: a stop in between leaves
an unnamed folder that readers ignore; the rerun writes to the next free generation instead.

Two kinds of table:
- snapshot: each generation holds the whole table; readers read the newest named generation.
- append: each generation holds the rows added by one load; readers read all named generations.

Only the small cursor log is read into the driver (one row per workflow and table).
"""

from __future__ import annotations

import contextlib
import datetime as dt
import threading
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

LOG_SCHEMA = T.StructType([
    T.StructField("seq", T.LongType()),
    T.StructField("layer", T.StringType()),
    T.StructField("workflow_key", T.StringType()),
    T.StructField("last_ts", T.TimestampNTZType()),
    T.StructField("last_key", T.StringType()),
    T.StructField("last_id", T.LongType()),
    T.StructField("tables", T.MapType(T.StringType(), T.LongType())),
    T.StructField("deps", T.MapType(T.StringType(), T.LongType())),
])


@dataclass(frozen=True)
class Cursor:
    last_ts: dt.datetime | None = None
    last_key: str | None = None
    last_id: int | None = None
    deps: dict = field(default_factory=dict)


class Interrupted(RuntimeError):
    """Raised when a caller asks the warehouse to stop before a chosen commit."""


def _missing_path(err: Exception) -> bool:
    text = str(err)
    return "PATH_NOT_FOUND" in text or "Path does not exist" in text


class Warehouse:
    """A folder of generation-versioned Parquet tables and their cursor log."""

    def __init__(self, spark: SparkSession, root: str, tables: dict[str, tuple[str, T.StructType]]):
        self.spark = spark
        self.root = root.rstrip("/")
        self.tables = tables
        self.stop_before: set[tuple[str, str]] = set()
        self._pending: list[dict] = []
        self._written: dict[str, int] = {}
        self._grouped = 0
        # Streams run their micro-batches on driver threads; one lock serialises commits.
        self.lock = threading.RLock()
        self._load_state()

    # ------------------------------------------------------------ log

    @property
    def log_path(self) -> str:
        return f"{self.root}/_log"

    def log(self) -> DataFrame:
        try:
            return self.spark.read.schema(LOG_SCHEMA).parquet(self.log_path)
        except Exception as err:
            if _missing_path(err):
                return self.spark.createDataFrame([], LOG_SCHEMA)
            raise

    def _load_state(self) -> None:
        log = self.log()
        rows = log.groupBy("layer", "workflow_key").agg(
            F.max_by(F.struct("last_ts", "last_key", "last_id", "deps"), "seq").alias("c")).collect()
        self.cursors = {(r["layer"], r["workflow_key"]): Cursor(r["c"]["last_ts"], r["c"]["last_key"],
                                                               r["c"]["last_id"], dict(r["c"]["deps"] or {}))
                        for r in rows}
        gens = log.select(F.explode("tables").alias("t", "g")).groupBy("t").agg(
            F.array_sort(F.collect_set("g")).alias("g")).collect()
        self.committed = {r["t"]: list(r["g"]) for r in gens}
        last = log.select("seq", F.explode(F.map_keys("tables")).alias("t")).groupBy("t").agg(F.max("seq")).collect()
        self.last_seq = {r[0]: r[1] for r in last}
        self.seq = log.agg(F.max("seq")).collect()[0][0] or 0

    def cursor(self, layer: str, key: str) -> Cursor | None:
        return self.cursors.get((layer, key))

    def stamp(self) -> int:
        """Sequence number the next commit will get; rows changed by it carry this as load_gen."""
        return self.seq + 1

    def changed_since(self, table: str, seq: int) -> bool:
        """Whether a commit after `seq` wrote `table`."""
        return self.last_seq.get(table, 0) > seq

    # ------------------------------------------------------------ tables

    def path(self, name: str, gen: int) -> str:
        return f"{self.root}/{name}/gen={gen}"

    def gen(self, name: str) -> int:
        gens = self.committed.get(name)
        return gens[-1] if gens else 0

    def read(self, name: str) -> DataFrame:
        kind, schema = self.tables[name]
        g = self.gen(name)
        if g == 0:
            return self.spark.createDataFrame([], schema)
        if kind == "snapshot":
            return self.spark.read.schema(schema).parquet(self.path(name, g))
        return self._read_gens(name, self.committed[name])

    def read_generation(self, name: str, gen: int) -> DataFrame:
        """One written generation of a snapshot table, committed or not (for the run that wrote it)."""
        _, schema = self.tables[name]
        return self.spark.read.schema(schema).parquet(self.path(name, gen))

    def read_since(self, name: str, after_gen: int) -> DataFrame:
        """Rows an append table gained in generations after `after_gen`, pruned by folder."""
        return self._read_gens(name, [g for g in self.committed.get(name, []) if g > after_gen])

    def _read_gens(self, name: str, gens: list[int]) -> DataFrame:
        _, schema = self.tables[name]
        if not gens:
            return self.spark.createDataFrame([], schema)
        with_gen = T.StructType(schema.fields + [T.StructField("gen", T.LongType())])
        df = self.spark.read.schema(with_gen).parquet(f"{self.root}/{name}")
        return df.where(F.col("gen").isin(*gens)).drop("gen")

    def write(self, name: str, df: DataFrame) -> int:
        """Write the next generation of a table; readers see it once a commit names it."""
        _, schema = self.tables[name]
        g = max(self.gen(name), self._written.get(name, 0)) + 1
        out = df.select(*schema.fieldNames())
        while True:
            try:
                out.write.mode("errorifexists").parquet(self.path(name, g))
                break
            except Exception as err:  # a folder left by a stopped run: keep it, take the next number
                if "PATH_ALREADY_EXISTS" not in str(err) and "already exists" not in str(err):
                    raise
                g += 1
        self._written[name] = g
        return g

    # ------------------------------------------------------------ commits

    def record(self, layer: str, key: str, cursor: Cursor, tables: dict[str, int]) -> None:
        """Queue a workflow's cursor and table generations; later steps of the run already see them,
        and `flush` makes them durable in one append."""
        if (layer, key) in self.stop_before:
            raise Interrupted(f"stopped before committing {layer}.{key}")
        self.seq += 1
        for t, g in tables.items():
            self.committed.setdefault(t, []).append(g)
            self.last_seq[t] = self.seq
        self._pending.append({
            "seq": self.seq, "layer": layer, "workflow_key": key, "last_ts": cursor.last_ts,
            "last_key": cursor.last_key, "last_id": cursor.last_id, "tables": tables, "deps": dict(cursor.deps),
        })
        self.cursors[(layer, key)] = cursor

    def flush(self) -> None:
        if not self._pending:
            return
        rows = self.spark.createDataFrame(self._pending, LOG_SCHEMA)
        rows.coalesce(1).write.mode("append").parquet(self.log_path)
        self._pending = []

    def commit(self, layer: str, key: str, cursor: Cursor, tables: dict[str, int]) -> None:
        self.record(layer, key, cursor, tables)
        if not self._grouped:
            self.flush()

    @contextlib.contextmanager
    def grouped_commits(self):
        """Append the cursors of several workflows in one log write at the end of the block."""
        self._grouped += 1
        try:
            yield self
        except BaseException:
            # Nothing of the block reaches the log; forget its queued cursors and generations.
            self._grouped = 0
            self._pending = []
            self._load_state()
            raise
        self._grouped -= 1
        if not self._grouped:
            self.flush()
