"""Landing as a stream: first write per date wins, across micro-batches.

Landings arrive as a stream in arrival (``landed_at``) order.  Each
micro-batch goes through :class:`LandingStream`:

1. The batch's runs are summarised (one row per landing key and run).
2. Keys already owned by a run in an earlier batch keep that owner; keys
   seen for the first time are given to the run that arrived first within
   the batch.  Owners live in a small table, one row per key, partitioned by
   the batch that decided them.
3. Rows of owning runs are passed to the outputs.  Rows of losing runs
   never land.

Every output is written under the micro-batch id and replaces only that
batch's folder, so a batch replayed after a failure rewrites exactly
what it wrote before.  Together with the query checkpoint this gives each
output exactly-once results across stops and restarts.  Nothing is
collected to the driver; the per-batch state that is joined back is one
row per landing key, and its size is checked before it is broadcast.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from typing import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from quoteflow.operators.joins import broadcast_if_small
from quoteflow.sources.paths import partition_values, path_exists, remove_path

BATCH = "batch_id"


def read_before(spark: SparkSession, path: str, batch_id: int) -> DataFrame | None:
    """All rows a batch-partitioned table holds from batches before ``batch_id``."""
    if not path_exists(spark, path):
        return None
    return spark.read.parquet(path).where(F.col(BATCH) < batch_id)


def write_batch(df: DataFrame, path: str, batch_id: int, partition_by: Sequence[str] = ()) -> None:
    """Write ``df`` as batch ``batch_id`` of a table, replacing only that batch's folder.

    The batch is the outermost partition, so its new folders reach the table
    together instead of one by one, however many landings the batch holds.
    Partitioned rows are written by the tasks that hold them: a landing arrives
    in a file of its own or next to others, so a shuffle by partition would move
    every row and leave about as many files.
    Without ``partition_by`` a batch without rows still leaves a file that holds
    the columns, so later batches and readers find an empty table.
    """
    rows = df if partition_by else df.hint("rebalance")
    rows.write.mode("overwrite").partitionBy(*partition_by).parquet(f"{path.rstrip('/')}/{BATCH}={batch_id}")


def read_appended(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Every batch of an append-style output under its declared columns; empty before the first row.

    The output's outer partition is the first column of ``schema``.  Its folders
    of all batches are named at once, so that Spark lists them side by side.
    """
    folders = [BATCH, schema.names[0]]
    if not partition_values(spark, path, folders):
        return spark.createDataFrame([], schema)
    pattern = "/".join([path.rstrip("/"), *(f"{name}=*" for name in folders)])
    return spark.read.schema(schema).option("basePath", path).parquet(pattern).select(*schema.names)


def read_state(spark: SparkSession, path: str) -> DataFrame:
    """The newest batch of a state-style output (each batch holds the full state)."""
    df = spark.read.parquet(path)
    newest = df.agg(F.max(BATCH)).scalar()
    return df.where(F.col(BATCH) == newest).drop(BATCH)


def latest_state_before(spark: SparkSession, path: str, batch_id: int) -> DataFrame | None:
    """The full state as of the newest batch before ``batch_id``, or None."""
    earlier = read_before(spark, path, batch_id)
    if earlier is None:
        return None
    newest = earlier.agg(F.max(BATCH)).scalar()
    return earlier.where(F.col(BATCH) == newest).drop(BATCH)


@dataclass
class AppendOutput:
    """Rows derived from each batch's landed rows, appended to a table."""

    path: str
    transform: Callable[[DataFrame], DataFrame]
    partition_by: Sequence[str] = ("snapshot_date",)

    def write(self, landed: DataFrame, batch_id: int) -> None:
        write_batch(self.transform(landed), self.path, batch_id, self.partition_by)


@dataclass
class StateOutput:
    """A small per-key result kept up to date: ``merge(previous, landed)``.

    ``merge`` gets the previous full state (or None) and the batch's landed
    rows and returns the new full state, written as this batch's version.
    Versions this output wrote earlier in the same run are removed once
    ``keep`` newer ones exist; the newest two always remain, so a batch
    replayed after a failure still finds the state it started from.
    Versions left by earlier runs are never touched.
    """

    path: str
    merge: Callable[[DataFrame | None, DataFrame], DataFrame]
    keep: int = 2
    written: list = field(default_factory=list)

    def write(self, landed: DataFrame, batch_id: int) -> None:
        spark = landed.sparkSession
        previous = latest_state_before(spark, self.path, batch_id)
        write_batch(self.merge(previous, landed), self.path, batch_id)
        if batch_id not in self.written:
            self.written.append(batch_id)
        while len(self.written) > max(self.keep, 2):
            remove_path(spark, f"{self.path.rstrip('/')}/{BATCH}={self.written.pop(0)}")


@dataclass
class LandingStream:
    """foreachBatch handler applying first-landing-wins across micro-batches."""

    owners_path: str
    keys: Sequence[str]
    outputs: list = field(default_factory=list)

    def owners(self, batch: DataFrame, batch_id: int) -> DataFrame:
        """The owner of every key in this batch, flagged ``_new`` when decided now.

        The run summary and the earlier owners are both one row per key (or
        per key and run), so their join is left to the planner; the result
        is materialised once, counted, and broadcast only under the limit.
        """
        keys = list(self.keys)
        runs = batch.groupBy(*keys, "run_id").agg(F.min("landed_at").alias("first_landed_at"))
        best = runs.groupBy(*keys).agg(F.min(F.struct("first_landed_at", "run_id")).alias("_w"))
        earlier = read_before(batch.sparkSession, self.owners_path, batch_id)
        if earlier is None:
            owners = best.withColumn("_new", F.lit(True))
        else:
            known = earlier.select(*keys, F.struct("first_landed_at", "run_id").alias("_known"))
            owners = best.join(known, keys, "left").select(
                *keys, F.coalesce("_known", "_w").alias("_w"), F.col("_known").isNull().alias("_new"))
        return broadcast_if_small(owners.select(*keys, "_w.run_id", "_w.first_landed_at", "_new"))

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            owners = self.owners(batch, batch_id)
            landed = batch.join(owners.select(*self.keys, "run_id"), [*self.keys, "run_id"],
                                "left_semi")
            for output in self.outputs:
                output.write(landed, batch_id)
            write_batch(owners.where(F.col("_new")).drop("_new"), self.owners_path, batch_id)
        finally:
            batch.unpersist()


def start(stream: DataFrame, handler: LandingStream, checkpoint_dir: str,
          available_now: bool = True, name: str | None = None) -> StreamingQuery:
    """Start a landing stream; ``available_now`` drains what is there and stops."""
    writer = stream.writeStream.foreachBatch(handler).option("checkpointLocation", checkpoint_dir)
    if name:
        writer = writer.queryName(name)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(
        processingTime="30 seconds")
    return writer.start()
