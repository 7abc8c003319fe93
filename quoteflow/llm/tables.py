"""Shared table steps of the training-data operators: Arrow maps, saved
intermediate tables, fixed-size hash filters and connected components."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from weakref import WeakKeyDictionary

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Observation, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from quoteflow.session import ensure_workers_import_package, shared_work_dir
from quoteflow.sources.paths import remove_path

_FOLDERS: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


def map_batches(df: DataFrame, function: Callable[[pa.RecordBatch], Iterator[pa.RecordBatch]],
                schema: str | StructType) -> DataFrame:
    """Apply ``function`` to each Arrow batch of ``df``; nothing is kept between batches."""
    ensure_workers_import_package(df.sparkSession)

    def run(batches):
        for batch in batches:
            yield from function(batch)

    return df.mapInArrow(run, schema)


def saved(df: DataFrame) -> DataFrame:
    """``df`` written to a new table in the session's shared folder and read from there.

    Steps that read it more than once, or after an executor was lost, do not
    run the work behind it again.  Parquet keeps the table small, and a small
    table is read by few tasks whatever the number of shuffle partitions was.
    """
    path = shared_work_dir(df.sparkSession, "step")
    df.write.parquet(path)
    table = df.sparkSession.read.schema(df.schema).parquet(path)
    _FOLDERS[table] = path
    return table


def discard(*tables: DataFrame) -> None:
    """Remove tables made by :func:`saved` that no later step reads."""
    for table in tables:
        remove_path(table.sparkSession, _FOLDERS.pop(table))


def binary_rows(data: np.ndarray, counts: np.ndarray) -> pa.Array:
    """A binary column whose row i holds the next ``counts[i]`` items of ``data``."""
    offsets = np.concatenate([[0], np.cumsum(counts)]) * data.itemsize
    return pa.Array.from_buffers(pa.binary(), len(counts), [
        None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(np.ascontiguousarray(data))])


def hash_filter(df: DataFrame, column: str, bits: int = 23) -> np.ndarray:
    """A bitmap of ``2 ** bits`` bits with those set that hashes in ``column`` fall on.

    Spark combines the hashes to at most ``2 ** bits / 64`` words, so what
    reaches the driver and the tasks has the same size for any input.  A set
    bit may belong to another hash; callers follow up with an exact join.
    """
    place = F.col(column).bitwiseAND(F.lit((1 << bits) - 1))
    words = (df.where(F.col(column).isNotNull())
             .select(F.shiftright(place, 6).alias("word"),
                     F.expr(f"shiftleft(1L, cast({column} & 63 AS INT))").alias("bit"))
             .groupBy("word").agg(F.bit_or("bit").alias("mask")).toArrow())
    out = np.zeros((1 << bits) // 64, np.int64)
    out[words["word"].to_numpy()] = words["mask"].to_numpy()
    return out.view(np.uint64)


def in_filter(bitmap: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Which hashes fall on a set bit of a bitmap made by :func:`hash_filter`."""
    place = hashes & np.uint64(len(bitmap) * 64 - 1)
    return (bitmap[place >> np.uint64(6)] >> (place & np.uint64(63)) & np.uint64(1)).astype(bool)


def first_rows(df: DataFrame, group: str, order: list[str], most: int, parts: int = 64) -> DataFrame:
    """The first ``most`` rows of each group, with their ``rank``.

    Every group is first ranked in parts, so that a group with a large share
    of all rows is not ranked in one task.
    """
    for part in (F.spark_partition_id() % parts, F.lit(0)):
        rank = F.row_number().over(Window.partitionBy(group, "part").orderBy(*order))
        df = df.withColumn("part", part).withColumn("rank", rank).where(F.col("rank") <= most)
    return df.drop("part")


def components(links: DataFrame) -> DataFrame:
    """Connected components of undirected ``links`` (columns ``a`` and ``b``).

    Returns ``node, component`` for every linked node, the component being its
    smallest node.  Rounds of star contraction point each node at the smallest
    one next to it until nothing changes; the number of rounds grows with the
    logarithm of the longest path.
    """
    edges = saved(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                  .where("a > b").distinct())
    before = None
    while True:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"))
        large = (both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b"))
                 .where("a > b").distinct())
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(least, "a")
        seen, last = Observation(), edges
        edges = saved(
            small.select("a", F.col("m").alias("b"))
            .unionByName(small.where("b > m").select(F.col("b").alias("a"), F.col("m").alias("b")))
            .distinct()
            .observe(seen, F.count(F.lit(1)).alias("n"),
                     F.coalesce(F.sum(F.xxhash64("a", "b").cast("decimal(20,0)")), F.lit(0)).alias("s")))
        discard(last)
        now = (seen.get["n"], seen.get["s"])
        if now == before:
            break
        before = now
    ends = edges.groupBy("a").agg(F.min("b").alias("component")).withColumnRenamed("a", "node")
    return ends.unionByName(ends.select(F.col("component").alias("node"), "component").distinct())
