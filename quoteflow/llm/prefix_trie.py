"""The trie of conversation prefixes, built in sorted shards around a skeleton.

Every conversation is a path of turn digests.  Sampled paths split all of them
into ranges of about equal size, the shards.  A node can have members in two
shards only if it lies on a splitter's path, so the trie of the splitters, the
skeleton, is broadcast.  Each shard reads its paths in order and finishes all
other nodes by itself; for skeleton nodes it returns partial figures, which are
added up and then rolled up along the skeleton.

Copies of one conversation are dealt by their id, so any number of them spreads
over shards.
"""

from __future__ import annotations

import hashlib
import math
from bisect import bisect_right
from collections.abc import Iterator
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quoteflow.llm.tables import map_batches, saved
from quoteflow.session import ensure_workers_import_package

TURN_BYTES = 16  # of a turn's digest in a path
SHARD_TURNS = 2_000_000
SAMPLES_PER_SHARD = 8
SPLITTER_TURNS = 256  # longer splitter paths are cut, which bounds the skeleton
IDS_PER_PIECE = 100_000


def _common_turns(a: bytes, b: bytes) -> int:
    """Leading turns that two paths share."""
    depth, most = 0, min(len(a), len(b)) // TURN_BYTES
    while depth < most and a[depth * TURN_BYTES:(depth + 1) * TURN_BYTES] == b[depth * TURN_BYTES:(depth + 1) * TURN_BYTES]:
        depth += 1
    return depth


class Skeleton:
    """The trie of sorted splitters ``(path, conv_id)``.

    A node is named by the first splitter below it and its depth; in that
    order every node comes before the nodes under it.
    """

    def __init__(self, splitters: list[tuple[bytes, int]]):
        self.splitters = splitters
        self._names: list[list[int]] = []  # per splitter: the first splitter below each node of its path
        for i, (path, _) in enumerate(splitters):
            depths = len(path) // TURN_BYTES + 1
            shared = 1 + _common_turns(splitters[i - 1][0], path) if i else 0
            self._names.append([*(self._names[i - 1][:shared] if i else []), *[i] * (depths - shared)])

    def shard(self, path: bytes, conv_id: int) -> int:
        return bisect_right(self.splitters, (path, conv_id))

    def nodes_above(self, shard: int, path: bytes) -> list[int]:
        """Names of the skeleton nodes on ``path``, which lies in ``shard``, from the root down."""
        best: list[int] = []
        for i in (shard - 1, shard):  # the splitters around a path share most of it
            if 0 <= i < len(self.splitters):
                names = self._names[i][:1 + _common_turns(self.splitters[i][0], path)]
                best = max(best, names, key=len)
        return best

    def parent(self, splitter: int, depth: int) -> int | None:
        return self._names[splitter][depth - 1] if depth else None


@dataclass
class _Node:
    """An open node of the path being read."""

    depth: int
    size: int  # bytes of its last text
    splitter: int | None  # its name in the skeleton, if there
    conv_id: int
    n_convs: int = 0
    n_children: int = 0
    n_leaves: int = 0
    saved: int = 0
    ended: int = 0
    ends: list[int] = field(default_factory=list)
    digest: object = None
    waiting: list[list] = field(default_factory=list)  # finished children that still need this node's conv_id


_COLUMNS = ("splitter", "above", "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved",
            "size", "shard", "piece", "ends")
_SCHEMA = ("splitter int, above int, conv_id bigint, depth bigint, parent_conv_id bigint, n_convs bigint,"
           " n_children bigint, n_leaves bigint, saved bigint, size bigint, shard int, piece int, ends string")


class _ShardReader:
    """Turns the sorted paths of one shard into rows of nodes."""

    def __init__(self, skeleton: Skeleton, shard: int):
        self._skeleton, self._shard = skeleton, shard
        self._open: list[_Node] = []
        self._path = b""
        self.rows: list[list] = []

    def read(self, conv_id: int, path: bytes, sizes: list[int]) -> None:
        shared = 1 + _common_turns(self._path, path) if self._open else 0
        self._close(shared)
        if shared <= len(path) // TURN_BYTES:
            names = self._skeleton.nodes_above(self._shard, path)
            for depth in range(shared, len(path) // TURN_BYTES + 1):
                self._open.append(_Node(depth, sizes[depth - 1] if depth else 0,
                                        names[depth] if depth < len(names) else None, conv_id))
        self._path = path
        node = self._open[-1]
        node.n_convs += 1
        node.conv_id = min(node.conv_id, conv_id)
        node.ends.append(conv_id)
        if len(node.ends) == IDS_PER_PIECE:
            self._flush(node)

    def finish(self) -> None:
        self._close(0)

    def _flush(self, node: _Node) -> None:
        """Digest the ids that ended at a node, or pass them on if other shards have more."""
        if not node.ends:
            return
        text = ",".join(map(str, node.ends))
        if node.splitter is not None:
            self.rows.append([node.splitter, None, None, node.depth, *[None] * 6, self._shard, node.ended, text])
        else:
            node.digest = node.digest or hashlib.sha256()
            node.digest.update((("," if node.ended else "") + text).encode())
        node.ended += 1
        node.ends = []

    def _close(self, kept: int) -> None:
        while len(self._open) > kept:
            node = self._open.pop()
            self._flush(node)
            above = self._open[-1] if self._open else None
            if above:
                above.n_convs += node.n_convs
                above.conv_id = min(above.conv_id, node.conv_id)
            for row in node.waiting:
                row[4] = node.conv_id
                self.rows.append(row)
            if node.splitter is not None:
                self.rows.append([node.splitter, None, node.conv_id, node.depth, None, node.n_convs, node.n_children,
                                  node.n_leaves, node.saved, node.size, self._shard, None, None])
                continue
            leaves = node.n_leaves or 1
            spared = node.saved + (node.n_convs - 1) * node.size
            digest = (node.digest or hashlib.sha256()).hexdigest()
            row = [None, above.splitter if above else None, node.conv_id, node.depth, None, node.n_convs,
                   node.n_children, leaves, spared, node.size, self._shard, None, digest]
            if above:
                above.n_children += 1
                above.n_leaves += leaves
                above.saved += spared
            (self.rows if above is None or above.splitter is not None else above.waiting).append(row)


def _read_shards(skeleton):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reader, current = None, None
        schema = pa.schema([(c, pa.string() if c == "ends" else pa.int32() if c in ("splitter", "above", "shard", "piece")
                             else pa.int64()) for c in _COLUMNS])

        def rows(done):
            columns = list(zip(*done)) or [[]] * len(schema)
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, schema.types)], schema=schema)

        for batch in batches:
            for shard, conv_id, path, sizes in zip(*(c.to_pylist() for c in batch.columns)):
                if shard != current:
                    if reader:
                        reader.finish()
                        yield rows(reader.rows)
                    reader, current = _ShardReader(skeleton.value, shard), shard
                reader.read(conv_id, path, sizes)
            if reader and reader.rows:
                yield rows(reader.rows)
                reader.rows = []
        if reader:
            reader.finish()
            yield rows(reader.rows)
    return run


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """SHA-256 of the pieces of each node, read in order, so that no list of ids is held whole."""
    current, digest = None, None

    def row():
        return pa.RecordBatch.from_pylist([{"splitter": current[0], "depth": current[1], "ends": digest.hexdigest()}],
                                          pa.schema([("splitter", pa.int32()), ("depth", pa.int64()), ("ends", pa.string())]))

    for batch in batches:
        for splitter, depth, text in zip(*(batch.column(c).to_pylist() for c in ("splitter", "depth", "ends"))):
            if (splitter, depth) != current:
                if current:
                    yield row()
                current, digest = (splitter, depth), hashlib.sha256()
            else:
                digest.update(b",")
            digest.update(text.encode())
    if current:
        yield row()


def conversation_paths(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """Each conversation as ``conv_id, path, sizes``: the digests of its turns, joined, and the bytes of their texts."""
    role, text = (F.coalesce(F.col(c), F.lit("")) for c in ("role", "text"))
    named = F.concat(F.length(role).cast("string"), F.lit(":"), role, text)
    rows = turns.where("conv_id IS NOT NULL").select(F.col("conv_id").cast("bigint").alias("conv_id"), F.struct(
        F.col("turn").cast("bigint").alias("turn"), role.alias("role"), F.unhex(F.md5(named)).alias("digest"),
        F.octet_length(text).cast("bigint").alias("size")).alias("at"))
    if conversations is not None:
        ids = conversations.where("conv_id IS NOT NULL").select(F.col("conv_id").cast("bigint").alias("conv_id"))
        rows = rows.unionByName(ids.withColumn("at", F.lit(None).cast(rows.schema["at"].dataType)))
    in_order = rows.groupBy("conv_id").agg(F.sort_array(F.collect_list("at")).alias("turns"))
    joined = F.unhex(F.array_join(F.transform("turns.digest", F.hex), ""))
    return in_order.select("conv_id", joined.alias("path"), F.col("turns.size").alias("sizes"))


def _splitters(paths: DataFrame, shard_turns: int) -> list[tuple[bytes, int]]:
    """Paths that cut the table into shards of about ``shard_turns`` turns.

    They come from a sample in which longer paths are likelier.  A cut path
    splits as well as a whole one, so its length is limited.
    """
    weight = F.size("sizes") + 1
    total = paths.agg(F.sum(weight)).first()[0] or 0
    shards = math.ceil(total / shard_turns)
    if shards < 2:
        return []
    chance = weight * (SAMPLES_PER_SHARD * shards / total)
    place = F.pmod(F.xxhash64("conv_id"), F.lit(1 << 30)) / float(1 << 30)
    whole = F.size("sizes") <= SPLITTER_TURNS
    sample = paths.where(place < chance).select(
        F.expr(f"substring(path, 1, {SPLITTER_TURNS * TURN_BYTES})").alias("path"),
        F.when(whole, F.col("conv_id")).otherwise(-(1 << 63)).alias("conv_id"))
    found = sorted({(bytes(r.path), r.conv_id) for r in sample.collect()})
    return found[SAMPLES_PER_SHARD // 2::SAMPLES_PER_SHARD]


def _skeleton_rows(skeleton: Skeleton, partial: DataFrame) -> list[tuple]:
    """Whole figures of the skeleton's nodes: ``splitter, depth, conv_id, parent_conv_id`` and counts.

    There is at most one node per turn of a splitter path.
    """
    added = partial.groupBy("splitter", "depth").agg(
        F.min("conv_id").alias("conv_id"), F.max("size").alias("size"),
        *(F.sum(c).alias(c) for c in ("n_convs", "n_children", "n_leaves", "saved")))
    nodes = {(r.splitter, r.depth): r.asDict() for r in added.collect()}
    for (splitter, depth), node in sorted(nodes.items(), reverse=True):
        node["n_leaves"] = node["n_leaves"] or 1
        node["saved"] += (node["n_convs"] - 1) * node["size"]
        if depth:
            above = nodes[skeleton.parent(splitter, depth), depth - 1]
            above["n_children"] += 1
            above["n_leaves"] += node["n_leaves"]
            above["saved"] += node["saved"]
            node["parent"] = above
    return [(s, d, n["conv_id"], n["parent"]["conv_id"] if d else None, n["n_convs"], n["n_children"], n["n_leaves"],
             n["saved"]) for (s, d), n in nodes.items()]


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None, shard_turns: int = SHARD_TURNS) -> DataFrame:
    """Every distinct beginning of a conversation, with what sharing it would spare.

    ``turns`` has ``conv_id, turn, role, text``; ``conversations`` may list
    further ``conv_id`` values, for conversations without turns.  A node
    stands for the first ``depth`` turns, from the root at depth 0, and is
    named by ``conv_id``, its smallest member.  Returns ``conv_id, depth,
    parent_conv_id, n_convs`` (members), ``n_children, n_leaves`` (childless
    nodes in its subtree), ``saved_bytes`` (text bytes not stored again if
    all nodes of the subtree are kept once) and ``ends_sha256`` (of the ids of
    members that end here, in ascending order, joined by commas).

    Turns are ordered by number, nulls first, then by role and digest; null
    roles and texts count as empty, and repeated rows are turns of their own.
    Turns without a conversation id are left out.  Without conversations
    there are no nodes.  Other columns are ignored.  Turns are compared by
    128-bit digests, and one row holds a conversation's digests, not its text.
    """
    spark = turns.sparkSession
    ensure_workers_import_package(spark)
    paths = saved(conversation_paths(turns, conversations))
    skeleton = Skeleton(_splitters(paths, shard_turns))
    shared = spark.sparkContext.broadcast(skeleton)

    def deal(batch):
        shards = [shared.value.shard(p, c) for c, p in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist())]
        yield pa.RecordBatch.from_arrays([pa.array(shards, pa.int32()), *batch.columns],
                                         names=["shard", "conv_id", "path", "sizes"])

    dealt = map_batches(paths, deal, "shard int, conv_id bigint, path binary, sizes array<bigint>")
    rows = saved(dealt.repartition(len(skeleton.splitters) + 1, "shard")
                 .sortWithinPartitions("shard", "path", "conv_id").mapInArrow(_read_shards(shared), _SCHEMA))
    figures = ["n_convs", "n_children", "n_leaves", F.col("saved").alias("saved_bytes")]
    local = rows.where("splitter IS NULL")
    if not skeleton.splitters:
        return local.select("conv_id", "depth", "parent_conv_id", *figures, F.col("ends").alias("ends_sha256"))

    upper = spark.createDataFrame(
        _skeleton_rows(skeleton, rows.where("splitter IS NOT NULL AND ends IS NULL")),
        "splitter int, depth bigint, conv_id bigint, parent_conv_id bigint, n_convs bigint, n_children bigint,"
        " n_leaves bigint, saved bigint")
    digests = (rows.where("splitter IS NOT NULL AND ends IS NOT NULL").select("splitter", "depth", "shard", "piece", "ends")
               .repartition("splitter", "depth").sortWithinPartitions("splitter", "depth", "shard", "piece")
               .mapInArrow(_digests, "splitter int, depth bigint, ends string"))
    nothing = F.lit(hashlib.sha256().hexdigest())
    top = upper.join(digests, ["splitter", "depth"], "left").select(
        "conv_id", "depth", "parent_conv_id", *figures, F.coalesce("ends", nothing).alias("ends_sha256"))
    parents = upper.select(F.col("splitter").alias("above"), (F.col("depth") + 1).alias("depth"),
                           F.col("conv_id").alias("above_conv_id"))
    return top.unionByName(local.join(parents, ["above", "depth"], "left").select(
        "conv_id", "depth", F.coalesce("parent_conv_id", "above_conv_id").alias("parent_conv_id"), *figures,
        F.col("ends").alias("ends_sha256")))
