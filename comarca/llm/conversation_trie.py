"""The turns that conversations begin with in common, as a trie.

A node stands for a sequence of turns that at least one conversation starts with. The
conversations are dealt out by the order of their turns, so a task gets neighbours and builds
a double-array trie of them. A node can reach into other tasks only if it lies on the first or
the last path of its task. These few upper nodes are merged over all tasks; every other one is
complete where it was found.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F
from pyspark.sql import types as T

from comarca.llm.arrow import encode_slices
from comarca.session import ensure_checkpoint_dir

TURN_BYTES = 20  # of a turn in a path: 16 for its digest, 4 for the length of its text
TURNS_PER_TASK = 1 << 19
TRIES = 64  # places tried for the children of a node before they go to the end of the arrays
ROWS = 1 << 16  # nodes returned at a time
COUNTS = ["n_convs", "n_children", "n_leaves", "saved_tokens"]


class DoubleArray:
    """Child of a node by turn id: at ``base[node] + turn``, if ``check`` there names the node. Node 0 is the root."""

    def __init__(self, turns: int):
        self.base, self.check = np.zeros(turns + 1, np.int64), np.full(turns + 1, -1)
        self.check[0], self.first_free, self.end = 0, turns + 1, turns + 1

    def add(self, parents: np.ndarray, turns: np.ndarray) -> None:
        """Add children that are not there yet; those of one parent stand next to each other."""
        if not len(parents):
            return
        heads = np.flatnonzero(np.append(True, np.diff(parents) != 0))
        sizes = np.diff(np.append(heads, len(parents)))
        # Most turns have one parent only: their own id is a place that nobody else wants.
        alone = np.zeros(len(turns), bool)
        alone[np.unique(turns, return_index=True)[1]] = True
        direct = np.logical_and.reduceat(alone & (self.check[turns + 1] < 0), heads)
        self.base[parents[heads[direct]]] = 1
        self.check[turns[np.repeat(direct, sizes)] + 1] = parents[np.repeat(direct, sizes)]
        single = heads[~direct & (sizes == 1)]
        self.reserve(self.end + len(single))
        self.base[parents[single]] = self.end + np.arange(len(single)) - turns[single]
        self.check[self.end : self.end + len(single)] = parents[single]
        self.end += len(single)
        for head, size in zip(heads[~direct & (sizes > 1)], sizes[~direct & (sizes > 1)]):
            self.fit(parents[head], turns[head : head + size])

    def fit(self, parent: int, turns: np.ndarray) -> None:
        """Put children where their places are all free, near the first free one or else at the end."""
        least, span = turns.min(), int(np.ptp(turns)) + 1
        self.reserve(self.end + TRIES + span)
        while self.check[self.first_free] >= 0:
            self.first_free += 1
        starts = self.first_free + np.arange(TRIES)
        free = (self.check[starts[:, None] + (turns - least)] < 0).all(1)
        start = int(starts[free.argmax()]) if free.any() else self.end
        self.base[parent] = start - least
        self.check[start + turns - least] = parent
        self.end = max(self.end, start + span)

    def reserve(self, size: int) -> None:
        if size >= len(self.check):
            more = size + size // 2 - len(self.check) + 1
            self.base = np.append(self.base, np.zeros(more, np.int64))
            self.check = np.append(self.check, np.full(more, -1))

    def step(self, nodes: np.ndarray, turns: np.ndarray) -> np.ndarray:
        """The children that the nodes have for these turns, which must exist."""
        found = self.base[nodes] + turns
        if (self.check[found] != nodes).any():
            raise KeyError("a turn is not in the trie")
        return found


def common_turns(turns: np.ndarray, at: np.ndarray) -> np.ndarray:
    """For each sequence, the number of turns it begins with like the one before it."""
    length = np.diff(at)
    own = np.repeat(np.arange(len(length)), length)
    depth = np.arange(len(turns)) - at[own]
    before = at[np.maximum(own - 1, 0)] + depth
    equal = (own > 0) & (before < at[own]) & (turns[np.minimum(before, len(turns) - 1)] == turns)
    common, other = length.copy(), np.flatnonzero(~equal)
    np.minimum.at(common, own[other], depth[other])
    return common


def task_nodes(ids: pa.Array, paths: pa.BinaryArray, task: int) -> list[dict[str, pa.Array]]:
    """The complete nodes of a task's conversations, and its share of the nodes on its first and last path.

    The conversations come in the order of their paths and ids.
    """
    size = pc.binary_length(paths).to_numpy() // TURN_BYTES
    at, data = np.concatenate([[0], np.cumsum(size)]), np.frombuffer(b"".join(paths.to_pylist()), np.uint8)
    turns, _ = encode_slices(data, np.arange(at[-1] + 1) * TURN_BYTES)
    letters = data.reshape(-1, TURN_BYTES)[:, -4:].copy().view(">u4").ravel().astype(np.int64)
    common, trie = common_turns(turns, at), DoubleArray(int(turns.max(initial=-1)) + 1)
    # Level by level: new turns are added, then every conversation moves on to its next node.
    node, path, levels = np.zeros(len(size), np.int64), np.zeros(len(turns), np.int64), []
    rows = np.flatnonzero(size > 0)
    while len(rows):
        depth = len(levels)
        place = at[rows] + depth
        new = common[rows] <= depth
        trie.add(node[rows[new]], turns[place[new]])
        node[rows] = path[place] = trie.step(node[rows], turns[place])
        levels.append(node[rows[new]])
        rows = rows[size[rows] > depth + 1]

    spots = len(trie.check)
    order = pc.sort_indices(ids).to_numpy()
    rank = np.empty(len(ids), np.int64)
    rank[order] = np.arange(len(ids))
    first = np.full(spots, len(ids))
    np.minimum.at(first, path, np.repeat(rank, size))
    first[0] = 0
    n_convs = np.bincount(path, minlength=spots)
    n_convs[0], chars = len(ids), np.zeros(spots, np.int64)
    chars[path] = letters
    nodes = np.concatenate([np.zeros(0, np.int64), *levels])
    upper = np.zeros(spots, bool)
    upper[0] = upper[path[: at[1]]] = upper[path[at[-2] :]] = True
    # What an upper node itself adds is known only when all tasks are merged.
    lower = nodes[~upper[nodes]]
    n_children = np.bincount(trie.check[lower], minlength=spots)
    n_leaves, saved = np.zeros(spots, np.int64), np.zeros(spots, np.int64)
    n_leaves[lower] = n_children[lower] == 0
    saved[lower] = (n_convs[lower] - 1) * chars[lower]
    for level in reversed(levels):
        np.add.at(n_leaves, trie.check[level], n_leaves[level])
        np.add.at(saved, trie.check[level], saved[level])
    depth_of = np.zeros(spots, np.int64)
    depth_of[nodes] = np.repeat(np.arange(1, len(levels) + 1), [len(x) for x in levels])

    names, ends = pc.cast(ids, pa.string()).to_pylist(), {}
    for end, group in groupby(range(len(names)), node.tolist().__getitem__):
        ends[end] = ",".join(names[i] for i in group)

    def described(spot: np.ndarray, counted: np.ndarray) -> dict[str, pa.Array]:
        values = zip(COUNTS, (n_convs, n_children, n_leaves, saved))
        return {"id": ids.take(pa.array(order[first[spot]])), "depth": pa.array(depth_of[spot])} | {c: pa.array(np.where(counted, v[spot], 0)) for c, v in values}

    parent = trie.check[lower]
    none, digests = digest(""), [digest(ends[s]) if s in ends else None for s in lower.tolist()]
    below = described(lower, np.ones(len(lower), bool)) | {
        "parent_id": pc.if_else(pa.array(upper[parent]), pa.nulls(len(lower), ids.type), ids.take(pa.array(order[first[parent]]))),
        "ends_sha256": pa.array([d or none for d in digests], pa.string()),
    }
    keys, upper_rows = {0: digest("")}, []
    for side, i in enumerate((0, len(size) - 1)):
        running, seen = hashlib.sha256(), set(keys) - {0} if side else set()
        upper_rows.append((0, None, 2 * task + side, side == 0))
        last = keys[0]
        for spot, turn in zip(path[at[i] : at[i + 1]].tolist(), range(at[i], at[i + 1])):
            running.update(data[turn * TURN_BYTES : (turn + 1) * TURN_BYTES])
            keys[spot] = running.hexdigest()
            upper_rows.append((spot, last, 2 * task + side, spot not in seen))
            last = keys[spot]
    spot, above, chain, counted = zip(*upper_rows)
    shared = described(np.array(spot), np.array(counted)) | {
        "key": pa.array([keys[s] for s in spot]),
        "parent_key": pa.array(above, pa.string()),
        "chain": pa.array(chain),
        "chars": pa.array(chars[list(spot)]),
        "ends": pa.array([ends.get(s) if c else None for s, c in zip(spot, counted)], pa.string()),
    }
    below["parent_key"] = pa.array([keys[p] if u else None for p, u in zip(parent.tolist(), upper[parent].tolist())], pa.string())
    return [below, shared]


def digest(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def turn_paths(turns: DataFrame, everyone: DataFrame | None, id_col: str, turn_col: str, role_col: str, text_col: str) -> DataFrame:
    """One row per conversation: ``id``, and ``path``, its turns in order with ``TURN_BYTES`` each."""
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit("")) for c in (role_col, text_col))
    record = F.concat(F.md5(F.concat(F.length(role).cast("string"), F.lit(":"), role, text)), F.lpad(F.hex(F.length(text)), 8, "0"))
    rows = turns.select(F.col(id_col).alias("id"), F.struct(F.col(turn_col).alias("turn"), record.alias("record")).alias("turn"))
    if everyone is not None:
        rows = rows.unionByName(everyone.select(F.col(id_col).alias("id")), allowMissingColumns=True)
    ordered = F.array_sort(F.collect_list("turn"))
    path = F.unhex(F.array_join(F.transform(ordered, lambda t: t["record"]), ""))
    return rows.where(F.col("id").isNotNull()).groupBy("id").agg(path.alias("path"))


def joined_digests(ends: DataFrame) -> DataFrame:
    """Digest of the comma-joined ``ends`` of every ``key`` in the order of ``chain``, one piece at a time."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, running = None, None
        for batch in batches:
            done = []
            for own, _, part in zip(*(c.to_pylist() for c in batch.columns)):
                if own != key:
                    if key is not None:
                        done.append((key, running.hexdigest()))
                    key, running = own, hashlib.sha256(part.encode())
                else:
                    running.update(f",{part}".encode())
            yield pa.RecordBatch.from_pylist([{"key": k, "ends_sha256": d} for k, d in done], schema)
        if key is not None:
            yield pa.RecordBatch.from_pylist([{"key": key, "ends_sha256": running.hexdigest()}], schema)

    schema = pa.schema([("key", pa.string()), ("ends_sha256", pa.string())])
    ends = ends.where(F.col("ends").isNotNull()).select("key", "chain", "ends")
    return ends.repartition("key").sortWithinPartitions("key", "chain").mapInArrow(run, "key string, ends_sha256 string")


def merged_nodes(shared: DataFrame) -> DataFrame:
    """The upper nodes, from what every task knows about them.

    Each is counted on one of the paths it lies on, and from there in all nodes above it.
    """
    sums = [F.sum(c).alias(c) for c in COUNTS]
    nodes = shared.groupBy("key").agg(
        F.min("id").alias("id"), F.min("depth").alias("depth"), F.max("parent_key").alias("parent_key"),
        F.max("chars").alias("chars"), F.min("chain").alias("chain"), *sums,
    )
    upper_children = nodes.groupBy(F.col("parent_key").alias("key")).agg(F.count("*").alias("more"))
    nodes = nodes.join(upper_children, "key", "left").withColumn("n_children", F.col("n_children") + F.coalesce("more", F.lit(0)))
    nodes = nodes.withColumn("leaf", (F.col("n_children") == 0).cast("long")).withColumn("own", (F.col("n_convs") - 1) * F.col("chars"))
    below = W.partitionBy("chain").orderBy(F.desc("depth")).rowsBetween(W.unboundedPreceding, 0)
    paths = shared.select("key", "chain", "depth").join(nodes.select("key", "chain", "leaf", "own"), ["key", "chain"], "left")
    paths = paths.select("key", F.sum("leaf").over(below).alias("leaves"), F.sum("own").over(below).alias("saved"))
    added = paths.groupBy("key").agg(F.sum("leaves").alias("leaves"), F.sum("saved").alias("saved"))
    nodes = nodes.join(added, "key").join(joined_digests(shared), "key", "left")
    return nodes.select(
        "key", "parent_key", "id", "depth", "n_convs", "n_children",
        (F.col("n_leaves") + F.coalesce("leaves", F.lit(0))).alias("n_leaves"),
        (F.col("saved_tokens") + F.coalesce("saved", F.lit(0))).alias("saved_tokens"),
        F.coalesce("ends_sha256", F.lit(digest(""))).alias("ends_sha256"),
    )


def prefix_nodes(
    turns: DataFrame,
    everyone: DataFrame | None = None,
    turns_per_task: int = TURNS_PER_TASK,
    id_col: str = "conv_id",
    turn_col: str = "turn",
    role_col: str = "role",
    text_col: str = "text",
) -> DataFrame:
    """The trie of all conversations: one row per node.

    ``turns`` has a row per turn; ``everyone`` may name further conversations, which have none.
    Turns are ordered by ``turn_col`` (nulls first, then by role and text, as their digests fall)
    and are equal if role and text are; null counts as empty. Rows with a null id are left
    out, repeated rows are turns of their own, other columns are not read, and without any
    conversation there is no node.

    Returns the id column, the smallest id of the conversations that begin with the node's turns;
    ``depth``, their number, 0 for the root; ``parent_`` and the id column, that of the node
    above; ``n_convs``; ``n_children``; ``n_leaves``, the childless nodes below it, itself included;
    ``saved_tokens``, the code points that need not be processed again if every turn below or at the node is
    processed once for all conversations that share it; and ``ends_sha256``, the digest of the
    ids of the conversations that end here, ascending and comma-joined.

    A task holds the digests of about ``turns_per_task`` turns, or of a single longer conversation,
    and no text.
    """
    spark = turns.sparkSession
    ensure_checkpoint_dir(spark)
    paths = turn_paths(turns, everyone, id_col, turn_col, role_col, text_col).checkpoint()
    id_type = paths.schema["id"].dataType
    tasks = -(-(paths.agg(F.sum(F.octet_length("path"))).first()[0] or 0) // (TURN_BYTES * turns_per_task)) or 1
    longs = ["depth", *COUNTS, "chain", "chars"]
    texts = ["ends_sha256", "key", "parent_key", "ends"]
    fields = [("id", id_type), ("parent_id", id_type), *[(c, T.LongType()) for c in longs], *[(c, T.StringType()) for c in texts]]
    schema = T.StructType([T.StructField(*f) for f in fields])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = [b for b in batches if b.num_rows]
        if not parts:
            return
        table = pa.Table.from_batches(parts).combine_chunks()
        ids, own = (table.column(c).combine_chunks() for c in ("id", "path"))
        kinds = {"id": ids.type, "parent_id": ids.type} | {c: pa.int64() for c in longs} | {c: pa.string() for c in texts}
        for columns in task_nodes(ids, own, TaskContext.get().partitionId()):
            size = len(columns["id"])
            rows = pa.RecordBatch.from_arrays([columns.get(c, pa.nulls(size, kinds[c])).cast(kinds[c]) for c in kinds], names=list(kinds))
            yield from (rows.slice(i, ROWS) for i in range(0, size, ROWS))

    found = paths.repartitionByRange(tasks, "path", "id").sortWithinPartitions("path", "id").mapInArrow(run, schema).checkpoint()
    upper = merged_nodes(found.where(F.col("key").isNotNull())).checkpoint()
    lower = found.where(F.col("key").isNull())
    # Nodes right below an upper one learn its conversation now.
    columns = ["id", "depth", "parent_id", *COUNTS, "ends_sha256"]
    names = upper.select(F.col("key").alias("parent_key"), F.col("id").alias("upper_id"))
    top = lower.where(F.col("parent_key").isNotNull()).select("parent_key", *columns)
    top = top.unionByName(upper.select("parent_key", *[c for c in columns if c != "parent_id"]), allowMissingColumns=True)
    top = top.join(names, "parent_key", "left").withColumn("parent_id", F.col("upper_id"))
    nodes = lower.where(F.col("parent_key").isNull()).select(columns).unionByName(top.select(columns))
    return nodes.withColumnsRenamed({"id": id_col, "parent_id": f"parent_{id_col}"})
