"""The trie of conversations that begin alike, and the tokens a prefix cache saves.

Distinct conversations are sorted by their turns and cut into shards. A shard
writes its trie as balanced parentheses, one pair for each node, with the
lowest excess of every block of parentheses in a tree above them. The closing
parenthesis of a node then bounds its subtree, over which counts are
differences of running sums. Neighbouring shards share only the path between
them; its nodes are added up afterwards.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillstar.llm.scratch import settle
from tillstar.session import ensure_checkpoint_dir

WORD = r"[^\x20\x09-\x0D]+"
#: Turns whose trie is built at once.
SHARD = 1 << 19

PATH = "array<struct<a:bigint,b:bigint,words:bigint>>"
NODE = (
    "key binary, parent_key binary, conv_id long, depth long, parent_conv_id long, "
    "n_convs long, n_children long, n_leaves long, saved_tokens long, ends string"
)


class Parentheses:
    """A balanced sequence, searched by the lowest excess of its blocks."""

    BLOCK = 64

    def __init__(self, opening: np.ndarray):
        excess = np.cumsum(np.where(opening, 1, -1), dtype=np.int32)
        blocks = 1 << max(0, -(-len(excess) // self.BLOCK) - 1).bit_length()
        high = np.iinfo(np.int32).max
        self.excess = np.full(blocks * self.BLOCK, high, np.int32)
        self.excess[: len(excess)] = excess
        #: The lowest excess of each block, of each two blocks, of each four and so on.
        self.lowest = [self.excess.reshape(blocks, -1).min(axis=1)]
        while len(self.lowest[-1]) > 1:
            self.lowest.append(self.lowest[-1].reshape(-1, 2).min(axis=1))

    def _first_in_block(self, block: np.ndarray, after: np.ndarray, want: np.ndarray) -> np.ndarray:
        """Place in each block of the first excess up to ``want`` past ``after``, or -1."""
        out = np.empty(len(block), np.int64)
        rows, places = self.excess.reshape(-1, self.BLOCK), np.arange(self.BLOCK)
        for at in range(0, len(block), 1 << 16):
            part = slice(at, at + (1 << 16))
            hit = (rows[block[part]] <= want[part, None]) & (places > after[part, None])
            out[part] = np.where(hit.any(axis=1), hit.argmax(axis=1), -1)
        return out

    def find_close(self, opens: np.ndarray) -> np.ndarray:
        """The place of the parenthesis that closes each of ``opens``."""
        want = self.excess[opens] - 1
        block, inside = np.divmod(opens, self.BLOCK)
        found = self._first_in_block(block, inside, want)
        far = np.flatnonzero(found < 0)
        # Up to the first subtree on the right that goes low enough, then down in it.
        node, level, low = block[far], np.zeros(len(far), np.int64), want[far]
        rising = np.arange(len(far))
        for i, lowest in enumerate(self.lowest[:-1]):
            at = node[rising]
            here = (at % 2 == 0) & (lowest[at | 1] <= low[rising])
            level[rising[here]] = i
            node[rising[here]] += 1
            rising = rising[~here]
            node[rising] //= 2
        for i in range(len(self.lowest) - 1, 0, -1):
            below = np.flatnonzero(level >= i)
            left = node[below] * 2
            node[below] = np.where(self.lowest[i - 1][left] <= low[below], left, left + 1)
        block[far] = node
        found[far] = self._first_in_block(node, np.full(len(far), -1), low)
        return block * self.BLOCK + found


def _least_between(values: np.ndarray, first: np.ndarray, last: np.ndarray) -> np.ndarray:
    """The least of ``values[first..last]`` for each pair of places."""
    out = np.empty(len(first), values.dtype)
    step = np.frexp((last - first + 1).astype(np.float64))[1] - 1
    for i in range(int(step.max()) + 1):
        at = np.flatnonzero(step == i)
        out[at] = np.minimum(values[first[at]], values[last[at] - (1 << i) + 1])
        values = np.minimum(values[: -(1 << i)], values[1 << i :]) if len(values) > 1 << i else values
    return out


class Shard:
    """Distinct paths in ascending order, each with its copies and where they end."""

    def __init__(self, batch: pa.Table):
        paths = batch["path"].combine_chunks()
        steps = paths.flatten()
        self.sizes = pc.list_value_length(paths).to_numpy(zero_copy_only=False).astype(np.int64)
        self.starts = np.cumsum(self.sizes) - self.sizes
        self.steps = np.stack([steps.field(i).to_numpy(zero_copy_only=False) for i in range(3)], axis=1)
        self.conv_id, self.copies = (batch[name].to_numpy().astype(np.int64) for name in ("conv_id", "copies"))
        self.ends = batch["ends"]

    def path(self, i: int) -> np.ndarray:
        return self.steps[self.starts[i] : self.starts[i] + self.sizes[i]]

    def shared(self) -> np.ndarray:
        """Turns that each path has in common with the one before it."""
        out = np.zeros(len(self.sizes), np.int64)
        size = np.minimum(self.sizes[1:], self.sizes[:-1])
        some = np.flatnonzero(size)
        size = size[some]
        if len(some):
            begins = np.cumsum(size) - size
            place = np.arange(size.sum()) - np.repeat(begins, size)
            one, two = (np.repeat(self.starts[some + i], size) + place for i in (0, 1))
            differ = (self.steps[one] != self.steps[two]).any(axis=1)
            out[some + 1] = np.minimum.reduceat(np.where(differ, place, np.repeat(size, size)), begins)
        return out


def in_common(a: np.ndarray, b: np.ndarray) -> int:
    """How many turns two paths share from their start."""
    size = min(len(a), len(b))
    differ = (a[:size] != b[:size]).any(axis=1)
    return int(differ.argmax()) if differ.any() else size


def _keys(path: np.ndarray, upto: int) -> list[bytes]:
    """A name for each of the first nodes on a path, the same in every shard."""
    keys = [b"\0" * 16]
    for step in path[: max(upto, 0)]:
        keys.append(hashlib.blake2b(keys[-1] + step.tobytes(), digest_size=16).digest())
    return keys


def shard_nodes(shard: Shard, before: int, after: int) -> pa.RecordBatch:
    """The nodes of a shard, parents first.

    ``before`` and ``after`` tell how deep the first and last path are shared
    with the neighbouring shards, -1 without one. Nodes up to there get a
    ``key``, and what several shards count alike is counted by the first one.
    """
    common = shard.shared()
    new = shard.sizes - common
    n = int(new.sum()) + 1
    made_by = np.concatenate(([0], np.repeat(np.arange(len(new)), new)))
    first_new = np.cumsum(new) - new + 1
    depth = np.concatenate(([0], np.arange(1, n) - np.repeat(first_new - common - 1, new)))
    words = np.concatenate(([0], shard.steps[np.repeat(shard.starts, new) + depth[1:] - 1, 2]))
    end_of = first_new + new - 1

    # Between two paths all nodes close that the second one does not have.
    runs = np.empty(2 * len(new) + 2, np.int64)
    runs[0] = 1
    runs[1] = 0
    runs[2::2] = new
    runs[3::2] = np.append(shard.sizes[:-1] - common[1:], shard.sizes[-1] + 1)
    opening = np.repeat(np.arange(len(runs)) % 2 == 0, runs)
    opens = np.flatnonzero(opening)
    closes = Parentheses(opening).find_close(opens)
    upto = np.arange(n) + (closes - opens + 1) // 2

    on_first = np.arange(n) <= shard.sizes[0]
    owned = ~(on_first & (depth <= before))
    open_ended = (~owned) | ((upto == n) & (depth <= after))

    def in_subtree(values: np.ndarray) -> np.ndarray:
        running = np.concatenate(([0], np.cumsum(values)))
        return running[upto] - running[:-1]

    ending = np.zeros(n, np.int64)
    ending[end_of] = shard.copies
    n_convs = in_subtree(ending)
    leaf = closes == opens + 1
    if after >= shard.sizes[-1]:
        leaf[end_of[-1]] = False  # the next shard goes on below it
    last_path = np.where(upto < n, np.append(made_by, 0)[upto] - 1, len(new) - 1)
    conv_id = _least_between(shard.conv_id, made_by, last_path)

    # A path's first new node hangs on the latest node one level higher.
    parent = np.arange(-1, n - 1)
    branch = first_new[new > 0]
    by_depth = np.argsort(depth, kind="stable")
    places = np.searchsorted(depth[by_depth] * n + by_depth, (depth[branch] - 1) * n + branch)
    parent[branch] = by_depth[places - 1]
    children = np.bincount(parent[1:][owned[1:]], minlength=n)

    keys = np.full(n, None, object)
    for i, shared in ((0, before), (len(new) - 1, after)):
        named = _keys(shard.path(i), shared)[: shared + 1]
        on_path = np.arange(len(named)) if i == 0 else np.flatnonzero(upto == n)[: len(named)]
        keys[on_path] = np.fromiter(named, object, len(named))
    under_open = np.concatenate(([False], open_ended[parent[1:]]))
    ends = np.full(n, None, object)
    ends[end_of] = np.array(shard.ends.to_pylist(), object)
    parent_conv = pa.array(conv_id[parent], mask=under_open | (np.arange(n) == 0))
    columns = [
        pa.array(keys, pa.binary()),
        pa.array(np.where(under_open, keys[parent], None), pa.binary()),
        conv_id,
        depth,
        parent_conv,
        n_convs,
        children,
        in_subtree(leaf),
        in_subtree(words * (n_convs - owned)),
        pa.array(ends, pa.string()),
    ]
    names = [part.split()[0] for part in NODE.split(", ")]
    return pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names)


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row for each run of equal paths: its first id, size and the hash of its ids.

    The ids pass by in ascending order, so the largest group needs no memory.
    """
    group, first, copies, digest = None, None, 0, hashlib.sha256()
    for batch in batches:
        one, two, ids = (batch[name].to_numpy() for name in ("a", "b", "conv_id"))
        if not len(ids):
            continue
        begins = np.flatnonzero(np.concatenate(([True], (one[1:] != one[:-1]) | (two[1:] != two[:-1]))))
        out = []
        for begin, end in zip(begins.tolist(), [*begins[1:].tolist(), len(ids)]):
            listed = ",".join(map(str, ids[begin:end].tolist())).encode()
            if (one[begin], two[begin]) == group:
                digest.update(b"," + listed)
                copies += end - begin
            else:
                if group is not None:
                    out.append((first, copies, digest.hexdigest()))
                group, first, copies = (one[begin], two[begin]), int(ids[begin]), end - begin
                digest = hashlib.sha256(listed)
        yield pa.RecordBatch.from_pylist(
            [dict(zip(("conv_id", "copies", "ends"), row)) for row in out], pa.schema(_GROUP)
        )
    if group is not None:
        yield pa.RecordBatch.from_pylist([{"conv_id": first, "copies": copies, "ends": digest.hexdigest()}], pa.schema(_GROUP))


_GROUP = [("conv_id", pa.int64()), ("copies", pa.int64()), ("ends", pa.string())]


def _steps(column: pa.Array, i: int) -> np.ndarray:
    """One path of a column as an array of steps."""
    path = column.slice(i, 1).flatten()
    return np.stack([path.field(k).to_numpy(zero_copy_only=False) for k in range(3)], axis=1)


def _borders(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The first and the last path of a slice."""
    first = last = None
    for batch in batches:
        if batch.num_rows:
            first = batch.slice(0, 1) if first is None else first
            last = batch.slice(batch.num_rows - 1, 1)
    if first is not None:
        yield pa.RecordBatch.from_arrays([first["slice"], first["path"], last["path"]], ["slice", "first", "last"])


def _neighbours(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How many turns each slice's first and last path share with the slices next to it."""
    previous = None
    before = -1
    for batch in batches:
        for i in range(batch.num_rows):
            this = (batch["slice"][i].as_py(), _steps(batch["last"], i))
            shared = -1 if previous is None else in_common(previous[1], _steps(batch["first"], i))
            if previous is not None:
                yield pa.RecordBatch.from_pylist([{"slice": previous[0], "before": before, "after": shared}])
            previous, before = this, shared
    if previous is not None:
        yield pa.RecordBatch.from_pylist([{"slice": previous[0], "before": before, "after": -1}])


def _shards(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[Shard, int, int]]:
    """The rows of a slice in shards of bounded size, with the slice's borders."""
    held, turns = [], 0
    for batch in batches:
        if batch.num_rows:
            held.append(batch)
            turns += len(batch["path"].flatten()) + batch.num_rows
            if turns >= SHARD:
                yield Shard(pa.Table.from_batches(held)), batch["before"][0].as_py(), batch["after"][0].as_py()
                held, turns = [], 0
    if held:
        yield Shard(pa.Table.from_batches(held)), held[0]["before"][0].as_py(), held[0]["after"][0].as_py()


def _nodes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    waiting = None
    for shard, before, after in chain(_shards(batches), [(None, -1, -1)]):
        if waiting is not None:
            earlier, shared, outer = waiting
            common = outer if shard is None else in_common(earlier.path(-1), shard.path(0))
            nodes = shard_nodes(earlier, shared, common)
            for at in range(0, nodes.num_rows, 50_000):
                yield nodes.slice(at, 50_000)
            before = common
        waiting = (shard, before, after) if shard is not None else None


def conversation_paths(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """``conv_id`` and ``path``: two hashes and the number of words of each turn.

    Turns follow their number, null first; equal numbers follow role and hash.
    """
    role, text = (F.coalesce(c, F.lit("")) for c in ("role", "text"))
    step = F.struct(
        F.col("turn"),
        role.alias("role"),
        F.xxhash64(role, text).alias("a"),
        F.xxhash64(F.lit(1), text, role).alias("b"),
        F.regexp_count(text, F.lit(WORD)).cast("long").alias("words"),
    )
    rows = turns.select(F.col("conv_id").cast("long").alias("conv_id"), step.alias("step"))
    if conversations is not None:
        ids = conversations.select(F.col("conv_id").cast("long").alias("conv_id")).distinct()
        rows = rows.unionByName(ids, allowMissingColumns=True)
    in_order = F.sort_array(F.collect_list("step"))
    paths = rows.where("conv_id IS NOT NULL").groupBy("conv_id").agg(in_order.alias("steps"))
    return paths.select("conv_id", F.transform("steps", lambda s: F.struct(s.a, s.b, s.words)).cast(PATH).alias("path"))


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """The nodes of the trie of all conversations, with what a prefix cache saves.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``; more columns are
    ignored. ``conversations`` may name further ``conv_id`` that have no turns. A
    node is a distinct sequence of first turns; the root, without turns, is the
    start of all conversations. The result has for each node

    * ``conv_id``, the smallest of the conversations that begin with it, which
      with ``depth``, its number of turns, names the node;
    * ``parent_conv_id``, null for the root;
    * ``n_convs`` conversations, ``n_children`` and ``n_leaves`` below it;
    * ``saved_tokens``: words that need no second reading if every node of the
      subtree is read once;
    * ``ends_sha256``: hash of the ids, in order and comma-joined, of the
      conversations that end here.

    A null role or text is empty. Turns without a ``conv_id`` are passed over;
    repeated rows are turns of their own. Without conversations there is no node.
    Texts of any length become hashes before they are moved. The hashed turns of
    one conversation, about forty bytes each, must fit in a task.
    """
    spark = turns.sparkSession
    ensure_checkpoint_dir(spark)
    paths = settle(conversation_paths(turns, conversations), "conversation-paths")
    named = paths.select(F.xxhash64("path").alias("a"), F.xxhash64(F.lit(1), "path").alias("b"), "conv_id")
    groups = (
        named.repartition("a", "b").sortWithinPartitions("a", "b", "conv_id")
        .mapInArrow(_digests, "conv_id long, copies long, ends string")
    )
    # Of copies only one path is left, so no border falls between equal paths.
    slices = int(spark.conf.get("spark.sql.shuffle.partitions"))
    ordered = (
        paths.join(groups, "conv_id").repartitionByRange(slices, "path").sortWithinPartitions("path")
        .withColumn("slice", F.spark_partition_id().cast("long")).checkpoint()
    )
    # Two paths for each slice.
    borders = ordered.select("slice", "path").mapInArrow(_borders, f"slice long, first {PATH}, last {PATH}")
    neighbours = borders.repartition(1).sortWithinPartitions("slice").mapInArrow(_neighbours, "slice long, before long, after long")
    nodes = settle(ordered.join(F.broadcast(neighbours), "slice").mapInArrow(_nodes, NODE), "trie-nodes")

    def total(name: str) -> Column:
        return F.sum(name).alias(name)

    spine = nodes.where("key IS NOT NULL").groupBy("key").agg(
        F.min("parent_key").alias("parent_key"),
        F.min("conv_id").alias("conv_id"),
        F.min("depth").alias("depth"),
        *map(total, ("n_convs", "n_children", "n_leaves", "saved_tokens")),
        F.max("ends").alias("ends"),
    )
    spine = settle(spine, "trie-spine")
    merged = nodes.where("key IS NULL").unionByName(spine, allowMissingColumns=True)
    above = spine.select(F.col("key").alias("parent_key"), F.col("conv_id").alias("above"))
    known = merged.where("parent_key IS NULL").withColumn("above", F.col("parent_conv_id"))
    looked_up = merged.where("parent_key IS NOT NULL").join(above, "parent_key")
    return known.unionByName(looked_up).select(
        "conv_id",
        "depth",
        F.col("above").alias("parent_conv_id"),
        "n_convs",
        "n_children",
        "n_leaves",
        "saved_tokens",
        F.coalesce("ends", F.lit(hashlib.sha256().hexdigest())).alias("ends_sha256"),
    )
