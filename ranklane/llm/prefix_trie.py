"""A trie of conversations by their first turns, from adaptive radix trees.

Every distinct turn has an id of fixed width, so a conversation is a string of
bytes, and conversations that begin alike have keys that begin alike. Distinct
keys are cut into ranges of their order, and each range is indexed by an adaptive
radix tree: nodes grow with their number of children, and bytes without a branch
are kept as one path. Only depths where a turn ends are nodes of the trie.

Most nodes lie inside one range. Those on the way to the first or the last key of
a range may go on in others; their shares are added up afterwards.
"""

from __future__ import annotations

import hashlib
from bisect import bisect_left
from collections.abc import Iterator
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ranklane.session import materialize

#: Bytes of a turn's id, the first of the SHA-256 of its role and text.
WIDTH = 16
#: Turns of distinct conversations that one tree holds.
TURNS_PER_TREE = 200_000


class Node:
    """An inner node of a radix tree: up to 16 children as a sorted list, up to 48 behind an index of bytes, or one slot per byte."""

    __slots__ = ("path", "value", "keys", "index", "children")

    def __init__(self, path: bytes, value: int = -1):
        self.path, self.value = path, value
        self.keys, self.index, self.children = bytearray(), None, []

    def get(self, byte: int) -> Node | None:
        if self.keys is not None:
            at = bisect_left(self.keys, byte)
            return self.children[at] if at < len(self.keys) and self.keys[at] == byte else None
        if self.index is not None:
            return self.children[self.index[byte]] if self.index[byte] < 48 else None
        return self.children[byte]

    def put(self, byte: int, child: Node) -> None:
        """Add or replace a child; a full node takes the next larger layout."""
        if self.keys is not None:
            at = bisect_left(self.keys, byte)
            if at < len(self.keys) and self.keys[at] == byte:
                self.children[at] = child
                return
            if len(self.keys) < 16:
                self.keys.insert(at, byte)
                self.children.insert(at, child)
                return
            self.index = bytearray([48]) * 256
            for k, b in enumerate(self.keys):
                self.index[b] = k
            self.keys = None
        if self.index is not None:
            if self.index[byte] < 48:
                self.children[self.index[byte]] = child
                return
            if len(self.children) < 48:
                self.index[byte] = len(self.children)
                self.children.append(child)
                return
            self.children = [self.children[k] if k < 48 else None for k in self.index]
            self.index = None
        self.children[byte] = child

    def all(self) -> list[Node]:
        return [c for c in self.children if c is not None]


class RadixTree:
    """Byte strings with a number each."""

    def __init__(self):
        self.root = Node(b"")

    def insert(self, key: bytes, value: int) -> None:
        node, at = self.root, 0
        while at < len(key):
            child = node.get(key[at])
            if child is None:
                node.put(key[at], Node(key[at:], value))
                return
            path = child.path
            if not key.startswith(path, at):
                same = next(k for k in range(len(path) + 1) if key[at + k : at + k + 1] != path[k : k + 1])
                fork = Node(path[:same])
                child.path = path[same:]
                fork.put(child.path[0], child)
                node.put(key[at], fork)
                child, path = fork, fork.path
            node, at = child, at + len(path)
        node.value = value


@dataclass
class Level:
    """The nodes of a trie where turns end, parents before children; ``value`` numbers the conversation that ends there."""

    depth: list[int] = field(default_factory=lambda: [0])
    parent: list[int] = field(default_factory=lambda: [-1])
    value: list[int] = field(default_factory=lambda: [-1])
    #: A conversation that passes through or ends at the node.
    some: list[int] = field(default_factory=lambda: [-1])

    @staticmethod
    def of(tree: RadixTree, width: int = WIDTH) -> Level:
        """Emit a node for every multiple of ``width`` bytes that a path of the tree passes."""
        out = Level()
        open_ = [(tree.root, 0, 0)]
        while open_:
            node, at, above = open_.pop()
            end = at + len(node.path)
            for depth in range(at // width + 1, end // width + 1):
                out.depth.append(depth)
                out.parent.append(above)
                out.value.append(-1)
                above = len(out.depth) - 1
            if node.value >= 0:
                out.value[above] = node.value
            open_ += [(c, end, above) for c in node.all()]
        out.some = list(out.value)
        for k in range(len(out.depth) - 1, 0, -1):
            if out.some[out.parent[k]] < 0:
                out.some[out.parent[k]] = out.some[k]
        return out


def turn_keys(df: DataFrame, conv_id: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text") -> DataFrame:
    """One row per conversation: ``conv_id`` and ``turns``, an array of each turn's ``id`` and the ``size`` of its text in bytes.

    Turns are ordered by number, null first; equal numbers by role, then by id. A null role or text is empty.
    Rows without ``conv_id`` belong to no conversation and are left out.
    """
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit("")) for c in (role, text))
    whole = F.sha2(F.concat(F.octet_length(role).cast("string"), F.lit(" "), role, text).cast("binary"), 256)
    turns = df.select(F.col(conv_id).alias("conv_id"), F.struct(F.col(turn).alias("turn"), role.alias("role"), F.unhex(F.substring(whole, 1, 2 * WIDTH)).alias("id"), F.octet_length(text).cast("long").alias("size")).alias("t"))
    return turns.filter("conv_id is not null").groupBy("conv_id").agg(F.transform(F.sort_array(F.collect_list("t")), lambda t: F.struct(t["id"].alias("id"), t["size"].alias("size"))).alias("turns"))


def _digest(key: Column) -> Column:
    return F.unhex(F.substring(F.sha2(key, 256), 1, 2 * WIDTH))


def distinct_conversations(keys: DataFrame) -> DataFrame:
    """``key``, ``sizes``, ``n_convs``, ``conv_id`` (the smallest) and ``ends_sha256`` of each distinct run of turns.

    The digest of all ids of equal conversations is taken from a sorted stream, so that a task holds one id at a time.
    """

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, first, n, sha = None, None, 0, None
        for batch in batches:
            done = []
            for h, conv_id in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                if h != last:
                    if last is not None:
                        done.append((last, first, n, sha.hexdigest()))
                    last, first, n, sha = h, conv_id, 0, hashlib.sha256()
                sha.update(f",{conv_id}".encode() if n else str(conv_id).encode())
                n += 1
            yield pa.RecordBatch.from_pylist([dict(zip(names, d)) for d in done], schema=schema)
        if last is not None:
            yield pa.RecordBatch.from_pylist([dict(zip(names, (last, first, n, sha.hexdigest())))], schema=schema)

    names = ["h", "conv_id", "n_convs", "ends_sha256"]
    schema = pa.schema(list(zip(names, (pa.binary(), pa.int64(), pa.int64(), pa.string()))))
    hashed = keys.select("conv_id", F.array_join(F.transform("turns", lambda t: F.hex(t["id"])), "").alias("key"), F.col("turns.size").alias("sizes"))
    hashed = materialize(hashed.select("conv_id", F.unhex("key").alias("key"), "sizes").withColumn("h", _digest(F.col("key"))), "trie_keys")
    ends = hashed.select("h", "conv_id").repartition("h").sortWithinPartitions("h", "conv_id").mapInArrow(digest, "h binary, conv_id long, n_convs long, ends_sha256 string")
    # The smallest id names the one row that has the key, so equal conversations are not sent again.
    return ends.join(hashed, ["h", "conv_id"]).drop("h")


def range_nodes(conversations: DataFrame) -> DataFrame:
    """The nodes of each range of keys: final ones, and shares of those on the way to its first or last key.

    Shares have a ``name`` (a hash of their turns) and a ``way``, and count only what lies under them inside the range and is final.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part = TaskContext.get().partitionId()
        tree, ids, ns, shas, sizes, ends = RadixTree(), [], [], [], [], []
        for batch in batches:
            for key, *rest in zip(*(c.to_pylist() for c in batch.columns)):
                tree.insert(key, len(ids))
                for column, x in zip((ids, ns, shas, sizes), rest):
                    column.append(x)
                ends = [*ends[:1], key]
        if not ids:
            return
        level = Level.of(tree)
        size = [sizes[c][d - 1] if d else 0 for c, d in zip(level.some, level.depth)]
        n, least, children, leaves, saved = ([x] * len(size) for x in (0, None, 0, 0, 0))
        on_way = _ways(level, [0, len(ids) - 1])
        for k in range(len(size) - 1, -1, -1):
            if (own := level.value[k]) >= 0:
                n[k] += ns[own]
                least[k] = ids[own] if least[k] is None else min(least[k], ids[own])
            if k not in on_way:
                leaves[k] = leaves[k] or 1
                saved[k] += (n[k] - 1) * size[k]
            if (up := level.parent[k]) >= 0:
                n[up] += n[k]
                least[up] = least[k] if least[up] is None else min(least[up], least[k])
                leaves[up] += leaves[k]
                saved[up] += saved[k]
                children[up] += k not in on_way
        names = _names(ends, on_way, level)
        rows = []
        for k in range(len(size)):
            up = level.parent[k]
            sha = shas[level.value[k]] if level.value[k] >= 0 else None
            above = names.get(up)
            row = (least[k], level.depth[k], None if up < 0 or above else least[up], n[k], children[k], leaves[k], saved[k], sha, size[k], part, above, names.get(k))
            for way in on_way.get(k, [None]):
                rows.append((*row, way))
                row = (None, level.depth[k], None, 0, 0, 0, 0, None, size[k], part, above, names.get(k))
            if len(rows) >= 20_000:
                yield told(rows)
                rows = []
        yield told(rows)

    fields = {"conv_id": "long", "depth": "long", "parent_conv_id": "long", "n_convs": "long", "n_children": "long", "n_leaves": "long", "saved_tokens": "long", "ends_sha256": "string", "size": "long", "part": "int", "above": "binary", "name": "binary", "way": "int"}
    kinds = {"long": pa.int64(), "int": pa.int32(), "string": pa.string(), "binary": pa.binary()}
    told = lambda rows: pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], kinds[t]) for i, t in enumerate(fields.values())], names=list(fields))
    return conversations.select("key", "conv_id", "n_convs", "ends_sha256", "sizes").mapInArrow(run, ", ".join(map(" ".join, fields.items())))


def _ways(level: Level, ends: list[int]) -> dict[int, list[int]]:
    """Nodes above the conversations ``ends``, each with the numbers of the ways it is on."""
    out: dict[int, list[int]] = {}
    for way, own in enumerate(ends):
        k = level.value.index(own)
        while k >= 0:
            out.setdefault(k, []).append(way)
            k = level.parent[k]
    return out


def _names(ends: list[bytes], on_way: dict[int, list[int]], level: Level) -> dict[int, bytes]:
    """Hashes of the turns from the root to each node on a way: equal nodes have equal names in every range."""
    hashes = []
    for key in (ends[0], ends[-1]):
        h, row = hashlib.sha256(), []
        for at in range(0, len(key) + 1, WIDTH):
            row.append(h.digest()[:WIDTH])
            h.update(key[at : at + WIDTH])
        hashes.append(row)
    return {k: hashes[ways[0]][level.depth[k]] for k, ways in on_way.items()}


def prefix_trie(keys: DataFrame, turns_per_tree: int = TURNS_PER_TREE) -> DataFrame:
    """A row per distinct run of first turns, from conversations as ``turn_keys`` gives them.

    ``conv_id`` (the smallest with these first turns), ``depth`` (their number),
    ``parent_conv_id``, ``n_convs``, ``n_children``, ``n_leaves`` (under the node
    or itself), ``saved_tokens`` (bytes of text that sharing saves, for the node
    and all below it) and ``ends_sha256`` (of the comma-joined ids of the
    conversations that end here, in ascending order).

    ``conv_id`` must be unique, as ``turn_keys`` makes it; other columns are not
    read. A conversation without turns ends at the root. Equal conversations are
    counted each. An empty table has no root. A conversation's turns must fit a
    row, at 24 bytes each.
    """
    distinct = materialize(distinct_conversations(keys), "trie_conversations")
    turns = distinct.agg(F.sum(F.size("sizes") + 1)).first()[0] or 0
    ranges = distinct.repartitionByRange(max(1, -(-turns // turns_per_tree)), "key").sortWithinPartitions("key")
    nodes = materialize(range_nodes(ranges), "trie_nodes")
    shares = nodes.filter("name is not null")
    total = shares.groupBy("name").agg(
        F.min("conv_id").alias("conv_id"), F.first("depth").alias("depth"), F.first("above").alias("above"), F.first("size").alias("size"), F.max("ends_sha256").alias("ends_sha256"),
        *[F.sum(c).alias(c) for c in ("n_convs", "n_children", "n_leaves", "saved_tokens")], F.min(F.struct("part", "way")).alias("home"),
    )
    below = total.filter("above is not null").groupBy(F.col("above").alias("name")).agg(F.count("*").alias("more"))
    total = materialize(total.join(below, "name", "left").withColumn("n_children", F.col("n_children") + F.coalesce("more", F.lit(0))).drop("more"), "trie_shared")
    # What shared nodes add to those above them: each adds once, on the first way that it is on.
    own = total.select("name", "home", F.when(F.col("n_children") == 0, 1).otherwise(0).alias("leaf"), ((F.col("n_convs") - 1) * F.col("size")).alias("saved"))
    ways = shares.select("name", "depth", F.struct("part", "way").alias("home0")).join(own, "name")
    at_home = F.col("home0") == F.col("home")
    down = Window.partitionBy("home0").orderBy(F.desc("depth"))
    added = ways.select("name", *[F.sum(F.when(at_home, F.col(c)).otherwise(0)).over(down).alias(c) for c in ("leaf", "saved")]).groupBy("name").agg(F.sum("leaf").alias("leaf"), F.sum("saved").alias("saved"))
    parents = total.select(F.col("name").alias("above"), F.col("conv_id").alias("parent"))
    shared = total.join(added, "name").join(parents, "above", "left").select(
        "conv_id", "depth", F.col("parent").alias("parent_conv_id"), "n_convs", "n_children", (F.col("n_leaves") + F.col("leaf")).alias("n_leaves"), (F.col("saved_tokens") + F.col("saved")).alias("saved_tokens"), "ends_sha256")
    # Nodes right under shared ones look their parent up among the few of their own range.
    near = shares.select("part", F.col("name").alias("above")).distinct().join(parents, "above")
    inner = nodes.filter("name is null").join(near, ["part", "above"], "left").withColumn("parent_conv_id", F.coalesce("parent", "parent_conv_id")).select(shared.columns)
    return shared.union(inner).withColumn("ends_sha256", F.coalesce("ends_sha256", F.sha2(F.lit("").cast("binary"), 256)))
