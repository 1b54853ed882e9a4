"""A prefix tree of conversations: which openings they share, and how much text that saves.

A conversation is a path of digests, one for each number of first turns. Tasks insert
theirs into z-fast tries, which hold only nodes where conversations part or end. A node
covers the depths from its parent's on to its own and is filed under the digest at one of
them, the one that the most powers of two divide. To find where a conversation leaves
the trie takes a binary search over such depths, so a few lookups however long it is. Spark then adds up the
tries: equal digests are one node of the tree. What belongs to a whole subtree is added
up from the conversations in it, each of which brings the nodes of which it is the first member.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b, sha256

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starlens.llm.batches import stored

#: Turns that a task inserts before it hands on a trie's nodes and begins a new one.
BATCH = 500_000


def build_prefix_tree(conversations: DataFrame, batch: int = BATCH) -> DataFrame:
    """One row per distinct run of first turns, the empty one included: its members are the conversations that begin with it.

    conversations: `conv_id` (whole numbers, distinct), `turns` (array of structs with `role` and
    `text`); other columns are ignored. A null role or text is an empty one, null turns are
    none; rows without an id are left out. Columns: `conv_id` (smallest member), `depth`
    (turns), `parent_conv_id`, `n_convs` (members), `n_children`, `n_leaves` (childless nodes
    from here down), `saved_chars` (from here down, what storing a node's last text once
    saves), `ends_sha256` (digest of the members that end here). No conversations, no rows.
    """
    paths = stored(find_paths(conversations), "paths")
    nodes = count_members(paths, batch)
    # A conversation is the first member of a node and of all that follow on its path.
    first = nodes.groupBy(F.col("least").alias("conv_id")).agg(F.min("depth").alias("own"), F.max_by(F.col("n_convs") == F.col("n_ends"), "depth").alias("leaf"))
    steps = paths.join(first, "conv_id", "left").select(
        F.posexplode("keys").alias("depth", "key"), F.coalesce(F.col("leaf").cast("int"), F.lit(0)).alias("leaf"), F.col("own").isNotNull().alias("owner"),
        "left", F.coalesce("own", F.size("keys")).alias("own"),
    )
    # Text left from the node on, less what the conversation is the first to bring.
    saved = F.greatest(F.get("left", F.col("depth")) - F.get("left", F.col("own")), F.lit(0))
    below = steps.groupBy("key").agg(F.sum("leaf").alias("n_leaves"), F.sum(saved).alias("saved_chars"), F.sum((F.col("owner") & (F.col("own") <= F.col("depth") + 1) & (F.col("depth") + 2 < F.size("left"))).cast("long")).alias("n_children"))
    parents = nodes.select(F.col("key").alias("parent"), F.col("least").alias("parent_conv_id"))
    found = nodes.join(below, "key").join(digest_ends(paths), "key", "left").join(parents, "parent", "left")
    return found.select(
        F.col("least").alias("conv_id"), "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_chars",
        F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256"),
    )


def find_paths(conversations: DataFrame) -> DataFrame:
    """`conv_id`, `keys` (digests of its first 0, 1, ... turns) and `left` (code points from that turn on)."""
    role, text = (lambda turn, name=name: F.coalesce(turn[name], F.lit("")) for name in ("role", "text"))
    digest = lambda turn: F.unhex(F.md5(F.concat(F.length(role(turn)).cast("string"), F.lit(":"), role(turn), text(turn))))
    none = F.array().cast("array<struct<digest:binary,size:int>>")
    turns = F.coalesce(F.transform("turns", lambda turn: F.struct(digest(turn).alias("digest"), F.length(text(turn)).alias("size"))), none)
    turns = conversations.where("conv_id is not null").select(F.col("conv_id").cast("long").alias("conv_id"), turns.alias("turns"))

    def chain(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in batches:
            keys, left = [], []
            for turns in part.column("turns").to_pylist():
                path, sizes = [bytes(16)], [0]
                for turn in turns:
                    path.append(blake2b(path[-1] + turn["digest"], digest_size=16).digest())
                for turn in reversed(turns):
                    sizes.append(sizes[-1] + turn["size"])
                keys.append(path)
                # The empty run of turns has no text of its own.
                left.append([sizes[-1], *reversed(sizes)])
            yield pa.RecordBatch.from_arrays([part.column("conv_id"), pa.array(keys, pa.list_(pa.binary())), pa.array(left, pa.list_(pa.int64()))], ["conv_id", "keys", "left"])

    return turns.mapInArrow(chain, "conv_id bigint, keys array<binary>, left array<bigint>")


def count_members(paths: DataFrame, batch: int) -> DataFrame:
    """All nodes: `key`, `parent` (its key), `depth`, `n_convs`, `n_ends` (members that end there) and `least` (smallest member)."""

    def insert(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trie, held = ConversationTrie(), 0
        for part in batches:
            for conv_id, path in zip(part.column("conv_id").to_pylist(), part.column("keys")):
                trie.insert(conv_id, path.as_py())
                if (held := held + len(path)) >= batch:
                    yield from trie.rows()
                    trie, held = ConversationTrie(), 0
        yield from trie.rows()

    found = paths.select("conv_id", "keys").mapInArrow(insert, "key binary, parent binary, depth int, n_convs bigint, n_ends bigint, least bigint")
    found = found.groupBy("key").agg(F.first("parent").alias("parent"), F.first("depth").alias("depth"), F.sum("n_convs").alias("n_convs"), F.sum("n_ends").alias("n_ends"), F.min("least").alias("least"))
    return stored(found, "nodes")


def digest_ends(paths: DataFrame) -> DataFrame:
    """For each node where conversations end, the SHA-256 of their ids in ascending order, joined by commas.

    Such a digest can't be put together from parts, so a node's ids pass through one task, sorted and one batch at a time.
    """

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, state = None, None
        for part in batches:
            done = []
            for node, conv_id in zip(part.column("key").to_pylist(), part.column("conv_id").to_pylist()):
                if node == key:
                    state.update(f",{conv_id}".encode())
                else:
                    done += [(key, state.hexdigest())] if key is not None else []
                    key, state = node, sha256(str(conv_id).encode())
            yield pa.RecordBatch.from_arrays([pa.array([x[k] for x in done], kind) for k, kind in enumerate((pa.binary(), pa.string()))], ["key", "ends_sha256"])
        if key is not None:
            yield pa.RecordBatch.from_pydict({"key": [key], "ends_sha256": [state.hexdigest()]})

    ends = paths.select(F.element_at("keys", -1).alias("key"), "conv_id")
    return ends.repartition("key").sortWithinPartitions("key", "conv_id").mapInArrow(digest, "key binary, ends_sha256 string")


def handle(low: int, high: int) -> int:
    """The number in (low, high] that the highest power of two divides."""
    return high & -1 << (low ^ high).bit_length() - 1


class Node:
    """A node at the end of `path[:high]`; those up to `path[:low]` are above it."""

    __slots__ = ("low", "high", "path", "ends", "least")

    def __init__(self, low: int, high: int, path: list[bytes]):
        self.low, self.high, self.path, self.ends, self.least = low, high, path, 0, None

    def end(self, conv_id: int) -> None:
        self.ends += 1
        self.least = conv_id if self.least is None else min(self.least, conv_id)


class ConversationTrie:
    """A z-fast trie over paths of digests, the first of which all paths share."""

    def __init__(self):
        #: Nodes by the digest at their handle, and by the first digest that is theirs alone.
        self.handles: dict[bytes, Node] = {}
        self.edges: dict[bytes, Node] = {}

    def add(self, node: Node) -> Node:
        self.handles[node.path[handle(node.low, node.high) - 1]] = node
        self.edges[node.path[node.low]] = node
        return node

    def exit_node(self, path: list[bytes]) -> Node | None:
        """The last node that lies on the path whole, by binary search over the handles that it may have."""
        low, high, found = 0, len(path), None
        while low < high:
            middle = handle(low, high)
            node = self.handles.get(path[middle - 1])
            if node is None:
                high = middle - 1
            elif node.high <= len(path) and node.path[node.high - 1] == path[node.high - 1]:
                low, found = node.high, node
            else:
                high = node.low
        return found

    def insert(self, conv_id: int, path: list[bytes]) -> None:
        above, size = self.exit_node(path), len(path)
        low = above.high if above else 0
        if low == size:
            return above.end(conv_id)
        node = self.edges.get(path[low])
        if node is None:
            return self.add(Node(low, size, path)).end(conv_id)
        same, differs = low + 1, min(node.high, size) + 1
        while differs - same > 1:
            middle = (same + differs) // 2
            same, differs = (middle, differs) if path[middle - 1] == node.path[middle - 1] else (same, middle)
        # The conversation leaves inside the node's edge, which is cut there.
        del self.handles[node.path[handle(node.low, node.high) - 1]]
        upper = self.add(Node(node.low, same, node.path))
        node.low = same
        self.add(node)
        (upper if same == size else self.add(Node(same, size, path))).end(conv_id)

    def rows(self) -> Iterator[pa.RecordBatch]:
        """A row for every depth that a node covers."""
        nodes = sorted(self.handles.values(), key=lambda node: -node.high)
        ends = {node.path[node.high - 1]: node for node in nodes}
        members = {id(node): node.ends for node in nodes}
        columns = [[] for _ in range(6)]
        for node in nodes:
            n, path = members[id(node)], node.path
            if node.low:
                parent = ends[path[node.low - 1]]
                members[id(parent)] += n
                parent.least = node.least if parent.least is None else min(parent.least, node.least)
            for depth in range(node.low, node.high):
                row = path[depth], path[depth - 1] if depth else None, depth, n, node.ends if depth == node.high - 1 else 0, node.least
                for column, value in zip(columns, row):
                    column.append(value)
        kinds = pa.binary(), pa.binary(), pa.int32(), pa.int64(), pa.int64(), pa.int64()
        yield pa.RecordBatch.from_arrays([pa.array(x, kind) for x, kind in zip(columns, kinds)], ["key", "parent", "depth", "n_convs", "n_ends", "least"])
