"""The trie of conversations: which of them begin alike, turn by turn, and what sharing those beginnings saves.

A conversation is a path of 16-byte digests, one for each turn.  Paths are sorted over range
partitions, so conversations that begin alike stand together, and each partition grows its own
forest in runs of bounded size: the stretches that neighbours share are its edges, and
joining them from the deepest on up makes a branching node wherever two groups meet.
Nodes at the ends of a run can go on beyond it.  They are all that is left open, two
lines of nodes however large the run is; runs are joined along them, first
within each partition and then, one row for each partition, across their borders.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .mixing import word_count
from .tables import written

DIGEST = 16
#: Turns of the conversations that grow into one forest at a time; a longer conversation stands alone.
RUN_TURNS = 200_000
#: Conversation ids that are joined to a text before a digest takes them.
ID_RANGE = 65_536

NODES = ("conv_id long, depth long, parent_conv_id long, parent_key string, key string, border boolean, "
         "n_convs long, n_children long, n_leaves long, saved_tokens long")
SEGMENT = "first binary, last binary, left binary, right binary"
_NO_CONV = np.iinfo(np.int64).max


class Node:
    """A prefix of conversations; ``convs`` and the sums count what ended here and the children that are complete."""

    __slots__ = ("border", "children", "convs", "depth", "key", "least", "leaves", "parent", "saved", "words")

    def __init__(self, depth: int, words: int, convs: int = 0, least: int = _NO_CONV, children: int = 0, leaves: int = 0, saved: int = 0):
        self.depth, self.words, self.convs, self.least = depth, words, convs, least
        self.children, self.leaves, self.saved = children, leaves, saved
        self.parent, self.key, self.border = None, None, False

    def numbers(self) -> list[int]:
        return [self.depth, self.words, self.convs, self.least, self.children, self.leaves, self.saved]

    def complete(self) -> None:
        """No more conversations will come: count the node itself and tell its parent."""
        self.leaves = self.leaves or 1
        self.saved += (self.convs - 1) * self.words
        if up := self.parent:
            up.convs += self.convs
            up.least = min(up.least, self.least)
            up.children += 1
            up.leaves += self.leaves
            up.saved += self.saved

    def absorb(self, other: Node) -> None:
        """Add another partition's part of the same node."""
        self.convs += other.convs
        self.least = min(self.least, other.least)
        self.children += other.children
        self.leaves += other.leaves
        self.saved += other.saved


def _shared(a: bytes, b: bytes) -> int:
    """Turns that two paths have in common at their beginning."""
    most = min(len(a), len(b))
    if a[:most] == b[:most]:
        return most // DIGEST
    x, y = np.frombuffer(a, np.uint8, most), np.frombuffer(b, np.uint8, most)
    return int((x != y).argmax()) // DIGEST


class Segment:
    """The open nodes of a stretch of sorted paths: the prefixes of its first path and of its last one.

    Nodes that are prefixes of both stand in both lines.
    """

    def __init__(self, first: bytes, last: bytes, left: list[Node], right: list[Node]):
        self.first, self.last, self.left, self.right = first, last, left, right
        self.common = _shared(first, last)
        for path, line in ((first, left), (last, right)):
            key = hashlib.md5()
            for depth, node in enumerate(line):
                key.update(path[(depth - 1) * DIGEST : depth * DIGEST] if depth else b"")
                node.key, node.border, node.parent = key.hexdigest(), True, line[depth - 1] if depth else None

    def packed(self) -> tuple[bytes, ...]:
        lines = [np.array([n.numbers() for n in line], np.int64).tobytes() for line in (self.left, self.right[self.common + 1 :])]
        return self.first, self.last, *lines

    @classmethod
    def unpacked(cls, first: bytes, last: bytes, left: bytes, right: bytes) -> Segment:
        lines = [[Node(*row) for row in np.frombuffer(line, np.int64).reshape(-1, 7).tolist()] for line in (left, right)]
        return cls(first, last, lines[0], lines[0][: _shared(first, last) + 1] + lines[1])

    def join(self, after: Segment) -> tuple[Segment, list[Node]]:
        """This stretch with the one after it, and the nodes that are complete by that."""
        meet = _shared(self.last, after.first)
        closed = self.right[max(meet, self.common) + 1 :][::-1] + after.left[max(meet, after.common) + 1 :][::-1]
        for node in closed:
            node.complete()
        for depth in range(meet + 1):
            self.right[depth].absorb(after.left[depth])
            if depth <= after.common:
                after.right[depth] = self.right[depth]
        inner = self.right[max(self.common, after.common) + 1 : meet + 1][::-1]
        for node in inner:
            node.complete()
        return Segment(self.first, after.last, self.left, after.right), closed + inner

    def end(self) -> list[Node]:
        """All open nodes, complete: nothing comes before or after."""
        closed = self.left[self.common + 1 :][::-1] + self.right[::-1]
        for node in closed:
            node.complete()
        return closed


def grow(paths: list[bytes], convs: list[int], least: list[int], words: list[list[int]]) -> tuple[Segment, list[Node]]:
    """The forest of sorted, different paths: its open border and all other nodes.

    Each path comes with its number of conversations, the smallest of their ids, and the words of each turn.
    """
    groups = list(range(len(paths)))
    tops = [Node(len(p) // DIGEST, w[-1] if w else 0, n, c) for p, n, c, w in zip(paths, convs, least, words)]
    leaves = list(tops)
    open_ended = [i in (0, len(paths) - 1) for i in groups]
    closed: list[Node] = []

    def find(i: int) -> int:
        while groups[i] != i:
            groups[i] = groups[groups[i]]
            i = groups[i]
        return i

    def hang(i: int, parent: Node) -> None:
        tops[i].parent = parent
        if not open_ended[i]:
            tops[i].complete()
            closed.append(tops[i])

    def climb(i: int, depth: int) -> None:
        while tops[i].depth > depth:
            up = tops[i].depth - 1
            parent = Node(up, words[i][up - 1] if up else 0)
            hang(i, parent)
            tops[i] = parent

    edges = [_shared(a, b) for a, b in pairwise(paths)]
    # Equally deep edges go from left to right, so the right group has not yet reached their depth.
    for edge in sorted(range(len(edges)), key=lambda i: -edges[i]):
        left, right = find(edge), find(edge + 1)
        climb(left, edges[edge])
        climb(right, edges[edge] + 1)
        hang(right, tops[left])
        groups[right] = left
        open_ended[left] |= open_ended[right]
    climb(find(0), 0)
    for path, leaf in zip(paths, leaves):
        leaf.key = hashlib.md5(path).hexdigest()
    lines = []
    for node in (leaves[0], leaves[-1]):
        line = []
        while node:
            line.append(node)
            node = node.parent
        lines.append(line[::-1])
    return Segment(paths[0], paths[-1], *lines), closed


_KINDS = {"long": pa.int64(), "string": pa.string(), "boolean": pa.bool_(), "binary": pa.binary()}


def _batch(nodes: list[Node], segments: list[Segment] = ()) -> pa.RecordBatch:
    """Complete nodes and open segments as rows of one table; each leaves the other's columns empty."""
    known = [n.parent is not None and not n.parent.border for n in nodes]
    columns = [
        [n.least for n in nodes], [n.depth for n in nodes], [n.parent.least if k else None for n, k in zip(nodes, known)],
        [n.parent.key if n.parent and not k else None for n, k in zip(nodes, known)], [n.key for n in nodes], [n.border for n in nodes],
        [n.convs for n in nodes], [n.children for n in nodes], [n.leaves for n in nodes], [n.saved for n in nodes]]
    columns = [c + [None] * len(segments) for c in columns]
    columns += [[None] * len(nodes) + list(c) for c in zip(*(s.packed() for s in segments))] or [[None] * len(nodes)] * 4
    fields = [f.split() for f in f"{NODES}, {SEGMENT}".split(", ")]
    return pa.RecordBatch.from_arrays([pa.array(c, _KINDS[kind]) for c, (_, kind) in zip(columns, fields)], [name for name, _ in fields])


def _runs(batch: pa.RecordBatch) -> Iterator[tuple[list[bytes], list[int], list[int], list[list[int]]]]:
    """Runs of different paths of about ``RUN_TURNS`` turns, with what :func:`grow` wants to know of each."""
    run, turns = ([], [], [], []), 0
    for conv, path, own in zip(*(column.to_pylist() for column in batch.columns)):
        paths, convs, least, words = run
        if paths and paths[-1] == path:
            convs[-1] += 1
            least[-1] = min(least[-1], conv)
            continue
        if turns > RUN_TURNS:
            yield run
            run, turns = ([], [], [], []), 0
        for column, value in zip(run, (path, 1, conv, own)):
            column.append(value)
        turns += len(own)
    if run[0]:
        yield run


def _grow(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    held = None
    for batch in batches:
        for run in _runs(batch):
            segment, closed = grow(*run)
            yield _batch(closed)
            if held:
                segment, closed = held.join(segment)
                yield _batch(closed)
            held = segment
    if held:
        yield _batch([], [held])


def _join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    held = None
    for batch in batches:
        for row in zip(*(column.to_pylist() for column in batch.columns)):
            segment = Segment.unpacked(*row)
            if held:
                segment, closed = held.join(segment)
                yield _batch(closed)
            held = segment
    if held:
        yield _batch(held.end())


def conversation_paths(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """(conv_id, path, words) of every conversation of ``turns(conv_id, turn, role, text)``.

    ``path`` has a digest of role and text for each turn, in the order of ``turn``, NULL first and ties by
    digest; a NULL role or text is the same as an empty one.  ``words`` counts the words of each text.
    ``conversations(conv_id)`` can name more conversations, which then have no turns.  Rows without a conv_id
    belong to no conversation; repeated rows are repeated turns.  The digests of one conversation must fit into a task's memory.
    """
    role, text = (F.coalesce(c, F.lit("")) for c in ("role", "text"))
    digest = F.md5(F.concat(F.length(role).cast("string"), F.lit(":"), role, text).cast("binary"))
    rows = turns.select("conv_id", F.struct("turn", digest.alias("digest"), word_count(text).cast("int").alias("words")).alias("t"))
    if conversations:
        rows = rows.unionByName(conversations.select("conv_id", F.lit(None).cast(rows.schema["t"].dataType).alias("t")))
    own = rows.filter("conv_id is not null").groupBy("conv_id").agg(F.sort_array(F.collect_list("t")).alias("t"))
    return own.select(F.col("conv_id").cast("long"), F.unhex(F.array_join("t.digest", "")).alias("path"), F.col("t.words").alias("words"))


def prefix_trie(paths: DataFrame) -> DataFrame:
    """The trie of ``paths(conv_id, path, words)``, a written table; a row for every distinct beginning of its conversations.

    Nodes are named by the smallest conv_id that begins so, and their depth in turns; the root has depth 0.
    ``parent_conv_id`` is the parent's (root: NULL), ``n_convs`` how many begin so, ``n_children`` how many turns
    follow, ``n_leaves`` the nodes below that nothing follows (a childless node is its own).  ``saved_tokens`` are the words that need no
    second reading if every node of the subtree is read once for all of its conversations.  ``key`` is the MD5 digest of the path wherever
    conversations end.  Without conversations there are no nodes.
    """
    ordered = paths.select("conv_id", "path", "words").repartitionByRange("path", "conv_id").sortWithinPartitions("path", "conv_id")
    grown = written(ordered.mapInArrow(_grow, f"{NODES}, {SEGMENT}"), "forests")
    # One row for each partition; equal paths can fill several of them.
    borders = grown.filter("first is not null").select("first", "last", "left", "right").coalesce(1).sortWithinPartitions("first", "last")
    joined = written(borders.mapInArrow(_join, f"{NODES}, {SEGMENT}"), "borders")
    nodes = grown.filter("first is null").unionByName(joined)
    parents = joined.unionByName(grown.filter("border")).filter("border").select(F.col("key").alias("parent_key"), F.col("conv_id").alias("parent"))
    return nodes.join(parents, "parent_key", "left").select(
        "conv_id", "depth", F.coalesce("parent_conv_id", "parent").alias("parent_conv_id"), "n_convs", "n_children", "n_leaves", "saved_tokens", "key")


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    open_key, digest = None, None
    for batch in batches:
        keys, digests = [], []
        for key, ids in zip(*(batch.column(i).to_pylist() for i in (0, 1))):
            if key != open_key:
                if open_key:
                    keys.append(open_key)
                    digests.append(digest.hexdigest())
                open_key, digest = key, hashlib.sha256(ids.encode())
            else:
                digest.update(b"," + ids.encode())
        yield pa.RecordBatch.from_arrays([pa.array(keys, pa.string()), pa.array(digests, pa.string())], ["key", "ends_sha256"])
    if open_key:
        yield pa.RecordBatch.from_arrays([pa.array([open_key]), pa.array([digest.hexdigest()])], ["key", "ends_sha256"])


def end_digests(paths: DataFrame) -> DataFrame:
    """(key, ends_sha256) for every path where conversations end: the SHA-256 of their ids in ascending order, joined by commas.

    Ids become texts range by range, and the digest takes one text after the other, so that equal conversations can be any number.
    """
    texts = (paths.groupBy(F.md5("path").alias("key"), F.floor(F.col("conv_id") / ID_RANGE).alias("range"))
             .agg(F.array_join(F.sort_array(F.collect_set("conv_id")).cast("array<string>"), ",").alias("ids")))
    ordered = texts.repartition("key").sortWithinPartitions("key", "range").select("key", "ids")
    return ordered.mapInArrow(_digests, "key string, ends_sha256 string")


def conversation_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """The nodes of :func:`prefix_trie` for ``turns``, with a digest of the conversations that end at each; see :func:`conversation_paths`."""
    paths = written(conversation_paths(turns, conversations), "paths")
    nodes = prefix_trie(paths).join(end_digests(paths), "key", "left")
    return nodes.drop("key").withColumn("ends_sha256", F.coalesce("ends_sha256", F.sha2(F.lit(b""), 256)))
