"""Similarity join of texts by the Jaccard index of their word shingles, exact and whole.

The universe of shingles is cut into segments.  Two sets of at least the
wanted similarity differ in at most ``h`` shingles, so with more than ``h``
segments they agree on one of them entirely (the pigeonhole principle).  Each
set is indexed by what it holds in each segment; the number of segments
follows from the set's size band.  The stages are:

1. **Index.**  Every set sends one 64-bit key per segment to the task that owns
   the key.  Copies of a set share one node, so they cost nothing more.
2. **Allocation.**  There are more segments than the bound needs.  Each set
   spends the bound on its cheapest segments, those that the fewest other sets
   share, and drops the rest; a set with enough segments of its own can have
   no partner and leaves.  A passage in many texts thus links nothing by itself.
3. **Families.**  Sets that still share a key form families.  Every wanted link
   lies within one.
4. **Verification.**  Families are compared exactly, in blocks of bounded size.
   In a large family one block meets all others first, which joins most near
   copies in time proportional to their number.  Sets still apart that share
   a key then form smaller families, and there all but the largest joined
   group are compared with everything.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..operators.components import components
from .lines import row_key
from .tables import written
from .words import SPACED, blobs, chunks, hash_words, mix, shingles

#: Each band of set sizes is this much wider than the one before.
BAND = 1.5
#: Segments beyond those the bound needs, as a share of them.
SPARE = 0.35
#: Sets compared at once in one task.
BLOCK = 1024
#: Tasks that share the documents of one group when they learn its component.
SPREAD = 16
#: Expected bytes of index keys in one task.
PART_BYTES = 32_000_000


def shingle_sets(texts: pa.Array, length: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(first row, shingles of a run of rows, where each row's set begins); sets are sorted and distinct."""
    for row, end, data, offsets in chunks(texts):
        words, begins = hash_words(data, offsets, SPACED)
        hashes, rows = shingles(words, begins, length)
        count = np.diff(begins)
        short = np.flatnonzero((count > 0) & (count < length))
        whole = [mix(shingles(words[begins[i] : begins[i + 1]], np.array([0, count[i]]), int(count[i]))[0][:1]
                     + np.uint64(count[i])) for i in short]
        keep = rows >= 0
        hashes = np.concatenate([hashes[keep], *whole])
        rows = np.concatenate([rows[keep], short])
        order = np.lexsort((hashes, rows))
        hashes, rows = hashes[order], rows[order]
        new = np.ones(len(rows), bool)
        new[1:] = (hashes[1:] != hashes[:-1]) | (rows[1:] != rows[:-1])
        hashes, rows = hashes[new], rows[new]
        yield row, hashes, np.searchsorted(rows, np.arange(end - row + 1))


def _nodes(hashes: np.ndarray, begins: np.ndarray) -> np.ndarray:
    """One number per set, equal for equal sets."""
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mix(hashes), dtype=np.uint64)])
    return (mix(sums[begins[1:]] - sums[begins[:-1]] + np.diff(begins).astype(np.uint64)) >> np.uint64(1)).astype(np.int64)


def _most_different(small: np.ndarray, large: np.ndarray, similarity: float) -> np.ndarray:
    """Most shingles in which sets of these sizes can differ and still be similar enough."""
    return np.floor((1 - similarity) / (1 + similarity) * (small + large) + 1e-9).astype(np.int64)


def _keys(hashes: np.ndarray, begins: np.ndarray, similarity: float) -> Iterator[tuple[np.ndarray, ...]]:
    """(key, node, spare) of every non-empty segment of every set, in its band and in those above where it has partners.

    spare is how many of the set's filled segments the bound lets it drop.  A
    set with fewer filled segments than the bound needs drops none and uses
    its empty ones as well, which agree with those of other such sets.
    """
    nodes, sizes = _nodes(hashes, begins), np.diff(begins)
    band = np.floor(np.log(np.maximum(sizes, 1)) / np.log(BAND) + 1e-9).astype(np.int64)
    for up in range(int(np.ceil(-np.log(similarity) / np.log(BAND))) + 1):
        here = band + up
        top = np.ceil(BAND ** (here + 1))
        largest = np.minimum(np.floor(sizes / similarity + 1e-9), top)
        takes = (sizes > 0) & ((up == 0) | (largest >= np.floor(BAND**here)))
        need = _most_different(sizes, largest, similarity) + 1
        segments = np.ceil((1 + SPARE) * (_most_different(top, top, similarity) + 1)).astype(np.int64)
        row = np.repeat(np.arange(len(sizes)), sizes)
        mine = takes[row]
        row, tokens = row[mine], hashes[mine]
        segment = (mix(tokens ^ np.uint64(0x5851F42D4C957F2D)) % segments[row].astype(np.uint64)).astype(np.int64)
        base = np.concatenate([[0], np.cumsum(np.where(takes, segments, 0))])
        slot = base[row] + segment
        order = np.argsort(slot, kind="stable")
        sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mix(tokens[order]), dtype=np.uint64)])
        edge = np.searchsorted(slot[order], np.arange(base[-1] + 1))
        inner = sums[edge[1:]] - sums[edge[:-1]]
        owner = np.repeat(np.arange(len(sizes)), np.where(takes, segments, 0))
        place = np.arange(base[-1]) - base[owner]
        full = edge[1:] > edge[:-1]
        filled = np.bincount(owner[full], minlength=len(sizes))
        used = full | (filled < need)[owner]
        key = mix(inner + mix((here[owner] * 1_000_003 + place).astype(np.uint64)))
        spare = np.maximum(filled - need, 0)
        yield key[used], nodes[owner[used]], spare[owner[used]].astype(np.int32), here[owner[used]].astype(np.int32)


def _documents(length: int):
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, hashes, begins in shingle_sets(batch.column(1), length):
                sizes = np.diff(begins)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(row, len(sizes)), batch.column(2).slice(row, len(sizes)), pa.array(sizes, pa.int64()),
                     pa.array(_nodes(hashes, begins))], ["doc_id", "row", "n_shingles", "node"])
    return read


def _index(length: int, similarity: float, parts: int):
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            held: list[tuple[np.ndarray, ...]] = []
            for _, hashes, begins in shingle_sets(batch.column(0), length):
                held += _keys(hashes, begins, similarity)
            if held:
                key, node, spare, band = map(np.concatenate, zip(*held))
                cut = list(blobs((key % np.uint64(parts)).astype(np.int64), key, node, spare, band))
                yield pa.RecordBatch.from_arrays(
                    [pa.array([p for p, _ in cut], pa.int64()), *(pa.array([c[i] for _, c in cut], pa.binary()) for i in range(4))],
                    ["part", "key", "node", "spare", "band"])
    return read


def _shared(group: pa.Table) -> pa.Table:
    """Rows of all keys that two or more different sets have."""
    key, node, spare, band = (np.frombuffer(b"".join(group.column(c).to_pylist()), t)
                              for c, t in (("key", np.int64), ("node", np.int64), ("spare", np.int32), ("band", np.int32)))
    order = np.lexsort((node, key))
    key, node, spare, band = key[order], node[order], spare[order], band[order]
    new = np.ones(len(key), bool)
    new[1:] = (key[1:] != key[:-1]) | (node[1:] != node[:-1])
    key, node, spare, band = key[new], node[new], spare[new], band[new]
    _, run, size = np.unique(key, return_inverse=True, return_counts=True)
    many = size[run] > 1
    return pa.table({"key": key[many], "node": node[many], "spare": spare[many], "band": band[many],
                     "others": size[run][many].astype(np.int64)})


def _links(similarity: float):
    """Links within one pair of blocks that join something not yet joined there."""
    num, den = round(similarity * 10_000), 10_000

    def compare(group: pd.DataFrame) -> pd.DataFrame:
        group = group.drop_duplicates("node").sort_values("node")
        sets = [np.frombuffer(x, np.uint64) for x in group["tokens"]]
        nodes, sizes = group["node"].to_numpy(), np.array([len(x) for x in sets])
        row = np.repeat(np.arange(len(sets)), sizes)
        _, column, counts = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
        common = counts > 1
        column = np.where(common, np.cumsum(common) - 1, -1)[column]
        both = np.zeros((len(sets), len(sets)), np.float32)
        order = np.argsort(column, kind="stable")
        column, row = column[order], row[order]
        width = 4096
        for at in range(0, int(common.sum()), width):
            lo, hi = np.searchsorted(column, [at, at + width])
            has = np.zeros((len(sets), width), np.float32)
            has[row[lo:hi], column[lo:hi] - at] = 1
            both += has @ has.T
        shared = both.astype(np.int64)
        linked = den * shared >= num * (sizes[:, None] + sizes[None, :] - shared)
        np.fill_diagonal(linked, False)
        root, a, b = np.full(len(sets), -1), [], []
        for start in range(len(sets)):
            if root[start] < 0:
                root[start], front = start, np.array([start])
                while len(front):
                    front = np.flatnonzero(linked[front].any(0) & (root < 0))
                    root[front] = start
                    a += [nodes[start]] * len(front)
                    b += nodes[front].tolist()
        return pd.DataFrame({"a": np.array(a, np.int64), "b": np.array(b, np.int64)})

    return compare


def _tokens(length: int):
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, hashes, begins in shingle_sets(batch.column(1), length):
                cut = [hashes[a:b].tobytes() for a, b in zip(begins[:-1], begins[1:])]
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(row, len(cut)), pa.array(cut, pa.binary())],
                                                 ["node", "tokens"])
    return read


def _in_blocks(members: DataFrame) -> DataFrame:
    """``members(node, root, minor)`` of families with ``block``, the number of ``blocks`` and how many of these, the ``lead``, meet all.

    Sets marked minor fill the leading blocks.  Where a family has none, its first block leads.
    """
    many = lambda condition: F.ceil(F.count_if(condition) / F.lit(BLOCK / 2)).cast("int")
    counts = members.groupBy("root").agg(many(F.col("minor")).alias("minors"), many(~F.col("minor")).alias("others"))
    spread = lambda blocks: F.pmod(F.xxhash64("node"), F.greatest(blocks, F.lit(1))).cast("int")
    return members.join(counts, "root").select(
        "node", "root", (F.col("minors") + F.col("others")).alias("blocks"), F.greatest("minors", F.lit(1)).alias("lead"),
        F.when(F.col("minor"), spread(F.col("minors"))).otherwise(F.col("minors") + spread(F.col("others"))).alias("block"))


def _compared(members: DataFrame, texts: DataFrame, similarity: float, length: int) -> DataFrame:
    """Links (a, b) that join sets of the leading blocks with any other of their family; ``texts`` holds (node, text) of all members."""
    sets = texts.mapInArrow(_tokens(length), "node long, tokens binary").dropDuplicates(["node"])
    last = F.when(F.col("block") < F.col("lead"), F.col("blocks")).otherwise(F.col("lead")) - 1
    met = members.select("node", "root", "block", F.explode(F.sequence(F.lit(0), last)).alias("other"))
    pairs = met.select("node", "root", F.least("block", "other").alias("i"), F.greatest("block", "other").alias("j"))
    return pairs.join(sets, "node").groupBy("root", "i", "j").applyInPandas(_links(similarity), "a long, b long")


def _still_apart(chosen: DataFrame, large: DataFrame, groups: DataFrame) -> DataFrame:
    """(node, root, minor) of the sets of ``large(node)`` families that share a key with a set they are not joined with.

    minor is false for the largest group of each new family, whose members need no comparison with each other.
    """
    labels = large.join(groups.withColumnRenamed("root", "label"), "node", "left").withColumn("label", F.coalesce("label", "node"))
    labelled = chosen.join(labels, "node")
    mixed = labelled.groupBy("key").agg(F.min("node").alias("hub"), F.max("chosen").alias("any"),
                                        (F.min("label") < F.max("label")).alias("mixed")).filter("any and mixed")
    families = components(labelled.join(mixed.select("key", "hub"), "key").select(F.col("hub").alias("a"), F.col("node").alias("b")))
    families = families.join(labels, "node")
    largest = families.groupBy("root", "label").agg(F.count("node").alias("n")).groupBy("root").agg(
        F.max(F.struct("n", "label")).alias("largest"))
    return families.join(largest, "root").select("node", "root", (F.col("label") != F.col("largest.label")).alias("minor"))


def _with_least(rows: DataFrame, key: str, value: str, name: str) -> DataFrame:
    """``rows`` with the least ``value`` of their ``key``; ``part`` lets up to SPREAD tasks share the rows of one key."""
    least = rows.groupBy(key).agg(F.min(value).alias(name), F.collect_set("part").alias("parts"))
    return rows.join(least.select(key, name, F.explode("parts").alias("part")), [key, "part"])


def similar_documents(docs: DataFrame, similarity: float = 0.8, length: int = 5) -> DataFrame:
    """(doc_id, n_shingles, component_id) of ``docs(doc_id, text)``: which documents are copies of each other.

    Two documents are linked when the Jaccard index of their sets of
    ``length``-word shingles is at least ``similarity`` (at most four
    decimals count).  component_id is the smallest doc_id that can be reached over links.  A text with
    fewer words counts as one shingle; one without words (or NULL) is linked with
    nothing.  Copies and repeated rows share a component.  A row without a
    doc_id takes part, but never names a component.
    """
    docs = docs.select("doc_id", "text", row_key().alias("row"))
    described = docs.mapInArrow(_documents(length), "doc_id long, row long, n_shingles long, node long")
    described = written(described.withColumn("part", F.pmod(F.monotonically_increasing_id(), F.lit(SPREAD)).cast("int")), "sets")
    total = described.agg(F.sum("n_shingles")).first()[0] or 0
    parts = int(total * 5 // PART_BYTES) + 12
    index = docs.select("text").mapInArrow(_index(length, similarity, parts),
                                           "part long, key binary, node binary, spare binary, band binary")
    shared = written(index.groupBy("part").applyInArrow(
        _shared, "key long, node long, spare int, band int, others long"), "shared")

    # A set whose shared segments all fit into what it may drop has no partner.
    hopeful = shared.groupBy("node", "band").agg(F.count("key").alias("n"), F.first("spare").alias("drop")).filter("n > drop")
    cheapest = Window.partitionBy("node", "band").orderBy(F.desc("others"), "key")
    chosen = (shared.join(hopeful.select("node", "band"), ["node", "band"], "left_semi")
              .withColumn("chosen", F.row_number().over(cheapest) > F.col("spare")))
    chosen = written(chosen.select("key", "node", "chosen"), "chosen")
    hubs = chosen.groupBy("key").agg(F.min("node").alias("hub"), F.max("chosen").alias("any"), F.count("node").alias("n"))
    stars = chosen.join(hubs.filter("any and n > 1"), "key").select(F.col("hub").alias("a"), F.col("node").alias("b"))
    families = components(stars)

    one_each = described.filter("n_shingles > 0").groupBy("node").agg(F.min("row").alias("row"))
    members = written(_in_blocks(families.withColumn("minor", F.lit(False))), "members")
    # Finding one text per set moves all documents once; every comparison then reads the members' texts alone.
    texts = written(docs.join(members.select("node").join(one_each, "node"), "row").select("node", "text"), "texts")
    links = written(_compared(members, texts, similarity, length), "found")
    groups = components(links)
    large = members.filter("blocks > 1").select("node")
    if large.limit(1).count():
        apart = written(_in_blocks(_still_apart(chosen, large, groups)), "apart")
        texts = texts.join(apart.select("node"), "node", "left_semi")
        groups = components(links.union(written(_compared(apart, texts, similarity, length), "found")))

    filled = described.filter("n_shingles > 0")
    nodes = filled.groupBy("node").agg(F.min("doc_id").alias("doc_id"), F.collect_set("part").alias("parts"))
    grouped = nodes.join(groups, "node", "left").select(
        "node", "doc_id", "parts", F.coalesce("root", "node").alias("group"), F.pmod(F.xxhash64("node"), F.lit(SPREAD)).cast("int").alias("part"))
    named = _with_least(grouped, "group", "doc_id", "component_id").select("node", "component_id", F.explode("parts").alias("part"))
    alone = described.filter("n_shingles = 0").select("doc_id", "n_shingles", F.col("doc_id").alias("component_id"))
    return filled.join(named, ["node", "part"]).select("doc_id", "n_shingles", "component_id").unionByName(alone)


def component_report(spark, data_dir: str) -> DataFrame:
    """Groups of near copies among all documents: four-word shingles, 85 % alike."""
    return similar_documents(spark.read.parquet(f"{data_dir}/documents.parquet"), 0.85, 4)
