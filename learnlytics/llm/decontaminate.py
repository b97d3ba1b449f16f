"""Benchmark passages inside documents: a prefix-filtered containment join, verified word by word.

A benchmark item is cut into windows of ``WINDOW`` consecutive words (a
shorter item is one window).  A document holds a window only if it holds
every shingle of it, so one shingle, the necessary prefix, is enough to
find all candidates: the one that is rarest in the documents.  The place
of that shingle in its window says where the window would begin and end;
candidates that would leave the document go, and the rest are compared
word by word.

The windows are sent to all tasks in slices of at most ``SLICE_WORDS``
words; a larger benchmark takes several passes over the documents.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .tables import written
from .words import PLAIN, chunks, hash_words, shingles

WINDOW = 13
#: Words of a shingle; a window of fewer words is one shingle.
SHINGLE = 4
#: Benchmark words in one broadcast (about 130 bytes each).
SLICE_WORDS = 500_000


class _Windows:
    """The distinct windows of some items, each with its shingles and the items it comes from."""

    def __init__(self, items: list[str], texts: list[str], size: int):
        self.items = items
        found: dict[bytes, list[int]] = {}
        for first, _, data, offsets in chunks(pa.array(texts, pa.large_string())):
            words, begins = hash_words(data, offsets, PLAIN)
            for i in range(len(begins) - 1):
                own = words[begins[i] : begins[i + 1]]
                for at in range(max(1, len(own) - size + 1) if len(own) else 0):
                    found.setdefault(own[at : at + size].tobytes(), []).append(first + i)
        self.owners = [np.unique(x) for x in found.values()]
        self.lengths = np.array([len(x) // 8 for x in found], np.int64)
        self.words = np.zeros((len(found), size), np.uint64)
        for i, x in enumerate(found):
            self.words[i, : len(x) // 8] = np.frombuffer(x, np.uint64)
        self.steps = np.minimum(self.lengths, SHINGLE)
        self.keys = np.zeros((len(found), max(1, size - SHINGLE + 1)), np.uint64)
        for step in np.unique(self.steps):
            for i in np.flatnonzero(self.steps == step):
                own = self.words[i, : self.lengths[i]]
                hashes, _ = shingles(own, np.array([0, len(own)]), int(step))
                self.keys[i, : len(own) - step + 1] = hashes[: len(own) - step + 1]

    def choose(self, frequency: dict[int, int]) -> None:
        """Keep each window's rarest shingle as its prefix."""
        valid = np.arange(self.keys.shape[1]) <= (self.lengths - self.steps)[:, None]
        known = np.array(sorted(frequency), np.uint64)
        count = np.array([frequency[int(k)] for k in known] + [0], np.int64)
        at = np.searchsorted(known, self.keys)
        here = np.where(np.append(known, np.uint64(0))[at] == self.keys, count[at], 0)
        self.place = np.where(valid, here, np.iinfo(np.int64).max).argmin(1)
        self.prefix = self.keys[np.arange(len(self.keys)), self.place]


def _frequencies(windows) -> object:
    """How often the documents hold each shingle of the windows."""
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        w = windows.value
        known = np.unique(w.keys)
        total = np.zeros(len(known), np.int64)
        for batch in batches:
            for _, _, data, offsets in chunks(batch.column(0)):
                words, begins = hash_words(data, offsets, PLAIN)
                for step in np.unique(w.steps):
                    hashes, rows = shingles(words, begins, int(step))
                    at = np.minimum(np.searchsorted(known, hashes), len(known) - 1)
                    total += np.bincount(at[(known[at] == hashes) & (rows >= 0)], minlength=len(known))
        seen = total > 0
        yield pa.RecordBatch.from_arrays([pa.array(known[seen].view(np.int64)), pa.array(total[seen])], ["key", "n"])
    return read


_MATCHES = pa.list_(pa.struct([("item_id", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))


def _search(windows) -> object:
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        w = windows.value
        order = np.argsort(w.prefix, kind="stable")
        prefix = w.prefix[order]
        for batch in batches:
            for row, _, data, offsets in chunks(batch.column(2)):
                words, begins = hash_words(data, offsets, PLAIN)
                found: list[list[dict]] = [[] for _ in begins[1:]]
                for step in np.unique(w.steps):
                    hashes, rows = shingles(words, begins, int(step))
                    lo, hi = np.searchsorted(prefix, hashes, "left"), np.searchsorted(prefix, hashes, "right")
                    at = np.flatnonzero((hi > lo) & (rows >= 0))
                    many = hi[at] - lo[at]
                    at, low = np.repeat(at, many), np.repeat(lo[at], many)
                    which = order[low + np.arange(len(at)) - np.repeat(np.cumsum(many) - many, many)]
                    own = rows[at]
                    start = at - w.place[which]
                    fits = ((w.steps[which] == step) & (start >= begins[own])
                            & (start + w.lengths[which] <= begins[own + 1]))
                    start, which, own = start[fits], which[fits], own[fits]
                    same = np.ones(len(start), bool)
                    for i in range(w.words.shape[1]):
                        inside = i < w.lengths[which]
                        same &= ~inside | (words[np.minimum(start + i, len(words) - 1)] == w.words[which, i])
                    for s, i, r in sorted(zip(start[same].tolist(), which[same].tolist(), own[same].tolist())):
                        s -= int(begins[r])
                        for item in w.owners[i]:
                            found[r].append((int(item), s, s + int(w.lengths[i])))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(row, len(found)), batch.column(1).slice(row, len(found)),
                     pa.array(np.diff(begins), pa.int64()), pa.array([_spans(x, w.items) for x in found], _MATCHES)],
                    ["row", "doc_id", "n_words", "matches"])
    return read


def _spans(found: list[tuple[int, int, int]], items: list[str]) -> list[dict]:
    """Windows of one item that overlap or touch, joined."""
    spans: list[list[int]] = []
    for item, start, end in sorted(found):
        if spans and spans[-1][0] == item and start <= spans[-1][2]:
            spans[-1][2] = max(end, spans[-1][2])
        else:
            spans.append([item, start, end])
    return [{"item_id": items[i], "start": s, "end": e} for i, s, e in spans]


def benchmark_passages(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW) -> DataFrame:
    """(doc_id, n_words, n_hit, matches) of ``docs(doc_id, text)`` against ``benchmark(item_id, text)``.

    matches lists the passages found: item_id (as text) with the first word
    and the word after the last.  n_hit counts the words inside any of them.
    Words are runs of ASCII letters and digits and of anything beyond ASCII,
    with A-Z as a-z.  NULL and empty texts have no words and match nothing;
    every row of ``docs`` gives one row, repeated rows included.
    """
    spark = docs.sparkSession
    items = benchmark.select(F.col("item_id").cast("string").alias("item_id"), F.coalesce("text", F.lit("")).alias("text"))
    # Each word takes two bytes or more with its separator.
    slices = int((items.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // (2 * SLICE_WORDS)) + 1
    docs = docs.select("doc_id", "text").withColumn("row", F.monotonically_increasing_id() if slices > 1 else F.lit(0).cast("long"))
    if slices > 1:
        docs = written(docs, "documents")
    passes = []
    for i in range(slices):
        rows = items.filter(F.pmod(F.xxhash64("item_id", "text"), F.lit(slices)) == i).distinct().orderBy("item_id", "text").collect()
        windows = _Windows([r[0] for r in rows], [r[1] for r in rows], window)
        if len(windows.lengths):
            counts = (docs.select("text").mapInArrow(_frequencies(spark.sparkContext.broadcast(windows)), "key long, n long")
                      .groupBy("key").agg(F.sum("n")).collect())
            windows.choose({int(k) % 2**64: n for k, n in counts})
        else:
            windows.prefix = np.zeros(0, np.uint64)
        passes.append(docs.select("row", "doc_id", "text").mapInArrow(
            _search(spark.sparkContext.broadcast(windows)),
            "row long, doc_id " + docs.schema["doc_id"].dataType.simpleString()
            + ", n_words long, matches array<struct<item_id:string,start:long,end:long>>"))
    found = passes[0]
    if slices > 1:
        for more in passes[1:]:
            found = found.union(more)
        found = found.groupBy("row").agg(F.first("doc_id").alias("doc_id"), F.first("n_words").alias("n_words"),
                                         F.flatten(F.collect_list("matches")).alias("matches"))
    covered = """aggregate(array_sort(transform(matches, m -> struct(m.start, m.end))), struct(0L as hit, 0L as reach),
        (a, m) -> struct(a.hit + greatest(m.end - greatest(m.start, a.reach), 0L) as hit, greatest(a.reach, m.end) as reach),
        a -> a.hit)"""
    return found.select("doc_id", "n_words", F.expr(covered).alias("n_hit"), "matches")


def is_contaminated():
    """A twentieth of a document's words or more lies in benchmark passages."""
    return (F.col("n_hit") > 0) & (20 * F.col("n_hit") >= F.col("n_words"))


def contamination_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document, how many of its words benchmark items hold and a digest of which items."""
    found = benchmark_passages(spark.read.parquet(f"{data_dir}/documents.parquet"),
                               spark.read.parquet(f"{data_dir}/benchmark.parquet"))
    items = F.array_distinct(F.transform("matches", lambda m: m.item_id))
    return found.select(
        "doc_id", "n_words", "n_hit", F.size(items).cast("long").alias("n_items"),
        F.sha2(F.array_join(F.array_sort(items), ",").cast("binary"), 256).alias("items_sha256"),
        is_contaminated().alias("contaminated"))
