"""Documents drawn by how much their words look like those of a target set.

Features are runs of consecutive words, hashed into buckets by their CRC-32.
A bucket gains by how much more frequent it is in the target than in the
documents, and a document's weight is the sum of its gains.  Adding Gumbel noise
to the weights and taking the highest draws documents without replacement in
proportion to the exponential of their weights.

The CRCs of many features are taken at once: distinct features of equal length
form a matrix of bytes, and all their checksums move on column by column.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.ranking import rank_within
from .tables import written
from .words import PLAIN, chunks

BUCKETS = 10_000
#: Words of the longest run that is a feature.
LONGEST = 1
#: Documents with fewer words aren't drawn.
LEAST_WORDS = 20
#: Percent of the documents that can be drawn which are.
PERCENT = 10
SEED = "2024"
#: Longer features are too few of a length for a matrix.
MATRIX_BYTES = 64

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


def _crc_steps() -> np.ndarray:
    """What each byte does to a CRC-32."""
    steps = np.arange(256, dtype=np.uint32)
    for _ in range(8):
        steps = np.where(steps & 1, (steps >> 1) ^ np.uint32(0xEDB88320), steps >> 1)
    return steps


_STEPS = _crc_steps()


def checksums(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """The CRC-32 of each stretch ``data[start:end]``; none is empty."""
    out = np.zeros(len(starts), np.uint32)
    sizes = ends - starts
    order = np.argsort(sizes, kind="stable")
    edges = np.flatnonzero(np.diff(sizes[order], prepend=-1))
    for mine in np.split(order, edges[1:]) if len(order) else ():
        size = int(sizes[mine[0]])
        if size > MATRIX_BYTES:
            out[mine] = [zlib.crc32(data[start : start + size]) for start in starts[mine].tolist()]
            continue
        stretches = data[starts[mine, None] + np.arange(size)].view(f"S{size}").ravel()
        distinct, place = np.unique(stretches, return_inverse=True)
        matrix = distinct.view(np.uint8).reshape(-1, size)
        crc = np.full(len(matrix), 0xFFFFFFFF, np.uint32)
        for column in matrix.T:
            crc = _STEPS[(crc ^ column) & 0xFF] ^ (crc >> 8)
        out[mine] = ~crc[place]
    return out


def _features(data: np.ndarray, offsets: np.ndarray, longest: int, buckets: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(words of each text, text of each feature, bucket of each feature)."""
    inside = PLAIN[data] != 0
    first = np.zeros(len(data) + 1, bool)
    first[offsets] = True
    starts = inside.copy()
    starts[1:] &= ~inside[:-1] | first[1:-1]
    begins = np.searchsorted(np.flatnonzero(starts), offsets)
    # All words on end, lower case, with one space after each.
    kept = np.flatnonzero(inside)
    place = np.arange(len(kept)) + np.cumsum(starts)[kept] - 1
    joined = np.full(len(kept) + int(starts.sum()), 0x20, np.uint8)
    joined[place] = _LOWER[data[kept]]
    start = place[starts[kept]]
    end = np.append(start[1:], len(joined))[: len(start)] - 1
    n_words = np.diff(begins)
    text = np.repeat(np.arange(len(n_words)), n_words)
    left = np.repeat(begins[1:], n_words) - np.arange(len(start))
    texts, found = [], []
    for size in range(1, longest + 1):
        at = np.flatnonzero(left >= size)
        texts.append(text[at])
        found.append(checksums(joined, start[at], end[at + size - 1]) % np.uint32(buckets))
    return n_words, np.concatenate(texts), np.concatenate(found)


def bucket_counts(texts: DataFrame, longest: int = LONGEST, buckets: int = BUCKETS) -> np.ndarray:
    """How many features of ``texts(text)`` fall into each bucket."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, np.int64)
        for batch in batches:
            for _, _, data, offsets in chunks(batch.column(0)):
                total += np.bincount(_features(data, offsets, longest, buckets)[2], minlength=buckets)
        yield pa.RecordBatch.from_arrays([pa.array(np.flatnonzero(total)), pa.array(total[total > 0])], ["bucket", "n"])

    out = np.zeros(buckets, np.int64)
    # One row per bucket at most.
    for bucket, n in texts.select("text").mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n")).collect():
        out[bucket] = n
    return out


def bucket_gains(own: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the logarithm of how much likelier a bucket is in the target; each bucket counts once more than seen."""
    share = (target + 1.0) * (own.sum() + len(own)) / ((own + 1.0) * (target.sum() + len(target)))
    return np.floor(1000 * np.log(share)).astype(np.int64)


def importance_weights(docs: DataFrame, target: DataFrame, longest: int = LONGEST, buckets: int = BUCKETS) -> DataFrame:
    """(doc_id, n_words, n_features, weight) of every row of ``docs(doc_id, text)`` against the texts of ``target(text)``.

    Words are runs of ASCII letters and digits and of anything beyond ASCII, with
    A-Z as a-z; features are all runs of 1 to ``longest`` of them.  NULL and empty texts have no
    features and weigh 0.  Repeated rows count each time.  An empty target leaves every bucket its share of one.
    """
    gains = docs.sparkSession.sparkContext.broadcast(
        bucket_gains(bucket_counts(docs, longest, buckets), bucket_counts(target, longest, buckets)))

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, end, data, offsets in chunks(batch.column(1)):
                n_words, text, bucket = _features(data, offsets, longest, buckets)
                # Sums of whole numbers are exact in doubles up to 2**53.
                weight = np.bincount(text, gains.value[bucket], end - row).astype(np.int64)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(row, end - row), pa.array(n_words, pa.int64()),
                     pa.array(np.bincount(text, minlength=end - row), pa.int64()), pa.array(weight)],
                    ["doc_id", "n_words", "n_features", "weight"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(weigh, "doc_id long, n_words long, n_features long, weight long")


def draw(weights: DataFrame, percent: int = PERCENT, least_words: int = LEAST_WORDS, seed: str = SEED) -> DataFrame:
    """``weights(doc_id, n_words, weight)`` with score and rank; rank is NULL for documents that aren't drawn.

    Of the documents with ``least_words`` or more, ``percent`` of a hundred are drawn, those of
    the highest scores, ties by doc_id.  The noise in a score depends on ``seed`` and the doc_id
    alone, so reruns agree.  Rows without a doc_id share theirs and come first among ties.
    """
    chance = (F.conv(F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))).cast("binary"),
                                        256), 1, 8), 16, 10).cast("double") + 0.5) / 2.0**32
    scored = written(weights.withColumn("score", F.col("weight") + F.floor(-1000 * F.ln(-F.ln(chance)))), "scores")
    able = scored.filter(F.col("n_words") >= least_words)
    ranked = rank_within(able, [], [F.desc("score"), F.asc("doc_id")], "rank")
    drawn = F.when(F.col("rank") <= able.count() * percent // 100, F.col("rank"))
    others = scored.filter(F.col("n_words") < least_words).withColumn("rank", F.lit(None).cast("long"))
    return ranked.withColumn("rank", drawn).unionByName(others)


def selection_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's likeness to the benchmark texts, and its place among the tenth that is drawn by it."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    found = draw(importance_weights(docs, spark.read.parquet(f"{data_dir}/benchmark.parquet")))
    return found.select("doc_id", "n_features", "weight", "score", "rank")
