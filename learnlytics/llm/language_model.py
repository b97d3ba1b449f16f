"""Texts scored by a bigram model whose counts lie in a log-frequency Bloom filter.

The filter holds each counted word or word pair once per level of its
quantised count, so the count is read back by asking for level after level until one
is missing.  It is built in regions, one per part of the counts, and grows with them: every
word and pair is in it.  Tasks get it in slices of about ``SLICE_BYTES`` and hold
one at a time; a group of texts of about ``HELD_BYTES`` asks all slices in turn, and each answers for its own keys.

A token's probability mixes what followed the word before it with how frequent
the token is by itself.  Beside this, exact counts give every text a unigram baseline: frequent
words are looked up in a table that all tasks hold, of at most ``FREQUENT`` words by
its definition, and rare words meet their counts in the task that owns them.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .tables import written
from .words import SPACED, blobs, chunks, hash_words, mix

#: A word is frequent if more than one in so many tokens is that word.
FREQUENT = 50_000
#: Size of the part of the filter that a task holds at a time.
SLICE_BYTES = 64_000_000
BITS_PER_LEVEL = 10
PROBES = 4
#: Weight of what follows the word before; the rest goes to the token by itself.
PAIR_WEIGHT = 0.4
#: Text that a worker takes in hand at a time, however many texts come in a batch.
HELD_BYTES = 8_000_000
PART_BYTES = 16_000_000
#: Keys entered into the filter at a time, which bounds the memory for their places.
STEP = 100_000
#: Quantised counts: each level's least count.
LEVELS = np.unique(np.floor(1.5 ** np.arange(60))).astype(np.int64)
#: The middle of each count level; level 0 was never counted.
MIDDLE = np.concatenate([[0.0], np.sqrt(LEVELS * np.append(LEVELS[1:] - 1.0, LEVELS[-1]))])
END = np.uint64(0x0DDB1A5E5BAD5EED)


def _sequence(words: np.ndarray, begins: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(tokens, the token before each, row of each): every text's words and its end; an end also stands before it."""
    ends = begins[1:] + np.arange(len(begins) - 1)
    tokens = np.full(len(words) + len(begins) - 1, END, np.uint64)
    inner = np.ones(len(tokens), bool)
    inner[ends] = False
    tokens[inner] = words
    before = np.concatenate([[END], tokens[:-1]]).astype(np.uint64)
    return tokens, before, np.repeat(np.arange(len(begins) - 1), np.diff(begins) + 1)


def _pairs(before: np.ndarray, tokens: np.ndarray) -> np.ndarray:
    return mix(before * np.uint64(0x9E3779B97F4A7C15) + tokens)


def _groups(texts: pa.Array) -> Iterator[list[tuple[int, int, np.ndarray, np.ndarray]]]:
    """Chunks of texts in groups of about ``HELD_BYTES``."""
    group, size = [], 0
    for chunk in chunks(texts):
        group.append(chunk)
        size += len(chunk[2])
        if size >= HELD_BYTES:
            yield group
            group, size = [], 0
    if group:
        yield group


def _count(parts: int):
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in (g for batch in batches for g in _groups(batch.column(0))):
            tokens, before = map(np.concatenate, zip(*[_sequence(*hash_words(data, offsets, SPACED))[:2] for _, _, data, offsets in group]))
            for pair in (False, True):
                keys, counts = np.unique(_pairs(before, tokens) if pair else tokens, return_counts=True)
                cut = list(blobs((keys % np.uint64(parts)).astype(np.int64), keys, counts.astype(np.uint32)))
                yield pa.RecordBatch.from_arrays(
                    [pa.array([p for p, _ in cut], pa.int64()), pa.array([pair] * len(cut)),
                     *(pa.array([c[i] for _, c in cut], pa.binary()) for i in (0, 1))], ["part", "pair", "keys", "counts"])
    return read


def _joined(blobs_of: pa.ChunkedArray, kind: type) -> np.ndarray:
    """All values of a column of byte strings, copied once."""
    out, at = np.empty(pc.sum(pc.binary_length(blobs_of)).as_py() or 0, np.uint8), 0
    for blob in (b for chunk in blobs_of.chunks for b in chunk):
        held = np.frombuffer(blob.as_buffer(), np.uint8)
        out[at : at + len(held)] = held
        at += len(held)
    return out.view(kind)


def _sum(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys in order with their summed counts."""
    order = np.argsort(keys)
    keys, counts = keys[order], counts[order]
    del order
    first = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]])) if len(keys) else np.zeros(0, np.int64)
    return keys[first], np.add.reduceat(counts, first, dtype=np.int64) if len(keys) else counts.astype(np.int64)


def _merge(group: pa.Table) -> pa.Table:
    """The summed word counts of one part, and its region of the filter, which holds its words and pairs."""
    of_kind = lambda column, pair: group[column].filter(pc.equal(group["pair"], pair))
    (words, counts), (pairs, pair_counts) = (
        _sum(_joined(of_kind("keys", pair), np.uint64), _joined(of_kind("counts", pair), np.uint32)) for pair in (False, True))
    region = Filter.region(np.concatenate([words, pairs]), np.concatenate([counts, pair_counts]))
    return pa.table({"part": pa.array([group["part"][0].as_py()], pa.int64()), "keys": pa.array([words.tobytes()], pa.binary()),
                     "counts": pa.array([counts.tobytes()], pa.binary()), "total": pa.array([int(counts.sum())], pa.int64()),
                     "region": pa.array([region], pa.binary())})


class Filter:
    """A log-frequency Bloom filter in slices, each some regions on end; a key's region is its part."""

    def __init__(self, parts: int):
        self.slices: list[Broadcast] = []
        self.slice_of, self.base, self.sizes = np.full(parts, -1), np.zeros(parts, np.int64), np.zeros(parts, np.int64)

    @classmethod
    def sent(cls, counted: DataFrame, parts: int) -> Filter:
        """The filter of ``counted(part, region)``, sent to all tasks slice by slice."""
        out, held, size, send = cls(parts), [], 0, counted.sparkSession.sparkContext.broadcast

        for part, region in counted.select("part", "region").toLocalIterator():
            if held and size + len(region) > SLICE_BYTES:
                out.slices.append(send(b"".join(held)))
                held, size = [], 0
            out.slice_of[part], out.base[part], out.sizes[part] = len(out.slices), size, len(region)
            held.append(bytes(region))
            size += len(region)
        if held:
            out.slices.append(send(b"".join(held)))
        return out

    @staticmethod
    def places(keys: np.ndarray, level: int, probe: int, bits: np.ndarray | int) -> np.ndarray:
        salt = np.uint64((level * PROBES + probe + 1) * 0xD6E8FEB86659FD93 % 2**64)
        return (mix(keys ^ salt) % np.asarray(bits, np.uint64)).astype(np.int64)

    @classmethod
    def region(cls, keys: np.ndarray, counts: np.ndarray) -> bytes:
        top = np.searchsorted(LEVELS, counts, "right").astype(np.uint8)
        size = int(top.sum(dtype=np.int64)) * BITS_PER_LEVEL // 8 + 8
        bits = np.zeros(size * 8, bool)
        for level in range(int(top.max(initial=0))):
            for at in range(0, len(keys), STEP):
                mine = keys[at : at + STEP][top[at : at + STEP] > level]
                for probe in range(PROBES):
                    bits[cls.places(mine, level, probe, size * 8)] = True
        return np.packbits(bits).tobytes()

    def levels(self, asked: list[np.ndarray]) -> list[np.ndarray]:
        """The count level of each key of each array; 0 if it was never counted."""
        parts = [(keys % np.uint64(len(self.sizes))).astype(np.int32) for keys in asked]
        found = [np.zeros(len(keys), np.uint8) for keys in asked]
        for i, held in enumerate(self.slices):
            bits = np.frombuffer(held.value, np.uint8)
            for keys, part, level in zip(asked, parts, found):
                mine = np.flatnonzero(self.slice_of[part] == i)
                level[mine] = self._levels(bits, keys[mine], part[mine])
            if len(self.slices) > 1:
                _let_go(held)
        return found

    def _levels(self, bits: np.ndarray, keys: np.ndarray, part: np.ndarray) -> np.ndarray:
        level, open_keys = np.zeros(len(keys), np.uint8), np.arange(len(keys))
        for at in range(len(LEVELS)):
            for probe in range(PROBES):
                own = part[open_keys]
                place = self.places(keys[open_keys], at, probe, self.sizes[own] * 8)
                open_keys = open_keys[(bits[self.base[own] + (place >> 3)] >> (7 - (place & 7)).astype(np.uint8)) & 1 == 1]
            if not len(open_keys):
                break
            level[open_keys] = at + 1
        return level


def _let_go(held: Broadcast) -> None:
    """Forget the loaded value of a broadcast, which would else stay in memory; tasks load it again from their disk.

    With encrypted input and output there is no such file, and the value stays.
    """
    if getattr(held, "_path", None):
        vars(held).pop("_value", None)


def _score(model, known: Filter, parts: int):
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        common, common_counts, total, distinct = model.value
        room = total + distinct + 1
        for batch, group in ((b, g) for b in batches for g in _groups(b.column(1))):
            cut, asked = [], []
            for row, end, data, offsets in group:
                words, begins = hash_words(data, offsets, SPACED)
                tokens, before, _ = _sequence(words, begins)
                alone, place = np.unique(tokens, return_inverse=True)
                cut.append((row, end, begins, alone, place.astype(np.int32)))
                asked += [alone, _pairs(before, tokens)]
            levels = known.levels(asked)
            del asked
            for i, (row, end, begins, alone, place) in enumerate(cut):
                single, pair = MIDDLE[levels[2 * i]], MIDDLE[levels[2 * i + 1]]
                tokens = alone[place]
                rows = np.repeat(np.arange(end - row), np.diff(begins) + 1)
                previous = np.concatenate([[np.searchsorted(alone, END)], place[:-1]])
                after = np.maximum(single[previous], np.maximum(pair, 1))
                chance = PAIR_WEIGHT * pair / after + (1 - PAIR_WEIGHT) * (single[place] + 1) / room
                score = np.bincount(rows, np.log10(chance), end - row)
                at = np.minimum(np.searchsorted(common, alone), max(len(common) - 1, 0))
                found = common[at] == alone if len(common) else np.zeros(len(alone), bool)
                exact = np.where(found, common_counts[at] if len(common) else 0, 0)
                n_tokens = np.diff(begins) + 1
                base = np.bincount(rows, np.where(found, np.log10(exact + 1.0), 0)[place], end - row) - n_tokens * np.log10(room)
                n_known = np.bincount(rows, found[place], end - row).astype(np.int64)
                rare = ~found[place]
                apart = blobs((tokens[rare] % np.uint64(parts)).astype(np.int64), tokens[rare], rows[rare].astype(np.int32))
                yield pa.RecordBatch.from_arrays(
                    [pa.array([uuid.uuid4().hex]), pa.array([batch.column(0).slice(row, end - row).to_pylist()], pa.list_(pa.int64())),
                     *(pa.array([x.tolist()], pa.list_(t)) for x, t in ((n_tokens, pa.int64()), (n_known, pa.int64()),
                                                                        (base, pa.float64()), (score, pa.float64()))),
                     pa.array([[{"part": p, "keys": k, "rows": r} for p, (k, r) in apart]],
                              pa.list_(pa.struct([("part", pa.int64()), ("keys", pa.binary()), ("rows", pa.binary())])))],
                    ["block", "doc_id", "n_tokens", "n_known", "base", "score", "rare"])
    return read


def _look_up(words: pd.DataFrame, counted: pd.DataFrame) -> pd.DataFrame:
    """What the rare words of one part add to the baseline of each text, by block."""
    keys = np.frombuffer(b"".join(counted["keys"]), np.uint64)
    counts = np.frombuffer(b"".join(counted["counts"]), np.int64)
    out = []
    for block, own, rows in zip(words["block"], words["keys"], words["rows"]):
        own, rows = np.frombuffer(own, np.uint64), np.frombuffer(rows, np.int32)
        at = np.minimum(np.searchsorted(keys, own), max(len(keys) - 1, 0))
        count = np.where(keys[at] == own, counts[at], 0) if len(keys) else np.zeros(len(own), np.int64)
        texts, place = np.unique(rows, return_inverse=True)
        out.append((block, texts.tobytes(), np.bincount(place, np.log10(count + 1.0)).astype(np.float64).tobytes(),
                    np.bincount(place, count > 0).astype(np.int32).tobytes()))
    return pd.DataFrame(out, columns=["block", "rows", "base", "known"])


def _finish(blocks: pd.DataFrame, added: pd.DataFrame) -> pd.DataFrame:
    out = []
    for b in blocks.itertuples():
        base, known = np.array(b.base, float), np.array(b.n_known)
        for rows, more, seen in zip(added["rows"], added["base"], added["known"]):
            rows = np.frombuffer(rows, np.int32)
            base[rows] += np.frombuffer(more, np.float64)
            known[rows] += np.frombuffer(seen, np.int32)
        out.append(pd.DataFrame({"doc_id": pd.array(list(b.doc_id), "Int64"), "n_tokens": b.n_tokens, "n_known": known,
                                 "base_score": base, "score": b.score}))
    return pd.concat(out) if out else pd.DataFrame(columns=["doc_id", "n_tokens", "n_known", "base_score", "score"])


def model_scores(docs: DataFrame, training: DataFrame) -> DataFrame:
    """(doc_id, n_tokens, n_known, train_tokens, base_score, score) of ``docs(doc_id, text)``, learned from ``training(text)``.

    Tokens are the words between ASCII white space, A-Z as a-z, and the end of
    the text.  Scores are log10 probabilities: score by the model, base_score by exact word
    counts with one added.  NULL and empty texts consist of their end; without
    training texts every token is unknown.
    """
    spark = docs.sparkSession
    size = training.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = int(size // PART_BYTES) + 12
    counted = written(training.select("text").mapInArrow(_count(parts), "part long, pair boolean, keys binary, counts binary")
                      .groupBy("part").applyInArrow(_merge, "part long, keys binary, counts binary, total long, region binary"), "counts")
    total, distinct = counted.agg(F.coalesce(F.sum("total"), F.lit(0)), F.coalesce(F.sum(F.octet_length("keys")), F.lit(0)) / 8).first()
    distinct = int(distinct)

    def frequent(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for keys, counts in zip(frame["keys"], frame["counts"]):
                n = np.frombuffer(counts, np.int64)
                top = n * FREQUENT > total
                yield pd.DataFrame({"key": np.frombuffer(keys, np.int64)[top], "n": n[top]})

    common = counted.select("keys", "counts").mapInPandas(frequent, "key long, n long").collect()
    keys = np.array([r[0] for r in common], np.int64).view(np.uint64)
    order = np.argsort(keys)
    model = spark.sparkContext.broadcast((keys[order], np.array([r[1] for r in common], np.int64)[order], total, distinct))

    blocks = written(docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        _score(model, Filter.sent(counted, parts), parts), "block string, doc_id array<long>, n_tokens array<long>, n_known array<long>, base array<double>, "
        "score array<double>, rare array<struct<part:long,keys:binary,rows:binary>>"), "blocks")
    rare = blocks.select("block", F.explode("rare").alias("r")).select("block", "r.part", "r.keys", "r.rows")
    single = counted.select("part", "keys", "counts")
    added = rare.groupBy("part").cogroup(single.groupBy("part")).applyInPandas(
        _look_up, "block string, rows binary, base binary, known binary")
    scored = blocks.drop("rare").groupBy("block").cogroup(added.groupBy("block")).applyInPandas(
        _finish, "doc_id long, n_tokens long, n_known long, base_score double, score double")
    return scored.select("doc_id", "n_tokens", "n_known", F.lit(total).cast("long").alias("train_tokens"), "base_score", "score")


def held_out():
    """Documents that the scoring report learns nothing from: a seventh, by checksum of the doc_id."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 7 == 2, F.lit(False))


def scoring_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log probability of every document by a model of six sevenths of them, beside a unigram baseline."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    scores = model_scores(docs, docs.filter(~held_out()))
    return scores.select("doc_id", held_out().alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
