"""Importance weights and the draw against brute force: missing, empty, repeated and odd rows included."""

from __future__ import annotations

import hashlib
import math
import re
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from learnlytics.llm import importance

LOWER = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})
TEXTS = ["Alpha beta, beta-gamma 12", None, "", " \n", "Éta ALPHA é " * 30, "中文 文本　x " + "long" * 300 + " a", "beta " * 25, "beta " * 25, "..."] + [
    f"w{i} w{i % 7} alpha w{i % 3} " * 8 for i in range(40)]
TARGET = ["alpha beta w1 w2 w3", "w5 w5 gamma", None, "beta-beta"]


def features(text, longest):
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(LOWER))
    return words, [" ".join(words[i : i + n]) for n in range(1, longest + 1) for i in range(len(words) - n + 1)]


@pytest.mark.parametrize(("longest", "buckets"), [(1, 10_000), (2, 97)])
def test_weights_and_draw_equal_brute_force(spark, longest, buckets):
    bucket = lambda f: zlib.crc32(f.encode()) % buckets
    own, target = [0] * buckets, [0] * buckets
    for texts, counts in ((TEXTS, own), (TARGET, target)):
        for text in texts:
            for f in features(text, longest)[1]:
                counts[bucket(f)] += 1
    gain = lambda b: math.floor(1000 * math.log((target[b] + 1) * (sum(own) + buckets) / ((own[b] + 1) * (sum(target) + buckets))))
    want = {}
    for i, text in enumerate(TEXTS):
        words, found = features(text, longest)
        weight = sum(gain(bucket(f)) for f in found)
        chance = (int(hashlib.sha256(f"s:{i}".encode()).hexdigest()[:8], 16) + 0.5) / 2**32
        want[i] = [len(words), len(found), weight, weight + math.floor(-1000 * math.log(-math.log(chance))), None]
    able = sorted((i for i in want if want[i][0] >= 20), key=lambda i: (-want[i][3], i))
    for rank, i in enumerate(able[: len(able) * 30 // 100]):
        want[i][4] = rank + 1
    # A column that could clash with those of the result is not passed on.
    docs = spark.createDataFrame([(i, t, 5) for i, t in enumerate(TEXTS)], "doc_id long, text string, weight int").repartition(3)
    weights = importance.importance_weights(docs, spark.createDataFrame([(t,) for t in TARGET], "text string"), longest, buckets)
    got = importance.draw(weights, percent=30, seed="s").collect()
    assert {r.doc_id: [r.n_words, r.n_features, r.weight, r.score, r["rank"]] for r in got} == want and len(got) == len(TEXTS)


def test_checksums_of_any_length():
    data = np.frombuffer(b"a bc def " + b"x" * 65 + b"y" * 64, np.uint8)
    cuts = [(0, 1), (2, 4), (5, 8), (9, 74), (74, 138), (0, 1), (0, 138)]
    got = importance.checksums(data, *np.array(cuts).T)
    assert got.tolist() == [zlib.crc32(data[a:b].tobytes()) for a, b in cuts]
    assert len(importance.checksums(data, np.zeros(0, int), np.zeros(0, int))) == 0


def test_empty_tables_and_missing_ids(spark):
    docs = spark.createDataFrame([(None, "a b c " * 10), (None, "a b c " * 10), (1, None)], "doc_id long, text string")
    none = docs.limit(0)
    assert importance.draw(importance.importance_weights(none, docs)).count() == 0
    got = importance.draw(importance.importance_weights(docs, none), percent=50).collect()
    assert sorted((r.n_words, r["rank"] or 0) for r in got) == [(0, 0), (30, 0), (30, 1)]
    assert importance.importance_weights(docs, docs).agg(F.sum("weight")).first()[0] == 0
