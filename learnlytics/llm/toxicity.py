"""Toxicity scores from a weighted lexicon, matched in one pass per text by an Aho-Corasick automaton.

Texts are folded first: letters that only look Latin, digits that stand for
letters, full width and case do not hide a word.  The lexicon is learned from labelled texts: whole
words and word beginnings (so that new endings of a stem count) that toxic
texts hold and others do not.  Exception phrases, a listed word together with
the word before or after it, take a word's weight away where clean texts use
it so.  The summed weight levels off (one clear word is enough) and is
divided by a power of the text's length, which
is learned as well, and becomes a probability by logistic regression.
"""

from __future__ import annotations

import json
import math
import re
from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: Letters of other scripts and digits, and the Latin letters that they pass for; l and 1 count as i.
LOOKALIKES = {
    "а": "a", "е": "e", "о": "o", "р": "p", "с": "c", "у": "y", "х": "x", "і": "i", "ѕ": "s", "к": "k", "м": "m", "т": "t",
    "α": "a", "ε": "e", "ο": "o", "ρ": "p", "ι": "i", "κ": "k", "ν": "v", "τ": "t", "υ": "u",
    "0": "o", "1": "i", "3": "e", "4": "a", "5": "s", "7": "t", "8": "b", "l": "i",
}
_FOLD = {ord(k): v for k, v in LOOKALIKES.items()} | {0xFF01 + i: chr(0x21 + i).lower() for i in range(94)}
_WORD = re.compile(r"[^\W_]+")
#: Common insults that are listed from the start, as if SEED_TEXTS toxic texts had held each; labels can overrule it.
SEEDS = ("arsehole asshole bastard bitch clown coward cretin creep dimwit disgusting dumbass fool freak idiot imbecile jerk "
         "loser lowlife moron pathetic pig psycho scum shithead sleazy slut stupid trash ugly vermin whore worthless").split()
SEED_TEXTS = 4
#: Labelled texts that the lexicon is learned from, at most; a larger set is sampled by hash.
MOST_LABELLED = 10_000
#: Lengths of the word beginnings tried as stems.
STEMS = (4, 5, 6, 7)
#: Different words that a stem must begin; with fewer, only the whole words count.
ENDINGS = 4
#: Labelled texts that a word must explain to enter the lexicon.
SUPPORT = 3
#: Log odds that a word needs; and the share of toxic texts that makes a word count even if others explain its texts.
LEAST_WEIGHT = 3.0
FREQUENT = 0.025


def fold(text: str | None) -> str:
    """Lower case, with look-alike letters and digits as the Latin letters they stand for."""
    return (text or "").lower().translate(_FOLD)


def _entries(words: list[str]) -> set[str]:
    """Lexicon entries that a text could hold: 'word ' is the whole word, 'word' its beginning."""
    return {w + " " for w in words if len(w) > 2} | {w[:n] for w in words for n in STEMS if len(w) >= n}


def _phrases(words: list[str], entries: set[str]) -> Iterator[tuple[str, str]]:
    """(entry, phrase) for each listed word with its neighbours."""
    for i, word in enumerate(words):
        for entry in _entries([word]) & entries:
            if i:
                yield entry, f"{words[i - 1]} {word}"
            if i + 1 < len(words):
                yield entry, f"{word} {words[i + 1]}"


def learn(texts: list[str], toxic: list[int]) -> dict:
    """A lexicon with exceptions, length power and logistic curve from labelled texts."""
    once: dict[str, str] = {}  # one string per distinct word keeps the task small
    words = [[once.setdefault(w, w) for w in _WORD.findall(fold(t))] for t in texts]
    bad = [i for i, y in enumerate(toxic) if y == 1]
    seeds = {fold(word) + " " for word in SEEDS}
    times = Counter(e for i in bad for e in _entries(sorted(set(words[i]))))
    often = {e for e, n in times.items() if n >= SUPPORT} | seeds
    del times
    holders: dict[str, set[int]] = {e: set() for e in often}
    for i in bad:
        for entry in _entries(sorted(set(words[i]))) & often:
            holders[entry].add(i)
    endings = Counter(e for word in {w for i in bad for w in words[i]} for e in _entries([word]) & often)
    holders = {e: x for e, x in holders.items() if e.endswith(" ") or endings[e] >= ENDINGS}
    clean = Counter(e for i, y in enumerate(toxic) if y != 1 for e in _entries(sorted(set(words[i]))) if e in holders)
    share = (len(bad) + 1) / (len(texts) - len(bad) + 10)
    weight = {e: math.log((len(x) + 0.5 + SEED_TEXTS * (e in seeds)) / (clean[e] + 0.5) / share) for e, x in holders.items()}
    certain = max(FREQUENT * len(bad), 5 * SUPPORT)
    lexicon = {e: w for e, w in weight.items()
               if w > LEAST_WEIGHT and (e in seeds or len(holders[e]) >= certain and not clean[e])}
    # Take the entry that explains most texts not yet explained; those that only come along with one explain none.
    open_texts = set(bad) - {i for e in lexicon for i in holders[e]}
    useful = [e for e in holders if weight[e] > LEAST_WEIGHT]
    while useful:
        gain = {e: len(holders[e] & open_texts) for e in useful}
        useful = [e for e in useful if gain[e] >= SUPPORT]
        if not useful:
            break
        best = max(useful, key=lambda e: (gain[e] * weight[e] - 2 * clean[e], len(e.strip()), e))
        lexicon[best] = weight[best]
        open_texts -= holders[best]
    used: dict[str, list[int]] = defaultdict(lambda: [0, 0])
    for i, y in enumerate(toxic):
        for _, phrase in set(_phrases(words[i], set(lexicon))):
            used[phrase][y == 1] += 1
    exceptions = sorted(p for p, (ok, not_ok) in used.items() if ok >= SUPPORT and ok > 9 * not_ok)
    model = {"lexicon": lexicon, "exceptions": exceptions, "power": 0.05, "slope": 8.0, "offset": -4.0}
    if not 0 < len(bad) < len(texts):
        return model
    matcher = Matcher(model)
    sums = np.array([matcher.weigh(t) for t in texts]).reshape(-1, 2)
    labels = np.array([y == 1 for y in toxic], float)
    fits = []
    for power in (0.05, 0.1, 0.2, 0.35, 0.5):
        fits.append((*_logistic(sums[:, 0] / np.maximum(sums[:, 1], 1) ** power, labels), power))
    loss, model["slope"], model["offset"], model["power"] = min(fits)
    return model


def _logistic(x: np.ndarray, y: np.ndarray) -> tuple[float, float, float]:
    """(loss, slope, offset) of a lightly held-back logistic curve, by Newton steps."""
    at = np.array([1.0, -1.0])
    both = np.stack([x, np.ones_like(x)], 1)
    for _ in range(40):
        p = 1 / (1 + np.exp(-np.clip(both @ at, -30, 30)))
        slope = both.T @ (p - y) + 0.01 * at
        curve = (both * (p * (1 - p))[:, None]).T @ both + 0.01 * np.eye(2)
        at = at - np.clip(np.linalg.solve(curve, slope), -2, 2)
    p = np.clip(1 / (1 + np.exp(-np.clip(both @ at, -30, 30))), 1e-9, 1 - 1e-9)
    return float(-(y * np.log(p) + (1 - y) * np.log(1 - p)).sum()), float(at[0]), float(at[1])


class Matcher:
    """Scores texts with a learned model."""

    def __init__(self, model: dict):
        import ahocorasick

        self.model = model
        self.exceptions = set(model["exceptions"])
        self.automaton = ahocorasick.Automaton()
        for entry, weight in model["lexicon"].items():
            word = entry.strip()
            kinds = self.automaton.get(word, {})
            self.automaton.add_word(word, kinds | {entry.endswith(" "): weight, "length": len(word)})
        if len(self.automaton):
            self.automaton.make_automaton()

    def weigh(self, text: str | None) -> tuple[float, int]:
        """Weight of the listed words of a text, levelling off at 1, and its length in words."""
        text = fold(text)
        best: dict[int, float] = {}
        for end, kinds in self.automaton.iter(text) if len(self.automaton) else ():
            start = end + 1 - kinds["length"]
            if start and text[start - 1].isalnum():
                continue
            whole = end + 1 == len(text) or not text[end + 1].isalnum()
            weight = max(kinds.get(False, 0.0), kinds.get(True, 0.0) if whole else 0.0)
            if weight > best.get(start, 0.0) and not (self.exceptions and self._excepted(text, start)):
                best[start] = weight
        return math.tanh(sum(best.values()) / LEAST_WEIGHT), text.count(" ") + 1

    def _excepted(self, text: str, start: int) -> bool:
        word = _WORD.match(text, start)
        before = _WORD.findall(text[max(0, start - 60) : start])
        after = _WORD.search(text, word.end())
        return bool((before and f"{before[-1]} {word[0]}" in self.exceptions)
                    or (after and f"{word[0]} {after[0]}" in self.exceptions))

    def score(self, text: str | None) -> float:
        total, length = self.weigh(text)
        value = self.model["slope"] * total / length ** self.model["power"] + self.model["offset"]
        return 1 / (1 + math.exp(-max(-30.0, min(30.0, value))))


def learn_toxicity(labelled: DataFrame, most: int = MOST_LABELLED) -> dict:
    """The model that ``labelled(text, toxic)`` teaches; rows without a label are left out.

    At most about ``most`` rows are used, chosen by a hash of their text, and one task learns from them.
    """
    labelled = labelled.select("text", F.col("toxic").cast("int").alias("toxic")).filter("toxic is not null")
    count = labelled.count()
    if count > most:
        labelled = labelled.filter(F.pmod(F.xxhash64("text"), F.lit(1_000_000)) < int(1_000_000 * most / count))

    def fit(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["toxic", "text"])
        return pd.DataFrame({"model": [json.dumps(learn(rows["text"].tolist(), rows["toxic"].tolist()))]})

    found = labelled.groupBy().applyInPandas(fit, "model string").first()
    return json.loads(found[0]) if found else learn([], [])


def toxicity_scores(docs: DataFrame, model: dict) -> DataFrame:
    """(doc_id, score) of every row of ``docs(doc_id, text)``: 0 to 1, higher is likelier toxic.

    NULL and empty texts get the score of a text without listed words.
    """
    def score(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        matcher = Matcher(model)
        for frame in frames:
            yield pd.DataFrame({"doc_id": frame["doc_id"], "score": [matcher.score(t) for t in frame["text"]]})

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInPandas(score, f"doc_id {kind}, score double")


def held_out():
    """Documents that the toxicity report learns nothing from: a fifth, by checksum of the doc_id."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(False))


def toxicity_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document, learned from the labels of four fifths of them."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    labels = spark.read.parquet(f"{data_dir}/labels.parquet").filter(~held_out()).select("doc_id", "toxic")
    model = learn_toxicity(docs.select("doc_id", "text").join(labels, "doc_id"))
    return toxicity_scores(docs, model).select(
        "doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
