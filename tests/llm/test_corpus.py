"""Corpus operators against brute force on small made-up texts: missing, empty, repeated and odd rows included."""

from __future__ import annotations

import itertools
import os
import random
import re
import tracemalloc
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from learnlytics.llm import (decontaminate, fixity, language_model, lines, mixing, secrets, similar, token_files, toxicity,
                             winnowing)

LOWER = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, row string, node long, size long, root long"


def spaced(text):
    return re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(LOWER))


def made_up_texts() -> list[str | None]:
    pick = random.Random(5)
    words = ["Alpha", "beta", "gämma", "delta", "x1", "eps,", "zeta.", "Éta", "theta", "iota", "kappa", "mu"]
    base = [" ".join(pick.choices(words, k=n)) for n in (60, 45, 30, 25, 20, 12, 6, 3, 1)]
    near = []
    for text in base[:4]:
        for _ in range(6):
            cut = text.split(" ")
            cut[pick.randrange(len(cut))] = pick.choice(words)
            near.append(" ".join(cut))
    shared = "this line of more than forty characters stands in many texts"
    return [*base, *near, *[f"{shared}\n{t}\n  {shared.upper()} \n" for t in base[:6]], None, None, "", "", " \t\n", "\n\n", base[0], base[0],
            "ALPHA beta", "alpha\tBETA", "z" * 5000, "longword " * 400, "中文 文本　x"]


@pytest.fixture(scope="module")
def texts():
    return made_up_texts()


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(i * 3, t, "en", ("a", "b", None, "é")[i % 4], i, "r", i, i, i) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def odd(spark):
    """Rows without doc_ids and repeated rows."""
    return spark.createDataFrame([(None, "one two three four five six", "s"), (None, None, None), (7, "a b", "s"), (7, "a b", "s"),
                                  (7, None, "t")], "doc_id long, text string, source string")


def test_similar_documents_equal_brute_force(docs, texts):
    for similarity, length in ((0.85, 4), (0.8, 5), (0.5, 2)):
        sets = {}
        for i, text in enumerate(texts):
            w = spaced(text)
            sets[3 * i] = {tuple(w[k : k + length]) for k in range(max(1, len(w) - length + 1))} if w else set()
        root = {i: i for i in sets}
        for a, b in itertools.combinations(sets, 2):
            if sets[a] and 100 * len(sets[a] & sets[b]) >= round(100 * similarity) * len(sets[a] | sets[b]):
                low, high = sorted((root[a], root[b]))
                root = {i: low if r == high else r for i, r in root.items()}
        got = similar.similar_documents(docs, similarity, length).collect()
        assert {r.doc_id: (r.n_shingles, r.component_id) for r in got} == {i: (len(s), root[i]) for i, s in sets.items()}


def test_large_families_are_compared_whole(spark, monkeypatch):
    """Chains of near copies around one passage, in blocks of a few sets; some texts have no doc_id."""
    monkeypatch.setattr(similar, "BLOCK", 8)
    pick = random.Random(3)
    passage, texts = [f"p{i}" for i in range(40)], []
    for chain in range(6):
        text = passage + [f"c{chain}x{i}" for i in range(12)]
        for _ in range(25):
            text = list(text)
            text[pick.randrange(len(text))] = f"n{len(texts)}"
            texts.append(" ".join(text))
    sets = [{tuple(w[k : k + 2]) for k in range(len(w) - 1)} for w in map(str.split, texts)]
    root = list(range(len(texts)))
    for a, b in itertools.combinations(root[:], 2):
        if 10 * len(sets[a] & sets[b]) >= 8 * len(sets[a] | sets[b]):
            low, high = sorted((root[a], root[b]))
            root = [low if r == high else r for r in root]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert 6 <= len(set(root)) < 100
    assert {r.doc_id: r.component_id for r in similar.similar_documents(docs, 0.8, 2).collect()} == dict(enumerate(root))


def test_large_families_do_not_read_the_documents_again(spark, monkeypatch):
    """Groups of near copies around one passage, which stay apart after the first comparison of a large family."""
    passage = [f"p{k}" for k in range(40)]
    rows = [(i, " ".join([*passage, *(f"g{i % 4}x{k}" for k in range(12)), f"n{i}"])) for i in range(40)]
    read = spark.sparkContext.accumulator(0)

    def counted(batches):
        for batch in batches:
            read.add(batch.num_rows)
            yield batch

    passes = []
    for block in (1024, 8):
        monkeypatch.setattr(similar, "BLOCK", block)
        docs = spark.createDataFrame(rows, "doc_id long, text string").mapInArrow(counted, "doc_id long, text string")
        before = read.value
        assert {r.doc_id: r.component_id for r in similar.similar_documents(docs, 0.8, 2).collect()} == {i: i % 4 for i in range(40)}
        passes.append((read.value - before) / len(rows))
    assert passes[0] == passes[1] > 0


def test_texts_without_doc_id_keep_their_links(spark):
    words = [f"w{i}" for i in range(60)]
    rows = [(None, " ".join(words)), (None, " ".join(words)), (4, " ".join(words[:-1])), (9, " ".join(words[1:])), (2, "w1 w2")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = sorted((r.doc_id or 0, r.component_id) for r in similar.similar_documents(docs, 0.95, 2).collect())
    assert got == [(0, 4), (0, 4), (2, 2), (4, 4), (9, 4)]


def test_a_set_inside_one_of_twice_its_size_is_linked(spark):
    words = [f"w{i}" for i in range(21)]
    docs = spark.createDataFrame([(1, " ".join(words[:11])), (2, " ".join(words))], "doc_id long, text string")
    assert {r.component_id for r in similar.similar_documents(docs, 0.5, 2).collect()} == {1}


def test_benchmark_passages_equal_brute_force(spark, docs, texts, monkeypatch):
    items = [(1, texts[0]), (2, "beta alpha"), (3, None), (4, "!!"), (5, texts[4]), (5, texts[4]), (6, "gämma-delta")]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    plain = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (t or "").translate(LOWER))
    windows = defaultdict(set)
    for i, t in items:
        w = plain(t)
        for k in range(max(1, len(w) - 12) if w else 0):
            windows[tuple(w[k : k + 13])].add(i)
    want = {}
    for i, text in enumerate(texts):
        w, hit, found = plain(text), set(), set()
        for window, owners in windows.items():
            for k in range(len(w) - len(window) + 1):
                if tuple(w[k : k + len(window)]) == window:
                    hit.update(range(k, k + len(window)))
                    found |= owners
        want[3 * i] = (len(w), len(hit), {str(x) for x in found})
    for slice_words in (500_000, 60):
        monkeypatch.setattr(decontaminate, "SLICE_WORDS", slice_words)
        got = decontaminate.benchmark_passages(docs, benchmark).collect()
        assert {r.doc_id: (r.n_words, r.n_hit, {m.item_id for m in r.matches}) for r in got} == want
    assert decontaminate.benchmark_passages(docs, benchmark.limit(0)).filter("n_hit > 0").count() == 0


def test_shared_lines_go_but_for_the_last_document(docs, texts):
    holders = defaultdict(set)
    key = lambda line: line.strip(" \t\n\x0b\f\r").translate(LOWER)
    for i, text in enumerate(texts):
        for line in (text or "").split("\n"):
            if len(key(line)) >= 40:
                holders[key(line)].add(3 * i)
    gone = {k: max(v) for k, v in holders.items() if len(v) >= 5}
    assert gone
    for r in lines.without_shared_lines(docs).collect():
        cut = (texts[r.doc_id // 3] or "").split("\n")
        kept = [x for x in cut if gone.get(key(x), r.doc_id) == r.doc_id]
        assert (r.n_lines, r.n_dropped, r.kept) == (len(cut), len(cut) - len(kept), "\n".join(kept))


def test_texts_of_many_shared_lines_take_time_in_proportion(spark):
    import time

    text = "\n".join(f"line {i} that stands in every one of these six texts" for i in range(100_000))
    docs = spark.createDataFrame([(i, text) for i in range(6)], "doc_id long, text string").repartition(6)
    start = time.perf_counter()
    got = {r.doc_id: (r.n_lines, r.n_dropped, len(r.kept)) for r in lines.without_shared_lines(docs).collect()}
    assert got == {i: (100_000, 100_000 * (i < 5), len(text) * (i == 5)) for i in range(6)}
    assert time.perf_counter() - start < 60


def test_lines_of_rows_without_ids(spark):
    line = "a line that is longer than forty characters, shared"
    docs = spark.createDataFrame([(None, f"{line}\n{i}") for i in range(6)], "doc_id long, text string")
    assert {r.n_dropped for r in lines.without_shared_lines(docs).collect()} == {0}
    with_one = docs.union(spark.createDataFrame([(3, line)], docs.schema))
    assert {(r.doc_id, r.n_dropped) for r in lines.without_shared_lines(with_one).collect()} == {(None, 1), (3, 0)}


def test_mixing_keeps_targets_and_limits(docs, texts):
    plan = mixing.mixing_plan(docs)
    taken = mixing.with_copies(docs.withColumn("words", mixing.word_count("text")), plan).collect()
    assert len(taken) == len(texts) and all(0 <= r.copies <= 3 for r in taken)
    total = sum(len(spaced(t)) for t in texts)
    assert abs(sum({r.source: r.target for r in taken}.values()) - total) < 1e-6
    largest = max(len(spaced(t)) for t in texts)
    assert total <= sum(r.words * r.copies for r in taken) <= total + largest
    mixed = mixing.mixed_documents(docs)
    assert mixed.columns == docs.columns and sorted(map(tuple, mixed.select("doc_id", "source").collect()), key=str) == sorted(
        ((r.doc_id, r.source) for r in taken for _ in range(r.copies if r.words else 0)), key=str)


def test_targets_stop_at_three_times_the_source(spark):
    # Made-up sizes: the second source is far too small for its weight.
    sizes = spark.createDataFrame([("a", 1000), ("b", 10), (None, 90)], "source string, source_size long")
    got = {r.source: r.target for r in mixing.source_targets(sizes).collect()}
    assert got == {"a": 800.0, "b": 30.0, None: 270.0}


def test_fingerprints_share_what_texts_share(docs, texts):
    got = {r.doc_id: r for r in docs.select("doc_id", winnowing.fingerprint(F.col("text")).alias("f")).withColumn(
        "hashes", winnowing.hashes(F.col("f"))).withColumn("at", winnowing.positions(F.col("f"))).collect()}
    reach = winnowing.GRAM + winnowing.WINDOW - 1
    cut = lambda word: [word[k : k + 8] for k in range(max(1, len(word) - 7))]
    pieces = {3 * i: [p for word in re.findall(r"\S+", t or "", re.ASCII) for p in cut(word)] for i, t in enumerate(texts)}
    for a, b in itertools.combinations(pieces, 2):
        if pieces[a] == pieces[b]:
            assert got[a].hashes == got[b].hashes
        runs = lambda x: {tuple(x[k : k + reach]) for k in range(len(x) - reach + 1)}
        if runs(pieces[a]) & runs(pieces[b]):
            assert set(got[a].hashes) & set(got[b].hashes)
    for i, row in got.items():
        assert bool(row.f) == bool(pieces[i]) and row.at == sorted(row.at) and all(0 <= k < len(pieces[i]) for k in row.at)


def test_fingerprints_of_unbroken_text_outlive_a_shift(spark):
    # Random Chinese characters without a space, and the same with one more at the front.
    text = "".join(random.Random(6).choices([chr(c) for c in range(0x4E00, 0x5E00)], k=300))
    both = spark.createDataFrame([(text, "新" + text)], "a string, b string")
    print_of = lambda name: winnowing.hashes(winnowing.fingerprint(F.col(name)))
    assert both.select(winnowing.likeness(print_of("a"), print_of("b"))).first()[0] > 0.9


def test_next_document_follows_the_order(docs, texts):
    got = {r.doc_id: r.next.text for r in winnowing.with_next_document(docs.select("doc_id", "text")).collect()}
    assert got == {3 * i: texts[(i + 1) % len(texts)] for i in range(len(texts))}


def test_token_files_round_trip(spark, docs, texts):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    start, want = 0, []
    for i, text in enumerate(texts):
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        want.append((3 * i, start, len(ids), zlib.crc32(b"".join(x.to_bytes(4, "little") for x in ids))))
        start += len(ids)
    assert sorted(map(tuple, token_files.tokenized(docs).collect())) == want


def test_encoder_cuts_as_the_tokenizer_does():
    from hypothesis import given, settings
    from hypothesis import strategies as st
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    encoder, tokenizer = token_files.Encoder(path, 0), Tokenizer.from_file(path)
    marked = "a <|endoftext|> b"
    assert encoder.encode(marked) == b"".join(x.to_bytes(2, "little") for x in (64, 220, 50256, 275, 0))
    plain = st.text(alphabet=" \n\t a'sbl1.é中😀\xa0\x00<|endoftext|>", max_size=30)

    @settings(max_examples=500, deadline=None)
    @given(plain | st.lists(plain | st.just("<|endoftext|>"), max_size=4).map("".join))
    def same(text):
        ids = [*tokenizer.encode(text, add_special_tokens=False).ids, 0]
        assert encoder.encode(text) == b"".join(x.to_bytes(2, "little") for x in ids)

    same()


def test_baseline_scores_are_exact_and_the_model_knows_copies(docs, texts):
    import math

    training = docs.filter("doc_id % 2 = 0")
    tokens = {3 * i: [*spaced(t), None] for i, t in enumerate(texts)}
    counts = Counter(w for i, own in tokens.items() if i % 2 == 0 for w in own)
    total, room = sum(counts.values()), sum(counts.values()) + len(counts) + 1
    got = {r.doc_id: r for r in language_model.model_scores(docs, training).collect()}
    assert len(got) == len(texts)
    for i, own in tokens.items():
        r = got[i]
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(own), sum(w in counts for w in own), total)
        assert r.base_score == pytest.approx(sum(math.log10((counts[w] + 1) / room) for w in own)) and r.score < 0


def test_model_holds_every_pair_in_slices_of_any_size(spark, monkeypatch):
    import math

    pick = random.Random(4)
    texts = [" ".join(pick.choices([f"w{i}" for i in range(300)], k=8)) for _ in range(200)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    own = [[None, *t.split(), None] for t in texts]
    words, pairs = Counter(w for t in own for w in t[1:]), Counter(p for t in own for p in itertools.pairwise(t))
    assert sum(n == 1 for n in pairs.values()) > 1000
    middle = lambda n: language_model.MIDDLE[sum(n >= x for x in language_model.LEVELS)]
    room, weight = sum(words.values()) + len(words) + 1, language_model.PAIR_WEIGHT
    want = [sum(math.log10(weight * middle(pairs[a, b]) / max(middle(words[a]), middle(pairs[a, b]))
                           + (1 - weight) * (middle(words[b]) + 1) / room) for a, b in itertools.pairwise(t)) for t in own]
    whole = {r.doc_id: r.score for r in language_model.model_scores(docs, docs).collect()}
    # The filter takes a few counts for one level higher.
    assert sum(whole[i] == pytest.approx(x) for i, x in enumerate(want)) > 120
    assert all(whole[i] == pytest.approx(x, rel=0.1) for i, x in enumerate(want))
    monkeypatch.setattr(language_model, "SLICE_BYTES", 500)
    assert {r.doc_id: r.score for r in language_model.model_scores(docs, docs).collect()} == pytest.approx(whole)


def test_filter_regions_are_built_in_bounded_memory():
    keys = np.arange(1_000_000, dtype=np.uint64)
    tracemalloc.start()
    language_model.Filter.region(keys, np.ones(len(keys), np.int64))
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 25_000_000


def test_scores_do_not_depend_on_how_texts_are_grouped(spark, monkeypatch):
    from learnlytics.llm.words import chunks

    column = pa.array([f"some words {i} " * 40_000 for i in range(20)] + [None, "", "x" * 9_000_000, "a b"])
    groups = list(language_model._groups(column))
    assert len(groups) > 2 and [c[:2] for g in groups for c in g] == [c[:2] for c in chunks(column)]
    assert all(sum(len(c[2]) for c in g[:-1]) < language_model.HELD_BYTES for g in groups)
    docs = spark.createDataFrame([(i, f"w{i % 5} w{i % 3} w{i}") for i in range(100)], "doc_id long, text string")
    whole = {r.doc_id: r.score for r in language_model.model_scores(docs, docs).collect()}
    for size in ("7", "50"):
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", size)
        try:
            assert {r.doc_id: r.score for r in language_model.model_scores(docs, docs).collect()} == pytest.approx(whole)
        finally:
            spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")


def test_the_word_before_helps_with_unseen_texts(spark):
    pick = random.Random(8)
    # Made-up texts of phrases: three words that always come in the same order.
    phrases = [[f"w{pick.randrange(400)}" for _ in range(3)] for _ in range(150)]
    texts = [" ".join(w for p in pick.choices(phrases, k=20) for w in p) for _ in range(300)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = language_model.model_scores(docs.filter("doc_id >= 250"), docs.filter("doc_id < 250")).collect()
    assert len(got) == 50 and all(r.score > r.base_score + 0.3 * r.n_tokens for r in got)


def test_toxicity_learns_words_stems_and_disguises(spark):
    # Made-up labelled texts: "blorg" with any ending is toxic.
    pick = random.Random(3)
    clean = [" ".join(pick.choices(["the", "day", "was", "long", "and", "warm"], k=12)) for _ in range(60)]
    toxic = [f"{t} blorg{e} you" for t, e in zip(clean, itertools.cycle(["ing", "ed", "er", "est", "ly"]))][:30]
    labelled = spark.createDataFrame([(t, 0) for t in clean] + [(t, 1) for t in toxic] + [(None, 0), ("x", None)], "text string, toxic int")
    model = toxicity.learn_toxicity(labelled)
    cases = [(1, "a warm day"), (2, "blorgish day"), (3, "BL0RGish day"), (4, "such an 1d1ot"), (5, None), (6, ""), (7, "warm " * 3000 + "blorged")]
    got = {r.doc_id: r.score >= 0.5 for r in toxicity.toxicity_scores(spark.createDataFrame(cases, "doc_id long, text string"), model).collect()}
    assert got == {1: False, 2: True, 3: True, 4: True, 5: False, 6: False, 7: True}


def test_audit_finds_exactly_the_damage(spark):
    pages = spark.createDataFrame([(i, f"http://x/{i}", "page " * (i * 37 % 900)) for i in range(300)] + [(None, None, None), (5, "http://x/5", "twice")],
                                  "page_id long, url string, html string")
    records = fixity.archive_records(pages).cache()
    assert fixity.audit(records, records).count() == 0
    # Deliberately damaged copy for the test.
    hit = [tuple(r) for r in records.select("file", "offset").orderBy("offset").collect()]
    lost, changed = hit[40], hit[200]
    copy = records.filter(F.col("offset") != lost[1]).withColumn(
        "record", F.when(F.col("offset") == changed[1], F.lit(b"?")).otherwise(F.col("record")))
    got = {(r.file, r.offset, r.damage) for r in fixity.audit(records, copy).collect()}
    assert got == {(*lost, "missing"), (*changed, "changed")}
    assert {r.damage for r in fixity.audit(records.limit(0), records).collect()} == {"extra"}


def test_secret_scan_removes_false_positives(spark):
    # Made-up credentials and long words.
    pick = random.Random(9)
    texts = []
    for i in range(120):
        real = i % 2
        run = "".join(pick.choices("0123456789abcdef", k=24)) if real else "".join(pick.choices(["tion", "ther", "ing", "and"], k=6)) + "s"
        texts.append((i, f"some words {'password=' if real else 'then '}{run} and more", "s"))
    docs = spark.createDataFrame([*texts, (500, None, None), (501, "", "s")], "doc_id long, text string, source string")
    findings = secrets.candidates(docs).filter("doc_id < 80").select("doc_id", "at", (F.col("doc_id") % 2).alias("secret"))
    got = {r.doc_id: r.score >= 0.5 for r in secrets.secret_scan(docs, findings).collect()}
    assert got == {i: bool(i % 2) for i in range(120)}


def test_short_and_broken_up_values_are_candidates(spark):
    # Made-up credentials.
    cases = [("password=Tr0ub4dor&3 and more", "Tr0ub4dor&3"), ("see postgres://app:s3c!r@t@db.local:5432/x", "s3c!r@t"),
             ('{"pwd": "ab$9"}', "ab$9"), ("the password hunter2.", "hunter2"), ("Password=x!y%z;Server=db", "x!y%z"),
             ("a=1&token=0123456789abcdef01&b=2", "0123456789abcdef01"), ("secret: q!abcdefghijklmnop1", "q!abcdefghijklmnop1"),
             ("plain 0123456789abcdef01, here", "0123456789abcdef01")]
    docs = spark.createDataFrame([(i, t, "s") for i, (t, _) in enumerate(cases)], "doc_id long, text string, source string")
    got = {(r.doc_id, r.candidate) for r in secrets.candidates(docs).collect()}
    assert {(i, want) for i, (_, want) in enumerate(cases)} <= got
    none = spark.createDataFrame([(1, "plain words, none of them long", "s"), (2, None, None)], docs.schema)
    assert secrets.candidates(none).count() == 0


def test_long_values_come_back_whole(spark):
    # Made-up credential of 5,000 characters in which many others could begin.
    value = "a=b:c=" * 833 + "zz"
    docs = spark.createDataFrame([(1, f"password={value} next words", "s"), (2, f"password={value}", "s")], "doc_id long, text string, source string")
    first = secrets.candidates(docs).filter("at = 0").collect()
    assert [(r.candidate, r.after) for r in sorted(first)] == [(value, "next"), (value, "")]


def test_secrets_are_judged_by_the_words_of_all_texts(spark):
    # Made-up credential.
    docs = spark.createDataFrame([(1, "river stone river", "s"), (2, "token=0123456789abcdef01 Expires soon", "s"), (3, None, None)],
                                 "doc_id long, text string, source string")
    assert secrets.common_words(docs) == ["river", "expires", "soon", "stone"]
    assert [(r.before, r.after) for r in secrets.candidates(docs).collect()] == [("token", "expires")]


def test_missing_and_repeated_ids(odd):
    assert similar.similar_documents(odd).count() == 5
    assert lines.without_shared_lines(odd).count() == 5
    assert token_files.tokenized(odd).count() == 5
    assert language_model.model_scores(odd, odd).count() == 5
    assert winnowing.with_next_document(odd.select("doc_id", "text")).count() == 5
    assert mixing.with_copies(odd, mixing.mixing_plan(odd)).count() == 5


def test_empty_tables(odd):
    none = odd.limit(0)
    assert similar.similar_documents(none).count() == 0
    assert lines.without_shared_lines(none).count() == 0
    assert token_files.tokenized(none).count() == 0
    assert language_model.model_scores(odd, none).count() == 5
    assert winnowing.with_next_document(none.select("doc_id", "text")).count() == 0
    assert mixing.mixed_documents(none).count() == 0
    assert toxicity.learn_toxicity(none.select("text", F.lit(1).alias("toxic")))["lexicon"]
