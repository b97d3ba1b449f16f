"""The prefix trie against brute force, for tables and for forests cut and joined anywhere."""

from __future__ import annotations

import hashlib
import random
from collections import Counter, defaultdict

from learnlytics.llm import prefix_trie

EMPTY = hashlib.sha256(b"").hexdigest()


def brute_force(conversations: dict[int, list[tuple[str, str]]]) -> dict[tuple[int, int], tuple]:
    """By (smallest conv_id, depth): parent, conversations, children, childless nodes, saved words, digest of those that end."""
    members = defaultdict(list)
    for conv, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(conv)
    children = Counter(path[:-1] for path in members if path)
    leaves, saved = Counter(), Counter()
    for path, own in members.items():
        for depth in range(len(path) + 1):
            leaves[path[:depth]] += not children[path]
            saved[path[:depth]] += (len(own) - 1) * len(path[-1][1].split()) if path else 0
    ends = {p: ",".join(str(c) for c in sorted(own) if len(conversations[c]) == len(p)) for p, own in members.items()}
    return {(min(own), len(p)): (min(members[p[:-1]]) if p else None, len(own), children[p], leaves[p], saved[p],
                                 hashlib.sha256(ends[p].encode()).hexdigest()) for p, own in members.items()}


def made_up(count: int, seed: int) -> dict[int, list[tuple[str, str]]]:
    """Made-up conversations, many of which begin alike or are equal; some have no turns."""
    pick = random.Random(seed)
    return {i * 3: [(pick.choice(["user", "bot"]), pick.choice(["", "hi", "hi there you"])) for _ in range(pick.choice([0, 1, 2, 2, 3, 6]))]
            for i in range(count)}


def test_trie_of_a_table_equals_brute_force(spark):
    conversations = made_up(300, 1) | {900: [("user", "hi")] * 700, 903: [("user", "hi")] * 699}
    rows = [(c, i if i else None, role, text or None, "x") for c, turns in conversations.items() for i, (role, text) in enumerate(turns)]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, path string").repartition(5)
    ids = spark.createDataFrame([(c,) for c in conversations], "conv_id long")
    got = prefix_trie.conversation_trie(turns, ids).collect()
    assert {(r.conv_id, r.depth): (r.parent_conv_id, r.n_convs, r.n_children, r.n_leaves, r.saved_tokens, r.ends_sha256)
            for r in got} == brute_force(conversations)
    assert len(got) == len({(r.conv_id, r.depth) for r in got})


def test_forests_join_wherever_they_are_cut():
    for seed in range(60):
        conversations = made_up(40, seed)
        digest = lambda turn: hashlib.md5(repr(turn).encode()).digest()
        paths = sorted((b"".join(map(digest, turns)), c, [len(t.split()) for _, t in turns]) for c, turns in conversations.items())
        pick, held, nodes = random.Random(seed), None, []
        while paths:
            size = pick.randint(1, 9)
            run, paths = paths[:size], paths[size:]
            by_path = {}
            for path, conv, words in run:
                by_path.setdefault(path, (words, []))[1].append(conv)
            segment, closed = prefix_trie.grow(list(by_path), [len(c) for _, c in by_path.values()], [min(c) for _, c in by_path.values()],
                                               [w for w, _ in by_path.values()])
            nodes += closed
            segment = prefix_trie.Segment.unpacked(*segment.packed())
            if held:
                segment, closed = held.join(segment)
                nodes += closed
            held = segment
        nodes += held.end()
        want = {k: v[1:5] for k, v in brute_force(conversations).items()}
        assert {(n.least, n.depth): (n.convs, n.children, n.leaves, n.saved) for n in nodes} == want and len(nodes) == len(want)


def test_empty_tables_and_missing_ids(spark):
    turns = spark.createDataFrame([(None, 1, "user", "a"), (1, None, None, None), (1, None, None, None)],
                                  "conv_id long, turn long, role string, text string")
    assert prefix_trie.conversation_trie(turns.limit(0)).count() == 0
    got = {(r.conv_id, r.depth, r.n_convs, r.ends_sha256) for r in prefix_trie.conversation_trie(turns).collect()}
    assert got == {(1, 0, 1, EMPTY), (1, 1, 1, EMPTY), (1, 2, 1, hashlib.sha256(b"1").hexdigest())}


def test_digests_take_any_number_of_equal_conversations(spark):
    paths = spark.range(0, 200_000, 1, 7).selectExpr("id - 100 as conv_id", "cast('' as binary) as path")
    want = hashlib.sha256(",".join(map(str, range(-100, 199_900))).encode()).hexdigest()
    assert [r.ends_sha256 for r in prefix_trie.end_digests(paths).collect()] == [want]
