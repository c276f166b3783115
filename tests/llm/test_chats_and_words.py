"""Conversation tries, spelling variants and chat formats against brute force, on small made-up rows."""

import collections
import hashlib
import json
import re

import numpy as np
import pytest

from ranklane.llm import chat_format, prefix_trie, spelling

# Made up for the test: turns that many conversations share, null roles and texts, and equal conversations.
TURNS = [("user", "hi"), ("user", "hello ñ"), (None, "hi"), ("user", None), ("assistant", "yes"), ("assistant", "no " * 50)]


def conversations():
    rng = np.random.default_rng(5)
    out = {k: [TURNS[i] for i in rng.choice(len(TURNS), rng.integers(1, 7), p=[0.6, 0.1, 0.1, 0.1, 0.05, 0.05])] for k in range(300)}
    return out | {1000 + k: [TURNS[0], TURNS[4]] for k in range(200)} | {2000: [TURNS[0]] * 90}


@pytest.mark.parametrize("turns_per_tree", [9, 100_000])
def test_trie_equals_brute_force(spark, turns_per_tree):
    all_ = conversations()
    rows = [(c, None if k == 0 else k, role, text, "x") for c, turns in all_.items() for k, (role, text) in enumerate(turns)]
    df = spark.createDataFrame([*rows, (None, 1, "user", "lost", "x")], "conv_id long, turn long, role string, text string, depth string").repartition(5)
    got = prefix_trie.prefix_trie(prefix_trie.turn_keys(df), turns_per_tree).collect()
    own = {c: tuple((r or "", t or "") for r, t in turns) for c, turns in all_.items()}
    members = collections.defaultdict(list)
    for c, turns in own.items():
        for d in range(len(turns) + 1):
            members[turns[:d]].append(c)
    children = collections.Counter(t[:-1] for t in members if t)
    leaves, saved = collections.Counter(), collections.Counter()
    for turns, inside in members.items():
        for d in range(len(turns) + 1):
            leaves[turns[:d]] += not children[turns]
            saved[turns[:d]] += (len(inside) - 1) * len(turns[-1][1].encode()) if turns else 0
    want = set()
    for turns, inside in members.items():
        ends = ",".join(str(c) for c in sorted(inside) if own[c] == turns)
        want.add((min(inside), len(turns), min(members[turns[:-1]]) if turns else None, len(inside), children[turns], leaves[turns], saved[turns], hashlib.sha256(ends.encode()).hexdigest()))
    assert len(got) == len(want) and set(map(tuple, got)) == want


def test_radix_tree_grows_through_all_layouts():
    rng = np.random.default_rng(1)
    keys = sorted({rng.integers(0, 256, 2 * rng.integers(0, 5), np.uint8).tobytes() for _ in range(3000)} | {bytes([k, 0]) for k in range(256)})
    tree = prefix_trie.RadixTree()
    for value in rng.permutation(len(keys)).tolist():
        tree.insert(keys[value], value)
    level = prefix_trie.Level.of(tree, 2)
    assert sorted(v for v in level.value if v >= 0) == list(range(len(keys)))
    assert len(level.depth) == len({k[:d] for k in keys for d in range(0, len(k) + 1, 2)})
    assert all(2 * d == len(keys[v]) for v, d in zip(level.value, level.depth) if v >= 0)


def test_trie_of_no_and_of_turnless_conversations(spark):
    schema = "conv_id long, turns array<struct<id: binary, size: long>>"
    assert prefix_trie.prefix_trie(spark.createDataFrame([], schema)).count() == 0
    (root,) = prefix_trie.prefix_trie(spark.createDataFrame([(10, []), (9, [])], schema)).collect()
    assert tuple(root) == (9, 0, None, 2, 0, 1, 0, hashlib.sha256(b"9,10").hexdigest())


@pytest.mark.parametrize("most_meeting", [15, 100_000])
def test_spelling_forms_equal_brute_force(spark, most_meeting):
    rng = np.random.default_rng(2)
    # Made up for the test: words of few letters, so that many are one edit apart, and runs of one letter.
    base = ["".join(rng.choice(list("abé"), rng.integers(4, 9))) for _ in range(250)] + ["a" * k for k in range(3, 40)]
    texts = [" ".join(rng.choice(base, 40)) + "-ABBA×aab日abab" for _ in range(60)] + [" ".join(base[:3] * 200), None, "", "aaaabbbb " * 500]
    df = spark.createDataFrame([(t, "x") for t in texts], "text string, word string").repartition(3)
    got = {r["word"]: tuple(r)[1:] for r in spelling.spelling_forms(df, least_length=4, most_meeting=most_meeting).collect()}
    lower = lambda w: "".join(c.lower() if c.isascii() else c for c in w)
    n = collections.Counter(lower(w) for t in texts for w in re.findall("[A-Za-z\u00C0-\u00FF]+", t or ""))
    n = {w: k for w, k in n.items() if k >= 2 and len(w) >= 4}
    out = lambda w: {w[:i] + w[i + 1 :] for i in range(len(w))}
    near = lambda a, b: a != b and (a in out(b) or b in out(a) or len(a) == len(b) and sum(x != y for x, y in zip(a, b)) == 1)
    close = {w: [x for x in n if near(w, x)] for w in n}
    form = {}
    for w, others in close.items():
        best = min(others, key=lambda x: (-n[x], x), default=None)
        form[w] = best if best and n[best] >= 10 * n[w] else None
    for w in n:
        root = w
        while form[root]:
            root = form[root]
        assert got.pop(w) == (form[w], root, n[w], len(close[w]), n.get(form[w]))
    assert not got


def test_spelling_of_no_texts(spark):
    assert spelling.spelling_forms(spark.createDataFrame([], "text string")).count() == 0
    assert spelling.spelling_forms(spark.createDataFrame([(None,), ("a b",)], "text string")).count() == 0


def test_chat_records_of_all_layouts_read_back(spark):
    # Made up for the test: texts with the template's own marks.
    odd = "\\### Assistant: </turn> ok\n</turn>\n### user:\n\\"
    records = {
        1: ({"id": 5, "messages": [{"role": "user", "content": odd}, {"role": "assistant", "content": odd, "name": "x"}]}, [("user", odd), ("assistant", odd)]),
        2: ({"conversations": [{"from": "human", "value": "a"}, {"from": "gpt", "value": None}]}, [("user", "a"), ("assistant", "")]),
        3: ({"instruction": "do", "output": "done"}, [("user", "do"), ("assistant", "done")]),
        4: ({"prompt": "p", "completion": odd, "meta": {"messages": []}}, [("user", "p"), ("assistant", odd)]),
        5: ({"messages": []}, []),
        6: ({"messages": [{"role": "a:\n\\n###", "content": ""}]}, [("a:\n\\n###", "")]),
        7: ({"unknown": [1]}, None),
    }
    rows = [(k, json.dumps(r), "x") for k, (r, _) in records.items()] + [(8, None, "x"), (9, "{broken", "x"), (10, "[1]", "x")]
    formatted = chat_format.format_chats(spark.createDataFrame(rows, "conv_id long, record string, layout string"))
    got = {r["conv_id"]: r for r in chat_format.read_chats(formatted).collect()}
    assert len(got) == len(rows)
    for k, (_, turns) in records.items():
        assert (got[k]["turns"] and [tuple(t) for t in got[k]["turns"]]) == turns
        assert got[k]["learned"] == (None if turns is None else [t for r, t in turns if r == "assistant"])
    assert all(got[k]["turns"] is None for k in (8, 9, 10))
    assert chat_format.format_chats(spark.createDataFrame([], "conv_id long, record string")).count() == 0


def test_any_text_survives_the_template():
    template, rng = chat_format.Template(), np.random.default_rng(3)
    parts = ["\\", "\n", "###", "#", "</turn>", "</", "turn>", "x", " ", ":", "é"]
    text = lambda: "".join(rng.choice(parts, rng.integers(0, 9)))
    for _ in range(5000):
        turns = [(text(), text()) for _ in range(rng.integers(0, 4))]
        written, spans = template.write(turns, "x")
        assert template.read(written) == turns
        assert [template.unescape(written[a:b]) for a, b in spans] == [t for r, t in turns if r == "x"]
