"""The trie of conversations against plain counting. All turns are made up for the tests."""

from __future__ import annotations

import hashlib
import random
import re
from collections import defaultdict

import numpy as np
import pytest

from tillstar.llm import prefix_trie

TURNS = "conv_id long, turn int, role string, text string, depth string, path string"


def counted(turns, ids=()):
    """Every node by name, counted from the definition."""
    talks = defaultdict(list, {c: [] for c in ids})
    for conv_id, turn, role, text, *_ in turns:
        if conv_id is not None:
            talks[conv_id].append((turn is not None, turn or 0, role or "", text or ""))
    talks = {c: tuple(step[2:] for step in sorted(steps)) for c, steps in talks.items()}
    members, ends = defaultdict(list), defaultdict(list)
    for conv_id in sorted(talks):
        ends[talks[conv_id]].append(conv_id)
        for depth in range(len(talks[conv_id]) + 1):
            members[talks[conv_id][:depth]].append(conv_id)
    nodes = {}
    for node, convs in members.items():
        below = [other for other in members if other[: len(node)] == node]
        children = [other for other in below if len(other) == len(node) + 1]
        leaves = [a for a in below if not any(len(b) == len(a) + 1 and b[: len(a)] == a for b in below)]
        saved = sum((len(members[b]) - 1) * len(re.findall(r"[^\x20\x09-\x0D]+", b[-1][1])) for b in below if b)
        listed = ",".join(map(str, ends[node])).encode()
        nodes[convs[0], len(node)] = (
            members[node[:-1]][0] if node else None, len(convs), len(children), len(leaves), saved, hashlib.sha256(listed).hexdigest(),
        )
    return nodes


def found(spark, turns, ids=None):
    rows = prefix_trie.prefix_trie(
        spark.createDataFrame(turns, TURNS), None if ids is None else spark.createDataFrame([(i,) for i in ids], "conv_id long")
    ).collect()
    nodes = {(row[0], row[1]): tuple(row[2:]) for row in rows}
    assert len(nodes) == len(rows)
    return nodes


@pytest.fixture(scope="module")
def turns():
    rng = random.Random(3)
    rows = []
    for conv_id in range(150):
        copied = rng.random() < 0.3
        for turn in range(3 if copied else rng.randint(1, 9)):
            text = "same words here" if copied else rng.choice(["a", "a b", "", None, "é x y"])
            rows.append((conv_id, turn, rng.choice(["user", None]) if not copied else "user", text, "d", "p"))
    rows += [(7, None, "user", "first of all", "d", "p"), (None, 1, "user", "nobody's", "d", "p"), rows[0], rows[0]]
    return rows + [(900, turn, "user", "on and on", "d", "p") for turn in range(300)]


def test_nodes_match_plain_counts(spark, turns):
    ids = [1000, 1001, 3]
    assert found(spark, turns, ids) == counted(turns, ids)


def test_small_shards_add_up(spark, turns, monkeypatch):
    shards = prefix_trie.Shard
    steps = [(1, 1, 2), (2, 2, 1), (3, 3, 4)]
    paths = sorted({tuple(random.Random(i).choices(steps, k=i % 7)) for i in range(200)})

    def table(part):
        import pyarrow as pa

        path = [[dict(zip(("a", "b", "words"), step)) for step in p] for p in part]
        kind = pa.list_(pa.struct([(name, pa.int64()) for name in ("a", "b", "words")]))
        ids = [500 - 2 * paths.index(p) for p in part]
        return pa.table({"path": pa.array(path, kind), "conv_id": ids, "copies": [1 + i % 3 for i in ids], "ends": list(map(str, ids))})

    whole = prefix_trie.shard_nodes(shards(table(paths)), -1, -1).to_pylist()
    for size in (1, 2, 13):
        parts = [shards(table(paths[i : i + size])) for i in range(0, len(paths), size)]
        borders = [-1, *(prefix_trie.in_common(a.path(-1), b.path(0)) for a, b in zip(parts, parts[1:])), -1]
        merged, single = {}, []
        for part, before, after in zip(parts, borders, borders[1:]):
            for node in prefix_trie.shard_nodes(part, before, after).to_pylist():
                if node["key"] is None:
                    single.append(node)
                elif node["key"] not in merged:
                    merged[node["key"]] = node
                else:
                    known = merged[node["key"]]
                    for name in ("n_convs", "n_children", "n_leaves", "saved_tokens"):
                        known[name] += node[name]
                    known["conv_id"] = min(known["conv_id"], node["conv_id"])
        nodes = single + list(merged.values())
        names = ("conv_id", "depth", "n_convs", "n_children", "n_leaves", "saved_tokens")
        assert sorted(tuple(node[n] for n in names) for node in nodes) == sorted(tuple(node[n] for n in names) for node in whole)


def test_closing_parentheses():
    rng = np.random.default_rng(1)
    for size in (1, 5, 40, 3000):
        opening, depth = [], 0
        while len(opening) < size or depth:
            up = len(opening) < size and (depth == 0 or rng.random() < 0.6)
            opening.append(up)
            depth += 1 if up else -1
        stack, close = [], {}
        for at, up in enumerate(opening):
            if up:
                stack.append(at)
            else:
                close[stack.pop()] = at
        opens = np.flatnonzero(opening)
        assert prefix_trie.Parentheses(np.array(opening)).find_close(opens).tolist() == [close[at] for at in opens.tolist()]


def test_no_conversations(spark):
    assert found(spark, []) == {}
    assert found(spark, [], [4, 4]) == {(4, 0): (None, 1, 0, 1, 0, hashlib.sha256(b"4").hexdigest())}
