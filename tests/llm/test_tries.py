"""Prefix trees against a plain dictionary of prefixes. All turns are made up for the tests."""

from __future__ import annotations

import random
import re
from hashlib import sha256

import pytest

from snowline.llm import tries

TURNS = "conv_id long, turn long, role string, text string, n_convs long"


def expected_nodes(conversations: dict[int, list[tuple[str, str]]]) -> set[tuple]:
    members: dict[tuple, list[int]] = {}
    for conv, turns in conversations.items():
        for d in range(len(turns) + 1):
            members.setdefault(tuple(turns[:d]), []).append(conv)
    rows = set()
    for node, convs in members.items():
        below = [m for m in members if m[: len(node)] == node]
        children = sum(len(m) == len(node) + 1 for m in below)
        leaves = sum(not any(len(x) == len(m) + 1 and x[: len(m)] == m for x in below) for m in below)
        saved = sum((len(members[m]) - 1) * len(re.findall(r"[^\x20\x09-\x0D]+", m[-1][1])) for m in below if m)
        ends = ",".join(str(c) for c in sorted(convs) if len(conversations[c]) == len(node))
        parent = min(members[node[:-1]]) if node else None
        rows.add((min(convs), len(node), parent, len(convs), children, leaves, saved, sha256(ends.encode()).hexdigest()))
    return rows


@pytest.mark.parametrize("shard_turns", [7, 60, 1_000_000])
def test_nodes_equal_a_dictionary_of_prefixes(spark, shard_turns):
    rng = random.Random(shard_turns)
    said = ["", "ok", "go on", "a\tlonger answer", "ünï cödé", "x" * 5000]
    conversations = {}
    for conv in range(120):  # short ones meet often; many are equal; a third share a long opening
        turns = [(rng.choice(["user", "assistant", ""]), rng.choice(said)) for _ in range(rng.choice([0, 1, 2, 3, 9]))]
        conversations[conv] = [("user", "hot")] * 12 + turns[:2] if conv % 3 == 0 else turns
    rows = [(c, t if t else None, role or None, text or None, 9) for c, turns in conversations.items() for t, (role, text) in enumerate(turns)]
    rows.append((None, 1, "user", "of no conversation", 9))
    rng.shuffle(rows)
    members = spark.createDataFrame([(c,) for c in conversations], "conv_id long")
    found = tries.prefix_nodes(spark.createDataFrame(rows, TURNS).repartition(5), members, shard_turns).collect()
    assert len(found) == len(set(found))
    assert set(map(tuple, found)) == expected_nodes(conversations)


def test_empty_table_and_only_turnless_conversations(spark):
    empty = spark.createDataFrame([], TURNS)
    assert tries.prefix_nodes(empty).count() == 0
    alone = tries.prefix_nodes(empty, spark.createDataFrame([(4,), (2,)], "conv_id long")).collect()
    assert set(map(tuple, alone)) == expected_nodes({4: [], 2: []})


def test_double_array_holds_exactly_its_children():
    rng = random.Random(5)
    trie, children = tries.DoubleArray(), {}
    open_states = [0]
    for _ in range(400):
        state = open_states.pop(rng.randrange(len(open_states)))
        codes = sorted(rng.sample(range(300), rng.choice([1, 1, 2, 40])))
        made = trie.add_children(state, codes)
        children[state] = dict(zip(codes, made))
        open_states += made
    assert len({s for own in children.values() for s in own.values()}) == sum(map(len, children.values()))
    for state, own in children.items():
        assert {c: trie.child(state, c) for c in range(300) if trie.child(state, c) is not None} == own


def test_members_of_one_path_are_digested_across_batches():
    import pyarrow as pa

    batch = lambda keys, ids: pa.RecordBatch.from_arrays([pa.array(keys), pa.array(ids)], ["key", "conv_id"])
    found = [row for out in tries.list_members([batch(["a", "b"], [1, 2]), batch(["b", "b"], [3, 10]), batch(["c"], [4])]) for row in out.to_pylist()]
    assert [(r["key"], r["conv_id"], r["n"]) for r in found] == [("a", 1, 1), ("b", 2, 3), ("c", 4, 1)]
    assert found[1]["ends"] == sha256(b"2,3,10").hexdigest()
