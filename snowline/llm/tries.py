"""Prefix trees over conversations: which openings are shared, by how many, and what that saves.

Each distinct conversation is a path of turns. Paths are cut into shards at chosen points of
their sorted order. A shard numbers its distinct turns densely and packs its part of the tree
into a double array: the child of state ``s`` for turn ``c`` is ``BASE[s] + c``, and
``CHECK`` there names ``s``. Walking the arrays gives the shard's nodes. Only nodes above a
cut lie in several shards; their sums are merged over all shards.
"""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Iterator
from hashlib import sha256
from itertools import groupby, islice
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from snowline.llm.shared import stored

SHARD_TURNS = 500_000  # turns of distinct conversations that one task packs
SAMPLED_PATHS = 20  # for each cut
FREE = -1
TRIED_SLOTS = 50  # free places tried for siblings before they go behind all others
NO_MEMBER = np.iinfo(np.int64).max
NO_ENDS = sha256(b"").hexdigest()
WORD = r"[^\x20\x09-\x0D]+"

PATHS = "key string, conv_id long, n long, ends string"
MEMBERS = pa.schema([("key", pa.string()), ("conv_id", pa.int64()), ("n", pa.int64()), ("ends", pa.string())])
COUNTS = ["n_convs", "n_children", "n_leaves", "saved_tokens"]
NODES = "conv_id long, depth long, parent_conv_id long, n_convs long, n_children long, n_leaves long, saved_tokens long, ends_sha256 string"


class DoubleArray:
    """A trie over dense codes in two arrays; state 0 is the root."""

    def __init__(self):
        self.base, self.check = [0], [0]
        self.hole = 1  # no slot before it is free

    def _fits(self, base: int, codes: list[int]) -> bool:
        return all(base + c >= len(self.check) or self.check[base + c] == FREE for c in codes)

    def add_children(self, state: int, codes: list[int]) -> list[int]:
        """Give ``state``, which has no children yet, one for each of the ascending ``codes``."""
        check = self.check
        while self.hole < len(check) and check[self.hole] != FREE:
            self.hole += 1
        free = (slot for slot in range(self.hole, len(check)) if check[slot] == FREE)
        base = next((slot - codes[0] for slot in islice(free, TRIED_SLOTS) if self._fits(slot - codes[0], codes)), len(check) - codes[0])
        more = base + codes[-1] + 1 - len(check)
        if more > 0:
            self.base += [0] * more
            check += [FREE] * more
        self.base[state] = base
        children = [base + c for c in codes]
        for child in children:
            check[child] = state
        return children

    def child(self, state: int, code: int) -> int | None:
        slot = self.base[state] + code
        return slot if 0 < slot < len(self.check) and self.check[slot] == state else None


def level_order(start: np.ndarray, size: np.ndarray) -> np.ndarray:
    """Places of all paths' first turns, then of all second turns, and so on."""
    return np.argsort(np.arange(size.sum()) - np.repeat(start, size), kind="stable")


def pack_paths(codes: np.ndarray, start: np.ndarray, size: np.ndarray) -> tuple[DoubleArray, np.ndarray, list[np.ndarray]]:
    """The trie of all paths, the state in which each one ends, and the states of every level."""
    trie, state, levels = DoubleArray(), np.zeros(len(size), np.int64), [np.zeros(1, np.int64)]
    span = int(codes.max(initial=0)) + 1
    going = np.flatnonzero(size)
    while len(going):
        step = codes[start[going] + len(levels) - 1]
        pairs, which = np.unique(state[going] * span + step, return_inverse=True)
        made = [child for parent, own in groupby(pairs.tolist(), lambda pair: pair // span) for child in trie.add_children(parent, [pair % span for pair in own])]
        levels.append(np.array(made, np.int64))
        state[going] = levels[-1][which]
        going = going[size[going] >= len(levels)]
    return trie, state, levels


def shard_nodes(paths: pa.Table, edges: list[list[str]], shared: list[list[int]]) -> pa.Table:
    """The nodes of one shard's paths.

    ``edges`` are the cuts at both ends of the shard and ``shared`` the numbers of the nodes
    above each. Such a node gets its number in ``upper`` and only the sums of its own ending
    conversations and of its unshared children; ``under`` is the number of a shared parent.
    """
    path, words, conv_id, n, end_digest = (paths.column(c).combine_chunks() for c in ("path", "words", "conv_id", "n", "ends"))
    turns = path.flatten()
    size = np.diff(path.offsets.to_numpy())
    start = np.cumsum(size) - size
    order = level_order(start, size)
    numbered = turns.take(pa.array(order)).dictionary_encode()
    codes = np.empty(len(turns), np.int64)
    codes[order] = numbered.indices.to_numpy()
    turn_words = np.zeros(len(numbered.dictionary), np.int64)
    turn_words[codes] = words.flatten().to_numpy()
    trie, ends, levels = pack_paths(codes, start, size)

    base, check = np.array(trie.base), np.array(trie.check)
    slots = len(check)
    n_convs, children, leaves, saved = (np.zeros(slots, np.int64) for _ in COUNTS)
    first = np.full(slots, NO_MEMBER)
    n_convs[ends], first[ends] = n.to_numpy(), conv_id.to_numpy()
    digest = dict(zip(ends.tolist(), end_digest.to_pylist()))
    upper = np.full(slots, -1)
    code_of = {turn: code for code, turn in enumerate(numbered.dictionary.to_pylist())} if edges else {}
    for edge, numbers in zip(edges, shared):
        state = 0
        for turn, number in zip(edge, numbers):
            upper[state] = number
            state = trie.child(state, code_of.get(turn, slots))
            if state is None:
                break
    last_words = np.zeros(slots, np.int64)
    for level in reversed(levels[1:]):
        last_words[level] = turn_words[level - base[check[level]]]
        whole = level[upper[level] < 0]
        leaves[whole[children[whole] == 0]] = 1
        saved[whole] += (n_convs[whole] - 1) * last_words[whole]
        for sums in (n_convs, leaves, saved):
            np.add.at(sums, check[whole], sums[whole])
        np.add.at(children, check[whole], 1)
        np.minimum.at(first, check[whole], first[whole])
    if upper[0] < 0 and not children[0]:
        leaves[0] = 1
    at = np.concatenate(levels)
    root = at == 0
    parent = check[at]
    known = ~root & (upper[parent] < 0)
    column = lambda values, valid: pa.array(values, pa.int64(), mask=~valid)
    return pa.table({
        "conv_id": column(first[at], first[at] < NO_MEMBER), "depth": np.repeat(np.arange(len(levels)), [len(x) for x in levels]),
        "parent_conv_id": column(first[parent], known), **{name: sums[at] for name, sums in zip(COUNTS, (n_convs, children, leaves, saved))},
        "ends_sha256": pa.array(map(digest.get, at.tolist()), pa.string()), "words": last_words[at],
        "upper": column(upper[at], upper[at] >= 0), "under": column(upper[parent], ~root & (upper[parent] >= 0)),
    })


def list_members(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For (key, conv_id) in order: each key's smallest id, number of ids and their digest.

    Only the running digest is kept, so a key may have any number of conversations.
    """
    key = first = digest = None
    n = 0
    for batch in batches:
        done = []
        for next_key, rows in groupby(zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()), itemgetter(0)):
            ids = [i for _, i in rows]
            if next_key != key:
                done += [(key, first, n, digest.hexdigest())] if n else []
                key, first, n, digest = next_key, ids[0], 0, sha256()
            digest.update(((b"," if n else b"") + ",".join(map(str, ids)).encode()))
            n += len(ids)
        yield pa.RecordBatch.from_pylist([dict(zip(("key", "conv_id", "n", "ends"), row)) for row in done], MEMBERS)
    if n:
        yield pa.RecordBatch.from_pylist([{"key": key, "conv_id": first, "n": n, "ends": digest.hexdigest()}], MEMBERS)


def distinct_paths(turns: DataFrame, members: DataFrame | None = None) -> DataFrame:
    """(path, words, conv_id, n, ends): each distinct sequence of turns, once.

    A turn becomes a digest of role and text at the scan; texts are never shuffled.
    """
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit("")) for c in ("role", "text"))
    digest = F.md5(F.concat(F.length(role).cast("string"), F.lit(":"), role, text).cast("binary"))
    turn = F.struct(F.col("turn"), role.alias("role"), digest.alias("digest"), F.regexp_count(text, F.lit(WORD)).alias("words"))
    rows = turns.select(F.col("conv_id").cast("long"), turn.alias("turn"))
    if members is not None:
        rows = rows.unionByName(members.select(F.col("conv_id").cast("long")), allowMissingColumns=True)
    sorted_turns = F.sort_array(F.collect_list("turn"))
    convs = rows.where("conv_id IS NOT NULL").groupBy("conv_id").agg(sorted_turns.alias("turns"))
    convs = stored(convs.select("conv_id", F.col("turns.digest").alias("path"), F.col("turns.words").alias("words"), F.md5(F.array_join("turns.digest", "").cast("binary")).alias("key")), "conversations")
    keys = convs.select("key", "conv_id").repartition("key").sortWithinPartitions("key", "conv_id")
    return keys.mapInArrow(list_members, PATHS).drop("key").join(convs.drop("key"), "conv_id")


def choose_cuts(paths: list[list[str]], parts: int) -> list[list[str]]:
    """At most ``parts - 1`` points, evenly spread over sorted sample paths, each as short as it can be."""
    paths = sorted(paths)
    cuts = set()
    for at in range(1, parts):
        before, path = (paths[max(at * len(paths) // parts - back, 0)] for back in (1, 0))
        same = next((d for d, (a, b) in enumerate(zip(before, path)) if a != b), min(len(before), len(path)))
        if same < len(path):
            cuts.add(tuple(path[: same + 1]))
    return [list(cut) for cut in sorted(cuts)]


def number_shared(cuts: list[list[str]]) -> tuple[list[list[int]], list[int | None]]:
    """Numbers of the nodes above each cut, from the root down, and each number's parent."""
    numbers, parents = [], []
    last: list[str] = []
    for cut in cuts:
        same = next((d for d, (a, b) in enumerate(zip(last, cut)) if a != b), min(len(last), len(cut)))
        own = numbers[-1][: same + 1] if numbers else []
        while len(own) < len(cut):
            parents.append(own[-1] if own else None)
            own = [*own, len(parents) - 1]
        numbers.append(own[: len(cut)])
        last = cut
    return numbers, parents


def merge_shared(partial: DataFrame, parents: list[int | None]) -> list[tuple]:
    """The whole sums of the shared nodes, a few for each cut: (number, parent, node's columns)."""
    sums = partial.groupBy("upper", "depth").agg(*[F.sum(c).alias(c) for c in COUNTS], F.min("conv_id").alias("conv_id"), F.max("ends_sha256").alias("ends"), F.max("words").alias("words"))
    found = {row.upper: row.asDict() for row in sums.collect()}
    for number in sorted(found, reverse=True):
        node = found[number]
        node["saved_tokens"] += (node["n_convs"] - 1) * node["words"]
        if parents[number] is not None:
            above = found[parents[number]]
            for name in ("n_convs", "n_leaves", "saved_tokens"):
                above[name] += node[name]
            above["n_children"] += 1
            above["conv_id"] = min(x for x in (above["conv_id"], node["conv_id"]) if x is not None)
    above = lambda number: None if parents[number] is None else found[parents[number]]["conv_id"]
    return [(number, node["conv_id"], node["depth"], above(number), *(node[c] for c in COUNTS), node["ends"]) for number, node in found.items()]


def prefix_nodes(turns: DataFrame, members: DataFrame | None = None, shard_turns: int = SHARD_TURNS) -> DataFrame:
    """One row for each distinct sequence of first turns, from the empty one (depth 0) on.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``; other columns are ignored. Turns
    are taken by number, null first, and equal numbers by role and then by a digest of the
    text. A null role or text equals an empty one, and rows without ``conv_id`` are left out.
    ``members`` may name further conversations (``conv_id``) that have no turns. An empty table
    has no nodes.

    A node is named by ``conv_id``, its smallest member, and ``depth``. ``saved_tokens`` are
    the words that need no second reading if every shared opening in its subtree is read once;
    ``ends_sha256`` is over the ids of the conversations that end there, joined by commas. A
    conversation's digests (about 40 bytes a turn) must fit in a task's memory.
    """
    spark = turns.sparkSession
    paths = stored(distinct_paths(turns, members), "paths")
    rows, size = paths.agg(F.count("*"), F.sum(F.size("path") + 1)).first()
    parts = -(-(size or 0) // shard_turns)
    cuts = choose_cuts([r.path for r in paths.sample(min(1.0, SAMPLED_PATHS * parts / rows), 7).select("path").collect()], parts) if parts > 1 else []
    shared, parents = number_shared(cuts)

    @F.pandas_udf("int")
    def shard_of(column):
        return column.map(lambda path: bisect_right(cuts, list(path)))

    def build(key: tuple, table: pa.Table) -> pa.Table:
        near = slice(max(key[0].as_py() - 1, 0), key[0].as_py() + 1)
        return shard_nodes(table, cuts[near], shared[near])

    sharded = paths.withColumn("shard", shard_of("path") if cuts else F.lit(0))
    nodes = sharded.groupBy("shard").applyInArrow(build, f"{NODES}, words long, upper long, under long")
    wanted = [c.split()[0] for c in NODES.split(", ")]
    if cuts:
        nodes = stored(nodes, "nodes")
        merged = spark.createDataFrame(merge_shared(nodes.where("upper IS NOT NULL"), parents), f"number long, {NODES}")
        above = merged.select(F.col("number").alias("under"), F.col("conv_id").alias("above"))
        whole = nodes.where("upper IS NULL").join(F.broadcast(above), "under", "left")
        nodes = whole.withColumn("parent_conv_id", F.coalesce("parent_conv_id", "above")).select(wanted).union(merged.select(wanted))
    return nodes.select(wanted).fillna({"ends_sha256": NO_ENDS})
