"""Aligning the tokens of two tokenizers over the same text.

Both tokenizers see the whole text. Where a token of each ends at the same byte and the next
ones begin with a space, the text is cut into windows of a few token ids. A window's alignment
depends on these ids only, so each distinct window of a group of texts is aligned once, and
its alignment is reused wherever the same ids occur again.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256
from itertools import chain, islice
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from snowline.llm.bpe import byte_table, gather
from snowline.llm.packing import SPLIT
from snowline.llm.shared import in_groups, stored, worker_store

PAIRS_AT_ONCE = 4_000_000  # counted token pairs that a worker holds; more are looked up in turns
APART = -1  # between the two tokenizers' ids of a window
GROUP_CHARS = 1_500_000  # texts aligned together; their ids take about a hundred times as many bytes for a moment
MARKS = b",|;"  # after an id: more of its side follow, the other side follows, or the group ends

ALIGNED = "doc_id long, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string, a_ids binary, b_ids binary"
SCORED = "n_best long, count_sum long"
COUNTED = "pair long, n long"
ROWS = pa.schema([(name, {"long": pa.int64(), "string": pa.string(), "binary": pa.binary()}[kind]) for name, kind in map(str.split, f"{ALIGNED}, {COUNTED}".split(", "))])


Ids = tuple[np.ndarray, np.ndarray]  # the ids of all texts in a row, and how many each text has


class Alignment(NamedTuple):
    """Aligned windows, and the texts that consist of them."""

    groups: tuple[np.ndarray, np.ndarray, np.ndarray]  # each distinct window's groups as text: bytes, starts, sizes
    n_groups: np.ndarray
    pairs: np.ndarray  # the linked pairs of one window after the other, each ``a * pieces + b``
    n_links: np.ndarray
    which: np.ndarray  # the windows of all texts in a row
    ends: np.ndarray  # where each text's windows end


class Aligner:
    """Two tokenizers and the bytes of their tokens."""

    def __init__(self, rank_file: str, piece_file: str):
        import base64

        import sentencepiece
        import tiktoken

        with open(rank_file, "rb") as file:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, file)}
        self.encoding = tiktoken.Encoding("aligned", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
        self.pieces = sentencepiece.SentencePieceProcessor(model_file=piece_file)
        tokens = [b""] * (max(ranks.values()) + 1)
        for token, rank in ranks.items():
            tokens[rank] = token
        self.a_spaced = np.array([token.startswith(b" ") for token in tokens])
        self.a_bytes = byte_table(tokens)
        self.b_bytes = byte_table([self._piece_bytes(i) for i in range(self.pieces.get_piece_size())])
        self.a_size, self.b_size = self.a_bytes[2], self.b_bytes[2]
        # Every id as text, followed by each mark that may stand after it.
        self.written = byte_table([b"%d%c" % (i, mark) for i in range(max(len(self.a_size), len(self.b_size))) for mark in MARKS])

    def _piece_bytes(self, i: int) -> bytes:
        piece = self.pieces.id_to_piece(i)
        return bytes([int(piece[1:-1], 16)]) if self.pieces.is_byte(i) else piece.replace("▁", " ").encode()

    def encode(self, texts: list[str]) -> list[Ids]:
        """Both tokenizers' ids of each text after a space; none where they don't spell that text."""
        sides = []
        whole = [(" " + text).encode() if text else b"" for text in texts]
        for lists, table in (
            (self.encoding.encode_ordinary_batch([" " + t if t else "" for t in texts], num_threads=1), self.a_bytes),
            (self.pieces.encode(texts, num_threads=1), self.b_bytes),
        ):
            size = np.fromiter(map(len, lists), np.int64, len(lists))
            ids = np.fromiter(chain.from_iterable(lists), np.int32, size.sum())
            spelt, ends = gather(*table, ids).tobytes(), np.cumsum(sum_runs(table[2][ids], np.cumsum(size))).tolist()
            sides.append((ids, size, [spelt[a:b] == text for a, b, text in zip([0, *ends], ends, whole)]))
        right = np.logical_and(*[ok for _, _, ok in sides])
        return [(ids[np.repeat(right, size)], np.where(right, size, 0)) for ids, size, _ in sides]

    def align(self, a: Ids, b: Ids) -> Alignment:
        """Aligns the distinct windows of a group of texts, each once, and says where they stand."""
        (a, a_count), (b, _) = a, b
        a_end, b_end = np.cumsum(self.a_size[a]), np.cumsum(self.b_size[b])
        same = np.searchsorted(b_end, a_end)
        # Every text begins with a space, so its last token is always followed by one.
        cut = (b_end[same] == a_end) & np.append(self.a_spaced[a[1:]], True)[: len(a)]
        a_stop, b_stop = np.flatnonzero(cut) + 1, same[cut] + 1
        n = np.arange(len(a_stop))
        flat = np.full(len(a) + len(b) + len(n), APART, np.int32)
        a_size, b_size = np.diff(a_stop, prepend=0), np.diff(b_stop, prepend=0)
        flat[np.arange(len(a)) + np.repeat(b_stop - b_size + n, a_size)] = a
        flat[np.arange(len(b)) + np.repeat(a_stop + n + 1, b_size)] = b
        ends = np.concatenate([[0], (a_stop + b_stop + n + 1) * flat.itemsize])
        windows = pa.Array.from_buffers(pa.large_binary(), len(n), [None, pa.py_buffer(ends), pa.py_buffer(flat)]).dictionary_encode()
        return Alignment(*self._align_windows(windows.dictionary), windows.indices.to_numpy(), np.searchsorted(a_stop, np.cumsum(a_count), "right"))

    def _align_windows(self, windows: pa.LargeBinaryArray) -> tuple:
        """For windows given by their ids: groups as text, their number, linked pairs and their number.

        Wherever a token of either side ends, one link ends, and wherever both do, a group ends.
        """
        _, offsets, ids = windows.buffers()
        ids = np.frombuffer(ids or b"", np.int32)
        stop = np.frombuffer(offsets, np.int64)[: len(windows) + 1] // ids.itemsize
        ids = ids[: stop[-1]]
        apart = ids == APART
        second = np.cumsum(apart) > np.repeat(np.arange(len(windows)), np.diff(stop))
        a, b = ids[~second], ids[second & ~apart]
        a_end, b_end = np.cumsum(self.a_size[a]), np.cumsum(self.b_size[b])
        last = a_end[np.cumsum(~second)[stop[1:] - 1] - 1] if len(a) else np.zeros(0, np.int64)
        a_ends, b_ends = (np.zeros(last.max(initial=0) + 1, np.bool_) for _ in range(2))
        a_ends[a_end], b_ends[b_end] = True, True
        link_end, group_end = np.flatnonzero(a_ends | b_ends), np.flatnonzero(a_ends & b_ends)
        pairs = a[np.searchsorted(a_end, link_end)].astype(np.int64) * len(self.b_size) + b[np.searchsorted(b_end, link_end)]
        # A group's text: the first side's ids, then the second's.
        a_group, b_group = np.searchsorted(group_end, a_end), np.searchsorted(group_end, b_end)
        a_before, b_before = np.searchsorted(a_group, b_group, "right"), np.searchsorted(b_group, a_group)
        written = np.empty(len(a) + len(b), np.int64)
        written[np.arange(len(a)) + b_before] = a * len(MARKS) + b_ends[a_end]
        written[np.arange(len(b)) + a_before] = b * len(MARKS) + 2 * a_ends[b_end]
        size = sum_runs(self.written[2][written], np.cumsum(np.diff(stop) - 1))
        return (gather(*self.written, written), np.cumsum(size) - size, size), count_up_to(group_end, last), pairs, count_up_to(link_end, last)


def worker_aligner(rank_file: str, piece_file: str) -> Aligner:
    """This worker's tokenizers, loaded once and kept."""
    store = worker_store()
    if store.get("aligner_of") != (rank_file, piece_file):
        store |= {"aligner": Aligner(rank_file, piece_file), "aligner_of": (rank_file, piece_file)}
    return store["aligner"]


def sum_runs(values: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """The sum of each run of ``values``, given where the runs end."""
    return np.diff(np.concatenate([[0], np.cumsum(values)])[ends], prepend=0)


def count_up_to(places: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """How many of the ascending ``places`` lie in each stretch, given the stretches' last places."""
    return np.diff(np.searchsorted(places, ends, "right"), prepend=0)


def distinct(keys: np.ndarray) -> np.ndarray:
    """The distinct values of ``keys``, none of which is negative (sorting beats ``np.unique`` many times over)."""
    keys = np.sort(keys)
    return keys[np.diff(keys, prepend=-1) != 0]


def count_pairs(found: Alignment) -> tuple[np.ndarray, np.ndarray]:
    """Distinct linked pairs of a group of texts, and how many of the texts hold each."""
    pairs, local = np.unique(found.pairs, return_inverse=True)
    windows, size = max(len(found.n_links), 1), found.n_links
    held = distinct(np.repeat(np.arange(len(found.ends)), np.diff(found.ends, prepend=0)) * windows + found.which)
    text, window = held // windows, held % windows
    linked = distinct(np.repeat(text, size[window]) * max(len(pairs), 1) + gather(local, np.cumsum(size) - size, size, window))
    return pairs, np.bincount(linked % max(len(pairs), 1), minlength=len(pairs))


def add_counts(parts: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    pairs, local = np.unique(np.concatenate([p for p, _ in parts]), return_inverse=True)
    return pairs, np.bincount(local, np.concatenate([n for _, n in parts]), len(pairs)).astype(np.int64)


def counts_only(pairs: np.ndarray, n: np.ndarray) -> pa.RecordBatch:
    """Rows that hold a pair's count in place of a document."""
    return pa.RecordBatch.from_arrays([*[pa.nulls(len(pairs), field.type) for field in ROWS][:-2], pa.array(pairs), pa.array(n)], schema=ROWS)


def pack_ids(ids: np.ndarray, count: np.ndarray, vocabulary: int) -> pa.BinaryArray:
    """Each text's ids as bytes, in the smallest unsigned type that fits the vocabulary."""
    ids = ids.astype(np.min_scalar_type(vocabulary))
    ends = np.concatenate([[0], np.cumsum(count)]) * ids.itemsize
    return pa.Array.from_buffers(pa.large_binary(), len(count), [None, pa.py_buffer(ends), pa.py_buffer(ids)]).cast(pa.binary())


def unpack_ids(packed: pa.BinaryArray, vocabulary: int) -> Ids:
    kind = np.min_scalar_type(vocabulary)
    return np.frombuffer(b"".join(packed.to_pylist()), kind).astype(np.int32), pc.binary_length(packed).to_numpy() // kind.itemsize


def align_documents(docs: DataFrame, rank_file: str, piece_file: str, pairs_at_once: int = PAIRS_AT_ONCE) -> DataFrame:
    """Per document: tokens of both tokenizers, groups, links, and how usual the links are.

    Groups are the shortest runs of tokens that cover the same bytes; each pair of overlapping
    tokens is a link. A pair's count is the number of documents of the whole table that link
    it. ``n_best`` counts the links whose partner is the first tokenizer's token's most usual
    one (ties included), ``count_sum`` adds up the counts of all links. ``groups_sha256`` is
    over the groups written as ``a1,a2|b1;a3|b2``; ``a_ids`` and ``b_ids`` hold the ids as
    unsigned little-endian numbers (16 bits, if the vocabulary allows it).

    Texts that are null or empty, or that a tokenizer doesn't spell exactly, have zeros and an
    empty digest. Special tokens' strings are plain text. Repeated rows and null ids are rows
    like any other; extra columns are ignored, and an empty table gives no rows.
    """

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = worker_aligner(rank_file, piece_file)
        counted: list[tuple[np.ndarray, np.ndarray]] = []
        for batch in batches:
            ids = iter(batch.column(0).to_pylist())
            for texts in in_groups((text.as_py() or "" for text in batch.column(1)), GROUP_CHARS):
                a, b = aligner.encode(texts)
                found = aligner.align(a, b)
                n_groups, n_links = (sum_runs(n[found.which], found.ends) for n in (found.n_groups, found.n_links))
                rows = {
                    "doc_id": pa.array(islice(ids, len(texts)), pa.int64()), "n_a": a[1], "n_b": b[1], "n_groups": n_groups, "n_links": n_links,
                    "groups_sha256": [sha256(gather(*found.groups, own)[:-1]).hexdigest() if len(own) else "" for own in np.split(found.which, found.ends[:-1])],
                    "a_ids": pack_ids(*a, len(aligner.a_size)), "b_ids": pack_ids(*b, len(aligner.b_size)),
                }
                yield pa.RecordBatch.from_pydict({**rows, **{c: pa.nulls(len(texts), pa.int64()) for c in ("pair", "n")}}, ROWS)
                counted = [add_counts([*counted, count_pairs(found)])]
                if len(counted[0][0]) > pairs_at_once:
                    yield counts_only(*counted.pop())
        for pairs, n in counted:
            yield counts_only(pairs, n)

    found = stored(docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(align, f"{ALIGNED}, {COUNTED}"), "aligned")
    counts = stored(best_partners(found.where("pair IS NOT NULL").groupBy("pair").agg(F.sum("n").alias("n")), piece_file), "pair-counts")
    rows = found.where("pair IS NULL").drop("pair", "n").withColumns({"n_best": F.lit(0).cast("long"), "count_sum": F.lit(0).cast("long")})
    parts = max(1, -(-counts.count() // pairs_at_once))
    for part in range(parts):
        rows = add_scores(stored(rows, "scored") if part else rows, counts.where(F.col("a") % parts == part), rank_file, piece_file)
    return rows


def small_batches(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """The same rows, about as many at a time as were aligned together."""
    group = np.cumsum(pc.binary_length(batch.column("a_ids")).to_numpy()) // GROUP_CHARS
    starts = np.flatnonzero(np.diff(group, prepend=-1)).tolist()
    for start, end in zip(starts, [*starts[1:], len(batch)]):
        yield batch.slice(start, end - start)


def best_partners(counts: DataFrame, piece_file: str) -> DataFrame:
    """Adds the pair's first token ``a`` and whether no other pair of that token has a higher count."""
    import sentencepiece

    pieces = sentencepiece.SentencePieceProcessor(model_file=piece_file).get_piece_size()
    counts = counts.withColumn("a", F.floor(F.col("pair") / pieces))
    top = counts.groupBy("a").agg(F.max("n").alias("top"))
    return counts.join(top, "a").select("a", "pair", "n", (F.col("n") == F.col("top")).alias("best"))


def add_scores(rows: DataFrame, counts: DataFrame, rank_file: str, piece_file: str) -> DataFrame:
    """Adds to ``n_best`` and ``count_sum`` what the links with a pair in ``counts`` give."""
    table = counts.select("pair", "n", "best").toArrow().sort_by("pair")
    shared = rows.sparkSession.sparkContext.broadcast(tuple(table.column(c).to_numpy() for c in ("pair", "n", "best")))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = worker_aligner(rank_file, piece_file)
        pairs, n, best = shared.value
        for batch in chain.from_iterable(map(small_batches, batches)):
            sides = [unpack_ids(batch.column(name), len(size)) for name, size in (("a_ids", aligner.a_size), ("b_ids", aligner.b_size))]
            found = aligner.align(*sides)
            place = np.minimum(np.searchsorted(pairs, found.pairs), max(len(pairs) - 1, 0))
            known = pairs[place] == found.pairs if len(pairs) else np.zeros(len(place), np.bool_)
            added = []
            for values in (best, n):
                by_window = sum_runs(np.where(known, values[place], 0) if len(pairs) else known, np.cumsum(found.n_links))
                added.append(sum_runs(by_window[found.which], found.ends))
            columns = dict(zip(batch.schema.names, batch.columns))
            for name, more in zip(("n_best", "count_sum"), added):
                columns[name] = pa.array(columns[name].to_numpy() + more)
            yield pa.RecordBatch.from_pydict(columns)

    return rows.mapInArrow(score, f"{ALIGNED}, {SCORED}")
