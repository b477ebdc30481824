"""Packing tokenized documents into fixed-length training sequences of even cost.

A piece of ``n`` tokens costs ``n`` units of linear work and a share of attention work that
grows with ``n * n``. Within a window of documents, pieces are taken in descending order of
that cost, and each goes to the sequence whose cost is lowest so far and which has room; what
does not fit goes on to the next such sequence. Every sequence of a window is filled to the
last token. Tokens left over join the next window, and the last few of a task fill sequences
whose lengths are powers of two, so nothing is padded.

Windows hold a bounded number of tokens and lie within one task: packing needs no shuffle.
"""

from __future__ import annotations

import heapq
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from snowline.llm.shared import worker_store

CAPACITY = 2048
WINDOW_SEQUENCES = 512
ATTENTION_COST = 1 / 4096  # of a token pair, relative to one token's linear work
# The byte-level split rule of the tokenizer.
SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"

SCHEMA = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long"


def piece_cost(length: int) -> float:
    """Estimated training cost of a piece that attends to itself only."""
    return length + ATTENTION_COST * length * length


def pack_window(lengths: list[int], capacities: list[int]) -> list[list[tuple[int, int, int]]]:
    """For each sequence its pieces (document, start, length), filling every capacity exactly.

    The capacities must not exceed the documents' tokens together. Documents are taken by
    descending cost (ties: first come first), sequences by ascending cost so far.
    """
    packed: list[list[tuple[int, int, int]]] = [[] for _ in capacities]
    room = list(capacities)
    open_ = [(0.0, s) for s, size in enumerate(capacities) if size]
    heapq.heapify(open_)
    for doc in sorted(range(len(lengths)), key=lambda d: -lengths[d]):
        start = 0
        while start < lengths[doc] and open_:
            cost, s = heapq.heappop(open_)
            size = min(lengths[doc] - start, room[s])
            packed[s].append((doc, start, size))
            start += size
            room[s] -= size
            if room[s]:
                heapq.heappush(open_, (cost + piece_cost(size), s))
    return packed


def tail_capacities(tokens: int, capacity: int) -> list[int]:
    """Full sequences, then one for each power of two in what remains."""
    full, rest = divmod(tokens, capacity)
    return [capacity] * full + [1 << b for b in reversed(range(rest.bit_length())) if rest >> b & 1]


def worker_encoding(rank_file: str, special: dict[str, int]):
    """A fast encoder for the byte-level vocabulary, loaded once per worker."""
    store = worker_store()
    if store.get("encoding_of") != rank_file:
        import base64

        import tiktoken

        with open(rank_file, "rb") as file:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, file)}
        store |= {"encoding": tiktoken.Encoding("packing", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=special), "encoding_of": rank_file}
    return store["encoding"]


def pack_documents(
    docs: DataFrame, rank_file: str, special: dict[str, int], end_id: int, capacity: int = CAPACITY, window: int = WINDOW_SEQUENCES
) -> DataFrame:
    """One row per piece of each document, with its place in a sequence.

    A document's tokens are the ids of its whole text (null text: none) and ``end_id``.
    Strings of ``special`` tokens in a text become those tokens. Columns: ``doc_id``,
    ``start`` and ``length`` of the piece within the document, ``ids_crc32`` over its ids as
    little-endian unsigned 32-bit numbers, ``doc_tokens``, ``sequence_id`` and the gapless
    ``offset`` there. Repeated rows are packed as often as they occur; a null ``doc_id`` stays null.
    """

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        encoding = worker_encoding(rank_file, special)
        sequence = TaskContext.get().partitionId() << 32
        waiting: list[tuple[int | None, int, int, np.ndarray]] = []  # id, start, document's tokens, ids
        held = 0

        def flush(capacities: list[int]) -> pa.RecordBatch:
            nonlocal sequence, waiting, held
            rows = []
            left = [0] * len(waiting)
            for pieces in pack_window([len(w[3]) for w in waiting], capacities):
                offset = 0
                for which, start, size in pieces:
                    doc, before, total, ids = waiting[which]
                    rows.append((doc, before + start, size, zlib.crc32(ids[start : start + size]), total, sequence, offset))
                    left[which] = start + size
                    offset += size
                sequence += 1
            waiting = [(d, b + n, t, ids[n:]) for n, (d, b, t, ids) in zip(left, waiting) if n < len(ids)]
            held -= sum(capacities)
            columns = zip(*rows) if rows else [()] * 7
            return pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], [c.split()[0] for c in SCHEMA.split(", ")])

        for batch in batches:
            for doc, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                ids = np.append(encoding.encode_to_numpy(text.as_py() or "", allowed_special="all"), end_id).astype("<u4")
                waiting.append((doc, 0, len(ids), ids))
                held += len(ids)
                if held >= window * capacity:
                    yield flush([capacity] * (held // capacity))
        if held:
            yield flush(tail_capacities(held, capacity))

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(pack, SCHEMA)
