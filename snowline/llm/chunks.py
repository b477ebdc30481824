"""Repeated passages by content-defined chunking.

A gear hash rolls over the bytes of a text: it doubles with every byte and adds the byte's
entry of a fixed table, so after 16 bytes nothing of an older byte is left in its 16 bits.
A chunk ends at white space where the hash is small, or after a character of a script that is
written without spaces; where no such place comes for long, it ends at a fixed length. Chunk ends therefore depend on nearby
text only and fall on the same words again soon after an insertion. From each chunk on, the
fewest chunks that are long enough for a passage are compared as one piece, by digest, over the
whole corpus; overlapping pieces that occurred before form a repeated passage.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from snowline.llm.shared import in_groups

CHUNK_WORDS = 4  # on average
LEAST_WORDS = 16  # of a repeated passage, counted over whole chunks that stood together before
LEAST_CHARACTERS = 200  # make a passage too, however few words they are
LONGEST = 128  # bytes of a chunk
WINDOW = 16
# Thai to Tibetan, Myanmar, Khmer, Chinese and Japanese. A character counts as half a word.
UNSPACED = ((0x0E00, 0x0FFF), (0x1000, 0x107F), (0x1780, 0x17FF), (0x2E80, 0x9FFF), (0xF900, 0xFAFF), (0xFF00, 0xFFEF), (0x20000, 0x33FFF))
GEAR = np.random.default_rng(20240229).integers(0, 1 << 16, 256, dtype=np.uint16)


def unspaced_starts() -> np.ndarray:
    """For each pair of bytes whether it begins a character of a script without spaces."""
    table = np.zeros(1 << 16, np.bool_)
    table[[int.from_bytes(chr(code).encode()[:2]) for first, last in UNSPACED for code in range(first, last, 64)]] = True
    return table


STARTS = unspaced_starts()


def gear_hash(data: np.ndarray) -> np.ndarray:
    """The rolling hash after each byte. The sum over 16 bytes is built by doubling its span."""
    value = GEAR[data]
    span = 1
    while span < WINDOW:
        value[span:] = value[span:] + (value[:-span] << np.uint16(span))
        span *= 2
    return value


def cut_long(data: np.ndarray, space: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Further ends inside chunks longer than ``LONGEST``: after the last white space within it, or else between characters."""
    after, more = np.append(0, np.flatnonzero(space) + 1), [ends[:0]]
    while (long := ends - starts > LONGEST).any():
        starts, ends = starts[long], ends[long]
        to = starts + LONGEST
        spaced = after[np.searchsorted(after, to, "right") - 1]
        for _ in range(3):
            to = to - ((data[to] & 0xC0) == 0x80)
        starts = np.where(spaced > starts, spaced, to)
        more.append(starts)
    return np.concatenate(more)


def cut_pieces(texts: list[str], least_words: int = LEAST_WORDS, words: int = CHUNK_WORDS) -> tuple[np.ndarray, ...]:
    """Pieces of ``least_words`` words, or ``LEAST_CHARACTERS``, or little more, one from each chunk on that has as many after it.

    For each: the text it is in, its first and past-the-end character, the words of the text
    before its start and before its end, and its digest. Texts are laid end to end, parted by enough line feeds to fill the hash's window.
    """
    from xxhash import xxh3_64_intdigest

    coded = [t.encode() for t in texts]
    gap = b"\n" * WINDOW
    joined = gap + gap.join(coded) + gap
    data = np.frombuffer(joined, np.uint8)
    size = np.array(list(map(len, coded)), np.int64)
    begin = np.cumsum(size + WINDOW) - size
    space = (data == 32) | ((data >= 9) & (data <= 13))
    value = gear_hash(data)
    cut = space & (value < (1 << 16) // words)
    unspaced = np.append(STARTS[data[:-1].astype(np.uint16) << np.uint16(8) | data[1:]], False)
    last = np.flatnonzero(unspaced)
    last += np.where(data[last] < 0xF0, 2, 3)
    cut[last] = value[last] < (1 << 16) // (2 * words)
    inside = np.zeros(len(data) + 1, np.int8)
    np.add.at(inside, begin, 1)
    np.add.at(inside, begin + size, -1)
    cut &= np.cumsum(inside[:-1], dtype=np.int8) > 0
    some = size > 0
    ends = np.union1d(np.flatnonzero(cut) + 1, (begin + size)[some])

    def opening(ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        of = np.searchsorted(begin, ends - 1, "right") - 1
        return of, np.maximum(np.concatenate([[0], ends[:-1]]), begin[of])

    ends = np.union1d(ends, cut_long(data, space, opening(ends)[1], ends))
    of, starts = opening(ends)
    characters = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80, dtype=np.int32)])
    starting = ~space
    starting[1:] &= space[:-1]
    halves = np.where(unspaced, np.int8(1), 2 * starting.astype(np.int8))
    wording = np.concatenate([[0], np.cumsum(halves, dtype=np.int32)])
    last = np.minimum(np.searchsorted(wording[ends], wording[starts] + 2 * least_words), np.searchsorted(characters[ends], characters[starts] + LEAST_CHARACTERS))
    whole = np.flatnonzero(np.append(of, -1)[last] == of)
    of, starts, ends = of[whole], starts[whole], ends[last[whole]]
    digest = np.fromiter((xxh3_64_intdigest(joined[a:b]) for a, b in zip(starts.tolist(), ends.tolist())), np.uint64, len(ends)).view(np.int64)
    first = begin[of]
    return of, characters[starts] - characters[first], characters[ends] - characters[first], (wording[starts] - wording[first]) // 2, (wording[ends] - wording[first]) // 2, digest


def document_pieces(docs: DataFrame, least_words: int = LEAST_WORDS, words: int = CHUNK_WORDS) -> DataFrame:
    """(doc_id, start, end, first_word, last_word, digest) of every piece of every text; a null text has none."""

    def chunk(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, at = batch.column(0).to_numpy(zero_copy_only=False), 0
            for texts in in_groups(t or "" for t in batch.column(1).to_pylist()):
                of, *columns = cut_pieces(texts, least_words, words)
                kinds = (pa.int32(), pa.int32(), pa.int32(), pa.int32(), pa.int64())
                yield pa.RecordBatch.from_arrays([pa.array(ids[at + of]), *map(pa.array, columns, kinds)], ["doc_id", "start", "end", "first_word", "last_word", "digest"])
                at += len(texts)

    docs = docs.where("doc_id IS NOT NULL").select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return docs.mapInArrow(chunk, "doc_id long, start int, end int, first_word int, last_word int, digest long")


def repeated_passages(docs: DataFrame, least_words: int = LEAST_WORDS, words: int = CHUNK_WORDS) -> DataFrame:
    """(doc_id, start, end, words, source_id): passages that occur earlier in the corpus.

    The first occurrence of a piece, by document id and place, is kept and is not reported.
    ``start`` and ``end`` count characters; ``source_id`` is the document with the first
    occurrence of the passage's longest piece. A passage is reported from ``least_words``
    words or ``LEAST_CHARACTERS`` in whole chunks on that stood together before, so short common lines stay, and so
    does text whose parts come from different places; up to a chunk at either end may be
    missing. Rows that repeat an id and text count as one document; rows
    without an id are left out.
    """
    pieces = document_pieces(docs, least_words, words)  # cutting twice is cheaper than keeping every piece
    place = F.struct("doc_id", "start")
    first = pieces.groupBy("digest").agg(F.min(place).alias("first"), F.count("*").alias("n")).where("n > 1").select("digest", "first")
    again = pieces.join(first, "digest").where(place != F.col("first")).select("doc_id", "start", "end", "first_word", "last_word", F.col("first.doc_id").alias("source_id"))
    again = again.repartition("doc_id").dropDuplicates(["doc_id", "start"])
    order = Window.partitionBy("doc_id").orderBy("start")
    runs = again.withColumn("opens", F.coalesce(F.col("start") >= F.lag("end").over(order), F.lit(True)).cast("int"))
    runs = runs.withColumn("run", F.sum("opens").over(order.rowsBetween(Window.unboundedPreceding, 0)))
    longest = F.max_by("source_id", F.struct(F.col("last_word") - F.col("first_word"), -F.col("source_id")))
    passages = runs.groupBy("doc_id", "run").agg(F.min("start").alias("start"), F.max("end").alias("end"), (F.max("last_word") - F.min("first_word")).alias("words"), longest.alias("source_id"))
    return passages.drop("run")


def without_spans(text: Column, spans: Column) -> Column:
    """``text`` without the given (start, end) spans, which are in order and don't overlap."""
    begin = F.concat(F.array(F.lit(0)), F.transform(spans, lambda s: s["end"]))
    end = F.concat(F.transform(spans, lambda s: s["start"]), F.array(F.char_length(text)))
    return F.array_join(F.zip_with(begin, end, lambda a, b: F.substring(text, a + 1, F.greatest(b - a, F.lit(0)))), "")


def remove_repeats(docs: DataFrame, least_words: int = LEAST_WORDS) -> DataFrame:
    """``docs`` with each repeated passage left only where it occurs first.

    Documents of which nothing but white space is left are dropped; those without a repeated
    passage stay as they are.
    """
    spans = repeated_passages(docs, least_words).groupBy("doc_id").agg(F.array_sort(F.collect_list(F.struct("start", "end"))).alias("repeated spans"))
    joined = docs.join(spans.withColumnRenamed("doc_id", "repeated in"), F.col("doc_id") == F.col("repeated in"), "left")
    text = F.when(F.col("repeated spans").isNull(), F.col("text")).otherwise(without_spans(F.col("text"), F.col("repeated spans")))
    cut = joined.withColumn("text", text).where(F.col("repeated spans").isNull() | F.col("text").rlike(r"\S"))
    return cut.select(docs.columns)
