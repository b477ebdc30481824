"""Exact top-k search by BM25 over shards of an inverted index with block-max pruning.

Document frequencies and the mean length come from all documents, so scores don't depend on
the sharding. Within a shard, one matrix product scores its most common words for hundreds of
queries at once. Documents that share their leading word lie in the same blocks, and the index
keeps each rarer term's greatest weight in each block. A query adds these up to a bound for
every block and reads only blocks whose bound reaches the score of its k-th best document so
far, which goes along from shard to shard. Documents that may be among the best are scored
again in double precision. The shards' best documents are merged into the overall best.
Documents are not moved for this: blocks of queries travel to them.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from snowline.llm.shared import LETTERS_AND_DIGITS, distinct_words, in_groups, stored

K1, B = 1.2, 0.75
SHARD_DOCUMENTS = 8_192
SHARD_TERMS = 4_000_000  # a shard is full with these, too
BLOCK_DOCUMENTS = 64
FIRST_BLOCKS = 8  # read to find a first k-th best score
SCATTERED = 0.2  # of all blocks: to read more, it is faster to read whole terms
COMMON_TERMS = 512  # of a shard, scored by matrix products
QUERIES_AT_ONCE = 256  # in one matrix product
SINGLE = 1e-4  # above the relative error of a product's sums in single precision
QUERY_CHARACTERS = 16_000_000  # of queries that travel together and that one task holds beside a shard, about


def count_terms(texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(text, term, count) for the lower-case runs of letters and digits of each text; a term is its run's hash."""
    from xxhash import xxh64_intdigest

    text, token, codes = distinct_words(texts, lambda tokens: [[xxh64_intdigest(w) >> 1 for w in words] for words in tokens], LETTERS_AND_DIGITS)
    size = np.fromiter(map(len, codes), np.int64, len(codes))
    flat = np.fromiter((c for own in codes for c in own), np.int64, size.sum())
    start, size = (np.cumsum(size) - size)[token], size[token]
    term = flat[np.repeat(start - np.cumsum(size) + size, size) + np.arange(size.sum())]
    text = np.repeat(text, size)
    order = np.lexsort((term, text))
    text, term = text[order], term[order]
    first = np.flatnonzero(np.append(True, (np.diff(text) != 0) | (np.diff(term) != 0))[: len(text)])
    return text[first], term[first], np.diff(np.append(first, len(text)))


def term_lists(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """(id, length, terms, counts) per row with an id; a null text has no terms."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = 0
            for texts in in_groups(t or "" for t in batch.column(1).to_pylist()):
                own, term, n = count_terms(texts)
                ends = pa.array(np.searchsorted(own, np.arange(len(texts) + 1)).astype(np.int32))
                length = np.bincount(own, n, len(texts)).astype(np.int64)
                lists = [pa.ListArray.from_arrays(ends, pa.array(x)) for x in (term, n.astype(np.int32))]
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(at, len(texts)), pa.array(length), *lists], ["id", "length", "terms", "counts"])
                at += len(texts)

    docs = docs.select(F.col(doc_id).cast("long").alias("id"), F.col(text).cast("string")).where("id IS NOT NULL")
    return docs.mapInArrow(count, "id long, length long, terms array<long>, counts array<int>")


def runs(begin: np.ndarray, size: np.ndarray) -> np.ndarray:
    """The places of all runs, one after the other."""
    return np.repeat(begin - np.cumsum(size) + size, size) + np.arange(size.sum())


class Shard:
    """Some documents, with the weights of their terms.

    The terms that most documents hold form a dense table, so that one matrix product adds them
    up for many queries. The others have postings in order of term, and a greatest weight by block.
    """

    def __init__(self, table: pa.Table, mean_length: float):
        table = table.combine_chunks()
        lists, count = table["terms"].combine_chunks(), table["counts"].combine_chunks().flatten().to_numpy()
        ids, length, term = table["id"].to_numpy(), table["length"].to_numpy(), lists.flatten().to_numpy()
        size = lists.value_lengths().to_numpy().astype(np.int64)
        doc, filled = np.repeat(np.arange(len(ids), dtype=np.int32), size), np.flatnonzero(size)
        most, lead = np.zeros(len(ids), count.dtype), np.zeros(len(ids), np.int64)
        most[filled] = np.maximum.reduceat(count, (np.cumsum(size) - size)[filled]) if len(filled) else 0
        leading = np.flatnonzero(count == most[doc])
        lead[doc[leading]] = term[leading]
        order = np.lexsort((ids, length, lead))
        place = np.empty(len(ids), np.int32)
        place[order] = np.arange(len(ids))
        self.ids, self.blocks = ids[order], -(-len(ids) // BLOCK_DOCUMENTS)
        self.held, self.held_weight = term, count * (K1 + 1) / (count + K1 * (1 - B + B * length[doc] / mean_length))
        self.held_from, self.held_size = (np.cumsum(size) - size)[order], size[order]
        self.terms, number = np.unique(term, return_inverse=True)
        common = np.argsort(-np.bincount(number, minlength=len(self.terms)), kind="stable")[:COMMON_TERMS]
        self.row = np.full(len(self.terms), -1, np.int16)
        self.row[common] = np.arange(len(common))
        row, at = self.row[number], place[doc]
        dense = row >= 0
        del doc, leading
        self.common = np.zeros((len(common), self.blocks * BLOCK_DOCUMENTS), np.float32)
        self.common[row[dense], at[dense]] = self.held_weight[dense]
        number, at, weight = number[~dense], at[~dense], self.held_weight[~dense].astype(np.float32)
        order = np.argsort(number * len(ids) + at)
        number, self.doc, self.weight = number[order], at[order], weight[order]
        block = self.doc // BLOCK_DOCUMENTS
        self.opens = np.flatnonzero(np.append(True, (np.diff(number) != 0) | (np.diff(block) != 0))[: len(number)])
        self.width = np.diff(np.append(self.opens, len(number)))
        self.block, self.most = block[self.opens], np.maximum.reduceat(self.weight, self.opens) if len(number) else self.weight
        self.begin = np.searchsorted(number[self.opens], np.arange(len(self.terms) + 1))
        self.first = np.searchsorted(number, np.arange(len(self.terms) + 1))
        self.blocks_read = 0

    def find(self, terms: np.ndarray) -> np.ndarray:
        """The number of each term in this shard, -1 for those that it doesn't hold."""
        if not len(self.terms):
            return np.full(len(terms), -1)
        place = np.minimum(np.searchsorted(self.terms, terms), len(self.terms) - 1)
        return np.where(self.terms[place] == terms, place, -1)

    def common_scores(self, places: Sequence[np.ndarray], factors: Sequence[np.ndarray]) -> np.ndarray:
        """What the common terms add to each document's score, a row for each query's terms."""
        asked = np.zeros((len(places), len(self.common)), np.float32)
        for own, place, factor in zip(asked, places, factors):
            row = np.where(place >= 0, self.row[place], -1) if len(self.row) else place
            own[row[row >= 0]] = factor[row >= 0]
        return asked @ self.common

    def exact(self, docs: np.ndarray, terms: np.ndarray, factors: np.ndarray) -> np.ndarray:
        """The documents' scores in double precision, added up in order of term: copies score the same in any shard."""
        scores = np.zeros(len(docs))
        for n, (start, size) in enumerate(zip(self.held_from[docs], self.held_size[docs])):
            held = self.held[start : start + size]
            at = np.minimum(np.searchsorted(held, terms), size - 1)
            hit = held[at] == terms
            scores[n] = (factors[hit] * self.held_weight[start + at[hit]]).sum()
        return scores

    def best(
        self, terms: np.ndarray, factors: np.ndarray, k: int, own: int, ids: np.ndarray, scores: np.ndarray, place: np.ndarray | None = None, common: np.ndarray | None = None
    ) -> tuple[np.ndarray, np.ndarray]:
        """The ``k`` best of the given documents and this shard's that hold any of the terms, without ``own``.

        ``terms`` are in order; ``place`` is what :meth:`find` gives for them and ``common`` their row of :meth:`common_scores`.
        """
        if not len(self.terms):
            return ids, scores
        place = self.find(terms) if place is None else place
        common = self.common_scores([place], [factors])[0] if common is None else common
        place, asked = place[place >= 0], factors[place >= 0]
        size = self.begin[place + 1] - self.begin[place]
        entry, factor = runs(self.begin[place], size), np.repeat(asked, size)
        block = self.block[entry]
        bound = (common.reshape(-1, BLOCK_DOCUMENTS).max(axis=1) + np.bincount(block, factor * self.most[entry], self.blocks)) * (1 + SINGLE)
        unread = bound > 0
        while unread.any():
            if len(ids) < k and unread.sum() > FIRST_BLOCKS:
                chosen = np.zeros(self.blocks, np.bool_)
                chosen[np.argsort(-np.where(unread, bound, 0), kind="stable")[:FIRST_BLOCKS]] = True
            else:
                chosen = unread & (bound >= scores[-1]) if len(ids) == k else unread
                unread = chosen
            unread = unread & ~chosen
            if chosen.sum() > self.blocks * SCATTERED:
                self.blocks_read += self.blocks
                begin, width, weighed = self.first[place], self.first[place + 1] - self.first[place], asked
            else:
                self.blocks_read += int(chosen.sum())
                mine = np.flatnonzero(chosen[block])
                begin, width, weighed = self.opens[entry[mine]], self.width[entry[mine]], factor[mine]
            posting = runs(begin, width)
            score = np.bincount(self.doc[posting], np.repeat(weighed, width) * self.weight[posting], len(common))
            score = np.where(np.repeat(chosen, BLOCK_DOCUMENTS), score + common, 0)
            found = np.flatnonzero(score * (1 + SINGLE) >= scores[-1] if len(ids) == k else score)
            found = found[self.ids[found] != own]
            if len(found) > k:
                found = found[score[found] * (1 + SINGLE) >= np.partition(score[found], -k)[-k] * (1 - SINGLE)]
            if len(found):
                ids, scores = np.append(ids, self.ids[found]), np.append(scores, self.exact(found, terms, factors))
                keep = np.lexsort((ids, -scores))[:k]
                ids, scores = ids[keep], scores[keep]
        return ids, scores


def search_block(asked: pa.Table, lists: DataFrame, k: int, mean_length: float) -> DataFrame:
    """(query_id, doc_id, score): the best documents of each task's part of ``lists`` for one block of queries."""
    sent = lists.sparkSession.sparkContext.broadcast(asked)

    def answer(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        asked = sent.value
        questions = [(own, terms.values.to_numpy(), factors.values.to_numpy()) for own, terms, factors in zip(asked["id"].to_pylist(), asked["terms"], asked["factors"])]
        groups = [questions[at : at + QUERIES_AT_ONCE] for at in range(0, len(questions), QUERIES_AT_ONCE)]
        words = [np.unique(np.concatenate([terms for _, terms, _ in group]), return_inverse=True) for group in groups]
        best = [(np.zeros(0, np.int64), np.zeros(0))] * len(questions)
        for rows in shard_tables(batches):
            shard = Shard(rows, mean_length)
            del rows
            found = iter(best)
            best = []
            for group, (vocabulary, number) in zip(groups, words):
                places = np.split(shard.find(vocabulary)[number], np.cumsum([len(terms) for _, terms, _ in group])[:-1])
                common = shard.common_scores(places, [factors for _, _, factors in group])
                best += [shard.best(terms, factors, k, own, *next(found), place, row) for (own, terms, factors), place, row in zip(group, places, common)]
            del shard  # before the next one is built
        if questions:
            query = np.repeat(asked["id"].to_numpy(), [len(ids) for ids, _ in best])
            yield pa.RecordBatch.from_arrays([pa.array(query), *(pa.array(np.concatenate(c)) for c in zip(*best))], ["query_id", "doc_id", "score"])

    return stored(lists.mapInArrow(answer, "query_id long, doc_id long, score double"), "found")


def shard_tables(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Batches gathered into tables of about ``SHARD_DOCUMENTS`` rows or ``SHARD_TERMS`` terms."""
    held, rows, terms = [], 0, 0
    for batch in batches:
        held.append(batch)
        rows, terms = rows + batch.num_rows, terms + len(batch.column("terms").flatten())
        if rows >= SHARD_DOCUMENTS or terms >= SHARD_TERMS:
            yield pa.Table.from_batches(held)
            held, rows, terms = [], 0, 0
    if rows:
        yield pa.Table.from_batches(held)


def search(queries: DataFrame, docs: DataFrame, k: int = 10, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """(query_id, rank, doc_id, score): the ``k`` best documents for each query's whole text.

    A document is no answer to a query with its own id; ties go to the smaller id. Documents
    that share no word with the query are never returned. Ids must be unique: rows that
    repeat one are searched once each. Queries are sent to the documents in blocks of about
    ``QUERY_CHARACTERS``, one block after the other.
    """
    lists = stored(term_lists(docs, doc_id, text), "terms")
    total = lists.agg(F.count("*").alias("n"), F.sum("length").alias("length")).first()
    asked = term_lists(queries, doc_id, text).dropDuplicates(["id"]).select("id", F.explode(F.arrays_zip("terms", "counts")).alias("t")).select("id", F.col("t.terms").alias("term"), "t.counts")
    frequency = lists.select(F.explode("terms").alias("term")).groupBy("term").agg(F.count("*").alias("n"))
    rarity = F.log(1 + (F.lit(total.n) - F.col("n") + 0.5) / (F.col("n") + 0.5))
    asked = asked.join(frequency, "term").select("id", F.struct("term", (F.col("counts") * rarity).alias("factor")).alias("t"))
    asked = asked.groupBy("id").agg(F.array_sort(F.collect_list("t")).alias("t")).select("id", F.col("t.term").alias("terms"), F.col("t.factor").alias("factors"))
    characters = queries.agg(F.sum(F.char_length(F.col(text).cast("string")))).first()[0] or 0
    blocks = max(1, -(-characters // QUERY_CHARACTERS))
    asked = stored(asked.withColumn("block", F.pmod(F.xxhash64("id"), F.lit(blocks)).cast("int")), "queries")
    mean_length = (total.length or 0) / max(total.n, 1) or 1.0
    parts = [search_block(asked.where(F.col("block") == block).toArrow(), lists, k, mean_length) for block in range(blocks)]
    best = reduce(DataFrame.unionAll, parts).groupBy("query_id").agg(F.slice(F.array_sort(F.collect_list(F.struct((-F.col("score")).alias("below"), "doc_id"))), 1, k).alias("best"))
    return best.select("query_id", F.posexplode("best").alias("place", "hit")).select("query_id", (F.col("place") + 1).alias("rank"), "hit.doc_id", (-F.col("hit.below")).alias("score"))
