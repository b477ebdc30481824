"""Toxic text by non-negative positive-unlabelled learning.

Confirmed toxic documents are the positives; all other text is unlabelled, since most of what
nobody confirmed was never looked at. The share of toxic text (the class prior) corrects the
risk: what the positives would add to the loss of the unlabelled text is subtracted, and the
remainder is kept from going below zero. The classifier is a sparse linear one over words that
confirmed documents hold clearly more often than other text does.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from snowline.llm.shared import distinct_words, drawn, in_groups

POSITIVES = 6_000  # about so many confirmed documents, and
UNLABELLED = 12_000  # so many others, are fitted
LEAST_DOCUMENTS = 3  # confirmed ones that must hold a word, and
LEAST_DEVIATION = 5.0  # by how many standard deviations more often than expected
STEPS = 300
STEP_SIZE = 0.1
SPARSITY = 1e-4


def word_codes(tokens: list[list[str]]) -> list[list[int]]:
    from xxhash import xxh64_intdigest

    return [[xxh64_intdigest(w) >> 1 for w in words] for words in tokens]


def held_words(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of a text's number and the code of a word that it holds, without repeats."""
    text, token, codes = distinct_words(texts, word_codes)
    size = np.fromiter(map(len, codes), np.int64, len(codes))
    flat = np.fromiter((c for own in codes for c in own), np.int64, size.sum())
    start = np.cumsum(size) - size
    size = size[token]
    word = flat[np.repeat(start[token] - np.cumsum(size) + size, size) + np.arange(size.sum())]
    text = np.repeat(text, size)
    order = np.lexsort((word, text))
    text, word = text[order], word[order]
    new = np.ones(len(text), np.bool_)
    new[1:] = (text[1:] != text[:-1]) | (word[1:] != word[:-1])
    return text[new], word[new]


def sample_words(docs: DataFrame, labels: DataFrame, positives: int, unlabelled: int) -> tuple[list, float]:
    """The words of a bounded sample of documents, and the class prior.

    ``labels`` holds (doc_id, toxic); an id with several labels is toxic if one says so. The
    sample is drawn by hashes of ids, so that it spreads over the table and repeats exactly.
    """
    labels = labels.where("doc_id IS NOT NULL AND toxic IS NOT NULL").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    found = labels.agg(F.sum("toxic").alias("toxic"), F.count("*").alias("n")).first()
    toxic, prior = found.toxic or 0, (found.toxic or 0) / max(found.n, 1)
    chosen = labels.where("toxic = 1").where(drawn(positives / max(toxic, 1), "doc_id")).select("doc_id", F.lit(True).alias("confirmed"))
    total = docs.count()
    sample = docs.select("doc_id", F.col("text").cast("string")).join(F.broadcast(chosen), "doc_id", "left").where(F.col("confirmed") | drawn(unlabelled / max(total, 1), "doc_id"))

    def words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                text, word = held_words([t or "" for t in batch.column(0).to_pylist()])
                ends = np.searchsorted(text, np.arange(batch.num_rows + 1)).astype(np.int32)
                yield pa.RecordBatch.from_arrays([batch.column(1), pa.ListArray.from_arrays(pa.array(ends), pa.array(word))], ["confirmed", "words"])

    return sample.select("text", F.coalesce("confirmed", F.lit(False)).alias("confirmed")).mapInArrow(words, "confirmed boolean, words array<long>").toArrow(), prior


def fit(positive: np.ndarray, document: np.ndarray, word: np.ndarray, words: int, prior: float) -> tuple[np.ndarray, float]:
    """Weights of words and a bias that minimise the non-negative risk with logistic loss.

    ``document`` and ``word`` pair the documents with the numbers of their words.
    """
    weights, bias, n = np.zeros(words), float(np.log(prior / (1 - prior))), len(positive)
    share = np.where(positive, prior / max(positive.sum(), 1), 0.0)
    rest = np.where(positive, 0.0, 1 / max((~positive).sum(), 1))
    first, second = np.zeros(words + 1), np.zeros(words + 1)
    for step in range(1, STEPS + 1):
        margin = bias + np.bincount(document, weights[word], n)
        toxic = 0.5 * (1 + np.tanh(margin / 2))
        as_clean = np.logaddexp(0, margin)  # loss where the document is taken as clean
        clean_risk = (rest - share) @ as_clean
        slope = (rest - share) * toxic
        slope = slope - share * (1 - toxic) if clean_risk >= 0 else -slope
        gradient = np.append(np.bincount(word, slope[document], words), slope.sum())
        first = 0.9 * first + 0.1 * gradient
        second = 0.99 * second + 0.01 * gradient**2
        scale = STEP_SIZE / (np.sqrt(second / (1 - 0.99**step)) + 1e-4)
        move = scale * first / (1 - 0.9**step)
        weights -= move[:-1]
        weights = np.sign(weights) * np.maximum(np.abs(weights) - scale[:-1] * SPARSITY, 0)
        bias -= move[-1]
    return weights, bias


def train(docs: DataFrame, labels: DataFrame, positives: int = POSITIVES, unlabelled: int = UNLABELLED) -> dict:
    """Fit on about ``positives`` confirmed toxic documents and ``unlabelled`` others.

    Without any toxic label every text scores 0; with toxic labels only, the prior is a half.
    """
    table, prior = sample_words(docs, labels, positives, unlabelled)
    positive = table.column("confirmed").to_numpy()
    lists = table.column("words").combine_chunks()
    if not positive.any():
        return {"codes": np.zeros(0, np.int64), "weights": np.zeros(0), "bias": -np.inf}
    document = np.repeat(np.arange(len(lists)), lists.value_lengths().to_numpy())
    codes, word = np.unique(lists.flatten().to_numpy(), return_inverse=True)
    # Copies of a text count once, or the chance words of one much-copied document would stand out.
    sums = np.bincount(document, np.sin(word + 1.0), len(lists))
    single = np.zeros(len(lists), np.bool_)
    single[np.unique(np.stack([sums, positive]), axis=1, return_index=True)[1]] = True
    toxic, clean = (np.bincount(word, (single & of)[document], len(codes)) for of in (positive, ~positive))
    expected = (clean + 0.5) / ((single & ~positive).sum() + 1)
    n = (single & positive).sum()
    telling = (toxic >= LEAST_DOCUMENTS) & (toxic - n * expected > LEAST_DEVIATION * np.sqrt(n * expected * np.maximum(1 - expected, 0) + 1))
    keep = telling[word] & single[document]
    place = np.cumsum(single) - 1
    weights, bias = fit(positive[single], place[document[keep]], (np.cumsum(telling) - 1)[word[keep]], int(telling.sum()), prior if prior < 1 else 0.5)
    codes = codes[telling]
    return {"codes": codes[weights != 0], "weights": weights[weights != 0], "bias": bias}


def score_texts(texts: list[str], model: dict) -> np.ndarray:
    codes, weights = model["codes"], model["weights"]
    margin = np.full(len(texts), model["bias"])
    if len(codes) and texts:
        text, word = held_words(texts)
        place = np.minimum(np.searchsorted(codes, word), len(codes) - 1)
        hit = codes[place] == word
        margin += np.bincount(text[hit], weights[place[hit]], len(texts))
    return 0.5 * (1 + np.tanh(margin / 2))


def toxicity(docs: DataFrame, model: dict, text: str = "text") -> Column:
    """A column with each whole text's probability of being toxic (null text: as empty)."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def score(texts):
        import pandas as pd

        return pd.Series(np.concatenate([[], *[score_texts(group, shared.value) for group in in_groups(t or "" for t in texts)]]))

    return score(F.col(text).cast("string"))
