"""Language identification by known words first, then by ever shorter letter groups.

A known word scores by its log frequency in each language. An unseen word is cut into groups
of letters, word ends marked; the longest groups that the training text knows give its
scores. A document's scores add up over its words.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from snowline.llm.shared import distinct_words, in_groups, most_frequent, stored, worker_store

KNOWN_WORDS = 100_000
KNOWN_GROUPS = 60_000  # of each length
LENGTHS = (4, 3, 2, 1)
UNDETERMINED = "und"
SMOOTHING = 0.5
KEPT_WORDS = 300_000
WORD = regex.compile(r"\p{L}+")  # letters only: fractions and circled numbers are none


def count_words(labelled: DataFrame) -> DataFrame:
    """(lang, word, n) over all texts of ``labelled`` (text, lang), letters only, in lower case."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lang in pc.unique(batch.column(1)).to_pylist():
                texts = pc.utf8_lower(batch.column(0).filter(pc.equal(batch.column(1), lang)))
                tokens = pc.utf8_split_whitespace(texts).flatten().value_counts()
                totals: dict[str, int] = {}
                for token, n in zip(tokens.field(0).to_pylist(), tokens.field(1).to_pylist()):
                    for word in WORD.findall(token):
                        totals[word] = totals.get(word, 0) + n
                yield pa.RecordBatch.from_arrays([pa.array([lang] * len(totals), pa.string()), pa.array(totals.keys(), pa.string()), pa.array(totals.values(), pa.int64())], ["lang", "word", "n"])

    labelled = labelled.select("text", "lang").where("text IS NOT NULL AND lang IS NOT NULL")
    return labelled.mapInArrow(count, "lang string, word string, n long").groupBy("lang", "word").agg(F.sum("n").alias("n"))


def by_language(counts: DataFrame, key: str, size: int, langs: int) -> list:
    """At most ``size`` keys, the most frequent of each language in equal shares, each with its count in every language."""
    counts = stored(counts, "by-language")
    chosen = most_frequent(counts, size // max(langs, 1), "lang").select(key).distinct()
    return counts.join(chosen, key).groupBy(key).agg(F.collect_list(F.struct("lang", "n")).alias("counts")).collect()


def train(labelled: DataFrame, words: int = KNOWN_WORDS, groups: int = KNOWN_GROUPS) -> dict:
    """Fit on all texts of ``labelled`` (text, lang).

    Counts cover the whole training text; the model keeps ``words`` words and
    ``groups`` letter groups of each length, divided among the languages, which bounds it. Languages may be any strings.
    """
    counts = stored(count_words(labelled), "words")
    totals = {row.lang: row.n for row in counts.groupBy("lang").agg(F.sum("n").alias("n")).collect()}
    langs = sorted(totals)

    def scores(rows: list) -> tuple[list[str], np.ndarray]:
        table = np.full((len(rows), len(langs)), SMOOTHING)
        for at, row in enumerate(rows):
            for item in row[1]:
                table[at, langs.index(item["lang"])] += item["n"]
        return [row[0] for row in rows], table

    known, table = scores(by_language(counts, "word", words, len(langs)))
    total = np.array([totals[lang] for lang in langs], float)
    model = {"langs": langs, "words": known, "scores": np.log(table / total).astype("f4"), "groups": {}}
    marked = F.concat(F.lit(" "), "word", F.lit(" "))
    for size in LENGTHS:
        cut = F.transform(F.sequence(F.lit(1), F.greatest(F.length(marked) - size + 1, F.lit(1))), lambda at: F.substring(marked, at, F.lit(size)))
        keys, table = scores(by_language(counts.select("lang", F.explode(cut).alias("part"), "n").groupBy("lang", "part").agg(F.sum("n").alias("n")), "part", groups, len(langs)))
        model["groups"][size] = (keys, np.log(table / table.sum(axis=0)).astype("f4")) if keys else ([], np.zeros((0, len(langs)), "f4"))
    return model


class Scorer:
    """Scores words by the model; unseen words are scored once and kept for a while."""

    def __init__(self, model: dict):
        self.model = model
        self.groups, tables, first = [], [np.zeros((0, len(model["langs"])), "f4")], 0
        for size, (keys, table) in model["groups"].items():
            self.groups.append((size, dict(zip(keys, range(first, first + len(keys))))))
            tables.append(table)
            first += len(keys)
        self.group_scores = np.concatenate(tables)
        self.reset()

    def reset(self) -> None:
        self.row = {word: at for at, word in enumerate(self.model["words"])}
        self.rows = [self.model["scores"]]
        self.count = len(self.row)

    def unseen(self, words: list[str]) -> np.ndarray:
        """For each word the mean score of its longest known groups; zeros where none is known."""
        rows, sizes = [], []
        for word in words:
            marked, found = f" {word} ", []
            for size, known in self.groups:
                found = [row for at in range(len(marked) - size + 1) if (row := known.get(marked[at : at + size])) is not None]
                if found:
                    break
            rows += found
            sizes.append(len(found))
        of, scores = np.repeat(np.arange(len(words)), sizes), self.group_scores[np.array(rows, np.int64)]
        totals = np.stack([np.bincount(of, column, len(words)) for column in scores.T], axis=1)
        return (totals / np.maximum(sizes, 1)[:, None]).astype("f4")

    def score_tokens(self, tokens: list[list[str]]) -> tuple[np.ndarray, np.ndarray]:
        """For each token the sum over its words, and whether it has any."""
        if self.count > KEPT_WORDS:
            self.reset()
        new = list({w for words in tokens for w in words if w not in self.row})
        if new:
            self.rows = [np.concatenate([*self.rows, self.unseen(new)])]
            self.row |= zip(new, range(self.count, self.count + len(new)))
            self.count += len(new)
        size = np.fromiter(map(len, tokens), np.int64, len(tokens))
        rows = np.fromiter((self.row[w] for words in tokens for w in words), np.int64, size.sum())
        of = np.repeat(np.arange(len(tokens)), size)
        table = self.rows[0]
        return np.stack([np.bincount(of, table[rows, k], len(tokens)) for k in range(table.shape[1])], axis=1), size > 0

    def predict(self, texts: list[str]) -> tuple[list[str], np.ndarray]:
        """The likeliest language of each text and its probability; ties go to the first by name."""
        langs = self.model["langs"]
        if not langs:
            return [UNDETERMINED] * len(texts), np.zeros(len(texts))
        text, token, (scores, has_word) = distinct_words(texts, self.score_tokens, WORD)
        total = np.stack([np.bincount(text, scores[token, k], len(texts)) for k in range(len(langs))], axis=1)
        worded = np.bincount(text, has_word[token], len(texts)) > 0
        best = total.argmax(axis=1)
        share = 1 / np.exp(total - total.max(axis=1, keepdims=True)).sum(axis=1)
        return [langs[b] if ok else UNDETERMINED for b, ok in zip(best.tolist(), worded.tolist())], np.where(worded, share, 0.0)


def predict(docs: DataFrame, model: dict, text: str = "text") -> Column:
    """A column with ``lang_pred`` and its probability ``score``; ``und`` and 0 for a text without letters."""
    shared, name = docs.sparkSession.sparkContext.broadcast(model), uuid.uuid4().hex

    @F.pandas_udf("lang_pred string, score double")
    def identify(texts):
        import pandas as pd

        store = worker_store()
        if store.get("language_of") != name:
            store |= {"language": Scorer(shared.value), "language_of": name}
        found = [store["language"].predict(group) for group in in_groups(t or "" for t in texts)]
        return pd.DataFrame({"lang_pred": [lang for langs, _ in found for lang in langs], "score": np.concatenate([[], *[s for _, s in found]])})

    return identify(F.col(text).cast("string"))
