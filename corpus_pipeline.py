"""From raw documents to packed training sequences, in stages that each keep their result.

``STAGES`` lists the stages in order. Each takes the session, the documents that the stage
before it kept, and the folder of corpus tables; all but the last return documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from snowline.llm import chunks, queries, sanitise, simhash, toxicity
from snowline.llm.shared import read_corpus, stored


def drop_toxic(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that the classifier, learned from all labels, doesn't reject."""
    model = toxicity.train(docs, read_corpus(spark, root, "labels"))
    return docs.where(toxicity.toxicity(docs, model) < 0.5)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """One document of each group whose fingerprints of three-word shingles differ in at most two bits."""
    return simhash.keep_one_of_each(docs, distance=2, words=3)


def drop_repeated_passages(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents with passages that occur earlier in the corpus cut out."""
    return chunks.remove_repeats(docs)


def replace_personal_data(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents with personal data, and terms that give it away, replaced by general words."""
    return sanitise.sanitise(docs)


def pack(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Every token of every document in sequences of 2048."""
    return queries.pack_sequences(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("repeated passages", drop_repeated_passages),
    ("personal data", replace_personal_data),
    ("packing", pack),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """All stages over the documents of ``root``; returns the packed pieces."""
    docs = read_corpus(spark, root, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, root), name.replace(" ", "-"))
    return docs
