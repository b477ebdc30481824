"""Corpus operators applied to the whole tables of a folder, with their usual parameters."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from snowline.llm import alignment, bpe, chunks, language, nearest, packing, sanitise, search, simhash, toxicity, warc
from snowline.llm.shared import fold, read_corpus
from snowline.session import fresh_dir


def tokenizer_file(folder: str | None = None) -> str:
    """The byte-level tokenizer in ``folder`` (default: the one that TOKENIZER_DIR names)."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def encode_and_decode(spark: SparkSession, root: str) -> DataFrame:
    """Digests of every document's token ids and of the text they decode to."""
    docs, tokenizer = read_corpus(spark, root, "documents"), tokenizer_file()
    lexicon = bpe.publish_lexicon(spark, docs, bpe.Vocabulary(tokenizer))
    return bpe.round_trip_digests(docs, tokenizer, lexicon)


END_OF_DOCUMENT = 1


def pack_sequences(docs: DataFrame) -> DataFrame:
    """Every document's pieces in sequences of 2048 tokens."""
    tokenizer = tokenizer_file()
    special = bpe.Vocabulary(tokenizer).special
    return packing.pack_documents(docs, tokenizer.replace(".json", ".tiktoken"), special, END_OF_DOCUMENT)


def pack_corpus(spark: SparkSession, root: str) -> DataFrame:
    return pack_sequences(read_corpus(spark, root, "documents"))


def archive_pages(spark: SparkSession, root: str) -> DataFrame:
    """Writes every page to a new web archive and reads its records back."""
    folder = fresh_dir(spark, "archive")
    warc.write_archive(read_corpus(spark, root, "pages"), folder)
    records = warc.read_archive(spark, folder)
    return records.select(F.col("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type", "refers_to")


def near_duplicate_documents(spark: SparkSession, root: str) -> DataFrame:
    """Each document's fingerprint and the smallest id of its group of near duplicates."""
    found = simhash.near_duplicates(read_corpus(spark, root, "documents"))
    return found.select("doc_id", simhash.hex_fingerprint(F.col("print")).alias("fingerprint"), "component_id")


def identify_languages(spark: SparkSession, root: str) -> DataFrame:
    """Each document's language, learned from the two thirds of documents not held out."""
    docs = read_corpus(spark, root, "documents").withColumn("held_out", F.coalesce(fold(F.col("doc_id"), 3) == 1, F.lit(False)))
    model = language.train(docs.where("NOT held_out"))
    found = docs.select("doc_id", "held_out", language.predict(docs, model).alias("found"))
    return found.select("doc_id", "held_out", "found.*")


def score_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """Each document's toxicity, learned from the four fifths of labels not held out."""
    held_out = F.coalesce(fold(F.col("doc_id"), 5) == 0, F.lit(False))
    docs = read_corpus(spark, root, "documents")
    model = toxicity.train(docs.where(~held_out), read_corpus(spark, root, "labels").where(~held_out))
    scored = docs.select("doc_id", held_out.alias("held_out"), toxicity.toxicity(docs, model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """Every passage that an earlier document, or an earlier part of the same one, holds too."""
    return chunks.repeated_passages(read_corpus(spark, root, "documents"))


def find_personal_data(spark: SparkSession, root: str) -> DataFrame:
    """Each document's personal data: counts by kind, and places of all findings."""
    found = sanitise.find_personal_data(read_corpus(spark, root, "documents"))
    count = lambda kind: F.size(F.filter("base", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    spans = sanitise.all_spans(F.col("base"), F.col("terms"))
    return found.select("doc_id", *map(count, sanitise.PATTERNS), F.sha2(sanitise.span_list(F.col("base")), 256).alias("base_sha256"), sanitise.span_list(spans).alias("spans"))


def nearest_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The ten nearest other vectors of every vector whose id is divisible by 100."""
    rows = read_corpus(spark, root, "embeddings")
    return nearest.nearest_neighbours(rows.where("vec_id % 100 = 0"), rows)


def similar_documents(spark: SparkSession, root: str) -> DataFrame:
    """The ten best other documents by BM25 for every document whose id is divisible by 100."""
    docs = read_corpus(spark, root, "documents")
    return search.search(docs.where("doc_id % 100 = 0"), docs)


def align_tokenizers(spark: SparkSession, root: str) -> DataFrame:
    """How the byte-level tokenizer's tokens and the word pieces of every document overlap."""
    rank_file, piece_file = (os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ("byte_bpe_50k.tiktoken", "piece_bpe_32k.model"))
    return alignment.align_documents(read_corpus(spark, root, "documents"), rank_file, piece_file).drop("a_ids", "b_ids")
