"""Near-duplicate documents by SimHash fingerprints and a pigeonring filter.

A fingerprint's 64 bits are cut into ``2 * distance + 1`` segments that form a ring. If two
fingerprints differ in at most ``distance`` bits, then from some segment on, every chain of
consecutive segments differs in no more bits than its share of the distance. The first two
segments of such a chain have a share below one bit and so are equal: they are the key under
which candidates meet, twice as selective as one equal segment. Longer chains are tested
before the full distance.
"""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from snowline.llm.components import connected_components
from snowline.session import checkpoint_root

SHINGLE_WORDS = 3
DISTANCE = 2
DENSE_BUCKET = 64  # larger buckets are linked through shared neighbours instead of pairs


def fingerprint(text: Column, words: int = SHINGLE_WORDS) -> Column:
    """SimHash of a text as a signed 64-bit number (null or blank text: zero).

    A-Z become lower case; words are runs of characters other than ASCII white space.
    Each shingle of ``words`` words, repeats included, is hashed with XXH64 (seed 42); a bit
    is set if more than half of the hashes have it. A shorter text is one shingle.
    """

    @F.pandas_udf("long")
    def simhash(texts):
        import numpy as np
        import pandas as pd
        from xxhash import xxh64_intdigest

        lanes = np.uint64(0x0101010101010101)
        out = np.zeros(len(texts), np.uint64)
        for at, value in enumerate(texts):
            tokens = (value or "").encode().lower().split()
            if not tokens:
                continue
            shingles = map(b" ".join, zip(*(tokens[k:] for k in range(words)))) if len(tokens) >= words else [b" ".join(tokens)]
            hashes = np.array([xxh64_intdigest(s, 42) for s in shingles], np.uint64)
            # Bytes of one word count eight bits at once, up to 255 hashes before they are summed.
            starts = np.arange(0, len(hashes), 255)
            for bit in range(8):
                counts = np.add.reduceat(hashes >> np.uint64(bit) & lanes, starts).view(np.uint8).reshape(-1, 8).sum(axis=0)
                for byte in np.flatnonzero(2 * counts > len(hashes)).tolist():
                    out[at] |= np.uint64(1 << (8 * byte + bit))
        return pd.Series(out.view(np.int64))

    return simhash(text.cast("string"))


def hex_fingerprint(fingerprint: Column) -> Column:
    return F.lower(F.lpad(F.hex(fingerprint), 16, "0"))


def ring_segments(distance: int) -> list[int]:
    """Bit masks of the ring's segments, as signed 64-bit numbers."""
    count = 2 * distance + 1
    edges = [64 * k // count for k in range(count + 1)]
    masks = [(1 << high) - (1 << low) for low, high in zip(edges, edges[1:])]
    return [m - (1 << 64) if m >> 63 else m for m in masks]


def linked(prints: DataFrame, distance: int = DISTANCE) -> DataFrame:
    """Links (a, b) that connect all distinct fingerprints (column ``print``) within ``distance`` bits.

    Every link joins two fingerprints within the distance. In a bucket of up to
    ``DENSE_BUCKET`` fingerprints all such pairs are linked. Larger buckets are linked
    through what their members have in common, see ``dense_links``: fewer links, the same
    connected groups.
    """
    masks = ring_segments(distance)
    ring = range(len(masks))
    key = lambda k: F.col("print").bitwiseAND(F.lit(masks[k] | masks[(k + 1) % len(masks)]))
    keyed = prints.select("print", F.explode(F.array(*[F.struct(F.lit(k).alias("segment"), key(k).alias("key")) for k in ring])).alias("at")).select("print", "at.*")
    buckets = keyed.groupBy("segment", "key").agg(F.count("*").alias("n")).where("n > 1")
    full = keyed.join(buckets, ["segment", "key"]).checkpoint()

    pairs = full.where(F.col("n") <= DENSE_BUCKET).groupBy("segment", "key").agg(F.collect_list("print").alias("members"))
    later = lambda a: F.transform(F.filter("members", lambda b: b > a), lambda b: F.struct(a.alias("a"), b.alias("b")))
    pairs = pairs.select("segment", F.explode(F.flatten(F.transform("members", later))).alias("pair")).select("segment", "pair.*")
    differ = lambda k: F.bit_count(F.col("a").bitwiseXOR(F.col("b")).bitwiseAND(F.lit(masks[k % len(masks)])))
    chain = lambda k: reduce(Column.__and__, [reduce(Column.__add__, [differ(k + j) for j in range(size)]) <= size * distance // len(masks) for size in range(3, len(masks) + 1)], F.lit(True))
    within = reduce(lambda rest, k: F.when(F.col("segment") == k, chain(k)).otherwise(rest), ring, F.lit(False))
    pairs = pairs.where(within).where(F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= distance).select("a", "b")
    return pairs.unionByName(dense_links(full.where(F.col("n") > DENSE_BUCKET).select("print").distinct(), distance))


def dense_links(prints: DataFrame, distance: int) -> DataFrame:
    """Links among fingerprints that are too many to compare in pairs.

    Two fingerprints within ``distance`` bits share a value that lies at most half of the
    distance, rounded up, from one and the rest from the other. Each fingerprint names all
    values around it, and those that name the same value are linked to the smallest of them
    that is near enough to it, so the links grow with the fingerprints and not with pairs.
    """
    if distance > 2:
        raise ValueError("dense buckets are linked for distances up to 2")
    flips = [0] + [1 << k if k < 63 else -(1 << 63) for k in range(64)] if distance else [0]
    named = prints.select("print", F.explode(F.array(*[F.lit(f).cast("long") for f in flips])).alias("flip"))
    named = named.select("print", F.col("print").bitwiseXOR(F.col("flip")).alias("value"), (F.col("flip") == 0).alias("own"))
    if distance == 1:  # the shared value is one of the two fingerprints
        hubs = named.where("own").select("value", F.col("print").alias("hub"))
    else:
        hubs = named.groupBy("value").agg(F.min("print").alias("hub"), F.count("*").alias("n")).where("n > 1").drop("n")
    return named.join(hubs, "value").where("print <> hub").select(F.col("print").alias("a"), F.col("hub").alias("b"))


def near_duplicates(docs: DataFrame, distance: int = DISTANCE, words: int = SHINGLE_WORDS, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """(doc_id, print, component_id) for every row of ``docs``.

    ``component_id`` is the smallest id among the documents that can be reached over
    fingerprints within ``distance`` bits (null where none of them has an id). Documents are
    grouped by fingerprint first, so copies add nothing to the search.
    """
    spark = docs.sparkSession
    path = f"{checkpoint_root(spark)}/fingerprints-{uuid.uuid4().hex}"
    docs.select(F.col(doc_id).cast("long").alias("doc_id"), fingerprint(F.col(text), words).alias("print")).write.parquet(path)
    prints = spark.read.parquet(path)
    groups = prints.groupBy("print").agg(F.min("doc_id").alias("first"))
    found = connected_components(linked(groups.select("print"), distance))
    groups = groups.join(found.withColumnRenamed("node", "print"), "print", "left").withColumn("component", F.coalesce("component", "print"))
    firsts = groups.groupBy("component").agg(F.min("first").alias("component_id"))
    named = groups.join(firsts, "component").select("print", "component_id")
    return prints.join(named, "print").select("doc_id", "print", "component_id")


def keep_one_of_each(docs: DataFrame, distance: int = DISTANCE, words: int = SHINGLE_WORDS) -> DataFrame:
    """``docs`` with one document of each group of near duplicates: that with the smallest id.

    Of rows that repeat an id one is kept. Rows without an id can't be told apart later and
    are all kept.
    """
    found = near_duplicates(docs.where("doc_id IS NOT NULL"), distance, words)
    kept = found.where("doc_id = component_id").select("doc_id").distinct()
    return docs.join(kept, "doc_id", "left_semi").dropDuplicates(["doc_id"]).unionByName(docs.where("doc_id IS NULL"))
