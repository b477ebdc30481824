"""Reading the corpus tables, folds by id, and values kept by Python workers."""

from __future__ import annotations

import re
import sys
import types
import uuid
from collections.abc import Callable, Iterable, Iterator

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from snowline.session import checkpoint_root

LETTERS = re.compile(r"[^\W\d_]+")
LETTERS_AND_DIGITS = re.compile(r"[^\W_]+")

GROUP_CHARS = 4_000_000


def read_corpus(spark: SparkSession, root: str, name: str) -> DataFrame:
    """One of the corpus tables, ``<root>/<name>.parquet``."""
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def fold(doc_id: Column, folds: int) -> Column:
    """A document's fold: the CRC-32 of its id as text, modulo ``folds`` (null id: null)."""
    return F.crc32(doc_id.cast("string").cast("binary")) % folds


def worker_store() -> dict:
    """A dictionary that lives as long as the Python worker process.

    Task code is shipped by value, so a module's own globals start anew with each task;
    tokenizers and compiled tables are kept here instead and loaded once per worker.
    """
    name = "snowline_worker_store"
    return sys.modules.setdefault(name, types.ModuleType(name)).__dict__


def in_groups(texts: Iterable[str], chars: int = GROUP_CHARS) -> Iterator[list[str]]:
    """Texts in lists of a few megabytes each."""
    group, size = [], 0
    for text in texts:
        group.append(text)
        size += len(text)
        if size >= chars:
            yield group
            group, size = [], 0
    if group:
        yield group


def stored(table: DataFrame, label: str) -> DataFrame:
    """``table`` written to the shared checkpoint folder and read back."""
    path = f"{checkpoint_root(table.sparkSession)}/{label}-{uuid.uuid4().hex}"
    table.write.parquet(path)
    return table.sparkSession.read.parquet(path)


def least_hash(share: float) -> int:
    """The signed 64-bit hash below which a fraction ``share`` of all hashes lies."""
    return min(int(share * 2.0**64) - 2**63, 2**63 - 1)


def drawn(share: float, *columns: str) -> Column:
    """True for about that share of the distinct values of ``columns``, always the same ones.

    The whole hash is compared, so a sample of any table, however large, has the wanted size.
    """
    return F.xxhash64(*columns) < F.lit(least_hash(share)) if share < 1 else F.lit(True)


def most_frequent(counts: DataFrame, size: int, within: str | None = None) -> DataFrame:
    """About the ``size`` rows of ``counts`` with the largest ``n`` (for each value of ``within``).

    The distribution of ``n`` in steps of an eighth of a doubling gives the least count at
    which no more than ``size`` rows remain, so rows are neither sorted nor gathered. The
    rows of the next step share the room that is left; their hashes decide.
    """
    group = F.col(within) if within else F.lit("")
    names = [c for c in counts.columns if c != "n"]
    counts = stored(counts.withColumn("step", F.floor(8 * F.log2("n")).cast("int")), "counts")
    steps: dict[str, dict[int, int]] = {}
    for of, step, rows in counts.groupBy(group.alias("of"), "step").count().collect():
        steps.setdefault(of, {})[step] = rows
    if not steps:
        return counts.drop("step")
    partly, below = {}, {}  # the step that only some rows are taken from, and up to which hash
    for of, own in steps.items():
        room = size
        for step, rows in sorted(own.items(), reverse=True):
            partly[of], below[of] = step, least_hash(room / rows)
            if rows > room:
                break
            room -= rows
    of = lambda values: F.create_map(*[F.lit(x) for pair in values.items() for x in pair])[group]
    step = F.col("step")
    return counts.where((step > of(partly)) | ((step == of(partly)) & (F.xxhash64(*names) <= of(below)))).drop("step")


def distinct_words(texts: list[str], score: Callable[[list[list[str]]], object], word: re.Pattern = LETTERS):
    """For lower-cased texts: the text of each white-space token, its number, and what
    ``score`` makes of the words (by default letters only) of each distinct token."""
    import pyarrow as pa
    import pyarrow.compute as pc

    tokens = pc.utf8_split_whitespace(pc.utf8_lower(pa.array(texts, pa.string())))
    numbered = tokens.flatten().dictionary_encode()
    return pc.list_parent_indices(tokens).to_numpy(), numbered.indices.to_numpy(), score([word.findall(t) for t in numbered.dictionary.to_pylist()])
