"""Samples and word lists of tables of any size, and inputs on the edge. All rows are made up."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from snowline.llm import language, nearest
from snowline.llm.shared import drawn, least_hash, most_frequent


@pytest.mark.parametrize("want,rows", [(12_000, 50_000_000_000), (6_000, 10**13), (1, 3)])
def test_samples_of_huge_tables_have_the_wanted_size(want, rows):
    expected = (least_hash(want / rows) + 2**63) / 2**64 * rows
    assert expected == pytest.approx(want, rel=1e-3)


def test_drawn_rows_repeat_and_match_the_share(spark):
    rows = spark.range(200_000)
    some = rows.where(drawn(0.01, "id"))
    assert abs(some.count() - 2000) < 5 * math.sqrt(2000) and some.exceptAll(rows.repartition(7).where(drawn(0.01, "id"))).count() == 0
    assert rows.where(drawn(1.0, "id")).count() == rows.where(drawn(7.5, "id")).count() == 200_000


def test_ties_do_not_empty_a_word_list(spark):
    rows = [("a", f"w{i}", 5) for i in range(4000)] + [("b", f"w{i}", 9) for i in range(30)] + [("b", f"x{i}", 1) for i in range(3000)]
    counts = spark.createDataFrame(rows, "lang string, word string, n long")
    found = {(r.lang, r.n): r["count"] for r in most_frequent(counts, 1000, "lang").groupBy("lang", "n").count().collect()}
    assert found["b", 9] == 30
    assert abs(found["a", 5] - 1000) < 150 and abs(found["b", 1] - 970) < 150
    assert most_frequent(counts.where("false"), 10).count() == 0


def test_texts_without_letters_have_no_language(spark):
    docs = spark.createDataFrame([("the snow falls", "en"), ("der schnee fällt", "de")] * 20, "text string, lang string")
    model = language.train(docs)
    asked = spark.createDataFrame([("½ ② 12 _ ٣",), ("",), (None,), ("½ schnee",)], "text string")
    assert [r.found.lang_pred for r in asked.select(language.predict(asked, model).alias("found")).collect()] == ["und", "und", "und", "de"]


def test_vectors_of_another_length_take_no_part(spark):
    rows = [(i, [float(i), 1.0]) for i in range(1, 60)] + [(i, [1.0, 2.0, 3.0]) for i in range(100, 1000, 100)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>").withColumn("score", F.lit("clash"))
    found = nearest.nearest_neighbours(table.where("vec_id % 100 = 0 OR vec_id = 7"), table, k=2).collect()
    assert sorted((r.query_id, r["rank"], r.vec_id) for r in found) == [(7, 1, 6), (7, 2, 8)]
    assert nearest.nearest_neighbours(table.where("false"), table.where("false")).count() == 0
