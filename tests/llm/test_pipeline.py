"""All stages of the corpus pipeline over small tables. All texts are made up for the test."""

from __future__ import annotations

import random

import corpus_pipeline

PLAIN = [f"{a}{b}" for a in ("snow", "hill", "rain", "wood", "lake", "moss", "fern", "rock") for b in ("", "fall", "side", "land", "line", "top", "bed", "way")]
RUDE = ["scumbag", "moron", "loser", "idiot", "trash", "pathetic"]  # made-up abuse


def test_stages_take_effect_together(spark, tmp_path):
    rng = random.Random(1)
    text = lambda n: " ".join(rng.choice(PLAIN) for _ in range(n))
    clean = [(i, text(80)) for i in range(200)]
    toxic = [(i, " ".join(rng.choice(PLAIN + RUDE * 8) for _ in range(80))) for i in range(200, 260)]
    passage = text(60)
    others = [(300, clean[0][1]), (301, clean[0][1]), (302, f"{text(70)} {passage} {text(70)}"), (303, f"{text(70)} {passage} {text(70)}"), (304, None), (305, None)]
    docs = spark.createDataFrame(clean + toxic + others, "doc_id long, text string")
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    labels = [(i, 1, int(i >= 200)) for i in range(0, 260, 2)]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(str(tmp_path / "labels.parquet"))

    pieces = corpus_pipeline.run(spark, str(tmp_path)).collect()
    tokens = {r.doc_id: r.doc_tokens for r in pieces}
    assert sum(tokens.values()) == sum(r.length for r in pieces)
    assert len([i for i, _ in toxic if i in tokens]) <= 3
    assert len([i for i, _ in clean if i in tokens]) >= 197
    assert len({0, 300, 301} & set(tokens)) == 1 and len({304, 305} & set(tokens)) <= 1
    assert tokens[303] < 0.85 * tokens[302]
