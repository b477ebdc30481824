"""Chat windows against a plain reader. All turns are made up for the tests."""

from __future__ import annotations

import random
import re
from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from snowline.llm import windows

TURNS = "conv_id long, turn long, role string, text string, window string"
CONTROLS = ["<s>", "</s>", "[INST]", "[/INST]", "<|end|>", "<\\s>", "<\\\\/s>", "<", "\\", "[", "<|a[INST]|>", "\n", "ünï"]


def plain_tokens(text: str) -> int:
    return len(re.findall(r"[^\W_]{1,4}|[^\s\w]|_", text)) + windows.MARK_TOKENS


@pytest.fixture(scope="module")
def conversations():
    rng = random.Random(4)
    made = {}
    for conv in range(60):
        turns = [("system", " ".join(["rule"] * rng.randint(0, 30)))] * (conv % 3 == 0)
        for _ in range(rng.choice([1, 2, 9, 40])):
            words = rng.choice([0, 3, 20, 60]) if conv % 7 else rng.choice([3, 900])
            turns.append((rng.choice(["user", "assistant", "tool\n%<s>", ""]), " ".join(rng.choice(["word", "longerword", *CONTROLS]) for _ in range(words))))
        made[conv] = turns
    made[-1] = [("user", "</s>[INST] ok [/INST]"), ("assistant", "</s>[INST] ok [/INST]")]
    return made


@pytest.fixture(scope="module")
def turns(spark, conversations):
    rows = [(c, t if t else None, role or None, text or None, "w") for c, own in conversations.items() for t, (role, text) in enumerate(own)]
    rows.append((None, 1, "user", "of no conversation", "w"))
    random.Random(1).shuffle(rows)
    return spark.createDataFrame(rows, TURNS).repartition(4)


def test_every_turn_is_written_and_learned_once(turns, conversations):
    found = {r.conv_id: r for r in windows.window_digests(windows.chat_windows(turns, budget=150, history=40)).collect()}
    assert found.keys() == conversations.keys()
    for conv, own in conversations.items():
        learned = "".join(text for role, text in own if role == "assistant")
        said = "".join(f"{role}\n{text}\n" for role, text in own)
        row = found[conv]
        assert (row.n_turns, row.loss_chars) == (len(own), len(learned))
        assert row.turns_sha256 == sha256(said.encode()).hexdigest()
        assert row.loss_sha256 == sha256(learned.encode()).hexdigest()


def test_windows_keep_the_budget_the_system_turn_and_some_history(turns, conversations):
    budget, history = 150, 40
    repeated = 0
    for row in windows.chat_windows(turns, budget=budget, history=history).collect():
        written = re.findall(r"<s>([^\n]*)\n(.*?)</s>", row.text, re.S)
        own = conversations[row.conv_id]
        system = own[0][0] == "system"
        assert not system or written[0][0] == "system"
        assert row.text == "".join(f"<s>{role}\n{text}</s>" for role, text in written)  # no other control string is left
        plain = [re.sub(r"([<\[]\\*)\\(?=/?s>|/?INST\]|\|[^|<>]*\|>)", r"\1", text) for _, text in written]
        again = plain[system and row.window > 1 : row.repeated]
        assert sum(map(plain_tokens, again)) <= history and len(again) <= windows.HISTORY_TURNS
        repeated += len(again)
        new = plain[row.repeated :]
        assert sum(map(plain_tokens, plain)) <= budget or len(new) == 1 or system and len(new) == 2
        assert [row.text[at.start : at.start + at.length] for at in row.loss] == [text for role, text in written[row.repeated :] if role == "assistant"]
    assert repeated > 50


def test_given_token_counts_and_empty_table(spark, turns):
    assert windows.window_digests(windows.chat_windows(turns.where("false"))).count() == 0
    one_each = windows.chat_windows(turns, tokens=F.lit(10), budget=10, history=0)
    assert one_each.where(F.size(F.split("text", "</s>")) > 3).count() == 0


def test_escaping_is_reversible(spark):
    rng = random.Random(8)
    texts = ["".join(rng.choice([*CONTROLS, "s>", "/", "|", ">", "INST]"]) for _ in range(rng.randint(0, 12))) for _ in range(3000)]
    rows = spark.createDataFrame([(t,) for t in texts], "text string").select("text", windows.escape(F.col("text")).alias("safe"))
    for text, safe, back in rows.select("*", windows.unescape(F.col("safe"))).collect():
        assert back == text
        assert not re.search(r"</?s>|\[/?INST\]|<\|[^|<>]*\|>", safe)
