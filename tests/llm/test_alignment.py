"""Token alignment against all pairs of tokens. All texts are made up for the tests."""

from __future__ import annotations

import os
import random
from collections import Counter
from hashlib import sha256

import pytest

from snowline.llm import alignment

DOCS = "doc_id long, text string, pair long, n string"


@pytest.fixture(scope="module")
def files():
    folder = os.environ["TOKENIZER_DIR"]
    return os.path.join(folder, "byte_bpe_50k.tiktoken"), os.path.join(folder, "piece_bpe_32k.model")


def plain_alignment(text: str, byte_level, pieces) -> tuple[list[int], list[int], list[tuple[int, int]], str]:
    """Ids of both sides, links of overlapping tokens and groups, from every token's byte range."""
    letters = alignment_letters()
    a = byte_level.encode(" " + text, add_special_tokens=False).ids
    b = pieces.encode(text)
    a_bytes = [bytes(letters[c] for c in byte_level.id_to_token(i)) for i in a]
    b_bytes = [bytes([int(pieces.id_to_piece(i)[3:5], 16)]) if pieces.is_byte(i) else pieces.id_to_piece(i).replace("▁", " ").encode() for i in b]
    if not text or b"".join(a_bytes) != (" " + text).encode() or b"".join(b_bytes) != (" " + text).encode():
        return [], [], [], ""
    ranges = []
    for tokens in (a_bytes, b_bytes):
        end, own = 0, []
        for token in tokens:
            own.append((end, end + len(token)))
            end += len(token)
        ranges.append(own)
    links = [(a[i], b[j]) for i, (s, e) in enumerate(ranges[0]) for j, (t, f) in enumerate(ranges[1]) if s < f and t < e]
    cuts = sorted({e for _, e in ranges[0]} & {e for _, e in ranges[1]})
    groups = [
        "|".join(",".join(str(i) for i, (s, e) in zip(ids, own) if start <= s and e <= cut) for ids, own in zip((a, b), ranges))
        for start, cut in zip([0, *cuts], cuts)
    ]
    return a, b, links, ";".join(groups)


def alignment_letters() -> dict[str, int]:
    """The byte behind each character of a byte-level token: printable ones stand for themselves."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + n): b for n, b in enumerate(others)}


@pytest.mark.parametrize("pairs_at_once", [50, 4_000_000])
def test_alignment_equals_all_pairs_of_tokens(spark, files, pairs_at_once):
    import sentencepiece
    from tokenizers import Tokenizer

    byte_level = Tokenizer.from_file(files[0].replace(".tiktoken", ".json"))
    byte_level.encode_special_tokens = True
    pieces = sentencepiece.SentencePieceProcessor(model_file=files[1])
    rng = random.Random(6)
    parts = ["the ", "station", " depth", "  ", "\n", "é", "日本", "☃", "<s>", "<|endoftext|>", "'s", " 12.5", "\x00", "▁", "unbelievably ", "\t", "½"]
    texts = ["".join(rng.choice(parts) for _ in range(rng.randint(1, 60))) for _ in range(80)] + [None, "", " ", "a", "a", "word " * 3000]
    rows = [(n, text, 7, "x") for n, text in enumerate(texts)] + [(None, "the station", 7, "x"), (3, texts[3], 7, "x")]
    expected = [(doc, *plain_alignment(text or "", byte_level, pieces)) if len(text or "") < 5000 else (doc, None, None, None, None) for doc, text, _, _ in rows]
    long = plain_alignment("word " * 30, byte_level, pieces)
    found = alignment.align_documents(spark.createDataFrame(rows, DOCS).repartition(3), *files, pairs_at_once).collect()
    assert Counter(r.doc_id for r in found) == Counter(r[0] for r in rows)
    counts: Counter = Counter()
    for _, _, _, links, _ in expected:
        counts.update(set(links if links is not None else long[2]))
    top: dict[int, int] = {}
    for (a, _), n in counts.items():
        top[a] = max(top.get(a, 0), n)
    want = Counter()
    for doc, a, b, links, groups in expected:
        if links is not None:
            digest = sha256(groups.encode()).hexdigest() if links else ""
            want[doc, len(a), len(b), groups.count(";") + bool(groups), len(links), digest, sum(counts[p] == top[p[0]] for p in links), sum(counts[p] for p in links)] += 1
    got = Counter((r.doc_id, r.n_a, r.n_b, r.n_groups, r.n_links, r.groups_sha256, r.n_best, r.count_sum) for r in found)
    assert not want - got
    assert sum((got - want).values()) == 1  # the very long text


def test_empty_table(spark, files):
    assert alignment.align_documents(spark.createDataFrame([], DOCS), *files).count() == 0
