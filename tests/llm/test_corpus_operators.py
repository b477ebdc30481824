"""Corpus operators against plain Python versions, round trips and held-out accuracy.

All texts are made up for the tests.
"""

from __future__ import annotations

import hashlib
import math
import os
import random
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from snowline.llm import bpe, chunks, language, nearest, packing, queries, sanitise, search, simhash, toxicity, warc
from snowline.llm.components import connected_components

WORDS = "the river of snow falls on a quiet hill and every station reports depth water wind cloud stone bridge winter morning light".split()
DOCS = "doc_id long, text string, lang string, source string, n_chars long, score double"


def sentence(rng: random.Random, n: int) -> str:
    return " ".join(rng.choice(WORDS) + str(rng.randint(0, 40)) * (rng.random() < 0.5) for _ in range(n))


@pytest.fixture(scope="module")
def docs(spark):
    """Nulls, empty, blank and long texts, repeated rows and a column named like a result."""
    rng = random.Random(3)
    rows = [(i, sentence(rng, rng.randint(1, 300)), "en", "a", 1, 0.5) for i in range(60)]
    rows += [(60, None, None, None, None, None), (61, "", "en", "a", 0, 0.0), (62, " \n\t ", "en", None, 4, 0.0), (63, "x" * 30_000, "en", "a", 1, 0.0), (None, "no id here", "en", "a", 1, 0.0)]
    rows += [(64, sentence(rng, 9_000), "en", "a", 1, 0.0), rows[0], rows[0]]
    return spark.createDataFrame(rows, DOCS).repartition(3).cache()


@pytest.fixture
def empty(spark):
    return spark.createDataFrame([], DOCS)


def texts_of(docs):
    return [(r.doc_id, r.text or "") for r in docs.select("doc_id", "text").collect()]


def test_encoding_equals_the_tokenizers_library(spark, docs, empty):
    from tokenizers import Tokenizer

    path = queries.tokenizer_file()
    plain = Tokenizer.from_file(path)
    vocabulary = bpe.Vocabulary(path)
    lexicon = bpe.publish_lexicon(spark, docs, vocabulary)
    encoded = bpe.decode_documents(bpe.encode_documents(docs, path, lexicon), path).collect()
    for row in encoded:
        assert row.token_ids == plain.encode(row.text or "", add_special_tokens=False).ids
        assert row.decoded == (row.text or "")
    assert bpe.round_trip_digests(empty, path).count() == 0
    pieces = ["a", "b", " ", "  ", "\n", "'s", "é", "½", "_", "!", "日", "　", "\x85", "\x1c", "<|endoftext|>", "the", "ing", "͸"]
    rng, codec = random.Random(1), bpe.Codec(vocabulary)
    odd = ["".join(rng.choice(pieces) for _ in range(rng.randint(0, 30))) for _ in range(3000)]
    for text, ids in zip(odd, codec.encode_all(odd), strict=True):
        assert ids.tolist() == plain.encode(text, add_special_tokens=False).ids, text


def test_lexicon_accepts_exactly_its_words():
    words = {w: [n, n + 1] for n, w in enumerate([b"walk", b"walks", b"walked", b"talk", b"talks", b"talked", b"a"])}
    arrays = bpe.compile_lexicon(words)
    assert len(arrays["accepts"]) < 10  # endings are shared
    asked = [*words, b"", b"wal", b"walksx", b"zebra"]
    assert bpe.Lexicon(arrays).find(asked) == [words.get(w) for w in asked]


def test_packing_covers_every_token_once(docs, empty):
    rows = queries.pack_sequences(docs).collect()
    counts = Counter(i for i, _ in texts_of(docs))
    assert {r.doc_id for r in rows} == set(counts)
    for doc, n in counts.items():
        own = [r for r in rows if r.doc_id == doc]
        assert sum(r.length for r in own) == n * own[0].doc_tokens
    for sequence in {r.sequence_id for r in rows}:
        own = sorted((r.offset, r.length) for r in rows if r.sequence_id == sequence)
        assert all(a + n == b for (a, n), (b, _) in zip(own, own[1:])) and own[0][0] == 0
        total = sum(own[-1])
        assert total <= 2048 and total & (total - 1) == 0
    assert queries.pack_sequences(empty).count() == 0


def test_packed_pieces_hold_the_ids_of_the_tokenizers_library(spark):
    library = Tokenizer.from_file(queries.tokenizer_file())
    library.no_truncation()
    library.no_padding()
    rng = random.Random(8)
    texts = [sentence(rng, rng.randint(1, 2500)) for _ in range(20)] + [None, "", " ", "ab\r\n\tc", "naïve 漢字 🙂 e\u0301", "x" * 9000, "<s>a</s> <|endoftext|>"]
    ids = [[*library.encode(t or "", add_special_tokens=False).ids, queries.END_OF_DOCUMENT] for t in texts]
    rows = queries.pack_sequences(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(3)).collect()
    for doc, own in enumerate(ids):
        at = 0
        for r in sorted((r for r in rows if r.doc_id == doc), key=lambda r: r.start):
            piece = own[r.start : r.start + r.length]
            assert (r.start, r.length, r.doc_tokens) == (at, len(piece), len(own))
            assert r.ids_crc32 == zlib.crc32(np.array(piece, "<u4").tobytes())
            at += r.length
        assert at == len(own)


def test_costs_of_sequences_are_even():
    rng = random.Random(2)
    lengths = [rng.randint(1, 900) for _ in range(400)]
    full = sum(lengths) // 2048
    packed = packing.pack_window(lengths, [2048] * full)
    assert all(sum(n for _, _, n in s) == 2048 for s in packed)
    costs = [sum(packing.piece_cost(n) for _, _, n in s) for s in packed]
    assert max(costs) < 1.1 * min(costs)


def test_archive_round_trip(spark, tmp_path):
    long = "ü" * 600
    rows = [(1, "http://a", long), (5, "http://b", long), (3, None, long), (2, "http://c", "short"), (4, "http://d", "short"), (6, "e\r\nX: y", None), (7, "", "")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    warc.write_archive(pages, str(tmp_path / "archive"))
    back = {r.record_id: r for r in warc.read_archive(spark, str(tmp_path / "archive")).collect()}
    assert {i: r.payload.decode() for i, r in back.items()} == {i: h or "" for i, _, h in rows}
    assert {i: r.refers_to for i, r in back.items() if r.record_type == "revisit"} == {1: 5, 3: 5}
    assert back[6].url == "e%0D%0AX: y"
    assert spark.read.parquet(str(tmp_path / "archive/payloads")).count() == 3


def test_archived_records_are_valid_warc(spark, tmp_path):
    """Every record is parsed from its bytes alone, as a reader of WARC files would."""
    long = "ü<p>" * 400
    rows = [(1, "http://a", long), (2, "http://b", long), (3, None, "short\r\n\r\ntext"), (4, "", None), (None, "http://e", "no id")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string").withColumn("digest", F.lit("clash")).withColumn("owner", F.lit(7))
    warc.write_archive(pages, str(tmp_path / "archive"), date="2020-01-31T12:00:00Z")
    records = warc.read_archive(spark, str(tmp_path / "archive"))
    seen, bodies = set(), {i: (h or "").encode() for i, _, h in rows}
    for r in records.select("record_id", "url", "payload_digest", warc.record_bytes(records).alias("raw")).collect():
        head, rest = bytes(r.raw).split(b"\r\n\r\n", 1)
        version, *lines = head.decode().split("\r\n")
        fields = dict(line.split(": ", 1) for line in lines)
        assert version == "WARC/1.1" and len(fields) == len(lines)
        assert {"WARC-Record-ID", "WARC-Date", "WARC-Type", "Content-Length", "WARC-Target-URI"} <= set(fields)
        assert fields["WARC-Date"] == "2020-01-31T12:00:00Z" and fields["Content-Type"].startswith("application/http")
        size = int(fields["Content-Length"])
        assert rest[size:] == b"\r\n\r\n"
        answer, payload = rest[:size].split(b"\r\n\r\n", 1)
        assert answer.startswith(b"HTTP/1.1 200 OK\r\n") and answer.endswith(f"Content-Length: {len(bodies[r.record_id])}".encode())
        assert payload == (b"" if r.record_id == 1 else bodies[r.record_id])
        assert fields["WARC-Type"] == ("revisit" if r.record_id == 1 else "response")
        assert r.payload_digest == hashlib.sha1(bodies[r.record_id]).hexdigest() and fields["WARC-Payload-Digest"] == f"sha1:{r.payload_digest}"
        assert fields.get("WARC-Refers-To") == ("<urn:page:2>" if r.record_id == 1 else None)
        assert r.url == (dict((i, u) for i, u, _ in rows)[r.record_id] or None)
        seen.add(fields["WARC-Record-ID"])
    assert len(seen) == len(rows)
    warc.write_archive(pages.limit(0), str(tmp_path / "nothing"))
    assert warc.read_archive(spark, str(tmp_path / "nothing")).count() == 0


def test_near_duplicates_equal_brute_force(spark, docs, empty):
    rng = random.Random(5)
    prints = {rng.getrandbits(64) for _ in range(50)}
    for centre in list(prints)[:5]:  # dense groups, some of them chains
        for _ in range(120):
            prints.add(centre ^ (1 << rng.randrange(64)) ^ (1 << rng.randrange(20)))
    signed = [p - (1 << 64) if p >> 63 else p for p in prints]
    links = simhash.linked(spark.createDataFrame([(p,) for p in signed], "print long"), 2)
    found = {r.node: r.component for r in connected_components(links).collect()}
    parent = {p: p for p in signed}

    def root(p):
        while parent[p] != p:
            p = parent[p]
        return p

    for a in signed:
        for b in signed:
            if a < b and ((a ^ b) & ((1 << 64) - 1)).bit_count() <= 2:
                x, y = sorted((root(a), root(b)))
                parent[y] = x
    assert {p: found.get(p, p) for p in signed} == {p: root(p) for p in signed}
    kept = [r.doc_id for r in simhash.keep_one_of_each(docs).collect()]
    assert len(kept) == len(set(kept)) and 0 in kept and None in kept and 60 in kept and 61 not in kept
    assert simhash.keep_one_of_each(empty).count() == 0


def test_repeated_passages_are_cut_after_their_first_place(spark, empty):
    rng = random.Random(7)
    passage = sentence(rng, 60)
    rows = [(i, f"{sentence(rng, 30)} {passage if i % 3 == 0 else ''} {sentence(rng, 30)}", "en", "a", 1, 0.0) for i in range(12)]
    rows += [(20, None, "en", "a", 1, 0.0), (None, passage, "en", "a", 1, 0.0)]
    docs = spark.createDataFrame(rows, DOCS)
    found = chunks.repeated_passages(docs).collect()
    assert {r.doc_id for r in found} == {3, 6, 9} and {r.source_id for r in found} == {0}
    middle = " ".join(passage.split()[25:35])
    left = {r.doc_id: r.text for r in chunks.remove_repeats(docs).collect()}
    assert [i for i, t in left.items() if i is not None and middle in (t or "")] == [0]
    assert all(left[i] == t for i, t, *_ in rows if i is None or i % 3)
    assert chunks.remove_repeats(empty).count() == 0


def test_common_phrases_in_a_new_order_are_no_repeat(spark):
    rng = random.Random(12)
    texts = [" ".join(rng.choices(WORDS[:6], k=60)) for _ in range(300)]
    docs = spark.createDataFrame([(i, t, "en", "a", 1, 0.0) for i, t in enumerate([*texts, texts[-1]])], DOCS)
    found = chunks.repeated_passages(docs).collect()
    assert [(r.doc_id, r.source_id) for r in found] == [(300, 299)] and found[0].words > 40


def test_repeats_are_found_in_text_without_spaces_and_of_one_word(spark):
    rng = random.Random(13)
    for first, last in ((0x4E00, 0x9FA5), (0x3041, 0x3096), (0x0E01, 0x0E2E), (0x61, 0x7A)):
        make = lambda n: "".join(chr(rng.randint(first, last)) for _ in range(n))
        passage = make(1000 if first == 0x61 else 100)
        space = " " * (first == 0x61)
        texts = [make(137) + space + passage + space + make(90), make(300), make(61) + space + passage + space + make(200)]
        found = chunks.repeated_passages(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
        assert [(r.doc_id, r.source_id) for r in found] == [(2, 0)]
        assert found[0].start >= 61 and found[0].end <= 61 + len(passage) + 2 and found[0].end - found[0].start > 0.5 * len(passage)
    texts = [sentence(rng, 30) + " snow" * 200, sentence(rng, 37) + " snow" * 150]
    found = chunks.repeated_passages(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).where("doc_id = 1").collect()
    assert sum(r.words for r in found) > 100


def test_personal_data_equals_plain_patterns(spark, empty):
    rng = random.Random(9)
    parts = ["a.b@c-d.org", "@", "x@y", "1.2.3.4", "999.1.1.1", ".", "4111 1111 1111 1111", "4111111111111112", "+1 (555) 010-9999", "+12", " ", "-", "é", "word", "7", "\n"]
    texts = ["".join(rng.choice(parts) for _ in range(rng.randint(0, 25))) for _ in range(400)] + ["a" * 50_000, "1" * 50_000, None]
    docs = spark.createDataFrame([(i, t, "en", "a", 1, 0.0) for i, t in enumerate(texts)], DOCS)
    plain = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+){3}", "card": r"[0-9]([ -]?[0-9])+", "phone": r"\+[0-9][ ().0-9-]+[0-9]"}

    def good(kind, value):
        digits = re.sub("[^0-9]", "", value)
        if kind == "ip":
            return all(int(p) <= 255 for p in value.split("."))
        if kind == "card":
            return 13 <= len(digits) <= 19 and sum(int(d) if n % 2 == 0 else sum(divmod(2 * int(d), 10)) for n, d in enumerate(reversed(digits))) % 10 == 0
        return kind == "email" or 9 <= len(digits) <= 15

    found = {r.doc_id: [(s.kind, s.start, s.end) for s in r.base] for r in sanitise.find_personal_data(docs).collect()}
    for i, text in enumerate(texts):
        if text and len(text) < 1000:
            assert found[i] == [(k, m.start(), m.end()) for k, p in plain.items() for m in re.finditer(p, text) if good(k, m[0])], text
    assert found[len(texts) - 1] == []
    assert sanitise.sanitise(empty).count() == 0


def test_telling_terms_are_replaced(spark):
    rng = random.Random(4)
    rows = [f"{sentence(rng, 20)} please write to zebrafinch at jo@mail.example soon {sentence(rng, 20)}" for _ in range(6)]
    rows += [f"{sentence(rng, 30)} please write to us at once or soon" for _ in range(200)]
    docs = spark.createDataFrame([(i, t, "en", "a", 1, 0.0) for i, t in enumerate(rows)], DOCS)
    clean = {r.doc_id: r.text for r in sanitise.sanitise(docs).collect()}
    assert all("[TERM] at [EMAIL]" in clean[i] and "write" in clean[i] for i in range(6))
    assert all(clean[i] == rows[i] for i in range(6, len(rows)))


def test_terms_beside_an_entity_that_occurs_once_are_replaced(spark):
    """Names and addresses are made up for the test."""
    rng = random.Random(14)
    rows = [f"{sentence(rng, 20)} write {name} at {name[:2]}@mail.example soon {sentence(rng, 20)}" for name in ("Zebrafinch", "Oystercatcher")]
    rows += [f"{sentence(rng, 30)} write at once or soon" for _ in range(200)]
    docs = spark.createDataFrame([(i, t, "en", "a", 1, 0.0) for i, t in enumerate(rows)], DOCS)
    clean = {r.doc_id: r.text for r in sanitise.sanitise(docs).collect()}
    assert all("write [TERM] at [EMAIL] soon" in clean[i] for i in range(2))
    assert all(clean[i] == rows[i] for i in range(2, len(rows)))


def test_short_and_distant_names_are_replaced_with_an_entity(spark):
    """Names and addresses are made up for the test."""
    rng = random.Random(15)
    names = ["Ann", "Li", "Kim"]
    rows = [f"{name} {sentence(rng, 600)} write soon: {i}x@mail.example {sentence(rng, 600)} {name}" for i, name in enumerate(names)]
    rows += [f"{sentence(rng, 100)} write soon" for _ in range(200)]
    docs = spark.createDataFrame([(i, t, "en", "a", 1, 0.0) for i, t in enumerate(rows)], DOCS)
    clean = {r.doc_id: r.text for r in sanitise.sanitise(docs).collect()}
    for i, name in enumerate(names):
        assert clean[i] == rows[i].replace(name, "[TERM]").replace(f"{i}x@mail.example", "[EMAIL]")
    assert all(clean[i] == rows[i] for i in range(3, len(rows)))


def test_language_of_held_out_text(spark, empty):
    rng = random.Random(6)
    letters = {"aa": "abcdefg", "bb": "efghijk"}
    make = lambda lang: " ".join("".join(rng.choice(letters[lang]) for _ in range(rng.randint(2, 7))) for _ in range(20))
    train = spark.createDataFrame([(make(lang), lang) for lang in letters for _ in range(100)] + [(None, "aa"), ("zz", None)], "text string, lang string")
    model = language.train(train)
    test = spark.createDataFrame([(make(lang), lang) for lang in letters for _ in range(50)] + [(None, "und"), ("12 !", "und"), ("", "und")], "text string, lang string")
    found = test.select("lang", language.predict(test, model).alias("p")).select("lang", "p.*").collect()
    assert sum(r.lang == r.lang_pred for r in found) >= 100
    assert all(0 <= r.score <= 1 for r in found) and {r.lang_pred for r in found if r.lang == "und"} == {"und"}
    unlearned = language.train(empty)
    assert {r[0].lang_pred for r in test.select(language.predict(test, unlearned)).collect()} == {"und"}


def test_a_rare_language_keeps_its_words(spark):
    rows = [(" ".join(WORDS), "common")] * 50 + [("vuori lumi", "rare")]
    model = language.train(spark.createDataFrame(rows, "text string, lang string"), words=2 * len(WORDS))
    few = language.train(spark.createDataFrame(rows, "text string, lang string"), groups=40)
    assert {"vuori", "lumi"} <= set(model["words"]) and "vuor" in few["groups"][4][0]


def test_toxicity_of_held_out_text(spark, docs, empty):
    rng = random.Random(8)
    insults = ["blorg", "snarfle", "quibbet"]  # stand-ins for insults
    rows = []
    for i in range(600):
        toxic = i % 6 == 0
        rows.append((i, sentence(rng, 40) + (" " + " ".join(rng.choices(insults, k=3)) + " " if toxic else " ") + sentence(rng, 10), int(toxic)))
    table = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = toxicity.train(table.where("doc_id < 400"), table.where("doc_id < 400").select("doc_id", "toxic"))
    found = table.where("doc_id >= 400").withColumn("score", toxicity.toxicity(table, model)).collect()
    assert all((r.score >= 0.5) == bool(r.toxic) for r in found)
    assert docs.where(toxicity.toxicity(docs, model) < 0.5).count() == docs.count()
    none = toxicity.train(table, empty.select("doc_id", F.lit(1).alias("toxic")))
    assert table.where(toxicity.toxicity(table, none) > 0).count() == 0


def test_neighbours_are_exact_in_a_small_table_and_near_in_a_large_one(spark):
    rng = np.random.default_rng(0)
    centres = rng.normal(size=(30, 16))
    vectors = centres[rng.integers(0, 30, 9000)] + 0.4 * rng.normal(size=(9000, 16))
    vectors[100:140] = vectors[100]  # copies
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(9000, None), (9001, [0.0] * 16), (9002, [float("nan")] * 16), (9003, [None] * 16), (9004, [1.0])]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>").repartition(4)
    found: dict[int, list] = {}
    for r in nearest.nearest_neighbours(table.where("vec_id % 100 = 0"), table).orderBy("query_id", "rank").collect():
        found.setdefault(r.query_id, []).append((r.score, r.vec_id))
    assert set(found) == set(range(0, 9000, 100))
    assert [i for _, i in found[100]] == list(range(101, 111))
    hits = 0
    for q, own in found.items():
        far = np.sqrt(((vectors - vectors[q]) ** 2).sum(axis=1))
        far[q] = np.inf
        hits += len({i for _, i in own} & set(np.lexsort((np.arange(9000), far))[:10].tolist()))
    assert hits >= 0.9 * 10 * len(found)


def test_search_equals_brute_force(docs, empty):
    docs = docs.dropDuplicates(["doc_id"])
    counts = {i: Counter(re.findall(r"[^\W_]+", t.lower())) for i, t in texts_of(docs) if i is not None}
    n, length = len(counts), {i: sum(c.values()) for i, c in counts.items()}
    mean = sum(length.values()) / n
    held = Counter(w for c in counts.values() for w in c)
    got: dict[int, list] = {}
    for r in search.search(docs.where("doc_id % 10 = 0"), docs, k=5).orderBy("query_id", "rank").collect():
        got.setdefault(r.query_id, []).append((r.doc_id, round(r.score, 6)))
    for q in (i for i in counts if i % 10 == 0 and counts[i]):
        scores = []
        for i, own in counts.items():
            score = sum(k * math.log(1 + (n - held[w] + 0.5) / (held[w] + 0.5)) * own[w] * 2.2 / (own[w] + 1.2 * (0.25 + 0.75 * length[i] / mean)) for w, k in counts[q].items() if w in own)
            if i != q and score:
                scores.append((-score, i))
        assert got[q] == [(i, round(-s, 6)) for s, i in sorted(scores)[:5]]
    assert search.search(empty, empty).count() == 0


def test_search_skips_most_blocks_of_other_topics():
    """Documents of 32 made-up topics, each with words of its own beside common ones."""
    rng = np.random.default_rng(5)
    topic = 1000 * (np.arange(8192) % 32 + 1)
    docs = [np.unique(np.concatenate([rng.integers(0, 50, 20), t + rng.integers(1, 200, 40), [t]])) for t in topic]
    counts = [np.where(d == t, 9, 1).astype(np.int32) for d, t in zip(docs, topic)]
    table = pa.table({"id": np.arange(8192), "length": np.array([c.sum() for c in counts], np.int64), "terms": pa.array(docs, pa.list_(pa.int64())), "counts": pa.array(counts, pa.list_(pa.int32()))})
    shard = search.Shard(table, 68.0)
    none = np.zeros(0, np.int64), np.zeros(0)
    for own in range(0, 8192, 400):
        factors = np.where(docs[own] < 1000, 0.2, 4.0)
        ids, scores = shard.best(docs[own], factors, 10, own, *none)
        assert len(ids) == 10 and own not in ids and {i % 32 for i in ids.tolist()} == {own % 32}
    assert shard.blocks_read < 0.2 * shard.blocks * len(range(0, 8192, 400))


def test_search_keeps_no_postings_of_common_words():
    """Made-up documents that share 300 words; each fourth one is a copy of another."""
    rng = np.random.default_rng(6)
    docs = [np.unique(np.concatenate([rng.choice(300, 200), rng.integers(1000, 90_000, 20)])) for _ in range(1000)]
    docs[3::4] = docs[::4]
    counts = [(d % 5 + 1).astype(np.int32) for d in docs]
    length = np.array([c.sum() for c in counts], np.int64)
    table = pa.table({"id": np.arange(1000), "length": length, "terms": pa.array(docs, pa.list_(pa.int64())), "counts": pa.array(counts, pa.list_(pa.int32()))})
    whole, parts = search.Shard(table, 400.0), [search.Shard(table.slice(at, 250), 400.0) for at in range(0, 1000, 250)]
    assert len(whole.doc) <= 20 * 1000
    weights = [dict(zip(d.tolist(), c * 2.2 / (c + 1.2 * (0.25 + 0.75 * n / 400)))) for d, c, n in zip(docs, counts, length)]
    for own in range(0, 1000, 50):
        factors = np.where(docs[own] < 300, 0.3, 5.0)
        scores = [sum(f * w.get(t, 0) for t, f in zip(docs[own].tolist(), factors)) for w in weights]
        want = sorted((-round(x, 9), i) for i, x in enumerate(scores) if i != own)[:10]
        found = split = np.zeros(0, np.int64), np.zeros(0)
        found = whole.best(docs[own], factors, 10, own, *found)
        for part in parts:
            split = part.best(docs[own], factors, 10, own, *split)
        assert found[0].tolist() == split[0].tolist() == [i for _, i in want] and found[1].tolist() == split[1].tolist()


def test_search_finds_documents_by_numbers(spark):
    docs = spark.createDataFrame([(0, "part 4711"), (1, "order 4711"), (2, "order 4712")], "doc_id long, text string")
    assert [r.doc_id for r in search.search(docs.where("doc_id = 0"), docs).collect()] == [1]


def test_a_task_holds_a_bounded_block_of_queries(spark, docs, monkeypatch):
    docs = docs.where("doc_id < 60").dropDuplicates(["doc_id"])
    vectors = spark.createDataFrame([(i, [math.sin(i), math.cos(3 * i)]) for i in range(60)], "vec_id long, embedding array<double>")
    run = lambda: [sorted(map(tuple, found.collect())) for found in (search.search(docs, docs, k=3), nearest.nearest_neighbours(vectors, vectors, k=3))]
    whole, shard, compare = run(), search.Shard, nearest.compare

    class Bounded(shard):
        asked = 0

        def best(self, *args):
            self.asked += 1
            assert self.asked < 40
            return shard.best(self, *args)

    def bounded(queries, rows, k):
        assert queries.num_rows < 40
        return compare(queries, rows, k)

    monkeypatch.setattr(search, "Shard", Bounded)
    monkeypatch.setattr(nearest, "compare", bounded)
    monkeypatch.setattr(search, "QUERY_CHARACTERS", 10_000, raising=False)
    monkeypatch.setattr(nearest, "BLOCK_QUERIES", 15, raising=False)
    for before, after in zip(whole, run(), strict=True):
        assert [r[:3] for r in before] == [r[:3] for r in after]


def test_queries_return_each_document(spark, odd):
    docs = spark.read.parquet(os.path.join(odd, "documents.parquet"))
    for query in (queries.encode_and_decode, queries.identify_languages, queries.find_personal_data, queries.near_duplicate_documents, queries.score_toxicity):
        assert query(spark, odd).select("doc_id").exceptAll(docs.select("doc_id")).count() == 0
        assert query(spark, odd).count() == docs.count()
