"""Byte-level BPE encoding and decoding with a compiled lexicon of frequent words.

The corpus's most frequent words are counted in Spark and compiled, with their token ids,
into a minimal acyclic transducer: a graph in which words share both their beginnings and
their endings, and in which the numbers along a word's path add up to its place in a table
of ids. The graph is three flat arrays in one file that every executor fetches once and
memory-maps. A word that the graph does not accept is merged exactly by the tokenizer's own
merge ranks, so the lexicon changes speed only, never ids.
"""

from __future__ import annotations

import heapq
import io
import json
import re
import uuid
from collections import Counter
from collections.abc import Iterable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from snowline.llm.shared import in_groups, most_frequent, worker_store
from snowline.session import checkpoint_root

LEXICON_WORDS = 100_000
KEPT_PIECES = 500_000  # pieces whose ids a worker keeps; beyond that, only those in use
LONG_WORD = 100
NO_PAIR = np.iinfo(np.int64).max

# The byte-level split rule: contractions, then letters, digits or other marks with at most
# one space before them, then white space. For text in these blocks (Latin, Cyrillic,
# general punctuation) the standard module's classes agree with the rule's; other text is
# split by the tokenizers library, whose Unicode version decides what is a letter.
PLAIN = re.compile("[\x00-\x1b\x20-ɏЀ-ҁ‐-‧€]*")
PLAIN_SPLIT = re.compile(r"'(?:[stmd]|re|ve|ll)| ?[^\W\d_\xb2\xb3\xb9\xbc-\xbe]+| ?[\d\xb2\xb3\xb9\xbc-\xbe]+| ?(?:[^\w\s]|_)+|\s+(?!\S)|\s+")
LONE_SPACE = re.compile(r"(?<=\S) (?=\S)")
WHITE = r"[\x09-\x0d\x1c-\x20\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]"
UNEVEN_SPACE = f"{WHITE} | {WHITE}|^ | $"


def byte_letters() -> dict[str, int]:
    """The letter that byte-level vocabularies write for each byte."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in shown]
    return {chr(b): b for b in shown} | {chr(256 + n): b for n, b in enumerate(hidden)}


class Vocabulary:
    """Token bytes, merge ranks and special tokens of a byte-level BPE tokenizer file."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        letters = byte_letters()
        ids = {bytes(letters[c] for c in token): i for token, i in spec["model"]["vocab"].items() if all(c in letters for c in token)}
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        size = max([*ids.values(), *self.special.values()]) + 1
        self.token = [b""] * size
        for token, i in ids.items():
            self.token[i] = token
        for token, i in self.special.items():
            self.token[i] = token.encode()
        self.byte_id = [ids.get(bytes([b])) for b in range(256)]
        self.merges: dict[tuple[int, int], tuple[int, int]] = {}  # pair: rank and merged id
        for rank, pair in enumerate(spec["model"]["merges"]):
            left, right = pair.split(" ") if isinstance(pair, str) else pair
            a, b = (bytes(letters[c] for c in x) for x in (left, right))
            self.merges[ids[a], ids[b]] = (rank, ids[a + b])
        pair, made = zip(*sorted((a * size + b, found) for (a, b), found in self.merges.items())) if self.merges else ((), ())
        self.pair = np.array(pair, np.int64)
        self.rank = np.array([rank for rank, _ in made], np.int64)
        self.merged = np.array([merged for _, merged in made], np.int64)[np.argsort(self.rank)]
        self.specials = re.compile("|".join(map(re.escape, sorted(self.special, key=len, reverse=True)))) if self.special else None

    def merge(self, words: list[bytes]) -> list[list[int]]:
        """Token ids of each word: of adjacent pairs, that of lowest rank merges first, leftmost first.

        All words take their next merge together; those without one left are set aside.
        """
        long = [len(w) > LONG_WORD for w in words]
        length = np.array([0 if far else len(w) for w, far in zip(words, long)], np.int64)
        ids = np.array(self.byte_id)[np.frombuffer(b"".join(w for w, far in zip(words, long) if not far), np.uint8)]
        word = np.repeat(np.arange(len(words)), length)
        rank = self._ranks(ids, word, np.arange(len(ids)))
        done = []
        while len(ids):
            first = np.diff(word, prepend=-1) != 0
            own = np.cumsum(first) - 1
            best = np.minimum.reduceat(rank, np.flatnonzero(first))[own]
            if (over := best == NO_PAIR).any():
                done.append((word[over], ids[over]))
                ids, word, rank, best = (x[~over] for x in (ids, word, rank, best))
            at = np.flatnonzero(rank == best)
            at = at[np.diff(word[at], prepend=-1) != 0]
            ids[at] = self.merged[rank[at]]
            keep = np.ones(len(ids), np.bool_)
            keep[at + 1] = False
            ids, word, rank = ids[keep], word[keep], rank[keep]
            at -= np.arange(len(at))
            near = np.concatenate([at, at[at > 0] - 1])
            rank[near] = self._ranks(ids, word, near)
        of, ids = (np.concatenate(x) for x in zip(*done)) if done else (word, ids)
        ids = ids[np.argsort(of, kind="stable")].tolist()
        end = np.cumsum(np.bincount(of, minlength=len(words))).tolist()
        return [self._merge_long([self.byte_id[b] for b in w]) if far else ids[a:b] for w, far, a, b in zip(words, long, [0, *end], end)]

    def _ranks(self, ids: np.ndarray, word: np.ndarray, at: np.ndarray) -> np.ndarray:
        """Merge ranks of the pairs that begin at ``at``."""
        rank = np.full(len(at), NO_PAIR)
        inside = np.flatnonzero(at + 1 < len(ids))
        inside = inside[word[at[inside]] == word[at[inside] + 1]]
        wanted = ids[at[inside]] * len(self.token) + ids[at[inside] + 1]
        place = np.minimum(np.searchsorted(self.pair, wanted), max(len(self.pair) - 1, 0))
        hit = self.pair[place] == wanted
        rank[inside[hit]] = self.rank[place[hit]]
        return rank

    def _merge_long(self, ids: list[int]) -> list[int]:
        """The same merges with a queue, for words of any length."""
        merges, n = self.merges, len(ids)
        after, before, live = list(range(1, n + 1)), list(range(-1, n - 1)), [True] * n
        queue = [(*found, at, pair) for at, pair in enumerate(zip(ids, ids[1:])) if (found := merges.get(pair))]
        queue = [(rank, at, merged, pair) for rank, merged, at, pair in queue]
        heapq.heapify(queue)
        while queue:
            _, at, merged, pair = heapq.heappop(queue)
            right = after[at]
            if not live[at] or right >= n or (ids[at], ids[right]) != pair:
                continue
            ids[at], live[right], after[at] = merged, False, after[right]
            if after[right] < n:
                before[after[right]] = at
            for left in (before[at], at):
                if left >= 0 and after[left] < n and (found := merges.get(pair := (ids[left], ids[after[left]]))):
                    heapq.heappush(queue, (found[0], left, found[1], pair))
        return [i for i, ok in zip(ids, live) if ok]


def compile_lexicon(words: dict[bytes, list[int]]) -> dict[str, np.ndarray]:
    """The minimal transducer of ``words`` as flat arrays.

    Words are added in order; as soon as a branch can get no further words, each of its
    states is replaced by an equal state seen before (same arcs, same acceptance). An arc
    carries how many words precede those behind it, so a path's sum is the word's number.
    """
    seen: dict[tuple, int] = {}
    states: list[tuple[bool, tuple]] = []
    counts: list[int] = []
    path: list[list] = [[False, []]]  # the open branch: acceptance, finished arcs
    last = b""

    def close(depth: int) -> None:
        while len(path) > depth + 1:
            accepts, arcs = path.pop()
            key = (accepts, tuple(arcs))
            if key not in seen:
                seen[key] = len(states)
                states.append(key)
                counts.append(accepts + sum(counts[to] for _, to in arcs))
            path[-1][1].append((last[len(path) - 1], seen[key]))

    for word in sorted(words):
        shared = 0
        while shared < min(len(word), len(last)) and word[shared] == last[shared]:
            shared += 1
        close(shared)
        path.extend([False, []] for _ in word[shared:])
        path[-1][0] = True
        last = word
    close(0)
    states.append((path[0][0], tuple(path[0][1])))
    keys, targets, skips = [], [], []
    for state, (accepts, arcs) in enumerate(states):
        before = int(accepts)
        for byte, to in arcs:
            keys.append(state * 256 + byte)
            targets.append(to)
            skips.append(before)
            before += counts[to]
    ids = [words[w] for w in sorted(words)]
    return {
        "key": np.array(keys, np.int64), "target": np.array(targets, np.int32), "skip": np.array(skips, np.int32),
        "accepts": np.array([s[0] for s in states], np.bool_), "ids": np.array([i for x in ids for i in x], np.int32),
        "start": np.cumsum([0, *map(len, ids)]).astype(np.int64),
    }


def pack_arrays(arrays: dict[str, np.ndarray]) -> bytes:
    """One header line of names, types and lengths, then the arrays' bytes, each 64-byte aligned."""
    head = json.dumps({k: [a.dtype.str, len(a)] for k, a in arrays.items()}).encode()
    out = io.BytesIO()
    out.write(len(head).to_bytes(8, "little") + head)
    for array in arrays.values():
        out.write(b"\0" * (-out.tell() % 64))
        out.write(array.tobytes())
    return out.getvalue()


def map_arrays(path: str) -> dict[str, np.ndarray]:
    """The arrays of a packed file, memory-mapped."""
    raw = np.memmap(path, np.uint8, "r")
    size = int.from_bytes(raw[:8].tobytes(), "little")
    at, arrays = 8 + size, {}
    for name, (kind, n) in json.loads(raw[8:at].tobytes()).items():
        at += -at % 64
        end = at + n * np.dtype(kind).itemsize
        arrays[name] = raw[at:end].view(kind)
        at = end
    return arrays


class Lexicon:
    """Looks up many words at once, one byte of each per step."""

    def __init__(self, arrays: dict[str, np.ndarray]):
        self.arrays = arrays

    def find(self, words: list[bytes]) -> list[list[int] | None]:
        """Token ids of each word, None where the lexicon does not hold it."""
        key, target, skip = (self.arrays[k] for k in ("key", "target", "skip"))
        if not len(key) or not words:
            return [None] * len(words)
        length = np.array(list(map(len, words)))
        begin = np.cumsum(length) - length
        text = np.frombuffer(b"".join(words) + b"\0", np.uint8)
        state = np.full(len(words), len(self.arrays["accepts"]) - 1, np.int64)
        number = np.zeros(len(words), np.int64)
        going = np.flatnonzero(length)
        step = 0
        while len(going):
            wanted = state[going] * 256 + text[begin[going] + step]
            place = np.minimum(np.searchsorted(key, wanted), len(key) - 1)
            hit = key[place] == wanted
            state[going[~hit]] = -1
            going, place = going[hit], place[hit]
            state[going] = target[place]
            number[going] += skip[place]
            step += 1
            going = going[length[going] > step]
        known = (state >= 0) & (length > 0)
        known[known] = self.arrays["accepts"][state[known]]
        start, ids = self.arrays["start"], self.arrays["ids"]
        return [ids[start[n] : start[n + 1]].tolist() if ok else None for ok, n in zip(known.tolist(), number.tolist())]


def split_words(piece: str) -> list[str]:
    """The words of the split rule, which together are the piece."""
    if PLAIN.fullmatch(piece):
        return PLAIN_SPLIT.findall(piece)
    from tokenizers.pre_tokenizers import ByteLevel

    return [piece[a:b] for _, (a, b) in ByteLevel(add_prefix_space=False).pre_tokenize_str(piece)]


def gather(flat: np.ndarray, start: np.ndarray, size: np.ndarray, rows: np.ndarray | None = None) -> np.ndarray:
    """The runs ``flat[start : start + size]`` one after another, of the given rows or of all."""
    if rows is not None:
        start, size = start[rows], size[rows]
    return flat[np.repeat(start - np.cumsum(size) + size, size) + np.arange(size.sum())]


def byte_table(items: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Items as one array of bytes, with each one's start and size."""
    size = np.array(list(map(len, items)), np.int64)
    return np.frombuffer(b"".join(items), np.uint8), np.cumsum(size) - size, size


def cut_pieces(text: str, specials: re.Pattern | None = None) -> list[str]:
    """The text cut before each space that stands alone between other characters, which no
    word crosses, and around the strings of special tokens."""
    if specials:
        return [p for part in re.split(f"({specials.pattern})", text) for p in ([part] if specials.fullmatch(part) else cut_pieces(part))]
    if not text:
        return []
    first, *rest = LONE_SPACE.split(text)
    return [first, *[" " + p for p in rest]]


class Codec:
    """Encodes and decodes whole texts as the tokenizer file describes."""

    def __init__(self, vocabulary: Vocabulary, lexicon: Lexicon | None = None):
        self.vocabulary, self.lexicon = vocabulary, lexicon
        self.token_table = byte_table(vocabulary.token)
        self.kept: dict[str, list[int]] = {text: [i] for text, i in vocabulary.special.items()}

    def _learn(self, pieces: list[str]) -> None:
        """Keep the ids of new pieces."""
        split = [[w.encode() for w in split_words(p)] for p in pieces]
        distinct = list({w for words in split for w in words})
        found = self.lexicon.find(distinct) if self.lexicon else [None] * len(distinct)
        ids = dict(zip(distinct, found))
        unseen = [w for w, i in ids.items() if i is None]
        ids |= zip(unseen, self.vocabulary.merge(unseen))
        for piece, words in zip(pieces, split):
            self.kept[piece] = ids[words[0]] if len(words) == 1 else [i for w in words for i in ids[w]]

    def encode_all(self, texts: Iterable[str]) -> Iterator[np.ndarray]:
        """Token ids of each text; strings of special tokens in a text become those tokens.

        Texts are taken a few megabytes at a time, so that new words are looked up together.
        """
        for group in in_groups(texts):
            ids, end = self._encode_group(group)
            yield from np.split(ids, end[:-1])

    def encode(self, text: str) -> list[int]:
        return next(self.encode_all([text])).tolist()

    def _encode_group(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts in a row, and where each text's ids end."""
        column = pa.array(texts, pa.string())
        odd = pc.match_substring_regex(column, UNEVEN_SPACE)
        for special in self.vocabulary.special:
            odd = pc.or_(odd, pc.match_substring(column, special))
        odd = odd.to_numpy(zero_copy_only=False)
        # Most texts have single spaces only: their pieces are numbered outside Python. Each
        # has a space before it, but for the first of a text.
        parts = pc.split_pattern(pc.if_else(pa.array(odd), "", column), " ")
        begin = parts.offsets.to_numpy()
        numbered = parts.flatten().dictionary_encode()
        code = numbered.indices.to_numpy().astype(np.int64)
        pieces = [" " + p for p in numbered.dictionary.to_pylist()]
        first = parts.flatten().take(pa.array(begin[:-1])).to_pylist()
        code[begin[:-1]] = np.arange(len(first)) + len(pieces)
        pieces += first
        count = np.diff(begin)
        if odd.any():
            own = np.split(code, begin[1:-1])
            for at in np.flatnonzero(odd).tolist():
                cut = cut_pieces(texts[at], self.vocabulary.specials)
                own[at] = np.arange(len(cut)) + len(pieces)
                pieces += cut
                count[at] = len(cut)
            code = np.concatenate(own)
        if len(self.kept) > KEPT_PIECES:
            self.kept = {text: [i] for text, i in self.vocabulary.special.items()}
        self._learn(list({p for p in pieces if p not in self.kept}))
        ids = list(map(self.kept.__getitem__, pieces))
        size = np.fromiter(map(len, ids), np.int64, len(ids))
        flat = np.fromiter(chain.from_iterable(ids), np.int32, size.sum())
        end = np.concatenate([[0], np.cumsum(size[code])])[np.cumsum(count)]
        return gather(flat, (np.cumsum(size) - size)[code], size[code]), end

    def decode_bytes(self, ids: np.ndarray) -> bytes:
        """The bytes of ids, special tokens included."""
        return gather(*self.token_table, ids).tobytes()

    def decode(self, ids: Iterable[int]) -> str:
        """The text of ids, special tokens included; broken UTF-8 becomes U+FFFD."""
        return self.decode_bytes(np.asarray(ids, np.int64)).decode("utf-8", "replace")


def count_words(docs: DataFrame, text: str = "text") -> DataFrame:
    """(word, n): how often each word of the split rule occurs, taken as if a space stood before it.

    Batches count their words before Spark adds the counts up, so a word of any frequency
    sends one row per batch and one per task.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            units = pc.utf8_split_whitespace(batch.column(0).drop_null()).flatten().value_counts()
            totals: Counter = Counter()
            for unit, n in zip(units.field(0).to_pylist(), units.field(1).to_pylist()):
                if unit:
                    for word in split_words(" " + unit):
                        totals[word] += n
            yield pa.RecordBatch.from_arrays([pa.array(totals.keys(), pa.string()), pa.array(totals.values(), pa.int64())], ["word", "n"])

    return docs.select(text).mapInArrow(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


def publish_lexicon(spark: SparkSession, docs: DataFrame, vocabulary: Vocabulary, text: str = "text", size: int = LEXICON_WORDS) -> str:
    """Compile the most frequent words, at most ``size``, and hand the file to every executor.

    Words are counted over all texts; the counts' distribution gives the least count at which
    no more than ``size`` words remain, and only those reach the driver. The file is written to the shared checkpoint folder,
    from which Spark copies it to each executor, also to one that starts later.
    """
    top = most_frequent(count_words(docs, text), size).select("word").collect()
    words = [row.word.encode() for row in top]
    packed = pack_arrays(compile_lexicon(dict(zip(words, vocabulary.merge(words)))))
    name = f"lexicon-{uuid.uuid4().hex}"
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(f"{checkpoint_root(spark)}/{name}")
    out = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).create(path)
    out.write(bytearray(packed))
    out.close()
    spark.sparkContext.addFile(path.toString() if ":" in path.toString() else "file://" + path.toString())
    return name


def worker_codec(tokenizer: str, lexicon: str | None) -> Codec:
    """This worker's codec, loaded once and kept."""
    store = worker_store()
    if store.get("codec_of") != (tokenizer, lexicon):
        if store.get("vocabulary_of") != tokenizer:
            store |= {"vocabulary": Vocabulary(tokenizer), "vocabulary_of": tokenizer}
        store["codec"] = Codec(store["vocabulary"], Lexicon(map_arrays(SparkFiles.get(lexicon))) if lexicon else None)
        store["codec_of"] = (tokenizer, lexicon)
    return store["codec"]


def encode_documents(docs: DataFrame, tokenizer: str, lexicon: str | None = None, text: str = "text", out: str = "token_ids") -> DataFrame:
    """All columns of ``docs`` and the ids of each whole text (null text: no ids)."""

    @F.pandas_udf("array<int>")
    def encode(texts):
        import pandas as pd

        codec = worker_codec(tokenizer, lexicon)
        return pd.Series(list(codec.encode_all(t or "" for t in texts)), dtype=object)

    return docs.withColumn(out, encode(text))


def decode_documents(docs: DataFrame, tokenizer: str, ids: str = "token_ids", out: str = "decoded") -> DataFrame:
    """All columns of ``docs`` and the text of each row's ids (null ids: empty)."""

    @F.pandas_udf("string")
    def decode(rows):
        import pandas as pd

        codec = worker_codec(tokenizer, None)
        return pd.Series([codec.decode(i) if i is not None else "" for i in rows], dtype=object)

    return docs.withColumn(out, decode(ids))


def round_trip_digests(docs: DataFrame, tokenizer: str, lexicon: str | None = None) -> DataFrame:
    """Per document (null text: empty): the number of ids, and SHA-256 digests of the ids and of the text they decode to.

    ``ids_sha256`` is over the decimal ids joined by commas. Encoding and decoding share one
    pass, so ids never leave the worker.
    """

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from hashlib import sha256

        codec = worker_codec(tokenizer, lexicon)
        numbers = byte_table([b"%d," % i for i in range(len(codec.vocabulary.token))])
        for batch in batches:
            rows = []
            for ids in codec.encode_all(text.as_py() or "" for text in batch.column(1)):
                rows.append((len(ids), sha256(gather(*numbers, ids)[:-1]).hexdigest(), sha256(codec.decode(ids).encode()).hexdigest()))
            n, a, b = zip(*rows) if rows else ((), (), ())
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(n, pa.int64()), pa.array(a, pa.string()), pa.array(b, pa.string())], ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(digest, "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string")
