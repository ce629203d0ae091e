"""Byte-pair encoding and decoding of whole texts.

The encoder finds every vocabulary token inside a piece of text with an
Aho-Corasick automaton, walks from left to right taking the longest token,
and accepts a token only if a pair table says that byte-pair merging would
leave it standing beside the token before it.  When no token fits, it steps
back.  Each position fails at most once, so the work is linear in the text,
and the result is exactly that of applying the merges in order.

The decoder keeps all tokens in one byte string with a table of offsets and
gathers the bytes of a whole document at once.

Tokenizer files are those of the `tokenizers` library, with a byte-level
pre-tokenizer and no normalizer.  A file is read on the caller's side and
shipped to the executors (a few MB), so only the caller needs it.
"""

from __future__ import annotations

import json
import os
import struct
from collections.abc import Iterator
from functools import lru_cache

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql.types import BinaryType, StringType, StructField, StructType

from quarterline.llm.words import Recent

# The split pattern of byte-level pre-tokenizers.
SPLIT = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
# A space before a visible character always starts a new piece.
PIECE_START = regex.compile(r" (?=\S)")
UNEVEN_SPACE = regex.compile(r" (?:\s|$)")
CACHE_ENTRIES = 400_000
ROWS_AT_ONCE = 256
DECODE_IDS = 1_000_000
NEVER = 1 << 60


def byte_alphabet() -> dict[str, int]:
    """The printable character that vocabulary files use for each byte."""
    shown = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 172 or 174 <= b]
    hidden = [b for b in range(256) if b not in set(shown)]
    return {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}


class Tokens:
    """The bytes of every token of a tokenizer file, and decoding with them."""

    def __init__(self, spec: str):
        self.data = json.loads(spec)
        if self.data.get("normalizer") or (self.data.get("pre_tokenizer") or {}).get("type") != "ByteLevel":
            raise ValueError("the tokenizer must be byte-level, without a normalizer")
        alphabet = byte_alphabet()
        vocab = self.data["model"]["vocab"]
        self.special = {t["content"]: t["id"] for t in self.data["added_tokens"]}
        self.tokens = [b""] * (1 + max([*vocab.values(), *self.special.values()]))
        for token, i in vocab.items():
            self.tokens[i] = bytes(alphabet[c] for c in token)
        for token, i in self.special.items():
            self.tokens[i] = token.encode()
        self.width = [len(t) for t in self.tokens]
        self.offsets = np.concatenate([[0], np.cumsum(self.width)]).astype(np.int32)
        self.blob = np.frombuffer(b"".join(self.tokens), np.uint8)

    def decode(self, packed: bytes | None) -> str:
        """The text of packed ids; bytes that are not UTF-8 become U+FFFD."""
        ids = np.frombuffer(packed or b"", "<u4")
        parts = []
        for k in range(0, len(ids), DECODE_IDS):
            some = ids[k:k + DECODE_IDS]
            start, width = self.offsets[some], self.offsets[some + 1] - self.offsets[some]
            ends = np.cumsum(width, dtype=np.int32)
            parts.append(self.blob[np.repeat(start - ends + width, width) + np.arange(ends[-1], dtype=np.int32)].tobytes())
        return b"".join(parts).decode("utf-8", "replace")


class Encoder(Tokens):
    """The merge table of a tokenizer file, and encoding with it."""

    def __init__(self, spec: str):
        super().__init__(spec)
        vocab, merges = self.data["model"]["vocab"], self.data["model"]["merges"]
        self.special_split = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")") if self.special else None
        self.merged: dict[tuple[int, int], int] = {}
        self.rank = [-1] * len(self.tokens)
        self.halves = [(-1, -1)] * len(self.tokens)
        for rank, pair in enumerate(merges):
            left, right = pair.split(" ") if isinstance(pair, str) else pair
            joined = vocab[left + right]
            self.merged[vocab[left], vocab[right]] = rank
            if self.rank[joined] < 0:
                self.rank[joined], self.halves[joined] = rank, (vocab[left], vocab[right])
        self.automaton = ahocorasick.Automaton()
        self.whole: dict[str, int] = {}
        for i in vocab.values():
            if self.width[i] == 1 or self.rank[i] >= 0:
                text = self.tokens[i].decode("latin-1")
                self.automaton.add_word(text, i)
                self.whole[text] = i
        self.automaton.make_automaton()
        self.widest = max(map(len, self.whole))
        # For each token the next shorter one that it starts with.
        self.shorter = [-1] * len(self.tokens)
        for token, i in self.whole.items():
            starts = (token[:k] for k in range(len(token) - 1, 0, -1))
            self.shorter[i] = next((self.whole[t] for t in starts if t in self.whole), -1)
        self.pairs = Recent(lambda pair: self.stands(*pair), CACHE_ENTRIES // 2)
        self.words = Recent(self.encode_word, CACHE_ENTRIES // 3)
        self.pieces = Recent(lambda piece: self.encode_piece(" " + piece), CACHE_ENTRIES)

    def stands(self, left: int, right: int) -> bool:
        """Whether merging leaves these two tokens side by side.

        Undo the merges at their common border, latest first.  The pair would
        have merged if, at any moment, its own merge came before the merges
        that took its two parts into their larger tokens.
        """
        a, b, a_taken, b_taken = left, right, NEVER, NEVER
        while True:
            joined = self.merged.get((a, b))
            if joined is not None and joined < a_taken and joined <= b_taken:
                return False
            if self.rank[a] < 0 and self.rank[b] < 0:
                return True
            if self.rank[a] > self.rank[b]:
                a_taken, a = self.rank[a], self.halves[a][1]
            else:
                b_taken, b = self.rank[b], self.halves[b][0]

    def encode_word(self, word: str) -> tuple[int, ...]:
        """Token ids of one pre-tokenized word."""
        text = word if word.isascii() else word.encode().decode("latin-1")
        if text in self.whole:
            return (self.whole[text],)
        whole, width, shorter, pairs = self.whole, self.width, self.shorter, self.pairs
        ids: list[int] = []
        failed: set[int] = set()
        at, last, token = 0, -1, self.longest(text)
        while True:
            while token >= 0 and ((end := at + width[token]) in failed or last >= 0 and not pairs[last, token]):
                token = shorter[token]
            if token >= 0:
                ids.append(token)
                if end == len(text):
                    return tuple(ids)
                at, last = end, token
                rest = text[at:at + self.widest]
                token = whole.get(rest, -1)
                if token < 0:
                    token = self.longest(rest)
            else:  # no token fits here, so the one before must be shorter
                failed.add(at)
                token = ids.pop()
                at -= width[token]
                last = ids[-1] if ids else -1
                token = shorter[token]

    def longest(self, rest: str) -> int:
        """The longest token that this text starts with."""
        size = self.automaton.longest_prefix(rest)
        while rest[:size] not in self.whole:
            size -= 1
        return self.whole[rest[:size]]

    def encode_piece(self, piece: str) -> bytes:
        """Packed ids of a piece that starts where a pre-tokenized word does."""
        ids = [i for word in SPLIT.findall(piece) for i in self.words[word]]
        return struct.pack(f"<{len(ids)}I", *ids)

    def encode_plain(self, text: str) -> list[bytes]:
        first, *rest = PIECE_START.split(text) if UNEVEN_SPACE.search(text) else text.split(" ")
        if not first and rest:
            out = []
        else:
            out = [self.encode_piece(first)]
        return out + list(map(self.pieces.__getitem__, rest))

    def encode(self, text: str | None) -> bytes:
        """Ids of a whole text as little-endian unsigned 32-bit integers.

        Special tokens spelt out in the text get their own ids.
        """
        text = text or ""
        if not self.special_split or not any(s in text for s in self.special):
            return b"".join(self.encode_plain(text))
        out: list[bytes] = []
        for part in self.special_split.split(text):
            if part in self.special:
                out.append(np.array([self.special[part]], "<u4").tobytes())
            elif part:
                out += self.encode_plain(part)
        return b"".join(out)


@lru_cache(maxsize=2)
def _encoder(spec: str) -> Encoder:
    return Encoder(spec)


@lru_cache(maxsize=2)
def _tokens(spec: str) -> Tokens:
    return Tokens(spec)


def default_tokenizer() -> str:
    """The byte-level tokenizer file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def _spec(docs: DataFrame, tokenizer_file: str | None):
    with open(tokenizer_file or default_tokenizer(), encoding="utf-8") as f:
        return docs.sparkSession.sparkContext.broadcast(f.read())


def _by_row(rows: DataFrame, names: list[str], kinds: list[type], task) -> DataFrame:
    """Keep the id column and replace the other one by what a function makes
    of its value, one new column per name."""
    arrow = [pa.binary() if kind is BinaryType else pa.string() for kind in kinds]
    schema = StructType([rows.schema[0], *(StructField(n, kind()) for n, kind in zip(names, kinds))])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        apply = task()
        for batch in batches:
            for k in range(0, batch.num_rows, ROWS_AT_ONCE):
                some = batch.slice(k, ROWS_AT_ONCE)
                made = zip(*map(apply, some.column(1).to_pylist()))
                yield pa.RecordBatch.from_arrays([some.column(0), *map(pa.array, made, arrow)], schema.names)

    return rows.mapInArrow(run, schema)


def encode(docs: DataFrame, tokenizer_file: str | None = None, id_col: str = "doc_id", text_col: str = "text",
           decoded: bool = False) -> DataFrame:
    """Token ids of every text: the id column and `token_ids`, binary, holding
    little-endian unsigned 32-bit integers.  With `decoded`, the ids are also
    decoded at once, into `text`.

    A null text is encoded as an empty one and has no ids.  Repeated rows stay
    repeated, and rows with a null id are encoded like any other.  Columns
    besides the two named are ignored.
    """
    spec = _spec(docs, tokenizer_file)

    def task():
        coder = _encoder(spec.value)

        def apply(text: str | None) -> tuple:
            ids = coder.encode(text)
            return (ids, coder.decode(ids)) if decoded else (ids,)

        return apply

    return _by_row(docs.select(id_col, text_col), ["token_ids", "text"][:1 + decoded], [BinaryType, StringType][:1 + decoded], task)


def decode(encoded: DataFrame, tokenizer_file: str | None = None, id_col: str = "doc_id",
           ids_col: str = "token_ids") -> DataFrame:
    """Texts of token ids as `encode` packs them: the id column and `text`.

    Null ids give an empty text.  Special tokens are spelt out.
    """
    spec = _spec(encoded, tokenizer_file)

    def task():
        tokens = _tokens(spec.value)
        return lambda ids: (tokens.decode(ids),)

    return _by_row(encoded.select(id_col, ids_col), ["text"], [StringType], task)
