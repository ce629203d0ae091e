"""Token ids of a corpus in compressed files, in the order of document ids.

The documents are dealt to ranges of ids.  Each range is encoded and written
as frames of whole documents (see `id_coder`), one row of a Parquet table per
frame, so any storage that Spark writes to will do and a failed task leaves
nothing behind.  Beside the coded ids a frame lists its documents, their
lengths, and how many ids its range holds before it.
"""

from __future__ import annotations

import os
import re
import string
from array import array
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarterline.llm.id_coder import FRAME_IDS, decode_frame, encode_frame

END = 1
CACHED_PIECES = 700_000
LAST_LATIN = "\u024f"  # from here on, which characters are letters depends on the version of Unicode
ROWS_AT_ONCE = 128
FRAMES = "part int, before bigint, doc_ids array<bigint>, counts array<bigint>, coded binary"


class Pieces:
    """Ids of a text from those of its pieces between spaces.

    Only tokenizers that drop white space can work piece by piece.
    """

    def __init__(self, spec: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(spec)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        if self.tokenizer.get_vocab_size() > 1 << 16:
            raise ValueError("ids must fit into 16 bits")
        if not self.parts_at("a ", "b"):
            raise ValueError("the tokenizer must drop white space")
        # Marks that never belong to the word before them.  An apostrophe may start an ending.
        self.marks = "".join(m for m in string.punctuation if m != "'" and self.parts_at("word", m))
        added = [re.escape(t.content) for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.added = re.compile("|".join(added) or "(?!)", re.IGNORECASE)
        self.lowers = self.ids("WORD") == self.ids("word")
        self.known: dict[str, bytes] = {}

    def ids(self, text: str) -> list[int]:
        return self.tokenizer.encode(text, add_special_tokens=False).ids

    def parts_at(self, left: str, right: str) -> bool:
        return self.ids(left + right) == self.ids(left) + self.ids(right)

    def encode(self, texts: list[str | None]) -> list[bytes]:
        """Ids of each text as packed 16-bit integers."""
        split = [(t or "").replace("\n", " ").split(" ") for t in texts]
        new = set().union(*split).difference(self.known)
        if len(self.known) + len(new) > CACHED_PIECES:
            self.known = {}
            new = set().union(*split)
        parts = {piece: self.parts(piece) for piece in new}
        words = list({part for found in parts.values() for part in found}.difference(self.known))
        for word, found in zip(words, self.tokenizer.encode_batch_fast(words, add_special_tokens=False)):
            self.known[word] = array("H", found.ids).tobytes()
        for piece, (word, marks) in parts.items():
            self.known[piece] = self.known[word] + self.known[marks]
        return [b"".join(map(self.known.__getitem__, pieces)) for pieces in split]

    def parts(self, piece: str) -> tuple[str, str]:
        """A piece as a word and the marks that follow it, in the form in which most pieces share them."""
        word = piece.rstrip(self.marks)
        # Only after a letter are marks sure to be tokens of their own.
        if not word[-1:].lower().isalpha() or word[-1] > LAST_LATIN or self.added.search(piece):
            return piece, ""
        marks = piece[len(word):]
        return (word.lower() if self.lowers and word.isascii() else word), marks


@lru_cache(maxsize=1)
def _pieces(spec: str) -> Pieces:
    return Pieces(spec)


def write_token_files(docs: DataFrame, folder: str, tokenizer_file: str | None = None, id_col: str = "doc_id",
                      text_col: str = "text", end: int = END) -> None:
    """Encode all documents and write them to a new folder.

    `tokenizer_file` is a file of the `tokenizers` library for a vocabulary of
    at most 2^16 tokens that drops white space; by default the word-level one
    in the folder that TOKENIZER_DIR names.  The id `end` follows every
    document.  Null and empty texts have only that id.  Rows with a null id
    come first, and repeated ids stay, ordered by text.  Other columns are
    ignored.
    """
    with open(tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as f:
        spec = docs.sparkSession.sparkContext.broadcast(f.read())
    rows = docs.select(F.col(id_col).cast("bigint").alias("id"), F.col(text_col).alias("text"))
    rows = rows.repartitionByRange("id").sortWithinPartitions("id", "text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces, part, before = _pieces(spec.value), TaskContext.get().partitionId(), 0
        ids, parts, held = [], [], 0

        def frame() -> pa.RecordBatch:
            coded = encode_frame(np.frombuffer(b"".join(parts), "<u2"))
            columns = [pa.array([part], pa.int32()), pa.array([before], pa.int64()), pa.array([ids], pa.list_(pa.int64())),
                       pa.array([[len(p) // 2 for p in parts]], pa.list_(pa.int64())), pa.array([coded], pa.binary())]
            return pa.RecordBatch.from_arrays(columns, ["part", "before", "doc_ids", "counts", "coded"])

        last = np.array([end], "<u2").tobytes()
        for batch in batches:
            for k in range(0, batch.num_rows, ROWS_AT_ONCE):
                some = batch.slice(k, ROWS_AT_ONCE)
                for id_, packed in zip(some.column(0).to_pylist(), pieces.encode(some.column(1).to_pylist())):
                    count = len(packed) // 2 + 1
                    if held and held + count > FRAME_IDS:
                        yield frame()
                        before += held
                        ids, parts, held = [], [], 0
                    ids.append(id_)
                    parts.append(packed + last)
                    held += count
        if held:
            yield frame()

    rows.mapInArrow(run, FRAMES).write.parquet(folder)


def read_token_files(spark: SparkSession, folder: str, id_col: str = "doc_id") -> DataFrame:
    """The documents of a folder written by `write_token_files`.

    Returns the id, `start` (ids of all documents before this one) and
    `token_ids`, little-endian unsigned 32-bit integers with the end id.
    Damaged frames fail the read.
    """
    frames = spark.read.schema(FRAMES).parquet(folder)
    sizes = frames.groupBy("part").agg(
        F.sum(F.aggregate("counts", F.lit(0).cast("bigint"), lambda a, b: a + b)).alias("ids"))
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select("part", F.coalesce(F.sum("ids").over(earlier), F.lit(0)).alias("part_start"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(batch.num_rows):
                ids, counts = batch.column(2)[k].as_py(), np.asarray(batch.column(3)[k].as_py(), np.int64)
                packed = decode_frame(batch.column(4)[k].as_py()).astype("<u4", copy=False)
                ends = np.cumsum(counts)
                begins = ends - counts
                for j in range(0, len(ids), 4 * ROWS_AT_ONCE):
                    some = slice(j, j + 4 * ROWS_AT_ONCE)
                    texts = [packed[a:b].tobytes() for a, b in zip(begins[some].tolist(), ends[some].tolist())]
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([batch.column(0)[k].as_py()] * len(texts), pa.int32()), pa.array(ids[some], pa.int64()),
                         pa.array(begins[some] + batch.column(1)[k].as_py()), pa.array(texts, pa.binary())],
                        ["part", "id", "place", "token_ids"])

    docs = frames.mapInArrow(run, "part int, id bigint, place bigint, token_ids binary")
    return docs.join(F.broadcast(starts), "part").select(
        F.col("id").alias(id_col), (F.col("part_start") + F.col("place")).alias("start"), "token_ids")
