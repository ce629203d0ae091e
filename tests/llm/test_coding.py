"""Byte-pair encoding, the id coder and token files, against the tokenizers library and round trips."""

import os
import random
import time
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from quarterline.llm import bpe
from quarterline.llm.id_coder import BLOCK, decode_frame, encode_frame
from quarterline.llm.token_files import Pieces, read_token_files, write_token_files
from quarterline.session import new_output_dir

# Made-up scraps that meet the odd cases of splitting and merging.
SCRAPS = ["a", "e", "th", "in", "ing", " ", "  ", "\n", "'s", "é", "ß", "中", "🙂", "1", "23", "!", "...", "<|endoftext|>", "\t",
          "\u00a0", "THE", "\r\n", "\u0301", "²", "\x1c", "Σ"]


def tokenizer_file(name):
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    return os.path.join(folder, name)


def scraps(count, seed):
    pick = random.Random(seed)
    return ["".join(pick.choice(SCRAPS) for _ in range(pick.randint(0, 24))) for _ in range(count)]


def test_ids_and_texts_equal_those_of_the_library():
    path = tokenizer_file("byte_bpe_50k.json")
    library = Tokenizer.from_file(path)
    with open(path, encoding="utf-8") as f:
        coder = bpe.Encoder(f.read())
    for text in scraps(5000, 1):
        ids = library.encode(text, add_special_tokens=False).ids
        assert np.frombuffer(coder.encode(text), "<u4").tolist() == ids, ascii(text)
        assert coder.decode(np.array(ids, "<u4").tobytes()) == library.decode(ids, skip_special_tokens=False)


def test_long_words_take_time_in_proportion():
    path = tokenizer_file("byte_bpe_50k.json")
    library = Tokenizer.from_file(path)
    with open(path, encoding="utf-8") as f:
        coder = bpe.Encoder(f.read())
    pick = random.Random(6)
    word = "".join(pick.choice("aeinrst") for _ in range(400_000))
    assert np.frombuffer(coder.encode(word[:3000]), "<u4").tolist() == library.encode(word[:3000], add_special_tokens=False).ids
    took = []
    for size in (100_000, 400_000):
        start = time.process_time()
        coder.encode_word(word[:size])
        took.append(time.process_time() - start)
    assert took[1] < 8 * took[0]  # copying the rest of the word at each step made this about 16


def test_ids_cut_inside_a_character_decode_like_the_library():
    path = tokenizer_file("byte_bpe_50k.json")
    library = Tokenizer.from_file(path)
    with open(path, encoding="utf-8") as f:
        tokens = bpe.Tokens(f.read())
    ids = library.encode("中🙂", add_special_tokens=False).ids
    for k in range(len(ids)):
        assert tokens.decode(np.array(ids[k:], "<u4").tobytes()) == library.decode(ids[k:], skip_special_tokens=False)


def test_encoding_odd_rows(spark):
    tokenizer_file("byte_bpe_50k.json")
    rows = [(1, None, "x"), (2, "", "x"), (None, "a b", "x"), (3, "word " * 50_000, "x"), (3, "word", "x")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, token_ids string")
    encoded = bpe.encode(docs)
    assert encoded.columns == ["doc_id", "token_ids"]
    assert sorted(r.text for r in bpe.decode(encoded).collect()) == sorted(t or "" for _, t, _ in rows)
    assert bpe.encode(docs.limit(0), decoded=True).collect() == []


@pytest.mark.parametrize("count", [0, 1, 2, BLOCK - 1, BLOCK, BLOCK + 1, 3 * BLOCK + 7])
def test_frames_round_trip(count):
    pick = np.random.default_rng(count)
    for ids in (pick.integers(0, 1 << 16, count), np.zeros(count, int), pick.zipf(1.3, count) % 50_000, np.arange(count) % 7):
        assert (decode_frame(encode_frame(ids)) == ids).all()


def test_long_skewed_frames_round_trip():
    ids = np.random.default_rng(1).zipf(1.1, 600_000) % 50_000
    coded = encode_frame(ids)
    assert (decode_frame(coded) == ids).all()
    assert len(coded) < 2 * len(ids)


def test_a_damaged_block_is_noticed():
    # Corrupted on purpose: one byte of the last block is changed.
    coded = bytearray(encode_frame(np.arange(5000) % 900))
    coded[-1] ^= 1
    with pytest.raises(ValueError, match="damaged"):
        decode_frame(bytes(coded))


def test_token_files_hold_the_corpus_in_order(spark):
    path = tokenizer_file("word_bpe_49k.json")
    library = Tokenizer.from_file(path)
    texts = [*scraps(300, 2), None, "", "long " * 30_000]
    docs = spark.createDataFrame([(7 * k % 1009, t) for k, t in enumerate(texts)], "doc_id bigint, text string")
    folder = new_output_dir(spark, "token-files-test")
    write_token_files(docs, folder)
    found = {r.doc_id: (r.start, zlib.crc32(r.token_ids)) for r in read_token_files(spark, folder).collect()}
    start = 0
    for id_, text in sorted(docs.collect()):
        ids = [*library.encode(text or "", add_special_tokens=False).ids, 1]
        assert found[id_] == (start, zlib.crc32(np.array(ids, "<u4").tobytes()))
        start += len(ids)
    assert len(found) == len(texts)


def test_pieces_equal_whole_texts():
    path = tokenizer_file("word_bpe_49k.json")
    library, pieces = Tokenizer.from_file(path), Pieces(open(path, encoding="utf-8").read())
    pick = random.Random(5)
    # Made up for the test: words, marks and accents in every order.
    bits = ["Word", "word", "ÉTÉ", "H\u0331", "e\u0301", "I\u0307", "İ", "ß", "'s", "'", "'RE", "...", "!", "_", "<|", "<|endoftext|>", "<|ENDOFTEXT|>", "—", "²", "7",
            " ", "  ", "\n", "\t", "\u00a0", "\x1c", "\u0301", "中", "\u1c8a", "ΑΣ", "%%%"]
    texts = ["".join(pick.choices(bits, k=pick.randint(0, 9))) for _ in range(20_000)]
    for text, packed in zip(texts, pieces.encode(texts)):
        assert np.frombuffer(packed, "<u2").tolist() == library.encode(text, add_special_tokens=False).ids, text


def test_empty_token_files(spark):
    tokenizer_file("word_bpe_49k.json")
    folder = new_output_dir(spark, "token-files-test")
    write_token_files(spark.createDataFrame([], "doc_id bigint, text string"), folder)
    assert read_token_files(spark, folder).collect() == []
