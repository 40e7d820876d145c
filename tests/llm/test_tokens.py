"""Token ids, their decoding and their packing into sequences."""

import os
import zlib
from collections import defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from keelson.llm import bpe, jobs, packing

FOLDER = os.environ["TOKENIZER_DIR"]
# Made-up texts with odd white space, control strings, symbols and scripts.
TEXTS = [None, "", " ", "   ", "\n\n", "Hello world", " lead", "trail ", "a  b   c\n d \n\n  e\t f ",
         "it's we'll DON'T 'tis 's", "x<|endoftext|>y <|endoftext|>", "<|endoftext|", "é è ÀÉ ß ñandú",
         "日本語 テスト", "🙂🙂 ok", "12345 3.14", "a b   c", "\x00\x1c\x1f a", "don’t",
         "a" * 3000, "İstanbul ǅ ﬁ é", "foo,bar;baz...", "WORD!! WORD!!", "Hello world", "\r\n x"]


def rows(spark, texts):
    return spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")


@pytest.fixture(scope="module")
def byte_level():
    return Tokenizer.from_file(os.path.join(FOLDER, bpe.VOCABULARY))


@pytest.fixture(scope="module")
def word_level():
    return Tokenizer.from_file(os.path.join(FOLDER, packing.VOCABULARY))


def test_ids_and_text_round_trip(spark, byte_level):
    out = bpe.decode(bpe.encode(rows(spark, TEXTS))).collect()
    assert len(out) == len(TEXTS)
    for row in out:
        text = TEXTS[row["doc_id"]] or ""
        assert row["ids"] == byte_level.encode(text, add_special_tokens=False).ids, text
        assert row["decoded"] == text


@settings(max_examples=300, deadline=None)
@given(st.text(alphabet=st.sampled_from(list("ab C's\n\t .,é1<|>🙂 ")), max_size=40))
def test_any_text_gets_the_library_ids(byte_level, word_level, text):
    ids = np.frombuffer(bpe.vocabulary(None).encode(text), "<i4").tolist()
    assert ids == byte_level.encode(text, add_special_tokens=False).ids
    ids = np.frombuffer(packing.tokenizer(None).encode(text), "<u4").tolist()
    assert ids == word_level.encode(text, add_special_tokens=False).ids


def test_corpus_ids_match_the_library(spark, small_dir, byte_level):
    docs = {r["doc_id"]: r["text"] for r in spark.read.parquet(f"{small_dir}/documents.parquet").collect()}
    for row in bpe.encode(spark.read.parquet(f"{small_dir}/documents.parquet")).collect():
        assert row["ids"] == byte_level.encode(docs[row["doc_id"]] or "", add_special_tokens=False).ids


def test_pieces_hold_the_library_ids(spark, word_level):
    texts = [*TEXTS, "one two three " * 2000]
    found = defaultdict(dict)
    for r in packing.pieces(rows(spark, texts), 64).collect():
        assert r["start"] == 64 * r["piece"] and len(r["ids"]) == 4 * r["length"] <= 256
        found[r["doc_id"]][r["piece"]] = bytes(r["ids"])
    for i, text in enumerate(texts):
        ids = word_level.encode(text or "", add_special_tokens=False).ids + [0]
        joined = b"".join(found[i][k] for k in range(len(found[i])))
        assert np.frombuffer(joined, "<u4").tolist() == ids


def check_places(rows, capacity):
    sequences = defaultdict(list)
    for r in rows:
        sequences[r["sequence_id"]].append((r["offset"], r["length"]))
    for members in sequences.values():
        end = 0
        for offset, length in sorted(members):
            assert offset == end
            end += length
        assert end <= capacity
    return len(sequences)


def test_corpus_is_packed_tightly(spark, mid_dir):
    out = jobs.pack_corpus(spark, mid_dir).collect()
    total = sum(r["length"] for r in out)
    assert check_places(out, 2048) <= 1.02 * total / 2048 + 2


def test_packing_in_blocks_and_without_rows(spark):
    lengths = [(i, 0, 1 + i * 37 % 100) for i in range(500)] + [(0, 0, 1)] * 3
    cut = spark.createDataFrame(lengths, "doc_id long, piece int, length long")
    out = packing.pack(cut, 100, pieces_per_block=100).collect()
    assert len(out) == 503
    check_places(out, 100)
    assert packing.pack(cut.limit(0), 100).count() == 0


def test_sequences_hold_whole_documents(spark):
    docs = rows(spark, [t for t in TEXTS if t])
    cut = packing.pieces(docs, 128)
    packed = packing.pack(cut.select("doc_id", "piece", "start", "length",
                                     F.crc32("ids").alias("ids_crc32")), 128)
    ids = {r["sequence_id"]: bytes(r["ids"]) for r in packing.sequences(cut, packed).collect()}
    for r in packed.collect():
        part = ids[r["sequence_id"]][4 * r["offset"]:4 * (r["offset"] + r["length"])]
        assert zlib.crc32(part) == r["ids_crc32"]
