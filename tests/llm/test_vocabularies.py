"""Token counts of whole texts and the alignment of two vocabularies' tokens."""

import hashlib
import os
from collections import Counter, defaultdict

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from keelson.llm import alignment, bpe, jobs, token_counts
from keelson.llm.segments import segments

FOLDER = os.environ["TOKENIZER_DIR"]
# Made-up texts with odd white space, control strings, symbols and scripts.
TEXTS = [None, "", " ", "   ", "\n\n", "Hello world", " lead", "trail ", "a  b   c\n d \n\n  e\t f ",
         "it's we'll DON'T 'tis 's", "x<|endoftext|>y </s> <s> <unk> <0x0A>", "é è ÀÉ ß ñandú",
         "日本語 テスト", "🙂🙂 ok 𓀀𓀁", "a▁b", "a▁ b ▁ c", "▁", "\x00\x1c\x1f a", "b" * 3000,
         "Hello world", "\r\n x", "Hello　world   x"]
ALPHABET = st.sampled_from(list("ab C's\n\t .,é1<|>🙂𓀀▁日 "))


@pytest.fixture(scope="module")
def pieces():
    return SentencePieceProcessor(model_file=os.path.join(FOLDER, token_counts.VOCABULARY))


@pytest.fixture(scope="module")
def byte_level():
    found = Tokenizer.from_file(os.path.join(FOLDER, alignment.BYTE_VOCABULARY))
    found.encode_special_tokens = True
    return found


def plain_groups(text, byte_level, pieces):
    """Groups of (ids of A, ids of B), from the bytes of both token lists."""
    letters = {letter: byte for byte, letter in bpe.byte_letters().items()}
    a = byte_level.encode(" " + text, add_special_tokens=False).ids if text else []
    b = pieces.encode(text)
    a_bytes = [bytes(letters[c] for c in byte_level.id_to_token(i)) for i in a]
    b_bytes = [bytes([int(pieces.id_to_piece(i)[3:5], 16)]) if pieces.is_byte(i)
               else pieces.id_to_piece(i).replace("▁", " ").encode() for i in b]
    if not text or b"".join(a_bytes) != (" " + text).encode() or b"".join(b_bytes) != (" " + text).encode():
        return []
    groups, i, j, a_end, b_end, own, other = [], 0, 0, 0, 0, [], []
    while i < len(a) or j < len(b):
        if a_end <= b_end and i < len(a):
            a_end, i = a_end + len(a_bytes[i]), i + 1
            own.append(a[i - 1])
        else:
            b_end, j = b_end + len(b_bytes[j]), j + 1
            other.append(b[j - 1])
        if a_end == b_end:
            groups.append((own, other))
            own, other = [], []
    return groups


def spelled(groups):
    return ";".join(f"{','.join(map(str, a))}|{','.join(map(str, b))}" for a, b in groups)


def plain_alignment(texts, byte_level, pieces):
    documents = [plain_groups(text or "", byte_level, pieces) for text in texts]
    links = [Counter((a, b) for own, other in groups for a in own for b in other) for groups in documents]
    n = Counter(pair for found in links for pair in found)
    most = defaultdict(int)
    for (a, _), count in n.items():
        most[a] = max(most[a], count)
    return [(sum(len(a) for a, _ in groups), sum(len(b) for _, b in groups), len(groups), found.total(),
             sum(times for pair, times in found.items() if n[pair] == most[pair[0]]),
             sum(times * n[pair] for pair, times in found.items()),
             hashlib.sha256(spelled(groups).encode()).hexdigest() if groups else "")
            for groups, found in zip(documents, links)]


def rows(spark, texts):
    return spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")


@settings(max_examples=300, deadline=None)
@given(st.text(alphabet=ALPHABET, max_size=40))
def test_segments_give_the_whole_text_s_tokens(byte_level, pieces, text):
    parts = segments(text)
    assert "".join(" " + part for part in parts) == (" " + text if text else "")
    assert token_counts.TokenCounter({"a": 1}, pieces).count(text) == len(pieces.encode(text))
    found = alignment.aligner(None).align(text)
    groups = [] if None in found else [x[1] for x in found]
    assert ";".join(groups) == spelled(plain_groups(text, byte_level, pieces))


@pytest.mark.parametrize("frequent", [0, 5, alignment.FREQUENT])
def test_alignment_matches_a_plain_loop(spark, byte_level, pieces, frequent):
    found = {row[0]: tuple(row[1:]) for row in
             alignment.align(rows(spark, TEXTS), frequent=frequent).collect()}
    assert found == dict(enumerate(plain_alignment(TEXTS, byte_level, pieces)))


def test_corpus_alignment_matches_a_plain_loop(spark, small_dir, byte_level, pieces):
    docs = spark.read.parquet(f"{small_dir}/documents.parquet").select("doc_id", "text").collect()
    expected = plain_alignment([row["text"] for row in docs], byte_level, pieces)
    found = {row[0]: tuple(row[1:]) for row in jobs.align_corpus(spark, small_dir).collect()}
    assert found == {row["doc_id"]: values for row, values in zip(docs, expected)}


def test_token_counts_match_the_library(spark, pieces):
    out = token_counts.measure(rows(spark, TEXTS), max_tokens=5).collect()
    assert len(out) == len(TEXTS)
    for doc_id, n_bytes, n_tokens, over_limit in out:
        text = TEXTS[doc_id] or ""
        assert (n_bytes, n_tokens) == (len(text.encode()), len(pieces.encode(text))), text
        assert over_limit == (n_tokens > 5)


def test_corpus_token_counts_match_the_library(spark, small_dir, pieces):
    docs = {row["doc_id"]: row["text"] or "" for row in
            spark.read.parquet(f"{small_dir}/documents.parquet").collect()}
    found = {row["doc_id"]: row["n_tokens"] for row in jobs.count_tokens(spark, small_dir).collect()}
    assert found == {doc_id: len(pieces.encode(text)) for doc_id, text in docs.items()}


@pytest.mark.parametrize("job", [alignment.align, token_counts.measure])
def test_empty_tables_repeated_rows_and_clashing_columns(spark, job):
    docs = rows(spark, ["one two", None])
    assert job(docs.limit(0)).collect() == []
    names = ["n_tokens", "row_id", "pairs", "n", "pair", "rare", "times", "segments"]
    more = docs.select("*", *[F.lit("x").alias(name) for name in names])
    assert sorted(job(more).collect()) == sorted(job(docs).collect())
    assert len(job(docs.union(docs)).collect()) == 4
