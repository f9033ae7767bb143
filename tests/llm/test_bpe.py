"""Tests for BPE encoding against tiktoken and for encode/decode round trips."""

import base64
import hashlib
import os
from pathlib import Path

import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    documents,
    random_words,
)
from wickline.llm import bpe
from wickline.llm.queries import token_round_trip

FRAGMENTS = [*" \n\t\r\x1c\x85\xa0  　—«'a.0=é字🙂", "'s", "'ll", " the", "ing"]


def tiktoken_encoder(name):
    lines = Path(os.environ["TOKENIZER_DIR"], name).read_bytes().splitlines()
    ranks = {
        base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)
    }
    return tiktoken.Encoding(
        name, pat_str=bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    ).encode_ordinary


@pytest.fixture(
    scope="module", params=[bpe.DEFAULT_RANKS, "byte_bpe_multi_50k.tiktoken"]
)
def coders(request):
    path = os.path.join(os.environ["TOKENIZER_DIR"], request.param)
    return bpe.load_vocabulary(path), tiktoken_encoder(request.param)


@settings(deadline=None, database=None, max_examples=60)
@given(
    st.lists(st.lists(st.sampled_from(FRAGMENTS), max_size=40).map("".join), min_size=1)
)
def test_encoding_matches_tiktoken_and_round_trips(coders, texts):
    vocabulary, reference_encode = coders
    ids = vocabulary.encode(pa.array(texts))
    assert ids.to_pylist() == [reference_encode(text) for text in texts]
    assert vocabulary.decode(ids).to_pylist() == [text.encode() for text in texts]


def test_repeated_characters_merge_left_to_right(coders):
    vocabulary, reference_encode = coders
    texts = [
        unit * count
        for unit in ("a", "-", "0", " ", "ab")
        for count in (*range(70), 5001)
    ]
    assert vocabulary.encode(pa.array(texts)).to_pylist() == [
        reference_encode(text) for text in texts
    ]


def test_vocabulary_rejects_tokens_unreachable_by_merges():
    single_bytes = {bytes([byte]): byte for byte in range(256)}
    with pytest.raises(ValueError, match="token 256"):
        bpe.Vocabulary({**single_bytes, b"abc": 256})
    assert bpe.Vocabulary(single_bytes).encode(pa.array(["ab"])).to_pylist() == [
        [97, 98]
    ]


def test_batch_size_does_not_affect_encoding(spark):
    texts = [" ".join(random_words(n, 50, "xb")) for n in range(20)]
    encoded_df = bpe.encode_documents(
        documents(spark, enumerate(texts)), bpe.load_vocabulary(), 700
    )
    reference_encode = tiktoken_encoder(bpe.DEFAULT_RANKS)
    assert [row.token_ids for row in encoded_df.collect()] == [
        reference_encode(text) for text in texts
    ]


def test_decode_handles_unknown_and_null_ids(spark):
    ids_df = spark.createDataFrame(
        [([64, 99_999, None, -4],), (None,)], "token_ids array<int>"
    )
    decoded = bpe.decode_documents(ids_df, bpe.load_vocabulary()).collect()
    assert [row.decoded.decode() for row in decoded] == ["a���", ""]


def test_round_trip_report_hashes_ids_and_decoded_bytes(spark, tmp_path):
    texts = [*EDGE_CASE_TEXTS, "<|endoftext|>", " ".join(random_words(1, 250_000))]
    documents(spark, enumerate(texts)).write.parquet(f"{tmp_path}/documents.parquet")
    report = collect_by_doc_id(token_round_trip(spark, str(tmp_path)))
    reference_encode = tiktoken_encoder(bpe.DEFAULT_RANKS)
    for doc_id, text in enumerate(text or "" for text in texts):
        ids = reference_encode(text)
        digests = (
            hashlib.sha256(x.encode()).hexdigest()
            for x in (" ".join(map(str, ids)), text)
        )
        assert report[doc_id] == (doc_id, len(ids), *digests)
