"""Tests for shared utilities: word tokenization, block processing, sampling and prefix scans."""

import itertools

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit

from tests.llm.corpora import documents, random_words, words_of
from wickline.llm.arrays import sizes_to_offsets
from wickline.llm.blocks import map_blocks
from wickline.llm.packing import pack, pack_sorted, unpack_sorted
from wickline.llm.tables import (
    possibly_among,
    with_prefix_scans,
    scratch_tables,
    sample_training_texts,
)
from wickline.llm.words import TokenizedTexts
from wickline.sources.files import HadoopPath


@settings(deadline=None, database=None)
@given(st.lists(st.text("ab\x00é \n\x0b\x1c\xa0", max_size=40), max_size=6))
def test_tokenized_words_and_hashes_match_whitespace_split(texts):
    words = TokenizedTexts.of(pa.array(["sliced off", *texts])[1:])
    expected = [word for text in texts for word in words_of(text)]
    actual = [
        words.data[start:end].tobytes().decode()
        for start, end in zip(words.starts, words.ends)
    ]
    assert actual == expected
    assert list(words.counts) == [len(words_of(text)) for text in texts]
    for word_ids in (words.hashes(), words.numbers()):
        assert (
            len(set(zip(expected, word_ids)))
            == len(set(expected))
            == len(set(word_ids))
        )


def test_map_blocks_limits_block_size_without_splitting_groups(spark):
    df = spark.range(600).select(
        (col("id") % 60).alias("key"), lit("x" * 84).alias("text")
    )

    def count_by_key(block):
        keys, sizes = np.unique(block["key"], return_counts=True)
        return {"key": keys, "size": sizes, "block": [len(block)] * len(keys)}

    schema = "key long, size long, block long"
    groups = map_blocks(df, count_by_key, schema, size=2500, together="key").collect()
    assert sorted((row.key, row.size) for row in groups) == [
        (key, 10) for key in range(60)
    ]
    assert max(row.block for row in groups) <= 35


def test_training_sample_is_bounded_and_covers_every_language(spark):
    rows = [(n, random_words(n, 20), "common") for n in range(300)]
    rows += [(300 + n, random_words("copy", 20), "common") for n in range(150)]
    rows += [
        (500, random_words(500, 5), "rare"),
        (501, random_words(501, 5000), "long"),
        (502, "none", None),
    ]
    sample = sample_training_texts(documents(spark, rows), 6000).collect()
    assert {row.lang for row in sample} == {"common", "rare", "long"}
    common_texts = [row.text for row in sample if row.lang == "common"]
    assert len(set(common_texts)) == len(common_texts)
    assert 1000 < sum(map(len, common_texts)) < 2200


def test_training_sample_can_be_filtered_by_doc_id(spark):
    ids_df = spark.createDataFrame([(1,), (1,), (3,), (None,)], "doc_id long")
    sample_df = sample_training_texts(
        documents(spark, [(1, "one"), (2, "two"), (3, "three")]), 100, ids_df
    )
    assert sorted(row.text for row in sample_df.collect()) == ["one", "three"]


def test_id_filter_keeps_each_match_once_with_few_false_positives(spark):
    df = spark.range(-2000, 2000).toDF("doc_id")
    target_ids = set(range(-2000, 2000, 4))
    ids_df = spark.createDataFrame(
        [(doc_id,) for doc_id in (*target_ids, 0, None)], "doc_id int"
    )
    matches = [row.doc_id for row in possibly_among(df, ids_df).collect()]
    assert (
        target_ids <= set(matches)
        and len(matches) == len(set(matches)) < len(target_ids) + 60
    )
    assert possibly_among(df, ids_df, most_cells=1).count() == 4000
    assert possibly_among(df, ids_df.limit(0)).isEmpty()


@settings(deadline=None, database=None)
@given(st.lists(st.lists(st.integers(0, 2**63 - 1), max_size=5), max_size=5))
def test_pack_sorted_round_trips_for_any_chunking(chunks):
    values = np.array(sorted(itertools.chain(*chunks)), np.int64)
    for offsets in (None, sizes_to_offsets([len(chunk) for chunk in chunks])):
        packed = pa.table({"values": pack_sorted(values, offsets)})
        assert unpack_sorted(packed, "values").tolist() == values.tolist()


def test_delta_encoding_reduces_packed_size_of_sorted_hashes():
    hashes = np.sort(np.random.default_rng(1).integers(2**63, size=500_000))
    assert len(pack_sorted(hashes)[0]) < 0.96 * len(pack(hashes)[0])


def test_prefix_scan_accumulates_across_chunks(spark):
    values = [5, 3, 9, 1, 7, 2, 8]
    df = spark.createDataFrame(
        [
            (name, pos // 3, pos, value)
            for name in "ab"
            for pos, value in enumerate(values)
        ],
        "name string, chunk long, place long, value long",
    )
    scans = {
        "total": ("sum", "value"),
        "top": ("max", "value"),
        "bits": ("xor", "value"),
    }
    result = (
        with_prefix_scans(df, "name", ["place"], **scans)
        .orderBy("name", "place")
        .collect()
    )
    for name, op in (("total", int.__add__), ("top", max), ("bits", int.__xor__)):
        expected = list(itertools.accumulate(values[:-1], op, initial=0))
        assert [row[name] for row in result] == expected * 2


def test_scratch_tables_are_removed_on_exit(spark):
    with scratch_tables(spark, "test") as materialize:
        files = materialize(spark.range(3)).inputFiles()
        assert files and all(HadoopPath(spark, file).exists() for file in files)
    assert not any(HadoopPath(spark, file).exists() for file in files)
