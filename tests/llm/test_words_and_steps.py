"""Tests for the utilities shared by the operators."""

from collections import Counter

import numpy as np
import pyarrow as pa
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from isotherm.llm import words as word_arrays
from isotherm.llm.blocks import BlockedCorpus
from isotherm.llm.countmin import CountMin
from isotherm.llm.steps import with_prefix_sum
from isotherm.llm.words import TokenizedTexts, iter_chunks, word_count
from isotherm.operators.lookup import lookup_join
from isotherm.session import applying
from tests.llm.corpora import (
    make_documents_df,
    make_edge_case_documents,
    generate_text,
    words_of,
)

TEXTS = st.lists(st.text("ab\x00é😀 \t\n\x0b\x1c ", max_size=60), max_size=6)


def split(texts):
    return TokenizedTexts.of(pa.array([text.encode() for text in texts], pa.binary()))


@given(TEXTS)
def test_tokenizer_matches_regex_and_hashes_words_by_bytes(texts):
    words = split(texts)
    expected = [word for text in texts for word in words_of(text)]

    assert [
        words.data[start:end].decode() for start, end in zip(words.starts, words.ends)
    ] == expected
    assert words.counts.tolist() == [len(words_of(text)) for text in texts]
    assert (
        len(set(zip(expected, words.hashes)))
        == len(set(expected))
        == len(set(words.hashes))
    )
    even_mask = np.arange(len(expected)) % 2 == 0
    assert words.spaced(even_mask)[0].decode() == "".join(
        f"{word} " for word in expected[::2]
    )


@given(TEXTS, st.integers(1, 4))
def test_ngrams_respect_text_boundaries_and_hash_by_content(texts, n):
    ngrams = [
        tuple(w[i : i + n]) for w in map(words_of, texts) for i in range(len(w) - n + 1)
    ]
    _, hashes = split(texts).ngrams(n)

    assert (
        len(set(zip(ngrams, hashes, strict=True)))
        == len(set(ngrams))
        == len(set(hashes))
    )


def test_chunks_contain_every_text_once_in_order(monkeypatch):
    monkeypatch.setattr(word_arrays, "CHUNK_BYTES", 100)
    texts = [b"x" * size for size in (0, 30, 900, 0, 0, 60, 60, 60, 5)]

    batches = [chunk.to_pylist() for chunk in iter_chunks(pa.array(texts))]

    assert sum(batches, []) == texts
    assert all(sum(map(len, batch)) - max(map(len, batch)) <= 100 for batch in batches)


def test_word_count_column_matches_regex(spark):
    count_rows = (
        make_documents_df(spark, make_edge_case_documents())
        .select(word_count())
        .collect()
    )
    assert [row[0] for row in count_rows] == [
        len(words_of(text)) for _, text in make_edge_case_documents()
    ]


def test_merged_count_min_sketch_never_underestimates(spark, as_if_large):
    documents = [(n, generate_text(n, 400)) for n in range(40)]
    blocks = BlockedCorpus.of(make_documents_df(spark, documents))
    sketch = CountMin(slices=3)

    def get_colliding_keys(block):
        # Mask the hashes to a small part of the sketch to force counter collisions.
        return TokenizedTexts.of(block["text"]).hashes & np.uint64(0x3_0000_FFFF)

    def estimate_counts(block, merged_sketch):
        keys = get_colliding_keys(block)
        return pa.table(
            {
                "key": keys.view(np.int64),
                "estimate": sketch.estimates(keys, merged_sketch),
            }
        )

    merged_sketch = sketch.merge(blocks, get_colliding_keys)
    rows = blocks.apply_with(
        merged_sketch, estimate_counts, "key long, estimate short"
    ).collect()

    exact_counts = Counter(row.key for row in rows)
    assert all(row.estimate >= exact_counts[row.key] for row in rows)
    assert {row.estimate > exact_counts[row.key] for row in rows} == {True, False}


def test_lookup_join_salts_hot_key_above_broadcast_threshold(spark, as_if_large):
    df = spark.range(3000).withColumn("k", F.when(F.col("id") < 1000, F.col("id")))
    lookup_df = spark.createDataFrame(
        [(None, "hot"), (7, "seven")], "key long, name string"
    )

    with applying(spark, {"spark.sql.adaptive.enabled": "false"}):
        joined_df = lookup_join(df, F.col("k"), lookup_df, "d", spread_by=F.col("id"))
        joined_rows = joined_df.select(
            "d.name", F.spark_partition_id().alias("task")
        ).collect()

    assert Counter(row.name for row in joined_rows) == {
        "hot": 2000,
        "seven": 1,
        None: 999,
    }
    assert max(Counter(row.task for row in joined_rows).values()) < 1300


def test_prefix_sum_accumulates_across_buckets_per_group(spark):
    df = spark.range(40).withColumn("g", F.when(F.col("id") % 2 == 0, "even"))
    prefix_sums_df = with_prefix_sum(
        df, F.col("id"), F.col("g"), F.floor(F.col("id") / 7), ["id"]
    )
    assert dict(prefix_sums_df.select("id", "before").collect()) == {
        n: sum(range(n % 2, n, 2)) for n in range(40)
    }
