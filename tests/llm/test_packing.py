from collections import Counter, defaultdict
from itertools import combinations

from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from isotherm.llm import queries
from isotherm.llm.packing import find_optimal_boundaries, pack_by_length
from tests.llm.corpora import (
    make_documents_df,
    make_edge_case_documents,
    with_clashing_columns,
    words_of,
)

HISTOGRAMS = st.dictionaries(
    st.integers(0, 40), st.integers(1, 50), min_size=1, max_size=9
)


def padded_size(histogram, boundaries):
    return sum(
        n * min(b for b in boundaries if b >= length) for length, n in histogram.items()
    )


def assert_packed(rows, documents, max_length=4096, n_buckets=16, batch_tokens=65_536):
    lengths = [(doc_id, len(words_of(text)) + 1) for doc_id, text in documents]
    assert Counter(row[:4] for row in rows) == Counter(
        (doc_id, offset // max_length, offset, min(length - offset, max_length))
        for doc_id, length in lengths
        for offset in range(0, length, max_length)
    )
    histogram = Counter(row.n_tokens for row in rows)
    optimal_size = padded_size(histogram, find_optimal_boundaries(histogram, n_buckets))
    assert sum(row.padded_length for row in rows) == optimal_size

    batches = defaultdict(list)
    partial_batch_counts = Counter()
    for row in rows:
        batches[row.batch_id].append(row)
    assert sorted(batches) == list(range(len(batches)))
    for batch in batches.values():
        (padded_length,) = {row.padded_length for row in batch}
        assert sorted(row.batch_row for row in batch) == list(range(len(batch)))
        assert len(batch) * padded_length <= batch_tokens
        partial_batch_counts[padded_length] += (
            len(batch) + 1
        ) * padded_length <= batch_tokens
    assert set(partial_batch_counts.values()) <= {0, 1}


@given(HISTOGRAMS, st.integers(1, 5))
def test_bucket_boundaries_minimize_padding(histogram, n_buckets):
    *shorter_lengths, max_length = sorted(histogram)
    candidates = combinations(shorter_lengths, min(n_buckets - 1, len(shorter_lengths)))
    optimal_size = min(
        padded_size(histogram, (*candidate, max_length)) for candidate in candidates
    )

    boundaries = find_optimal_boundaries(histogram, n_buckets)

    assert (
        len(boundaries) <= n_buckets
        and padded_size(histogram, boundaries) == optimal_size
    )


def test_packs_every_token_exactly_once(spark, corpus):
    rows = queries.length_batches(spark, corpus.folder).collect()
    assert_packed(rows, corpus.rows("SELECT doc_id, text FROM documents"))


def test_packing_edge_case_rows_is_partition_invariant(spark):
    docs = with_clashing_columns(make_documents_df(spark, make_edge_case_documents()))
    rows, repartitioned_rows = (
        pack_by_length(df, 64, 3, 200).collect() for df in (docs, docs.repartition(5))
    )
    assert_packed(rows, make_edge_case_documents(), 64, 3, 200)
    assert Counter(rows) == Counter(repartitioned_rows)


def test_custom_length_column_treats_null_and_negative_as_zero(spark):
    docs = spark.createDataFrame(
        [(1, None), (2, -3), (3, 8), (4, 9)], "doc_id int, tokens int"
    )
    packed = pack_by_length(docs, max_length=8, length=F.col("tokens"))
    sequences = packed.select("doc_id", "n_tokens").collect()
    assert sorted(sequences) == [(1, 0), (2, 0), (3, 8), (4, 1), (4, 8)]


def test_empty_input_returns_no_rows(spark):
    assert pack_by_length(make_documents_df(spark, [])).collect() == []
