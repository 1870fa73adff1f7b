from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from isotherm.llm import queries
from isotherm.llm.mixing import compute_document_sizes, plan_mix, assign_cyclic_weights
from tests.llm.corpora import (
    assert_no_python_udfs,
    make_documents_df,
    make_edge_case_documents,
    with_clashing_columns,
)


def reference_targets(sizes):
    """Compute expected targets by capping each source in turn and redistributing the excess."""
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source or ""))
    weights = {source: (5, 2, 1)[n % 3] for n, source in enumerate(sorted_sources)}
    remaining_budget = 1.5 * sum(sizes.values())
    targets = {}
    for source in sorted(sizes, key=lambda source: sizes[source] / weights[source]):
        targets[source] = min(
            2 * sizes[source],
            remaining_budget * weights[source] / sum(weights.values()),
        )
        remaining_budget -= targets[source]
        del weights[source]
    return targets


def make_sizes_df(spark, sources):
    rows = [(source, size) for source, sizes in sources.items() for size in sizes]
    rows_with_ids = [(n, *row) for n, row in enumerate(rows)]
    return spark.createDataFrame(rows_with_ids, "doc_id long, source string, size long")


def make_weights_df(spark, weights):
    return spark.createDataFrame(list(weights.items()), "source string, weight double")


def test_each_source_is_within_half_a_document_of_target(spark, corpus):
    mix = queries.source_mix(spark, corpus.folder)
    by_source = defaultdict(list)
    for row in mix.collect():
        by_source[row.source].append(row)
    sizes = {
        source: sum(row.size for row in rows) for source, rows in by_source.items()
    }

    assert_no_python_udfs(mix)
    for source, target in reference_targets(sizes).items():
        rows = by_source[source]
        (actual,) = {(row.source_size, row.target) for row in rows}
        assert actual == pytest.approx((sizes[source], target))
        assert (
            abs(sum(row.taken for row in rows) - target)
            <= max(row.size for row in rows) / 2
        )
        assert max(row.copies for row in rows) <= min(
            2, min(row.copies for row in rows) + 1
        )


def test_redistributes_excess_until_no_source_exceeds_cap(spark):
    sizes = make_sizes_df(
        spark, {"a": [10], "b": [40], "c": [150], "unweighted": [0], "empty": [0]}
    )
    weights = make_weights_df(
        spark, {"a": 8.0, "b": 1.0, "c": 1.0, "empty": 5.0, "absent": 9.0}
    )

    def compute_targets(budget):
        plan = plan_mix(sizes, weights, budget, max_epochs=2)
        return dict(plan.sources.select("source", "target").collect())

    # With a budget of 300, a's share of 240 exceeds its cap, as does b's half of the remaining 280.
    assert compute_targets(1.5) == {
        "a": 20,
        "b": 80,
        "c": 200,
        "unweighted": 0,
        "empty": 0,
    }
    assert compute_targets(9) == {
        "a": 20,
        "b": 80,
        "c": 300,
        "unweighted": 0,
        "empty": 0,
    }


def test_sample_depends_on_seed_and_is_partition_invariant(spark, as_if_large):
    sizes = make_sizes_df(spark, {"hot": [10] * 900, None: [10] * 100})
    weights = make_weights_df(spark, {"hot": 3.0, None: 1.0})

    def collect_sample(df, seed):
        return Counter(plan_mix(df, weights, 0.6, 2, seed).sample(df).collect())

    baseline = collect_sample(sizes, 1)
    assert Counter(row.source for row in baseline.elements()) == {"hot": 450, None: 150}
    assert (
        baseline == collect_sample(sizes.repartition(7), 1) != collect_sample(sizes, 2)
    )


def test_weights_cycle_in_code_point_order_with_nulls_last(spark):
    sources = ["", "Z", "src10", "src2", "￿", "😀", None]
    weights = assign_cyclic_weights(
        make_sizes_df(spark, {source: [1, 1] for source in sources}), (5, 2, 1)
    )
    assert dict(weights.collect()) == dict(zip(sources, (5, 2, 1, 5, 2, 1, 5)))


def test_edge_case_rows_are_upsampled_unchanged(spark):
    docs = make_documents_df(spark, make_edge_case_documents()).withColumn(
        "source", F.when(F.col("doc_id") > 9, "a")
    )
    docs = with_clashing_columns(docs)
    plan = queries.standard_mix(compute_document_sizes(docs))

    is_small_source = F.isnull("source")
    expected = Counter(docs.filter(is_small_source).collect() * 2)
    assert Counter(plan.sample(docs).filter(is_small_source).collect()) == expected
    assert {
        row.copies for row in plan.allot(docs).filter(is_small_source).collect()
    } == {2}


def test_empty_input_returns_empty_mix(spark):
    sizes = make_sizes_df(spark, {})
    assert queries.standard_mix(sizes).allot(sizes).collect() == []
