from collections import Counter

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tests.llm.corpora import (
    make_documents_df,
    make_edge_case_documents,
    generate_text,
    with_clashing_columns,
)


@pytest.fixture(scope="module")
def planted(spark, tmp_path_factory):
    """Write a synthetic dataset and return its path.

    It contains 60 high-quality documents, 20 low-quality documents, an exact duplicate of
    document 0 and a near duplicate of document 1.
    """
    data_dir = tmp_path_factory.mktemp("planted")
    texts = [
        generate_text(n, 90) if n < 60 else generate_text(n, 90).replace(" ", "### ")
        for n in range(80)
    ]
    texts += [texts[0].replace("w", "W", 1), f"{texts[1]} more"]
    docs = make_documents_df(spark, enumerate(texts)).withColumn(
        "source", F.lit("only")
    )
    docs.write.parquet(f"{data_dir}/documents.parquet")
    labels = docs.filter("doc_id % 2 = 0 AND doc_id < 80")
    labels = labels.selectExpr("doc_id", "CAST(doc_id < 60 AS INT) AS quality")
    labels.write.parquet(f"{data_dir}/labels.parquet")
    return str(data_dir)


def test_output_batches_reflect_every_stage(spark, planted):
    doc_counts = Counter(
        row.doc_id for row in corpus_pipeline.run(spark, planted).collect()
    )

    assert set(doc_counts) == {*range(1, 60), 80}
    assert Counter(doc_counts.values()) == {1: 30, 2: 30}


@pytest.mark.parametrize(
    "stage, ids",
    [
        (
            corpus_pipeline.keep_one_exact_copy,
            [2, 3, 5, 6, 7, 8, 9, 9, -(2**62), 2**62],
        ),
        (
            corpus_pipeline.keep_one_near_copy,
            [1, 2, 3, 4, 6, 7, 8, 9, 9, None, -(2**62), 2**62],
        ),
    ],
)
def test_deduplicates_edge_case_rows_and_preserves_columns(spark, planted, stage, ids):
    docs = with_clashing_columns(make_documents_df(spark, make_edge_case_documents()))
    deduplicated = stage(spark, docs, planted)
    rows = deduplicated.collect()

    assert deduplicated.dtypes == docs.dtypes and set(rows) <= set(docs.collect())
    assert Counter(row.doc_id for row in rows) == Counter(ids)


def test_quality_stage_filters_edge_case_rows_by_text_only(spark, planted):
    labeled_docs = spark.read.parquet(f"{planted}/documents.parquet").drop("source")
    low_quality_docs = [(None, generate_text(7, 50).replace(" ", "### "))] * 2
    docs = with_clashing_columns(
        labeled_docs.union(
            make_documents_df(spark, make_edge_case_documents() + low_quality_docs)
        )
    )

    filtered = corpus_pipeline.keep_good_documents(spark, docs, planted)
    row_counts = Counter(row[:2] for row in filtered.collect())

    assert filtered.dtypes == docs.dtypes
    assert (
        row_counts[low_quality_docs[0]] == 0
        and row_counts[make_edge_case_documents()[7]] == 2
        and row_counts[make_edge_case_documents()[-1]] == 1
    )


def test_empty_input_returns_no_batches(spark, planted, tmp_path):
    for name in ("documents.parquet", "labels.parquet"):
        spark.read.parquet(f"{planted}/{name}").limit(0).write.parquet(
            str(tmp_path / name)
        )
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
