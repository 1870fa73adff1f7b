import numpy as np
from pyspark.sql import functions as F

from isotherm.llm import queries
from isotherm.llm.classifier import HashedNgramFeatures, FtrlParams, train_classifier
from tests.llm.corpora import (
    make_documents_df,
    make_edge_case_documents,
    generate_text,
    with_clashing_columns,
)


def repeat_words(text):
    """Repeat each word five times to produce synthetic low-quality text."""
    return " ".join(word for word in text.split() for _ in range(5))


def make_labeled_examples(spark):
    documents = [
        (n, generate_text(n, 80) if n % 4 else repeat_words(generate_text(n, 20)))
        for n in range(120)
    ]
    return make_documents_df(spark, documents).withColumn(
        "label", (F.col("doc_id") % 4 > 0).cast("int")
    )


def score_documents(spark, model, documents):
    return [
        row[0]
        for row in make_documents_df(spark, documents)
        .select(model.score(spark))
        .collect()
    ]


def test_held_out_predictions_match_labels(spark, corpus):
    result = queries.quality_scores(spark, corpus.folder)
    rows, labels = result.collect(), dict(
        corpus.rows("SELECT doc_id, quality FROM labels")
    )

    assert dict(result.dtypes) == {
        "doc_id": "bigint",
        "held_out": "boolean",
        "score": "double",
        "predicted": "int",
    }
    assert [(len(rows),)] == corpus.rows("SELECT count(*) FROM documents")
    for label in (0, 1):
        predictions = [
            row.predicted
            for row in rows
            if row.held_out and labels.get(row.doc_id) == label
        ]
        assert predictions.count(label) >= 0.9 * len(predictions) > 0


def test_held_out_labels_do_not_leak_into_training(spark):
    docs = make_labeled_examples(spark)
    labels = docs.select("doc_id", F.col("label").alias("quality"))
    flipped = F.when(queries.in_fold(0, 5), 1 - F.col("quality")).otherwise(
        F.col("quality")
    )

    baseline_model = queries.quality_model(docs, labels)
    flipped_model = queries.quality_model(docs, labels.withColumn("quality", flipped))

    assert np.array_equal(baseline_model.weights, flipped_model.weights)


def test_single_update_matches_closed_form(spark):
    single_example = make_documents_df(spark, [(1, "")]).withColumn("label", F.lit(1))
    ftrl = FtrlParams(alpha=2.0, beta=1.0, l1=0.1, l2=0.25, epochs=1)

    weights = train_classifier(
        single_example, HashedNgramFeatures(bits=4), ftrl
    ).weights

    # The gradient is -0.5, so z = -0.5 and the square root of the squared gradient is 0.5.
    assert np.allclose(weights, [(0.5 - 0.1) / ((1.0 + 0.5) / 2.0 + 0.25)] + [0] * 15)


def test_block_averaging_is_partition_invariant_and_generalizes_to_unseen_words(
    spark, as_if_large
):
    model = train_classifier(make_labeled_examples(spark))
    repartitioned_model = train_classifier(make_labeled_examples(spark).repartition(5))
    unseen = generate_text(999, 80).replace("w", "q")

    high_quality_score, low_quality_score = score_documents(
        spark, model, [(1, unseen), (2, repeat_words(unseen))]
    )

    assert np.array_equal(model.weights, repartitioned_model.weights)
    assert low_quality_score < 0.3 < 0.7 < high_quality_score


def test_trains_on_and_scores_edge_case_rows(spark):
    docs = with_clashing_columns(make_documents_df(spark, make_edge_case_documents()))
    label = F.when(F.col("doc_id") != 4, F.pmod("doc_id", F.lit(3)))
    model = train_classifier(docs.withColumn("label", label))

    scores = score_documents(spark, model, make_edge_case_documents())

    assert all(0 < score < 1 for score in scores)
    assert scores[0] == scores[1] == scores[2] and scores[7] == scores[8]


def test_empty_training_set_yields_neutral_scores(spark):
    model = train_classifier(make_labeled_examples(spark).limit(0))
    assert score_documents(spark, model, [(1, None), (2, "some words")]) == [0.5, 0.5]
    assert score_documents(spark, model, []) == []
