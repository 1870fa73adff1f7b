import random
from itertools import groupby

from isotherm.llm import queries, sql
from isotherm.llm.substrings import remove_repeated_passages
from tests.comparison import assert_same_rows
from tests.llm.corpora import (
    make_documents_df,
    make_edge_case_documents,
    generate_text,
    with_clashing_columns,
    words_of,
)


def reference_substring_dedup(documents, window):
    seen = set()
    for doc_id, text in sorted(
        documents, key=lambda d: (d[0] is None, d[0] or 0, d[1] or "")
    ):
        words = words_of(text)
        removed = [False] * len(words)
        for start in range(len(words) - window + 1):
            passage = tuple(words[start : start + window])
            if passage in seen:
                removed[start : start + window] = [True] * window
            seen.add(passage)
        runs = [
            list(run)
            for is_removed, run in groupby(range(len(words)), removed.__getitem__)
            if is_removed
        ]
        cleaned_text = " ".join(
            word for word, is_removed in zip(words, removed) if not is_removed
        )
        yield doc_id, len(words), sum(removed), [
            (run[0], run[-1] + 1) for run in runs
        ], cleaned_text


def assert_dedup_matches_reference(docs, documents, window):
    rows = remove_repeated_passages(docs, window).collect()
    actual = [
        (*row[:3], [tuple(span) for span in row.removed], row.text) for row in rows
    ]
    assert_same_rows(actual, reference_substring_dedup(documents, window))


def test_query_matches_reference_sql(spark, corpus):
    corpus.assert_matches(
        queries.repeated_passages(spark, corpus.folder), sql.REPEATED_PASSAGES
    )


def test_removes_only_full_window_matches_and_keeps_lowest_id_occurrence(spark):
    docs = make_documents_df(
        spark, [(2, "x a b\tc y a b"), (1, "a  b c"), (3, "A b c z z z z")]
    )
    cleaned = remove_repeated_passages(docs, window=3).select("doc_id", "text")
    assert sorted(cleaned.collect()) == [(1, "a b c"), (2, "x y a b"), (3, "A b c z")]


def test_finds_repeated_passages_across_blocks_and_slices(spark, as_if_large):
    rng = random.Random(0)
    passages = [generate_text(-n, rng.choice([19, 20, 21, 60])) for n in range(1, 30)]
    documents = [
        (
            n,
            f"{generate_text(n + 100, 40)} {rng.choice(passages)} {passages[0] * (n % 3 == 0)}",
        )
        for n in rng.sample(range(1000), 300)
    ]
    assert_dedup_matches_reference(make_documents_df(spark, documents), documents, 20)


def test_handles_edge_case_rows(spark):
    assert_dedup_matches_reference(
        with_clashing_columns(make_documents_df(spark, make_edge_case_documents())),
        make_edge_case_documents(),
        4,
    )


def test_handles_empty_input_and_texts_shorter_than_window(spark):
    for documents in ([], [(1, None), (2, "short")]):
        assert_dedup_matches_reference(
            make_documents_df(spark, documents), documents, 20
        )
