import random

import pytest

from isotherm.llm import jaccard, queries, sql
from isotherm.llm.jaccard import link_near_duplicates
from tests.comparison import assert_same_rows
from tests.llm.corpora import (
    ascii_lower,
    make_documents_df,
    make_edge_case_documents,
    generate_text,
    with_clashing_columns,
    words_of,
)


def brute_force_clusters(documents, n, percent):
    tokenized = [words_of(ascii_lower(text)) for _, text in documents]
    shingle_sets = [
        {tuple(w[i : i + n]) for i in range(max(len(w) - n + 1, len(w) > 0))}
        for w in tokenized
    ]
    neighbors = [
        [
            j
            for j, b in enumerate(shingle_sets)
            if i != j and 100 * len(a & b) >= percent * len(a | b) > 0
        ]
        for i, a in enumerate(shingle_sets)
    ]
    for node, (doc_id, _) in enumerate(documents):
        visited, frontier = {node}, {node}
        while frontier:
            frontier = {j for i in frontier for j in neighbors[i]} - visited
            visited |= frontier
        cluster_id = min({documents[i][0] for i in visited} - {None}, default=None)
        yield doc_id, len(shingle_sets[node]), cluster_id, len(neighbors[node])


def assert_clusters_match_reference(docs, documents, n=5, percent=75):
    actual = link_near_duplicates(docs, n, percent).collect()
    assert_same_rows(actual, brute_force_clusters(documents, n, percent))


def mutate_text(text, rng):
    words = text.split()
    position = rng.randrange(len(words))
    words[position : position + rng.randrange(3)] = generate_text(
        rng.random(), rng.randrange(3)
    ).split()
    return " ".join(words)


def test_query_matches_reference_sql(spark, corpus):
    corpus.assert_matches(queries.near_copies(spark, corpus.folder), sql.NEAR_COPIES)


def test_threshold_is_inclusive_and_clustering_is_transitive(spark):
    documents = [
        (3, "a b c"),
        (2, "a b c d"),
        (1, "a b c d e"),
        (4, "a b"),
        (5, "b a A"),
    ]
    actual = link_near_duplicates(make_documents_df(spark, documents), n=1).collect()
    assert sorted(actual) == [
        (1, 5, 1, 1),
        (2, 4, 1, 2),
        (3, 3, 1, 1),
        (4, 2, 4, 1),
        (5, 2, 4, 1),
    ]


@pytest.mark.parametrize("n, percent", [(5, 75), (2, 50)])
def test_finds_all_pairs_across_split_groups(
    spark, as_if_large, monkeypatch, n, percent
):
    monkeypatch.setattr(jaccard, "GROUP_SETS", 8)
    rng = random.Random(n)
    common_prefix = generate_text(0, 40)
    texts = [generate_text(seed, rng.choice([12, 50, 120])) for seed in range(1, 7)]
    for _ in range(220):
        texts.append(mutate_text(rng.choice(texts), rng))
    texts += [
        f"{common_prefix} {generate_text(seed, seed % 25)}" for seed in range(100, 170)
    ] + [texts[0]] * 60
    documents = list(zip(rng.sample(range(10_000), len(texts)), texts))
    assert_clusters_match_reference(
        make_documents_df(spark, documents), documents, n, percent
    )


def test_handles_edge_case_rows(spark):
    documents = [
        *make_edge_case_documents(),
        (77, make_edge_case_documents()[-1][1] + " and more"),
    ]
    assert_clusters_match_reference(
        with_clashing_columns(make_documents_df(spark, documents)), documents
    )


def test_empty_input_returns_no_rows(spark):
    assert_clusters_match_reference(make_documents_df(spark, []), [])
