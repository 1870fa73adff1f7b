import math
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest

from isotherm.llm import queries, suffix_tree
from isotherm.llm.blocks import BlockedCorpus
from isotherm.llm.suffix_tree import TreeSettings, train_suffix_tree
from isotherm.session import applying
from tests.llm.corpora import (
    ascii_lower,
    make_documents_df,
    make_edge_case_documents,
    generate_text,
    with_clashing_columns,
    words_of,
)

END_TOKEN = " "


def get_token_contexts(text, depth):
    """Return a (context, token) pair per token, with the context ordered most recent first."""
    tokens = [END_TOKEN, *words_of(ascii_lower(text)), END_TOKEN]
    return [
        (tuple(reversed(tokens[max(i - depth, 0) : i])), tokens[i])
        for i in range(1, len(tokens))
    ]


class ReferenceSuffixTree:
    """In-memory reference implementation that stores every context in dictionaries."""

    def __init__(self, texts, settings):
        self.settings = settings
        self.after = defaultdict(Counter)
        for text in texts:
            for history, token in get_token_contexts(text, settings.max_depth):
                for depth in range(len(history) + 1):
                    self.after[history[:depth]][token] += 1
        self.totals = {
            context: counts.total() for context, counts in self.after.items()
        }
        self.backoffs = {}
        diverging = [
            context for context in self.after if context and self.diverges(context)
        ]
        self.states = {()} | {
            c[:depth] for c in diverging for depth in range(1, len(c) + 1)
        }

    def listed(self, context):
        return [
            token
            for token, n in self.after[context].items()
            if n >= self.settings.min_count
        ]

    def rest(self, context, scoring_context):
        return 1 - sum(
            self.chance(scoring_context, token) for token in self.listed(context)
        )

    def chance(self, context, token):
        count = self.after[context][token]
        total = self.totals[context]
        if not context:
            return (count + 1) / (total + len(self.after[()]) + 1)
        if count >= self.settings.min_count:
            return (count - self.settings.discount) / total
        if context not in self.backoffs:
            self.backoffs[context] = self.rest(context, context) / self.rest(
                context, context[:-1]
            )
        return self.backoffs[context] * self.chance(context[:-1], token)

    def diverges(self, context):
        if self.totals[context] < self.settings.min_share * self.totals[()]:
            return False
        gain = sum(
            count
            * math.log(self.chance(context, token) / self.chance(context[:-1], token))
            for token, count in self.after[context].items()
        )
        return gain > self.settings.min_gain * len(self.listed(context))

    def row(self, text):
        base_score = score = n_known = 0
        token_contexts = get_token_contexts(text, self.settings.max_depth)
        for history, token in token_contexts:
            while history not in self.states:
                history = history[:-1]
            n_known += token in self.after[()]
            base_score += math.log10(self.chance((), token))
            score += math.log10(self.chance(history, token))
        return len(token_contexts), n_known, base_score, score


def assert_scores(rows, reference, documents):
    actual = sorted((doc_id or 0, *metrics) for doc_id, *metrics in rows)
    expected = sorted((doc_id or 0, *reference.row(text)) for doc_id, text in documents)
    assert actual == [pytest.approx(row, rel=1e-9) for row in expected]


def phrases(seed):
    """Generate synthetic text in which a phrase's last word depends on its first word."""
    rng = random.Random(seed)
    templates = ["north of the river", "South of the hill", "north and south"]
    return " ".join(
        f"{rng.choice(templates)} {generate_text(rng.random(), 3, 200)}"
        for _ in range(25)
    )


def test_scores_match_reference_implementation(spark, as_if_large):
    documents = [(n, phrases(n)) for n in range(300)]
    train_docs = documents[:140]
    settings = TreeSettings(min_share=0.002)
    reference = ReferenceSuffixTree([text for _, text in train_docs], settings)

    tree = train_suffix_tree(
        make_documents_df(spark, train_docs).repartition(7), settings
    )

    assert tree.states.n_shards > 1 and tree.n_states == len(reference.states)
    assert ("the", "of", "north") in reference.states and (
        "of",
        "north",
    ) not in reference.states
    assert_scores(
        tree.score(make_documents_df(spark, documents)).collect(), reference, documents
    )


def test_rare_diverging_context_is_not_pruned_in_large_corpus(spark):
    rare_docs = [(1, "hoar frost"), (2, "hoar frost")]
    documents = rare_docs + [(n, "la " * 1000) for n in range(3, 153)]
    reference = ReferenceSuffixTree(
        [text for _, text in documents], TreeSettings(min_share=0)
    )

    tree = train_suffix_tree(make_documents_df(spark, documents))

    assert ("hoar",) in reference.states and tree.n_states == len(reference.states)
    assert_scores(
        tree.score(make_documents_df(spark, rare_docs)).collect(), reference, rare_docs
    )


def test_all_diverging_contexts_are_states_and_few_are_broadcast(spark, as_if_large):
    documents = [(n, f"{phrases(n)} {generate_text(n % 90, 40)}") for n in range(200)]
    reference = ReferenceSuffixTree(
        [text for _, text in documents[:140]], TreeSettings(min_share=0)
    )

    tree = train_suffix_tree(make_documents_df(spark, documents[:140]).repartition(7))

    assert {len(state) for state in reference.states} == {0, 1, 2, 3, 4}
    assert tree.n_states == len(reference.states) > 20 * len(tree.states.keys)
    assert_scores(
        tree.score(make_documents_df(spark, documents)).collect(), reference, documents
    )


def test_probabilities_sum_to_one_for_every_state():
    reference = ReferenceSuffixTree(
        map(phrases, range(30)), TreeSettings(min_share=0.002)
    )
    tokens = [*reference.after[()], "unknown"]
    for state in reference.states:
        assert sum(reference.chance(state, token) for token in tokens) == pytest.approx(
            1
        )


def test_skewed_token_is_salted_across_shards(spark, as_if_large):
    documents = [
        (n, generate_text(n, 150, 300).replace(" ", " la la ")) for n in range(120)
    ]
    settings = TreeSettings(max_depth=2, min_share=0.001)

    tree = train_suffix_tree(make_documents_df(spark, documents), settings)

    assert tree.states.salts.max() > 2
    reference = ReferenceSuffixTree([text for _, text in documents], settings)
    assert_scores(
        tree.score(make_documents_df(spark, documents[:9])).collect(),
        reference,
        documents[:9],
    )


def test_tree_outperforms_unigram_baseline_on_held_out_documents(spark, corpus):
    texts = dict(corpus.rows("SELECT doc_id, text FROM documents"))
    held_out_ids = {
        doc_id for doc_id in texts if zlib.crc32(str(doc_id).encode()) % 7 == 2
    }
    baseline = ReferenceSuffixTree(
        [texts[n] for n in texts.keys() - held_out_ids], TreeSettings(max_depth=0)
    )

    rows = queries.language_model_scores(spark, corpus.folder).collect()

    assert (
        len(rows) == len(texts)
        and {row.doc_id for row in rows if row.held_out} == held_out_ids
    )
    assert {row.train_tokens for row in rows} == {baseline.totals[()]}
    for row in rows:
        expected = baseline.row(texts[row.doc_id])[:3]
        assert (row.n_tokens, row.n_known, row.base_score) == pytest.approx(
            expected, rel=1e-9
        )
    assert sum(row.score - row.base_score for row in rows if row.held_out) > 0


def test_scores_every_edge_case_row(spark):
    documents = make_edge_case_documents()
    settings = TreeSettings(max_depth=2, min_share=0.001)
    docs_df = with_clashing_columns(make_documents_df(spark, documents))
    rows = train_suffix_tree(docs_df, settings).score(docs_df).collect()
    assert_scores(
        rows, ReferenceSuffixTree([text for _, text in documents], settings), documents
    )


def test_training_on_empty_input_yields_empty_vocabulary(spark):
    tree = train_suffix_tree(make_documents_df(spark, []))
    assert tree.score(make_documents_df(spark, [])).collect() == []
    assert tree.score(make_documents_df(spark, [(1, "two words")])).collect() == [
        (1, 3, 0, 0.0, 0.0)
    ]


def test_model_is_serialized_as_binary_and_paths_are_deduplicated(spark, as_if_large):
    tree = train_suffix_tree(
        make_documents_df(spark, [(n, phrases(n)) for n in range(140)])
    )
    tokens, _ = suffix_tree._tokenize(pa.array([b"unheard " * 5000]))

    paths = tree.states.paths(tree.states.walk(tokens))

    model_dtypes = tree.branches.dtypes + tree.successors.dtypes
    assert {dtype for name, dtype in model_dtypes if name != "shard"} == {"binary"}
    assert len(paths.places) >= 5000 and len(paths.sent) < 10


def test_frequent_tokens_are_dictionary_encoded_and_all_tokens_round_trip(
    spark, as_if_large
):
    states = train_suffix_tree(
        make_documents_df(spark, [(n, phrases(n)) for n in range(140)])
    ).states
    texts = [
        f"new{n} and{n} so{n} far{n} unheard{n} {phrases(n)}".encode()
        for n in range(20)
    ]
    walk = states.walk(suffix_tree._tokenize(pa.array([*texts, b""]))[0])
    paths = states.paths(walk)
    columns = walk.columns(paths.sent)

    encoded_paths = states.path_parcels(walk, paths)

    assert encoded_paths.nbytes < sum(column.nbytes for column in columns.values()) / 2
    for name in columns.keys() - {"top"}:
        assert not set(columns[name]) <= set(states.coded)
        assert (
            states.path_tokens(encoded_paths, name).tolist() == columns[name].tolist()
        )


def test_lookups_are_routed_to_shards_across_partitions(spark, as_if_large):
    documents = [(n, phrases(n)) for n in range(100)]
    reference = ReferenceSuffixTree(
        [text for _, text in documents[:50]], TreeSettings()
    )
    tree = train_suffix_tree(make_documents_df(spark, documents[:50]))

    with applying(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        assert_scores(
            tree.score(make_documents_df(spark, documents)).collect(),
            reference,
            documents,
        )


def test_hash_index_distinguishes_keys_with_same_low_bits():
    keys = np.arange(1000, dtype=np.uint64) << np.uint64(40)
    assert suffix_tree._HashIndex(keys[:600]).find(keys).tolist() == [
        *range(600),
        *[-1] * 400,
    ]
    assert suffix_tree._HashIndex(keys[:0]).find(keys[:2]).tolist() == [-1, -1]


def test_corpus_parts_cover_all_rows_and_scan_only_their_own_files(
    spark, as_if_large, tmp_path
):
    documents = [(n % 500 or None, phrases(n % 550)) for n in range(600)]
    for rows in [
        documents[:300],
        *(documents[n : n + 50] for n in range(300, 600, 50)),
    ]:
        make_documents_df(spark, rows).coalesce(1).write.mode("append").parquet(
            str(tmp_path / "my docs")
        )
    docs_df = spark.read.parquet(str(tmp_path / "my docs"))

    parts = BlockedCorpus.in_parts(
        docs_df, 4, docs_df.metadataColumn("_metadata")["file_path"]
    )

    rows_by_part = [
        [(row.doc_id, row.text.decode()) for row in part.rows.collect()]
        for part in parts
    ]
    assert Counter(row for rows in rows_by_part for row in rows) == Counter(documents)
    assert len(rows_by_part) == 4 and all(
        100 < len(rows) < 200 for rows in rows_by_part
    )
    assert (
        sum(part.rows.rdd.getNumPartitions() for part in parts)
        <= len(docs_df.inputFiles()) + 3
    )
