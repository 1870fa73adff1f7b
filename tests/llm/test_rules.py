import time

from pyspark.sql import Row

from isotherm.llm import queries, sql
from isotherm.llm.rules import (
    PROSE_RULES,
    Rule,
    CascadeStep,
    TextMetrics,
    apply_cascade,
    order_rules,
    plan_cascade,
)
from tests.llm.corpora import (
    CLASHING_NAMES,
    make_documents_df,
    make_edge_case_documents,
    generate_text,
    with_clashing_columns,
)


def test_query_matches_reference_sql_and_labels(spark, corpus):
    result = queries.rule_verdicts(spark, corpus.folder)
    corpus.assert_matches(result, sql.RULE_VERDICTS)

    labels = dict(corpus.rows("SELECT doc_id, quality FROM labels"))
    eligible_rows = [
        row for row in result.collect() if row.n_words >= 50 and row.doc_id in labels
    ]
    assert sum(row.kept == labels[row.doc_id] for row in eligible_rows) >= 0.98 * len(
        eligible_rows
    )


def test_text_metrics_match_hand_computed_values():
    metrics = TextMetrics("a b c é#\n \na b c é#\n \na b c é#\r\nx<y".encode())
    assert (metrics.n_words, metrics.word_chars, metrics.n_symbols) == (13, 18, 4)
    assert (metrics.n_dup_lines, metrics.n_repeat_words) == (1, 12)
    assert (
        TextMetrics(b"z z z").n_repeat_words == 0
        and TextMetrics(b"z z z z").n_repeat_words == 4
    )


def test_each_prose_rule_rejects_only_its_target_defect():
    valid_text = generate_text(1, 50, vocabulary=10**6)
    # Synthetic low-quality texts, keyed by the rule that should reject them.
    low_quality_texts = {
        "few_words": valid_text.rpartition(" ")[0],
        "repeated_words": f"{valid_text} {valid_text}",
        "repeated_lines": valid_text + "\nmenu" * 4,
        "symbols": valid_text.replace(" ", "# "),
        "shouting": valid_text.replace("é", "E").upper(),
        "odd_word_length": valid_text.replace(" ", "longlonglonglong "),
    }
    for name, text in {None: valid_text, **low_quality_texts}.items():
        failed_rules = [
            rule.name
            for rule in PROSE_RULES
            if rule.rejects(TextMetrics(text.encode()))
        ]
        assert failed_rules == [name] * bool(name)


def test_rule_order_uses_conditional_selectivity():
    rules = [Rule(name, bool) for name in ("twin", "rare", "broad")]
    outcomes = [
        Row(rejected=[True, False, True], texts=50, seconds=[55.0, 50.0, 50.0]),
        Row(rejected=[False, True, False], texts=10, seconds=[11.0, 10.0, 10.0]),
        Row(rejected=[False, False, False], texts=40, seconds=[44.0, 40.0, 40.0]),
    ]
    steps = [(s.rule.name, s.cost, s.selectivity) for s in order_rules(rules, outcomes)]
    assert steps == [("broad", 1.0, 0.5), ("rare", 1.0, 0.2), ("twin", 1.1, 0.0)]


def test_expensive_rule_runs_last_despite_higher_rejection_rate(spark):
    def slow_predicate(metrics):
        deadline = time.thread_time() + 0.002
        while time.thread_time() < deadline:
            pass
        return metrics.n_words < 8

    docs = make_documents_df(spark, [(n, generate_text(n, n % 10)) for n in range(400)])
    rules = [
        Rule("slow", slow_predicate),
        Rule("quick", lambda metrics: metrics.n_words < 3),
    ]

    steps = plan_cascade(docs, rules, sample_rows=100)

    assert [step.rule.name for step in steps] == ["quick", "slow"]
    assert 0.15 < steps[0].selectivity < 0.45 and steps[1].cost >= 0.002


def test_cascade_short_circuits_on_first_rejection(spark):
    rules = [
        Rule("empty", lambda m: not m.words),
        Rule("divides", lambda m: 9 / m.n_words < 4),
    ]
    docs = make_documents_df(spark, [(1, None), (2, "a b"), (3, "a b c")])
    result = apply_cascade(docs, [CascadeStep(rule, 0, 0) for rule in rules])
    assert result.select("rejected_by", "kept").collect() == [
        ("empty", False),
        (None, True),
        ("divides", False),
    ]


def test_edge_case_rows_preserve_extra_columns(spark):
    docs = with_clashing_columns(make_documents_df(spark, make_edge_case_documents()))
    rows = apply_cascade(docs, plan_cascade(docs)).collect()
    assert [row.doc_id for row in rows if row.kept] == [8, 8, 9, 9, None, 2**62]
    assert all(
        row[name] == name for row in rows for name in CLASHING_NAMES if name != "kept"
    )


def test_empty_input_preserves_rule_order(spark):
    steps = plan_cascade(make_documents_df(spark, []))
    assert tuple(step.rule for step in steps) == PROSE_RULES
    assert apply_cascade(make_documents_df(spark, []), steps).collect() == []
