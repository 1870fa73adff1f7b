"""Quality rules applied as a short-circuit cascade, ordered by rejection rate per unit cost.

All rules are profiled on a sample, then ordered greedily: each step picks the rule that rejects
the most remaining documents per second (Babu et al., "Adaptive Ordering of Pipelined Stream
Filters", 2004). The order affects the cost, but never which documents are kept.
"""

from __future__ import annotations

import string
import time
from collections import Counter
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import cached_property

import pyarrow as pa
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from isotherm.llm.words import text_bytes

_SYMBOLS = b"#*$%&|<>"
_UPPER = string.ascii_uppercase.encode()
_LOWER = string.ascii_lowercase.encode()
# Whitespace and UTF-8 continuation bytes: neither starts a code point within a word.
_IGNORED_BYTES = string.whitespace.encode() + bytes(range(0x80, 0xC0))


class TextMetrics:
    """Metrics for one UTF-8 text, computed lazily on first access."""

    def __init__(self, data: bytes) -> None:
        self.data = data

    def count(self, characters: bytes) -> int:
        """Count the bytes of the text that appear in `characters`."""
        return len(self.data) - len(self.data.translate(None, characters))

    @cached_property
    def words(self) -> list[bytes]:
        return self.data.split()

    @property
    def n_words(self) -> int:
        return len(self.words)

    @cached_property
    def word_chars(self) -> int:
        """Total number of code points in words."""
        return len(self.data) - self.count(_IGNORED_BYTES)

    @cached_property
    def n_symbols(self) -> int:
        """Number of symbols typical of markup, menus and spam."""
        return self.count(_SYMBOLS)

    @cached_property
    def n_capitals(self) -> int:
        """Number of uppercase ASCII letters."""
        return self.count(_UPPER)

    @cached_property
    def lines(self) -> list[bytes]:
        """Non-blank lines of the text."""
        return [line for line in self.data.split(b"\n") if line.strip()]

    @cached_property
    def n_dup_lines(self) -> int:
        """Number of lines that duplicate an earlier line."""
        return len(self.lines) - len(set(self.lines))

    @cached_property
    def n_repeat_words(self) -> int:
        """Number of words covered by a repeated trigram, including its first occurrence."""
        trigrams = list(zip(self.words, self.words[1:], self.words[2:]))
        counts = Counter(trigrams)
        if len(counts) == len(trigrams):
            return 0
        starts = [
            start for start, trigram in enumerate(trigrams) if counts[trigram] > 1
        ]
        return 3 + sum(
            min(next_start - start, 3) for start, next_start in zip(starts, starts[1:])
        )


@dataclass(frozen=True)
class Rule:
    """A named predicate that returns true to reject a text. It must not depend on other rules."""

    name: str
    rejects: Callable[[TextMetrics], bool]


PROSE_RULES = (
    Rule("few_words", lambda text: text.n_words < 50),
    Rule("repeated_words", lambda text: 2 * text.n_repeat_words > text.n_words),
    Rule("repeated_lines", lambda text: 2 * text.n_dup_lines > len(text.lines)),
    Rule("symbols", lambda text: 50 * text.n_symbols > text.word_chars),
    Rule(
        "shouting",
        lambda text: text.n_capitals > max(text.count(_LOWER), text.word_chars / 4),
    ),
    Rule(
        "odd_word_length",
        lambda text: not 2 <= text.word_chars / max(text.n_words, 1) <= 15,
    ),
)


@dataclass(frozen=True)
class CascadeStep:
    """A rule with its cost (seconds per text) and rejection rate over the texts that reach it."""

    rule: Rule
    cost: float
    selectivity: float


def plan_cascade(
    docs: DataFrame,
    rules: Sequence[Rule] = PROSE_RULES,
    sample_rows: int = 2000,
    seed: int = 0,
) -> list[CascadeStep]:
    """Order `rules` by rejection rate per unit cost, using about `sample_rows` rows of `docs`.

    Each rule is timed in isolation, without metrics cached by other rules. Ties preserve the input
    order, and all rules tie on an empty table.
    """

    @F.arrow_udf("rejected array<boolean>, seconds array<double>")
    def profile_batch(texts: pa.Array) -> pa.Array:
        return pa.array([_profile_rules(rules, data) for data in texts.to_pylist()])

    sample = docs.sample(min(sample_rows / max(docs.count(), 1), 1.0), seed)
    seconds = F.array(
        *(F.sum(F.col("trial.seconds")[index]) for index in range(len(rules)))
    )
    stats = (
        sample.select(profile_batch(text_bytes()).alias("trial"))
        .groupBy("trial.rejected")
        .agg(F.count("*").alias("texts"), seconds.alias("seconds"))
        .collect()
    )
    return order_rules(rules, stats)


def order_rules(rules: Sequence[Rule], stats: Sequence[Row]) -> list[CascadeStep]:
    """Order rules greedily from each `rejected` pattern's `texts` count and per-rule `seconds`."""
    remaining, steps = dict(enumerate(rules)), []
    while remaining:
        n_texts = max(sum(row.texts for row in stats), 1)
        candidates = {
            index: CascadeStep(
                rule,
                cost=sum(row.seconds[index] for row in stats) / n_texts,
                selectivity=sum(row.texts for row in stats if row.rejected[index])
                / n_texts,
            )
            for index, rule in remaining.items()
        }
        best = max(
            candidates,
            key=lambda i: candidates[i].selectivity / max(candidates[i].cost, 1e-9),
        )
        steps.append(candidates[best])
        del remaining[best]
        stats = [row for row in stats if not row.rejected[best]]
    return steps


def apply_cascade(
    docs: DataFrame, steps: Sequence[CascadeStep], report: Sequence[str] = ()
) -> DataFrame:
    """Add `kept` and `rejected_by` columns, stopping at the first rule that rejects each text.

    `report` lists integer `TextMetrics` attributes to compute for every row and add as columns.
    New columns overwrite those with the same name; all others are preserved. Each row is evaluated
    independently on its full text, so duplicate rows get the same result and ids are ignored. Null
    text is treated as empty, which the prose rules reject. Empty input returns no rows.
    """
    result_type = pa.struct(
        [("rejected_by", pa.string()), *((name, pa.int64()) for name in report)]
    )

    def evaluate_text(text: TextMetrics) -> tuple:
        rejected_by = next(
            (step.rule.name for step in steps if step.rule.rejects(text)), None
        )
        return rejected_by, *(getattr(text, name) for name in report)

    @F.arrow_udf(
        ", ".join(["rejected_by string", *(f"{name} long" for name in report)])
    )
    def evaluate_batch(texts: pa.Array) -> pa.Array:
        return pa.array(
            [evaluate_text(TextMetrics(data.as_py())) for data in texts], result_type
        )

    result = evaluate_batch(text_bytes())
    new_columns = {field.name: result[field.name] for field in result_type}
    return docs.withColumns({**new_columns, "kept": result["rejected_by"].isNull()})


def _profile_rules(rules: Sequence[Rule], data: bytes) -> dict[str, list]:
    rejected, seconds = [], []
    for rule in rules:
        start_time = time.thread_time()
        rejected.append(bool(rule.rejects(TextMetrics(data))))
        seconds.append(time.thread_time() - start_time)
    return {"rejected": rejected, "seconds": seconds}
