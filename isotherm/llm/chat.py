"""Chat templating for training data with round-trip validation, using only DataFrame functions.

    conversation = "<s>" turn*
    turn         = "<<SYS>>\\n" text "\\n<</SYS>>"                   system
                 | "[INST] " text " [/INST]"                        user
                 | " " text "</s>"                                  assistant
                 | "[ROLE]" text "[/ROLE] " text " [/TURN]"         any other role, by its name

`text` never contains a control string, so a turn's prefix determines its rule and the grammar is
unambiguous. Each turn is first rendered unescaped. If it does not parse back exactly, progressively
more escaping is applied until it does. This leaves ordinary text unchanged and prevents any text
from injecting a turn or terminating its own.
"""

from __future__ import annotations

import re
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from isotherm.llm.steps import bind
from isotherm.llm.words import text_or_empty
from isotherm.operators.sequences import preceding_rows_window

BOS_TOKEN = "<s>"
TRAINED_ROLE = "assistant"
# Opening and closing delimiters for each role's text.
ROLE_DELIMITERS = {
    "system": ("<<SYS>>\n", "\n<</SYS>>"),
    "user": ("[INST] ", " [/INST]"),
    TRAINED_ROLE: (" ", "</s>"),
}
_BEFORE_ROLE = "[ROLE]"
_AFTER_ROLE = "[/ROLE] "
_AFTER_OTHER = " [/TURN]"
CONTROL_STRINGS = tuple(
    " ".join(
        [
            BOS_TOKEN,
            _BEFORE_ROLE,
            _AFTER_ROLE,
            _AFTER_OTHER,
            *sum(ROLE_DELIMITERS.values(), ()),
        ]
    ).split()
)
# Only the first character of a control string is escaped. The ampersand must be unescaped last.
_ESCAPES = {"<": "&lt;", "[": "&#91;", "&": "&amp;"}

_CONTROL_PATTERN = "|".join(map(re.escape, CONTROL_STRINGS))


def format_conversations(
    turns_df: DataFrame, turns_per_part: int | None = None
) -> DataFrame:
    """Render rows of `conv_id`, `turn`, `role` and `text` as one `formatted` text per conversation.

    `loss_spans` holds the zero-based `start` and the `length`, in bytes, of each assistant text.
    The full output is parsed again, and the job fails if it does not match the source turns.

    Each output row must fit in a task's memory. For very large conversations, pass `turns_per_part`
    to emit a separate row, numbered by `part`, for each range of that many turn numbers.

    A null text or role is treated as empty, and long texts are not truncated. Null turn numbers
    sort last, and ties are ordered by role and text. Duplicate rows are all rendered. Rows with a
    null `conv_id` form one conversation. Other columns are ignored, and empty input yields no rows.
    """
    role = text_or_empty("role")
    text = text_or_empty()
    part = (
        F.floor(F.col("turn") / turns_per_part)
        if turns_per_part
        else F.lit(0).cast("long")
    )
    rendered_df = turns_df.select(
        "conv_id",
        part.alias("part"),
        "turn",
        role.alias("role"),
        render_turn(role, text).alias("rendered"),
        F.xxhash64(role, text).alias("source_hash"),
    )

    sort_keys = F.asc_nulls_last("turn"), "role", "rendered"
    preceding_window = preceding_rows_window(
        Window.partitionBy("conv_id", "part").orderBy(*sort_keys)
    )
    offset = len(BOS_TOKEN) + F.zeroifnull(
        F.sum(F.octet_length("rendered")).over(preceding_window)
    )
    turn_struct = F.struct("offset", "role", "rendered", "source_hash")
    grouped_df = (
        rendered_df.withColumn("offset", offset)
        .groupBy("conv_id", "part")
        .agg(F.sort_array(F.collect_list(turn_struct)).alias("turns"))
    )

    def validate_round_trip(formatted: Column) -> Column:
        hashes = F.transform(
            parse_conversation(formatted),
            lambda turn: F.xxhash64(turn["role"], turn["text"]),
        )
        error = F.raise_error(
            "a rendered conversation does not parse back to its turns"
        )
        return F.when(hashes == F.col("turns.source_hash"), formatted).otherwise(error)

    formatted = F.concat(F.lit(BOS_TOKEN), F.array_join("turns.rendered", ""))
    assistant_turns = F.filter("turns", lambda turn: turn["role"] == TRAINED_ROLE)
    return grouped_df.select(
        "conv_id",
        "part",
        bind(formatted, validate_round_trip).alias("formatted"),
        F.transform(assistant_turns, _loss_span).alias("loss_spans"),
    )


def audit_conversations(conversations_df: DataFrame) -> DataFrame:
    """Compute counts and checksums for auditing the output of `format_conversations`.

    `turns_sha256` covers role, newline, text and newline of every parsed turn. `loss_chars` and
    `loss_sha256` cover the unescaped text under the loss mask.
    """
    parsed_df = conversations_df.select(
        "conv_id",
        "formatted",
        parse_conversation(F.col("formatted")).alias("turns"),
        extract_loss_text(F.col("formatted"), F.col("loss_spans")).alias("masked"),
    )
    lines = F.transform(
        "turns", lambda t: F.concat_ws("\n", t["role"], t["text"], F.lit(""))
    )
    return parsed_df.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(lines, ""), 256).alias("turns_sha256"),
        F.length("masked").cast("long").alias("loss_chars"),
        F.sha2("masked", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
    )


def render_turn(role: Column, text: Column) -> Column:
    """Apply the chat template to a turn, with the minimum escaping needed to round-trip."""
    expected = F.array(F.struct(role.alias("role"), text.alias("text")))

    def try_render(escape: Callable[[Column], Column]) -> Column:
        rendered = _apply_template(escape(role), escape(text))
        return bind(rendered, lambda turn: F.when(_parse_turns(turn) == expected, turn))

    return F.coalesce(
        try_render(lambda content: content),
        try_render(_escape_control_strings),
        try_render(
            lambda content: _escape_control_strings(_escape_existing_entities(content))
        ),
    )


def parse_conversation(formatted: Column) -> Column:
    """Parse each turn's `role` and unescaped `text`, stopping at the first malformed turn."""
    body = F.when(
        formatted.startswith(BOS_TOKEN), F.substr(formatted, F.lit(len(BOS_TOKEN) + 1))
    )
    return _parse_turns(body.otherwise(""))


def extract_loss_text(formatted: Column, spans: Column) -> Column:
    """Extract, unescape and concatenate the text spans under the loss mask."""

    def extract_spans(data: Column) -> Column:
        segments = F.transform(
            spans, lambda span: F.substr(data, span["start"] + 1, span["length"])
        )
        return F.transform(segments, lambda segment: _unescape(segment.cast("string")))

    return F.array_join(bind(formatted.cast("binary"), extract_spans), "")


def _apply_template(role: Column, text: Column) -> Column:
    prefix = F.concat(F.lit(_BEFORE_ROLE), role, F.lit(_AFTER_ROLE))
    suffix = F.lit(_AFTER_OTHER)
    for name, (opening, closing) in ROLE_DELIMITERS.items():
        prefix = F.when(role == name, opening).otherwise(prefix)
        suffix = F.when(role == name, closing).otherwise(suffix)
    return F.concat(prefix, text, suffix)


def _parse_turns(body: Column) -> Column:
    rules = [
        re.escape(opening) + _text_until_pattern(closing)
        for opening, closing in ROLE_DELIMITERS.values()
    ]
    rules.append(
        re.escape(_BEFORE_ROLE)
        + _text_until_pattern(_AFTER_ROLE)
        + _text_until_pattern(_AFTER_OTHER)
    )
    # \G anchors each turn to the end of the previous match.
    turns = F.regexp_extract_all(body, F.lit(rf"\G(?:{'|'.join(rules)})"), 0)
    return F.transform(turns, _parse_turn)


def _text_until_pattern(closing: str) -> str:
    """Build a regex matching through the next control string, which must be the one in `closing`."""
    control = closing.strip()
    before, _, after = map(re.escape, closing.partition(control))
    return rf"(?:[^<\[]++|(?!{_CONTROL_PATTERN})[<\[])*+(?<={before}){re.escape(control)}{after}"


def _parse_turn(turn: Column) -> Column:
    def strip_delimiters(prefix_length: Column | int, closing: str) -> Column:
        return F.substr(
            turn,
            F.lit(prefix_length) + 1,
            F.length(turn) - prefix_length - len(closing),
        )

    header = F.substring_index(turn, _AFTER_ROLE, 1)
    role = F.substr(header, F.lit(len(_BEFORE_ROLE) + 1))
    text = strip_delimiters(F.length(header) + len(_AFTER_ROLE), _AFTER_OTHER)
    for name, (opening, closing) in ROLE_DELIMITERS.items():
        role = F.when(turn.startswith(opening), name).otherwise(role)
        text = F.when(
            turn.startswith(opening), strip_delimiters(len(opening), closing)
        ).otherwise(text)
    return F.struct(_unescape(role).alias("role"), _unescape(text).alias("text"))


def _loss_span(turn: Column) -> Column:
    opening, closing = ROLE_DELIMITERS[TRAINED_ROLE]
    length = F.octet_length(turn["rendered"]) - len(opening) - len(closing)
    return F.struct(
        (turn["offset"] + len(opening)).alias("start"), length.alias("length")
    )


def _escape_control_strings(text: Column) -> Column:
    for first_char in sorted({control[0] for control in CONTROL_STRINGS}):
        text = F.regexp_replace(
            text, f"(?={_CONTROL_PATTERN}){re.escape(first_char)}", _ESCAPES[first_char]
        )
    return text


def _escape_existing_entities(text: Column) -> Column:
    return F.regexp_replace(text, f"(?={'|'.join(_ESCAPES.values())})&", _ESCAPES["&"])


def _unescape(text: Column) -> Column:
    for character, entity in _ESCAPES.items():
        text = F.replace(text, F.lit(entity), F.lit(character))
    return text
