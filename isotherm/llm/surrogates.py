"""Pseudonymize personal data with keyed, realistic surrogates, using only DataFrame functions.

Placeholders such as "[EMAIL]" teach a model to generate placeholders and make entities
indistinguishable. Instead, each entity gets a surrogate of the same type, script, gender and
format. The surrogate is consistent across the corpus and unique to that entity.

The corpus is scanned once for mentions. Surrogates are then sampled for the distinct entities and
resampled on collision. Only documents that contain a mention are rewritten.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from isotherm.llm import entities
from isotherm.llm.entities import (
    NAME_WORD,
    PARTICLES,
    REGEX_ENTITY_TYPES,
    SURNAME,
    TITLES,
    SurrogateSampler,
    EntityType,
)
from isotherm.llm.steps import row_key, materialize
from isotherm.operators.frames import union_by_name
from isotherm.operators.lookup import lookup_join, temp_column_name

_ATTEMPTS_PER_SLACK_LEVEL = 4
_MAX_ATTEMPTS = 40


def replace_with_surrogates(
    docs: DataFrame,
    secret: str,
    given_names: Mapping[object, str] = entities.GIVEN_NAMES,
) -> DataFrame:
    """Replace personal data in `text` and add the number of replaced mentions as `n_replaced`.

    Detects email, IP and MAC addresses, phone, card, bank account and social security numbers,
    access keys, password assignments, and names. A name is up to four capitalized words that follow
    a title or begin with a listed given name; those words are also replaced where they appear alone
    in the same document. `given_names` holds one space-separated list per script and gender, and a
    word on none of the lists is treated as a surname. The compressed and expanded forms of an IPv6
    address are treated as different entities.

    Texts without mentions, including null and empty ones, are unchanged, and long texts are not
    truncated. Duplicate rows get the same result, and ids may be null or duplicated. Other columns
    are preserved, but an existing `n_replaced` is overwritten. Empty input returns no rows.
    """
    if not secret:
        raise ValueError("surrogates need a secret, or anyone could trace them back")
    given_name_type = entities.build_given_name_type(given_names)
    kinds = (*REGEX_ENTITY_TYPES, given_name_type, SURNAME)
    mentions = materialize(_extract_mentions(docs, given_name_type, kinds))
    surrogates = _assign_surrogates(
        materialize(mentions.select("kind", "value").distinct()),
        given_name_type,
        kinds,
        secret,
    )

    entity_key = F.struct("kind", "value")
    surrogate_lookup = surrogates.select(entity_key.alias("key"), "surrogate")
    joined = lookup_join(
        mentions, entity_key, surrogate_lookup, "drawn", spread_by=F.col("key")
    )
    formatted = _dispatch_by_kind(
        kinds, lambda kind: kind.write(F.col("rest"), F.col("drawn.surrogate"))
    )
    replacement = F.struct(F.concat("lead", "rest"), F.concat("lead", formatted))
    replacements = joined.groupBy("key").agg(
        F.map_from_entries(F.collect_set(replacement)).alias("swaps")
    )

    temp_column = temp_column_name()
    replacement_map = F.col(temp_column)["swaps"]
    pattern = F.lit(
        _whole_word_pattern(*(kind.pattern for kind in REGEX_ENTITY_TYPES), NAME_WORD)
    )
    matches = F.regexp_extract_all("text", pattern, 0)
    segments = F.zip_with(
        F.split("text", pattern),
        matches,
        lambda gap, mention: F.concat_ws(
            "", gap, F.coalesce(replacement_map[mention], mention)
        ),
    )
    n_replaced = F.size(
        F.filter(matches, lambda mention: replacement_map[mention].isNotNull())
    )
    output_columns = {
        "text": F.when(replacement_map.isNull(), F.col("text")).otherwise(
            F.array_join(segments, "")
        ),
        "n_replaced": F.when(replacement_map.isNull(), 0)
        .otherwise(n_replaced)
        .cast("long"),
    }
    return (
        lookup_join(docs, row_key(), materialize(replacements), temp_column)
        .withColumns(output_columns)
        .drop(temp_column)
    )


def _extract_mentions(
    docs: DataFrame, given_name_type: EntityType, kinds: Sequence[EntityType]
) -> DataFrame:
    """Return each document's distinct mentions as `key`, `kind`, `lead`, `rest` and `value`."""
    particles = rf"(?:{PARTICLES} ){{0,2}}"
    # A word that only repeats the given name is not treated as a surname.
    name_start = (
        rf"(?:{TITLES} |(?=({given_name_type.pattern}) {particles}(?!\1\b)\p{{Lu}}))"
    )
    name_part = (
        rf"(?:\p{{Lu}}\. ){{0,2}}{particles}(?!{TITLES} )"
        rf"(?:\p{{Lu}}['’])?{NAME_WORD}(?:-{NAME_WORD})?"
    )
    full_name = rf"{name_start}({name_part}(?: {name_part}){{0,3}})"
    # A first-letter lookahead rejects most positions more cheaply than the word-boundary check.
    full_name_pattern = F.lit(rf"(?=[\p{{Lu}}п]){_whole_word_pattern(full_name)}")
    names = F.array_join(F.regexp_extract_all("text", full_name_pattern, 2), " ")
    entity_pattern = F.lit(
        _whole_word_pattern(*(kind.pattern for kind in REGEX_ENTITY_TYPES))
    )
    distinct_mentions = F.array_union(
        F.regexp_extract_all("text", entity_pattern, 0),
        F.regexp_extract_all(names, F.lit(NAME_WORD), 0),
    )
    mention = F.col("mention")
    kind = F.coalesce(
        *(F.when(mention.rlike(f"^(?:{k.pattern})$"), k.name) for k in kinds)
    )
    return (
        docs.select(
            row_key().alias("key"), F.explode(distinct_mentions).alias("mention")
        )
        .withColumn("kind", kind)
        .withColumn(
            "lead",
            _dispatch_by_kind(
                kinds, lambda k: F.regexp_extract(mention, f"^{k.lead}", 0)
            ),
        )
        .withColumn("rest", F.substr(mention, F.length("lead") + 1))
        .withColumn("value", _dispatch_by_kind(kinds, lambda k: k.value(F.col("rest"))))
        .drop("mention")
    )


def _assign_surrogates(
    unassigned: DataFrame,
    given_name_type: EntityType,
    kinds: Sequence[EntityType],
    secret: str,
) -> DataFrame:
    """Assign each (`kind`, `value`) a `surrogate` that is not another entity's value or surrogate.

    On a collision, the smallest value keeps the surrogate and the others are resampled. Given names
    are permuted within their lists, so they are the only kind whose surrogates are also real values.
    """
    real_values = unassigned.filter(
        F.col("kind") != given_name_type.name
    ).withColumnRenamed("value", "surrogate")
    matches_given_name = F.initcap("surrogate").rlike(
        f"^(?:{given_name_type.pattern})$"
    )
    assigned: list[DataFrame] = []
    for attempt in range(_MAX_ATTEMPTS):
        sampler = SurrogateSampler(
            secret, attempt, slack=attempt // _ATTEMPTS_PER_SLACK_LEVEL
        )
        candidate = _dispatch_by_kind(
            kinds, lambda kind: kind.surrogate(F.col("value"), sampler)
        )
        accepted = (
            unassigned.withColumn("surrogate", candidate)
            .groupBy("kind", "surrogate")
            .agg(F.min("value").alias("value"))
            .filter((F.col("kind") != SURNAME.name) | ~matches_given_name)
            .join(
                union_by_name(real_values, *assigned),
                ["kind", "surrogate"],
                "left_anti",
            )
        )
        assigned.append(materialize(accepted))
        unassigned = materialize(
            unassigned.join(assigned[-1], ["kind", "value"], "left_anti")
        )
        if unassigned.isEmpty():
            return union_by_name(*assigned)
    raise RuntimeError(
        "the corpus has so many entities of one kind that no surrogates are left"
    )


def _dispatch_by_kind(
    kinds: Sequence[EntityType], build_expression: Callable[[EntityType], Column]
) -> Column:
    return F.coalesce(
        *(F.when(F.col("kind") == kind.name, build_expression(kind)) for kind in kinds)
    )


def _whole_word_pattern(*patterns: str) -> str:
    return f"{entities.WORD_START}(?:{'|'.join(patterns)}){entities.WORD_END}"
