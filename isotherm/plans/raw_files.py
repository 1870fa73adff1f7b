"""Batch pipeline: land responses as JSON documents, validate each run, and route it by verdict."""

from __future__ import annotations

import logging
from collections import Counter

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from isotherm.functions.clock import date_parts, stamp, utc_now
from isotherm.functions.text import pretty_print_json
from isotherm.operators.dedup import deduplicate_by_max
from isotherm.operators.documents import (
    filter_json_objects,
    observation_columns,
    with_parsed_document,
)
from isotherm.operators.frames import union_by_name
from isotherm.operators.quality import (
    DEFAULT_RULES,
    EMPTY,
    FAILED,
    PASSED,
    QualityRules,
    validate_batches,
)
from isotherm.plans.gold import DailyRefreshResult, catch_up_daily, refresh_daily
from isotherm.sinks.landing import (
    ARCHIVE,
    OBJECT_KEY,
    QUARANTINE,
    RAW,
    RUN_INTERVAL,
    LandingZone,
    with_run,
)
from isotherm.sinks.table import Table
from isotherm.sources.inbox import Inbox
from isotherm.workspace import materialize

log = logging.getLogger(__name__)

RECOVERED = "recovered"

_AREA_BY_VERDICT = {PASSED: ARCHIVE, FAILED: QUARANTINE}
_VERDICTS_BY_SEVERITY = (EMPTY, PASSED, FAILED)


def is_document_key() -> Column:
    """Whether `object_key` is raw/NAME.json with no slash in NAME. Other objects are not read."""
    return F.col("object_key").rlike(rf"\A{RAW}/[^/]*\.json\z")


def with_observation(objects: DataFrame) -> DataFrame:
    """Add the parsed silver columns and a `readable` flag, true if the body is a JSON object."""
    return (
        with_parsed_document(objects, "body")
        .withColumns(observation_columns("observation_time"))
        .withColumn("readable", F.isnotnull("document"))
        .withColumns(date_parts("observation_time"))
        .drop("document")
    )


def land_responses(responses: DataFrame, zone: LandingZone) -> None:
    """Write responses to the landing zone as pretty-printed JSON, keyed by city and fetch second.

    HTTP errors and bodies that are not JSON objects are skipped. Responses are deduplicated by
    object key, keeping the latest to match overwrite semantics.
    """
    valid_df = filter_json_objects(
        responses.filter(~F.col("http_status").between(400, 599)), "body"
    )
    key = F.format_string(
        f"{RAW}/weather_%s_%s.json", "requested_city", stamp("fetched_at")
    )
    latest_df = deduplicate_by_max(
        valid_df.withColumn("object_key", key),
        ["object_key"],
        ["fetched_at", "response_id", "body"],
        (F.count("*") - 1).alias("replaced"),
    )
    documents = latest_df.withColumn("body", pretty_print_json("body"))
    zone.land(documents.withColumnRenamed("fetched_at", "landed_at"))


def process_runs(
    zone: LandingZone,
    silver: Table,
    rules: QualityRules = DEFAULT_RULES,
    closed_only: bool = False,
) -> dict[str, str]:
    """Validate all pending runs in the raw area and return the verdict for each.

    Passing runs are appended to silver and archived, failing runs are quarantined in full, and
    runs without documents stay in place. Verdicts depend only on the data: a job failure raises
    and leaves the remaining work for a retry, which does not append duplicates. With
    `closed_only`, the current half-hour window is skipped because it is still open.
    """
    raw = zone.area(RAW)
    raw.resume()
    pending_df = raw.read()
    files = pending_df.inputFiles()
    if not files:
        return {}
    if closed_only:
        pending_df = pending_df.filter(
            F.col("run_start") + F.expr(f"INTERVAL {RUN_INTERVAL}") <= utc_now()
        )

    parsed_df = materialize(with_observation(pending_df).drop("body"))
    verdicts = _record_verdicts(
        zone, validate_batches(parsed_df, "run", rules, is_document_key())
    )
    passed_runs = [run for run, verdict in verdicts.items() if verdict == PASSED]
    if passed_runs:
        accepted_df = parsed_df.filter(
            is_document_key() & F.col("run").isin(passed_runs)
        )
        silver.append_missing(accepted_df, OBJECT_KEY, growing="run")
    zone.move_runs(
        files,
        {
            run: _AREA_BY_VERDICT[v]
            for run, v in verdicts.items()
            if v in _AREA_BY_VERDICT
        },
    )
    log.info("runs in %s: %s", zone.root, dict(Counter(verdicts.values())))
    return verdicts


def import_inbox(
    inbox: Inbox, zone: LandingZone, silver: Table, closed_only: bool = False
) -> DataFrame:
    """Validate inbox files by run, and move out the files of runs that passed or failed.

    Returns one row per run, with its verdict and the counts this call added to silver, the archive
    and quarantine. Files are moved out last, so an interrupted import is safe to retry.
    """
    inbox_df = with_run(inbox.read())

    def read_routed_keys() -> DataFrame:
        area_dfs = (
            zone.area(area)
            .read_touched(inbox_df)
            .select(*OBJECT_KEY, F.lit(area).alias("area"))
            for area in (ARCHIVE, QUARANTINE)
        )
        return union_by_name(*area_dfs)

    previously_routed_df = materialize(
        read_routed_keys().withColumnRenamed("area", "earlier_area")
    )
    zone.land(inbox_df)
    process_runs(zone, silver, closed_only=closed_only)
    routed_df = inbox_df.drop("body").join(read_routed_keys(), list(OBJECT_KEY), "left")
    routed_df = materialize(
        routed_df.join(previously_routed_df, list(OBJECT_KEY), "left")
    )
    inbox.move_out(routed_df.filter(F.isnotnull("area")), zone.originals)

    def is_newly_routed_to(area: str) -> Column:
        return (F.col("area") == area) & F.isnull("earlier_area")

    verdict = F.when(F.max("area") == QUARANTINE, FAILED).when(
        F.max("area") == ARCHIVE, PASSED
    )
    return routed_df.groupBy("run_start").agg(
        F.count("*").alias("files_found"),
        F.count_if(is_document_key()).alias("files_read"),
        verdict.when(F.count_if(is_document_key()) == 0, EMPTY).alias("verdict"),
        F.count_if(is_newly_routed_to(ARCHIVE) & is_document_key()).alias(
            "silver_rows"
        ),
        F.count_if(is_newly_routed_to(ARCHIVE)).alias("archived"),
        F.count_if(is_newly_routed_to(QUARANTINE)).alias("quarantined"),
    )


def run_batch_path(
    zone: LandingZone,
    silver: Table,
    gold: Table,
    closed_only: bool = False,
    incremental: bool = False,
) -> DailyRefreshResult:
    """Append passing runs to silver, then rebuild daily gold. The job is idempotent.

    With `incremental`, only dates with new rows are re-aggregated.
    """
    process_runs(zone, silver, closed_only=closed_only)
    refresh = catch_up_daily if incremental else refresh_daily
    return refresh(silver.read(), gold)


def _record_verdicts(zone: LandingZone, verdicts_df: DataFrame) -> dict[str, str]:
    """Log new validation results and return the most severe verdict ever recorded for each run.

    History matters because, after an interrupted move, the remaining files of a failed run might
    pass on their own. There is only one result row per half hour, so collecting them is safe.
    """
    current = verdicts_df.toArrow()
    history_df = zone.verdicts.read().filter(
        F.col("run").isin(current["run"].to_pylist())
    )
    logged_rows = [row.asDict() for row in history_df.collect()]
    if new_rows := [row for row in current.to_pylist() if row not in logged_rows]:
        zone.verdicts.append(
            zone.spark.createDataFrame(pa.Table.from_pylist(new_rows, current.schema))
        )
    by_severity = sorted(
        logged_rows + new_rows,
        key=lambda row: _VERDICTS_BY_SEVERITY.index(row["verdict"]),
    )
    return {row["run"]: row["verdict"] for row in by_severity}


def recover_quarantined(
    zone: LandingZone, silver: Table, rules: QualityRules = DEFAULT_RULES
) -> DataFrame:
    """Revalidate quarantined documents individually and return each with its `outcome`.

    Valid documents, quarantined only because another in their run failed, are written to silver
    and the archive. They are removed from quarantine last, so an interrupted call is safe to retry.
    """
    quarantine = zone.area(QUARANTINE)
    quarantine.resume()
    outcome = (
        F.when(~F.col("readable"), "unreadable")
        .when(rules.has_null(), "null_field")
        .when(rules.out_of_range(), "out_of_range")
        .otherwise(RECOVERED)
    )
    documents = with_observation(quarantine.read().filter(is_document_key()))
    outcomes_df = materialize(documents.withColumn("outcome", outcome))
    recovered_df = outcomes_df.filter(F.col("outcome") == RECOVERED)
    silver.append_missing(recovered_df, OBJECT_KEY)
    zone.area(ARCHIVE).append_missing(recovered_df, OBJECT_KEY)
    quarantine.remove(recovered_df, OBJECT_KEY)
    return outcomes_df
