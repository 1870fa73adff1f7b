"""Silver purge and retention jobs are idempotent and safe to retry after an interruption."""

import pytest

from isotherm.plans import upkeep
from isotherm.plans.gold import catch_up_hourly, refresh_hourly
from isotherm.sinks import lake
from isotherm.sinks.sealing import SealedSilver
from isotherm.sinks.table import Table
from tests.faults import stopped_at
from tests.samples import time_at, list_data_files, silver, silver_row, values

ROWS = [
    silver_row(temp=1.0),
    *[silver_row(temp=280.0, ingested_at=time_at(5))] * 2,
    silver_row(time=time_at(days=1), humidity=None),
    silver_row(time=time_at(days=2), temp=3.0),
]


@pytest.fixture(params=["plain", "sealed"])
def tables(spark, tmp_path, request):
    silver_table = SealedSilver(
        lake.stream_silver_table(spark, str(tmp_path / "silver"))
    )
    silver_table.live.append(silver(spark, *ROWS))
    if request.param == "sealed":
        silver_table.seal()
    gold_table = lake.hourly_gold_table(spark, str(tmp_path / "gold"))
    refresh_hourly(silver_table.read(), gold_table)
    return silver_table, gold_table


def test_purge_quarantines_each_bad_row_once_and_corrects_gold(spark, tables, tmp_path):
    (silver_table, gold_table), quarantine_table = tables, upkeep.purged_table(
        spark, str(tmp_path / "bad")
    )
    with stopped_at(Table, "remove_where"):
        upkeep.purge_bad_rows(silver_table, quarantine_table, gold_table)
    upkeep.purge_bad_rows(silver_table, quarantine_table, gold_table)
    files_before_rerun = list_data_files(tmp_path)
    upkeep.purge_bad_rows(silver_table, quarantine_table, gold_table)

    assert list_data_files(tmp_path) == files_before_rerun
    assert values(quarantine_table.read(), "temperature") == [5.0, 280.0, 280.0]
    assert (
        values(silver_table.read(), "temperature")
        == values(gold_table.read(), "avg_temp")
        == [1.0, 3.0]
    )
    assert not (tmp_path / "gold/report_date=2024-03-05").exists()


def test_gold_refresh_preserves_dates_expired_from_silver(tables):
    silver_table, gold_table = tables
    with stopped_at(Table, "remove_where"):
        upkeep.expire_observations(silver_table, gold_table, days=2)
    upkeep.expire_observations(silver_table, gold_table, days=2)
    refresh_hourly(silver_table.read(), gold_table)
    catch_up_hourly(silver_table.read(), gold_table)

    assert values(silver_table.read(), "day") == [5, 6]
    assert values(gold_table.read(), "avg_temp") == [3.0, 5.0, 280.0]
