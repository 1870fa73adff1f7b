"""Dashboard summary metrics, trend tables and listing, computed from daily gold."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from isotherm.operators.frames import drop_null_rows
from isotherm.operators.gold import valid_city_days, with_full_date
from isotherm.operators.ranking import with_position

DEFAULT_CHART_CITY_COUNT = 5


def summary_metrics(daily: DataFrame) -> DataFrame:
    """Return one row with the city count, mean of the daily averages and total measurements.

    Returns no rows if the input is empty.
    """
    mean = F.avg("avg_temp")
    label = F.when(mean.isNotNull(), F.format_string("%.2f °C", F.round(mean, 2)))
    metrics = daily.agg(
        F.count_distinct("city").alias("total_cities"),
        mean.alias("avg_global_temp"),
        label.alias("avg_global_label"),
        F.sum("measurements_count").alias("total_measurements"),
    )
    return drop_null_rows(metrics, "total_measurements")


def rank_by_recency(daily: DataFrame) -> DataFrame:
    """Return daily gold with `full_date`, newest first. Rows with equal dates tie on `position`."""
    return with_position(with_full_date(daily), "full_date").orderBy("position", "city")


def listing_with_metrics(daily: DataFrame) -> DataFrame:
    """Return the `rank_by_recency` listing with `summary_metrics` repeated on every row."""
    metrics = summary_metrics(daily).select(F.struct("*")).scalar()
    listing = with_position(with_full_date(daily), "full_date").withColumn(
        "figures", metrics
    )
    return listing.select("*", "figures.*").drop("figures").orderBy("position", "city")


def trend_table(daily: DataFrame, cities: Sequence[str]) -> DataFrame:
    """Pivot daily gold to one row per date, with the averages of `cities` in `avg_temp_1`, etc.

    Raises at evaluation time if gold has duplicate rows for one of these cities on a date.

    Each date's values are kept in one array until after the sort. `pivot` would carry a column per
    city through every step, and with thousands of cities planning takes far longer than execution.
    """
    indices = range(len(cities))
    city_lookup_df = daily.sparkSession.createDataFrame(
        pa.table(
            {
                "city": pa.array(cities, pa.string()),
                "place": pa.array(indices, pa.int32()),
            }
        )
    )
    duplicate_error = F.raise_error(
        "daily gold has several rows for one charted city and date"
    )
    cell_value = F.when(F.count("place") > 1, duplicate_error).otherwise(
        F.max("avg_temp")
    )
    entries = F.collect_list(F.when(F.isnotnull("place"), F.struct("place", "cell")))
    index_array = F.sequence(F.lit(0), F.lit(len(cities)))
    values_by_index = F.map_zip_with(
        F.map_from_arrays(index_array, index_array),
        F.map_from_entries(entries),
        lambda index, _, value: value,
    )
    return (
        _dated_city_rows(daily)
        .join(city_lookup_df, "city", "left")
        .groupBy("full_date", "place")
        .agg(cell_value.alias("cell"))
        .groupBy("full_date")
        .agg(F.map_values(values_by_index).alias("cells"))
        .orderBy("full_date")
        .selectExpr(
            "full_date",
            *(f"cells[{index}] AS avg_temp_{index + 1}" for index in indices),
        )
    )


def top_cities_trend(
    daily: DataFrame, city_count: int = DEFAULT_CHART_CITY_COUNT
) -> DataFrame:
    """Return `trend_table` for the top cities by measurement count, named in `city_1`, etc."""
    totals = (
        _dated_city_rows(daily)
        .groupBy("city")
        .agg(F.sum("measurements_count").alias("total"))
    )
    cities = [
        row.city for row in totals.orderBy(F.desc("total"), "city").take(city_count)
    ]
    ranks = range(1, city_count + 1)
    city_by_rank = dict(zip(ranks, cities))
    return trend_table(daily, cities).select(
        "full_date",
        *(F.lit(city_by_rank.get(n)).cast("string").alias(f"city_{n}") for n in ranks),
        *(
            (
                f"avg_temp_{n}"
                if n in city_by_rank
                else F.lit(None).cast("double").alias(f"avg_temp_{n}")
            )
            for n in ranks
        ),
    )


def all_cities_trend(
    daily: DataFrame, cities: Sequence[str] | None = None
) -> DataFrame:
    """Return `trend_table` with a column named after each of `cities` (all cities by default).

    Spark's planning time grows by about a second per thousand columns. With tens of thousands of
    cities, paginate `cities` or use `trend_lines`.
    """
    if cities is None:
        cities_df = (
            drop_null_rows(daily, "city").select("city").distinct().orderBy("city")
        )
        cities = [row.city for row in cities_df.collect()]
    return trend_table(daily, cities).toDF(
        *_disambiguate_column_names(["full_date", *cities])
    )


def trend_lines(daily: DataFrame) -> DataFrame:
    """Return one row per city with its time series sorted by date. Scales to any number of cities.

    Each series has at most one point per calendar day, regardless of the city's measurement count.
    """
    points = F.sort_array(F.collect_list(F.struct("full_date", "avg_temp")))
    return (
        valid_city_days(daily)
        .groupBy("city")
        .agg(points["full_date"].alias("dates"), points["avg_temp"].alias("avg_temps"))
    )


def _dated_city_rows(daily: DataFrame) -> DataFrame:
    return drop_null_rows(with_full_date(daily), "city", "full_date")


def _disambiguate_column_names(names: Iterable[str]) -> list[str]:
    """Suffix duplicate names. Columns ignore case, so "lviv" after "Lviv" becomes "lviv (2)"."""
    used_names: dict[str, str] = {}
    for name in names:
        candidate, suffix = name, 1
        while candidate.casefold() in used_names:
            suffix += 1
            candidate = f"{name} ({suffix})"
        used_names[candidate.casefold()] = candidate
    return list(used_names.values())
