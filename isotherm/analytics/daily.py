"""Daily, weekly and monthly analytics. Per-city window partitions hold one row per date."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from isotherm.functions.clock import date_of
from isotherm.functions.numbers import finite_or_null
from isotherm.operators.cities import country_or_unknown
from isotherm.operators.frames import drop_null_rows, with_columns_first
from isotherm.operators.gold import (
    valid_city_days,
    temperature_rollup_aggs,
    temperature_partial_aggs,
)
from isotherm.operators.quality import DEFAULT_RULES
from isotherm.operators.sequences import preceding_rows_window
from isotherm.schemas import OBSERVATION_KEY

COMPASS_POINTS = ("N", "NE", "E", "SE", "S", "SW", "W", "NW")


def report_date() -> Column:
    """Return the observation date, aliased as `report_date`."""
    return date_of("actual_weather_time").alias("report_date")


def compute_daily_anomalies(
    daily: DataFrame, baseline_days: int = 14, min_days: int = 7
) -> DataFrame:
    """Compare each city-day with the previous day, a trailing baseline and the record high."""
    city_window = Window.partitionBy("city").orderBy(F.unix_date("full_date"))
    baseline_window = city_window.rangeBetween(-baseline_days, -1)
    avg_temp = F.col("avg_temp")
    day_count = F.count("*").over(baseline_window)
    baseline = F.when(day_count >= min_days, F.avg(avg_temp).over(baseline_window))
    is_record_high = F.col("max_temp") > F.max("max_temp").over(
        preceding_rows_window(city_window)
    )
    return valid_city_days(daily).select(
        "city",
        "full_date",
        avg_temp,
        (avg_temp - F.max(avg_temp).over(city_window.rangeBetween(-1, -1))).alias(
            "day_change"
        ),
        day_count.alias("baseline_days"),
        baseline.alias("baseline_temp"),
        (avg_temp - baseline).alias("anomaly"),
        F.coalesce(is_record_high, F.lit(False)).alias("record_high"),
    )


def build_monthly_summary(daily: DataFrame) -> DataFrame:
    """Roll up the daily gold table by city and month, with the earliest date of each extreme."""
    warmest = F.min(F.struct(-F.col("max_temp"), "full_date"))
    coldest = F.min(F.struct("min_temp", "full_date"))
    return (
        valid_city_days(daily)
        .groupBy("city", "year", "month")
        .agg(
            F.count("*").alias("days"),
            F.sum("measurements_count").alias("measurements_count"),
            F.avg("avg_temp").alias("avg_temp"),
            F.max("max_temp").alias("max_temp"),
            F.min("min_temp").alias("min_temp"),
            warmest["full_date"].alias("warmest_date"),
            coldest["full_date"].alias("coldest_date"),
            F.count_if(F.col("min_temp") < 0).alias("frost_days"),
        )
    )


def fit_temperature_trends(daily: DataFrame, min_days: int = 3) -> DataFrame:
    """Fit a least-squares line to each city's daily averages, with slope in degrees per day."""
    city_window = Window.partitionBy("city")
    # Compute residuals per row: deriving the mean squared error from the variances would lose
    # half the significant digits when the fit is good.
    residual = (
        F.col("avg_temp") - F.col("intercept") - F.col("slope") * F.col("elapsed")
    )
    return (
        valid_city_days(daily)
        .withColumn(
            "elapsed", F.datediff("full_date", F.min("full_date").over(city_window))
        )
        .withColumns(
            {
                "slope": F.regr_slope("avg_temp", "elapsed").over(city_window),
                "intercept": F.regr_intercept("avg_temp", "elapsed").over(city_window),
            }
        )
        .groupBy("city")
        .agg(
            F.count("*").alias("days"),
            F.min("full_date").alias("first_date"),
            F.max("slope").alias("slope"),
            F.max("intercept").alias("intercept"),
            F.sqrt(F.avg(residual * residual)).alias("rmse"),
        )
        .filter(F.col("days") >= min_days)
    )


def rank_extreme_cities(readings: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the `top_n` warmest and coldest cities for each date.

    Spark applies the rank limit in each task before the shuffle, so no single task receives all
    cities for a date.
    """
    temperature = F.col("temperature")
    sort_key = F.when(F.col("kind") == "warmest", -temperature).otherwise(temperature)
    rank_window = Window.partitionBy("report_date", "kind").orderBy(sort_key, "city")
    return (
        readings.groupBy(report_date(), "city")
        .agg(
            F.max("temperature").alias("warmest"), F.min("temperature").alias("coldest")
        )
        .unpivot(["report_date", "city"], ["warmest", "coldest"], "kind", "temperature")
        .withColumn("place", F.row_number().over(rank_window))
        .filter(F.col("place") <= top_n)
        .select("report_date", "kind", "place", "city", "temperature")
    )


def find_frost_spells(silver: DataFrame, min_days: int = 3) -> DataFrame:
    """Find runs of consecutive dates on which a city has at least one valid sub-zero reading."""
    frost_readings = drop_null_rows(silver, *OBSERVATION_KEY).filter(
        DEFAULT_RULES.in_range() & (F.col("temperature") < 0)
    )
    city_window = Window.partitionBy("city").orderBy("report_date")
    # Gaps and islands: date minus row number is constant within a run of consecutive dates.
    spell_key = F.date_sub("report_date", F.row_number().over(city_window))
    return (
        frost_readings.groupBy("city", report_date())
        .agg(F.min("temperature").alias("min_temp"))
        .withColumn("spell", spell_key)
        .groupBy("city", "spell")
        .agg(
            F.min("report_date").alias("first_date"),
            F.max("report_date").alias("last_date"),
            F.count("*").cast("int").alias("days"),
            F.min("min_temp").alias("min_temp"),
        )
        .filter(F.col("days") >= min_days)
        .drop("spell")
    )


def aggregate_by_country_and_week(readings: DataFrame, cities: DataFrame) -> DataFrame:
    """Cube temperature statistics by country and week; `grain` labels the aggregation level."""
    date = date_of("actual_weather_time")
    grain = F.lit(["country_week", "country", "week", "total"])[F.grouping_id()]
    return (
        readings.groupBy("city", F.date_sub(date, F.weekday(date)).alias("week_start"))
        .agg(*temperature_partial_aggs())
        .join(cities.select("city", "country"), "city", "left")
        .withColumn("country", country_or_unknown())
        .cube("country", "week_start")
        .agg(
            grain.alias("grain"),
            F.count_distinct("city").alias("cities"),
            *temperature_rollup_aggs(),
        )
        .transform(with_columns_first, "grain")
    )


def aggregate_precipitation_and_wind(observations: DataFrame) -> DataFrame:
    """Aggregate daily rain, snow and wind per city.

    Expects one row per observation with all measurements. Precipitation values cover the past hour,
    so they are averaged within each clock hour before being summed. Negative and infinite values
    are treated as missing. Ties in wind direction are broken by `COMPASS_POINTS` order.
    """

    def valid_or_null(name: str) -> Column:
        return F.when(F.col(name) >= 0, finite_or_null(name))

    speed = valid_or_null("wind_speed")
    degrees = F.col("wind_deg")
    sector = F.when((speed > 0) & degrees.between(0, 360), F.round(degrees / 45) % 8)
    hourly = observations.groupBy(
        "city", report_date(), F.hour("actual_weather_time")
    ).agg(
        F.count("*").alias("observations"),
        *(
            F.avg(F.zeroifnull(valid_or_null(f"{kind}_1h"))).alias(kind)
            for kind in ("rain", "snow")
        ),
        F.sum(speed).alias("speed_sum"),
        F.count(speed).alias("speeds"),
        F.max(speed).alias("fastest"),
        *(
            F.count_if(sector == index).alias(name)
            for index, name in enumerate(COMPASS_POINTS)
        ),
    )
    counts = F.array(*map(F.sum, COMPASS_POINTS))
    prevailing_wind = F.lit(list(COMPASS_POINTS))[
        F.array_position(counts, F.array_max(counts)) - 1
    ]
    return hourly.groupBy("city", "report_date").agg(
        F.sum("observations").alias("observations"),
        F.count("*").alias("hours"),
        *(F.sum(kind).alias(f"{kind}_mm") for kind in ("rain", "snow")),
        F.try_divide(F.sum("speed_sum"), F.sum("speeds")).alias("avg_wind_speed"),
        F.max("fastest").alias("max_wind_speed"),
        F.when(F.array_max(counts) > 0, prevailing_wind).alias("prevailing_wind"),
    )
