"""Weather analytics queries that run against a dataset directory.

They use either the daily gold table or readings: the latest valid silver row per city and time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from isotherm.analytics import daily, hourly, places
from isotherm.operators.dedup import valid_readings
from isotherm.operators.gold import daily_stats
from isotherm.plans.backfills import extract_full_observations
from isotherm.plans.silver import union_silver_layouts
from isotherm.sources.dataset import Dataset


def hourly_gap_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample readings to an hourly series per city, filling gaps of up to six hours.

    Hours marked `filled` are linearly interpolated between the surrounding measured hours. Longer
    gaps are left unfilled so that outages remain visible in charts.
    """
    return hourly.interpolate_hourly_gaps(
        valid_readings(Dataset(spark, data_dir).silver_stream())
    )


def rolling_day_temperature(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute trailing 24-hour temperature statistics for each city and hour.

    Each window spans a full day, which removes the diurnal cycle from the trend. `hours` is the
    number of hours in the window that have readings.
    """
    return hourly.compute_rolling_temperature(
        valid_readings(Dataset(spark, data_dir).silver_stream())
    )


def local_hour_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each city's diurnal temperature profile by local hour.

    `departure` is the hour's mean minus the city's overall mean. Cities without a UTC offset are
    excluded.
    """
    dataset = Dataset(spark, data_dir)
    return hourly.compute_diurnal_profile(
        valid_readings(dataset.silver_stream()), dataset.cities()
    )


def sky_condition_durations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each sky condition's duration per city, weighted by time rather than poll count.

    An observation lasts until the city's next one, capped at one hour so that an outage is not
    attributed to the preceding condition. Conditions are trimmed and lowercased before grouping.
    """
    return hourly.compute_sky_durations(Dataset(spark, data_dir).silver_stream())


def daily_anomaly_vs_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each city-day with the previous day, a 14-day baseline and the record high.

    The baseline and `anomaly` are null unless at least 7 of the preceding 14 days have data.
    `record_high` flags a daily maximum that exceeds all of the city's earlier ones.
    """
    return daily.compute_daily_anomalies(
        daily_stats(Dataset(spark, data_dir).silver_legacy())
    )


def monthly_climate_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up the daily gold table into a monthly summary per city.

    Days are weighted equally in the mean. Includes the earliest date of each monthly extreme and
    the number of frost days. Use `days` to identify incomplete months.
    """
    return daily.build_monthly_summary(
        daily_stats(Dataset(spark, data_dir).silver_legacy())
    )


def city_temperature_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a linear trend to each city's daily average temperatures.

    `slope` is in degrees per day, `intercept` is the fitted value on the city's first date, and
    `rmse` is the root mean squared error. Cities with fewer than three days are excluded.
    """
    return daily.fit_temperature_trends(
        daily_stats(Dataset(spark, data_dir).silver_legacy())
    )


def daily_extreme_cities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten warmest and ten coldest cities for each day.

    Cities are ranked by their highest or lowest valid reading, with ties broken by name. `kind`
    identifies the ranking a row belongs to.
    """
    return daily.rank_extreme_cities(
        valid_readings(Dataset(spark, data_dir).silver_stream())
    )


def frost_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find runs of three or more consecutive frost days per city across both silver tables.

    A frost day has a valid sub-zero temperature in either table. A day with no rows ends the run,
    since its temperature is unknown.
    """
    dataset = Dataset(spark, data_dir)
    return daily.find_frost_spells(
        union_silver_layouts(dataset.silver_stream(), dataset.silver_legacy())
    )


def country_week_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate readings by country and week, with subtotals and a grand total.

    `grain` labels the aggregation level. Weeks start on Monday, and cities without a country are
    grouped under "unknown". `cities` is a distinct count, so it is not additive across levels.
    """
    dataset = Dataset(spark, data_dir)
    return daily.aggregate_by_country_and_week(
        valid_readings(dataset.silver_stream()), dataset.cities()
    )


def neighbour_temperature_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each city's daily mean with those of cities within 50 km to detect biased sensors.

    Returns one row per city and date for cities with valid coordinates. A row is `suspect` if it
    deviates by more than five degrees from the median of at least three neighbours.
    """
    dataset = Dataset(spark, data_dir)
    return places.compare_with_neighbours(
        valid_readings(dataset.silver_stream()), dataset.cities()
    )


def thermometer_level_shifts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect the date on which each city's temperature shifted relative to its neighbours.

    Returns one row per city that has three or more neighbours on at least six days, with its mean
    deviation before `shift_date` and from that date onwards. `shifted` is true if the two means
    differ by more than three degrees.
    """
    return places.detect_level_shifts(neighbour_temperature_check(spark, data_dir))


def frost_regions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster each day's sub-zero cities into connected regions.

    Sub-zero cities within 50 km of each other share a region, and membership is transitive. Returns
    one row per date and city. Each region is named after the city whose name sorts first.
    """
    dataset = Dataset(spark, data_dir)
    return places.cluster_frozen_regions(
        valid_readings(dataset.silver_stream()), dataset.cities()
    )


def daily_precipitation_and_wind(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily rain, snow and prevailing wind per city from the topic's full measurements.

    Returns one row per city and date. Hours without observations do not contribute to the totals,
    and readings with zero wind speed have no direction.
    """
    return daily.aggregate_precipitation_and_wind(
        extract_full_observations(Dataset(spark, data_dir).topic().read())
    )


def temperature_map_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Interpolate daily mean temperatures onto a quarter-degree grid for mapping.

    Returns one row per date and grid point within 50 km of a reporting city, using inverse distance
    weighting. `nearest_km` is the distance to the nearest contributing city.
    """
    dataset = Dataset(spark, data_dir)
    return places.interpolate_temperature_grid(
        valid_readings(dataset.silver_stream()), dataset.cities()
    )
