"""Daily reports per forecast area."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skyledger.functions import weather
from skyledger.functions.clock import utc_day
from skyledger.plans.directory import with_area
from skyledger.plans.outputs.derive import critical_events, minute_averages
from skyledger.plans.readings import filter_valid_temperatures
from skyledger.rules import STANDARD_RULES, Rules

SEVERITY_COLUMNS = {
    "excessive_heat": weather.EXCESSIVE_HEAT,
    "heat_advisory": weather.HEAT_ADVISORY,
    "wind_chill_alert": weather.WIND_CHILL_ALERT,
    "extreme_cold_warning": weather.EXTREME_COLD_WARNING,
}


def alert_totals(
    readings: DataFrame, stations: DataFrame, rules: Rules = STANDARD_RULES
) -> DataFrame:
    """Count alerts by severity and distinct alerting stations per area-day, area and overall."""
    station_days = (
        critical_events(readings, rules)
        .groupBy("station_id", utc_day("timestamp").alias("utc_day"))
        .agg(
            *(
                F.count_if(F.col("severity") == label).alias(name)
                for name, label in SEVERITY_COLUMNS.items()
            )
        )
    )
    station_days = with_area(station_days, stations)
    severity_sums = [F.zeroifnull(F.sum(name)).alias(name) for name in SEVERITY_COLUMNS]

    # Aggregate each grain separately: rollup emits no grand total row when there are no alerts.
    def aggregate_at_grain(grain: str, *keys: str) -> DataFrame:
        counts = station_days.groupBy(*keys).agg(
            *severity_sums, F.count_distinct("station_id").alias("alerting_stations")
        )
        return counts.select(F.lit(grain).alias("grain"), "*")

    return (
        aggregate_at_grain("area_day", "area", "utc_day")
        .unionByName(aggregate_at_grain("area", "area"), allowMissingColumns=True)
        .unionByName(aggregate_at_grain("total"), allowMissingColumns=True)
    )


def rank_extreme_stations(
    readings: DataFrame, stations: DataFrame, top_n: int = 3
) -> DataFrame:
    """Return the `top_n` hottest and coldest stations per area and UTC day.

    Each station is ranked by its most extreme minute average, using the earliest minute on ties.
    Stations with no area in the directory are excluded.
    """
    avg_temp = F.col("avg_temperature")
    extreme_aggs = [
        F.min(F.struct(sort_key.alias("order"), "window_start", avg_temp)).withField(
            "board", F.lit(category)
        )
        for category, sort_key in (("hottest", -avg_temp), ("coldest", avg_temp))
    ]
    station_days = (
        minute_averages(filter_valid_temperatures(readings))
        .groupBy("station_id", utc_day("window_start").alias("utc_day"))
        .agg(F.array(*extreme_aggs).alias("entries"))
    )
    rank_window = Window.partitionBy("area", "utc_day", "board").orderBy(
        "order", "station_id"
    )
    return (
        station_days.join(stations.filter("area IS NOT NULL"), "station_id")
        .select("area", "utc_day", "station_id", F.inline("entries"))
        .withColumn("place", F.row_number().over(rank_window))
        .filter(F.col("place") <= top_n)
        .select(
            "area", "utc_day", "board", "place", "station_id", avg_temp, "window_start"
        )
    )
