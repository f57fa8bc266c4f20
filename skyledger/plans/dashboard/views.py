"""Transformations that derive the dashboard datasets from the four outputs.

Ranked tables store their order in `sort_position`, with tied rows sharing a value. Pagination is
a filter on that column, so no view needs a global sort.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.functions import display
from skyledger.functions.clock import (
    HOUR,
    coerce_to_timestamp,
    to_micros,
    to_local_time,
)
from skyledger.operators.joins import lookup_join
from skyledger.operators.ranking import with_sort_position

COUNTS_PER_BAND = 1024


def with_local_times(df: DataFrame, zone: str, *time_cols: str) -> DataFrame:
    """Add `<name>_local`, the local time in the IANA `zone`, for each of `time_cols` in `df`.

    Strings and timestamps without a time zone are treated as UTC. Invalid ISO-8601 strings
    become null.
    """
    dtypes = dict(df.dtypes)
    parsed = {
        name: coerce_to_timestamp(name, dtypes[name])
        for name in time_cols
        if name in dtypes
    }
    return df.withColumns(
        {f"{name}_local": to_local_time(ts, zone) for name, ts in parsed.items()}
    )


def rank_by_recency(df: DataFrame, time_col: str) -> DataFrame:
    """Rank rows by `time_col`, newest first."""
    return with_sort_position(df, -F.unix_micros(time_col), to_micros(HOUR))


def rank_by_critical_readings(attention: DataFrame) -> DataFrame:
    """Rank stations by out-of-range reading count, ascending, so the worst comes last."""
    return with_sort_position(attention, F.col("critical_readings"), COUNTS_PER_BAND)


def with_deviations(alerts: DataFrame, latest_baselines: DataFrame) -> DataFrame:
    """Add the station's latest stored baseline, and the deviations from it, to each alert.

    The latest baseline is used regardless of the alert's age.
    """
    baseline_means = latest_baselines.select(
        "station_id", "avg_temperature_7d", "avg_humidity_7d"
    )
    return lookup_join(alerts, baseline_means, ["station_id"]).withColumns(
        {
            "temp_vs_7d": F.col("temperature") - F.col("avg_temperature_7d"),
            "humidity_vs_7d": F.col("humidity") - F.col("avg_humidity_7d"),
        }
    )


def timeline(alerts: DataFrame, zone: str) -> DataFrame:
    """Return alerts with local timestamps. A timezone-naive `timestamp` is treated as local."""
    if dict(alerts.dtypes)["timestamp"] == "timestamp_ntz":
        localized = alerts.withColumn("timestamp_local", F.col("timestamp"))
    else:
        localized = with_local_times(alerts, zone, "timestamp")
    return localized.dropna(subset="timestamp_local").drop(
        "latitude", "longitude", "heat_index_c"
    )


def map_points(averages: DataFrame) -> DataFrame:
    """Return one map point per geocoded station-minute, coloured by mean temperature."""
    return (
        _filter_geocoded(averages)
        .select(
            "station_id",
            "window_start",
            F.array("longitude", "latitude").alias("lon_lat"),
            "avg_temperature",
            "avg_humidity",
            display.clamp_to_color_scale("avg_temperature").alias("temp_color"),
        )
        .withColumn("fill_color", display.fill_color("temp_color"))
    )


def compute_map_centroid(averages: DataFrame) -> DataFrame:
    """Average the map points' coordinates, which weights each station by its minute count."""
    return _filter_geocoded(averages).agg(
        F.avg("latitude").alias("latitude"),
        F.avg("longitude").alias("longitude"),
        F.count("*").alias("points"),
    )


def cards(averages: DataFrame, alerts: DataFrame) -> DataFrame:
    """Build exactly four cards: hottest, coldest and most humid station-minute, and alert count."""
    alert_total = alerts.agg(F.count("*").alias("alert_count"))
    return build_summary_cards(
        averages.unionByName(alert_total, allowMissingColumns=True)
    )


def build_summary_cards(averages: DataFrame) -> DataFrame:
    """Build the `cards` rows in one pass over minute averages that include `alert_count`."""
    alerts_card = F.struct(
        F.lit(4).alias("card"),
        F.lit("Active alerts").alias("label"),
        F.zeroifnull(F.sum("alert_count")).cast("string").alias("value"),
        F.lit("stations crossing thresholds").alias("detail"),
    )
    all_cards = F.array(
        _extreme_value_card(
            1, "Hottest station", "avg_temperature", "°C", highest=True
        ),
        _extreme_value_card(
            2, "Coldest station", "avg_temperature", "°C", highest=False
        ),
        _extreme_value_card(3, "Highest humidity", "avg_humidity", "%", highest=True),
        alerts_card,
    )
    return averages.agg(all_cards.alias("cards")).select(F.inline("cards"))


def _extreme_value_card(
    card_id: int, label: str, measure: str, unit: str, highest: bool
) -> Column:
    """Build the aggregate for a card showing the highest or lowest value of `measure`.

    Non-finite values are ignored, and ties are broken by the smallest station id.
    """
    value = display.finite_or_null(measure)
    candidate = F.struct(
        (-value if highest else value).alias("order"),
        F.isnull("station_id").alias("nameless"),
        "station_id",
        value.alias("value"),
    )
    extreme = F.min(F.when(value.isNotNull(), candidate))

    def with_placeholder(content: Column | str, placeholder: str) -> Column:
        return F.when(extreme.isNotNull(), content).otherwise(placeholder)

    return F.struct(
        F.lit(card_id).alias("card"),
        with_placeholder(label, "Awaiting data").alias("label"),
        with_placeholder(display.format_with_unit(extreme["value"], unit), "—").alias(
            "value"
        ),
        with_placeholder(extreme["station_id"], "").alias("detail"),
    )


def _filter_geocoded(averages: DataFrame) -> DataFrame:
    return averages.dropna(subset=["latitude", "longitude"])
