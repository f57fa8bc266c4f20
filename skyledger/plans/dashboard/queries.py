"""Entry points that build the dashboard datasets from a data directory."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.functions.weather import is_alert
from skyledger.plans.dashboard import views
from skyledger.plans.dashboard.refresh import DISPLAY_ZONE, Dashboard
from skyledger.plans.outputs import derive
from skyledger.rules import STANDARD_RULES
from skyledger.session import repartition_to_cores, run_concurrently
from skyledger.sources.lines import with_raw_timestamp
from skyledger.sources.tables import load_landed_lines, load_readings
from skyledger.storage.workspace import materialize, new_workspace

TIME_COLUMNS = ("timestamp", "landed_at", "window_start")


def alerts_vs_freshest_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each alert with its station's latest baseline, ranked newest first."""
    readings = load_readings(spark, data_dir)
    alerts = derive.critical_events(readings).drop("alert_reason", "heat_index_c")
    alerts, baselines = run_concurrently(
        spark,
        partial(materialize, alerts, "alerts"),
        partial(materialize, derive.compute_latest_baselines(readings), "freshest"),
    )
    return views.with_deviations(views.rank_by_recency(alerts, "timestamp"), baselines)


def latest_baselines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each station's latest 7-day baseline by window start, ranked newest first."""
    baselines = materialize(
        derive.compute_latest_baselines(load_readings(spark, data_dir)), "freshest"
    )
    return views.rank_by_recency(baselines, "window_start")


def headline_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the four cards: hottest, coldest and most humid station-minute, and alert count."""
    alert_count = F.count_if(is_alert("temperature", STANDARD_RULES))
    averages = derive.minute_averages(
        load_readings(spark, data_dir), alert_count=alert_count
    )
    return views.build_summary_cards(averages)


def station_map_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one map point per geocoded station-minute, coloured by mean temperature."""
    return views.map_points(derive.minute_averages(load_readings(spark, data_dir)))


def map_centroid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the centroid used to centre the map."""
    return views.compute_map_centroid(
        derive.minute_averages(load_readings(spark, data_dir))
    )


def alert_timeline(
    spark: SparkSession, data_dir: str, zone: str = DISPLAY_ZONE
) -> DataFrame:
    """Return every alert with its local timestamp for the timeline chart."""
    alerts = derive.critical_events(load_readings(spark, data_dir))
    return views.timeline(alerts, zone).drop("timestamp")


def minute_averages_view(
    spark: SparkSession, data_dir: str, zone: str = DISPLAY_ZONE
) -> DataFrame:
    """Return station-minute averages in local time, ranked newest first.

    Feeds the averages table and the temperature bar chart.
    """
    averages = derive.minute_averages(load_readings(spark, data_dir))
    projected = materialize(
        averages.drop(*derive.POSITION_COLUMNS, "reading_count"), "minute-averages"
    )
    ranked = views.rank_by_recency(projected, "window_start")
    return views.with_local_times(ranked, zone, "window_start", "window_end").select(
        "sort_position",
        "station_id",
        "window_start",
        "window_start_local",
        "window_end_local",
        "avg_temperature",
        "avg_humidity",
    )


def localize_time_columns(
    spark: SparkSession,
    data_dir: str,
    zone: str = DISPLAY_ZONE,
    columns: Sequence[str] = TIME_COLUMNS,
) -> DataFrame:
    """Convert the time columns of landed records to local time.

    Unparseable values become null, and missing columns are skipped.
    """
    records = with_raw_timestamp(
        repartition_to_cores(load_landed_lines(spark, data_dir)), "line_text"
    )
    return views.with_local_times(records, zone, *columns).drop(
        "landed_at", "line_text"
    )


def humidity_attention_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank stations by out-of-range humidity reading count for the attention table and chart."""
    attention = derive.humidity_attention(load_readings(spark, data_dir))
    return views.rank_by_critical_readings(
        attention.select("station_id", "critical_readings")
    )
