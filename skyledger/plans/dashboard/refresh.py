"""Serving job that builds every dashboard dataset from the stored outputs."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, StructType

from skyledger import schemas
from skyledger.functions.clock import to_local_time
from skyledger.plans.dashboard import views
from skyledger.plans.outputs.derive import freshest
from skyledger.plans.outputs.store import Outputs
from skyledger.schemas import DOUBLE, INT, LOCAL_TIME, LONG, STRING, TIMESTAMP, columns
from skyledger.session import run_concurrently
from skyledger.storage.folder import Folder
from skyledger.storage.tables import SnapshotTable
from skyledger.storage.workspace import materialize, scratch_scope

DISPLAY_ZONE = "America/New_York"


def _ranked_schema(schema: StructType, **extra_columns: DataType) -> StructType:
    return columns(
        sort_position=LONG,
        **{field.name: field.dataType for field in schema},
        **extra_columns
    )


_LOCAL_WINDOW_COLUMNS = {
    "window_start_local": LOCAL_TIME,
    "window_end_local": LOCAL_TIME,
}

VIEWS = {
    "alerts": _ranked_schema(
        schemas.ALERTS,
        avg_temperature_7d=DOUBLE,
        avg_humidity_7d=DOUBLE,
        temp_vs_7d=DOUBLE,
        humidity_vs_7d=DOUBLE,
        timestamp_local=LOCAL_TIME,
    ),
    "attention": _ranked_schema(schemas.HUMIDITY_ATTENTION),
    "baselines": _ranked_schema(schemas.BASELINES, **_LOCAL_WINDOW_COLUMNS),
    "cards": columns(card=INT, label=STRING, value=STRING, detail=STRING),
    "map_points": columns(
        station_id=STRING,
        window_start=TIMESTAMP,
        lon_lat=ArrayType(DOUBLE),
        avg_temperature=DOUBLE,
        avg_humidity=DOUBLE,
        temp_color=DOUBLE,
        fill_color=ArrayType(INT),
    ),
    "minute_averages": _ranked_schema(schemas.MINUTE_AVERAGES, **_LOCAL_WINDOW_COLUMNS),
    "timeline": columns(
        station_id=STRING,
        temperature=DOUBLE,
        humidity=DOUBLE,
        timestamp=TIMESTAMP,
        severity=STRING,
        alert_reason=STRING,
        timestamp_local=LOCAL_TIME,
    ),
}


def build_alerts_view(outputs: Outputs) -> DataFrame:
    """Return the full alert log with each alert's deviation from its station's latest baseline."""
    baselines = materialize(freshest(outputs.baselines.read()), "freshest")
    return views.with_deviations(outputs.critical.read(), baselines)


class Dashboard:
    """Seven views of the outputs, each stored as a snapshot table in a subfolder of `folder`.

    A view that is unpublished, or whose source output is missing, is empty but has its full schema.
    """

    def __init__(
        self, outputs: Outputs, folder: Folder, zone: str = DISPLAY_ZONE
    ) -> None:
        self._outputs = outputs
        self._folder = folder
        self._zone = zone
        self._tables = {
            name: SnapshotTable(folder / name, schema, pointer=True)
            for name, schema in VIEWS.items()
        }

    def refresh(self) -> None:
        """Rebuild all views from the full alert log and the latest complete snapshots."""
        alerts = self._outputs.critical.read()
        averages = self._outputs.avg.read()
        attention = self._outputs.humidity.read()
        baselines = self._outputs.baselines.read()
        with scratch_scope(self._folder.spark):
            run_concurrently(
                self._folder.spark,
                lambda: self._publish_baselines_and_alerts(baselines, alerts),
                lambda: self._publish("minute_averages", self._window_table(averages)),
                lambda: self._publish("map_points", views.map_points(averages)),
                lambda: self._publish("timeline", views.timeline(alerts, self._zone)),
                lambda: self._publish(
                    "attention", views.rank_by_critical_readings(attention)
                ),
                lambda: self._publish("cards", views.cards(averages, alerts)),
            )

    def read(self, view_name: str) -> DataFrame:
        """Read a view's latest snapshot, whether published by this instance or another process."""
        return self._tables[view_name].read()

    def summary(self) -> DataFrame:
        """Return each stored view's row count and latest timestamp in local time."""
        return reduce(
            DataFrame.unionByName, map(self._summary_of, sorted(self._tables))
        )

    def _publish(self, name: str, view: DataFrame) -> None:
        self._tables[name].replace(view)

    def _publish_baselines_and_alerts(
        self, baselines: DataFrame, alerts: DataFrame
    ) -> None:
        self._publish("baselines", self._window_table(freshest(baselines)))
        ranked = views.rank_by_recency(alerts, "timestamp")
        enriched = views.with_deviations(ranked, self.read("baselines"))
        self._publish(
            "alerts", views.with_local_times(enriched, self._zone, "timestamp")
        )

    def _window_table(self, windows: DataFrame) -> DataFrame:
        ranked = views.rank_by_recency(windows, "window_start")
        return views.with_local_times(ranked, self._zone, "window_start", "window_end")

    def _summary_of(self, name: str) -> DataFrame:
        view = self.read(name)
        time_cols = [
            column for column in ("timestamp", "window_start") if column in view.columns
        ]
        latest_timestamp = (
            F.max(time_cols[0]) if time_cols else F.lit(None).cast("timestamp")
        )
        return view.agg(
            F.lit(name).alias("view_name"),
            F.count("*").alias("row_count"),
            to_local_time(latest_timestamp, self._zone).alias("newest_local"),
        )
