"""Exact trailing baselines, updated incrementally without rescanning historical readings."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skyledger import schemas
from skyledger.functions.weather import plausible_humidity
from skyledger.operators.joins import upsert
from skyledger.plans.outputs.derive import (
    TOTAL_COLUMNS,
    baseline_panes,
    mean_from_totals,
    window_bounds,
)
from skyledger.plans.readings import filter_valid_temperatures
from skyledger.rules import STANDARD_RULES, Rules
from skyledger.schemas import BOOLEAN, DOUBLE, LONG, STRING, TIMESTAMP
from skyledger.session import sized_for
from skyledger.storage.folder import Folder
from skyledger.storage.tables import SnapshotTable

PANES_SCHEMA = schemas.columns(
    station_id=STRING,
    pane=LONG,
    temperature_sum=DOUBLE,
    temperature_count=LONG,
    humidity_sum=DOUBLE,
    humidity_count=LONG,
    just_changed=BOOLEAN,
)
TRAILING_BASELINES_SCHEMA = schemas.columns(
    station_id=STRING,
    window_start=TIMESTAMP,
    window_end=TIMESTAMP,
    reading_count=LONG,
    avg_temperature_7d=DOUBLE,
    avg_humidity_7d=DOUBLE,
)


class TrailingBaselines:
    """Maintains one baseline per station for the 7 days ending with its latest observed hour.

    The state holds that window's hourly totals. The window only advances, so older hours are
    evicted, which bounds the state at 168 rows per station.
    """

    def __init__(self, folder: Folder, rules: Rules = STANDARD_RULES) -> None:
        self._rules = rules
        self._panes = SnapshotTable(folder / "panes", PANES_SCHEMA)
        self._baselines = SnapshotTable(folder / "baselines", TRAILING_BASELINES_SCHEMA)

    def merge(self, increment: DataFrame, batch_id: int) -> None:
        """Idempotently merge an incremental batch of readings. Batch ids must increase."""
        with sized_for(increment, self._panes.read()):
            self._panes.write_batch(self._merged_panes(increment), batch_id)
            updated_baselines = upsert(
                self.read(), self._changed_baselines(), ["station_id"]
            )
            self._baselines.write_batch(updated_baselines, batch_id)

    def read(self) -> DataFrame:
        """Return the stored baselines."""
        return self._baselines.read()

    def _merged_panes(self, increment: DataFrame) -> DataFrame:
        valid_readings = filter_valid_temperatures(increment).withColumn(
            "humidity", plausible_humidity("humidity")
        )
        new_panes = baseline_panes(valid_readings, self._rules).withColumn(
            "just_changed", F.lit(True)
        )
        existing_panes = self._panes.read().withColumn("just_changed", F.lit(False))
        age = F.max("pane").over(Window.partitionBy("station_id")) - F.col("pane")
        return (
            existing_panes.unionByName(new_panes)
            .repartition("station_id")
            .groupBy("station_id", "pane")
            .agg(
                *(F.sum(name).alias(name) for name in TOTAL_COLUMNS),
                F.bool_or("just_changed").alias("just_changed"),
            )
            .withColumn("age", age)
            .filter(F.col("age") < self._rules.baseline_panes)
        )

    def _changed_baselines(self) -> DataFrame:
        num_panes = self._rules.baseline_panes
        totals = (
            self._panes.read()
            .groupBy("station_id")
            .agg(
                (F.max("pane") - num_panes + 1).alias("first_pane"),
                F.bool_or("just_changed").alias("just_changed"),
                *(F.sum(name).alias(name) for name in TOTAL_COLUMNS),
            )
        )
        baseline_cols = {
            **window_bounds(F.col("first_pane"), num_panes, self._rules.baseline_slide),
            "reading_count": F.col("temperature_count"),
            "avg_temperature_7d": mean_from_totals("temperature"),
            "avg_humidity_7d": mean_from_totals("humidity"),
        }
        return (
            totals.filter("just_changed")
            .withColumns(baseline_cols)
            .select(*TRAILING_BASELINES_SCHEMA.names)
        )
