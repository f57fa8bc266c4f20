"""Downsample alerts for plotting."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skyledger.functions import weather
from skyledger.functions.clock import utc_day
from skyledger.plans.readings import OBSERVATION_KEY, filter_valid_alerts
from skyledger.rules import STANDARD_RULES, Rules


def stratified_sample_alerts(
    readings: DataFrame,
    rules: Rules = STANDARD_RULES,
    per_stratum: int = 50,
    seed: int = 0,
) -> DataFrame:
    """Sample up to `per_stratum` distinct alerts per severity and UTC day, with sampling weights.

    Selecting the alerts with the lowest hashes is uniform and deterministic, and lets each task
    keep only its local top-k candidates before the shuffle.
    """
    stratum_cols = ["severity", "utc_day"]
    alert_cols = [*OBSERVATION_KEY, "temperature"]
    severity = weather.severity("temperature", rules).alias("severity")
    alerts = (
        filter_valid_alerts(readings, rules)
        .select(*alert_cols)
        .distinct()
        .select(severity, utc_day("observed_at").alias("utc_day"), *alert_cols)
    )
    sample_window = Window.partitionBy(*stratum_cols).orderBy(
        F.xxhash64(F.lit(seed), *alert_cols), *alert_cols
    )
    stratum_sizes = alerts.groupBy(*stratum_cols).agg(
        F.count("*").alias("stratum_alerts")
    )
    weight = F.col("stratum_alerts") / F.least("stratum_alerts", F.lit(per_stratum))
    return (
        alerts.withColumn("place", F.row_number().over(sample_window))
        .filter(F.col("place") <= per_stratum)
        .join(stratum_sizes, stratum_cols)
        .select(*alerts.columns, "stratum_alerts", weight.alias("sample_weight"))
    )
