"""Station directory lookups that enrich readings with an area, local time or coordinates."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.functions.clock import utc_day, utc_hour_of_day
from skyledger.functions.geo import is_valid_position
from skyledger.operators.joins import lookup_join

UNKNOWN_AREA = "unknown"

# IANA names that Spark resolves but that are missing from Java's available zone ids.
SHORT_ZONE_NAMES = ("EST", "HST", "MST")

# Spark resolves a literal time zone once, but a time zone column on every row, so this many of
# the most frequent zones are inlined into the plan as literals.
CONSTANT_ZONES = 16


def filter_geocoded_stations(stations: DataFrame) -> DataFrame:
    """Return the id and coordinates of each station with a valid registered position."""
    positions = stations.select("station_id", "latitude", "longitude")
    return positions.filter(is_valid_position("latitude", "longitude"))


def with_area(df: DataFrame, stations: DataFrame) -> DataFrame:
    """Add each station's `area`, defaulting to 'unknown' if the directory has none."""
    joined = lookup_join(df, stations.select("station_id", "area"), ["station_id"])
    return joined.fillna({"area": UNKNOWN_AREA})


def with_local_time(readings: DataFrame, stations: DataFrame) -> DataFrame:
    """Add `local_day` and `local_hour` from `observed_at`, using UTC if the zone is unknown."""
    zones = stations.select("station_id", "time_zone").filter(
        _is_iana_zone(stations.sparkSession)
    )
    top_zones = (
        zones.groupBy("time_zone").count().orderBy(F.desc("count")).take(CONSTANT_ZONES)
    )
    zone = F.col("time_zone")
    local_time = F.when(zone.isNull(), F.col("observed_at"))
    for name, _ in top_zones:
        local_time = local_time.when(
            zone == name, F.from_utc_timestamp("observed_at", name)
        )
    return (
        lookup_join(readings, zones, ["station_id"])
        .withColumn(
            "_local", local_time.otherwise(F.from_utc_timestamp("observed_at", zone))
        )
        .withColumns(
            {"local_day": utc_day("_local"), "local_hour": utc_hour_of_day("_local")}
        )
        .drop("time_zone", "_local")
    )


def _is_iana_zone(spark: SparkSession) -> Column:
    """Check that `time_zone` is an IANA name this JVM supports, as unknown zones fail the query."""
    java = spark._jvm.java
    zone_ids = java.lang.String.join(",", java.time.ZoneId.getAvailableZoneIds()).split(
        ","
    )
    literals = [
        f"'{name}'"
        for name in (*zone_ids, *SHORT_ZONE_NAMES)
        if not name.startswith("SystemV/")
    ]
    return F.expr(f"time_zone IN ({', '.join(literals)})")
