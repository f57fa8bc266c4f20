"""Plausibility checks, alert thresholds and comfort metrics for weather readings.

Spark orders NaN above every number, so a NaN temperature triggers a heat alert and a NaN humidity
counts as too humid. Jobs that must not act on such values filter for plausible readings first.

Filters that match NaN check `isnan` explicitly. Parquet statistics exclude NaN, so a plain
comparison would be pushed down to the scan and skip row groups that contain one.
"""

from functools import reduce
from operator import add, mul

from pyspark.sql import Column
from pyspark.sql import functions as F

from skyledger.functions import ColumnOrName, column
from skyledger.rules import STANDARD_RULES, Rules

HEAT = "heat"
COLD = "cold"

# Severity labels, from hottest to coldest.
EXCESSIVE_HEAT = "Excessive Heat"
HEAT_ADVISORY = "Heat Advisory"
WIND_CHILL_ALERT = "Wind Chill Alert"
EXTREME_COLD_WARNING = "Extreme Cold Warning"

PLAUSIBLE_CELSIUS = (-90.0, 60.0)
PLAUSIBLE_PERCENT = (0.0, 100.0)

# The Rothfusz (1990) heat index regression in Celsius, and the minimum inputs it is valid for.
# Each term is (coefficient, power of temperature, power of humidity).
HEAT_INDEX_MIN_CELSIUS = 27.0
HEAT_INDEX_MIN_HUMIDITY = 40.0
HEAT_INDEX_TERMS = (
    (-8.784695, 0, 0),
    (1.61139411, 1, 0),
    (2.338549, 0, 1),
    (-0.14611605, 1, 1),
    (-0.012308094, 2, 0),
    (-0.016424828, 0, 2),
    (0.002211732, 2, 1),
    (0.00072546, 1, 2),
    (-0.000003582, 2, 2),
)


def is_plausible_temperature(temperature: ColumnOrName) -> Column:
    """Check whether an air temperature is physically plausible. False for NaN."""
    return column(temperature).between(*PLAUSIBLE_CELSIUS)


def is_plausible_humidity(humidity: ColumnOrName) -> Column:
    """Check whether a relative humidity is between 0 and 100 percent. False for NaN."""
    return column(humidity).between(*PLAUSIBLE_PERCENT)


def plausible_humidity(humidity: ColumnOrName) -> Column:
    """Return the humidity if it is plausible, otherwise null."""
    return F.when(is_plausible_humidity(humidity), column(humidity))


def is_alert(temperature: ColumnOrName, rules: Rules = STANDARD_RULES) -> Column:
    """Check whether a temperature reaches the heat or cold threshold."""
    temperature = column(temperature)
    return _at_least(temperature, rules.heat_c) | (temperature <= rules.cold_c)


def alert_kind(temperature: ColumnOrName, rules: Rules = STANDARD_RULES) -> Column:
    """Return 'heat' or 'cold', or null if the temperature triggers no alert."""
    temperature = column(temperature)
    return F.when(temperature >= rules.heat_c, HEAT).when(
        temperature <= rules.cold_c, COLD
    )


def severity(temperature: ColumnOrName, rules: Rules = STANDARD_RULES) -> Column:
    """Return the label of the most severe threshold reached, or null if none is reached."""
    temperature = column(temperature)
    return (
        F.when(temperature >= rules.excessive_heat_c, EXCESSIVE_HEAT)
        .when(temperature >= rules.heat_c, HEAT_ADVISORY)
        .when(temperature <= rules.extreme_cold_c, EXTREME_COLD_WARNING)
        .when(temperature <= rules.cold_c, WIND_CHILL_ALERT)
    )


def alert_reason(temperature: ColumnOrName, rules: Rules = STANDARD_RULES) -> Column:
    """Return a description of the threshold reached, or null if none is reached."""
    temperature = column(temperature)
    heat_reason = f"Heat advisory threshold (≥{rules.heat_c:g}°C)"
    cold_reason = f"Wind chill threshold (≤{rules.cold_c:g}°C)"
    return F.when(temperature >= rules.heat_c, heat_reason).when(
        temperature <= rules.cold_c, cold_reason
    )


def peak_temperature(temperature: ColumnOrName) -> Column:
    """Aggregate to the maximum for heat or the minimum for cold. Requires grouping by `kind`."""
    return F.when(F.col("kind") == HEAT, F.max(temperature)).otherwise(
        F.min(temperature)
    )


def is_humidity_out_of_range(
    humidity: ColumnOrName, rules: Rules = STANDARD_RULES
) -> Column:
    """Check whether the humidity is outside the comfort range."""
    return ~column(humidity).between(rules.dry_percent, rules.humid_percent) | F.isnan(
        humidity
    )


def humidity_kind(humidity: ColumnOrName, rules: Rules = STANDARD_RULES) -> Column:
    """Return 'dry' or 'humid', or null within the comfort range."""
    humidity = column(humidity)
    return F.when(humidity < rules.dry_percent, "dry").when(
        humidity > rules.humid_percent, "humid"
    )


def has_heat_index(temperature: ColumnOrName, humidity: ColumnOrName) -> Column:
    """Check whether it is warm and humid enough for the heat index to be defined."""
    is_warm = _at_least(column(temperature), HEAT_INDEX_MIN_CELSIUS)
    return is_warm & _at_least(column(humidity), HEAT_INDEX_MIN_HUMIDITY)


def heat_index(temperature: ColumnOrName, humidity: ColumnOrName) -> Column:
    """Compute the uncapped heat index in Celsius. Return null where it is undefined."""
    temperature, humidity = column(temperature), column(humidity)
    terms = (
        reduce(
            mul,
            [temperature] * temp_power + [humidity] * humidity_power,
            F.lit(coefficient),
        )
        for coefficient, temp_power, humidity_power in HEAT_INDEX_TERMS
    )
    return F.when(has_heat_index(temperature, humidity), reduce(add, terms))


def _at_least(value: Column, threshold: float) -> Column:
    return (value >= threshold) | F.isnan(value)
