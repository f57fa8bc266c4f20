"""Labels and colors for dashboards."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from skyledger.functions import ColumnOrName, column

# Map color scale: blue at the cold end, red at the hot end, with fixed green and opacity.
COLOR_SCALE_CELSIUS = (-20.0, 45.0)
COLOR_GREEN = 90
COLOR_OPACITY = 220
CHANNEL_MAX = 255


def finite_or_null(value: ColumnOrName) -> Column:
    """Replace NaN and infinite values with null."""
    value = column(value)
    return F.when(F.abs(value) < float("inf"), value)


def format_with_unit(value: ColumnOrName, unit: str) -> Column:
    """Format to one decimal place (half-even) and append the unit: 20.25 gives '20.2°C'."""
    return F.concat(F.call_function("format_number", value, F.lit("0.0")), F.lit(unit))


def clamp_to_color_scale(temperature: ColumnOrName) -> Column:
    """Clamp a temperature to the color scale's range. Return null for null or NaN."""
    temperature = column(temperature)
    min_temp, max_temp = COLOR_SCALE_CELSIUS
    is_valid = temperature.isNotNull() & ~F.isnan(temperature)
    return F.when(
        is_valid, F.least(F.greatest(temperature, F.lit(min_temp)), F.lit(max_temp))
    )


def fill_color(clamped_temp: ColumnOrName) -> Column:
    """Map a clamped temperature to an RGBA array. Return null for null input."""
    clamped_temp = column(clamped_temp)
    min_temp, max_temp = COLOR_SCALE_CELSIUS
    red = ((clamped_temp - min_temp) / (max_temp - min_temp) * CHANNEL_MAX).cast("int")
    channels = F.array(red, F.lit(COLOR_GREEN), CHANNEL_MAX - red, F.lit(COLOR_OPACITY))
    return F.when(clamped_temp.isNotNull(), channels)
