"""Thresholds and window durations for alerts, humidity attention and baselines."""

from dataclasses import dataclass
from datetime import timedelta


@dataclass(frozen=True)
class Rules:
    """Threshold and window settings. Temperature limits and the humidity range are inclusive."""

    heat_c: float = 32.0
    excessive_heat_c: float = 40.0
    cold_c: float = -12.0
    extreme_cold_c: float = -18.0
    dry_percent: float = 45.0
    humid_percent: float = 75.0
    average_window: timedelta = timedelta(minutes=1)
    baseline_window: timedelta = timedelta(days=7)
    baseline_slide: timedelta = timedelta(hours=1)

    def __post_init__(self) -> None:
        if (
            not self.extreme_cold_c
            <= self.cold_c
            < self.heat_c
            <= self.excessive_heat_c
        ):
            raise ValueError(
                "temperature limits must rise from extreme cold to excessive heat"
            )
        if self.dry_percent > self.humid_percent:
            raise ValueError("the humidity band ends before it starts")
        for duration in (
            self.average_window,
            self.baseline_window,
            self.baseline_slide,
        ):
            if duration <= timedelta(0) or duration.microseconds:
                raise ValueError(
                    "windows must last a positive, whole number of seconds"
                )
        if self.baseline_window % self.baseline_slide:
            raise ValueError("the baseline window must be a whole number of slides")

    @property
    def baseline_panes(self) -> int:
        """The number of slide intervals in one baseline window."""
        return self.baseline_window // self.baseline_slide


STANDARD_RULES = Rules()
