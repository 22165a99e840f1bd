"""Plant configuration: thresholds, shift length, calendar and key conventions."""

import math
from dataclasses import dataclass
from datetime import UTC, date, datetime

# Date formats used in the tabs, in order of precedence: day-first is used whenever it yields a valid date.
MIXED_DATE_FORMATS = ("d/M/yyyy", "yyyy-M-d", "d-M-yyyy", "d/M/yy", "M/d/yyyy")

# Jobs never read the system clock, so results are reproducible. These defaults apply when the caller
# omits the run time, the period, or the date that splits history into an earlier and a later part.
DEFAULT_RUN_AT = datetime(2024, 1, 30, 20, 0, tzinfo=UTC)
DEFAULT_PERIOD = (date(2023, 11, 27), date(2024, 1, 31))
DEFAULT_SPLIT_DAY = date(2024, 1, 15)


@dataclass(frozen=True)
class PlantConfig:
    """Settings that control row filtering and how metrics are derived.

    Attributes:
        min_net_s: A lot is valid only if its net run time exceeds this threshold.
        max_stop_s: Stops at least this long indicate a switched-off machine, not downtime, and are dropped.
        process_cap_s: Maximum process time per day, machine and part.
        shift_h: Shift length from which running and stopped hours are subtracted.
        seconds_above_h: Daily downtime above this many hours is assumed to be in seconds and is
            divided by 3600. ``None`` disables the rule.
        time_zone: Time zone of all timestamps in the tabs.
        close_hour: Cutoff hour, in plant time, from which reports include the current day.
        daily_window: Number of business days in the family reports.
        weekly_window: Number of business days in the summary.
        logged_family: The family whose output comes from the log instead of sensors.
        standard_key_separator: Visible delimiter between machine and part code in a standard key.
            Without one, the keys for ``AC 1`` + ``05`` and ``AC 10`` + ``5`` collide.
        date_forms: Accepted date formats for stops and the log.
        log_key_date_forms: Formats used to parse the log's date for the join key to sensor
            facts. ``None`` uses the entry's own day; ``("M/d/yyyy",)`` matches month-first.
        cleaned_in: The ``output`` directory of ``clean_lots`` and ``clean_stops``. If set, jobs
            read the valid lots and stops from there, as of that run, instead of parsing the tabs.
        store_period_days: Days per partition in a new stored table updated by merges or streams.
        store_buckets: Number of hash buckets per period in such a table. An update rewrites every
            partition it touches, so large plants should use one-day periods and many buckets.
    """

    min_net_s: float = 0
    max_stop_s: float = 23_400
    process_cap_s: float = 32_400
    shift_h: float = 9
    seconds_above_h: float | None = 24
    time_zone: str = "America/Argentina/Buenos_Aires"
    close_hour: int = 17
    daily_window: int = 2
    weekly_window: int = 5
    logged_family: str = "INYECCION"
    standard_key_separator: str = ""
    date_forms: tuple[str, ...] = MIXED_DATE_FORMATS
    log_key_date_forms: tuple[str, ...] | None = None
    cleaned_in: str | None = None
    store_period_days: int = 7
    store_buckets: int = 8

    def __post_init__(self) -> None:
        limits = (
            self.min_net_s,
            self.max_stop_s,
            self.process_cap_s,
            self.shift_h,
            self.seconds_above_h or 0,
        )
        if not all(
            isinstance(limit, int | float) and 0 <= limit < math.inf for limit in limits
        ):
            raise ValueError(
                "Limits in seconds and hours must be finite numbers and not negative."
            )
        if not all(
            isinstance(days, int) and days > 0
            for days in (self.daily_window, self.weekly_window)
        ):
            raise ValueError("A report window must have at least one day.")
        if not all(
            isinstance(size, int) and size > 0
            for size in (self.store_period_days, self.store_buckets)
        ):
            raise ValueError(
                "store_period_days and store_buckets must be whole numbers above 0."
            )
        if not (isinstance(self.close_hour, int) and 0 <= self.close_hour <= 24):
            raise ValueError("close_hour must be a whole hour from 0 to 24.")

    def require_same_day_log_keys(self) -> None:
        """Raise ``ValueError`` if ``log_key_date_forms`` is set. For jobs that process each day independently."""
        if self.log_key_date_forms:
            raise ValueError(
                "This job cannot match log entries across days; unset log_key_date_forms."
            )


DEFAULT_CONFIG = PlantConfig()
