"""Calendar arithmetic on epoch milliseconds at a fixed UTC offset.

Values are never cast to timestamps, so results are independent of the session time zone.
"""

from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import date_from_unix_date, expr, trunc, unix_date

HOUR_MS = 3_600_000
DAY_MS = 24 * HOUR_MS
# Tenure and age follow the lending convention of 30-day months and 360-day years.
MONTH_MS = 30 * DAY_MS
YEAR_MS = 360 * DAY_MS


def shift_month(day: date, months: int) -> date:
    """Add `months` calendar months to `day` and return the first day of the resulting month."""
    year, month = divmod(day.year * 12 + day.month - 1 + months, 12)
    return date(year, month + 1, 1)


def month_number(column: str) -> Column:
    """Return a sequential month number for a date, so differences count calendar months."""
    return expr(f"year({column}) * 12 + month({column})")


@dataclass(frozen=True)
class LocalTime:
    """The lender's time zone: a fixed UTC offset with no daylight saving time."""

    utc_offset_hours: int

    @property
    def offset_ms(self) -> int:
        return self.utc_offset_hours * HOUR_MS

    def ms(self, day: date) -> int:
        """Return local midnight at the start of `day`, in epoch milliseconds."""
        return (day - date(1970, 1, 1)).days * DAY_MS - self.offset_ms

    def midnight_ms(self, day: Column | str) -> Column:
        """Return local midnight for a date column, in epoch milliseconds."""
        return unix_date(day).cast("long") * DAY_MS - self.offset_ms

    def day_number(self, epoch_ms: str) -> Column:
        """Return local days since 1970-01-01, so differences count calendar days."""
        return expr(f"floor((double({epoch_ms}) + {self.offset_ms}) / {DAY_MS})")

    def date_of(self, epoch_ms: str) -> Column:
        """Return the local calendar date, or null if it is out of range for the date type."""
        return date_from_unix_date(self.day_number(epoch_ms).try_cast("int"))

    def month_of(self, epoch_ms: str) -> Column:
        """Return the first day of the local month."""
        return trunc(self.date_of(epoch_ms), "month")

    def between(self, epoch_ms: str, start: date, end: date) -> Column:
        """Check whether `epoch_ms` is in [`start`, `end`). Supports predicate pushdown."""
        return expr(f"{epoch_ms} >= {self.ms(start)}L AND {epoch_ms} < {self.ms(end)}L")
