"""Label months for a run and their lookback windows."""

from collections.abc import Iterable, Mapping
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit

from duecast.functions.expressions import with_columns, named_columns
from duecast.functions.local_time import DAY_MS, LocalTime, month_number, shift_month

KEY = ["label_month", "loanid"]

# Window boundaries, as calendar-month offsets from the start of the label month.
MONTH_BOUNDARY_OFFSETS = {
    "end_ms": 1,
    "start_ms": 0,
    "back1_ms": -1,
    "back2_ms": -2,
    "back3_ms": -3,
    "back4_ms": -4,
}

# Fallback date for "days since" features when the event never occurred for a loan.
NEVER_SENTINEL_DATE = date(2018, 1, 1)


def days_since(epoch_ms: str) -> str:
    """Return SQL for the whole days from `epoch_ms` to the start of the label month.

    Requires the columns added by `LabelCalendar.with_anchors`.
    """
    return f"try_subtract(start_ms, coalesce({epoch_ms}, never_ms)) DIV {DAY_MS}"


@dataclass(frozen=True)
class LabelCalendar:
    """A range of consecutive label months, for which payment is observed or predicted.

    Features for a label month use only data from before the month starts. Its snapshot history
    omits `excluded_months` and, if `lookback_months` is set, anything older than that window.
    """

    first: date
    last: date
    clock: LocalTime
    excluded_months: tuple[date, ...] = ()
    lookback_months: int | None = None

    def __post_init__(self) -> None:
        if self.first.day != 1 or self.last.day != 1 or self.first > self.last:
            raise ValueError(
                f"{self.first} to {self.last} is not a range of month starts"
            )
        for month in self.months:
            if shift_month(month, -1) in self.excluded_months:
                raise ValueError(
                    f"label month {month} follows a month that is excluded"
                )

    @property
    def months(self) -> list[date]:
        n_months = (
            (self.last.year - self.first.year) * 12
            + self.last.month
            - self.first.month
            + 1
        )
        return [shift_month(self.first, offset) for offset in range(n_months)]

    @property
    def end(self) -> date:
        """The exclusive end date: the day after the last label month."""
        return shift_month(self.last, 1)

    def covers(self, epoch_ms: str) -> Column:
        """Check whether `epoch_ms` falls within any label month."""
        return self.clock.between(epoch_ms, self.first, self.end)

    def is_history(self, epoch_ms: str, months_back: int | None = None) -> Column:
        """Check whether `epoch_ms` precedes any label month, by at most `months_back` if set."""
        if months_back is None:
            return col(epoch_ms) < self.clock.ms(self.last)
        return self.clock.between(
            epoch_ms, shift_month(self.first, -months_back), self.last
        )

    def precedes(self, month_col: str, max_months: int = 1) -> Column:
        """Check whether `month_col` is 1 to `max_months` months before any label month."""
        return col(month_col).between(
            shift_month(self.first, -max_months), shift_month(self.last, -1)
        )

    def spread(self, df: DataFrame) -> DataFrame:
        """Explode each row into one row per label month.

        Adds `label_month`, `calendar_index` and the `MONTH_BOUNDARY_OFFSETS` columns. The calendar
        is a literal in the query plan, so all months share a single scan and no join is needed.
        """
        month_structs = ", ".join(self._entry(month) for month in self.months)
        return df.selectExpr("*", f"inline(array({month_structs}))")

    def with_anchors(self, df: DataFrame) -> DataFrame:
        """Add the label month's zero-based `calendar_index`, its `start_ms`, and `never_ms`."""
        first_month_number = month_number(f"DATE '{self.first}'")
        return df.withColumns(
            {
                "calendar_index": month_number("label_month") - first_month_number,
                "start_ms": self.clock.midnight_ms("label_month"),
                "never_ms": lit(self.clock.ms(NEVER_SENTINEL_DATE)),
            }
        )

    def per_loan(self, df: DataFrame, aggregates: Mapping[str, str]) -> DataFrame:
        """Aggregate to one row per loan, with one column per aggregate and label month.

        `aggregates` are SQL templates in which `{start_ms}` and the other `MONTH_BOUNDARY_OFFSETS`
        keys are replaced with each month's boundaries. Rows are not exploded per month and are
        partially aggregated before the shuffle. Spark prunes aggregates the caller does not use.
        """
        agg_exprs = {
            f"{name}_at_{index}": sql.format(**self._bounds(month))
            for index, month in enumerate(self.months)
            for name, sql in aggregates.items()
        }
        return df.groupBy("loanid").agg(*named_columns(**agg_exprs))

    def pick(self, df: DataFrame, names: Iterable[str]) -> DataFrame:
        """Collapse the monthly `per_loan` columns to the value for each row's `calendar_index`."""
        monthly_columns = {
            name: [f"{name}_at_{n}" for n in range(len(self.months))] for name in names
        }

        def build_case_expr(columns: list[str]) -> str:
            cases = " ".join(
                f"WHEN {index} THEN {name}" for index, name in enumerate(columns)
            )
            return f"CASE calendar_index {cases} END"

        selected = with_columns(
            df,
            **{
                name: build_case_expr(columns)
                for name, columns in monthly_columns.items()
            },
        )
        return selected.drop(
            *[name for columns in monthly_columns.values() for name in columns]
        )

    def _bounds(self, month: date) -> dict[str, str]:
        return {
            name: f"{self.clock.ms(shift_month(month, offset))}L"
            for name, offset in MONTH_BOUNDARY_OFFSETS.items()
        }

    def _entry(self, month: date) -> str:
        fields = {
            "label_month": f"DATE '{month}'",
            "calendar_index": self.months.index(month),
        }
        fields |= self._bounds(month)
        return f"struct({', '.join(f'{value} AS {name}' for name, value in fields.items())})"
