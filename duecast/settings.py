"""Run configuration."""

import random
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from datetime import date, timedelta
from itertools import product

from duecast.functions.label_calendar import LabelCalendar
from duecast.functions.local_time import LocalTime, shift_month

# A run early in a month still uses the previous month's export.
EXPORT_DELAY = timedelta(days=7)

# Snapshot months that are always excluded from a loan's history.
EXCLUDED_MONTHS = (
    date(2019, 9, 1),
    date(2019, 10, 1),
    date(2019, 11, 1),
    date(2019, 12, 1),
)

# Hyperparameter grid for the full search.
FULL_GRID = {
    "n_estimators": (100, 200, 500, 750),
    "min_child_weight": (1, 2, 4, 5, 10),
    "gamma": (0.5, 1.0, 1.5, 2.0, 5.0),
    "subsample": (0.6, 0.8, 1.0),
    "colsample_bytree": (0.6, 0.8, 1.0),
    "max_depth": (3, 4, 5, 6),
}


@dataclass(frozen=True)
class TreeSettings:
    """Hyperparameters of a gradient-boosted tree model."""

    n_estimators: int = 15
    min_child_weight: int = 5
    gamma: float = 2.0
    subsample: float = 1.0
    colsample_bytree: float = 0.6
    max_depth: int = 2


@dataclass(frozen=True)
class Search:
    """Seeded random search over `budget` distinct `grid` points, cross-validated on `folds` folds."""

    grid: Mapping[str, Sequence[float]] = field(default_factory=FULL_GRID.copy)
    budget: int = 40
    folds: int = 5
    seed: int = 40

    def __post_init__(self) -> None:
        if self.budget < 1 or self.folds < 2:
            raise ValueError("a search needs at least one candidate and two folds")

    def candidates(self) -> list[TreeSettings]:
        """Return the hyperparameter sets to try, in order. A larger budget only extends the list."""
        points = list(product(*self.grid.values()))
        random.Random(self.seed).shuffle(points)
        return [
            TreeSettings(**dict(zip(self.grid, point)))
            for point in points[: self.budget]
        ]


# 600 fits of up to 750 trees each; intended for a cluster.
FULL_SEARCH = Search()
# Two candidates from the full grid, using its fewest and smallest trees.
SHORT_SEARCH = Search(
    {
        "n_estimators": (100,),
        "min_child_weight": (5, 10),
        "gamma": (5.0,),
        "subsample": (1.0,),
        "colsample_bytree": (1.0,),
        "max_depth": (3,),
    },
    budget=2,
)
# Two small models, for a first result within seconds.
QUICK_SEARCH = Search({"max_depth": (2, 3)}, folds=2)


@dataclass(frozen=True)
class Settings:
    """Configuration for one monthly run.

    Attributes:
        as_of: Run date. Determines the export, the scoring month and the label months.
        training_months: Number of label months before the scoring month to train on.
        utc_offset_hours: The lender's fixed offset from UTC.
        excluded_months: Snapshot months excluded from every loan's history.
        lookback_months: Length of the lookback window for a loan's history; unbounded if None.
        drop_columns: Features to exclude from the models.
        sample_size: Maximum number of balanced training rows per model. All other steps, from
            building the vocabulary to prediction, still use every row.
        correlation_limit: Drop a feature whose correlation with an earlier one exceeds this value.
        test_percent: Percentage of each segment held out for testing.
        split_seed: Random seed for sampling, the holdout split, undersampling and fold assignment.
        model_seed: Random seed for model training.
        learning_rate: Weight of each tree after the first.
        trees: Hyperparameters to use when they are not tuned by a search.
        search: Per-segment hyperparameter search; `trees` is used if None.
        concurrent_fits: Number of models fitted concurrently on the cluster.
        poll_seconds: Streaming trigger interval; if None, process the available files and stop.
    """

    as_of: date = date(2021, 4, 5)
    training_months: int = 3
    utc_offset_hours: int = 2
    excluded_months: tuple[date, ...] = EXCLUDED_MONTHS
    lookback_months: int | None = None
    drop_columns: tuple[str, ...] = ()
    sample_size: int | None = None
    correlation_limit: float = 0.95
    test_percent: int = 30
    split_seed: int = 42
    model_seed: int = 40
    learning_rate: float = 0.3
    trees: TreeSettings = TreeSettings()
    search: Search | None = None
    concurrent_fits: int = 10
    poll_seconds: int | None = None

    def __post_init__(self) -> None:
        for name in (
            "training_months",
            "lookback_months",
            "sample_size",
            "concurrent_fits",
        ):
            value = getattr(self, name)
            if value is not None and value < 1:
                raise ValueError(f"{name} must be at least 1, not {value}")
        if not self.correlation_limit > 0:
            raise ValueError(
                f"correlation_limit must be above 0, not {self.correlation_limit}"
            )
        if not 0 <= self.test_percent < 100:
            raise ValueError(
                f"test_percent must be from 0 to 99, not {self.test_percent}"
            )

    @property
    def clock(self) -> LocalTime:
        return LocalTime(self.utc_offset_hours)

    @property
    def export_month(self) -> date:
        """The month of the snapshot export to use for the run date."""
        return (self.as_of - EXPORT_DELAY).replace(day=1)

    @property
    def scoring_month(self) -> date:
        return shift_month(self.export_month, 1)

    @property
    def calendar(self) -> LabelCalendar:
        """The training months followed by the scoring month."""
        first_month = shift_month(self.scoring_month, -self.training_months)
        return self.calendar_of(first_month, self.scoring_month)

    @property
    def training_calendar(self) -> LabelCalendar:
        return self.calendar_of(self.calendar.first, self.export_month)

    @property
    def scoring_calendar(self) -> LabelCalendar:
        return self.calendar_of(self.scoring_month, self.scoring_month)

    def calendar_of(self, first_month: date, last_month: date) -> LabelCalendar:
        """Build a label calendar for a month range with this run's UTC offset and history settings."""
        return LabelCalendar(
            first_month,
            last_month,
            self.clock,
            self.excluded_months,
            self.lookback_months,
        )


DEFAULT_SETTINGS = Settings()
