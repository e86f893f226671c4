"""Data quality checks for the input tables and derived features."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import any_value, col, collect_set, desc, lit

from duecast.functions.expressions import (
    with_columns,
    create_small_dataframe,
    named_columns,
)
from duecast.functions.label_calendar import KEY
from duecast.functions.tiers import overdue_tier
from duecast.operators.drift import distribution_drift
from duecast.operators.features import (
    NUMERIC_FEATURES,
    cycle_features,
    build_training_projection,
)
from duecast.operators.history import build_cohort
from duecast.operators.labels import LABEL
from duecast.operators.panel_updates import PANEL_KEY
from duecast.operators.ranking import with_row_number
from duecast.operators.schedule import with_due_features
from duecast.operators.transitions import latest_month
from duecast.operators.validation import (
    RULE_NAMES,
    compute_ledger_arrears,
    profile_columns,
    find_violations,
)
from duecast.settings import DEFAULT_SETTINGS, Settings
from duecast.sources.book import CORE_TABLES, Source, open_book
from duecast.sources.outputs import OutputStore

VALUE_COUNT_COLUMNS = (
    LABEL,
    "is_mature",
    "overdue_tiers",
    "months_since_last_max_days",
)


def input_validation(
    spark: SparkSession, source: Source, out_dir: str | None = None
) -> DataFrame:
    """Write rows that fail a validation rule to the `violations` table and return counts per rule."""
    book = open_book(spark, source)
    book.check_schemas()
    violations_df = OutputStore(spark, out_dir).replace(
        "violations", find_violations(book)
    )
    zero_counts_df = create_small_dataframe(
        spark, [(name, 0) for name in RULE_NAMES], "rule_name string, n_rows bigint"
    )
    counts_df = violations_df.select("rule_name", "n_rows").union(zero_counts_df)
    return counts_df.groupBy("rule_name").agg(*named_columns(n_rows="sum(n_rows)"))


def input_table_profile(spark: SparkSession, source: Source) -> DataFrame:
    """Return row, null and distinct counts for every column of the panel and ledger tables."""
    book = open_book(spark, source)
    return profile_columns({name: book.table(name) for name in CORE_TABLES})


def feature_table_profile(
    spark: SparkSession, source: Source, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return row, null and distinct counts per feature, to catch missing or constant values before training."""
    features = cycle_features(open_book(spark, source), settings.calendar)
    return profile_columns(
        {"training_set": features.training, "scoring_features": features.scoring}
    )


def panel_month_coverage(spark: SparkSession, source: Source) -> DataFrame:
    """Count rows, loans, entries and exits per snapshot month, and flag the latest month."""
    snapshots_df = open_book(spark, source).snapshots
    # Count a loan in every month it appears, and as an exit in the month after each consecutive run.
    loan_movements_df = (
        snapshots_df.groupBy("loanid")
        .agg(collect_set("snapshot_month").alias("months"))
        .selectExpr("months", "explode(months) AS month")
        .selectExpr("""stack(2,
                   month, 1, int(NOT array_contains(months, add_months(month, -1))), 0,
                   add_months(month, 1), 0, 0, int(NOT array_contains(months, add_months(month, 1)))
               ) AS (snapshot_month, n_loans, n_entered, n_left)""")
    )
    count_cols = ("n_rows", "n_loans", "n_entered", "n_left")
    return (
        snapshots_df.selectExpr("snapshot_month", "1 AS n_rows")
        .unionByName(loan_movements_df, allowMissingColumns=True)
        .groupBy("snapshot_month")
        .agg(*[F.sum(name).alias(name) for name in count_cols])
        .filter("n_loans > 0")
        .withColumn("is_latest", col("snapshot_month") == latest_month(snapshots_df))
    )


def overdue_tier_audit(spark: SparkSession, source: Source) -> DataFrame:
    """Compare the upstream overdue tier with the tier derived from days overdue, per month."""
    return (
        open_book(spark, source)
        .snapshots.select(*PANEL_KEY, "overdue_tiers", "days_overdue")
        .distinct()
        .groupBy(
            "snapshot_month",
            col("overdue_tiers").alias("stored_tier"),
            overdue_tier(col("days_overdue")).alias("derived_tier"),
        )
        .agg(*named_columns(n_loans="count(*)"))
        .selectExpr("*", "stored_tier <=> derived_tier AS agrees")
    )


def next_installment_audit(
    spark: SparkSession,
    source: Source,
    settings: Settings = DEFAULT_SETTINGS,
    loanid: str | None = None,
) -> DataFrame:
    """Return active loans whose next installment is missing, or is both rescheduled and postponed.

    If `loanid` is given, only that loan's rows are read.
    """
    book = open_book(spark, source)
    calendar = settings.calendar
    loan_filter = lit(True) if loanid is None else col("loanid") == loanid
    active_loans_df = build_cohort(book.snapshots.filter(loan_filter), calendar)
    audit_df = with_columns(
        with_due_features(
            active_loans_df, book.installments.filter(loan_filter), calendar
        ),
        reason="""
            CASE WHEN n_due = 0 THEN 'no_next_installment'
                 WHEN is_rescheduled_inst + is_postponed_inst = 2 THEN 'rescheduled_and_postponed'
            END""",
    )
    return audit_df.filter("reason IS NOT NULL").select(*KEY, "reason", "n_due")


def snapshot_ledger_reconciliation(
    spark: SparkSession, source: Source, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return snapshots whose arrears do not match the installment ledger at month end."""
    book = open_book(spark, source)
    snapshot_cols = ["installments_overdue", "days_overdue"]
    ledger_cols = [f"ledger_{name}" for name in snapshot_cols]
    months_df = book.snapshots.select("snapshot_month")
    return (
        book.snapshots.groupBy(*PANEL_KEY)
        .agg(*[any_value(name).alias(name) for name in snapshot_cols])
        .join(
            compute_ledger_arrears(book.installments, months_df, settings.clock),
            PANEL_KEY,
            "left",
        )
        .fillna(0, subset=ledger_cols)
        .filter(
            " OR ".join(
                f"{a} IS DISTINCT FROM {b}" for a, b in zip(snapshot_cols, ledger_cols)
            )
        )
        .join(book.installments.select("loanid").distinct(), "loanid")
        .select(*PANEL_KEY, *snapshot_cols, *ledger_cols)
    )


def training_value_counts(
    spark: SparkSession,
    source: Source,
    settings: Settings = DEFAULT_SETTINGS,
    columns: tuple[str, ...] = VALUE_COUNT_COLUMNS,
) -> DataFrame:
    """Count each non-null value in the given training set columns, ranked by descending frequency."""
    counts_df = (
        build_training_projection(
            open_book(spark, source), settings.training_calendar, columns
        )
        .selectExpr(*[f"string({name}) AS {name}" for name in columns])
        .unpivot([], list(columns), "column_name", "value_text")
        .dropna()
        .groupBy("column_name", "value_text")
        .agg(*named_columns(n_rows="count(*)"))
    )
    ranked_df = with_row_number(
        counts_df, ["column_name"], [desc("n_rows"), "value_text"]
    )
    return ranked_df.selectExpr(*counts_df.columns, "int(place) AS frequency_rank")


def feature_drift(
    spark: SparkSession, source: Source, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Measure each numeric feature's distribution drift between training and the scoring month."""
    features = cycle_features(open_book(spark, source), settings.calendar)
    return distribution_drift(features.training, features.scoring, NUMERIC_FEATURES)
