"""Portfolio reports: default rates, tier transitions and ledger activity."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from duecast.functions.expressions import with_columns, named_columns, union_by_name
from duecast.functions.local_time import month_number, shift_month
from duecast.operators.features import build_training_projection
from duecast.operators.history import BORROWER_COLUMNS, HistoryFeatureSpec
from duecast.operators.labels import LABEL, build_labelled_cohort
from duecast.operators.payments import deduplicate_payments
from duecast.operators.schedule import days_early
from duecast.operators.transitions import (
    TIER_OR_UNKNOWN,
    latest_month,
    forecast_tier_counts,
    aggregate_tier_transitions,
    compute_transition_probabilities,
)
from duecast.settings import DEFAULT_SETTINGS, Settings
from duecast.sources.book import Source, open_book

AT_RISK_DAYS = 30
# 2**14 HyperLogLog registers give a standard error of 0.8% and take 16 kB per month.
SKETCH_BITS = 14
QUANTILES = {"p01": 0.01, "p10": 0.1, "p50": 0.5, "p90": 0.9}


def tier_default_crosstab(
    spark: SparkSession, source: Source, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Count paid and defaulted training loans per label month and overdue tier."""
    return (
        build_training_projection(
            open_book(spark, source), settings.training_calendar, ["overdue_tiers"]
        )
        .filter("overdue_tiers IS NOT NULL")
        .groupBy("label_month", "overdue_tiers")
        .agg(
            *named_columns(
                n_paid=f"count_if({LABEL} = 0)",
                n_defaults=f"count_if({LABEL} = 1)",
                default_rate=f"avg({LABEL})",
            )
        )
    )


def default_rate_breakdown(
    spark: SparkSession, source: Source, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compute monthly default rates and defaulted balances by region, sector, gender and borrower type."""
    latest_values_spec = HistoryFeatureSpec(reads=("wallet", *BORROWER_COLUMNS))
    labelled_df = build_labelled_cohort(
        open_book(spark, source), settings.calendar, latest_values_spec
    )
    dimensions = ["all", *BORROWER_COLUMNS]
    return (
        with_columns(labelled_df, all="string(NULL)")
        .unpivot(["label_month", LABEL, "wallet"], dimensions, "dimension", "category")
        .groupBy("label_month", "dimension", "category")
        .agg(
            *named_columns(
                n_loans="count(*)",
                n_defaults=f"count_if({LABEL} = 1)",
                default_rate=f"avg({LABEL})",
                defaulted_wallet=f"coalesce(sum(IF({LABEL} = 1, wallet, NULL)), 0)",
            )
        )
    )


def tier_roll_rates(spark: SparkSession, source: Source) -> DataFrame:
    """Compute roll rates: the share of each tier's loans moving to each tier month over month."""
    return with_columns(
        aggregate_tier_transitions(open_book(spark, source).snapshots),
        roll_rate="n_loans / sum(n_loans) OVER (PARTITION BY snapshot_month, from_tier)",
    )


def tier_projection(spark: SparkSession, source: Source, months: int = 12) -> DataFrame:
    """Forecast the monthly tier distribution of each region's current loans from historical roll rates."""
    snapshots_df = open_book(spark, source).snapshots
    initial_counts_df = (
        snapshots_df.filter(col("snapshot_month") == latest_month(snapshots_df))
        .groupBy("governorate", *named_columns(from_tier=TIER_OR_UNKNOWN))
        .agg(*named_columns(n_loans="count(DISTINCT loanid)"))
    )
    return forecast_tier_counts(
        initial_counts_df,
        compute_transition_probabilities(aggregate_tier_transitions(snapshots_df)),
        "governorate",
        months,
    )


def vintage_arrears(
    spark: SparkSession, source: Source, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compute the share of loans and balance over 30 days overdue, by issue month and months on book.

    This shows whether newer vintages become delinquent earlier than older ones did, in which case
    models trained on the older vintages are no longer reliable.
    """
    is_late_sql = f"days_overdue > {AT_RISK_DAYS}"
    months_on_book = month_number("snapshot_month") - month_number("issue_month")
    return (
        open_book(spark, source)
        .snapshots.filter("issuedate IS NOT NULL AND days_overdue IS NOT NULL")
        .withColumn("issue_month", settings.clock.month_of("issuedate"))
        .select("loanid", "snapshot_month", "issue_month", "days_overdue", "wallet")
        .distinct()
        .groupBy("issue_month", months_on_book.alias("months_on_book"))
        .agg(
            *named_columns(
                n_loans="count(*)",
                share_late=f"avg(int({is_late_sql}))",
                wallet_at_risk=f"try_divide(sum(IF({is_late_sql}, wallet, 0)), sum(wallet))",
            )
        )
    )


def label_window_totals(
    spark: SparkSession, source: Source, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return installment and payment totals for each label month's label and lookback windows."""
    book = open_book(spark, source)
    calendar = settings.calendar
    clock = settings.clock
    date_range = shift_month(calendar.first, -4), calendar.end

    def aggregate_by_month(df: DataFrame, time_col: str, **agg_exprs: str) -> DataFrame:
        month_ms = clock.midnight_ms(clock.month_of(time_col)).alias("month_ms")
        return (
            df.filter(clock.between(time_col, *date_range))
            .groupBy(month_ms)
            .agg(*named_columns(**agg_exprs))
        )

    due_df = aggregate_by_month(book.installments, "due_date", n_due="count(*)")
    paid_df = aggregate_by_month(
        deduplicate_payments(book.transactions),
        "txn_date",
        n_payments="count(*)",
        amount_paid="sum(transactionamount)",
    )
    # A placeholder row that matches no window ensures that empty windows still appear in the result.
    placeholder_df = spark.range(1).selectExpr("bigint(NULL) AS month_ms")
    windows_df = calendar.spread(
        union_by_name([due_df, paid_df, placeholder_df])
    ).selectExpr(
        "*",
        """stack(4, 'label', start_ms, end_ms,
                    'last_month', back1_ms, start_ms,
                    'history', back3_ms, start_ms,
                    'timing', back4_ms, start_ms) AS (window_name, from_ms, to_ms)""",
    )
    total_exprs = {
        name: f"coalesce(sum({name}) FILTER (WHERE month_ms >= from_ms AND month_ms < to_ms), 0)"
        for name in ("n_due", "n_payments", "amount_paid")
    }
    return (
        windows_df.groupBy("label_month", "window_name", "from_ms", "to_ms")
        .agg(*named_columns(**total_exprs))
        .withColumnsRenamed({"from_ms": "start_ms", "to_ms": "end_ms"})
    )


def daily_ledger_totals(
    spark: SparkSession, source: Source, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Aggregate transaction counts, loan counts and amounts by local date and transaction type."""
    clock = settings.clock
    return (
        open_book(spark, source)
        .transactions.withColumn("local_date", clock.date_of("txn_date"))
        .select("txn_no", "local_date", "txn_type", "loanid", "transactionamount")
        .distinct()
        .groupBy("local_date", "txn_type")
        .agg(
            clock.midnight_ms("local_date").alias("day_start_ms"),
            *named_columns(
                n_txns="count(*)",
                n_loans="count(DISTINCT loanid)",
                total_amount="coalesce(sum(transactionamount), 0)",
            ),
        )
    )


def approx_distinct_loans(
    spark: SparkSession, source: Source, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Estimate the number of distinct paying loans per month, over a rolling three months and to date.

    Each month is aggregated into one HyperLogLog sketch. Longer periods merge those sketches, so
    the window functions process only one row per month.
    """
    monthly_sketches_df = (
        deduplicate_payments(open_book(spark, source).transactions)
        .groupBy(settings.clock.month_of("txn_date").alias("local_month"))
        .agg(
            *named_columns(
                n_payments="count(*)",
                payers=f"hll_sketch_agg(xxhash64(loanid), {SKETCH_BITS})",
            )
        )
        .withColumn("month_no", month_number("local_month"))
    )

    def distinct_loans_sql(frame_start: str) -> str:
        return f"hll_sketch_estimate(hll_union_agg(payers) OVER (ORDER BY month_no RANGE {frame_start}))"

    return monthly_sketches_df.select(
        "local_month",
        "n_payments",
        *named_columns(
            loans_in_month="hll_sketch_estimate(payers)",
            loans_in_3_months=distinct_loans_sql("2 PRECEDING"),
            loans_to_date=distinct_loans_sql("UNBOUNDED PRECEDING"),
        ),
    )


def approx_early_days_quantiles(
    spark: SparkSession, source: Source, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compute per-product quantiles of how many days early installments are paid (lowest is latest).

    Installments are pre-aggregated by loan and days early before the join to loans, to avoid skew.
    Quantiles come from each product's histogram, which stays small because it has one bin per day.
    """
    book = open_book(spark, source)
    histogram_df = (
        book.installments.filter("paid_date IS NOT NULL")
        .groupBy("loanid", days_early(settings.clock).alias("days_early"))
        .count()
        .join(book.loans, "loanid", "left")
        .groupBy("product_id", "days_early")
        .agg(*named_columns(n="sum(count)"))
    )
    cumulative_df = with_columns(
        histogram_df,
        so_far="sum(n) OVER (PARTITION BY product_id ORDER BY days_early)",
        n_paid="sum(n) OVER (PARTITION BY product_id)",
    )
    quantile_exprs = {
        name: f"min(IF(so_far >= {q}D * n_paid, days_early, NULL))"
        for name, q in QUANTILES.items()
    }
    return cumulative_df.groupBy("product_id", "n_paid").agg(
        *named_columns(**quantile_exprs)
    )
