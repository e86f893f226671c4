"""Streaming jobs that incrementally update per-loan tables from new ledger and snapshot files.

Each job processes all files that have arrived since its last run in `out_dir`, upserts the changed
rows and returns the full table. If `settings.poll_seconds` is set, it runs continuously instead.

There are no watermarks: late data is never dropped, and results do not depend on arrival order or
micro-batch boundaries. All state uses Spark's built-in aggregates, which are partially aggregated
before the shuffle, so a hot key such as a pooled account does not overload a single task.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from duecast.functions.expressions import with_columns, named_columns
from duecast.operators.payments import (
    AMOUNT_PAID,
    TXN_ORDER_STRUCT,
    mean_gap_expr,
    filter_payments,
)
from duecast.operators.schedule import AMOUNT_DUE
from duecast.settings import DEFAULT_SETTINGS, Settings
from duecast.sources.book import open_book
from duecast.sources.outputs import OutputStore
from duecast.streaming.live_table import UpsertTable, read_stream

# Treat a shortfall of up to half a cent as rounding error.
COVERAGE_TOLERANCE = 0.005


def stream_monthly_payments(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULT_SETTINGS,
    out_dir: str | None = None,
) -> DataFrame:
    """Maintain the payment count and total amount per loan and month."""
    totals_df = (
        _deduplicate_payment_stream(read_stream(spark, data_dir, "loan_transactions"))
        .groupBy("loanid", settings.clock.month_of("txn_date").alias("local_month"))
        .agg(
            *named_columns(
                paid_insts="count(*)",
                paid_amount=f"coalesce({AMOUNT_PAID}, 0)",
                is_paid=f"IF({AMOUNT_PAID} > 0, 1, 0)",
            )
        )
    )
    path = OutputStore(spark, out_dir).path("monthly_payments")
    return UpsertTable(spark, path, ["loanid", "local_month"]).follow(
        totals_df, settings.poll_seconds
    )


def stream_last_activity(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULT_SETTINGS,
    out_dir: str | None = None,
) -> DataFrame:
    """Maintain each loan's latest transaction; a late-arriving older one never overwrites it."""
    latest_txn_df = (
        read_stream(spark, data_dir, "loan_transactions")
        .groupBy("loanid")
        .agg(*named_columns(latest=f"max({TXN_ORDER_STRUCT})"))
        .selectExpr(
            "loanid",
            "latest.txn_no AS last_txn_no",
            "latest.txn_date AS last_txn_date",
            "latest.txn_type AS last_txn_type",
            "latest.transactionamount AS last_txn_amount",
        )
    )
    path = OutputStore(spark, out_dir).path("last_activity")
    return UpsertTable(spark, path, ["loanid"]).follow(
        latest_txn_df, settings.poll_seconds
    )


def stream_collection_status(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULT_SETTINGS,
    out_dir: str | None = None,
) -> DataFrame:
    """Track which loans due in the scoring month are `unpaid`, `short` or `covered`.

    The loans due, their amounts and their officers are snapshotted on the month's first run.
    """
    calendar = settings.scoring_calendar
    outputs = OutputStore(
        spark, OutputStore(spark, out_dir).path(f"collections/{calendar.first:%Y-%m}")
    )
    if not outputs.has("due"):
        book = open_book(spark, data_dir)
        amounts_due_df = (
            book.installments.filter(calendar.covers("due_date"))
            .groupBy("loanid")
            .agg(*named_columns(amount_due=f"sum({AMOUNT_DUE})"))
        )
        with_officers_df = amounts_due_df.join(book.loans, "loanid", "left")
        outputs.replace(
            "due", with_officers_df.select("loanid", "officer_id", "amount_due")
        )
    due_df = outputs.table("due").read()

    status_table = UpsertTable(spark, outputs.path("status"), ["loanid"])
    unpaid_defaults = {
        "n_payments": "0L",
        "amount_paid": "0D",
        "first_payment_ms": "bigint(NULL)",
    }
    status_table.start_from(with_columns(due_df, **unpaid_defaults, status="'unpaid'"))
    transactions_df = read_stream(spark, data_dir, "loan_transactions").filter(
        calendar.covers("txn_date")
    )
    payment_totals_df = (
        _deduplicate_payment_stream(
            transactions_df.filter("transactionamount IS NOT NULL")
        )
        .groupBy("loanid")
        .agg(
            *named_columns(
                n_payments="count(*)",
                amount_paid=AMOUNT_PAID,
                first_payment_ms="min(txn_date)",
            )
        )
    )
    status_expr = (
        f"IF(amount_paid >= amount_due - {COVERAGE_TOLERANCE}D, 'covered', 'short')"
    )

    def add_status(batch_df: DataFrame) -> DataFrame:
        return with_columns(due_df.join(batch_df, "loanid"), status=status_expr)

    return status_table.follow(payment_totals_df, settings.poll_seconds, add_status)


def stream_payment_cadence(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULT_SETTINGS,
    out_dir: str | None = None,
) -> DataFrame:
    """Maintain the mean and the most recent gap between each loan's payments.

    The state stores each loan's distinct payment days rather than individual payments. This handles
    a late payment that falls between two known ones while bounding state size by the number of days.
    """
    summary_df = (
        _deduplicate_payment_stream(read_stream(spark, data_dir, "loan_transactions"))
        .withColumn("day", settings.clock.day_number("txn_date"))
        .groupBy("loanid")
        .agg(
            *named_columns(
                n_payments="count(*)",
                last_payment_ms="max(txn_date)",
                days="sort_array(collect_set(day), false)",
                # True if the min and max txn_no on the latest payment day differ.
                paid_twice_on_last_day=(
                    "min(struct(-day, txn_no)).txn_no != max(struct(day, txn_no)).txn_no"
                ),
            )
        )
    )
    cadence_df = summary_df.select(
        "loanid",
        "n_payments",
        "last_payment_ms",
        *named_columns(
            avg_time_betw_payments=mean_gap_expr(
                "array_min(days)", "days[0]", "n_payments"
            ),
            last_gap_days="IF(paid_twice_on_last_day, 0, days[0] - get(days, 1))",
        ),
    )
    path = OutputStore(spark, out_dir).path("payment_cadence")
    return UpsertTable(spark, path, ["loanid"]).follow(
        cadence_df, settings.poll_seconds
    )


def stream_loan_profile(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULT_SETTINGS,
    out_dir: str | None = None,
) -> DataFrame:
    """Maintain each loan's arrears profile incrementally, without rereading its history."""
    profiles_df = (
        read_stream(spark, data_dir, "loan_snapshots")
        .filter(~col("snapshot_month").isin(*settings.excluded_months))
        .groupBy("loanid")
        .agg(
            *named_columns(
                n_months="bigint(size(collect_set(snapshot_month)))",
                latest_month="max(snapshot_month)",
                principal="min_by(principal, IF(principal IS NULL, NULL, snapshot_month))",
                last_wallet="max_by(wallet, IF(wallet IS NULL, NULL, snapshot_month))",
                max_days_overdue="max(days_overdue)",
                last_overdue_month="max(IF(installments_overdue <=> 0, NULL, snapshot_month))",
                latest_tier="max_by(overdue_tiers, snapshot_month)",
            )
        )
    )
    path = OutputStore(spark, out_dir).path("loan_profile")
    return UpsertTable(spark, path, ["loanid"]).follow(
        profiles_df, settings.poll_seconds
    )


def _deduplicate_payment_stream(transactions_df: DataFrame) -> DataFrame:
    """Return installment payments deduplicated by `txn_no`, however late the duplicates arrive.

    Streaming deduplication has no map-side step, so a heavily duplicated key would be shuffled to
    a single task. To limit this skew, each Arrow batch is deduplicated first.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            _, first_indices = np.unique(batch["txn_no"], return_index=True)
            yield batch.take(first_indices)

    payments_df = filter_payments(transactions_df)
    return payments_df.mapInArrow(
        deduplicate_batches, payments_df.schema
    ).dropDuplicates(["txn_no"])
