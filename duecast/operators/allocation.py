"""Allocate each loan's payments to its installments, oldest first (FIFO)."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, expr

from duecast.functions.expressions import with_columns, named_columns, union_by_name
from duecast.functions.money import round_to_cents
from duecast.operators.payments import filter_payments
from duecast.operators.ranking import (
    running_totals,
    small_group_totals,
    choose_num_partitions,
)
from duecast.sources.scratch import materialize

# A loan with more payments and installments than this is a skewed key and is split across tasks.
MOST_ROWS_PER_LOAN = 25_000


def allocate_payments(
    installments_df: DataFrame, transactions_df: DataFrame
) -> DataFrame:
    """Compute each installment's `amount_due`, final `amount_covered` and time of full coverage.

    Amounts are rounded to cents, so sums are exact. A reversal can reopen a covered installment,
    so `covered_ms` is the time of the last payment before which the loan's cumulative amount paid
    was below its cumulative amount due. Sorting payments (by prior amount paid) together with
    installments (by cumulative amount due) turns this into a running maximum, which avoids a
    many-to-many join of payments to installments.

    Regular loans are partitioned by `loanid`, with the partition count based on the row count.
    Skewed loans (pooled accounts) are processed separately so that no task gets all of their rows.
    """
    input_dfs = [
        installments_df.select(
            "loanid",
            "inst_no",
            "due_date",
            "paid_date",
            "principal_due",
            "interest_due",
        ),
        filter_payments(transactions_df),
    ]
    ids_df = union_by_name(df.select("loanid") for df in input_dfs)
    counts_df = ids_df.groupBy("loanid").count()
    skewed_df = materialize(
        counts_df.filter(col("count") > MOST_ROWS_PER_LOAN).toDF("pool", "n_rows")
    )
    is_skewed = expr("loanid <=> pool")
    num_partitions = choose_num_partitions(ids_df.sparkSession, ids_df.count())
    repartition_args = [num_partitions, "loanid"] if num_partitions else ["loanid"]

    dues_df, payments_df = (
        df.join(broadcast(skewed_df), is_skewed, "anti").repartition(*repartition_args)
        for df in input_dfs
    )
    regular_df = _compute_allocations(
        dues_df, payments_df.distinct(), small_group_totals
    )
    if skewed_df.isEmpty():
        return regular_df
    dues_df, payments_df = (
        df.join(broadcast(skewed_df), is_skewed, "semi") for df in input_dfs
    )
    return regular_df.unionByName(
        _compute_allocations(dues_df, payments_df.distinct(), running_totals)
    )


def _compute_allocations(
    installments_df: DataFrame,
    payments_df: DataFrame,
    totals_fn: Callable[..., DataFrame],
) -> DataFrame:
    payments_df = with_columns(payments_df, amount=round_to_cents("transactionamount"))
    paid_df = totals_fn(
        payments_df,
        ["loanid"],
        ["txn_date", "txn_no"],
        {"paid": "amount", "payment_no": "1"},
    ).select(
        "loanid",
        "txn_no",
        "txn_date",
        "paid_total",
        *named_columns(
            level="IF(payment_no = 1, NULL, paid - amount)", is_payment="true"
        ),
    )
    amount_due = f"greatest({round_to_cents('principal_due')} + {round_to_cents('interest_due')}, 0)"
    dues_df = installments_df.select(
        "loanid", "inst_no", "due_date", "paid_date", *named_columns(due=amount_due)
    )
    owed_df = totals_fn(
        dues_df, ["loanid"], ["due_date", "inst_no"], {"level": "due"}
    ).selectExpr(
        "loanid", "inst_no", "paid_date", "due", "level", "false AS is_payment"
    )
    merged_df = totals_fn(
        union_by_name([paid_df, owed_df]),
        ["loanid"],
        ["level", "is_payment", "txn_no", "inst_no"],
        {"crossed_ms": "txn_date", "received": "paid_total"},
        combine="max",
    )
    return merged_df.filter("NOT is_payment").select(
        "loanid",
        "inst_no",
        *named_columns(
            amount_due="double(due)",
            amount_covered="double(least(greatest(received_total - level + due, 0), due))",
            covered_ms="IF(received_total >= level, crossed_ms, NULL)",
        ),
        "paid_date",
    )
