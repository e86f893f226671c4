"""Transaction features for each loan as of the start of a label month.

Pooled accounts can heavily skew transactions by loan, so nothing here sorts or collects a loan's
rows. Every feature is built from aggregates that support partial aggregation before the shuffle.
"""

from itertools import pairwise, starmap

from pyspark.sql import DataFrame

from duecast.functions.expressions import with_columns, named_columns
from duecast.functions.label_calendar import LabelCalendar, days_since
from duecast.functions.local_time import shift_month
from duecast.functions.money import money_sum

IS_PAYMENT = "txn_type = 'pay_installment'"
AMOUNT_PAID = money_sum("transactionamount")
# Structs compare field by field, so the max of this struct is the latest transaction.
TXN_ORDER_STRUCT = "struct(txn_date, txn_no, txn_type, transactionamount)"

MONTHS_BACK = (3, 2, 1)
PAYMENT_HISTORY_COLUMNS = [
    *[f"paid_month_{n}" for n in MONTHS_BACK],
    *[f"paid_insts_{n}" for n in MONTHS_BACK],
    *[f"is_paid_month_{n}" for n in MONTHS_BACK],
    "paid_month_last3",
    "is_paid_month_last3",
]
CADENCE_COLUMNS = [
    "avg_time_betw_payments",
    "avg_time_betw_payments_3m",
    "months_since_last_payment",
    "avg_time_betw_payments_isna",
    "avg_time_betw_payments_3m_isna",
]
ACTIVITY_COLUMNS = [
    "last_activity_date",
    "last_txn_no",
    "last_txn_type",
    "last_txn_amount",
]


def filter_payments(transactions: DataFrame) -> DataFrame:
    """Return installment payments as posted, including duplicates."""
    columns = ["txn_no", "loanid", "txn_date", "transactionamount"]
    return transactions.filter(IS_PAYMENT).select(*columns)


def deduplicate_payments(transactions: DataFrame) -> DataFrame:
    """Return installment payments with duplicate postings removed."""
    return filter_payments(transactions).distinct()


def mean_gap_expr(first_day: str, last_day: str, n_payments: str) -> str:
    """Return SQL for the mean days between consecutive payments; null with fewer than two.

    Consecutive gaps sum to the span from the first payment to the last, so the mean can be
    computed without reading or sorting the payments in between.
    """
    return (
        f"IF({n_payments} > 1, ({last_day} - {first_day}) / ({n_payments} - 1), NULL)"
    )


def aggregate_monthly_payments(
    transactions: DataFrame, calendar: LabelCalendar
) -> DataFrame:
    """Aggregate payments to one row per loan, covering all label months.

    `first_day` is the day of the loan's first payment. The `months` array runs from three months
    before the first label month through the last label month. Each element holds the amount `paid`
    in that month, plus the count and last day of all earlier payments.
    """
    clock = calendar.clock
    month_starts = [
        shift_month(calendar.first, -n) for n in MONTHS_BACK
    ] + calendar.months

    def month_totals_expr(start_ms: int, end_ms: int) -> str:
        amount = f"IF(txn_date >= {start_ms}L AND txn_date < {end_ms}L, transactionamount, NULL)"
        return f"""struct(
            {money_sum(amount)} AS paid,
            count_if(txn_date < {start_ms}L) AS n_before,
            max(IF(txn_date < {start_ms}L, day, NULL)) AS last_day_before)"""

    month_structs = ", ".join(
        starmap(
            month_totals_expr, pairwise(map(clock.ms, [*month_starts, calendar.end]))
        )
    )
    return (
        deduplicate_payments(
            transactions.filter(f"txn_date < {clock.ms(calendar.end)}L")
        )
        .withColumn("day", clock.day_number("txn_date"))
        .groupBy("loanid")
        .agg(*named_columns(first_day="min(day)", months=f"array({month_structs})"))
    )


def with_payment_features(
    cohort: DataFrame, transactions: DataFrame, calendar: LabelCalendar
) -> DataFrame:
    """Add the `PAYMENT_HISTORY_COLUMNS` and the mean payment gaps with their null indicators.

    Also adds `has_payment`, which feeds the label and is the only new feature or flag that uses
    data from the label month itself.
    """
    lagged = {
        n: f"months[calendar_index + {len(MONTHS_BACK) - n}]" for n in (*MONTHS_BACK, 0)
    }
    amounts = {f"paid_month_{n}": f"coalesce({lagged[n]}.paid, 0)" for n in MONTHS_BACK}
    flags = {
        f"is_paid_month_{n}": f"IF({lagged[n]}.paid > 0, 1, 0)" for n in MONTHS_BACK
    }
    counts = {
        f"paid_insts_{n}": f"coalesce({lagged[n - 1]}.n_before - {lagged[n]}.n_before, 0)"
        for n in MONTHS_BACK
    }
    last_day = f"{lagged[0]}.last_day_before"
    n_payments = f"{lagged[0]}.n_before"
    # The first gap ending in the three-month window starts at the last payment before the window.
    first_day_3m = f"coalesce({lagged[3]}.last_day_before, first_day)"
    n_payments_3m = f"({n_payments} - greatest({lagged[3]}.n_before - 1, 0))"
    features = with_columns(
        cohort.join(
            aggregate_monthly_payments(transactions, calendar), "loanid", "left"
        ),
        **amounts,
        **counts,
        **flags,
        paid_month_last3=" + ".join(amounts.values()),
        is_paid_month_last3=" + ".join(flags.values()),
        avg_time_betw_payments=mean_gap_expr("first_day", last_day, n_payments),
        avg_time_betw_payments_3m=mean_gap_expr(first_day_3m, last_day, n_payments_3m),
        has_payment=f"{lagged[0]}.paid IS NOT NULL",
    )
    return with_columns(
        features,
        avg_time_betw_payments_isna="int(avg_time_betw_payments IS NULL)",
        avg_time_betw_payments_3m_isna="int(avg_time_betw_payments_3m IS NULL)",
    )


def with_last_activity(
    cohort: DataFrame, transactions: DataFrame, calendar: LabelCalendar
) -> DataFrame:
    """Add the `ACTIVITY_COLUMNS` from the latest transaction of any type before the label month.

    Transactions are aggregated to one row per loan, with one candidate per label month: the latest
    transaction between the start of the previous label month and the start of that one.
    """
    month_starts_ms = [calendar.clock.ms(month) for month in calendar.months]
    next_month_index = " + ".join(
        f"int(txn_date >= {start_ms}L)" for start_ms in month_starts_ms
    )
    candidate_exprs = ", ".join(
        f"max(IF(leads_up_to = {index}, {TXN_ORDER_STRUCT}, NULL))"
        for index in range(len(month_starts_ms))
    )
    per_loan = (
        with_columns(
            transactions.filter(calendar.is_history("txn_date")),
            leads_up_to=next_month_index,
        )
        .groupBy("loanid")
        .agg(*named_columns(candidates=f"array({candidate_exprs})"))
    )
    joined = with_columns(
        cohort.join(per_loan, "loanid", "left"),
        latest="array_max(slice(candidates, 1, calendar_index + 1))",
    )
    return with_columns(
        joined,
        last_activity_date=days_since("latest.txn_date"),
        last_txn_no="latest.txn_no",
        last_txn_type="latest.txn_type",
        last_txn_amount="latest.transactionamount",
    )
