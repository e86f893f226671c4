"""Data quality checks for panel and ledger errors that the feature joins would silently ignore."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    coalesce,
    col,
    collect_list,
    count,
    inline,
    lit,
    struct,
)

from duecast.functions.expressions import (
    with_columns,
    create_small_dataframe,
    named_columns,
    union_by_name,
)
from duecast.functions.local_time import LocalTime
from duecast.functions.tiers import TIER_EDGES
from duecast.operators.joins import MIN_HOT_KEY_ROWS, skew_aware_join
from duecast.operators.labels import with_listed_flag
from duecast.operators.payments import IS_PAYMENT
from duecast.sources.book import LoanBook
from duecast.sources.scratch import materialize

# Table name -> rule name -> SQL expression for the violation count of each distinct row.
RULES = {
    "loan_snapshots": {
        "snapshot_repeat": "n_copies - 1",
        "snapshot_orphan": "int(is_orphan)",
        "bad_principal": "int(principal IS NULL OR principal <= 0)",
        "bad_days_overdue": f"int(days_overdue NOT BETWEEN 0 AND {TIER_EDGES[-1]})",
    },
    "loan_installments": {
        "installment_orphan": "int(is_orphan)",
        "undated_change": "int((is_rescheduled = 1 OR is_postponed = 1) AND changed_date IS NULL)",
    },
    "loan_transactions": {
        "transaction_repeat": "n_copies - 1",
        "transaction_orphan": "int(is_orphan)",
        "payment_without_amount": "int(lacks_amount)",
    },
    "loans": {"unknown_product": "int(NOT is_listed)"},
}
RULE_NAMES = [name for rules in RULES.values() for name in rules]


def find_violations(book: LoanBook) -> DataFrame:
    """Return each invalid row as a JSON `record`, once per `rule_name`, with its count in `n_rows`.

    Transactions are validated on a narrow projection, and full rows are fetched only for the
    invalid ones. Hot keys, such as a pooled account or a heavily duplicated row, are never
    shuffled to a single task.
    """
    missing_amount_cols = named_columns(
        lacks_amount=f"{IS_PAYMENT} AND transactionamount IS NULL"
    )
    input_dfs = {
        "loan_snapshots": _count_duplicates(book.snapshots),
        "loan_installments": book.installments,
        "loan_transactions": _count_duplicates(
            book.transactions.select("txn_no", "loanid", *missing_amount_cols)
        ),
    }
    loan_ids_df = union_by_name(
        [book.table(name).select("loanid") for name in input_dfs]
    )
    # Include hot keys even if they are not orphans, so `skew_aware_join` keeps them out of its shuffle.
    orphan_or_hot_keys_df = materialize(
        loan_ids_df.groupBy("loanid")
        .agg(*named_columns(n_rows="count(*)"))
        .join(book.loans.selectExpr("loanid", "false AS is_orphan"), "loanid", "left")
        .fillna(True, "is_orphan")
        .filter(f"is_orphan OR n_rows > {MIN_HOT_KEY_ROWS}")
    )
    flagged_dfs = {
        name: skew_aware_join(df, orphan_or_hot_keys_df, ["loanid"], "left")
        for name, df in input_dfs.items()
    }
    flagged_dfs["loans"] = with_listed_flag(book.loans, book.products)
    invalid_dfs = {
        table: df.filter(
            " OR ".join(f"{count_expr} > 0" for count_expr in RULES[table].values())
        )
        for table, df in flagged_dfs.items()
    }
    invalid_txns_df = materialize(
        with_columns(invalid_dfs["loan_transactions"], n_rows="n_copies").drop("loanid")
    )
    full_txns_df = skew_aware_join(book.transactions, invalid_txns_df, ["txn_no"])
    invalid_dfs["loan_transactions"] = full_txns_df.dropDuplicates(["txn_no"])

    def unpivot_violations(table: str) -> DataFrame:
        stack_args = ", ".join(
            f"'{name}', bigint({count_expr})"
            for name, count_expr in RULES[table].items()
        )
        return invalid_dfs[table].selectExpr(
            f"'{table}' AS table_name",
            f"stack({len(RULES[table])}, {stack_args}) AS (rule_name, n_rows)",
            f"to_json(struct({', '.join(book.table(table).columns)})) AS record",
        )

    return union_by_name(map(unpivot_violations, RULES)).filter("n_rows > 0")


def profile_columns(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return row, null and exact distinct counts for each column of each table.

    Tables are unpivoted to one row per cell and partially aggregated before the only large
    shuffle, so a frequent value contributes just one row per task.
    """
    key_cols = ["table_name", "column_name"]
    spark = next(iter(tables.values())).sparkSession
    columns, unpivoted_dfs = [], []
    for table, df in tables.items():
        unpivoted_dfs.append(_unpivot_columns(df, first_position=len(columns)))
        columns += [(table, column) for column in df.columns]
    counts_df = (
        union_by_name(unpivoted_dfs)
        .groupBy("position", "whole", "real", "text")
        .count()
        .select(
            "*",
            *named_columns(is_null="whole IS NULL AND real IS NULL AND text IS NULL"),
        )
        .groupBy("position")
        .agg(
            *named_columns(
                n_rows="sum(count)",
                n_null="sum(IF(is_null, count, 0))",
                n_distinct="count_if(NOT is_null)",
            )
        )
    )
    columns_df = create_small_dataframe(
        spark,
        [(position, *names) for position, names in enumerate(columns)],
        "position int, table_name string, column_name string",
    )
    return (
        columns_df.join(counts_df, "position", "left")
        .select(*key_cols, "n_rows", "n_null", "n_distinct")
        .fillna(0)
        .withColumn(
            "table_nulls", F.sum("n_null").over(Window.partitionBy("table_name"))
        )
    )


def compute_ledger_arrears(
    installments_df: DataFrame, months_df: DataFrame, clock: LocalTime
) -> DataFrame:
    """Return overdue installment counts and days overdue at each month end, for loans in arrears.

    Each installment is exploded only to the month ends in `months_df` at which it was overdue,
    usually none. This avoids a many-to-many join between a loan's installments and snapshots.
    """
    month_end_ms = clock.midnight_ms(add_months("snapshot_month", 1)).alias(
        "closing_ms"
    )
    month_ends_df = months_df.distinct().agg(
        collect_list(struct("snapshot_month", month_end_ms))
    )

    def is_overdue(month_end):
        was_paid = coalesce(col("paid_date") < month_end["closing_ms"], lit(False))
        return (col("due_date") < month_end["closing_ms"]) & ~was_paid

    paid_by_due_month = clock.month_of("paid_date") <= clock.month_of("due_date")
    return (
        installments_df.filter(~coalesce(paid_by_due_month, lit(False)))
        .withColumn("closings", month_ends_df.scalar())
        .select("loanid", "due_date", inline(F.filter("closings", is_overdue)))
        .groupBy("loanid", "snapshot_month")
        .agg(
            count("*").alias("ledger_installments_overdue"),
            F.max(clock.day_number("closing_ms") - clock.day_number("due_date")).alias(
                "ledger_days_overdue"
            ),
        )
    )


def _count_duplicates(df: DataFrame) -> DataFrame:
    return df.groupBy(*df.columns).agg(count("*").alias("n_copies"))


def _unpivot_columns(df: DataFrame, first_position: int) -> DataFrame:
    """Unpivot to one row per cell, with its column `position` and its value in a typed column."""
    stack_args = []
    for position, (name, dtype) in enumerate(df.dtypes, start=first_position):
        bigint_expr = "NULL"
        double_expr = "NULL"
        string_expr = "NULL"
        if dtype in ("bigint", "int", "boolean"):
            bigint_expr = name
        elif dtype == "date":
            bigint_expr = f"unix_date({name})"
        elif dtype == "double":
            double_expr = f"nanvl({name}, NULL)"
        else:
            string_expr = name
        stack_args.append(
            f"{position}, bigint({bigint_expr}), double({double_expr}), string({string_expr})"
        )
    return df.selectExpr(
        f"stack({len(stack_args)}, {', '.join(stack_args)}) AS (position, whole, real, text)"
    )
