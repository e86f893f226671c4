"""Jobs that ingest snapshot exports, corrections and ledger extracts into month-partitioned tables."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from duecast.concurrency import run_concurrently
from duecast.functions.expressions import with_columns, named_columns, union_by_name
from duecast.functions.local_time import shift_month
from duecast.operators.panel_updates import (
    validate_updates,
    upsert_panel,
    initialize_panel,
)
from duecast.operators.schedule import AMOUNT_DUE
from duecast.settings import DEFAULT_SETTINGS, Settings
from duecast.sources.book import Source, open_book
from duecast.sources.exports import export_suffix, read_export
from duecast.sources.outputs import OutputStore

PANEL_TABLE = "loan_snapshots"

# Ledger table name -> (timestamp column, amount expression summed for the control total).
EXTRACT_SPECS = {
    "loan_installments": ("due_date", AMOUNT_DUE),
    "loan_transactions": ("txn_date", "coalesce(transactionamount, 0)"),
}


def load_snapshot_export(
    spark: SparkSession,
    export_dir: str,
    settings: Settings = DEFAULT_SETTINGS,
    out_dir: str | None = None,
) -> DataFrame:
    """Overwrite the stored panel with the export for the run date and return monthly totals."""
    export_df = read_export(spark, export_dir, settings.export_month)
    panel_df = OutputStore(spark, out_dir).replace(
        PANEL_TABLE, _snapshots_to_panel(export_df), by_month="snapshot_month"
    )
    totals_df = panel_df.groupBy("snapshot_month").agg(
        lit(export_suffix(settings.export_month)).alias("export_suffix"),
        *named_columns(n_loans="count(*)", total_wallet="coalesce(sum(wallet), 0)"),
    )
    return totals_df.select(lit(settings.as_of).alias("as_of"), "*")


def snapshot_panel_upsert(
    spark: SparkSession,
    source: Source,
    out_dir: str | None = None,
    keep_original: bool = True,
) -> DataFrame:
    """Upsert new, late-arriving and restated snapshots into the stored panel and return the panel.

    The first run initializes the panel from the book's snapshots. Only partitions with a valid
    update are rewritten; each invalid update is appended once to `snapshot_quarantine` with a
    reason. If `keep_original` is false, the initial snapshots are not written as a separate version.
    """
    book = open_book(spark, source)
    outputs = OutputStore(spark, out_dir)
    panel_table = outputs.table(PANEL_TABLE, by_month="snapshot_month")
    if keep_original and not panel_table.exists():
        panel_table.replace(_snapshots_to_panel(book.snapshots))

    valid_df, invalid_df = validate_updates(book.snapshot_updates)
    quarantine_table = outputs.table("snapshot_quarantine")
    if quarantine_table.exists():
        invalid_df = invalid_df.join(
            quarantine_table.read(), "delivery_no", "left_anti"
        )
    quarantine_table.append(invalid_df)

    if not panel_table.exists():
        panel_table.replace(initialize_panel(book.snapshots, valid_df))
        return panel_table.read()

    # Collect one value per calendar month and filter on literals to enable partition pruning.
    # Use strings because Python dates before year 1000 do not survive the round trip.
    month_rows = valid_df.selectExpr("string(snapshot_month)").distinct().collect()
    month_literals = [lit(month).cast("date") for (month,) in month_rows]
    affected_df = panel_table.read().filter(col("snapshot_month").isin(month_literals))
    panel_table.replace_months(upsert_panel(affected_df, valid_df))
    return panel_table.read()


def ledger_window_extract(
    spark: SparkSession,
    source: Source,
    settings: Settings = DEFAULT_SETTINGS,
    out_dir: str | None = None,
    start_date: date | None = None,
    end_date: date | None = None,
) -> DataFrame:
    """Extract the ledger rows in a date window into monthly partitions and return control totals.

    The window is [`start_date`, `end_date`), by default from four months before the first label
    month to the start of the scoring month. Existing rows outside the window are preserved.
    """
    start = start_date or shift_month(settings.calendar.first, -4)
    end = end_date or settings.scoring_month
    if start >= end:
        raise ValueError(f"the window from {start} to {end} is empty")
    book = open_book(spark, source)
    outputs = OutputStore(spark, out_dir)
    clock = settings.clock

    def overlaps_window(month: date) -> bool:
        return start.replace(day=1) <= month < end

    def extract_table(name: str) -> DataFrame:
        timestamp_col, amount_expr = EXTRACT_SPECS[name]
        in_window = clock.between(timestamp_col, start, end)
        table = outputs.table(f"extracts/{name}", by_month="local_month")
        df = book.table(name).filter(in_window)
        if name == "loan_transactions":
            df = df.distinct()
        df = df.withColumn("local_month", clock.month_of(timestamp_col))
        # When overwriting a partially covered month, preserve its rows outside the window.
        partial_months = [day.replace(day=1) for day in (start, end) if day.day != 1]
        if partial_months and table.exists():
            outside_window_df = table.read().filter(
                col("local_month").isin(partial_months) & ~in_window
            )
            df = df.unionByName(outside_window_df)
        table.replace_months(df, retire=overlaps_window)
        return (
            table.read()
            .filter(in_window)
            .groupBy(lit(name).alias("source_table"), "local_month")
            .agg(
                *named_columns(
                    n_rows="count(*)",
                    n_loans="count(DISTINCT loanid)",
                    first_ms=f"min({timestamp_col})",
                    last_ms=f"max({timestamp_col})",
                    total_amount=f"sum({amount_expr})",
                )
            )
        )

    return union_by_name(run_concurrently(spark, extract_table, EXTRACT_SPECS).values())


def _snapshots_to_panel(snapshots_df: DataFrame) -> DataFrame:
    """Deduplicate snapshots and add a null `delivery_no` to mark them as not yet updated."""
    return with_columns(snapshots_df.distinct(), delivery_no="bigint(NULL)")
