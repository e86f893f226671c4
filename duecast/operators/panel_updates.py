"""Validate late-arriving and restated snapshot rows and upsert them into the panel."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    collect_set,
    concat_ws,
    inline,
    max_by,
    struct,
    when,
)

from duecast.operators.history import collect_loan_histories
from duecast.sources.exports import parse_month
from duecast.sources.schemas import SNAPSHOT_VALUE_COLUMNS

PANEL_KEY = ["loanid", "snapshot_month"]
# A loan ID is exactly 24 lower-case hexadecimal digits.
LOANID_PATTERN = r"\A[0-9a-f]{24}\z"


def validate_updates(updates: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split updates into valid rows, with the month parsed, and rejected rows with a `reason`.

    Values are never trimmed or repaired, because guessing an ID could restate the wrong loan.
    """
    parsed_month = parse_month(col("snapshot_month"))
    rejection_reasons = concat_ws(
        ",",
        when(col("loanid").rlike(LOANID_PATTERN), None).otherwise("invalid_loanid"),
        when(parsed_month.isNull(), "invalid_month"),
    )
    checked = updates.withColumn("reason", rejection_reasons)
    valid_updates = (
        checked.filter("reason = ''")
        .withColumn("snapshot_month", parsed_month)
        .drop("reason")
    )
    return valid_updates, checked.filter("reason != ''").distinct()


def upsert_panel(panel: DataFrame, valid_updates: DataFrame) -> DataFrame:
    """Upsert updates into the panel, keeping the highest `delivery_no` per loan and month.

    The panel stores each row's `delivery_no`, so the upsert is idempotent and updates may arrive
    out of order or in several batches. Original rows have a null `delivery_no` and are replaced by
    any update.
    """
    latest_updates = _newest(
        valid_updates.unionByName(panel.filter("delivery_no IS NOT NULL"))
    )
    original_rows = panel.filter("delivery_no IS NULL").join(
        latest_updates, PANEL_KEY, "left_anti"
    )
    return original_rows.unionByName(latest_updates)


def initialize_panel(snapshots: DataFrame, valid_updates: DataFrame) -> DataFrame:
    """Like `upsert_panel`, for snapshots that may have duplicates and have never been updated.

    A single shuffle of one row per loan covers both the deduplication and the join to the updates.
    """
    updated_months = valid_updates.groupBy("loanid").agg(
        collect_set("snapshot_month").alias("sent")
    )
    original_rows = (
        collect_loan_histories(snapshots, SNAPSHOT_VALUE_COLUMNS)
        .join(updated_months, "loanid", "left")
        .select("loanid", "sent", inline("history"))
        .filter("array_contains(sent, snapshot_month) IS NOT TRUE")
        .drop("sent")
    )
    return original_rows.unionByName(_newest(valid_updates), allowMissingColumns=True)


def _newest(updates: DataFrame) -> DataFrame:
    latest_record = max_by(
        struct(*SNAPSHOT_VALUE_COLUMNS, "delivery_no"), "delivery_no"
    )
    return (
        updates.groupBy(*PANEL_KEY)
        .agg(latest_record.alias("newest"))
        .select(*PANEL_KEY, "newest.*")
    )
