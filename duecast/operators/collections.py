"""Enrich loans with the details that collection teams need alongside the score."""

from pyspark.sql import DataFrame

from duecast.functions.label_calendar import KEY
from duecast.operators.schedule import amounts_to_collect
from duecast.settings import Settings
from duecast.sources.book import LoanBook


def with_amount_to_collect(
    loans_df: DataFrame, book: LoanBook, settings: Settings
) -> DataFrame:
    """Add the `amount_to_collect` for the scoring month, defaulting to 0."""
    amounts_df = amounts_to_collect(
        book.installments, settings.scoring_month, settings.clock
    )
    return loans_df.join(amounts_df, "loanid", "left").fillna(
        0.0, subset=["amount_to_collect"]
    )


def get_unscored_loans(
    excluded_df: DataFrame, unseen_df: DataFrame, book: LoanBook, settings: Settings
) -> DataFrame:
    """Return loans with no features or an unseen category, with officer and amount to collect."""
    rejected_df = unseen_df.selectExpr(*KEY, "'unseen_category' AS reason").distinct()
    loans_df = excluded_df.unionByName(rejected_df).join(
        book.loans.select("loanid", "officer_id"), "loanid"
    )
    return with_amount_to_collect(loans_df, book, settings).select(
        *KEY, "reason", "officer_id", "amount_to_collect"
    )
