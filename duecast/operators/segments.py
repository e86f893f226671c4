"""The three risk segments, each of which gets its own model."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, when

from duecast.functions.expressions import with_columns
from duecast.functions.tiers import UNPROVISIONED_TIERS
from duecast.operators.payments import MONTHS_BACK

PROVISIONS_SEGMENT = "provisions"
VARIABLE_SEGMENT = "variable_noprovisions"
STATIC_SEGMENT = "static_noprovisions"

# Majority-class training rows kept per minority-class row; None disables undersampling.
UNDERSAMPLING_RATIOS = {
    PROVISIONS_SEGMENT: None,
    VARIABLE_SEGMENT: 1,
    STATIC_SEGMENT: 10,
}
SEGMENTS = tuple(UNDERSAMPLING_RATIOS)
SEGMENTATION_COLUMNS = ["overdue_tiers", "never_overdue"]


def validate_segment(segment: str) -> str:
    """Return the segment name unchanged, or raise `ValueError` if it is unknown."""
    if segment not in SEGMENTS:
        raise ValueError(
            f"unknown segment {segment!r}; expected one of {', '.join(SEGMENTS)}"
        )
    return segment


def segment_column() -> Column:
    """Derive the `segment` column from the `SEGMENTATION_COLUMNS`.

    Loans more than a week overdue, or with an unknown tier, go to the provisions segment. The rest
    are static if they have never been overdue, and variable otherwise.
    """
    is_unprovisioned = col("overdue_tiers").isin(*UNPROVISIONED_TIERS)
    return (
        when(is_unprovisioned & (col("never_overdue") == 1), STATIC_SEGMENT)
        .when(is_unprovisioned, VARIABLE_SEGMENT)
        .otherwise(PROVISIONS_SEGMENT)
        .alias("segment")
    )


def with_segments(features: DataFrame) -> DataFrame:
    """Add `segment` and apply segment-specific imputation.

    The default imputation treats a missing value as a missed payment. Static loans have missed
    none, so their values are imputed from their own history instead. Variable loans are imputed as
    one day late.
    """
    is_static = f"segment = '{STATIC_SEGMENT}'"
    return with_columns(
        features.withColumn("segment", segment_column()),
        last_early_days_month=f"""
            CASE WHEN last_early_days_isna_month = 1 AND {is_static} THEN avg_early_days_3m_month
                 WHEN last_early_days_isna_month = 1 AND segment = '{VARIABLE_SEGMENT}' THEN -1
                 ELSE last_early_days_month END""",
        avg_time_betw_payments_3m=f"""
            IF({is_static} AND avg_time_betw_payments_3m_isna = 1,
               avg_time_betw_payments, avg_time_betw_payments_3m)""",
        std_early_days_month=f"""
            IF({is_static} AND std_early_days_isna_month = 1,
               std_early_days_3m_month, std_early_days_month)""",
        **{
            f"is_paid_month_{n}": f"IF({is_static}, 1, is_paid_month_{n})"
            for n in MONTHS_BACK
        },
    )
