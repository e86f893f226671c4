"""Impute missing payment timing and cadence features from statistics of the same label month."""

from pyspark.sql import DataFrame

from duecast.functions.expressions import with_columns, named_columns

# Maps each missing-value flag to the timing statistic it tracks. Flags are set before imputation.
TIMING_FLAGS = {
    "avg_early_days_isna_month": "avg_early_days_month",
    "avg_early_days_3m_isna_month": "avg_early_days_3m_month",
    "last_early_days_isna_month": "last_early_days_month",
    "std_early_days_3m_isna_month": "std_early_days_3m_month",
    "std_early_days_isna_month": "std_early_days_month",
}
# Penalties and sentinel value used by `impute_timing`.
WORST_PAYER_MULTIPLIER = 2
MISSED_MONTH_DAYS = 30
MISSING_STDDEV_SENTINEL = -1


def impute_timing(df: DataFrame) -> DataFrame:
    """Flag and impute missing timing statistics, then drop rows where any is still null.

    A loan with no recent payment is assumed to be twice as late as the worst payer with the same
    label month and maturity. A loan with no payment last month is assumed to be one month later
    than its recent average. `df` is read twice, so it should be materialized.
    """
    recent_avg_expr = _imputed_recent_timing_expr(df)
    return with_columns(
        df,
        **{
            flag: f"int({statistic} IS NULL)"
            for flag, statistic in TIMING_FLAGS.items()
        },
        avg_early_days_3m_month=recent_avg_expr,
        last_early_days_month=f"coalesce(last_early_days_month, {recent_avg_expr} - {MISSED_MONTH_DAYS})",
        std_early_days_month=f"coalesce(std_early_days_month, {MISSING_STDDEV_SENTINEL})",
        std_early_days_3m_month=f"coalesce(std_early_days_3m_month, {MISSING_STDDEV_SENTINEL})",
    ).filter("avg_early_days_month IS NOT NULL AND avg_early_days_3m_month IS NOT NULL")


def timing_imputable_expr(df: DataFrame) -> str:
    """Return a SQL predicate for the rows of the materialized `df` that `impute_timing` keeps."""
    return f"avg_early_days_month IS NOT NULL AND {_imputed_recent_timing_expr(df)} IS NOT NULL"


def impute_payment_gaps(df: DataFrame) -> DataFrame:
    """Impute both payment gap columns with the label month's mean overall gap. Reads `df` twice."""
    mean_gap_expr = _group_statistic_expr(
        df, ["label_month"], "avg(avg_time_betw_payments)"
    )
    gap_columns = ("avg_time_betw_payments", "avg_time_betw_payments_3m")
    return with_columns(
        df, **{name: f"coalesce({name}, {mean_gap_expr})" for name in gap_columns}
    )


def _imputed_recent_timing_expr(df: DataFrame) -> str:
    group_min_expr = _group_statistic_expr(
        df, ["label_month", "is_mature"], "min(avg_early_days_3m_month)"
    )
    return f"coalesce(avg_early_days_3m_month, {WORST_PAYER_MULTIPLIER} * {group_min_expr})"


def _group_statistic_expr(df: DataFrame, group_keys: list[str], agg_expr: str) -> str:
    """Return SQL for the aggregate of each row's group, with the values inlined as literals.

    There are at most two groups per label month. A window would send each group through a single
    task, and a join would recompute the aggregate for every job that reads the features.
    """
    groups = (
        df.groupBy(*group_keys).agg(*named_columns(value=agg_expr)).dropna().collect()
    )
    when_clauses = ""
    for group in sorted(groups):
        condition = " AND ".join(f"{name} = '{group[name]}'" for name in group_keys)
        when_clauses += f" WHEN {condition} THEN double('{group.value!r}')"
    return f"CASE{when_clauses} END" if when_clauses else "double(NULL)"
