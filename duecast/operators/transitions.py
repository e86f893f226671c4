"""Monthly transitions between overdue tiers, and Markov chain forecasts based on them."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, explode, lit, sequence, try_divide

from duecast.functions.expressions import with_columns, named_columns
from duecast.operators.history import deduplicate_snapshots
from duecast.sources.scratch import materialize

TIER_OR_UNKNOWN = "coalesce(overdue_tiers, 'unknown')"


def latest_month(snapshots: DataFrame) -> Column:
    """Return the panel's latest month as a scalar subquery."""
    return snapshots.agg(F.max("snapshot_month")).scalar()


def aggregate_tier_transitions(snapshots: DataFrame) -> DataFrame:
    """Aggregate loan counts and balances by month, `from_tier` and the next month's `to_tier`.

    A loan with no snapshot in the next month transitions to `gone`, even if it reappears later.
    """
    over_clause = "OVER (PARTITION BY loanid ORDER BY month_no)"
    transitions = with_columns(
        deduplicate_snapshots(snapshots, ["overdue_tiers", "wallet"]),
        from_tier=TIER_OR_UNKNOWN,
        to_tier=f"""
            IF(lead(month_no) {over_clause} = month_no + 1,
               lead({TIER_OR_UNKNOWN}) {over_clause},
               'gone')""",
    )
    return (
        transitions.filter(col("snapshot_month") < latest_month(snapshots))
        .groupBy("snapshot_month", "from_tier", "to_tier")
        .agg(
            *named_columns(n_loans="count(*)", total_wallet="coalesce(sum(wallet), 0)")
        )
    )


def compute_transition_probabilities(transitions: DataFrame) -> DataFrame:
    """Compute each transition's probability (`chance`), pooled over all months.

    A tier with no outgoing transitions is treated as an absorbing state.
    """
    with_self_loops = transitions.selectExpr(
        "stack(2, from_tier, to_tier, n_loans, to_tier, to_tier, 0L) AS (from_tier, to_tier, n)"
    )
    counts = with_self_loops.groupBy("from_tier", "to_tier").agg(F.sum("n").alias("n"))
    probability = try_divide("n", F.sum("n").over(Window.partitionBy("from_tier")))
    return counts.select(
        "from_tier", "to_tier", coalesce(probability, lit(1.0)).alias("chance")
    ).filter("chance > 0")


def forecast_tier_counts(
    initial_counts: DataFrame, probabilities: DataFrame, by: str, months: int
) -> DataFrame:
    """Forecast `expected_loans` per `by`, `months_ahead` and `tier`.

    `initial_counts` has `n_loans` per `by` and `from_tier`. Multi-step probabilities are computed
    first, so that the counts are joined only once.
    """
    horizons = initial_counts.withColumn(
        "months_ahead", explode(sequence(lit(1), lit(months)))
    )
    return (
        horizons.join(
            _compound_probabilities(probabilities, months),
            ["from_tier", "months_ahead"],
            "left",
        )
        .groupBy(by, "months_ahead", coalesce("to_tier", "from_tier").alias("tier"))
        .agg(*named_columns(expected_loans="sum(n_loans * coalesce(chance, 1))"))
        .filter("expected_loans > 0")
    )


def _compound_probabilities(probabilities: DataFrame, months: int) -> DataFrame:
    """Compute 1- to `months`-step transition probabilities, doubling the horizon per iteration."""
    compounded = with_columns(probabilities, months_ahead="1")
    horizon = 1
    while horizon < months:
        compounded = materialize(compounded)
        first_leg = compounded.filter(
            col("months_ahead") <= months - horizon
        ).selectExpr(
            "from_tier",
            "to_tier AS via",
            f"months_ahead + {horizon} AS months_ahead",
            "chance",
        )
        second_leg = compounded.filter(col("months_ahead") == horizon).selectExpr(
            "from_tier AS via", "to_tier", "chance AS onward"
        )
        extended = (
            first_leg.join(second_leg, "via")
            .groupBy("from_tier", "to_tier", "months_ahead")
            .agg(*named_columns(chance="sum(chance * onward)"))
        )
        compounded = compounded.unionByName(extended)
        horizon = horizon * 2
    return compounded
