"""Feature distribution drift between training and scoring data."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import get, lit

from duecast.functions.expressions import named_columns, union_by_name
from duecast.operators.ranking import running_totals

# Values are rounded to this many decimals so that floating-point noise is not reported as drift.
DECIMALS = 6


def distribution_drift(
    training_df: DataFrame, scoring_df: DataFrame, features: Sequence[str]
) -> DataFrame:
    """Compute both means and the exact Kolmogorov-Smirnov distance per feature, ignoring nulls."""
    unpivot_expr = f"posexplode(CAST(array({', '.join(features)}) AS array<double>)) AS (position, value)"
    unpivoted_dfs = [
        training_df.selectExpr("true AS is_training", unpivot_expr),
        scoring_df.selectExpr("false AS is_training", unpivot_expr),
        # Add a placeholder row per feature so that each is reported even if the inputs are empty.
        training_df.sparkSession.range(len(features), numPartitions=1).selectExpr(
            "int(id) position"
        ),
    ]
    value_counts_df = (
        union_by_name(unpivoted_dfs)
        .groupBy("position", "value")
        .agg(
            *named_columns(
                n_train="count_if(is_training)", n_score="count_if(NOT is_training)"
            )
        )
    )
    # Decimal rounding is slow, so it is applied to the distinct values only.
    rounded_counts_df = value_counts_df.groupBy(
        "position", F.round("value", DECIMALS).alias("level")
    ).agg(
        *named_columns(
            n_train="sum(IF(value IS NULL, 0, n_train))",
            n_score="sum(IF(value IS NULL, 0, n_score))",
            train_sum="sum(n_train * value) FILTER (WHERE n_train > 0)",
            score_sum="sum(n_score * value) FILTER (WHERE n_score > 0)",
        )
    )
    cumulative_df = running_totals(
        rounded_counts_df,
        ["position"],
        ["level"],
        {"train": "n_train", "score": "n_score"},
    )
    cdf_distance = (
        "abs(try_divide(train, train_total) - try_divide(score, score_total))"
    )
    feature_name = get(lit(list(features)), "position").alias("feature")
    return cumulative_df.groupBy(feature_name).agg(
        *named_columns(
            train_mean="try_divide(sum(train_sum), sum(n_train))",
            score_mean="try_divide(sum(score_sum), sum(n_score))",
            ks_distance=f"max({cdf_distance})",
        )
    )
