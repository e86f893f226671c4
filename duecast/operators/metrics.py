"""Exact evaluation metrics for predictions and probability scores."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import ceil, col, desc, explode, lit, sequence

from duecast.functions.expressions import with_columns, named_columns
from duecast.operators.labels import LABEL
from duecast.operators.ranking import with_row_number, running_totals

# A default is predicted above this probability.
PREDICTION_THRESHOLD = 0.5
METRIC_COLUMNS = ["precision_score", "recall_score", "f1_score"]


def with_prediction(scores: DataFrame) -> DataFrame:
    """Add `prediction`: 1 where the `probability` of default exceeds the threshold."""
    return with_columns(
        scores, prediction=f"int(probability > {PREDICTION_THRESHOLD}D)"
    )


def confusion_matrix(predictions: DataFrame, by: Sequence[str]) -> DataFrame:
    """Return four rows per group, with `n_rows` for each (`actual`, `predicted`) class pair."""
    return _confusion_counts(predictions, by).selectExpr(
        *by,
        "stack(4, 0, 0, tn, 0, 1, fp, 1, 0, fn, 1, 1, tp) AS (actual, predicted, n_rows)",
    )


def compute_class_metrics(predictions: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute counts, precision, recall and F1 per group and class. Undefined ratios are 0."""
    class_counts = _confusion_counts(predictions, by).selectExpr(
        *by,
        "tn + fp + fn + tp AS n_rows",
        f"{_safe_divide_expr('tn + tp', 'tn + fp + fn + tp')} AS accuracy",
        """stack(2, 0, tn + fp, tn + fn, tn,
                    1, tp + fn, tp + fp, tp) AS (class_label, support, n_predicted, n_correct)""",
    )
    return with_columns(
        class_counts,
        precision_score=_safe_divide_expr("n_correct", "n_predicted"),
        recall_score=_safe_divide_expr("n_correct", "support"),
        f1_score=_safe_divide_expr("2 * n_correct", "n_predicted + support"),
    )


def classification_report(class_metrics: DataFrame, by: Sequence[str]) -> DataFrame:
    """Build a classification report from the output of `compute_class_metrics`.

    Each group has five `report_row` values: both classes, accuracy, macro and weighted average.
    """
    weighted_metrics = class_metrics.selectExpr(
        *by,
        "support",
        """stack(4, string(class_label), 1L, precision_score, recall_score, f1_score,
                    'accuracy', 1L, accuracy, accuracy, accuracy,
                    'macro avg', 1L, precision_score, recall_score, f1_score,
                    'weighted avg', support, precision_score, recall_score, f1_score)
           AS (report_row, weight, precision_score, recall_score, f1_score)""",
    )
    averages = {
        name: _safe_divide_expr(f"sum(weight * {name})", "sum(weight)")
        for name in METRIC_COLUMNS
    }
    return weighted_metrics.groupBy(*by, "report_row").agg(
        *named_columns(**averages, support="sum(support)")
    )


def compute_threshold_metrics(
    scores: DataFrame, by: Sequence[str], steps: int
) -> DataFrame:
    """Compute precision, recall and F1 for `probability > threshold`, in steps of `1 / steps`."""
    band_counts = scores.groupBy(
        *by, ceil(col("probability") * steps).alias("band")
    ).agg(*named_columns(n_rows="count(*)", defaults=f"count_if({LABEL} = 1)"))
    predicted_positives = "sum(IF(band > step, n_rows, 0))"
    true_positives = "sum(IF(band > step, defaults, 0))"
    return (
        band_counts.withColumn("step", explode(sequence(lit(1), lit(steps - 1))))
        .groupBy(*by, (col("step") / steps).alias("threshold"))
        .agg(
            *named_columns(
                n_flagged=predicted_positives,
                precision_score=_safe_divide_expr(true_positives, predicted_positives),
                recall_score=_safe_divide_expr(true_positives, "sum(defaults)"),
                f1_score=_safe_divide_expr(
                    f"2 * {true_positives}", f"{predicted_positives} + sum(defaults)"
                ),
            )
        )
    )


def compute_model_metrics(scores: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute `n_rows`, `n_defaults`, the default-class `f1_score` and exact `auc` per group.

    ROC AUC is the fraction of (default, payer) pairs in which the default scores higher, with ties
    counted as half. It is computed from running totals over the distinct scores.
    """
    score_counts = scores.groupBy(*by, "probability").agg(
        *named_columns(
            defaults=f"count_if({LABEL} = 1)", payers=f"count_if({LABEL} = 0)"
        )
    )
    cumulative_counts = running_totals(
        score_counts, by, ["probability"], {"payers_so_far": "payers"}
    )
    return (
        with_prediction(cumulative_counts)
        .groupBy(*by)
        .agg(
            *named_columns(
                n_rows="sum(defaults + payers)",
                n_defaults="sum(defaults)",
                f1_score=_safe_divide_expr(
                    "2 * sum(prediction * defaults)",
                    "sum(prediction * (defaults + payers)) + sum(defaults)",
                ),
                auc="""try_divide(sum(defaults * (payers_so_far - payers / 2)),
                                  double(sum(defaults)) * sum(payers))""",
            )
        )
    )


def compute_decile_lift(scores: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute defaults, lift and cumulative gain per group and decile of descending probability."""
    ranked = with_row_number(scores, by, [desc("probability"), "loanid"])
    deciles = (
        with_columns(ranked, decile="int(1 + 10 * (place - 1) DIV place_total)")
        .groupBy(*by, "decile")
        .agg(
            *named_columns(
                n_loans="count(*)",
                n_defaults=f"sum({LABEL})",
                # Clamp so rounding cannot push a mean of tied scores above the previous decile's.
                mean_probability=(
                    "least(greatest(avg(probability), min(probability)), max(probability))"
                ),
            )
        )
    )
    partition_clause = f"PARTITION BY {', '.join(by)}"
    total_defaults = f"sum(n_defaults) OVER ({partition_clause})"
    cumulative_defaults = f"sum(n_defaults) OVER ({partition_clause} ORDER BY decile)"
    return with_columns(
        deciles,
        lift=f"try_divide(n_defaults / n_loans * sum(n_loans) OVER ({partition_clause}), {total_defaults})",
        captured_share=f"try_divide({cumulative_defaults}, {total_defaults})",
    )


def _confusion_counts(predictions: DataFrame, by: Sequence[str]) -> DataFrame:
    return predictions.groupBy(*by).agg(
        *named_columns(
            tn=f"count_if({LABEL} = 0 AND prediction = 0)",
            fp=f"count_if({LABEL} = 0 AND prediction = 1)",
            fn=f"count_if({LABEL} = 1 AND prediction = 0)",
            tp=f"count_if({LABEL} = 1 AND prediction = 1)",
        )
    )


def _safe_divide_expr(numerator: str, denominator: str) -> str:
    return f"coalesce(try_divide({numerator}, {denominator}), 0)"
