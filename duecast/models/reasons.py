"""Explain each loan's score by decomposing its log odds of default into feature contributions.

Every tree node predicts the mean of the training rows that reach it. Along a loan's decision path,
the change in prediction at each split is attributed to the split feature. The root predictions sum
to the base value, so the base value plus the contributions equals the log odds exactly.
"""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, col, get, lit

from duecast.functions.expressions import with_columns, union_by_name
from duecast.models.boosting import MISSING_VALUE, DefaultModel
from duecast.models.bundle import ModelBundle

REASON_COLUMNS = ["base_probability", "contributions", "top_reasons"]
TOP_REASONS = 3


def with_reasons(scores_df: DataFrame, bundle: ModelBundle) -> DataFrame:
    """Add the `REASON_COLUMNS` to rows scored by a bundle that was loaded from storage.

    `contributions` has one value per feature of the segment's model, in vector order. `top_reasons`
    names the features with the largest positive contributions, breaking ties by feature order.
    """
    explained_dfs = [_with_constant_reasons(scores_df.limit(0), width=0)]
    for segment, model in bundle.models.items():
        segment_df = scores_df.filter(col("segment") == segment)
        if model.classifier is None:
            explained_dfs.append(_with_constant_reasons(segment_df, len(model.inputs)))
        else:
            explained_dfs.append(_with_tree_reasons(segment_df, model, bundle, segment))
    return union_by_name(explained_dfs)


def _with_constant_reasons(df: DataFrame, width: int) -> DataFrame:
    return with_columns(
        df,
        base_probability="probability",
        contributions=f"array_repeat(0D, {width})",
        top_reasons="CAST(array() AS array<string>)",
    )


def _with_tree_reasons(
    df: DataFrame, model: DefaultModel, bundle: ModelBundle, segment: str
) -> DataFrame:
    nodes = _read_nodes(
        df.sparkSession.read.parquet(f"{bundle.folder}/{segment}/data"), model
    )
    index_by_no = dict(zip(nodes["input"].tolist(), nodes["place"].tolist()))
    used_df = bundle.encoder.inputs.filter(col("feature_no").isin(*index_by_no))
    feature_names = {
        index_by_no[no]: name
        for no, name in used_df.select("feature_no", "feature").collect()
    }
    explanation = _make_explainer(nodes, feature_names, len(model.inputs))(
        "inputs", "marks"
    )
    base_probability = lit(
        float(1 / (1 + np.exp(-nodes["value"][nodes["roots"]].sum())))
    )
    return df.withColumn("explained", explanation).select(
        *df.columns, base_probability.alias("base_probability"), "explained.*"
    )


def _read_nodes(nodes_df: DataFrame, model: DefaultModel) -> dict[str, np.ndarray]:
    """Collect the nodes of all trees into arrays, with predictions scaled to log odds."""
    fields = "id", "prediction", "leftChild", "rightChild", "split.featureIndex"
    threshold = get("nodeData.split.leftCategoriesOrThreshold", 0)
    table = nodes_df.select(
        "treeID", *[f"nodeData.{name}" for name in fields], threshold
    ).toArrow()
    sorted_table = table.sort_by([("treeID", "ascending"), ("id", "ascending")])
    tree_id, node_id, prediction, left, right, feature_index, threshold = (
        c.to_numpy() for c in sorted_table.columns
    )
    roots = np.flatnonzero(node_id == 0)
    return {
        "roots": roots,
        "place": feature_index,
        "input": np.array([model.inputs.number_at(i) for i in feature_index]),
        "threshold": threshold,
        "left": roots[tree_id] + left,
        "right": roots[tree_id] + right,
        # Spark's margin is half the log odds.
        "value": 2 * np.array(model.classifier.treeWeights)[tree_id] * prediction,
    }


def _make_explainer(
    nodes: dict[str, np.ndarray], feature_names: dict[int, str], width: int
) -> Callable[..., Column]:
    """Build the Arrow UDF that computes feature contributions and top reasons.

    The UDF is a closure, so the executors do not need this package installed.
    """
    node_value = nodes["value"]
    feature_index = nodes["place"]

    @arrow_udf("contributions array<double>, top_reasons array<string>")
    def explain(inputs: pa.Array, indicators: pa.Array) -> pa.Array:
        numeric = (
            inputs.flatten().to_numpy(zero_copy_only=False).reshape(len(inputs), -1)
        )
        numeric = np.where(np.isfinite(numeric), numeric, MISSING_VALUE)
        active_keys = (
            indicators.value_parent_indices().to_numpy() << 32
            | indicators.flatten().to_numpy()
        )
        active_keys.sort()

        def get_feature_values(row: np.ndarray, feature_no: np.ndarray) -> np.ndarray:
            values = np.empty(len(row))
            is_numeric = feature_no <= numeric.shape[1]
            values[is_numeric] = numeric[row[is_numeric], feature_no[is_numeric] - 1]
            keys = row[~is_numeric] << 32 | feature_no[~is_numeric]
            values[~is_numeric] = active_keys.searchsorted(
                keys, "right"
            ) > active_keys.searchsorted(keys)
            return values

        contribs = np.zeros((len(inputs), width))
        for root in nodes["roots"]:
            row, node = np.arange(len(inputs)), np.full(len(inputs), root)
            while (is_split := feature_index[node] >= 0).any():
                row, node = row[is_split], node[is_split]
                goes_left = (
                    get_feature_values(row, nodes["input"][node])
                    <= nodes["threshold"][node]
                )
                child = np.where(goes_left, nodes["left"][node], nodes["right"][node])
                contribs[row, feature_index[node]] += (
                    node_value[child] - node_value[node]
                )
                node = child
        top_indices = np.argsort(-contribs, axis=1, kind="stable")[:, :TOP_REASONS]
        is_positive = np.take_along_axis(contribs, top_indices, axis=1) > 0
        names = pa.array([feature_names.get(i) for i in range(width)], pa.string())
        offsets = np.append(0, is_positive.sum(axis=1).cumsum())
        reasons = pa.ListArray.from_arrays(
            offsets, names.take(top_indices[is_positive])
        )
        contributions = pa.ListArray.from_arrays(
            np.arange(len(inputs) + 1) * width, contribs.ravel()
        )
        columns = [contributions, reasons]
        return pa.StructArray.from_arrays(columns, ["contributions", "top_reasons"])

    return explain
