"""Tests for encoding, correlation pruning and metrics, using small tables and brute force."""

import random
from itertools import product

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, expr

from duecast.functions.expressions import create_small_dataframe
from duecast.models.boosting import with_features
from duecast.operators import correlation, encoding, joins
from duecast.operators.correlation import compute_correlations, find_redundant_features
from duecast.operators.drift import distribution_drift
from duecast.operators.encoding import Encoder, FeatureSelection, UnseenCategoryError
from duecast.operators.metrics import (
    compute_class_metrics,
    classification_report,
    compute_decile_lift,
    compute_model_metrics,
    compute_threshold_metrics,
)
from duecast.plans import model_inputs
from duecast.settings import Settings
from duecast.sources.outputs import OutputStore
from tests.books import JANUARY, make_installment, loan, make_snapshot, write_book
from tests.books import make_product as loan_product
from tests.support import (
    index_by_key,
    run_reference_query,
    get_physical_plan,
    session_conf,
)

TEXT_SCHEMA = """label_month date, loanid string, beneficiarytype_s string, businesssector string,
                 gender string, overdue_tiers string"""


def make_categorical_df(spark, *rows):
    return create_small_dataframe(spark, [(JANUARY, *row) for row in rows], TEXT_SCHEMA)


def encode_pandas_table(spark, pdf, segments):
    """Encode a pandas DataFrame, treating NaN as null. Return the result and its encoder."""
    numeric_cols = list(pdf.select_dtypes("number"))
    text_cols = list(pdf.select_dtypes("object"))
    df = spark.createDataFrame(pa.Table.from_pandas(pdf.assign(segment=segments)))
    encoder = Encoder.of(df, numeric_cols, text_cols)
    return encoder.encode(df), encoder


@pytest.fixture(scope="module")
def training(spark):
    return make_categorical_df(
        spark,
        ("a", "group", "trade", "F", "(7, 30]"),
        ("b", "group", "Trade", "M", "(-1, 0]"),
        ("c", "group", "", "M", None),
    )


def test_one_hot_encoding_sorts_by_code_point_and_drops_first_if_binary(training):
    encoder = Encoder.fit(training)
    assert [
        row.feature for row in sorted(encoder.inputs.collect()) if row.kind != "numeric"
    ] == [
        "beneficiarytype_s_group",
        "businesssector_",
        "businesssector_Trade",
        "businesssector_trade",
        "gender_M",
        "overdue_tiers_(-1, 0]",
        "overdue_tiers_(7, 30]",
        "overdue_tiers_null",
    ]
    matrix = encoder.matrix(training).withColumn(
        "tier", encoder.decode_tier(col("indicators"))
    )
    assert {
        key: (row.indicators, row.tier)
        for key, row in index_by_key(matrix, "loanid").items()
    } == {
        "a": ([1, 0, 0, 1, 0, 0, 1, 0], "(7, 30]"),
        "b": ([1, 0, 1, 0, 1, 1, 0, 0], "(-1, 0]"),
        "c": ([1, 1, 0, 0, 1, 0, 0, 1], None),
    }


def test_unseen_categories_are_rejected_not_encoded_as_zeros(spark, training, tmp_path):
    Encoder.fit(training).publish(spark, tmp_path)
    encoder = Encoder.load(spark, tmp_path)
    scoring_df = make_categorical_df(
        spark,
        ("known", "group", "", "F", None),
        ("new", None, "trade ", "F", "(7, 30]"),
    )
    assert list(index_by_key(encoder.accept(scoring_df), "loanid")) == ["known"]
    assert {tuple(row[1:]) for row in encoder.unseen(scoring_df).collect()} == {
        ("new", "beneficiarytype_s", None),
        ("new", "businesssector", "trade "),
    }
    with pytest.raises(UnseenCategoryError, match="loan new"):
        encoder.accept(scoring_df, strict=True)


def test_low_cardinality_encoding_avoids_join_and_gives_same_indices(
    spark, monkeypatch
):
    # Synthetic edge cases include a long string and its hash, and two invalid UTF-8 strings.
    categories_sql = """NULL, '', '=', 'a', '=a', repeat('a', 63), repeat('a', 64),
               sha2(repeat('a', 64), 256), string(X'FE'), string(X'FF'), 'unseen'"""
    df = spark.range(11).selectExpr("id", f"array({categories_sql})[int(id)] AS sector")

    def encode_sectors():
        return (
            Encoder.of(df.where("id < 10"), [], ["sector"])
            .encode(df)
            .select("id", "marks")
        )

    inlined_df = encode_sectors()
    assert "Join" not in get_physical_plan(inlined_df)
    indices = dict(inlined_df.collect())
    assert (
        sorted(indices.values()) == [[], *[[i] for i in range(1, 11)]]
        and indices[10] == []
    )

    monkeypatch.setattr(encoding, "CATEGORIES_IN_PLAN", 9)
    joined_df = encode_sectors()
    assert (
        "Join" in get_physical_plan(joined_df) and dict(joined_df.collect()) == indices
    )


def test_only_feature_columns_can_be_dropped(training):
    assert "businesssector" not in Encoder.fit(training, ["businesssector"]).sizes
    with pytest.raises(ValueError, match="pay_status"):
        Encoder.fit(training, ["pay_status"])


def test_scoring_uses_saved_encoder_and_quarantines_rejected_rows(
    spark, small_book, tmp_path
):
    outputs = OutputStore(spark, tmp_path)
    female_df = create_small_dataframe(spark, [("F",)], "gender string")
    Encoder.of(female_df, ["principal"], ["gender"]).publish(
        spark, outputs.path("encoder")
    )
    matrix = model_inputs.scoring_matrix(spark, small_book, out_dir=tmp_path)

    features = run_reference_query(small_book, "scoring_features").to_pylist()
    assert matrix.columns == ["label_month", "loanid", "principal", "indicators"]
    assert set(index_by_key(matrix, "loanid")) == {
        r["loanid"] for r in features if r["gender"] == "F"
    }
    rejected = index_by_key(outputs.table("rejected").read(), "loanid")
    assert set(rejected) == {row["loanid"] for row in features if row["gender"] == "M"}


def test_dropped_columns_are_excluded_from_matrix_and_encoder(
    spark, small_book, tmp_path
):
    settings = Settings(drop_columns=("gender", "age_at_issue"))
    matrix = model_inputs.training_matrix(spark, small_book, settings, tmp_path)
    encoder = Encoder.load(spark, tmp_path / "encoder")
    assert "age_at_issue" not in matrix.columns
    assert not {"gender", "age_at_issue"} & {
        row.source_column for row in encoder.inputs.collect()
    }
    assert len(matrix.first().indicators) == encoder.width - len(encoder.numeric)


def test_correlations_match_pandas_across_partitions_and_batches(spark):
    rng = np.random.default_rng(3)
    base = rng.normal(size=600)
    null_mask = rng.random(600) < 0.3
    pdf = pd.DataFrame(
        {
            "base": base,
            "far_from_zero": 1e9 + np.round(base + rng.normal(size=600), 2),
            "constant": 0.1,
            "with_gaps": np.where(null_mask, np.nan, rng.normal(size=600) - base),
            "constant_outside_gaps": np.where(null_mask, base, 7.7),
            "empty": np.nan,
            "sign": np.where(base > 0, "up", "down"),
            "kind": np.where(null_mask, None, rng.choice(["x", "y", "z"], size=600)),
            "only": "one",
        }
    )
    segments = rng.choice(["one", "two"], size=600)
    pdf.loc[np.flatnonzero(segments == "one")[:3], "kind"] = "rare"
    encoded_df, encoder = encode_pandas_table(spark, pdf, segments)
    with session_conf(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "16"}):
        result = compute_correlations(encoded_df.repartition(5), encoder).collect()

    dummies = pd.get_dummies(pdf.fillna({"kind": "~null"}), dtype=float).drop(
        columns="sign_down"
    )
    assert len(result) == 2 * 13 * 12 // 2
    dummies["far_from_zero"] -= 1e9
    for segment, a, b, abs_corr in result:
        pair = dummies[segments == segment].iloc[:, [a - 1, b - 1]].dropna()
        if pair.nunique().min() < 2:
            assert abs_corr is None
        else:
            assert abs_corr == pytest.approx(abs(pair.corr().iloc[0, 1]), abs=1e-7)


def test_indicator_stats_are_computed_without_explode(spark, monkeypatch):
    values = [0.0, 1.0, np.nan, *(1e9 + np.arange(9))]
    pdf = pd.DataFrame({"x": values, "kind": list("abc") * 4})
    encoded_df, _ = encode_pandas_table(spark, pdf, ["near"] * 3 + ["far"] * 9)
    monkeypatch.setattr(correlation, "materialize", lambda df: df)
    stats_df = correlation._compute_indicator_stats(encoded_df.coalesce(1)).where(
        "no = 1"
    )
    assert "Generate" not in get_physical_plan(stats_df)

    with session_conf(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "2"}):
        actual = {
            key: row[3:]
            for key, row in index_by_key(stats_df, "segment", "mark").items()
        }
    assert actual["near", 0] == (2, 0.5, 0.25)
    assert actual["near", 4] == (0, None, None)
    assert actual["far", 0] == (9, 1e9 + 4, pytest.approx(np.var(np.arange(9))))
    assert actual["far", 2] == (3, 1e9 + 3, None)


def test_pruning_drops_transitively_correlated_features_but_keeps_constants_and_tiers(
    spark,
):
    rng = np.random.default_rng(4)
    a = rng.normal(size=2000)
    b = a + 0.28 * rng.normal(size=2000)
    c = b + 0.29 * rng.normal(size=2000)
    tier = np.where(a > 0, "(0, 7]", "(-1, 0]")
    pdf = pd.DataFrame(
        {"a": a, "b": b, "c": c, "d": 1.0, "e": np.sign(a), "overdue_tiers": tier}
    )
    assert pdf.a.corr(pdf.c) < 0.95

    result = sorted(
        find_redundant_features(
            *encode_pandas_table(spark, pdf, "only"), 0.95
        ).collect()
    )
    assert [(row.partner_no, row.is_dropped) for row in result] == [
        (None, False),
        (1, True),
        (2, True),
        (None, False),
        (None, False),
        (5, False),
    ]


def test_pruning_drops_duplicate_and_nearly_complementary_indicators(spark):
    sector = ["a"] * 59 + ["b"] * 40 + ["c"]
    pdf = pd.DataFrame(
        {"x": 1.0, "sector": sector, "kind": ["p", "q", "r"] * 33 + ["s"]}
    )
    rows = index_by_key(
        find_redundant_features(*encode_pandas_table(spark, pdf, "only"), 0.95),
        "feature",
    )
    dropped = {name: row.partner_no for name, row in rows.items() if row.is_dropped}
    correlated_with = {"sector_b": "sector_a", "kind_s": "sector_c"}
    assert dropped == {
        name: rows[other].feature_no for name, other in correlated_with.items()
    }


def test_encoding_and_pruning_handle_high_cardinality_column(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(joins, "BROADCAST_KEYS", 100)
    sectors = [f"sector {n:04}" for n in range(5200)] + ["trade"] * 2600
    ids = [str(n) for n in range(len(sectors))]
    schedule = [(1, "2020-12-10", "2020-12-09"), (2, "2021-01-10")]
    book = write_book(
        tmp_path,
        loan_products=[loan_product(1, False)],
        loans=[loan(loanid) for loanid in ids],
        loan_snapshots=[
            make_snapshot(n, "2020-12", businesssector=s) for n, s in zip(ids, sectors)
        ],
        loan_installments=[
            make_installment(loanid, *args) for loanid in ids for args in schedule
        ],
    )
    sector_index = expr("array_position(slice(indicators, 2, 5201), 1) - 1")
    actual = dict(
        model_inputs.training_matrix(spark, book)
        .select("loanid", sector_index)
        .collect()
    )
    assert actual == {loanid: min(int(loanid), 5200) for loanid in ids}
    pruning_rows = model_inputs.correlated_feature_pruning(spark, book).collect()
    assert len(pruning_rows) == 55 + 3 + 5201 and not any(
        row.is_dropped for row in pruning_rows
    )


def test_feature_vector_is_sparse_and_excludes_dropped_features(spark):
    selection = FeatureSelection(n_numeric=3, width=9000, dropped=[5, 2, 6])
    df = create_small_dataframe(
        spark,
        [([7.0, 8.0, None], [4, 6, 9000])],
        "inputs array<double>, marks array<int>",
    )
    vector = with_features(df, selection).first().features
    assert (vector.size, vector.values.tolist()) == (8997, [7, -1, 1, 1])
    assert [selection.number_at(index) for index in vector.indices] == [1, 3, 4, 9000]


def test_feature_vector_slices_inputs_and_imputes_only_non_finite_values(spark):
    edge_values = [2.0, None, np.nan, np.inf, -np.inf]
    rows = [
        (n, [1.0, value, 3.0, 4.0, 5.0], [7]) for n, value in enumerate(edge_values)
    ]
    df = create_small_dataframe(
        spark, rows, "n int, inputs array<double>, marks array<int>"
    )
    vectors_df = with_features(
        df.repartition(2), FeatureSelection(n_numeric=5, width=7, dropped=[3])
    )
    assert "slice(inputs" in get_physical_plan(vectors_df)
    assert [row.features.values.tolist() for row in sorted(vectors_df.collect())] == [
        [1, expected, 4, 5, 0, 1] for expected in (2, -1, -1, -1, -1)
    ]


def test_classification_report(spark):
    pairs = [("mixed", *pair) for pair in zip([0, 0, 0, 1, 1], [0, 0, 0, 0, 1])] + [
        ("calm", 0, 0)
    ]
    predictions_df = create_small_dataframe(
        spark, pairs, "segment string, pay_status int, prediction int"
    )
    report = classification_report(
        compute_class_metrics(predictions_df, ["segment"]), ["segment"]
    )
    rows = {
        key: tuple(row[2:])
        for key, row in index_by_key(report, "segment", "report_row").items()
    }
    assert rows["mixed", "1"] == pytest.approx((1, 0.5, 2 / 3, 2))
    assert rows["mixed", "accuracy"] == pytest.approx((0.8, 0.8, 0.8, 5))
    assert rows["mixed", "weighted avg"] == pytest.approx(
        (0.85, 0.8, 0.7810, 5), abs=1e-4
    )
    assert rows["calm", "1"] == (0, 0, 0, 0)
    assert rows["calm", "macro avg"] == (0.5, 0.5, 0.5, 1)


@pytest.fixture(scope="module")
def scored():
    """Return (segment, loanid, label, probability) rows with many ties and a no-default segment."""
    rng = random.Random(5)
    probabilities = [rng.choice([0.5, round(rng.random(), 1)]) for _ in range(205)]
    rows = [
        ("mixed", f"{n:03}", int(rng.random() < p), p)
        for n, p in enumerate(probabilities)
    ]
    return rows + [("calm", str(n), 0, 0.1) for n in range(3)]


SCORED_SCHEMA = "segment string, loanid string, pay_status int, probability double"


def test_auc_equals_fraction_of_concordant_pairs(spark, scored):
    metrics_df = compute_model_metrics(
        create_small_dataframe(spark, scored, SCORED_SCHEMA), ["segment"]
    )
    rows = index_by_key(metrics_df, "segment")
    positives, negatives = (
        [p for s, _, y, p in scored if s == "mixed" and y == c] for c in (1, 0)
    )
    concordance = [
        (pos > neg) + (pos == neg) / 2 for pos, neg in product(positives, negatives)
    ]
    n_true_pos = sum(p > 0.5 for p in positives)
    n_flagged = sum(p > 0.5 for p in positives + negatives)
    assert rows["mixed"].auc == pytest.approx(np.mean(concordance))
    assert rows["mixed"].f1_score == pytest.approx(
        2 * n_true_pos / (n_flagged + len(positives))
    )
    assert tuple(rows["calm"][1:]) == (3, 0, 0.0, None)


def test_threshold_metrics_match_brute_force(spark, scored):
    curve = compute_threshold_metrics(
        create_small_dataframe(spark, scored, SCORED_SCHEMA), ["segment"], steps=4
    )
    rows = index_by_key(curve, "segment", "threshold")
    assert set(rows) == set(product(["mixed", "calm"], [0.25, 0.5, 0.75]))
    for threshold in (0.25, 0.5, 0.75):
        flagged = [y for s, _, y, p in scored if s == "mixed" and p > threshold]
        precision = np.mean(flagged)
        recall = sum(flagged) / sum(row[2] for row in scored)
        assert tuple(rows["mixed", threshold][2:]) == pytest.approx(
            (
                len(flagged),
                precision,
                recall,
                2 * precision * recall / (precision + recall),
            )
        )
        assert tuple(rows["calm", threshold][2:]) == (0, 0, 0, 0)


def test_decile_lift_matches_brute_force(spark, scored):
    lift = compute_decile_lift(
        create_small_dataframe(spark, scored, SCORED_SCHEMA), ["segment"]
    )
    rows = index_by_key(lift, "segment", "decile")
    ranked = sorted(
        (row for row in scored if row[0] == "mixed"), key=lambda r: (-r[3], r[1])
    )
    total_defaults = sum(row[2] for row in ranked)
    cumulative_defaults = 0
    for decile in range(1, 11):
        decile_rows = [
            row for i, row in enumerate(ranked) if 1 + 10 * i // len(ranked) == decile
        ]
        n_defaults = sum(row[2] for row in decile_rows)
        cumulative_defaults += n_defaults
        assert tuple(rows["mixed", decile][2:]) == pytest.approx(
            (
                len(decile_rows),
                n_defaults,
                np.mean([row[3] for row in decile_rows]),
                (n_defaults / len(decile_rows)) / (total_defaults / len(ranked)),
                cumulative_defaults / total_defaults,
            )
        )
    assert sorted(decile for segment, decile in rows if segment == "calm") == [1, 4, 7]
    assert (rows["calm", 1].lift, rows["calm", 1].captured_share) == (None, None)


def test_drift_ignores_floating_point_error_and_nulls(spark):
    schema = "moved double, same double, lost double"
    training_df = create_small_dataframe(
        spark, [(1.0, 0.3, 1.0), (2.0, 0.3, 3.0), (None, 0.3, None)], schema
    )
    scoring_df = create_small_dataframe(
        spark, [(2.0, 0.1 + 0.2, None), (4.0, 0.1 + 0.2, None)], schema
    )
    rows = index_by_key(
        distribution_drift(training_df, scoring_df, training_df.columns), "feature"
    )
    assert tuple(rows["moved"][1:]) == (1.5, 3.0, 0.5)
    assert rows["same"].ks_distance == 0
    assert tuple(rows["lost"][1:]) == (2.0, None, None)
