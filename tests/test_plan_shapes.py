"""Tests for the physical plan properties required to run at scale."""

import re
from functools import partial

import pytest

from duecast.catalog import JOBS
from duecast.operators import features
from duecast.operators.validation import find_violations
from duecast.plans import ingest
from duecast.session import HUGE_METHOD_LIMIT_KEY
from duecast.settings import DEFAULT_SETTINGS, Settings, TreeSettings
from duecast.sources.book import open_book
from tests.support import get_physical_plan, session_conf


@pytest.fixture(autouse=True)
def as_if_large(spark):
    """Disable automatic broadcast joins to get the plans used for large tables."""
    with session_conf(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        yield


def count_plan_nodes(plan: str, name: str) -> int:
    return len(re.findall(rf"^\(\d+\) {name}\b", plan, flags=re.MULTILINE))


def capture_first_materialized_plan(monkeypatch, job) -> str:
    """Return the physical plan of the first feature table that `job` would materialize."""

    class PlanCaptured(Exception):
        pass

    def raise_with_plan(df):
        raise PlanCaptured(get_physical_plan(df))

    monkeypatch.setattr(features, "materialize", raise_with_plan)
    with pytest.raises(PlanCaptured) as exc_info:
        job()
    return str(exc_info.value)


def test_feature_plan_size_is_independent_of_month_count(
    spark, small_book, monkeypatch
):
    for calendar in (DEFAULT_SETTINGS.scoring_calendar, DEFAULT_SETTINGS.calendar):
        build = partial(features.cycle_features, open_book(spark, small_book), calendar)
        plan = capture_first_materialized_plan(monkeypatch, build)
        assert count_plan_nodes(plan, "Scan parquet") == 5
        assert count_plan_nodes(plan, "Exchange") == 7
        assert count_plan_nodes(plan, "Window") == 1
        assert not re.search(
            "Cartesian|NestedLoop|Python|SinglePartition|Broadcast|note", plan
        )


@pytest.mark.parametrize(
    "job", ["tier_default_crosstab", "training_value_counts", "train_test_split"]
)
def test_narrow_reports_scan_only_label_month_payments(
    spark, small_book, monkeypatch, job
):
    plan = capture_first_materialized_plan(
        monkeypatch, partial(JOBS[job], spark, small_book)
    )
    assert count_plan_nodes(plan, "Exchange") == 4
    assert "GreaterThanOrEqual(txn_date,1609452000000)" in plan
    assert not re.search("txn_no|changed_date", plan)


@pytest.mark.parametrize("job", ["open_loans", "payment_timing_stats", "due_status"])
def test_installments_are_partially_aggregated_before_single_shuffle(
    spark, small_book, job
):
    plan = get_physical_plan(JOBS[job](spark, small_book))
    assert count_plan_nodes(plan, "Exchange") == 1
    assert re.search(r"Exchange \(\d+\)\n\W+HashAggregate", plan)


@pytest.mark.parametrize("job", ["violations", "approx_early_days_quantiles"])
def test_ledger_rows_are_partially_aggregated_before_shuffle_by_loan(
    spark, small_book, job
):
    with session_conf(spark, {"spark.sql.adaptive.enabled": "false"}):
        book = open_book(spark, small_book)
        plan = get_physical_plan(
            JOBS[job](spark, book) if job in JOBS else find_violations(book)
        )
    shuffles = re.findall(
        r"\((\d+)\) Exchange\n(.*)\nArguments: hashpartitioning\((.*), \d+\)", plan
    )
    assert shuffles
    for node_id, columns, partition_key in shuffles:
        assert "note" not in partition_key
        if re.fullmatch(r"loanid#\d+", partition_key) and "product_id" not in columns:
            assert re.search(rf"Exchange \({node_id}\)\n\W+HashAggregate", plan)


def test_undersampling_does_not_rerank_rows(spark, small_book):
    assert not re.search(
        "Window|Exchange",
        get_physical_plan(JOBS["segment_undersample"](spark, small_book)),
    )


@pytest.mark.parametrize(
    "job", ["payment_cadence", "payment_history_features", "last_activity"]
)
def test_transaction_features_avoid_windows_and_collect_aggregates(
    spark, small_book, job
):
    assert not re.search(
        "Window|collect_", get_physical_plan(JOBS[job](spark, small_book))
    )


@pytest.mark.parametrize(
    "job",
    [
        "cohort_history",
        "loan_profile",
        "month_over_month_change",
        "three_month_volatility",
    ],
)
def test_panel_features_use_single_shuffle(spark, small_book, job):
    assert (
        count_plan_nodes(get_physical_plan(JOBS[job](spark, small_book)), "Exchange")
        == 1
    )


def test_preview_applies_partial_limit_before_shuffle(spark, small_book):
    assert "row_number(), 5, Partial" in get_physical_plan(
        JOBS["history_preview"](spark, small_book)
    )


def test_label_scans_use_predicate_pushdown_and_column_pruning(spark, small_book):
    plan = get_physical_plan(JOBS["default_labels"](spark, small_book))
    assert "GreaterThanOrEqual(due_date,1609452000000)" in plan
    assert "LessThan(txn_date,1619820000000)" in plan
    assert "EqualTo(txn_type,pay_installment)" in plan
    assert "struct<loanid:string,snapshot_month:date,principal_overdue:double>" in plan


def test_stored_panel_uses_partition_pruning_by_month(spark, small_book, tmp_path):
    ingest.snapshot_panel_upsert(spark, small_book, tmp_path)
    plan = get_physical_plan(JOBS["three_month_volatility"](spark, str(tmp_path)))
    assert re.search(r"PartitionFilters: .*snapshot_month#\d+ >= 2020-10-01", plan)


def test_huge_method_limit_is_set_unless_caller_configured_it(
    spark, small_book, monkeypatch
):
    build = partial(JOBS["training_set"], spark, small_book)
    with session_conf(spark, {HUGE_METHOD_LIMIT_KEY: "20000"}):
        capture_first_materialized_plan(monkeypatch, build)
        assert spark.conf.get(HUGE_METHOD_LIMIT_KEY) == "20000"
        spark.conf.unset(HUGE_METHOD_LIMIT_KEY)
        capture_first_materialized_plan(monkeypatch, build)
        assert spark.conf.get(HUGE_METHOD_LIMIT_KEY) == "8000"


def test_published_bundle_is_validated_with_single_feature_scan(spark, small_book):
    settings = Settings(trees=TreeSettings(n_estimators=1))
    plan = get_physical_plan(JOBS["model_bundle_publish"](spark, small_book, settings))
    assert len(re.findall(r"^ReadSchema: .*principal", plan, flags=re.MULTILINE)) == 1
    assert "hashpartitioning(label_month" not in plan
