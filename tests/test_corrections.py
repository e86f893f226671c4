"""Tests for snapshot upserts, training set restatement and payment allocation to installments."""

import re
from datetime import date

from duecast.operators.restatement import diff_training_sets
from duecast.operators.segments import PROVISIONS_SEGMENT, STATIC_SEGMENT
from duecast.plans.features import training_set_restatement
from duecast.plans.ingest import snapshot_panel_upsert
from duecast.plans.ledger import payment_allocation
from duecast.sources.outputs import OutputStore
from tests.books import (
    JANUARY,
    make_installment,
    loan,
    ms,
    make_payment,
    make_product,
    make_snapshot,
    update,
    write_book,
)
from tests.support import (
    assert_same_rows,
    index_by_key,
    run_reference_query,
    get_physical_plan,
    session_conf,
)

A, B, C, D = (letter * 24 for letter in "abcd")


def test_upsert_handles_years_before_1000(spark, tmp_path):
    months = [date(21, 4, 1), date(999, 12, 1), date(2021, 4, 1)]
    updates = [update(i, A, month.isoformat()) for i, month in enumerate(months)]
    book = write_book(tmp_path / "book", snapshot_updates=updates)
    for _ in range(2):
        panel_df = snapshot_panel_upsert(spark, book, tmp_path / "out")
        assert sorted(index_by_key(panel_df, "snapshot_month")) == months


def test_upsert_writes_one_file_per_updated_partition(spark, small_book, tmp_path):
    with session_conf(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        snapshot_panel_upsert(spark, small_book, tmp_path)
    partition_dirs = list(tmp_path.glob("loan_snapshots/version=v2-*/snapshot_month=*"))
    assert partition_dirs and {
        len(list(path.glob("*.parquet"))) for path in partition_dirs
    } == {1}


def test_restatement_applies_each_change_type_and_is_idempotent(spark, tmp_path):
    schedule = [(1, "2020-12-10", "2020-12-09"), (2, "2021-01-10"), (3, "2021-02-10")]
    book = write_book(
        tmp_path / "book",
        loan_products=[make_product(1, False)],
        loans=[loan(loanid) for loanid in (A, B, C, D)],
        loan_installments=[
            make_installment(loanid, *entry)
            for loanid in (A, B, C, D)
            for entry in schedule
        ],
        loan_snapshots=[
            *[make_snapshot(loanid, "2020-12") for loanid in (A, B, D)],
            make_snapshot(D, "2021-01"),
        ],
        snapshot_updates=[
            update(1, A, "2020-12-01", wallet=500.0, overdue_tiers="(7, 30]"),
            update(2, B, "2020-12-01", gender=None),
            update(3, C, "2020-12-01"),
            update(4, D, "2020-12-1", wallet=1.0),
        ],
    )
    changes_df = training_set_restatement(spark, book, out_dir=tmp_path / "out")
    changed_columns = ["last_wallet", "overdue_tiers", "wallet_ratio"]
    assert sorted(changes_df.collect()) == [
        (JANUARY, A, "changed", changed_columns, STATIC_SEGMENT, PROVISIONS_SEGMENT),
        (JANUARY, B, "removed", [], STATIC_SEGMENT, None),
        (JANUARY, C, "added", [], None, STATIC_SEGMENT),
    ]
    table = OutputStore(spark, tmp_path / "out").table("training_set")
    stored_rows = index_by_key(table.read(), "label_month", "loanid")
    manifest = table.manifest()
    assert len(stored_rows) == 4 and stored_rows[JANUARY, A].last_wallet == 500
    assert sorted(name[:10] for name in manifest["folders"]) == [
        "version=v1",
        "version=v2",
    ]

    assert training_set_restatement(spark, book, out_dir=tmp_path / "out").isEmpty()
    assert table.manifest() == manifest


def test_diff_ignores_rounding_but_detects_null_and_infinity_changes(spark):
    cases = [
        ("1e6", "1e6 + 1e-4", False),
        ("0", "1e-10", False),
        ("NULL", "NULL", False),
        ("'inf'", "'inf'", False),
        ("1", "1 + 1e-8", True),
        ("NULL", "0", True),
        ("'inf'", "1", True),
    ]

    def make_training_set(version):
        values = ", ".join(f"double({case[version]})" for case in cases)
        constant_columns = (
            "1 AS label_month",
            "'' AS overdue_tiers",
            "0 AS never_overdue",
        )
        return spark.range(1).selectExpr(
            *constant_columns, f"posexplode(array({values})) AS (loanid, x)"
        )

    changed_rows = index_by_key(
        diff_training_sets(make_training_set(0), make_training_set(1)), "loanid"
    )
    assert [i in changed_rows for i in range(len(cases))] == [case[2] for case in cases]


def test_reversal_reopens_installment_until_paid_again(spark, tmp_path):
    duplicate_payment = make_payment(A, "2021-01-05", 220.0)
    book = write_book(
        tmp_path,
        loan_installments=[
            make_installment(A, 2, "2021-01-10", paid="2021-01-05 18:00"),
            make_installment(A, 1, "2021-02-10", paid="2021-01-05"),
            make_installment(
                A, 3, "2021-03-10", principal_due=1.005, interest_due=None
            ),
            make_installment(B, 1, "2021-01-10", principal_due=-50.0),
        ],
        loan_transactions=[
            *[duplicate_payment] * 2,
            make_payment(A, "2021-01-06", -0.005),
            make_payment(A, "2021-01-07", float("inf")),
            make_payment(A, "2021-02-20", 0.31),
        ],
    )
    assert sorted(payment_allocation(spark, book).collect()) == [
        (A, 1, 110, 110, ms("2021-02-20"), ms("2021-01-05"), False),
        (A, 2, 110, 110, ms("2021-01-05"), ms("2021-01-05 18:00"), True),
        (A, 3, 1.01, 0.3, None, None, True),
        (B, 1, 0, 0, None, None, True),
    ]


def test_pooled_account_is_allocated_across_many_tasks(spark, tmp_path):
    book = write_book(
        tmp_path,
        loan_installments=[
            make_installment(A, number, number) for number in range(1, 201)
        ],
        loan_transactions=[
            make_payment(A, timestamp, 55.0) for timestamp in range(1, 302)
        ],
    )
    with session_conf(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        rows = sorted(payment_allocation(spark, book).collect())
    assert [row.covered_ms for row in rows] == [*range(2, 301, 2), *[None] * 50]
    assert [row.amount_covered for row in rows] == [110] * 150 + [55] + [0] * 49


def test_allocation_partition_count_scales_with_row_count(spark, tmp_path, monkeypatch):
    monkeypatch.setattr("duecast.operators.ranking.ROWS_PER_TASK", 10)
    monkeypatch.setattr("duecast.operators.allocation.MOST_ROWS_PER_LOAN", 50)
    installment_counts = {A: 100, B: 20, C: 5}
    installment_keys = [
        (loanid, number)
        for loanid, count in installment_counts.items()
        for number in range(1, count + 1)
    ]
    payments = [
        make_payment(loanid, timestamp, 150.0 if timestamp % 4 else -160.0)
        for loanid, timestamp in installment_keys
    ]
    book = write_book(
        tmp_path,
        loan_installments=[
            make_installment(loanid, number, number)
            for loanid, number in installment_keys
        ],
        loan_transactions=payments + payments[-40:],
    )
    allocation_df = payment_allocation(spark, book)
    num_partitions = max(29, spark.sparkContext.defaultParallelism)
    plan = get_physical_plan(allocation_df)
    assert re.search(rf"hashpartitioning\(loanid#\d+, {num_partitions}\)", plan)
    assert re.search(r"hashpartitioning\(slice_group.*REPARTITION_BY_NUM", plan)
    assert_same_rows(allocation_df, run_reference_query(book, "payment_allocation"))


def test_initial_restatement_writes_merged_panel_once(spark, tmp_path):
    book = write_book(
        tmp_path / "book",
        loan_snapshots=[
            make_snapshot(loanid, month)
            for loanid in (A, B)
            for month in ("2020-11", "2020-12")
        ]
        * 2,
        snapshot_updates=[
            update(2, A, "2020-12-01", wallet=2.0),
            update(1, A, "2020-12-01", wallet=1.0),
            update(3, C, "2021-01-01"),
            update(4, B, "2020-12-1", wallet=4.0),
        ],
    )
    training_set_restatement(spark, book, out_dir=tmp_path / "out")
    panel_table = OutputStore(spark, tmp_path / "out").table("loan_snapshots")
    assert_same_rows(
        panel_table.read(), run_reference_query(book, "snapshot_panel_upsert")
    )
    assert len(list(tmp_path.glob("out/loan_snapshots/version=*"))) == 1
