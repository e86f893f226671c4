"""Test that streaming jobs match batch results regardless of arrival order, batching or restarts."""

import time
from concurrent.futures import ThreadPoolExecutor
from itertools import permutations

import pytest
from pyspark.errors import AnalysisException, StreamingQueryException

from duecast.catalog import JOBS
from duecast.concurrency import run_concurrently
from duecast.functions.expressions import create_small_dataframe
from duecast.settings import Settings
from duecast.sources.published import PublishedTable
from duecast.sources.schemas import SchemaError
from duecast.streaming import jobs, live_table
from duecast.streaming.live_table import UpsertTable
from tests.books import (
    generate_edge_case_tables,
    make_installment,
    loan,
    make_payment,
    make_snapshot,
    write_book,
    write_rows,
)
from tests.support import (
    assert_same_rows,
    index_by_key,
    run_reference_query,
    session_conf,
)

STREAMING_JOBS = [name for name in JOBS if name.startswith("stream_")]


def add_table_file(book_dir, table, name, rows):
    """Add a file to a table atomically by writing it under a hidden name and then renaming it."""
    staging_path = book_dir / f"{table}.parquet" / f".{name}"
    write_rows(staging_path, table, rows)
    staging_path.rename(staging_path.with_name(f"{name}.parquet"))


def test_streams_match_reference_after_each_delivery(spark, tmp_path):
    tables = generate_edge_case_tables(seed=11)
    book_dir = tmp_path / "book"
    streamed_tables = {
        name: tables.pop(name) for name in ("loan_transactions", "loan_snapshots")
    }
    write_book(book_dir, files=2, **tables)

    def run_and_compare(job):
        result_df = JOBS[job](spark, str(book_dir), out_dir=tmp_path / "out")
        assert_same_rows(result_df, run_reference_query(book_dir, job))

    for i in range(3):
        for table, rows in streamed_tables.items():
            add_table_file(book_dir, table, f"delivery-{i}", rows[i::3])
        run_concurrently(spark, run_and_compare, STREAMING_JOBS)

    (offsets_file,) = tmp_path.glob("out/monthly_payments/checkpoint/offsets/0")
    assert "RocksDBStateStoreProvider" in offsets_file.read_text()
    assert all(
        spark.conf.get(key, None) is None for key in live_table.ROCKSDB_STATE_CONF
    )


@pytest.mark.parametrize(
    "stored", [False, True], ids=["before the write", "after the write"]
)
def test_restart_after_mid_batch_failure_is_exactly_once(
    spark, tmp_path, monkeypatch, stored
):
    book_dir = tmp_path / "book"
    original_upsert = UpsertTable.upsert
    first, late, last = (
        make_payment("loan", f"2021-01-{day}") for day in ("01", "21", "31")
    )

    def failing_upsert(table, changes_df, batch_id):
        if stored:
            original_upsert(table, changes_df, batch_id)
        raise ConnectionError("stopped")

    add_table_file(book_dir, "loan_transactions", "first", [first, last])
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(UpsertTable, "upsert", failing_upsert)
        jobs.stream_payment_cadence(spark, str(book_dir), out_dir=tmp_path)

    add_table_file(book_dir, "loan_transactions", "second", [late, first])
    cadence_df = jobs.stream_payment_cadence(spark, str(book_dir), out_dir=tmp_path)
    assert cadence_df.collect() == [("loan", 3, last["txn_date"], 15.0, 10)]


def test_collection_status_transitions_from_unpaid_to_short_to_covered(spark, tmp_path):
    book_dir = tmp_path / "book"
    installments = [make_installment("loan", 1, "2021-04-10")]
    write_book(book_dir, files=2, loans=[loan("loan")], loan_installments=installments)

    def refresh_statuses():
        status_df = jobs.stream_collection_status(
            spark, str(book_dir), out_dir=tmp_path
        )
        return {
            loanid: row.status
            for loanid, row in index_by_key(status_df, "loanid").items()
        }

    assert refresh_statuses() == {"loan": "unpaid"}
    partial_payment = make_payment("loan", "2021-04-09", 60.0)
    add_table_file(
        book_dir,
        "loan_transactions",
        "first",
        [partial_payment, partial_payment, make_payment("not due", "2021-04-09")],
    )
    assert refresh_statuses() == {"loan": "short"}
    add_table_file(
        book_dir,
        "loan_transactions",
        "second",
        [make_payment("loan", "2021-04-02", 49.996)],
    )
    assert refresh_statuses() == {"loan": "covered"}


def test_polling_stream_processes_new_files_until_stopped(spark, tmp_path):
    book_dir = tmp_path / "book"
    add_table_file(
        book_dir,
        "loan_transactions",
        "first",
        [make_payment("loan", "2021-01-05", txn_no=1)],
    )
    with ThreadPoolExecutor(1) as pool:
        settings = Settings(poll_seconds=1)
        future = pool.submit(
            jobs.stream_last_activity, spark, str(book_dir), settings, tmp_path
        )
        while not spark.streams.active and not future.done():
            time.sleep(0.1)
        (query,) = spark.streams.active
        try:
            query.processAllAvailable()
            add_table_file(
                book_dir,
                "loan_transactions",
                "second",
                [make_payment("loan", "2021-01-06", txn_no=2)],
            )
            query.processAllAvailable()
            query.processAllAvailable()
        finally:
            query.stop()
    assert [row.last_txn_no for row in future.result().collect()] == [2]


def test_stream_raises_on_missing_table_or_column(spark, tmp_path):
    with pytest.raises(AnalysisException, match="PATH_NOT_FOUND"):
        jobs.stream_last_activity(spark, str(tmp_path))
    write_rows(tmp_path / "loan_transactions.parquet", "loans", [loan("loan")])
    with pytest.raises(SchemaError, match="txn_no is missing"):
        jobs.stream_last_activity(spark, str(tmp_path))


def test_upsert_compacts_changes_and_skips_replayed_batch(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(live_table, "BATCHES_BEFORE_FOLDING", 2)
    table = UpsertTable(spark, str(tmp_path), ["loanid"])
    batches = [
        (0, [("a", 1), ("b", 1)]),
        (1, [("a", None)]),
        (2, [("c", 3)]),
        (2, [("c", 3)]),
    ]
    for batch_id, rows in batches:
        table.upsert(
            create_small_dataframe(spark, rows, "loanid string, amount int"), batch_id
        )
    assert dict(table.read().collect()) == {"a": None, "b": 1, "c": 3}
    assert len(PublishedTable(spark, tmp_path / "table").manifest()["folders"]) == 1


def test_stream_reads_single_file_source(spark, small_book):
    assert_same_rows(
        jobs.stream_last_activity(spark, small_book),
        run_reference_query(small_book, "stream_last_activity"),
    )


def test_reversed_payments_net_to_zero_regardless_of_order_and_batching(
    spark, tmp_path
):
    orderings = list(permutations([100.1, 200.2, -100.1, -200.2]))
    book_dir = tmp_path / "book"
    write_book(
        book_dir,
        files=2,
        loan_snapshots=[
            make_snapshot(str(amounts), "2021-01") for amounts in orderings
        ],
    )
    for batch in (slice(0, 1), slice(1, 4)):
        rows = [
            make_payment(str(amounts), "2021-01-05", amount)
            for amounts in orderings
            for amount in amounts[batch]
        ]
        add_table_file(book_dir, "loan_transactions", f"from-{batch.start}", rows)
        streamed_df = jobs.stream_monthly_payments(
            spark, str(book_dir), out_dir=tmp_path / "out"
        )
    assert streamed_df["paid_insts", "paid_amount", "is_paid"].collect() == [
        (4, 0, 0)
    ] * len(orderings)
    history_df = JOBS["payment_history_features"](spark, str(book_dir))
    assert history_df["paid_month_1", "is_paid_month_1"].collect() == [(0, 0)] * len(
        orderings
    )


def test_scratch_files_do_not_accumulate_across_batches(spark, tmp_path, monkeypatch):
    book_dir = tmp_path / "book"
    scratch_dir = tmp_path / "scratch"
    write_book(
        book_dir, files=2, loan_installments=[make_installment("loan", 1, "2021-04-10")]
    )
    for day in range(1, 21):
        add_table_file(
            book_dir,
            "loan_transactions",
            f"day-{day}",
            [make_payment("loan", f"2021-04-{day:02}", 1.0)],
        )
    monkeypatch.setattr(live_table, "BYTES_PER_BATCH", 1)
    monkeypatch.setattr(
        "duecast.sources.scratch.shared_folder", lambda _: str(scratch_dir)
    )
    with session_conf(spark, {"spark.sql.shuffle.partitions": "1"}):
        status_df = jobs.stream_collection_status(
            spark, str(book_dir), out_dir=tmp_path / "out"
        )
    assert status_df.first().n_payments == 20
    assert len(list(tmp_path.glob("out/**/checkpoint/commits/[0-9]*"))) >= 20
    assert not list(scratch_dir.iterdir())
