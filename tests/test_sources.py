"""Test input readers, table publishing, and the ingestion and upsert jobs."""

import uuid
from datetime import date
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import expr, lit

from duecast.functions.expressions import create_small_dataframe
from duecast.plans import ingest, ledger, quality
from duecast.settings import Settings
from duecast.sources.book import open_book
from duecast.sources.jdbc import open_jdbc_book
from duecast.sources.outputs import OutputStore
from duecast.sources.published import VersionedStore, PublishedTable
from duecast.sources.schemas import SchemaError, enforce_schema
from duecast.sources.scratch import materialize, shared_folder
from tests.books import (
    APRIL,
    FEBRUARY,
    JANUARY,
    MARCH,
    loan,
    make_payment,
    make_product,
    make_snapshot,
    update,
    write_book,
    write_rows,
)
from tests.support import (
    assert_same_rows,
    index_by_key,
    run_reference_query,
    get_physical_plan,
)

LOAN_A, LOAN_B = "a" * 24, "b" * 24


def make_monthly_df(spark, *rows):
    return create_small_dataframe(spark, rows, "month date, amount int")


def test_enforce_schema_reports_all_mismatches(spark):
    df = create_small_dataframe(
        spark, [], "LoanId string, product_id string, officer_id int, extra int"
    )
    expected_error = "product_id is string, not bigint; loan_status is missing$"
    with pytest.raises(SchemaError, match=expected_error):
        enforce_schema(df, "loans")


def test_materialize_writes_to_shared_folder(spark):
    files = materialize(spark.range(3)).inputFiles()
    assert files and all(
        shared_folder(spark).removeprefix("file:") in path for path in files
    )


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_folder(SimpleNamespace(sparkContext=context, conf={}))


def test_failed_write_leaves_table_unchanged(spark, tmp_path):
    table = PublishedTable(spark, tmp_path, by_month="month")
    table.replace(make_monthly_df(spark, (JANUARY, 1), (FEBRUARY, 2)))
    failing_df = spark.range(100, numPartitions=4).select(
        lit(JANUARY).alias("month"),
        expr("IF(id = 99, raise_error('lost'), 1) AS amount"),
    )
    with pytest.raises(PySparkException, match="lost"):
        table.replace_months(failing_df)
    assert sorted(table.read().collect()) == [(JANUARY, 1), (FEBRUARY, 2)]

    table.replace_months(make_monthly_df(spark, (JANUARY, 5), (MARCH, 3)))
    assert sorted(table.read().collect()) == [(JANUARY, 5), (FEBRUARY, 2), (MARCH, 3)]


def test_only_versions_without_active_partitions_are_superseded(spark, tmp_path):
    table = PublishedTable(spark, tmp_path, by_month="month")
    table.replace(make_monthly_df(spark, (JANUARY, 1), (FEBRUARY, 1)))
    table.replace_months(make_monthly_df(spark, (JANUARY, 2)))
    table.replace_months(make_monthly_df(spark, (JANUARY, 3)))
    assert table.superseded() == [str(path) for path in tmp_path.glob("version=v2-*")]


def test_latest_manifest_is_returned_after_each_publish(spark, tmp_path):
    store = VersionedStore(spark, tmp_path)
    assert not store.exists()
    for i in range(20):
        store.publish(lambda _version, i=i: {"number": i})
        assert store.manifest() == {"number": i}


def test_concurrent_write_conflict_fails_later_commit(spark, tmp_path):
    table = PublishedTable(spark, tmp_path)

    def write_with_conflict(_version):
        table.replace(make_monthly_df(spark, (JANUARY, 1)))
        return {"folders": []}

    with pytest.raises(FileExistsError):
        table.publish(write_with_conflict)
    assert table.read().collect() == [(JANUARY, 1)]


def test_month_partitions_are_unioned_by_name(spark, tmp_path):
    table = PublishedTable(spark, tmp_path, by_month="month")
    table.replace(make_monthly_df(spark, (JANUARY, 1)))
    table.replace_months(
        create_small_dataframe(spark, [("new", FEBRUARY)], "note string, month date")
    )
    assert sorted(table.read().collect()) == [
        (JANUARY, 1, None),
        (FEBRUARY, None, "new"),
    ]
    with pytest.raises(TypeError, match="amount"):
        table.append(
            create_small_dataframe(spark, [(MARCH, "3")], "month date, amount string")
        )


def test_empty_rerun_clears_only_its_month_partition(spark, tmp_path):
    outputs = OutputStore(spark, tmp_path)
    df = make_monthly_df(spark, (MARCH, 1), (APRIL, 2)).withColumnRenamed(
        "month", "label_month"
    )
    outputs.replace("scores", df, by_month="label_month")
    assert outputs.replace_month("scores", df.limit(0), APRIL).isEmpty()
    assert outputs.table("scores").read().collect() == [(MARCH, 1)]


@pytest.fixture
def exports(tmp_path):
    def write_export(filename, *months):
        rows = [
            make_snapshot(LOAN_A, "2021-01", snapshot_month=month) for month in months
        ]
        write_rows(tmp_path / "exports" / filename, "snapshot_export", rows)

    write_export("panel_Dec2020.parquet", "2020-11-01", "2020-12-01", "2020-12-01")
    write_export("panel_Jan2021.parquet", "2021-01-01")
    write_export("panel_Feb2021.parquet", "2021-02-28")
    return str(tmp_path / "exports")


def test_run_date_selects_export_and_rerun_overwrites_panel(spark, exports, tmp_path):
    def load_export(as_of):
        totals_df = ingest.load_snapshot_export(
            spark, exports, Settings(as_of=as_of), tmp_path
        )
        return sorted(tuple(row[1:]) for row in totals_df.collect())

    assert load_export(date(2021, 1, 7)) == [
        (date(2020, 11, 1), "Dec2020", 1, 1000.0),
        (date(2020, 12, 1), "Dec2020", 1, 1000.0),
    ]
    assert load_export(date(2021, 1, 8)) == [(JANUARY, "Jan2021", 1, 1000.0)]
    with pytest.raises(PySparkException, match="'2021-02-28' is not YYYY-MM-01"):
        load_export(date(2021, 2, 8))
    with pytest.raises(FileNotFoundError, match="Mar2021"):
        load_export(date(2021, 3, 8))


def test_panel_upsert_is_idempotent_and_order_independent(spark, tmp_path):
    snapshots = [
        make_snapshot(LOAN_A, month) for month in ("2021-02", "2021-03", "2021-03")
    ]
    newer_updates = [
        update(9, LOAN_A, "2021-03-01", wallet=None),
        update(8, LOAN_B, "2021-04-01", wallet=8.0),
        update(7, LOAN_A[:-1], "2021-02-01"),
    ]
    older_updates = [
        update(2, LOAN_A, "2021-03-01", wallet=2.0),
        update(1, None, "2021-02-28"),
    ]
    outputs = OutputStore(spark, tmp_path / "out")
    for updates in (newer_updates, older_updates, newer_updates):
        book_dir = write_book(
            tmp_path, loan_snapshots=snapshots, snapshot_updates=updates
        )
        panel_df = ingest.snapshot_panel_upsert(spark, book_dir, outputs.root)
        rows = panel_df.select(
            "loanid", "snapshot_month", "wallet", "delivery_no"
        ).collect()
        assert sorted(rows) == [
            (LOAN_A, FEBRUARY, 1000.0, None),
            (LOAN_A, MARCH, None, 9),
            (LOAN_B, APRIL, 8.0, 8),
        ]

    (february_partition,) = [
        f
        for f in outputs.table(ingest.PANEL_TABLE).manifest()["folders"]
        if "2021-02" in f
    ]
    assert february_partition.startswith("version=v1-")
    assert open_book(spark, outputs.root).snapshots.count() == 3
    quarantined = index_by_key(
        outputs.table("snapshot_quarantine").read(), "delivery_no"
    )
    reasons = {delivery_no: row.reason for delivery_no, row in quarantined.items()}
    assert reasons == {7: "invalid_loanid", 1: "invalid_loanid,invalid_month"}


def test_extract_overwrites_only_its_date_range(spark, tmp_path):
    def run_extract(name, days, start, end):
        payments = [make_payment(LOAN_A, day, note=f"{name} {day}") for day in days]
        book_dir = write_book(tmp_path / name, loan_transactions=payments)
        ingest.ledger_window_extract(
            spark, book_dir, out_dir=tmp_path, start_date=start, end_date=end
        )

    run_extract(
        "old", ["2021-01-05", "2021-02-05", "2021-03-05", "2021-03-25"], JANUARY, APRIL
    )
    run_extract(
        "new", ["2021-01-06", "2021-03-06", "2021-03-26"], FEBRUARY, date(2021, 3, 15)
    )
    stored_df = OutputStore(spark, tmp_path).table("extracts/loan_transactions").read()
    assert set(index_by_key(stored_df, "note")) == {
        "old 2021-01-05",
        "new 2021-03-06",
        "old 2021-03-25",
    }


def test_invalid_rows_are_stored_for_each_violated_rule(spark, tmp_path):
    orphan = make_payment(LOAN_B, "2021-01-05", None)
    book_dir = write_book(
        tmp_path / "book",
        loans=[loan(LOAN_A)],
        loan_products=[make_product(1, False)],
        loan_transactions=[make_payment(LOAN_A, "2021-01-05"), orphan, orphan, orphan],
    )
    counts = dict(quality.input_validation(spark, book_dir, tmp_path).collect())
    expected_counts = {
        "transaction_repeat": 2,
        "transaction_orphan": 1,
        "payment_without_amount": 1,
    }
    assert len(counts) == 10
    assert {
        rule: n_rows for rule, n_rows in counts.items() if n_rows
    } == expected_counts
    violations = index_by_key(
        OutputStore(spark, tmp_path).table("violations").read(), "rule_name"
    )
    assert set(violations) == set(expected_counts)
    assert all(LOAN_B in row.record for row in violations.values())


def test_jobs_run_on_jdbc_ledger(spark, small_book):
    # Spark ships with Derby, which runs in-process and does not open a port.
    url = f"jdbc:derby:memory:{uuid.uuid4().hex};create=true"
    parquet_book = open_book(spark, small_book)
    installments_df = parquet_book.installments.toDF(
        *[name.upper() for name in parquet_book.installments.columns]
    )
    column_types = "LOANID VARCHAR(24), PRINCIPAL_DUE DECIMAL(12, 2)"
    installments_df.write.option("createTableColumnTypes", column_types).jdbc(
        url, "loan_installments"
    )

    jdbc_book = open_jdbc_book(url, parquet_book.snapshots, connections=3)
    assert_same_rows(jdbc_book.installments, parquet_book.installments)
    status_df = ledger.due_status(spark, jdbc_book)
    assert "numPartitions=3" in get_physical_plan(status_df)
    assert "*GreaterThanOrEqual(DUE_DATE,1609452000000)" in get_physical_plan(status_df)
    assert_same_rows(status_df, run_reference_query(small_book, "due_status"))
