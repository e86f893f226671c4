"""Tests for the monthly run, resuming it after an interruption, and the CLI."""

import pyarrow.parquet as pq
import pytest

from duecast import cli
from duecast.catalog import JOBS
from duecast.plans.monthly import monthly_run
from duecast.settings import Settings, TreeSettings
from duecast.sources.schemas import SchemaError
from tests.books import FEBRUARY, make_snapshot, write_book

QUICK_SETTINGS = Settings(trees=TreeSettings(n_estimators=2))


def list_manifests(out_dir):
    return sorted(
        str(path.relative_to(out_dir)) for path in out_dir.glob("*/*/_manifests/*.json")
    )


def test_monthly_run_fails_fast_on_invalid_schema(spark, tmp_path):
    book = write_book(tmp_path / "book")
    path = f"{book}/loan_transactions.parquet"
    pq.write_table(pq.read_table(path).drop_columns("txn_date"), path)
    with pytest.raises(SchemaError, match="loan_transactions: txn_date is missing"):
        monthly_run(spark, book, QUICK_SETTINGS, tmp_path / "out")
    assert not (tmp_path / "out").exists()


def test_cli_passes_settings_and_job_options(spark, tmp_path):
    snapshots = [
        make_snapshot(loanid, month)
        for loanid in "ab"
        for month in ("2021-01", "2021-02")
    ]
    book = write_book(tmp_path / "book", loan_snapshots=snapshots)
    result_path = f"{tmp_path}/result"
    options = ["--as-of", "2021-02-03", "--loanid", "b", "--result", result_path]
    cli.main(["next_installment_audit", book, *options])
    assert spark.read.parquet(result_path).collect() == [
        (FEBRUARY, "b", "no_next_installment", 0)
    ]


def test_cli_help_lists_every_job():
    usage = cli.build_parser().format_help()
    assert all(name in usage for name in JOBS)
