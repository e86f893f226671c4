"""Builders for loan book test data. All loans, borrowers and amounts are synthetic."""

import random
from datetime import date, datetime, timedelta, timezone
from itertools import count
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from duecast.functions.local_time import DAY_MS, shift_month
from duecast.functions.tiers import TIERS
from duecast.sources.book import CORE_TABLES
from duecast.sources.schemas import TABLE_SCHEMAS

NAN = float("nan")
BOOK_TABLES = (*CORE_TABLES, "snapshot_updates")
ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
}
JANUARY, FEBRUARY, MARCH, APRIL = (date(2021, month, 1) for month in range(1, 5))

_txn_numbers = count(1)


def ms(local_time: str | int | None) -> int | None:
    """Epoch milliseconds of a local time like `2021-01-31 23:59`; other values pass through."""
    if not isinstance(local_time, str):
        return local_time
    local_dt = datetime.fromisoformat(local_time).replace(
        tzinfo=timezone(timedelta(hours=2))
    )
    return round(local_dt.timestamp() * 1000)


def make_snapshot(loanid: str, month: str, **values) -> dict:
    """Build a month-end snapshot of a loan in good standing for a month like `2020-12`."""
    return {
        "loanid": loanid,
        "snapshot_month": date.fromisoformat(f"{month}-01"),
        "principal": 1000.0,
        "issuedate": ms("2020-01-01"),
        "birthdate": ms("1990-06-01"),
        "principal_overdue": 0.0,
        "interest_overdue": 0.0,
        "installments_overdue": 0,
        "days_overdue": 0,
        "principal_paid": 0.0,
        "wallet": 1000.0,
        "provision": 0.0,
        "beneficiarytype_s": "individual",
        "businesssector": "trade",
        "gender": "F",
        "governorate": "North",
        "overdue_tiers": TIERS[0],
    } | values


def update(
    delivery_no: int, loanid: str | None, month_str: str | None, **values
) -> dict:
    update_fields = {"delivery_no": delivery_no, "snapshot_month": month_str}
    return make_snapshot(loanid, "2021-01", **update_fields, **values)


def make_installment(
    loanid: str, inst_no: int, due, paid=None, changed=None, **values
) -> dict:
    return {
        "loanid": loanid,
        "inst_no": inst_no,
        "due_date": ms(due),
        "principal_due": 100.0,
        "interest_due": 10.0,
        "paid_date": ms(paid),
        "is_rescheduled": 0,
        "is_postponed": 0,
        "changed_date": ms(changed),
    } | values


def make_payment(loanid: str, txn_time, amount: float | None = 110.0, **values) -> dict:
    return {
        "txn_no": next(_txn_numbers),
        "loanid": loanid,
        "txn_type": "pay_installment",
        "txn_date": ms(txn_time),
        "transactionamount": amount,
        "posted_date": ms(txn_time),
        "note": None,
    } | values


def loan(loanid: str, **values) -> dict:
    return {
        "loanid": loanid,
        "product_id": 1,
        "loan_status": "active",
        "officer_id": 1,
    } | values


def make_product(product_id: int, is_seasonal: bool | None) -> dict:
    return {
        "product_id": product_id,
        "product_name": "Starter",
        "is_seasonal": is_seasonal,
    }


def write_rows(path: Path, table: str, rows: list[dict]) -> None:
    schema = pa.schema(
        [(name, ARROW_TYPES[dtype]) for name, dtype in TABLE_SCHEMAS[table].items()]
    )
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(rows, schema), path)


def write_book(output_dir: Path, files: int = 1, **tables: list[dict]) -> str:
    """Write each table (empty by default) as one Parquet file or a directory of `files` files."""
    for table in BOOK_TABLES:
        rows = tables.get(table, [])
        path = output_dir / f"{table}.parquet"
        for part in range(files):
            write_rows(
                path if files == 1 else path / f"{part}.parquet",
                table,
                rows[part::files],
            )
    return str(output_dir)


def read_book(data_dir: str) -> dict[str, list[dict]]:
    return {
        name: pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()
        for name in BOOK_TABLES
    }


def write_extended_book(
    output_dir: Path, data_dir: str, extra_rows: dict[str, list[dict]]
) -> str:
    """Write a copy of the loan book in `data_dir` with `extra_rows` appended."""
    tables = {
        name: rows + extra_rows[name] for name, rows in read_book(data_dir).items()
    }
    return write_book(output_dir, files=3, **tables)


def generate_edge_case_tables(seed: int, n_loans: int = 150) -> dict[str, list[dict]]:
    """Generate a loan book with nulls, NaNs, duplicates, ties, orphans and month-boundary times."""
    rng = random.Random(seed)
    months = [shift_month(date(2019, 10, 1), offset) for offset in range(21)]
    loanids = [f"{number:024x}" for number in range(n_loans)]

    def sample(*values, edge_cases=(None,)):
        return rng.choice(edge_cases if rng.random() < 0.12 else values)

    def random_amount():
        return sample(
            0.0, 0.0, 25.5, 100.0, 1000.0, -25.5, edge_cases=(None, NAN, -0.0)
        )

    def random_timestamp():
        start = ms(rng.choice(months[9:]).isoformat())
        return start + rng.choice(
            [-1, 0, 1, DAY_MS - 1, DAY_MS, rng.randrange(28 * DAY_MS)]
        )

    def random_snapshot_values():
        return {
            "principal": sample(1000.0, 2500.0, edge_cases=(None, NAN, 0.0, -1.0)),
            "issuedate": sample(
                ms("2019-05-17 10:00"), ms("2020-03-01"), random_timestamp()
            ),
            "birthdate": sample(ms("1961-02-03"), ms("1990-06-01"), ms("2022-01-01")),
            "installments_overdue": sample(0, 0, 0, 0, 0, 0, 2, -1),
            "days_overdue": sample(
                0, 0, 0, 7, 8, 120, 121, edge_cases=(None, -3, 10000, 10001)
            ),
            "beneficiarytype_s": sample("individual", "group"),
            "businesssector": sample(
                "trade", "Trade", "trade ", "", "café", "café", "a'`b"
            ),
            "gender": sample("F", "M"),
            "governorate": sample("North", "north", "\U0001f334", "Ｎ"),
            "overdue_tiers": sample(
                *TIERS, *TIERS[:2] * 3, edge_cases=(None, "null", "gone")
            ),
            "principal_overdue": random_amount(),
            "interest_overdue": random_amount(),
            "principal_paid": random_amount(),
            "wallet": random_amount(),
            "provision": random_amount(),
        }

    snapshots = [
        make_snapshot(loanid, f"{month:%Y-%m}", **random_snapshot_values())
        for loanid in loanids
        for month in months[rng.randrange(17) : rng.randrange(14, 30)]
        if month < APRIL and rng.random() < 0.9
    ]
    installments = [
        make_installment(
            loanid,
            inst_no,
            due=random_timestamp(),
            paid=sample(random_timestamp(), random_timestamp(), None),
            changed=sample(random_timestamp(), None),
            principal_due=random_amount(),
            interest_due=random_amount(),
            is_rescheduled=sample(0, 0, 1, 2),
            is_postponed=sample(0, 0, 1, -1),
        )
        for loanid in loanids
        for inst_no in rng.sample(
            [-(2**63), -1, *range(1, 20), 2**63 - 1], rng.randrange(16)
        )
    ]
    transactions = [
        make_payment(
            rng.choice([loanids[0], rng.choice(loanids), rng.choice(loanids)]),
            random_timestamp(),
            random_amount(),
            txn_type=sample(
                "pay_installment", edge_cases=(None, "PAY_INSTALLMENT", "admin_fee")
            ),
            posted_date=random_timestamp(),
            note=sample(None, "", "two\nlines"),
        )
        for _ in range(8 * n_loans)
    ]
    # These IDs and months are intentionally malformed.
    bad_ids = (None, "", loanids[1] + "\n", loanids[10].upper())
    bad_months = (
        None,
        "2021-13-01",
        "2021-4-01",
        "2021-04",
        "2021-04-01 ",
        "2021-04-28",
    )
    updates = [
        update(
            delivery_no,
            sample(*loanids[:20], edge_cases=bad_ids),
            sample("2021-03-01", "2021-04-01", edge_cases=bad_months),
            **random_snapshot_values(),
        )
        for delivery_no in range(-n_loans, 0)
    ]
    loans = [
        loan(
            loanid,
            product_id=sample(1, edge_cases=(None, 2, 3, 4)),
            officer_id=sample(1, 2),
        )
        for loanid in loanids
        if rng.random() < 0.95
    ]

    def add_duplicates(rows: list[dict]) -> list[dict]:
        all_rows = rows + rng.choices(rows, k=len(rows) // 10) + rows[:1] * 50
        return rng.sample(all_rows, len(all_rows))

    return {
        "loan_products": [
            make_product(1, False),
            make_product(2, True),
            make_product(3, None),
        ],
        "loans": loans,
        "loan_installments": installments,
        "loan_snapshots": add_duplicates(snapshots),
        "loan_transactions": add_duplicates(transactions),
        "snapshot_updates": add_duplicates(updates),
    }
