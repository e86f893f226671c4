"""Declared schemas of all input tables. Timestamps are epoch milliseconds stored as bigint."""

from collections.abc import Mapping

from pyspark.sql import DataFrame

ColumnTypes = Mapping[str, str]

SNAPSHOT_VALUE_COLUMNS: ColumnTypes = {
    "principal": "double",
    "issuedate": "bigint",
    "birthdate": "bigint",
    "principal_overdue": "double",
    "interest_overdue": "double",
    "installments_overdue": "bigint",
    "days_overdue": "bigint",
    "principal_paid": "double",
    "wallet": "double",
    "provision": "double",
    "beneficiarytype_s": "string",
    "businesssector": "string",
    "gender": "string",
    "governorate": "string",
    "overdue_tiers": "string",
}

TABLE_SCHEMAS: Mapping[str, ColumnTypes] = {
    "loan_products": {
        "product_id": "bigint",
        "product_name": "string",
        "is_seasonal": "boolean",
    },
    "loans": {
        "loanid": "string",
        "product_id": "bigint",
        "loan_status": "string",
        "officer_id": "bigint",
    },
    "loan_installments": {
        "loanid": "string",
        "inst_no": "bigint",
        "due_date": "bigint",
        "principal_due": "double",
        "interest_due": "double",
        "paid_date": "bigint",
        "is_rescheduled": "int",
        "is_postponed": "int",
        "changed_date": "bigint",
    },
    "loan_transactions": {
        "txn_no": "bigint",
        "loanid": "string",
        "txn_type": "string",
        "txn_date": "bigint",
        "transactionamount": "double",
        "posted_date": "bigint",
        "note": "string",
    },
    "loan_snapshots": {
        "loanid": "string",
        "snapshot_month": "date",
        **SNAPSHOT_VALUE_COLUMNS,
    },
    "snapshot_export": {
        "loanid": "string",
        "snapshot_month": "string",
        **SNAPSHOT_VALUE_COLUMNS,
    },
    "snapshot_updates": {
        "delivery_no": "bigint",
        "loanid": "string",
        "snapshot_month": "string",
        **SNAPSHOT_VALUE_COLUMNS,
    },
}

# Narrower types that can be losslessly upcast to each declared type.
ALLOWED_UPCASTS = {
    "bigint": ("int", "smallint", "tinyint"),
    "int": ("smallint", "tinyint"),
    "double": ("float",),
}


class SchemaError(ValueError):
    """Raised when a declared column is missing from an input table or has an incompatible type."""


def get_schema_ddl(table: str) -> str:
    """Return a table's declared schema as a DDL string."""
    return ", ".join(f"{name} {dtype}" for name, dtype in TABLE_SCHEMAS[table].items())


def enforce_schema(df: DataFrame, table: str) -> DataFrame:
    """Select and cast the declared columns of `table`, replacing NaN with null.

    Raises:
        SchemaError: If any columns are missing or have incompatible types; lists all of them.
    """
    actual_types = {name.lower(): dtype for name, dtype in df.dtypes}
    errors = [
        (
            f"{name} is {actual_types[name]}, not {dtype}"
            if name in actual_types
            else f"{name} is missing"
        )
        for name, dtype in TABLE_SCHEMAS[table].items()
        if actual_types.get(name) not in (dtype, *ALLOWED_UPCASTS.get(dtype, ()))
    ]
    if errors:
        raise SchemaError(f"{table}: {'; '.join(errors)}")
    return df.selectExpr(
        *[_cast_expr(name, dtype) for name, dtype in TABLE_SCHEMAS[table].items()]
    )


def _cast_expr(name: str, dtype: str) -> str:
    cast_sql = f"CAST({name} AS {dtype})"
    return (
        f"nanvl({cast_sql}, NULL) AS {name}"
        if dtype == "double"
        else f"{cast_sql} AS {name}"
    )
