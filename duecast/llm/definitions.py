"""Reference DuckDB SQL for some corpus queries. The tests check that the results match."""

from importlib.resources import files


def definition_sql(name: str) -> str:
    return (files("duecast.llm") / "sql" / f"{name}.sql").read_text(encoding="utf-8")
