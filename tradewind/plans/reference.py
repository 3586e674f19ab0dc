"""Reference SQL for the queries whose result plain SQL can state.

Each ``sql/<name>.sql`` file is DuckDB SQL over the extract tables registered
as views under their own names; the tests run it beside the Spark plan of the
query of the same name and compare the results.
"""

from __future__ import annotations

from importlib import resources


def reference_sql(name: str) -> str:
    """The reference SQL text of query ``name``."""
    return resources.files("tradewind.plans").joinpath("sql", f"{name}.sql").read_text(encoding="utf-8")


def reference_names() -> list[str]:
    """Names of all queries that carry reference SQL."""
    folder = resources.files("tradewind.plans").joinpath("sql")
    return sorted(p.name[:-4] for p in folder.iterdir() if p.name.endswith(".sql"))
