"""Reference SQL (DuckDB dialect) that states what each query returns.

Each query has a ``sql/<query>.sql`` file holding its final SELECT; the
shared layers (bronze, classified, quarantine, silver, gold) are the CTEs of
``sql/layers.sql``. ``statements()`` joins the two into one statement per
query, to run over views named after the input tables. These are the test
oracles of the Spark jobs, not an execution path.
"""

from __future__ import annotations

from importlib import resources

_SQL = resources.files("paystream.plans") / "sql"


def compose(body: str) -> str:
    """One statement: the shared layer CTEs followed by ``body``, a final SELECT over them."""
    layers = (_SQL / "layers.sql").read_text()
    return f"WITH\n{layers}\n{body}"


def statement(name: str) -> str:
    return compose((_SQL / f"{name}.sql").read_text())


def statements() -> dict[str, str]:
    names = sorted(p.name[:-4] for p in _SQL.iterdir() if p.name.endswith(".sql") and p.name != "layers.sql")
    return {name: statement(name) for name in names}
