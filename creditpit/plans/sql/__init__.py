"""DuckDB SQL stating what a query returns, one ``NAME.sql`` file per query.

Each file reads the raw tables as views named after them. Tests run a query and its
SQL over the same tables and compare the rows.
"""

from __future__ import annotations

from importlib import resources


def oracle_queries() -> dict[str, str]:
    """Query name → SQL text for every SQL file in this folder."""
    out = {}
    for entry in resources.files(__name__).iterdir():
        if entry.name.endswith(".sql"):
            out[entry.name[: -len(".sql")]] = entry.read_text()
    return dict(sorted(out.items()))
