"""DuckDB SQL stating what the plain queries return.

Each ``<query>.sql`` file beside this module computes the same rows as the
query of that name, over the tables registered as views under their own
names.  The tests run both and compare.
"""

from __future__ import annotations

from importlib import resources


def oracle_queries() -> dict[str, str]:
    """Map of query name to its DuckDB SQL text."""
    out = {}
    for entry in resources.files(__package__).iterdir():
        if entry.name.endswith(".sql") and not entry.name.startswith("_"):
            out[entry.name[: -len(".sql")]] = entry.read_text(encoding="utf-8")
    return out
