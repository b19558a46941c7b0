"""Reference SQL (DuckDB dialect) stating what several jobs return.

Each file computes one result over the source tables registered as views under
their own names; the test suite compares the Spark jobs against them.
"""

from __future__ import annotations

from importlib import resources


def reference_sql(name: str) -> str:
    """The reference SQL text for ``name`` (a file ``<name>.sql`` in this package)."""
    return resources.files(__package__).joinpath(f"{name}.sql").read_text()


def available() -> list[str]:
    return sorted(p.name[:-4] for p in resources.files(__package__).iterdir() if p.name.endswith(".sql"))
