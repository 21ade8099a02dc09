"""SQL (DuckDB dialect) that states what some jobs return.

Each file is named after the job it describes and runs over views named
after the landed tables. Tests run it with DuckDB and compare the Spark job
with it.
"""

from __future__ import annotations

from importlib import resources


def load(name: str) -> str:
    return resources.files(__name__).joinpath(f"{name}.sql").read_text()


def names() -> list[str]:
    return sorted(
        p.name[: -len(".sql")]
        for p in resources.files(__name__).iterdir()
        if p.name.endswith(".sql")
    )
