"""Reference SQL (DuckDB dialect) stating what each graph job returns.

Each ``<name>.sql`` reads the tables as views named after them
(``bib_records``, ``venue_catalog``, ``person_records``) and computes, by
plain relational steps, the same rows as the Spark job of that name.  The
test suite runs both and compares them.
"""

from __future__ import annotations

from importlib import resources


def load_sql(name: str) -> str:
    """The text of ``<name>.sql``."""
    return resources.files(__package__).joinpath(f"{name}.sql").read_text(encoding="utf-8")


def available() -> list[str]:
    """Names of all reference SQL files."""
    return sorted(p.name[:-4] for p in resources.files(__package__).iterdir() if p.name.endswith(".sql"))
