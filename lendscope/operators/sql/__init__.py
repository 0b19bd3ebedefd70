"""Reference SQL for the credit model's reports, written for DuckDB.

``model.sql`` defines every relation of the build as a common table
expression over the raw tables; each ``<report>.sql`` is the final query of
one report over those relations. They state what each Spark job returns in a
second, independent engine, and the tests compare the two.
"""

from __future__ import annotations

from importlib import resources


def _text(name: str) -> str:
    return resources.files(__package__).joinpath(f"{name}.sql").read_text()


def available() -> list[str]:
    """Names of the reports that have reference SQL."""
    return sorted(
        p.name[: -len(".sql")]
        for p in resources.files(__package__).iterdir()
        if p.name.endswith(".sql") and p.name != "model.sql"
    )


def reference_sql(name: str) -> str:
    """The full reference query of one report: model relations, then its select."""
    return "WITH " + _text("model").strip() + "\n" + _text(name).strip()
