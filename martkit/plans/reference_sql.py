"""Reference SQL for the reports, for checking them on another engine.

Each report has a ``sql/<report>.sql`` file holding one SELECT written in
portable SQL (DuckDB dialect) over the three raw feeds, registered as views
``customer_snapshots``, ``product_snapshots`` and ``order_lines``.  The mart
layers (silver tables, dimensions, fact) are defined once in
``sql/mart_layers.sql`` and prepended as common table expressions.
"""

from __future__ import annotations

import datetime as _dt
from importlib import resources

LAYERS_FILE = "mart_layers.sql"


def _read(name: str) -> str:
    return resources.files("martkit.plans").joinpath("sql", name).read_text(encoding="utf-8")


def available() -> list[str]:
    names = []
    for entry in resources.files("martkit.plans").joinpath("sql").iterdir():
        if entry.name.endswith(".sql") and entry.name != LAYERS_FILE:
            names.append(entry.name[:-4])
    return sorted(names)


def _strip_comments(sql: str) -> str:
    return "\n".join(line for line in sql.splitlines() if not line.lstrip().startswith("--"))


def reference_sql(report: str, **params) -> str:
    """A complete SQL statement computing ``report`` from the raw feeds.

    Named parameters (``:as_of``) are substituted as SQL literals.
    """
    body = _strip_comments(_read(f"{report}.sql")).strip().rstrip(";")
    for key, value in params.items():
        body = body.replace(f":{key}", _literal(value))
    layers = _strip_comments(_read(LAYERS_FILE)).strip().rstrip(",")
    return f"WITH {layers}\nSELECT * FROM (\n{body}\n)"


def _literal(value) -> str:
    if isinstance(value, (_dt.date, _dt.datetime)):
        return f"DATE '{value.isoformat()[:10]}'"
    if isinstance(value, str):
        return "'" + value.replace("'", "''") + "'"
    return str(value)
