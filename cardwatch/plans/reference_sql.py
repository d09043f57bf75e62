"""Reference SQL (DuckDB dialect) for queries whose result SQL can state.

The statements read the raw tables registered as views under their own
names and restate each query's definition independently of the Spark code,
so tests can compare the two.  The .sql files live beside this module.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")


def reference_sql() -> dict[str, str]:
    """Query name -> DuckDB SQL (shared cleaning steps are inlined as CTEs)."""
    common = (SQL_DIR / "cleaned_layers.sql").read_text()
    out = {}
    for path in sorted(SQL_DIR.glob("*.sql")):
        if path.name == "cleaned_layers.sql":
            continue
        out[path.stem] = common + "\n" + path.read_text()
    return out
