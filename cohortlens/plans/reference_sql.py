"""Reference SQL of the reports, for DuckDB.

Each ``sql/<report>.sql`` states one report as plain SQL over the input
tables registered as views under their own names.  It is written
independently of the Spark code and serves as a cross-check of it.  Every
file is appended to the shared definitions in ``sql/_prelude.sql``; a file
starting with a comma adds its own common table expressions first.

Reports whose result depends on Porter stems have no reference SQL here
(they are tested against a separate brute-force implementation).
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")


def reference_sql() -> dict[str, str]:
    """Report name -> complete SQL statement."""
    prelude = (SQL_DIR / "_prelude.sql").read_text()
    out = {}
    for path in sorted(SQL_DIR.glob("*.sql")):
        if path.name.startswith("_"):
            continue
        out[path.stem] = prelude + "\n" + path.read_text()
    return out
