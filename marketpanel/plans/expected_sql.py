"""Expected-result SQL of the jobs whose results SQL can state exactly.

Each ``sql/<job>.sql`` file is DuckDB SQL over the landed tables registered as
views under their own names. A file starting with ``-- uses: layers``
continues the common-table-expression list of ``sql/layers.sql`` (raw,
bronze, silver, filled, gold, ...). The test suite runs these statements and
compares their rows with the Spark jobs of the same name.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")
LAYERS_MARK = "-- uses: layers"


def oracle_sql(name: str) -> str:
    text = (SQL_DIR / f"{name}.sql").read_text()
    if text.startswith(LAYERS_MARK):
        body = text[len(LAYERS_MARK):].lstrip("\n")
        layers = (SQL_DIR / "layers.sql").read_text()
        layers = "\n".join(line for line in layers.splitlines() if not line.startswith("--"))
        return f"WITH {layers}\n{body}"
    return text


def oracle_queries() -> dict[str, str]:
    return {p.stem: oracle_sql(p.stem) for p in sorted(SQL_DIR.glob("*.sql")) if p.stem != "layers"}
