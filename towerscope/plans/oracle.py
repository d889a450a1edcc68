"""Reference SQL (DuckDB dialect) stating what some named queries return.

Each ``sql/NAME.sql`` file is the body of one query; ``sql/_base.sql`` holds
the shared relations (decoded telemetry, routes, alerts, outage groups,
cleaned towers, parsed replies).  The statements read the stored tables
registered as views under their own names, with the session in UTC.  They
are written from the rules, independently of the Spark code, and the test
suite compares both.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")


def _compose(body: str) -> str:
    base = (SQL_DIR / "_base.sql").read_text().split("\n", 1)[1].rstrip()
    lines = [ln for ln in body.strip().splitlines() if not ln.lstrip().startswith("--")]
    text = "\n".join(lines)
    if text[:14].upper() == "WITH RECURSIVE":
        return f"WITH RECURSIVE {base},\n{text[14:].lstrip()}"
    if text[:4].upper() == "WITH":
        return f"WITH {base},\n{text[4:].lstrip()}"
    return f"WITH {base}\n{text}"


def reference_sql(name: str) -> str:
    return _compose((SQL_DIR / f"{name}.sql").read_text())


SQL_BY_QUERY: dict[str, str] = {
    p.stem: reference_sql(p.stem) for p in sorted(SQL_DIR.glob("*.sql")) if not p.stem.startswith("_")
}
