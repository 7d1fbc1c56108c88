"""Reference SQL for the jobs, written for DuckDB over the raw tables.

Each ``sql/<job>.sql`` file states in plain SQL what the job of that name
returns, computed the simple way: one window over each whole series. A file
may start with ``-- needs: a, b`` to use the results of other files by name;
``reference_sql`` inlines those as common table expressions. Tests compare
each job with its reference.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")


def _body(name: str) -> str:
    return (SQL_DIR / f"{name}.sql").read_text().strip().rstrip(";")


def _needs(name: str) -> list[str]:
    for line in _body(name).splitlines():
        if line.startswith("-- needs:"):
            return [n.strip() for n in line.split(":", 1)[1].split(",") if n.strip()]
    return []


def available() -> list[str]:
    return sorted(p.stem for p in SQL_DIR.glob("*.sql"))


def reference_sql(name: str) -> str:
    """The self-contained DuckDB query for job ``name``."""
    order: list[str] = []

    def visit(n: str) -> None:
        for d in _needs(n):
            if d not in order:
                visit(d)
                order.append(d)

    visit(name)
    body = _body(name)
    if not order:
        return body
    ctes = ",\n".join(f"{d} AS (\n{_body(d)}\n)" for d in order)
    return f"WITH {ctes}\nSELECT * FROM (\n{body}\n)"
