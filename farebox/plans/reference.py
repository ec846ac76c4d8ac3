"""Reference SQL for the jobs, in DuckDB's dialect.

Each ``sql/<job>.sql`` states what a job returns over the input tables,
registered as views under their own names. A file may start with
``-- uses: a, b`` to build on other statements; they are inlined as CTEs.
The statements serve as independent checks of the Spark jobs.
"""

from __future__ import annotations

from functools import lru_cache
from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")


@lru_cache(maxsize=None)
def _raw(name: str) -> tuple[str, tuple[str, ...]]:
    text = (SQL_DIR / f"{name}.sql").read_text().strip().rstrip(";")
    deps: tuple[str, ...] = ()
    first = text.splitlines()[0]
    if first.startswith("-- uses:"):
        deps = tuple(d.strip() for d in first[len("-- uses:"):].split(",") if d.strip())
    return text, deps


def _order(name: str, seen: list[str]) -> None:
    for dep in _raw(name)[1]:
        if dep not in seen:
            _order(dep, seen)
            seen.append(dep)


def available() -> list[str]:
    return sorted(p.stem for p in SQL_DIR.glob("*.sql"))


def reference_sql(name: str) -> str:
    """The self-contained statement for ``name``, dependencies inlined."""
    body, _ = _raw(name)
    deps: list[str] = []
    _order(name, deps)
    if not deps:
        return body
    ctes = ",\n".join(f"{d} AS (\n{_raw(d)[0]}\n)" for d in deps)
    return f"WITH {ctes}\nSELECT * FROM (\n{body}\n)"
