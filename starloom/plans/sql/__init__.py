"""Reference SQL (DuckDB dialect) stating what several queries return.

Each ``<name>.sql`` file holds one SELECT over the raw tables, or over other
statements named in a leading ``-- uses: a, b`` line.  :func:`statement`
inlines those as common table expressions, giving one self-contained query.
Tests run these in DuckDB over the same Parquet tables and compare results
with the Spark jobs.
"""

from __future__ import annotations

from functools import cache
from pathlib import Path

_DIR = Path(__file__).parent


@cache
def _body(name: str) -> tuple[tuple[str, ...], str]:
    text = (_DIR / f"{name}.sql").read_text()
    uses: list[str] = []
    lines = []
    for line in text.splitlines():
        if line.startswith("-- uses:"):
            uses += [u.strip() for u in line[len("-- uses:"):].split(",") if u.strip()]
        else:
            lines.append(line)
    return tuple(uses), "\n".join(lines).strip().rstrip(";")


def _order(name: str, seen: list[str]) -> None:
    for dep in _body(name)[0]:
        if dep not in seen:
            _order(dep, seen)
            seen.append(dep)


def names() -> list[str]:
    """Every statement with a file."""
    return sorted(p.stem for p in _DIR.glob("*.sql"))


def statement(name: str) -> str:
    """Self-contained SQL for ``name``."""
    deps: list[str] = []
    _order(name, deps)
    body = _body(name)[1]
    if not deps:
        return body
    ctes = ",\n".join(f"{d} AS (\n{_body(d)[1]}\n)" for d in deps)
    if body[:5].upper() == "WITH ":
        return f"WITH {ctes},\n{body[5:]}"
    return f"WITH {ctes}\n{body}"
