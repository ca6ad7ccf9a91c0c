"""DuckDB statements of what some queries return, kept beside the queries.

Each ``sql/<query>.sql`` file is written independently of the Spark code,
against the input tables registered as views under their own names.  Two
shared statements can be referred to by name and are added as leading CTEs:
``adapted_feed_rows`` (every feed row with its parsed fields and whether the
feed mapping accepts it, in ``sql/shared``) and ``canonical_events``.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).resolve().parent / "sql"
ADAPTED = "adapted_feed_rows"
CANONICAL = "canonical_events"


def _body(path: Path) -> str:
    lines = [ln for ln in path.read_text().splitlines() if not ln.lstrip().startswith("--")]
    return "\n".join(lines).strip()


def names() -> list[str]:
    return sorted(p.stem for p in SQL_DIR.glob("*.sql"))


def _merge(ctes: list[tuple[str, str]], text: str) -> str:
    if not ctes:
        return text
    head = ",\n".join(f"{n} AS (\n{body}\n)" for n, body in ctes)
    for start in ("WITH RECURSIVE", "WITH"):
        if text.startswith(start):
            return f"{start} {head},\n{text[len(start):].lstrip()}"
    return f"WITH {head}\n{text}"


def statement(name: str) -> str:
    """The complete DuckDB statement for ``name``."""
    return complete(_body(SQL_DIR / f"{name}.sql"), name != CANONICAL)


def complete(text: str, may_use_canonical: bool = True) -> str:
    """``text`` with the shared statements that it refers to."""
    text = text.strip()
    uses_canonical = may_use_canonical and CANONICAL in text
    uses_adapted = uses_canonical or ADAPTED in text
    ctes = []
    if uses_adapted:
        ctes.append((ADAPTED, _body(SQL_DIR / "shared" / f"{ADAPTED}.sql")))
    if uses_canonical:
        ctes.append((CANONICAL, _body(SQL_DIR / f"{CANONICAL}.sql")))
    return _merge(ctes, text)


def all_statements() -> dict[str, str]:
    return {n: statement(n) for n in names()}
