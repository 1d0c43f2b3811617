"""Composition of the expected-result SQL kept beside each query.

Each query may carry a DuckDB statement that states what it returns over the input tables, used by the
tests as an independent check. Statements build on each other through named common table expressions.
"""

from __future__ import annotations


def with_ctes(ctes: list[tuple[str, str]], select: str) -> str:
    """`WITH name AS (body), ... select`; later bodies may refer to earlier names."""
    if not ctes:
        return select
    parts = ",\n".join(f"{name} AS (\n{body}\n)" for name, body in ctes)
    stripped = select.lstrip()
    if stripped[:5].upper() == "WITH ":
        # The statement has its own expressions: continue the same WITH list.
        return f"WITH {parts},\n{stripped[5:]}"
    return f"WITH {parts}\n{select}"
