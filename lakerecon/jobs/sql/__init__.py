"""DuckDB reference SQL for jobs whose result can be stated in SQL.

Each ``NAME.sql`` states what the job ``NAME`` returns over the same tables, registered as
views under their names. The tests compare the Spark jobs with them. A statement may use
another one as a subquery by writing ``{{other_name}}``; files starting with ``_`` are such
shared subqueries only.
"""

from __future__ import annotations

from pathlib import Path

HERE = Path(__file__).parent


def reference_sql() -> dict[str, str]:
    raw = {p.stem: p.read_text() for p in sorted(HERE.glob("*.sql"))}

    def expand(text: str, depth: int = 0) -> str:
        for name, body in raw.items():
            token = "{{" + name + "}}"
            if token in text:
                if depth > 5:
                    raise ValueError("reference SQL nests too deeply")
                text = text.replace(token, "(\n" + expand(body, depth + 1) + "\n)")
        return text

    return {name: expand(body) for name, body in raw.items() if not name.startswith("_")}
