"""DuckDB SQL stating what queries return, one `.sql` file per query beside the code that computes it."""

from __future__ import annotations

from pathlib import Path

_SQL_DIRS = ["operators", "plans"]


def reference_sql() -> dict[str, str]:
    here = Path(__file__).parent
    out: dict[str, str] = {}
    for folder in _SQL_DIRS:
        for path in sorted((here / folder / "sql").glob("*.sql")):
            out[path.stem] = path.read_text()
    return out
