"""DuckDB SQL reference implementations for cross-checking the jobs, with which they share no code.

Each statement is stored in the ``sql`` folder next to its job and references tables by name.
``{{name}}`` includes another file, and ``{{name argument}}`` also substitutes that file's ``{{}}`` placeholder.
Statements that generate surrogate keys require a ``fingerprint`` function, which is not built into DuckDB.
"""

import re
from pathlib import Path

_INCLUDE = re.compile(r"\{\{(\w+) ?(\w*)\}\}")


def _find_sql_files(name: str) -> list[Path]:
    return list(Path(__file__).parent.glob(f"*/sql/{name}.sql"))


def has_statement(name: str) -> bool:
    return bool(_find_sql_files(name))


def load_statement(name: str) -> str:
    """Return the contents of ``name.sql`` with all includes expanded."""
    (path,) = _find_sql_files(name)
    return expand_includes(path.read_text(encoding="utf-8"))


def expand_includes(text: str) -> str:
    return _INCLUDE.sub(
        lambda match: load_statement(match[1]).replace("{{}}", match[2]), text
    )
