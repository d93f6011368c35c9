"""What the jobs with an exact result return, stated a second time in DuckDB SQL so that tests can compare the two."""

from __future__ import annotations

from importlib.resources import files

_SQL_DIR = files(__package__) / "sql"
_SHARED_TERMS = "shared_terms"


def load_sql_definitions() -> dict[str, str]:
    """A self-contained query per job name, over views that are named like the input tables."""
    texts = {
        file.name.removesuffix(".sql"): file.read_text("utf-8")
        for file in _SQL_DIR.iterdir()
    }
    terms = texts.pop(_SHARED_TERMS)
    return {
        name: f"{terms}SELECT * FROM (\n{text})" for name, text in sorted(texts.items())
    }
