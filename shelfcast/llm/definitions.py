"""DuckDB reference queries over a ``documents`` view, used by tests to validate the output of two corpus jobs."""

from importlib.resources import files

_SQL_DIR = files(__package__) / "sql"

PHRASE_COLLOCATIONS = (_SQL_DIR / "phrase_collocations.sql").read_text("utf-8")
SOURCE_DIVERGENCE = (_SQL_DIR / "source_divergence.sql").read_text("utf-8")
