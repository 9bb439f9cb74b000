"""Reference DuckDB queries that the tests use to verify the output of some corpus jobs."""

from importlib.resources import files


def load_query(name: str) -> str:
    """Load the SELECT query over ``documents`` from ``<name>.sql``."""
    return (files(__name__) / f"{name}.sql").read_text(encoding="utf-8")
