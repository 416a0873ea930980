"""Reference SQL for testing the queries, covering the logic that plain DuckDB SQL can express."""

from importlib import resources


def load_sql(name: str) -> str:
    """Load the named statement from the ``sql`` directory, to run on views of the input tables."""
    return resources.files(__package__).joinpath(f"sql/{name}.sql").read_text("utf-8")
