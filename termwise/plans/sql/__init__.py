"""Reference implementations of the jobs in plain DuckDB SQL.

They use none of the jobs' scaling optimizations, which makes them an independent check on small
datasets. Each queries the raw tables by name. ``${name}`` is a placeholder for ``name.sql``.
"""

from importlib.resources import files
from string import Template


def load_statement(name: str) -> str:
    """Load a SQL file, recursively inlining the files it references as subqueries."""
    template = Template(
        files(__name__).joinpath(f"{name}.sql").read_text(encoding="utf-8")
    )
    subqueries = {ref: f"({load_statement(ref)})" for ref in template.get_identifiers()}
    return template.substitute(subqueries)
