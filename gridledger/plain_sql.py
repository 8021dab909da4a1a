"""Reference SQL for the jobs' results, to run on a DuckDB connection whose time zone is UTC.

Each package keeps its statements in a `sql` directory, named for what they compute. They favor
clarity over speed, and the tests validate job output against them. A statement whose first line is
`-- uses: a, b` can query the statements `a` and `b` as CTEs.
"""

from functools import cache
from pathlib import Path

DEPENDENCY_PREFIX = "-- uses:"


@cache
def _files() -> dict[str, Path]:
    return {path.stem: path for path in Path(__file__).parent.glob("*/sql/*.sql")}


def names() -> set[str]:
    return set(_files())


def _resolve_dependencies(path: Path) -> list[Path]:
    """Return the files of a statement's transitive dependencies in order, followed by its own."""
    first_line = path.read_text().partition("\n")[0]
    dep_names = (
        first_line.removeprefix(DEPENDENCY_PREFIX).split(",")
        if first_line.startswith(DEPENDENCY_PREFIX)
        else []
    )
    dep_paths = [
        dep
        for name in dep_names
        for dep in _resolve_dependencies(_files()[name.strip()])
    ]
    return list(dict.fromkeys([*dep_paths, path]))


def load_statement_file(path: Path) -> str:
    """Load a SQL file as a self-contained query, with its dependencies inlined as CTEs."""
    ctes = [
        f"{sql_file.stem} AS (\n{sql_file.read_text()})"
        for sql_file in _resolve_dependencies(path)
    ]
    return "WITH " + ",\n".join(ctes) + f"\nSELECT * FROM {path.stem}"


def load_statement(name: str) -> str:
    return load_statement_file(_files()[name])
