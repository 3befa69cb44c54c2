"""Reference implementations of the queries in DuckDB SQL, used as documentation and as an independent check.

There is one file per query, which may select from the source tables and from other queries. The
name `<query>_as_of_<cutoff>` refers to a query run on the rows loaded before the cutoff's `day`.
"""

import re
from collections.abc import Mapping
from pathlib import Path

from arrcast.sources.schemas import SOURCE_KEYS

SQL_FOLDER = Path(__file__).with_name("sql")


def load(*folders: Path) -> dict[str, str]:
    """Load the SQL statements in `folders`, keyed by query name, and generate the as-of variants they reference."""
    statements = {
        path.stem: path.read_text(encoding="utf-8")
        for folder in folders
        for path in sorted(folder.glob("*.sql"))
    }
    as_of_refs = re.findall(r"(\w+)_as_of_(\w+)", "\n".join(statements.values()))
    return statements | {
        f"{name}_as_of_{cutoff}": _apply_cutoff(
            build_standalone_sql(name, statements), cutoff
        )
        for name, cutoff in as_of_refs
    }


def resolve_dependencies(name: str, statements: Mapping[str, str]) -> list[str]:
    """Return a query's transitive dependencies in topological order."""
    _, as_of_marker, cutoff = name.partition("_as_of_")
    referenced_tables = (
        [cutoff]
        if as_of_marker
        else re.findall(r"(?:FROM|JOIN) (\w+)", statements[name])
    )
    direct_deps = [table for table in referenced_tables if table in statements]
    return list(
        dict.fromkeys(
            dep
            for table in direct_deps
            for dep in (*resolve_dependencies(table, statements), table)
        )
    )


def build_standalone_sql(name: str, statements: Mapping[str, str]) -> str:
    """Build a single statement that reads only the source tables, with the query's dependencies as CTEs."""
    ctes = ",\n".join(
        f"{cte} AS MATERIALIZED (\n{statements[cte]})"
        for cte in (*resolve_dependencies(name, statements), name)
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"


def _apply_cutoff(statement: str, cutoff: str) -> str:
    cutoff_filter = f"epoch_us(loaded_at) < (SELECT epoch_us(day) FROM {cutoff})"
    return re.sub(
        rf"FROM ({'|'.join(SOURCE_KEYS)})\b",
        rf"FROM (SELECT * FROM \1 WHERE {cutoff_filter})",
        statement,
    )
