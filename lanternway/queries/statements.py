"""DuckDB reference SQL that defines the expected query results independently of the Spark code.

`sql/<name>.sql` contains one SELECT over the landed tables. A first line like `-- uses: a, b`
declares dependencies on other files, which the statement can then reference as tables. With
`c as d`, file c replaces d throughout.
"""

from pathlib import Path

_SQL_DIR = Path(__file__).with_name("sql")
_DEPENDENCY_PREFIX = "-- uses:"


def has_statement(name: str) -> bool:
    return (_SQL_DIR / f"{name}.sql").is_file()


def statement(name: str) -> str:
    """Build a self-contained SQL statement with all of its dependencies included as CTEs."""
    ctes: dict[str, str] = {}
    _gather(name, ctes)
    cte_definitions = ",\n".join(
        f"{cte_name} AS MATERIALIZED (\n{sql})" for cte_name, sql in ctes.items()
    )
    return f"WITH {cte_definitions}\nSELECT * FROM {name}"


def _gather(reference: str, ctes: dict[str, str]) -> None:
    file_stem, _, alias = reference.partition(" as ")
    sql = (_SQL_DIR / f"{file_stem}.sql").read_text(encoding="utf-8")
    if sql.startswith(_DEPENDENCY_PREFIX):
        for dependency in (
            sql.splitlines()[0].removeprefix(_DEPENDENCY_PREFIX).split(",")
        ):
            _gather(dependency.strip(), ctes)
    ctes.setdefault(alias or file_stem, sql)
