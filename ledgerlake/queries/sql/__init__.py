"""DuckDB SQL reference implementations that the tests compare the Spark queries against.

The SQL defines each result as directly as possible, using windows and prefix joins that would not
scale, so it is independent of the Spark implementation. A file may select from any other by name.
"""

import re
from functools import cache
from importlib.resources import files

from ledgerlake.presets import STATEMENTS

# The label mappings as an inline lookup table.
LABEL_DICTIONARY = (
    "SELECT * FROM (VALUES\n{}\n) AS t (statement, reported, canonical)\n".format(
        ",\n".join(
            f"('{statement.kind}', $${reported}$$, $${canonical}$$)"
            for statement in STATEMENTS
            for reported, canonical in statement.labels.items()
        )
    )
)


def build_sql(name: str) -> str:
    """Build a single SQL statement over the input tables, with its dependencies as CTEs."""
    ctes: dict[str, str] = {}

    def add_cte(cte_name: str) -> None:
        sql = _load_definitions()[cte_name]
        for dependency in re.findall(r"\b(?:FROM|JOIN) (\w+)", sql):
            if dependency in _load_definitions() and dependency not in ctes:
                add_cte(dependency)
        ctes[cte_name] = sql

    add_cte(name)
    cte_sql = ",\n".join(
        f"{cte_name} AS MATERIALIZED (\n{sql})" for cte_name, sql in ctes.items()
    )
    return f"WITH {cte_sql}\nSELECT * FROM {name}"


def has_sql(name: str) -> bool:
    """Return whether a SQL definition with this name exists."""
    return name in _load_definitions()


@cache
def _load_definitions() -> dict[str, str]:
    definitions = {
        file.name.removesuffix(".sql"): file.read_text(encoding="utf-8")
        for file in files(__name__).iterdir()
        if file.name.endswith(".sql")
    }
    return definitions | {"label_dictionary": LABEL_DICTIONARY}
