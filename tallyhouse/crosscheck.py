"""Independent reference implementations of each job, in DuckDB SQL over the raw extracts.

The statements live in each package's `sql` directory, one file per job. They are written for clarity,
not for scale, and the tests compare the Spark jobs against them. A statement may select from another by its
file name and may use the macros below.
"""

import re
from functools import cache
from pathlib import Path

_SQL_MACROS = {
    "as_number": r"CASE WHEN regexp_full_match(@, ' *-?\d+(\.\d+)? *') THEN try_cast(trim(@) AS DOUBLE) END",
    "as_whole": r"CASE WHEN regexp_full_match(@, ' *-?\d{1,9} *') THEN try_cast(trim(@) AS INTEGER) END",
    "as_iso_date": r"CASE WHEN regexp_full_match(@, '\d{4}-\d\d-\d\d') AND @ >= '0001' THEN try_cast(@ AS DATE) END",
    "as_erp_date": (
        r"[epoch_ms(ms)::DATE FOR ms IN [try_cast(regexp_extract(@, '^/Date\((-?\d+)(\+0000)?\)/$', 1) AS BIGINT)]"
        " IF ms BETWEEN -62135596800000 AND 253402300799999][1]"
    ),
    "as_flag": "CASE @::VARCHAR WHEN 'true' THEN true WHEN 'false' THEN false END",
    "exact": "@::VARCHAR::DECIMAL(30, 9)",
    "exact_sum": "sum(@::VARCHAR::DECIMAL(30, 9))::VARCHAR::DOUBLE",
    "to_cents": "round(@::VARCHAR::DECIMAL(38, 18), 2)::DOUBLE",
    "usd_rate": (
        "CASE @ WHEN 'USD' THEN 1 WHEN 'EUR' THEN (SELECT eur_per_usd FROM fx_usd_rates)"
        " WHEN 'SAR' THEN (SELECT sar_per_usd FROM fx_usd_rates) ELSE (SELECT inr_per_usd FROM fx_usd_rates) END"
    ),
}
# A macro argument may contain parentheses nested up to two levels deep.
_MACRO_CALL_PATTERN = re.compile(
    rf"\b({'|'.join(_SQL_MACROS)})\(((?:[^()]|\((?:[^()]|\([^()]*\))*\))*)\)"
)
_TABLE_NAME_PATTERN = re.compile(r"\b(?:FROM|JOIN)\s+(\w+)")


@cache
def _load_statements() -> dict[str, str]:
    statements = {}
    for path in sorted(Path(__file__).parent.glob("*/sql/*.sql")):
        sql = path.read_text(encoding="utf-8")
        replacements = 1
        while replacements:
            sql, replacements = _MACRO_CALL_PATTERN.subn(
                lambda match: _SQL_MACROS[match[1]].replace("@", f"({match[2]})"), sql
            )
        statements[path.stem] = sql
    return statements


def list_statement_names() -> list[str]:
    """Return all statement names. Most are named after the job they validate."""
    return list(_load_statements())


def statement(name: str) -> str:
    """Return a statement's SQL with macros expanded and references to other statements unresolved."""
    return _load_statements()[name]


def resolve_dependencies(name: str) -> list[str]:
    """Return the names of a statement's transitive dependencies in topological order, followed by its own."""
    dependencies = [
        table
        for table in _TABLE_NAME_PATTERN.findall(statement(name))
        if table in _load_statements()
    ]
    return list(
        dict.fromkeys(
            [
                *(
                    upstream
                    for table in dependencies
                    for upstream in resolve_dependencies(table)
                ),
                name,
            ]
        )
    )


def build_standalone_sql(name: str) -> str:
    """Build a single query with dependencies as CTEs. It needs only the raw extracts, as tables of the same name."""
    ctes = ",\n".join(
        f"{cte_name} AS MATERIALIZED (\n{statement(cte_name)})"
        for cte_name in resolve_dependencies(name)
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"
