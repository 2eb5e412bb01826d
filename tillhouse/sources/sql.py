"""DuckDB reference queries that the tests use to verify the CSV load jobs."""

from __future__ import annotations

from tillhouse.functions.sql import count_where, union_all
from tillhouse.schema import DATE, MONEY, SHEETS, TEXT, Field

_TEXT = "regexp_replace(line_text, '\\r$', '')"
_PLAIN_FIELDS = f"string_split({_TEXT}, ',')"

_FIELD = ',("(?:[^"]|"")*"|[^,"][^,]*|)'
_QUOTED_FIELDS = f"""
CASE WHEN regexp_full_match(',' || {_TEXT}, '(?:{_FIELD})+') THEN [
    if(f LIKE '"%', replace(f[2:-2], '""', '"'), f)
    FOR f IN regexp_extract_all(',' || {_TEXT}, '{_FIELD}', 1)
] END"""


def _build_field_expressions(field: Field, raw: str) -> tuple[str, str]:
    """Return the SQL expression that parses a field, and the rejection reason if it fails."""
    if field.type == TEXT:
        return (
            f"if(length({raw}) <= {field.max_length}, nullif({raw}, ''), NULL)",
            "too_long",
        )
    if field.type == DATE:
        format_ok = f"regexp_full_match({raw}, '\\d{{4}}-\\d\\d-\\d\\d|\\d\\d?/\\d\\d?/\\d{{4}}')"
        date = f"try_strptime({raw}, ['%Y-%m-%d', '%m/%d/%Y'])::DATE"
        return (
            f"if({format_ok} AND {date} >= DATE '0001-01-01', {date}, NULL)",
            "bad_date",
        )
    pattern = "-?\\d+(\\.\\d{1,4})?" if field.type == MONEY else "-?\\d+"
    number = f"try_cast({raw} AS {field.type.simpleString()})"
    return f"if(regexp_full_match({raw}, '{pattern}'), {number}, NULL)", "bad_number"


def build_parse_query(sheet: str, split: str = _PLAIN_FIELDS) -> str:
    """Build a subquery that parses a sheet's non-header lines into values and rejection reasons."""
    select_exprs, error_cases = [], []
    for i, field in enumerate(SHEETS[sheet].fields, 1):
        value_expr, reason = _build_field_expressions(field, f"fields[{i}]")
        select_exprs.append(f"{value_expr} AS {field.name}")
        error_cases.append(
            f"WHEN fields[{i}] <> '' AND {field.name} IS NULL THEN ['{reason}', '{field.name}']"
        )
    return f"""(
        SELECT *, fault[1] AS reason, fault[2] AS column_name
        FROM (
            SELECT file_name, line_no, sheet, line_text, len(fields)::INTEGER AS field_count,
                   {", ".join(select_exprs)},
                   CASE WHEN fields IS NULL THEN ['bad_quoting']
                        WHEN len(fields) <> {len(select_exprs)} THEN ['field_count']
                        {" ".join(error_cases)} END AS fault
            FROM (SELECT *, {split} AS fields FROM export_lines)
            WHERE sheet = '{sheet}' AND line_no <> 1
        )
    )"""


def accepted_lines(sheet: str, *origin_columns: str, split: str = _PLAIN_FIELDS) -> str:
    columns = ", ".join([*origin_columns, *SHEETS[sheet].columns])
    return (
        f"SELECT {columns} FROM {build_parse_query(sheet, split)} WHERE reason IS NULL"
    )


LOAD_ORDERS_CSV = accepted_lines("orders", "file_name", "line_no")
LOAD_QUOTED_CSV = accepted_lines("orders", "file_name", "line_no", split=_QUOTED_FIELDS)

LOAD_LOOKUP_CSV = " UNION ALL BY NAME ".join(
    accepted_lines(sheet, "file_name", "line_no", "sheet")
    for sheet in ("returns", "people", "labels")
)

LOAD_REJECTS = union_all(
    f"""SELECT file_name, line_no, sheet, line_text, field_count, reason, column_name
    FROM {build_parse_query(sheet)} WHERE reason IS NOT NULL""" for sheet in SHEETS
)

CSV_BULK_LOAD = union_all(
    f"""SELECT '{table.name}' AS table_name, count(*) AS built_rows,
           count(reason) AS quarantined_rows, {count_where("reason IS NULL")} AS published_rows
    FROM {build_parse_query(sheet)}""" for sheet, table in SHEETS.items()
)

REDELIVERED_FILES = """
SELECT file_name,
       first(file_name) OVER (PARTITION BY sheet, content ORDER BY arrival, file_name) AS copy_of,
       len(content) AS line_count, sheet
FROM (
    SELECT sheet, file_name, list(line_no || ':' || line_text ORDER BY line_no) AS content,
           min(delivered_at) AS arrival
    FROM export_lines WHERE sheet IN ('orders', 'returns', 'people', 'labels') GROUP BY ALL
)
QUALIFY file_name <> copy_of
"""
