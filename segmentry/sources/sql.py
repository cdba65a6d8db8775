"""DuckDB reference SQL for classifying landed lines. Tests compare the Spark job against it."""

from segmentry.schemas import SOURCE_COLUMNS
from segmentry.sources.landing import RECORD_TIME_COLUMNS

_FIELD_PATTERN = r'("(?:[^"]|"")*"|[^",\r\n]*)'
_TYPES = {
    "date": ("DATE", r"\d{4}-\d\d-\d\d"),
    "timestamp_ntz": (
        "TIMESTAMP",
        r"\d{4}-\d\d-\d\d ([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?",
    ),
}


def build_parsed_lines_query(source: str) -> str:
    """Build a query that returns one source's lines with their verdict and typed fields."""
    columns = SOURCE_COLUMNS[source]
    line_pattern = "^" + ",".join([_FIELD_PATTERN] * len(columns)) + "$"
    text_exprs = []
    value_exprs = []
    validity_checks = [f"regexp_matches(line_text, '{line_pattern}')"]
    for position, (name, dtype) in enumerate(columns.items(), start=1):
        token = f"regexp_extract(line_text, '{line_pattern}', {position})"
        text_exprs.append(
            f"""nullif(CASE WHEN {token} LIKE '"%' THEN replace({token}[2:-2], '""', '"')
                ELSE {token} END, '') AS {name}_text"""
        )
        if dtype == "string":
            value_exprs.append(f"{name}_text AS {name}")
            continue
        sql_type, value_pattern = _TYPES[dtype]
        value_exprs.append(
            f"""CASE WHEN regexp_full_match({name}_text, '{value_pattern}') AND {name}_text >= '0001'
                THEN try_cast({name}_text AS {sql_type}) END AS {name}"""
        )
        validity_checks.append(f"({name}_text IS NULL OR {name} IS NOT NULL)")
    return f"""
SELECT *, CASE WHEN line_no = 1 THEN 'header' WHEN line_text = '' THEN 'blank'
               WHEN {" AND ".join(validity_checks)} THEN 'loaded' ELSE 'malformed' END AS verdict
FROM (
    SELECT *, {", ".join(value_exprs)}
    FROM (SELECT *, {", ".join(text_exprs)} FROM landing_lines WHERE source_name = '{source}')
)"""


LINE_VERDICTS = f"""
SELECT line_id, source_name, 'unknown_source' AS verdict,
    NULL::VARCHAR AS customer_id, NULL::TIMESTAMP AS record_ts
FROM landing_lines WHERE source_name NOT IN {tuple(RECORD_TIME_COLUMNS)}""" + "".join(
    f"""
UNION ALL
SELECT line_id, source_name, verdict, CASE WHEN verdict = 'loaded' THEN customer_id END,
    CASE WHEN verdict = 'loaded' THEN {time_column}::TIMESTAMP END
FROM ({build_parsed_lines_query(source)})"""
    for source, time_column in RECORD_TIME_COLUMNS.items()
)
