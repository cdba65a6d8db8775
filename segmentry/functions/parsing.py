"""Strict parsing of CSV lines and JSON text.

Spark's built-in readers tolerate unescaped quotes, loosely formatted dates and trailing
text. These expressions return null for malformed input instead.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Matches one RFC 4180 field and its comma, anchored at the end of the previous match.
# Possessive quantifiers avoid a backtracking stack on long fields.
_CSV_FIELD = r'\G("(?:[^"]++|"")*+"|[^",\r\n]*+),'

# Accepted date and timestamp formats in source files.
_DATE = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
_TYPE_PATTERNS = {
    "date": rf"\A{_DATE}\z",
    "timestamp_ntz": rf"\A{_DATE} [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}(\.[0-9]{{1,6}})?\z",
}

_STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def tokenize_csv_line(line: Column) -> Column:
    """Split a CSV line into fields, preserving quotes and stopping at the first malformed field."""
    return F.regexp_extract_all(F.concat(line, F.lit(",")), F.lit(_CSV_FIELD), 1)


def is_fully_tokenized(tokens: Column, line: Column) -> Column:
    """Return whether ``tokenize_csv_line`` consumed the whole line, meaning its quoting is valid."""
    return F.array_join(tokens, ",") == line


def csv_text(token: Column) -> Column:
    """Unquote and unescape a CSV field, returning null if it is empty."""
    unquoted = F.replace(
        token.substr(F.lit(2), F.length(token) - 2), F.lit('""'), F.lit('"')
    )
    return (
        F.when(token.isin("", '""'), None)
        .when(token.startswith('"'), unquoted)
        .otherwise(token)
    )


def parse_typed_value(text: Column, data_type: str) -> Column:
    """Cast ``text`` to ``data_type``, returning null if the format or value is invalid."""
    if data_type == "string":
        return text
    return F.when(text.rlike(_TYPE_PATTERNS[data_type]), text.try_cast(data_type))


def get_json_string_field(text: Column, field_name: str) -> Column:
    """Extract a top-level string field if ``text`` is exactly one valid JSON object.

    The parser stops at the end of the first value, so the text is wrapped in an array
    and followed by a sentinel holding a hash of the text. The sentinel is parsed as the
    second element only if the text is a complete value with no trailing content.
    """
    sentinel = F.xxhash64(text).cast("string")
    wrapped_json = F.concat(
        F.lit("["), text, F.lit(',{"_seal":'), sentinel, F.lit("}]")
    )
    items = F.from_json(
        wrapped_json,
        f"array<struct<`{field_name}`: variant, _seal: string>>",
        _STRICT_JSON,
    )

    def extract_string(parsed: Column) -> Column:
        value = F.get(parsed, 0)[field_name]
        is_complete = F.get(parsed, 1)["_seal"] == sentinel
        return F.when(
            is_complete & (F.schema_of_variant(value) == "STRING"), value.cast("string")
        )

    # Bind the parsed array to a lambda variable so it is parsed once despite four references.
    return F.transform(F.array(items), extract_string)[0]
