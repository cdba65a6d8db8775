"""Normalisation helpers for labels, customer ids and contact details."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

# Customer ids consist of this prefix followed by at least this many digits.
ID_PREFIX = "CUST_"
ID_DIGITS = 6


def fold_case(expr: str, common_values: Iterable[str] = ()) -> Column:
    """Lowercase a column or SQL expression using Unicode rules, regardless of the JVM locale.

    Values in ``common_values`` skip the conversion and must already be lowercase.
    """
    folded = f"string(lower(collate({expr}, 'UNICODE')))"
    return F.expr(
        f"IF({expr} IN ({quoted_list(common_values)}), {expr}, {folded})"
        if common_values
        else folded
    )


def trimmed_customer_id(raw_id: Column | str) -> Column:
    """Trim the registry id and add the customer prefix. Nulls are preserved."""
    return F.concat(F.lit(ID_PREFIX), F.trim(raw_id))


def padded_customer_id(raw_id: Column | str) -> Column:
    """Zero-pad the registry id and add the customer prefix, without trimming or truncating."""
    width = F.greatest(F.length(raw_id), F.lit(ID_DIGITS))
    return F.concat(F.lit(ID_PREFIX), F.lpad(raw_id, width, "0"))


def blank_as_null(text: Column) -> Column:
    """Replace empty strings with null."""
    return F.nullif(text, F.lit(""))


def normalise_email(email: str) -> Column:
    """Trim and lowercase an email address, returning null if the result is empty."""
    return blank_as_null(fold_case(f"trim({email})"))


def normalise_phone(phone_number: str) -> Column:
    """Strip non-digits from a phone number, returning null if the result is empty."""
    return blank_as_null(F.regexp_replace(phone_number, "[^0-9]", ""))


def quoted(value: str) -> str:
    """Escape and quote ``value`` as a Spark SQL string literal."""
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def quoted_list(values: Iterable[str]) -> str:
    """Format ``values`` as comma-separated literals for an SQL ``IN`` list or array."""
    return ", ".join(map(quoted, values))
