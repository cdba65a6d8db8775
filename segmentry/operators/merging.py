"""Upserts and change detection for keyed tables."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def require_unique_key(df: DataFrame, key: str) -> DataFrame:
    """Return the same rows with a lazy check that fails the job on a null or duplicate key."""
    return _pack_with_key_check(df, key, "row").select("row.*")


def upsert(target_df: DataFrame, source_df: DataFrame, key: str) -> DataFrame:
    """Replace matched rows in full, insert new rows and keep unmatched target rows."""
    return (
        _join_old_and_new(target_df, source_df, key)
        .selectExpr("coalesce(new, old) AS row")
        .select("row.*")
    )


def changes(
    target_df: DataFrame, source_df: DataFrame, key: str, ignoring: Sequence[str] = ()
) -> DataFrame:
    """Return the diff from ``target_df`` to ``source_df``, with one row per key in either table.

    ``action`` is insert, delete, update or unchanged. Differences in the ``ignoring``
    columns alone do not count as an update. The other columns hold the source values.
    """
    value_columns = [name for name in target_df.columns if name != key]
    is_unchanged = (
        " AND ".join(
            f"old.`{c}` <=> new.`{c}`" for c in value_columns if c not in ignoring
        )
        or "true"
    )
    return _join_old_and_new(target_df, source_df, key).selectExpr(
        f"`{key}`",
        f"""CASE WHEN old IS NULL THEN 'insert'
                 WHEN new IS NULL THEN 'delete'
                 WHEN {is_unchanged} THEN 'unchanged'
                 ELSE 'update' END AS action""",
        *(f"new.`{name}`" for name in value_columns),
    )


def _join_old_and_new(
    target_df: DataFrame, source_df: DataFrame, key: str
) -> DataFrame:
    """Full outer join on ``key``, with rows as ``old`` and ``new`` structs (null if missing)."""
    if sorted(target_df.dtypes) != sorted(source_df.dtypes):
        raise ValueError(
            f"cannot merge columns {source_df.dtypes} into {target_df.dtypes}"
        )
    old_df = target_df.select(key, F.struct("*").alias("old"))
    return old_df.join(
        _pack_with_key_check(source_df.select(target_df.columns), key, "new"),
        key,
        "full",
    )


def _pack_with_key_check(df: DataFrame, key: str, struct_name: str) -> DataFrame:
    """Return each key with its row as a struct, failing on null or duplicate keys.

    A subsequent join on the key reuses the aggregation's partitioning.
    """
    is_valid_key = F.col(key).isNotNull() & (F.count("*") == 1)
    error_message = F.format_string(f"null or repeated {key}: %s", key)
    validated_row = F.when(is_valid_key, F.first(struct_name)).otherwise(
        F.raise_error(error_message)
    )
    return (
        df.select(key, F.struct("*").alias(struct_name))
        .groupBy(key)
        .agg(validated_row.alias(struct_name))
    )
