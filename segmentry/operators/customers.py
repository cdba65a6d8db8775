"""Customer id validation and change detection between extracts."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from segmentry.functions.measures import is_upgrade


def collapse_by_id(customers: DataFrame) -> DataFrame:
    """Return one row per id with its ``row_count``. Other columns are valid only if it is 1."""
    value_cols = [name for name in customers.columns if name != "customer_id"]
    return (
        customers.filter("customer_id IS NOT NULL")
        .groupBy("customer_id")
        .agg(
            F.expr("count(*) AS row_count"),
            *(F.expr(f"max(`{c}`) AS `{c}`") for c in value_cols),
        )
    )


def unique_customers(customers: DataFrame) -> DataFrame:
    """Return customers whose id appears exactly once.

    All rows with a duplicate id are dropped, as there is no way to tell which is correct.
    """
    return collapse_by_id(customers).filter("row_count = 1").drop("row_count")


def rejected_customers(customers: DataFrame) -> DataFrame:
    """Return ``customer_id``, ``reason`` and ``row_count`` for ids ``unique_customers`` drops."""
    return (
        customers.groupBy("customer_id")
        .agg(F.expr("count(*) AS row_count"))
        .filter("customer_id IS NULL OR row_count > 1")
        .selectExpr(
            "customer_id",
            "IF(customer_id IS NULL, 'null_id', 'repeated_id') AS reason",
            "row_count",
        )
    )


def later_profiles(customers: DataFrame) -> DataFrame:
    """Select plan and status of a later extract's unique customers as ``next_*`` for joining."""
    return unique_customers(customers).selectExpr(
        "customer_id",
        "subscription_plan AS next_plan",
        "subscription_status AS next_status",
    )


def upgrade_outcomes(customers: DataFrame, next_customers: DataFrame) -> DataFrame:
    """Return basic and standard customers unique in both extracts, with an ``upgraded`` flag."""
    return (
        unique_customers(customers)
        .filter("subscription_plan IN ('basic', 'standard')")
        .join(later_profiles(next_customers), "customer_id")
        .withColumn(
            "upgraded", is_upgrade(F.col("subscription_plan"), F.col("next_plan"))
        )
        .drop("next_plan", "next_status")
    )


def profile_changes(old: DataFrame, new: DataFrame) -> DataFrame:
    """Return the profiles added, removed or changed between two staged extracts.

    An id that is duplicated in either extract is excluded from both, so that it is
    not mistaken for a signup or a removal.
    """

    def to_profile_struct(customers: DataFrame, alias: str) -> DataFrame:
        return collapse_by_id(customers).select(
            "customer_id", F.struct("*").alias(alias)
        )

    return (
        to_profile_struct(old, "old")
        .join(to_profile_struct(new, "new"), "customer_id", "full")
        .filter(
            "greatest(old.row_count, new.row_count) = 1 AND old IS DISTINCT FROM new"
        )
        .selectExpr(
            "customer_id",
            """CASE WHEN old IS NULL THEN 'added'
                    WHEN new IS NULL THEN 'removed'
                    ELSE 'changed' END AS change_type""",
            "old.subscription_plan AS old_plan",
            "new.subscription_plan AS new_plan",
            "old.subscription_status AS old_status",
            "new.subscription_status AS new_status",
            """old IS NOT NULL AND new IS NOT NULL
               AND NOT (old.email <=> new.email AND old.phone_number <=> new.phone_number)
               AS contact_changed""",
        )
    )
