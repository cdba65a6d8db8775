"""Household resolution: cluster accounts that share an email address or phone number."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from segmentry.functions.text import normalise_email, normalise_phone
from segmentry.operators.components import connected_components
from segmentry.operators.consent import with_consent_flag
from segmentry.operators.segments import explode_memberships
from segmentry.operators.skew import salted_join
from segmentry.schemas import OPEN_RATE
from segmentry.session import materialize

# Contacts shared by more accounts than this are treated as business contacts.
MAX_PRIVATE_HOLDERS = 10


def cluster_by_contact(customers: DataFrame) -> DataFrame:
    """Return each customer's ``cluster_id`` (the smallest connected id) and ``cluster_size``.

    Clusters are connected components, so matches are transitive. Accounts sharing a
    contact are linked to the one with the smallest id rather than pairwise, so even
    a heavily shared contact produces only one edge per account.
    """
    return _assign_clusters(customers, _build_contact_edges(customers))


def resolve_households(
    customers: DataFrame, max_holders: int = MAX_PRIVATE_HOLDERS
) -> DataFrame:
    """Cluster accounts by private contacts only and add a ``has_business_contact`` flag."""
    edges = materialize(_build_contact_edges(customers))
    is_private = F.col("holders") <= max_holders
    clusters = _assign_clusters(customers, edges.filter(is_private))
    return with_consent_flag(
        clusters, edges.filter(~is_private), "has_business_contact"
    )


def build_household_audience(
    mart: DataFrame, households: DataFrame, channels: DataFrame
) -> DataFrame:
    """Select one account per segment and household: contactable first, then highest open rate.

    Ties are broken by the smallest id. ``is_contactable`` is false only if no member has a
    row in ``channels``. ``member_count`` is the number of the household's accounts in the
    segment, including the selected recipient.
    """
    sort_key = f"(NOT is_contactable, -{OPEN_RATE}, customer_id)"
    return (
        with_consent_flag(
            explode_memberships(mart, OPEN_RATE), channels, "is_contactable"
        )
        .join(households, "customer_id")
        .groupBy("segment_name", "cluster_id")
        .agg(
            F.expr(f"min_by(customer_id, {sort_key}) AS customer_id"),
            F.count("*").alias("member_count"),
            F.bool_or("is_contactable").alias("is_contactable"),
            F.bool_or("has_business_contact").alias("has_business_contact"),
        )
    )


def _build_contact_edges(customers: DataFrame) -> DataFrame:
    """Link accounts sharing a contact to its smallest id (``first_holder``) and count ``holders``."""
    exploded = F.posexplode(
        F.array(normalise_email("email"), normalise_phone("phone_number"))
    )
    contacts = customers.select(
        "customer_id", exploded.alias("kind", "contact")
    ).dropna()
    shared_contacts = (
        contacts.distinct()
        .groupBy("kind", "contact")
        .agg(F.min("customer_id").alias("first_holder"), F.count("*").alias("count"))
        .filter("`count` > 1")
    )
    edges = salted_join(
        contacts, shared_contacts, ["kind", "contact"], sizes=shared_contacts
    )
    return edges.selectExpr("customer_id", "first_holder", "`count` AS holders")


def _assign_clusters(customers: DataFrame, edges: DataFrame) -> DataFrame:
    customers_with_id = customers.filter("customer_id IS NOT NULL")
    components = connected_components(edges.select("customer_id", "first_holder"))
    sizes = components.groupBy("root").count()
    clustered = salted_join(components, sizes, ["root"], sizes=sizes).unionByName(
        sizes.withColumn("node", F.col("root"))
    )
    return (
        customers_with_id.select("customer_id")
        .distinct()
        .join(clustered.withColumnRenamed("node", "customer_id"), "customer_id", "left")
        .selectExpr(
            "customer_id",
            "coalesce(root, customer_id) AS cluster_id",
            "1 + coalesce(`count`, 0) AS cluster_size",
        )
    )
