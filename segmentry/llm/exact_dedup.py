"""Exact deduplication: group by a 128-bit content hash, then compare bytes within the groups."""

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from segmentry.llm.rows import (
    deduplicate_by_key,
    bloom_prefilter,
    select_texts,
    exclude_ids,
)
from segmentry.operators.skew import salted_join
from segmentry.session import materialize

TextTransform = Callable[[Column], Column]


def single_spaced(text: Column) -> Column:
    """Collapse each run of ASCII whitespace in ``text`` to a single space."""
    # The pattern skips single spaces, which need no change. This avoids most replacements.
    return F.regexp_replace(text, r"\s(?:\s+|(?<! ))", " ")


def md5_bytes(content: Column) -> Column:
    return F.unhex(F.md5(content))


def find_exact_duplicates(
    documents: DataFrame,
    normalise: TextTransform = single_spaced,
    content_hash: TextTransform = md5_bytes,
    describe: Mapping[str, TextTransform] | None = None,
) -> DataFrame:
    """Return ``doc_id``, ``keep_id``, ``group_size`` and ``kept`` for each row.

    Rows with byte-identical normalised text form a group, and the smallest id is kept. Hash
    collisions never merge different texts. Each text is shuffled at most once: a Bloom filter
    skips most texts with a unique hash, and duplicates are combined map-side first.

    Null text is treated as empty, and texts are compared in full regardless of length.
    Repeated rows are each returned and counted. A row with a null id counts towards its
    group's size but is never kept. Empty input gives empty output.

    Args:
        describe: additional columns to return, each computed from the normalised text.
    """
    extra_cols = {
        name: transform(F.col("content"))
        for name, transform in (describe or {}).items()
    }

    def hash_texts(texts: DataFrame) -> DataFrame:
        normalised = texts.select("doc_id", normalise(F.col("text")).alias("content"))
        return normalised.withColumns(
            {"hash": content_hash(F.col("content")), **extra_cols}
        )

    texts = select_texts(documents)
    hashes = materialize(hash_texts(texts).drop("content"))
    duplicate_hashes = hashes.groupBy("hash").count().filter("`count` > 1")
    candidates = hash_texts(
        bloom_prefilter(
            texts, bloom_prefilter(hashes, duplicate_hashes, "hash"), "doc_id"
        )
    )
    groups = materialize(
        _group_by_content(candidates)
        .groupBy("hash")
        .agg(
            F.expr("min(keep_id) AS keep_id"),
            F.expr("sum(`count`) AS `count`"),
            F.expr("count(*) > 1 AS collides"),
        )
        .filter("`count` > 1")
    )

    def select_output(df: DataFrame) -> DataFrame:
        return df.selectExpr(
            "doc_id",
            "coalesce(keep_id, doc_id) AS keep_id",
            "coalesce(`count`, 1) AS group_size",
            "coalesce(doc_id = coalesce(keep_id, doc_id), false) AS kept",
            *extra_cols,
        )

    by_hash = salted_join(hashes, groups, ["hash"], "left", sizes=groups)
    collisions = groups.filter("collides")
    if collisions.isEmpty():
        return select_output(by_hash)
    colliding_rows = salted_join(
        candidates, collisions, ["hash"], "left_semi", sizes=collisions
    )
    by_content = salted_join(
        colliding_rows,
        _group_by_content(colliding_rows),
        ["hash", "content"],
        sizes=collisions,
    )
    return select_output(by_hash.filter("collides IS NOT TRUE")).union(
        select_output(by_content)
    )


def drop_exact_duplicates(
    documents: DataFrame, normalise: TextTransform = single_spaced
) -> DataFrame:
    """Return the deduplicated documents with all columns, one row per non-null id."""
    documents = deduplicate_by_key(documents)
    return exclude_ids(
        documents, find_exact_duplicates(documents, normalise).filter("NOT kept")
    )


def _group_by_content(hashed_texts: DataFrame) -> DataFrame:
    return hashed_texts.groupBy("hash", "content").agg(
        F.min("doc_id").alias("keep_id"), F.count("*").alias("count")
    )
