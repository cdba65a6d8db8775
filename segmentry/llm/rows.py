"""Helpers for selecting and filtering operator inputs, and for broadcasting models to tasks."""

import pickle

from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from segmentry.session import materialize

# Bloom filter size in 64-bit words. Bounds the broadcast size regardless of the number of keys.
SIEVE_WORDS = 1 << 20


def select_texts(documents: DataFrame) -> DataFrame:
    """Select ``doc_id`` and ``text``, replacing null text with an empty string."""
    return documents.select(F.col("doc_id").cast("long"), text_or_empty().alias("text"))


def text_or_empty() -> Column:
    return F.coalesce(F.col("text").cast("string"), F.lit(""))


def deduplicate_by_key(rows: DataFrame, key: str = "doc_id") -> DataFrame:
    """Drop null keys and deduplicate by ``key``, keeping the row whose JSON form sorts last.

    The duplicate check reads only the key column, so full rows are not shuffled if keys are unique.
    """
    rows = rows.filter(F.col(key).isNotNull())
    if rows.select(key).groupBy(key).count().filter("`count` > 1").isEmpty():
        return rows
    max_row = F.max_by("row", F.to_json("row")).alias("row")
    return pack_row_struct(rows, key).groupBy(key).agg(max_row).select("row.*")


def pack_row_struct(rows: DataFrame, key: str) -> DataFrame:
    """Select ``key`` and nest all columns in a ``row`` struct to avoid column name collisions."""
    return rows.select(key, F.struct("*").alias("row"))


def compact_partitions(rows: DataFrame) -> DataFrame:
    """Rebalance the small output of many compute-heavy tasks to avoid writing tiny files."""
    return rows.hint("rebalance")


def bloom_prefilter(rows: DataFrame, keys_df: DataFrame, key: str) -> DataFrame:
    """Keep rows whose ``key`` may be in ``keys_df``, without shuffling ``rows``.

    The Bloom filter has a fixed size, so false positives increase with the number of keys.
    An exact filter must follow, but has less data to shuffle. There are no false negatives.
    """
    bit_index = _hash_bit_index(F.col(key).cast(keys_df.schema[key].dataType))
    return (
        _probe_bitmap(
            pack_row_struct(rows, key), _build_bitmap(keys_df, bit_index), bit_index
        )
        .filter("passes")
        .select("row.*")
    )


def filter_by_ids(documents: DataFrame, ids: DataFrame) -> DataFrame:
    """Return the rows whose ``doc_id`` is in ``ids``."""
    return _filter_by_membership(documents, ids, listed=True)


def exclude_ids(documents: DataFrame, ids: DataFrame) -> DataFrame:
    """Return the rows whose ``doc_id`` is not in ``ids``."""
    return _filter_by_membership(documents, ids, listed=False)


def _filter_by_membership(
    documents: DataFrame, ids: DataFrame, listed: bool
) -> DataFrame:
    """Broadcast an exact id bitmap to avoid a shuffle; if it is too large, Bloom-filter and join."""
    doc_id = F.col("doc_id").cast("long")
    rows = pack_row_struct(documents, "doc_id")
    ids = materialize(ids.select(doc_id))
    exact_bitmap = materialize(_build_bitmap(ids, doc_id))
    if exact_bitmap.count() <= SIEVE_WORDS:
        return (
            _probe_bitmap(rows, exact_bitmap, doc_id)
            .filter(F.col("passes") == listed)
            .select("row.*")
        )
    probed_df = _probe_bitmap(
        rows, _build_bitmap(ids, _hash_bit_index(doc_id)), _hash_bit_index(doc_id)
    )
    joined_df = probed_df.filter("passes").join(
        ids, "doc_id", "left_semi" if listed else "left_anti"
    )
    return (
        joined_df if listed else joined_df.unionByName(probed_df.filter("NOT passes"))
    ).select("row.*")


def _hash_bit_index(key: Column) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(64 * SIEVE_WORDS))


def _build_bitmap(keys_df: DataFrame, bit_index: Column) -> DataFrame:
    return keys_df.groupBy(F.shiftright(bit_index, 6).alias("word")).agg(
        F.bit_or(_bit_mask(bit_index)).alias("bits")
    )


def _probe_bitmap(rows: DataFrame, bitmap: DataFrame, bit_index: Column) -> DataFrame:
    joined_df = rows.join(
        F.broadcast(bitmap), F.shiftright(bit_index, 6) == F.col("word"), "left"
    )
    return joined_df.withColumn(
        "passes", F.zeroifnull(F.col("bits").bitwiseAND(_bit_mask(bit_index))) != 0
    )


def _bit_mask(bit_index: Column) -> Column:
    return F.call_function(
        "shiftleft", F.lit(1).cast("long"), bit_index.bitwiseAND(63).cast("int")
    )


def share(spark: SparkSession, model: object) -> Broadcast:
    """Broadcast an object of bounded size along with its code. Workers cache it across tasks."""
    return spark.sparkContext.broadcast(_PortablePickle(model))


class _PortablePickle:
    """Unpickles as the wrapped object, even where that object's class is not installed."""

    def __init__(self, model: object):
        self._model = model

    def __reduce__(self):
        return pickle.loads, (cloudpickle.dumps(self._model),)
