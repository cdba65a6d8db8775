"""Predefined jobs over a directory of ``documents``, ``labels`` and ``embeddings`` tables.

Each job applies one operator to a full table, using the settings below.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from segmentry.llm.cross_entropy import fit_models
from segmentry.llm.embedding_dedup import find_near_duplicate_vectors
from segmentry.llm.exact_dedup import find_exact_duplicates
from segmentry.llm.jaccard import JaccardJoin
from segmentry.llm.licence_templates import BASE_TEMPLATES
from segmentry.llm.licences import scan_licences
from segmentry.llm.mixing import plan_mix
from segmentry.llm.packing import pack_pieces
from segmentry.llm.pieces import tokenize_into_pieces
from segmentry.llm.rows import compact_partitions, filter_by_ids
from segmentry.llm.secret_scan import CANDIDATE, scan_secrets
from segmentry.llm.token_counts import count_tokens
from segmentry.llm.tokenizing import resolve_tokenizer_path
from segmentry.llm.toxicity import ToxicityModel, train_toxicity

PACKING_TOKENIZER = "word_bpe_49k.json"
SEQUENCE_TOKENS = 2048

COUNTING_TOKENIZER = "byte_bpe_50k.json"
TOKEN_LIMIT = 512

SOURCE_WEIGHTS = (5, 2, 1)
MIX_VOLUME = 1.5
MAX_COPIES = 2


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position of each document piece in the packed training sequences."""
    return place_pieces(read_table(spark, data_dir, "documents"))


def place_pieces(documents: DataFrame) -> DataFrame:
    """Tokenize and pack documents, replacing each piece's token ids with a checksum."""
    pieces = tokenize_into_pieces(
        documents, resolve_tokenizer_path(PACKING_TOKENIZER), SEQUENCE_TOKENS
    )
    checksums = pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids")
    return pack_pieces(compact_partitions(checksums), SEQUENCE_TOKENS)


def licence_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's licence labels, best score and base template match positions."""
    base_matches = F.filter(
        "matches", lambda match: match["template"] < len(BASE_TEMPLATES)
    )
    labels_sql = "array_join(array_sort(array_distinct({}.label)), ',')".format
    return (
        compact_partitions(scan_licences(read_table(spark, data_dir, "documents")))
        .withColumn("base", base_matches)
        .selectExpr(
            "doc_id",
            "n_words",
            "bigint(size(base)) AS n_base",
            "array_min(base.word) AS first_word",
            "array_max(base.word) AS last_word",
            f"{labels_sql('base')} AS base_labels",
            f"{labels_sql('matches')} AS labels",
            "coalesce(array_max(matches.score), 0) AS score",
        )
    )


def quality_likeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's similarity to those labelled high quality, relative to the corpus."""
    documents = read_table(spark, data_dir, "documents").select("doc_id", "text")
    high_quality = read_table(spark, data_dir, "labels").filter("quality = 1")
    return compact_partitions(
        fit_models(filter_by_ids(documents, high_quality), documents).score(documents)
    )


def repeating_weights() -> Column:
    """Assign ``SOURCE_WEIGHTS`` round-robin to the sources, ordered by name."""
    return F.lit(list(SOURCE_WEIGHTS))[
        (F.col("rank") % len(SOURCE_WEIGHTS)).cast("int")
    ]


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words each document contributes to the mix, including repeats."""
    documents = read_table(spark, data_dir, "documents")
    return plan_mix(documents, repeating_weights(), MIX_VOLUME, MAX_COPIES).selectExpr(
        "doc_id", "size", "source_size", "target", "size * copies AS taken", "copies"
    )


def is_held_out() -> Column:
    """Return a predicate for the 20% of ids held out from training for model evaluation."""
    return F.crc32(F.col("doc_id").cast("string")) % 5 == 0


def toxicity_model(spark: SparkSession, data_dir: str) -> ToxicityModel:
    train_labels = read_table(spark, data_dir, "labels").filter(~is_held_out())
    return train_toxicity(read_table(spark, data_dir, "documents"), train_labels)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score and whether it was held out from training."""
    scores = toxicity_model(spark, data_dir).score(
        read_table(spark, data_dir, "documents")
    )
    held_out = is_held_out().alias("held_out")
    return compact_partitions(scores).select("doc_id", held_out, "score", "predicted")


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's byte and token counts, and whether it exceeds the token limit."""
    documents = read_table(spark, data_dir, "documents")
    counts = count_tokens(documents, resolve_tokenizer_path(COUNTING_TOKENIZER))
    return compact_partitions(counts).withColumn(
        "over_limit", F.col("n_tokens") > TOKEN_LIMIT
    )


def near_copy_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents using five-word shingles and a 0.75 Jaccard threshold."""
    return JaccardJoin().components(read_table(spark, data_dir, "documents"))


def embedding_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each vector's matches and near-duplicate cluster at a 0.9 cosine threshold."""
    return find_near_duplicate_vectors(read_table(spark, data_dir, "embeddings"))


def exact_copy_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's exact-duplicate group and digest after whitespace normalization."""
    digest = {"text_sha256": lambda content: F.sha2(content, 256)}
    return find_exact_duplicates(
        read_table(spark, data_dir, "documents"), describe=digest
    )


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's secret spans, plus counts and a digest of known-format secrets."""
    spans_sql = "array_join(transform({}, s -> concat_ws(':', s.kind, s.start, s.end)), ',')".format
    known_spans = f"filter(spans, s -> s.kind != '{CANDIDATE.kind}')"
    count_sql = "bigint(size(filter(spans, s -> s.kind = '{0}'))) AS n_{0}".format
    return scan_secrets(read_table(spark, data_dir, "documents")).selectExpr(
        "doc_id",
        count_sql("assign"),
        count_sql("access"),
        count_sql("hex"),
        f"sha2({spans_sql(known_spans)}, 256) AS base_sha256",
        f"{spans_sql('spans')} AS spans",
    )
