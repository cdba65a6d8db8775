"""Five-stage ``segmentry.llm`` pipeline from raw documents to packed training sequences.

Each stage takes ``(spark, docs, sf_dir)``, where ``docs`` is the previous stage's output and
``sf_dir`` is the input table directory. All stages except the last return only the columns of
``documents``.

Null text is treated as empty, long texts are not truncated, and empty input produces empty
output. Deduplication keeps the smallest id in each group of exact or near duplicates. Stages
two to four drop rows with a null id and deduplicate their input by id. Source mixing then
intentionally upsamples documents under their original ids, and every copy is packed.
"""

from pyspark.sql import DataFrame, SparkSession

from segmentry.llm import jobs
from segmentry.llm.exact_dedup import drop_exact_duplicates
from segmentry.llm.jaccard import JaccardJoin
from segmentry.llm.mixing import mix_documents
from segmentry.session import materialize

DOCUMENT_COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out toxic documents using a model trained on the labelled data in ``sf_dir``."""
    return jobs.toxicity_model(spark, sf_dir).drop_toxic(docs.select(DOCUMENT_COLUMNS))


def remove_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents by text, ignoring whitespace differences."""
    return drop_exact_duplicates(docs.select(DOCUMENT_COLUMNS))


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document per near-duplicate cluster, based on Jaccard similarity of shingles."""
    return JaccardJoin().drop_near_copies(docs.select(DOCUMENT_COLUMNS))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample each source to its target share of the total word count."""
    documents = docs.select(DOCUMENT_COLUMNS)
    return mix_documents(
        documents, jobs.repeating_weights(), jobs.MIX_VOLUME, jobs.MAX_COPIES
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign every chunk of every input row a position in a training sequence."""
    return jobs.place_pieces(docs)


STAGES = [
    ("toxicity", remove_toxic),
    ("exact_dedup", remove_exact_copies),
    ("ngram_jaccard_join", remove_near_copies),
    ("source_mixing", mix_sources),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each stage's output as Parquet."""
    docs = jobs.read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
