"""Tests for the built-in jobs and the corpus pipeline on the sample tables."""

import hashlib
import random
import zlib
from collections import Counter
from string import ascii_letters, digits

import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from segmentry.llm import jobs, sql
from segmentry.llm.tokenizing import resolve_tokenizer_path
from segmentry.session import materialize
from tests.comparing import assert_same_rows, connect_duckdb
from tests.llm.corpora import documents, make_edge_case_rows, generate_text
from tests.llm.test_packing import assert_contiguous
from tests.samples import to_multiset


@pytest.fixture
def folder_of(spark, tmp_path):
    def write_documents(*texts):
        documents(spark, enumerate(texts)).write.parquet(
            str(tmp_path / "documents.parquet")
        )
        return str(tmp_path)

    return write_documents


@pytest.mark.parametrize(
    "job, query",
    [
        (jobs.exact_copy_groups, sql.EXACT_DUPLICATE_GROUPS),
        (jobs.near_copy_components, sql.NEAR_DUPLICATE_COMPONENTS),
    ],
    ids=["exact copies", "near copies"],
)
def test_job_matches_reference_sql(spark, data_root, job, query):
    data_dir = f"{data_root}/sf0.01"
    assert_same_rows(job(spark, data_dir).toArrow(), connect_duckdb(data_dir), query)


def test_licence_labels(spark, folder_of):
    data_dir = folder_of(
        "a MIT License, CC BY-SA or mit license", None, "All rights reserved."
    )
    assert to_multiset(jobs.licence_labels(spark, data_dir)) == to_multiset(
        [
            (0, 9, 3, 1, 7, "cc-by,mit", "cc-by,cc-by-sa,mit", 1.0),
            (1, 0, 0, None, None, "", "", 0.0),
            (2, 3, 0, None, None, "", "all-rights-reserved", 1.0),
        ]
    )


def test_secret_spans(spark, folder_of):
    # Both keys are synthetic test values.
    key = "".join(random.Random(0).choices(ascii_letters + digits, k=40))
    data_dir = folder_of(f"token={'0f' * 16} {key}", None)
    base_spans = "assign:0:38,hex:6:38"
    assert to_multiset(jobs.secret_spans(spark, data_dir)) == to_multiset(
        [
            (
                0,
                1,
                0,
                1,
                hashlib.sha256(base_spans.encode()).hexdigest(),
                f"{base_spans},random:39:79",
            ),
            (1, 0, 0, 0, hashlib.sha256().hexdigest(), ""),
        ]
    )


def test_token_counts_flags_only_documents_above_the_limit(spark, folder_of):
    actual = jobs.token_counts(spark, folder_of(" a" * 512, " a" * 513))
    assert to_multiset(actual) == to_multiset(
        [(0, 1_024, 512, False), (1, 1_026, 513, True)]
    )


def test_toxicity_is_accurate_on_held_out_documents(spark, data_root):
    data_dir = f"{data_root}/sf0.1"
    labels = pq.read_table(f"{data_dir}/labels.parquet").to_pylist()
    scored = {
        row.doc_id: row for row in jobs.toxicity_scores(spark, data_dir).collect()
    }
    assert all(
        row.held_out == (zlib.crc32(b"%d" % n) % 5 == 0) for n, row in scored.items()
    )
    confusion_matrix = Counter(
        (label["toxic"], row.predicted)
        for label in labels
        if (row := scored[label["doc_id"]]).held_out
    )
    assert confusion_matrix[1, 1] >= 9 * confusion_matrix[1, 0]
    assert confusion_matrix[0, 0] >= 99 * confusion_matrix[0, 1]


def test_low_quality_documents_score_further_from_the_target(spark, data_root):
    data_dir = f"{data_root}/sf0.1"
    scored = jobs.quality_likeness(spark, data_dir)
    labelled = scored.join(jobs.read_table(spark, data_dir, "labels"), "doc_id")
    mean_scores = dict(labelled.groupBy("quality").avg("score").collect())
    assert mean_scores[0] > mean_scores[1] + 0.1


def test_pipeline_packs_every_copy_of_retained_documents(spark, data_root):
    data_dir = f"{data_root}/sf0.001"
    packed = corpus_pipeline.run(spark, data_dir).collect()
    assert (
        assert_contiguous(packed, 2_048)
        <= 1.02 * sum(row.length for row in packed) / 2_048 + 1
    )

    texts = dict(
        jobs.read_table(spark, data_dir, "documents").select("doc_id", "text").collect()
    )
    copy_counts = Counter(row.doc_id for row in packed if row.piece == 0)
    assert set(copy_counts.values()) == {1, 2}
    assert len({texts[doc_id] for doc_id in copy_counts}) == len(copy_counts)
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(jobs.PACKING_TOKENIZER))
    for row in packed:
        token_ids = tokenizer.encode(
            texts[row.doc_id], add_special_tokens=False
        ).ids + [0]
        chunk = token_ids[row.start : row.start + 2_048]
        assert row.ids_crc32 == zlib.crc32(
            b"".join(n.to_bytes(4, "little") for n in chunk)
        )


def test_each_stage_outputs_expected_documents_for_edge_cases(spark, data_root):
    # The toxic sentence is synthetic, built from words that the sample labels flag.
    original = generate_text(1, 200)
    toxic_text = "You stupid idiot, you pathetic worthless loser."
    rows = make_edge_case_rows(
        original, original.replace(" ", "\n"), f"{original} more", toxic_text
    )
    docs, stage_counts = documents(spark, rows), []
    for _, stage in corpus_pipeline.STAGES:
        docs = materialize(stage(spark, docs, f"{data_root}/sf0.01"))
        assert (
            docs.columns == corpus_pipeline.DOCUMENT_COLUMNS or len(stage_counts) == 4
        )
        doc_level_df = docs.filter("piece = 0") if "piece" in docs.columns else docs
        stage_counts.append(
            Counter(row.doc_id for row in doc_level_df.select("doc_id").collect())
        )
    cleaned, exact_deduped, near_deduped, mixed, packed = stage_counts
    assert Counter(row[0] for row in rows) - cleaned == {3: 1}
    assert cleaned - exact_deduped == {None: 1, 0: 1, 1: 1, 5: 1}
    assert exact_deduped - near_deduped == {2: 1}
    assert set(mixed) == set(near_deduped) and mixed.total() > near_deduped.total()
    assert packed == mixed


@pytest.mark.parametrize("name", dict(corpus_pipeline.STAGES))
def test_stage_returns_no_rows_for_empty_input(spark, data_root, name):
    stage = dict(corpus_pipeline.STAGES)[name]
    assert stage(spark, documents(spark, []), f"{data_root}/sf0.001").collect() == []
