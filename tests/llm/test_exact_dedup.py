import re
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from segmentry.llm.exact_dedup import (
    drop_exact_duplicates,
    find_exact_duplicates,
    md5_bytes,
)
from tests.llm.corpora import documents, make_edge_case_rows, generate_text
from tests.samples import to_multiset

LONG_TEXT = generate_text(1, 30_000)
ROWS = make_edge_case_rows(
    "a b",
    "a \t\n b",
    "a\x0bb",
    "a b ",
    "A b",
    "a b",
    " ",
    LONG_TEXT,
    LONG_TEXT,
    LONG_TEXT + "!",
    *["hot"] * 40,
)


def deduplicate_by_brute_force(rows):
    groups = defaultdict(list)
    for doc_id, text in rows:
        groups[re.sub(r"[\x20\x09-\x0D]+", " ", text or "")].append(doc_id)
    for ids in groups.values():
        keep_id = min(set(ids) - {None}, default=None)
        yield from (
            (id_, keep_id, len(ids), id_ is not None and id_ == keep_id) for id_ in ids
        )


@pytest.mark.parametrize(
    "content_hash",
    [md5_bytes, lambda text: F.length(text) % 3],
    ids=["md5", "colliding hash"],
)
def test_duplicate_groups_match_brute_force(spark, content_hash):
    actual = find_exact_duplicates(documents(spark, ROWS), content_hash=content_hash)
    assert to_multiset(actual) == to_multiset(deduplicate_by_brute_force(ROWS))


def test_drop_duplicates_keeps_one_complete_row_per_group(spark):
    docs = documents(spark, ROWS)
    kept_ids = {
        doc_id for doc_id, _, _, is_kept in deduplicate_by_brute_force(ROWS) if is_kept
    }
    actual = drop_exact_duplicates(docs)
    assert actual.columns == docs.columns
    assert to_multiset(actual.select("doc_id", "text")) == to_multiset(
        {row for row in ROWS if row[0] in kept_ids}
    )


def test_empty_input(spark):
    assert find_exact_duplicates(documents(spark, [])).collect() == []
