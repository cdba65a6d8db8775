import math
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from segmentry.llm import mixing
from segmentry.llm.jobs import repeating_weights
from segmentry.session import setting
from tests.llm.corpora import documents, make_edge_case_rows, words_of
from tests.samples import to_multiset

# Sorted by code point. UTF-16 ordering would swap the last two non-null names.
SOURCES = ["", "B", "a", "hot", "é", "￿", "😀", None]


def make_corpus():
    rng = random.Random(4)
    texts = ("w " * int(rng.lognormvariate(4, 1)) for _ in range(2_500))
    rows = [
        (*row, rng.choice([*SOURCES, *["hot"] * 4]))
        for row in make_edge_case_rows(*texts)
    ]
    return [*rows[:-2], rows[0], rows[-1], (9_000, None, "wordless")]


def targets_by_bisection(sizes, weights, total):
    low, high = 0.0, total
    for _ in range(200):
        scale = (low + high) / 2
        targets = {
            name: min(scale * weights[name], 2 * sizes[name]) for name in weights
        }
        low, high = (scale, high) if sum(targets.values()) < total else (low, scale)
    return targets


def test_each_source_meets_target_with_exponentially_tilted_rates(spark, monkeypatch):
    monkeypatch.setattr(mixing, "DOCUMENTS_PER_LANE", 300)
    rows_by_id = {row[0]: row for row in make_corpus() if row[0] is not None}
    sizes = Counter()
    for _, text, source in rows_by_id.values():
        sizes[source] += len(words_of(text))
    names = [*SOURCES[:4], "wordless", *SOURCES[4:]]
    targets = targets_by_bisection(
        sizes, dict(zip(names, [5, 2, 1] * 3)), 1.5 * sizes.total()
    )

    plan = mixing.plan_mix(
        documents(spark, make_corpus()), repeating_weights(), 1.5
    ).collect()
    assert sorted(row.doc_id for row in plan) == sorted(rows_by_id)
    assert all(row.size == len(words_of(rows_by_id[row.doc_id][1])) for row in plan)
    assert all(
        math.floor(row.rate) <= row.copies <= math.ceil(row.rate) <= 2 for row in plan
    )
    assert all(row.copies == 1 for row in plan if row.size == 0)
    for name, target in targets.items():
        source_rows = [row for row in plan if rows_by_id[row.doc_id][2] == name]
        assert {row.source_size for row in source_rows} == {sizes[name]}
        assert source_rows[0].target == pytest.approx(target)
        assert sum(row.rate * row.size for row in source_rows) == pytest.approx(
            target, abs=0.5
        )
        assert sum(row.copies * row.size for row in source_rows) == pytest.approx(
            target, rel=0.002
        )
        tilts = [
            math.log(row.rate) / row.size
            for row in source_rows
            if row.size and 1e-200 < row.rate < 2
        ]
        assert tilts == pytest.approx(tilts[:1] * len(tilts))


def test_mix_replicates_rows_as_planned_regardless_of_partitioning(spark):
    docs = documents(spark, make_corpus()[:400])
    plan = mixing.plan_mix(docs, repeating_weights(), 1.5).collect()
    mixed_df = mixing.mix_documents(docs.repartition(7), repeating_weights(), 1.5)
    assert mixed_df.columns == docs.columns
    assert to_multiset(mixed_df.select("doc_id")) == Counter(
        {(row.doc_id,): row.copies for row in plan}
    )


def test_equal_size_documents_give_exact_counts_and_zero_weight_excludes_source(spark):
    docs = documents(spark, [(n, "a b c d", "xyz"[n % 3]) for n in range(300)])
    mixed_df = mixing.mix_documents(
        docs, F.expr("array(3, 1, 0)[int(rank)]"), 0.8, max_copies=5
    )
    assert to_multiset(mixed_df.select("source")) == {("x",): 180, ("y",): 60}


def test_unreachable_target_assigns_max_copies_to_every_document(spark):
    docs = documents(spark, [(n, "a " * n, "xy"[n % 2]) for n in range(1, 9)])
    assert to_multiset(
        mixing.plan_mix(docs, F.lit(1), 9, max_copies=3).select("copies")
    ) == {(3,): 8}


def test_many_sources_are_ranked_across_partitions(spark):
    docs = documents(spark, [(n, "a " * 8, f"{n:04d}") for n in range(900)])
    with setting(spark, "spark.sql.adaptive.coalescePartitions.enabled", "false"):
        plan = mixing.plan_mix(docs, repeating_weights(), 1 / 3, max_copies=1)
        targets = dict(plan.select("doc_id", "target").collect())
    assert targets == pytest.approx({n: (5, 2, 1)[n % 3] for n in range(900)})


@pytest.mark.parametrize("weight", [-1, None, math.nan])
def test_rejects_invalid_weight(spark, weight):
    with pytest.raises(ValueError, match="needs a weight"):
        mixing.plan_mix(documents(spark, [(1, "a")]), F.lit(weight))


def test_empty_input_returns_no_rows(spark):
    assert mixing.plan_mix(documents(spark, []), repeating_weights()).collect() == []
