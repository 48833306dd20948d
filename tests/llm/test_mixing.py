import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tallywatch.llm.mixing import MixConfig, mix_sources, plan_mix
from tests.llm.support import (
    documents,
    make_edge_case_rows,
    generate_words,
    split_words,
)
from tests.support import assert_rows_equal


def corpus():
    rng = random.Random(5)
    sources = (
        ["hot"] * 500
        + ["Zed"] * 6
        + ["a"] * 90
        + ["￿"] * 200
        + ["🦩"] * 80
        + [""] * 300
    )
    rows = [
        (n, " ".join(generate_words(n, rng.randint(1, 200))), name)
        for n, name in enumerate(sources)
    ]
    return [
        *rows,
        (5000, None, "wordless"),
        *((*row, None) for row in make_edge_case_rows()),
    ]


def allocate_targets(sizes, weights):
    targets, remaining_budget = {}, sum(sizes.values())
    while pending_sources := [name for name in sizes if name not in targets]:
        pending_weight = sum(weights[name] for name in pending_sources)
        shares = {
            name: remaining_budget * weights[name] / pending_weight
            for name in pending_sources
        }
        capped = {
            name: 3 * sizes[name] for name in shares if shares[name] > 3 * sizes[name]
        }
        targets |= capped or shares
        remaining_budget -= sum(capped.values())
    return targets


@pytest.fixture(scope="module")
def plan(spark):
    return plan_mix(documents(spark, corpus()), MixConfig((5, 2, 1))).collect()


def test_each_source_is_within_half_a_document_of_target(plan):
    expected_doc_sizes = [
        (doc_id, source, len(split_words(text))) for doc_id, text, source in corpus()
    ]
    assert_rows_equal([row[:3] for row in plan], expected_doc_sizes)
    names = [*sorted({row.source for row in plan} - {None}), None]
    sizes = {
        name: sum(row.size for row in plan if row.source == name) for name in names
    }
    targets = allocate_targets(sizes, dict(zip(names, (5, 2, 1) * len(names))))
    assert targets["Zed"] == 3 * sizes["Zed"]
    for name in names:
        source_rows = [row for row in plan if row.source == name]
        assert {row.source_size for row in source_rows} == {sizes[name]}
        assert all(row.target == pytest.approx(targets[name]) for row in source_rows)
        sampled_size = sum(row.copies * row.size for row in source_rows)
        assert (
            abs(sampled_size - targets[name])
            <= max(row.size for row in source_rows) / 2
        )
        epochs = int(targets[name] // max(sizes[name], 1))
        assert {row.copies for row in source_rows if row.size} <= {
            epochs,
            min(epochs + 1, 3),
        }
    assert not any(row.copies for row in plan if not row.size)


def test_mix_matches_plan_regardless_of_partitioning_and_join_strategy(spark, plan):
    docs_df = documents(spark, corpus()[::-1]).repartition(5)
    mixed_df = mix_sources(docs_df, MixConfig((5, 2, 1), broadcast_bytes=0))
    assert [*map(str.lower, mixed_df.columns)] == [*map(str.lower, docs_df.columns)]
    expected = [(row.doc_id, n + 1, "extra") for row in plan for n in range(row.copies)]
    assert_rows_equal(mixed_df.select("doc_id", "epoch", "size"), expected)


def test_samples_documents_in_proportion_to_quality(spark):
    rows = [(n, "one two", "web" if n < 9000 else "unlisted") for n in range(10_000)]
    quality = F.when(F.col("doc_id") % 3 == 0, 4).when(F.col("doc_id") % 3 == 1, 1)
    plan_df = plan_mix(
        documents(spark, rows), MixConfig({"web": 1}, budget=0.06), quality
    )
    sampled_ids = [row.doc_id for row in plan_df.filter("copies > 0").collect()]
    counts_by_quality = Counter(doc_id % 3 for doc_id in sampled_ids)
    assert len(sampled_ids) == 600 and max(sampled_ids) < 9000
    assert (
        3 < counts_by_quality[0] / counts_by_quality[1] < 5 and not counts_by_quality[2]
    )


def test_empty_input_returns_empty_plan(spark):
    assert plan_mix(documents(spark), MixConfig((5, 2, 1))).collect() == []


def test_rejects_negative_weights():
    with pytest.raises(ValueError, match="negative"):
        MixConfig({"web": -1})
