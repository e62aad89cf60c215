import itertools
import random
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from orderloom.llm.columns import word_count
from orderloom.llm.mixing import cyclic_weights, fit_budget, mix_sources, explode_copies
from tests.llm.helpers import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    make_documents_df,
    make_df,
    with_conflicting_columns,
)

DOC_SIZE_SCHEMA = "doc_id long, source string, size long"
WEIGHT_SCHEMA = "source string, weight double"


def reference_targets(sizes, weights, budget, max_copies):
    targets, uncapped_sources = {}, set(sizes)
    while True:
        remaining_budget, total_weight = budget - sum(targets.values()), sum(
            weights[s] for s in uncapped_sources
        )
        shares = {
            source: remaining_budget * weights[source] / total_weight
            for source in uncapped_sources
        }
        capped_targets = {
            s: max_copies * sizes[s]
            for s in shares
            if shares[s] > max_copies * sizes[s]
        }
        if not capped_targets:
            return targets | shares
        targets |= capped_targets
        uncapped_sources -= set(capped_targets)


@pytest.fixture(scope="module")
def corpus():
    rng = random.Random(1)
    sources = ["hot"] * 6 + ["B", "a", "z", "é", "￮", "😀", None]
    return [
        (n, rng.choice(sources), rng.choice([0, 7, 7, 7, n % 900])) for n in range(4000)
    ]


def test_each_source_meets_exact_token_target(spark, corpus, as_if_large):
    docs = make_df(spark, corpus, DOC_SIZE_SCHEMA)
    mixed = mix_sources(
        docs, cyclic_weights(docs, [5, 2, 1]), scale=1.5, max_copies=2
    ).collect()

    sizes, sampled_tokens = Counter(), Counter()
    for row in mixed:
        sizes[row.source] += row.size
        sampled_tokens[row.source] += row.taken
    sorted_sources = [*sorted(filter(None, sizes)), None]
    weights = dict(zip(sorted_sources, itertools.cycle([5, 2, 1])))
    targets = reference_targets(sizes, weights, 1.5 * sizes.total(), 2)
    assert sorted(row[:3] for row in mixed) == corpus
    assert sampled_tokens == {
        source: round(target) for source, target in targets.items()
    }
    for row in mixed:
        assert row.target == pytest.approx(targets[row.source])
        assert row.source_size == sizes[row.source]
        assert row.taken == row.copies * row.size and 0 <= row.copies <= 2


def test_sampling_depends_on_seed_but_not_row_order(spark, corpus):
    def sample_doc_ids(rows, seed):
        weights = make_df(spark, [("hot", 1.0)], WEIGHT_SCHEMA)
        mixed = mix_sources(
            make_df(spark, rows, DOC_SIZE_SCHEMA), weights, scale=0.2, seed=seed
        )
        return {row.doc_id for row in explode_copies(mixed).collect()}

    assert (
        sample_doc_ids(corpus, 1)
        == sample_doc_ids(corpus[::-1], 1)
        != sample_doc_ids(corpus, 2)
    )


def test_handles_edge_case_rows(spark):
    rows = [
        (1, "a", 5),
        (1, "a", 5),
        (None, "a", None),
        (2, "a", -3),
        (3, "unweighted", 5),
    ]
    docs = with_conflicting_columns(
        make_df(spark, [*rows, (4, "void", 0)], DOC_SIZE_SCHEMA),
        "taken",
        "quota",
        "lot",
    )
    weights = make_df(
        spark, [("a", 1.0), ("void", 9.0), ("absent", 4.0), (None, None)], WEIGHT_SCHEMA
    )
    mixed = mix_sources(docs, weights, max_copies=2)
    actual = Counter(
        (row.doc_id, row.target, row.copies, row.taken) for row in mixed.collect()
    )
    assert set(actual) == {
        (1, 15, 1, 5),
        (1, 15, 2, 10),
        (None, 15, 1, 0),
        (2, 15, 1, 0),
        (3, 0, 0, 0),
        (4, 0, 0, 0),
    }
    copies = explode_copies(mixed).filter("doc_id = 1").collect()
    assert sorted((row.copy, row.quota) for row in copies) == [
        (n, "decoy") for n in (1, 1, 2)
    ]


def test_empty_input_returns_no_rows(spark):
    docs = make_df(spark, [], DOC_SIZE_SCHEMA)
    assert mix_sources(docs, cyclic_weights(docs, [1])).isEmpty()


def test_word_count_splits_on_ascii_whitespace_only(spark):
    actual = collect_sorted_by_id(
        make_documents_df(spark, EDGE_CASE_TEXTS).withColumn("size", word_count("text"))
    )
    assert [row.size for row in actual] == [
        len((t or "").encode().split()) for t in EDGE_CASE_TEXTS
    ]


@settings(deadline=None, database=None)
@given(
    st.dictionaries(st.integers(0, 60), st.integers(1, 4), min_size=1, max_size=5),
    st.data(),
)
def test_fit_budget_finds_closest_subset_sum(size_counts, data):
    sizes, counts = np.array(sorted(size_counts.items())).T
    budget = data.draw(st.integers(0, int(sizes @ counts)))
    subsets = itertools.product(*(range(count + 1) for count in counts))
    selected_counts = fit_budget(sizes, counts, budget)
    assert abs(selected_counts @ sizes - budget) == min(
        abs(sizes @ subset - budget) for subset in subsets
    )
    assert ((0 <= selected_counts) & (selected_counts <= counts)).all()


def test_fit_budget_is_exact_and_proportional_at_trillion_token_scale():
    sizes = np.array([*range(1, 3000), 2_000_000])
    counts = np.array([*[5_000_000] * 2999, 3])
    budget = int(sizes @ counts) // 3 + 1
    selected_counts = fit_budget(sizes, counts, budget)
    assert selected_counts @ sizes == budget and np.allclose(
        (selected_counts / counts)[20:-10], 1 / 3, atol=0.001
    )
