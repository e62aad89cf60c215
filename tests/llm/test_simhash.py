import itertools
import random

import numpy as np
import pytest
import xxhash

from orderloom.llm import bk_trees
from orderloom.llm.simhash import (
    drop_near_duplicates,
    near_duplicate_groups,
    with_components,
)
from tests.llm.helpers import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    make_documents_df,
    make_df,
    compute_component_ids,
    generate_text,
    with_conflicting_columns,
)


def signed(bits):
    return bits - (bits >> 63 << 64)


def hamming_distance(left, right):
    return ((left ^ right) % 2**64).bit_count()


def plain_simhash(text):
    words = (text or "").encode().lower().split()
    shingles = [words[i : i + 3] for i in range(max(len(words) - 2, bool(words)))]
    hashes = [xxhash.xxh64_intdigest(b" ".join(shingle), 42) for shingle in shingles]
    return signed(
        sum((2 * sum(h >> b & 1 for h in hashes) > len(hashes)) << b for b in range(64))
    )


def reference_components(hashes, radius):
    pairs = itertools.combinations(range(len(hashes)), 2)
    edges = [
        (a, b) for a, b in pairs if hamming_distance(hashes[a], hashes[b]) <= radius
    ]
    return compute_component_ids(len(hashes), edges)


def generate_clustered_fingerprints(count):
    """Generate random walks that flip 1-5 bits per step; half the steps start from one centre."""
    rng = random.Random(3)
    fingerprints = [rng.getrandbits(64) for _ in range(20)] + [0, 2**64 - 1]
    while len(fingerprints) < count:
        flip_mask = sum(1 << bit for bit in rng.sample(range(64), rng.randint(1, 5)))
        fingerprints.append(
            rng.choice([fingerprints[0], rng.choice(fingerprints)]) ^ flip_mask
        )
    return [*map(signed, fingerprints)]


def test_fingerprints_and_groups_match_reference(spark):
    long_text = generate_text(1, 3000)
    texts = [
        *EDGE_CASE_TEXTS,
        "A b",
        "a B",
        "a b c d",
        long_text,
        long_text.upper(),
        long_text + " tail",
    ]
    texts += ["lead " + long_text, generate_text(2, 40_000), "spam " * 70_000]
    actual = collect_sorted_by_id(
        near_duplicate_groups(
            with_conflicting_columns(make_documents_df(spark, texts), "fingerprint")
        )
    )
    fingerprints = [*map(plain_simhash, texts)]
    assert [row.fingerprint for row in actual] == fingerprints
    assert [row.component_id for row in actual] == reference_components(fingerprints, 3)


@pytest.mark.parametrize(
    ("radius", "broadcast_nodes"), [(3, 10**6), (3, 0), (0, 0), (5, 0)]
)
def test_sharded_trees_preserve_connected_components(
    spark, as_if_large, radius, broadcast_nodes
):
    fingerprints = generate_clustered_fingerprints(600)
    fingerprints += [fingerprints[30]] * 300
    df = make_df(spark, enumerate(fingerprints), "doc_id long, fingerprint long")
    actual = collect_sorted_by_id(
        with_components(df, radius, tree_size=16, broadcast_nodes=broadcast_nodes)
    )
    assert [row.component_id for row in actual] == reference_components(
        fingerprints, radius
    )


def test_keeps_one_row_per_group_with_null_or_duplicate_ids(spark):
    a, b, c, d = (generate_text(seed, 300) for seed in range(4))
    rows = [(5, a), (3, a), (3, a), (None, a), (3, b), (None, c), (None, c), (None, d)]
    rows += [(8, None), (7, ""), (9, " ")]
    docs = with_conflicting_columns(
        make_df(spark, rows, "doc_id long, text string"), "fingerprint", "component"
    )
    deduped_df = drop_near_duplicates(docs)
    assert deduped_df.columns == docs.columns
    expected = [(3, a), (3, b), (None, c), (None, d), (7, "")]
    assert sorted((row[:2] for row in deduped_df.collect()), key=str) == sorted(
        expected, key=str
    )


def test_empty_input_returns_no_groups(spark):
    assert drop_near_duplicates(make_documents_df(spark, [])).isEmpty()


def test_bk_tree_search_finds_all_matches_and_prunes_most_nodes(monkeypatch):
    nodes = np.array([*dict.fromkeys(generate_clustered_fingerprints(60))])
    nodes = np.append(
        nodes, np.random.default_rng(0).integers(-(2**63), 2**63 - 1, 2000)
    )
    forest = bk_trees.build_forest(nodes, np.array([len(nodes)]))
    assert (forest.edges == bk_trees.hamming(nodes, nodes[forest.parents])).all()
    assert len(set(zip(forest.parents, forest.edges))) == len(nodes)

    probes = nodes[:100]
    comparisons = []
    hamming = bk_trees.hamming
    monkeypatch.setattr(
        bk_trees, "hamming", lambda a, b: comparisons.append(len(a)) or hamming(a, b)
    )
    matches = zip(*bk_trees.search(forest, probes, np.zeros(100, int), radius=3))
    pairs = itertools.product(probes.tolist(), nodes.tolist())
    assert sorted(matches) == sorted(
        pair for pair in pairs if hamming_distance(*pair) <= 3
    )
    assert sum(comparisons) < 0.3 * len(probes) * len(nodes)
