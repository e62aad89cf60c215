import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from orderloom.llm.segments import ExtremeValueLaw, maximal_segments
from orderloom.llm.toxicity import drop_toxic, fit_toxicity, with_toxicity
from tests.llm.helpers import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    make_documents_df,
    make_df,
    get_physical_plan,
    generate_text,
    with_conflicting_columns,
)

LABELS_SCHEMA = "doc_id long, toxic int"


def example(number):
    """Generate a text; every sixth has fake insults (two fixed words or a stem + random suffix)."""
    rng = random.Random(number)
    words = generate_text(number, rng.randint(5, 300)).split(" ")
    for _ in range(rng.randint(1, 3) * (number % 6 == 0)):
        suffix = "".join(rng.choices("abcdefghijklmnop", k=3))
        insult = rng.choice(["grobble", "SNARFLE", f"zorg{suffix}"])
        words.insert(rng.randrange(len(words)), insult)
    return " ".join(words)


def reference_segments(scores, offset=0):
    spans = [(a, b) for b in range(len(scores) + 1) for a in range(b)]
    best_span = max(
        spans, key=lambda s: (sum(scores[s[0] : s[1]]), s[0] - s[1]), default=(0, 0)
    )
    start, end = best_span
    if sum(scores[start:end]) <= 0:
        return []
    segment = (offset + start, offset + end, sum(scores[start:end]))
    return [
        *reference_segments(scores[:start], offset),
        segment,
        *reference_segments(scores[end:], offset + end),
    ]


@pytest.fixture(scope="module")
def model(spark):
    # Skewed data: a third of the examples duplicate one toxic text, and one has most of the words.
    texts = [example(n) for n in range(600)] + [example(0)] * 300
    texts.append(" ".join(["grobble", *map(str, range(200_000))]))
    labels = [(n, int(n % 6 == 0 or n >= 600)) for n in range(len(texts))]
    labels += [(None, 1), (1, None), (0, 0), (5000, 1)]
    docs = with_conflicting_columns(
        make_documents_df(spark, texts), "toxic", "fold", "family"
    )
    return fit_toxicity(
        docs, with_conflicting_columns(make_df(spark, labels, LABELS_SCHEMA), "text")
    )


def test_classifies_held_out_documents_correctly(spark, model):
    scored = collect_sorted_by_id(
        with_toxicity(make_documents_df(spark, map(example, range(600, 1200))), model)
    )
    assert [row.predicted for row in scored] == [int(n % 6 == 0) for n in range(600)]
    assert all(0 <= row.score <= 1 for row in scored)


def test_finds_all_toxic_passages_in_long_text(spark, model):
    text = f"😀 İ {generate_text(1, 30_000)} grobble ba zorgxyz {generate_text(2, 30_000)} Snarfle, grobble"
    (row,) = with_toxicity(make_documents_df(spark, [text]), model).collect()
    passages = [text[passage.start : passage.end] for passage in row.passages]
    assert passages == ["grobble ba zorgxyz", "Snarfle, grobble"] and row.predicted == 1


def test_word_sharing_prefix_with_insult_is_not_toxic(spark, model):
    assert (
        drop_toxic(
            make_documents_df(spark, ["grob grobs snarf snarfles"]), model
        ).count()
        == 1
    )


def test_edge_case_rows_score_zero_and_are_preserved(spark, model):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, None),
        (None, "grobble"),
        (None, "grobble"),
    ]
    docs = with_conflicting_columns(
        make_df(spark, rows, "doc_id long, text string"), "score", "predicted"
    )
    scored = with_toxicity(docs, model)
    assert sorted(round(row.score) for row in scored.collect()) == [0] * (
        len(rows) - 2
    ) + [1, 1]
    assert (
        "Exchange" not in get_physical_plan(scored)
        and get_physical_plan(scored).count("assess(") == 1
    )
    assert drop_toxic(docs, model).collect() == docs.collect()[:-2]


@pytest.mark.parametrize("labels", [[], [(0, 1)], [(0, 0)]])
def test_predicts_non_toxic_when_training_data_lacks_a_class(spark, labels):
    docs = make_documents_df(spark, ["grobble"] * len(labels))
    model = fit_toxicity(docs, make_df(spark, labels, LABELS_SCHEMA))
    assert drop_toxic(docs, model).count() == len(labels)


@settings(deadline=None, database=None, max_examples=500)
@given(st.lists(st.sampled_from([-2, -2, -2, 1, 2, 3, 7]), max_size=24))
def test_maximal_segments_match_recursive_reference(scores):
    positive_scores = [(i, score) for i, score in enumerate(scores) if score > 0]
    assert maximal_segments(positive_scores, drift=-2) == reference_segments(scores)


def test_segment_scan_scales_to_many_segments():
    assert (
        len(maximal_segments(((3 * n, 1.0) for n in range(200_000)), drift=-1))
        == 200_000
    )


def test_calibration_recovers_extreme_value_distribution_parameters():
    rng = np.random.default_rng(0)
    true_dist = ExtremeValueLaw(rate=2.0, log_k=3.0)
    scores = rng.uniform(2, 8, 20_000)
    lengths = rng.choice([30, 300, 3000], 20_000)
    labels = rng.random(20_000) > [*map(true_dist.p_value, scores, lengths)]
    assert ExtremeValueLaw.fitted(scores, lengths, labels) == pytest.approx(
        true_dist, abs=0.5
    )
