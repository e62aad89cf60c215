import random
import re
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from orderloom.llm import substring_dedup, windows
from orderloom.llm.substring_dedup import remove_repeats, strip_duplicate_substrings
from tests.llm.helpers import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    make_documents_df,
    make_df,
    generate_text,
    with_conflicting_columns,
)


def reference_substring_dedup(texts, window):
    texts = [(text or "").encode() for text in texts]
    offsets = [range(len(text) - window + 1) for text in texts]
    counts = Counter(
        text[i : i + window] for text, starts in zip(texts, offsets) for i in starts
    )
    for text, starts in zip(texts, offsets):
        duplicate_mask = bytearray(len(text))
        for i in starts:
            if counts[text[i : i + window]] > 1:
                duplicate_mask[i : i + window] = b"x" * window
        deduped = bytes(
            byte for byte, masked in zip(text, duplicate_mask) if not masked
        )
        yield [match.span() for match in re.finditer(b"x+", duplicate_mask)], deduped


def run_substring_dedup(docs, **kwargs):
    rows = collect_sorted_by_id(remove_repeats(docs, **kwargs))
    return [([tuple(span) for span in row.removed], bytes(row.kept)) for row in rows]


def test_removes_exactly_the_bytes_in_duplicate_windows(spark):
    passage = generate_text(1, 60)
    long_text = generate_text(2, 30_000)
    exact, short = (
        "".join(random.Random(n).choices("klmnop", k=n)) for n in (200, 199)
    )
    texts = [
        *EDGE_CASE_TEXTS,
        f"{generate_text(3, 50)} {passage} {generate_text(4, 50)}",
        f"{passage}é{generate_text(5, 80)}",
        f"{passage}è",
        *(f"<{exact}>", f"[{exact}]", f"<{short}>", f"[{short}]", short, short),
        f"{generate_text(6, 40)} | {generate_text(7, 40)} | {generate_text(6, 40)}",
        *("=" * 200, "-" * 201, "ab" * 101, "0123456" * 30_000),
        *(
            generate_text(8, 60)[:150],
            generate_text(8, 60)[150:300],
            generate_text(8, 60),
        ),
        *(
            long_text,
            long_text[:90_000] + "#" + long_text[90_000:],
            generate_text(9, 9000),
            generate_text(9, 9000),
        ),
    ]
    assert run_substring_dedup(make_documents_df(spark, texts)) == list(
        reference_substring_dedup(texts, 200)
    )


@pytest.mark.parametrize(("window", "shard_bytes"), [(40, 600), (9, 400)])
def test_sharding_hot_anchors_misses_no_duplicates(
    spark, as_if_large, window, shard_bytes
):
    rng = random.Random(4)
    passage = generate_text(1, 12)
    line = generate_text(2, 9)[: window - 3]

    def generate_noise():
        return "".join(rng.choices("abcd", k=rng.randint(0, 12)))

    texts = [
        generate_noise() + rng.choice([passage, line]) + generate_noise()
        for _ in range(400)
    ]
    texts += [texts[0]] * 200
    actual = run_substring_dedup(
        make_documents_df(spark, texts), window=window, shard_bytes=shard_bytes
    )
    assert actual == list(reference_substring_dedup(texts, window))


def test_common_passage_cost_scales_linearly_with_document_count(spark, monkeypatch):
    entry_counts = []
    original_fn = substring_dedup.in_shared_buckets

    def count_entries(entries, *args, **kwargs):
        entry_counts[-1] += entries.count()
        return original_fn(entries, *args, **kwargs)

    monkeypatch.setattr(substring_dedup, "in_shared_buckets", count_entries)
    for num_docs in (200, 800):
        entry_counts.append(0)
        texts = [
            f"{generate_text(n, 9)} {generate_text(0, 12)} {generate_text(-n - 9999, 9)}"
            for n in range(num_docs)
        ]
        remove_repeats(make_documents_df(spark, texts), window=40, shard_bytes=4000)
    assert entry_counts[1] < 5 * entry_counts[0]


def test_treats_each_row_as_a_document_regardless_of_id_or_extra_columns(spark):
    a, b, c = (generate_text(seed, 100) for seed in range(3))
    docs = make_df(
        spark, [(1, a), (1, a), (1, b), (None, c)], "doc_id long, text string"
    )
    rows = remove_repeats(
        with_conflicting_columns(docs, "kept", "spans", "text_id", "bytes")
    ).collect()
    actual = Counter((row.doc_id, bytes(row.kept).decode(), row.spans) for row in rows)
    assert actual == {(1, "", "decoy"): 2, (1, b, "decoy"): 1, (None, c, "decoy"): 1}


def test_deduplicated_text_has_no_partial_utf8_characters(spark):
    # The characters before the passage share their last byte; those after share their first three.
    passage = generate_text(1, 60)
    texts = [f"aé{passage}😀b", f"c©{passage}😁d", *EDGE_CASE_TEXTS]
    docs = with_conflicting_columns(make_documents_df(spark, texts), "removed", "kept")
    deduped_df = strip_duplicate_substrings(docs)
    assert [row.text for row in collect_sorted_by_id(deduped_df)] == [
        "ab",
        "cd",
        *EDGE_CASE_TEXTS,
    ]
    assert deduped_df.dtypes == docs.dtypes


def test_empty_input_returns_no_rows(spark):
    assert run_substring_dedup(make_documents_df(spark, [])) == []


def test_rejects_window_smaller_than_one_radix_digit(spark):
    with pytest.raises(ValueError, match="window"):
        remove_repeats(make_documents_df(spark, []), window=7)


@settings(deadline=None, database=None)
@given(
    st.lists(st.sampled_from(b"aaaab\xff"), min_size=30, max_size=200),
    st.integers(8, 30),
)
def test_radix_sort_orders_suffixes_only_up_to_depth(values, depth):
    text = bytes(values)
    starts = range(len(values) - depth + 1)
    data = np.frombuffer(text, np.uint8)
    order, boundaries = windows.radix_sort(data, np.array(starts), np.array([0]), depth)
    assert order.tolist() == sorted(
        starts, key=lambda start: text[start : start + depth]
    )
    bucket_sizes = Counter(text[start : start + depth] for start in order)
    assert np.diff(boundaries).tolist() == list(bucket_sizes.values())
