import hashlib
import struct

import xxhash
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, lit

from orderloom.llm.fingerprints import (
    LANES,
    fingerprint,
    fingerprint_similarity,
    update_fingerprint,
    with_fingerprints,
)
from tests.llm.helpers import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    make_documents_df,
    make_df,
    get_physical_plan,
    generate_text,
    with_conflicting_columns,
)


def plain_fingerprint(text):
    sums = [0] * LANES
    for line in filter(
        bytes.strip, (text or "").encode().replace(b"\r", b"\n").split(b"\n")
    ):
        for lane in range(LANES):
            seed = xxhash.xxh64_intdigest(struct.pack("<i", lane), 42)
            high_bytes = xxhash.xxh64_digest(hashlib.sha256(line).digest(), seed)[:2]
            sums[lane] += int.from_bytes(high_bytes, signed=True)
    return "".join(f"{value % 2**32:08x}" for value in sums)


def make_paragraphs(numbers):
    return "\n".join(f"paragraph {number}" for number in numbers)


def test_fingerprint_is_sum_of_paragraph_vectors(spark):
    texts = [*EDGE_CASE_TEXTS, generate_text(1, 30_000), "same", "same"]
    result = with_fingerprints(
        with_conflicting_columns(make_documents_df(spark, texts), "fingerprint")
    )
    assert [row.fingerprint for row in collect_sorted_by_id(result)] == [
        *map(plain_fingerprint, texts)
    ]


def test_fingerprint_ignores_paragraph_order_but_counts_duplicates(spark):
    texts = ["a\nb\nb", "b\r\na\n\n \nb\n", "a\nb", "a\na\nb", "a\n" * 65_536, None]
    actual = [
        row.fingerprint
        for row in collect_sorted_by_id(
            with_fingerprints(make_documents_df(spark, texts))
        )
    ]
    assert actual[0] == actual[1] and len(set(actual)) == 5 and set(actual[-1]) == {"0"}


def test_incremental_update_matches_full_recompute(spark):
    edits = [
        ("a\nb\nc", "b", "d\ne", "e\na\nc\nd"),
        ("a\na", "a", None, "a"),
        (None, None, "a", "a"),
        ("a\n" * 300, "a\n" * 300, "", None),
    ]
    df = make_df(
        spark, edits, "old string, deleted string, inserted string, new string"
    )
    is_equal = update_fingerprint(
        fingerprint("old"), "deleted", "inserted"
    ) == fingerprint("new")
    assert [row[0] for row in df.select(is_equal).collect()] == [True] * len(edits)


def test_similarity_estimates_paragraph_jaccard_index(spark):
    pairs = [
        (
            shift,
            make_paragraphs(range(start, start + 60)),
            make_paragraphs(range(start + shift, start + shift + 60)),
        )
        for shift in (0, 3, 20, 30, 60)
        for start in range(0, 8000, 200)
    ]
    similarity = fingerprint_similarity(fingerprint("a"), fingerprint("b"))
    df = make_df(spark, pairs, "shift int, a string, b string").withColumn(
        "near", similarity
    )
    summary = (
        df.groupBy("shift").agg(avg("near"), F.min("near"), F.max("near")).collect()
    )
    for shift, mean, minimum, maximum in summary:
        assert abs(mean - (60 - shift) / (60 + shift)) < 0.05
        assert 0 <= minimum <= maximum <= 1 and (maximum == 1) == (shift == 0)


def test_similarity_of_empty_and_null_fingerprints(spark):
    empty = fingerprint(lit(""))
    non_empty = fingerprint(lit("a"))
    missing = lit(None)
    result = spark.range(1).select(
        *(fingerprint_similarity(empty, other) for other in (empty, non_empty, missing))
    )
    assert tuple(result.first()) == (1.0, 0.0, None)


def test_fingerprint_plan_has_no_python_udf_or_shuffle(spark):
    plan = get_physical_plan(
        with_fingerprints(spark.range(3).selectExpr("string(id) AS text"))
    )
    assert not any(keyword in plan for keyword in ("Python", "Arrow", "Exchange"))
    assert with_fingerprints(make_documents_df(spark, [])).isEmpty()
