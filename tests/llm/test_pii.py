"""All names, numbers, addresses and credentials in these tests are synthetic."""

import random
import re

import numpy as np
import pytest
from pyspark.sql.functions import col

from orderloom.llm.pii import matching
from orderloom.llm.pii.model import estimate_accuracies, fit_span_classifier
from orderloom.llm.pii.spans import redact, with_pii_spans
from tests.llm.helpers import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    make_documents_df,
    make_df,
    get_physical_plan,
    generate_text,
    with_conflicting_columns,
)

REDACTIONS = {
    "write to jo.b+x@mail.example.org.": "write to <EMAIL>.",
    "﻿😀 10.0.0.255﻿, 10.0.0.256": "﻿😀 <IP>﻿, 10.0.0.256",
    "4111 1111 1111 1111 or +1 (202) 555-0143": "<CARD> or <PHONE>",
    "+1.202.55.143 twice": "<PHONE> twice",
    "4111111111111111 5500005555555559": "<OTHER_CARD> <OTHER_CARD>",
    "jo [at] example [dot] org": "<SPELLED_EMAIL>",
    "pay to DE89 3704 0044 0532 0130 00 now": "pay to <BANK_ACCOUNT> now",
    "from 00:1B:44:11:3A:B7": "from <DEVICE_ADDRESS>",
    "SSN 123-45-6789, born on 1980-02-29": "SSN <NATIONAL_ID>, born on <BIRTH_DATE>",
    "call me at 030 1234567 or (202) 555-0143": "call me at <OTHER_PHONE> or <OTHER_PHONE>",
    "to 12 Elm Street": "to <STREET_ADDRESS>",
    'password=0a1b2c3d4e and token = "9f8e7d6c5b"': 'password=<SECRET> and token = "<SECRET>"',
    "Dear Ulmo Varda, ask Dr. Tesk Orlan and Maria Quill": "Dear <NAME>, ask Dr. <NAME> and <NAME>",
}
CLEAN_TEXTS = [
    *EDGE_CASE_TEXTS,
    generate_text(1, 3000),
    "Licensed under the Apache License, Version 2.0, and the General Public License.",
    "It opened on 2020-01-02 at 12:30:45 near James River, for 3 Large Boats.",
    "order 202-555-0143, invoice 4222222222222, 4111111111111112, 000-00-0000",
    "commit 9f8e7d6c5b4a39281706, password=changeme1, sha256sum on x86_64",
]


def passes_luhn(digits):
    doubled = "".join(str(int(d) * (1 + i % 2)) for i, d in enumerate(digits[::-1]))
    return sum(map(int, doubled)) % 10 == 0


def plain_spans(text):
    rules = {
        "email": (
            r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
            lambda *_: True,
        ),
        "ip": (
            r"[0-9]+(\.[0-9]+){3}",
            lambda value, _: max(map(int, value.split("."))) <= 255,
        ),
        "card": (
            r"[0-9]([ -]?[0-9])+",
            lambda _, d: 16 <= len(d) <= 19 and passes_luhn(d),
        ),
        "phone": (r"\+[0-9][ ().0-9-]+[0-9]", lambda _, digits: 8 <= len(digits) <= 15),
    }
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in rules.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0], re.sub("[^0-9]", "", match[0]))
    ]


@pytest.fixture(scope="module")
def classifier(spark):
    docs = make_documents_df(spark, [*REDACTIONS, *CLEAN_TEXTS])
    return fit_span_classifier(with_conflicting_columns(docs, "match", "kind"))


def collect_certain_spans(spark, classifier, texts):
    rows = collect_sorted_by_id(
        with_pii_spans(make_documents_df(spark, texts), classifier)
    )
    return [
        [(s.kind, s.start, s.end) for s in row.spans if s.is_certain] for row in rows
    ]


def test_certain_spans_are_leftmost_matches_that_pass_validation(spark, classifier):
    parts = [
        "a",
        "_",
        "@",
        "@b.c",
        ".",
        ".",
        "1",
        "25",
        "256",
        "0001",
        ".7.8",
        " ",
        "-",
        "+1",
        "(",
    ]
    parts += [
        "4111111111111111",
        "4111 1111 ",
        "5550143",
        "1.2.3.4",
        "😀",
        "é",
        "\n",
        "٣",
        "9" * 12,
    ]
    rng = random.Random(5)
    texts = ["".join(rng.choices(parts, k=rng.randint(1, 25))) for _ in range(3000)]
    texts += [*EDGE_CASE_TEXTS, "a@b.c_d@e.f"]
    assert collect_certain_spans(spark, classifier, texts) == [*map(plain_spans, texts)]


def test_word_prefix_prefilter_drops_no_candidates(spark, monkeypatch):
    parts = [word for text in REDACTIONS for word in re.split("([ :.-])", text)]
    parts += ["ab:cd:ef:ab", "AKIA" + "Q" * 16, "(at)", "Élodie Ölz", "+44", "_"]
    rng = random.Random(6)
    texts = [*REDACTIONS, *("".join(rng.choices(parts, k=40)) for _ in range(2000))]

    def collect_candidates():
        return collect_sorted_by_id(
            make_documents_df(spark, texts).select(
                "doc_id", matching.candidates(col("text"))
            )
        )

    with_prefilter = collect_candidates()
    monkeypatch.setattr(matching, "DOUBTFUL_OPENING", "")
    assert with_prefilter == collect_candidates()


def test_redacts_pii_and_leaves_clean_text_unchanged(spark, classifier):
    redacted = collect_sorted_by_id(
        redact(make_documents_df(spark, [*REDACTIONS, *CLEAN_TEXTS]), classifier)
    )
    assert [row.text for row in redacted] == [*REDACTIONS.values(), *CLEAN_TEXTS]


def test_candidate_inside_certain_span_is_not_duplicated(spark, classifier):
    docs = make_documents_df(
        spark, ["SSN 123-45-6789; +1 (202) 555-0143; 4111111111111111; a@b.c"]
    )
    (row,) = with_pii_spans(docs, classifier).collect()
    assert [span.kind for span in row.spans] == [
        "email",
        "card",
        "phone",
        "national_id",
    ]


def test_redaction_scales_to_long_runs_and_many_spans(spark, classifier):
    runs = [
        "7" * 300_000 + ".",
        "1 " * 200_000,
        "a" * 300_000 + "@",
        "+1" + "(" * 300_000,
    ]
    texts = [*runs, "a@b" + ".c" * 100_000, "é 1.2.3.4" * 40_000]
    redacted = collect_sorted_by_id(redact(make_documents_df(spark, texts), classifier))
    assert [row.text for row in redacted] == [*runs, "<EMAIL>", "é <IP>" * 40_000]


def test_preserves_edge_case_rows_without_python_udf_or_shuffle(spark, classifier):
    df = make_df(spark, [(None, "a@b.c")] * 2 + [(1, None)], "doc_id long, text string")
    docs = with_conflicting_columns(df, "spans")
    assert [
        len(row.spans) for row in collect_sorted_by_id(with_pii_spans(docs, classifier))
    ] == [1, 1, 0]
    assert [row.spans for row in redact(docs, classifier).collect()] == ["decoy"] * 3
    plan = get_physical_plan(
        redact(spark.range(3).selectExpr("string(id) AS text"), classifier)
    )
    assert not any(keyword in plan for keyword in ("Python", "Arrow", "Exchange"))


def test_empty_corpus_falls_back_to_prior_accuracies(spark):
    untrained = fit_span_classifier(make_documents_df(spark, []))
    assert redact(make_documents_df(spark, []), untrained).isEmpty()
    assert (
        redact(make_documents_df(spark, ["pwd: 0a1b2c3d4e"]), untrained).first().text
        == "pwd: <SECRET>"
    )


def test_classifier_uses_shape_features_when_all_labelers_abstain(spark):
    secret = "0123456789abcdef" * 3
    code = "AB-1234-XY"
    corpus = make_documents_df(spark, [f"token {secret}, serial {code}"] * 300)
    redacted = redact(
        make_documents_df(spark, [f"see {secret} and {code}"]),
        fit_span_classifier(corpus),
    )
    assert redacted.first().text == f"see <SECRET> and {code}"


def test_estimates_accuracies_from_votes_alone():
    rng = np.random.default_rng(0)
    accuracies = np.array([0.95, 0.9, 0.75, 0.6])
    true_labels = rng.choice([-1, 1], (50_000, 1))
    votes = np.where(rng.random((50_000, 4)) < accuracies, true_labels, -true_labels)
    patterns = np.unique(
        votes * (rng.random(votes.shape) < 0.7), axis=0, return_counts=True
    )
    assert estimate_accuracies(*patterns, np.full(4, 0.8)) == pytest.approx(
        accuracies, abs=0.015
    )
