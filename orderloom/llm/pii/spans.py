"""Detect and redact PII in one pass, without a shuffle."""

from codecs import BOM_UTF32_BE

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat,
    concat_ws,
    decode,
    encode,
    get,
    greatest,
    lit,
    size,
    sort_array,
    struct,
    transform,
    upper,
    when,
    zip_with,
)

from orderloom.llm.columns import (
    slices_between_spans,
    let,
    merge_spans,
    null_to_empty,
    prefix_scan,
)
from orderloom.llm.pii import matching
from orderloom.llm.pii.kinds import DETERMINISTIC_KINDS, KIND_NAMES
from orderloom.llm.pii.model import SpanClassifier


def with_pii_spans(
    docs: DataFrame, classifier: SpanClassifier, min_confidence: float = 0.75
) -> DataFrame:
    """Add a ``spans`` column with the PII in each full ``text``, sorted by kind and then offset.

    A span has ``start`` and ``end`` in code points, ``kind``, ``confidence`` and ``is_certain``.
    Deterministic matches are always kept, and those of different kinds may overlap. Candidates
    accepted by the classifier are added unless they are nested in a deterministic span.

    Null and empty texts have no spans. All rows are preserved, including duplicates, and empty
    input produces empty output. An existing ``spans`` column is overwritten.
    """
    return docs.withColumn(
        "spans", _detect_spans(null_to_empty("text"), classifier, min_confidence)
    )


def redact(
    docs: DataFrame, classifier: SpanClassifier, min_confidence: float = 0.75
) -> DataFrame:
    """Replace each PII span in ``text`` with a tag such as ``<EMAIL>``, leaving the rest unchanged.

    Overlapping or adjacent spans are merged and use the first span's tag. Null text stays null.
    """
    text = col("text")

    def replace_spans(spans: Column) -> Column:
        # UTF-32 uses four bytes per code point, so seeking to any offset takes constant time.
        # Decoding strips one byte order mark, so prepend one to each gap to preserve its content.
        def append_tag(gap: Column, kind: Column) -> Column:
            tag = concat(lit("<"), upper(kind), lit(">"))
            return concat_ws("", decode(concat(lit(BOM_UTF32_BE), gap), "UTF-32"), tag)

        gaps = slices_between_spans(encode(text, "UTF-32"), spans, width=4)
        redacted = array_join(zip_with(gaps, spans["kind"], append_tag), "")
        return when(size(spans) > 0, redacted).otherwise(text)

    spans = merge_spans(_detect_spans(null_to_empty(text), classifier, min_confidence))
    return docs.withColumn("text", let(spans, replace_spans))


def _detect_spans(
    text: Column, classifier: SpanClassifier, min_confidence: float
) -> Column:
    def build_span(match: Column, kind: Column, confidence: Column) -> Column:
        """Build a span that sorts before the spans it contains, deterministic kinds first on ties."""
        return struct(
            match["start"].alias("start"),
            (-match["end"]).alias("negated_end"),
            kind.alias("kind"),
            match["end"].alias("end"),
            confidence.alias("confidence"),
        )

    def find_deterministic_spans(kind_idx: int) -> Column:
        matches = matching.deterministic_matches(text, DETERMINISTIC_KINDS[kind_idx])
        return transform(
            matches, lambda match: build_span(match, lit(kind_idx), lit(1.0))
        )

    scored = transform(
        matching.candidates(text),
        lambda match: build_span(
            match,
            match["kind"] + len(DETERMINISTIC_KINDS),
            classifier.confidence(match),
        ),
    )
    accepted = F.filter(scored, lambda span: span["confidence"] >= min_confidence)
    spans = sort_array(
        concat(
            *map(find_deterministic_spans, range(len(DETERMINISTIC_KINDS))), accepted
        )
    )
    return _sort_by_kind(let(spans, _drop_nested_spans))


def _drop_nested_spans(spans: Column) -> Column:
    def filter_spans(running_max_end: Column) -> Column:
        def should_keep(span: Column, i: Column) -> Column:
            return _is_deterministic(span) | (
                span["end"] > coalesce(get(running_max_end, i - 1), lit(0))
            )

        return F.filter(spans, should_keep)

    return let(prefix_scan(spans["end"], greatest), filter_spans)


def _sort_by_kind(spans: Column) -> Column:
    def to_sort_key(span: Column) -> Column:
        return struct(
            *(span[key].alias(key) for key in ("kind", "start", "end", "confidence"))
        )

    def to_output_span(span: Column) -> Column:
        return struct(
            span["start"].alias("start"),
            span["end"].alias("end"),
            lit(KIND_NAMES)[span["kind"]].alias("kind"),
            span["confidence"].alias("confidence"),
            _is_deterministic(span).alias("is_certain"),
        )

    return transform(sort_array(transform(spans, to_sort_key)), to_output_span)


def _is_deterministic(span: Column) -> Column:
    return span["kind"] < len(DETERMINISTIC_KINDS)
