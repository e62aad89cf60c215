"""Find PII pattern matches and their offsets in code points."""

import operator

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    length,
    lit,
    regexp_extract_all,
    size,
    split,
    struct,
    substring,
    transform,
    when,
)

from orderloom.llm.columns import let, prefix_scan
from orderloom.llm.pii.kinds import AMBIGUOUS_KINDS, DOUBTFUL_OPENING, DeterministicKind

_CONTEXT_CHARS = 48
_MATCHES_SCHEMA = "array<struct<start:int,end:int,value:string,before:string>>"


def deterministic_matches(text: Column, kind: DeterministicKind) -> Column:
    """Find the leftmost non-overlapping matches, then drop those that fail the kind's check."""
    valid_matches = F.filter(
        _locate_matches(text, kind.pattern), lambda match: kind.check(match["value"])
    )
    return when(text.contains(kind.telltale), valid_matches).otherwise(
        array().cast(_MATCHES_SCHEMA)
    )


def candidates(text: Column) -> Column:
    """Find whole-word candidates in one pass; ``kind`` is an index into ``AMBIGUOUS_KINDS``."""

    def with_kind(match: Column) -> Column:
        kind_indices = (
            when(match["value"].rlike(f"^(?:{kind.pattern})$"), kind_idx)
            for kind_idx, kind in enumerate(AMBIGUOUS_KINDS)
        )
        return match.withField("kind", coalesce(*kind_indices))

    combined_pattern = "|".join(kind.pattern for kind in AMBIGUOUS_KINDS)
    whole_word_pattern = (
        rf"(?<![\p{{L}}\d])(?={DOUBTFUL_OPENING})(?:{combined_pattern})(?![\p{{L}}\d])"
    )
    return transform(_locate_matches(text, whole_word_pattern), with_kind)


def _locate_matches(text: Column, pattern: str) -> Column:
    """Return each match's ``start``, ``end``, ``value`` and left context (``before``).

    The context is the tail of the unmatched gap before the match. Offsets are prefix sums of gap and
    match lengths. Slicing by offset would rescan the text from the start for every match.
    """

    def build_matches(values: Column, gaps: Column) -> Column:
        def build_match(end: Column, i: Column) -> Column:
            return struct(
                (end - length(values[i])).alias("start"),
                end.alias("end"),
                values[i].alias("value"),
                substring(gaps[i], -_CONTEXT_CHARS, _CONTEXT_CHARS).alias("before"),
            )

        segment_lengths = transform(
            values, lambda value, i: length(gaps[i]) + length(value)
        )
        return transform(prefix_scan(segment_lengths, operator.add), build_match)

    def build_matches_or_empty(values: Column) -> Column:
        matches = let(split(text, pattern), lambda gaps: build_matches(values, gaps))
        return when(size(values) > 0, matches).otherwise(array().cast(_MATCHES_SCHEMA))

    return let(regexp_extract_all(text, lit(pattern), 0), build_matches_or_empty)
