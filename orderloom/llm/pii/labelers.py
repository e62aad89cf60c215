"""Labeling functions that vote on a candidate: 1 for PII, -1 for non-PII, 0 to abstain."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import array, coalesce, lit, when

from orderloom.llm.pii.kinds import AMBIGUOUS_KINDS, AmbiguousKind, regex_alternation

# Context words that indicate a non-personal identifier.
_NON_PII_CUES = "build checksum commit doi hash invoice isbn item model order part serial sku version"
# Dummy values, such as a single repeated character or "changeme".
_PLACEHOLDER = r"^\W*(\w)(?:\W|\1)*+$|(?i:changeme|placeholder|xxxx)"

# Shape features of a span, used by the classifier alongside the votes.
SHAPE_PATTERNS = (
    r"^\p{XDigit}+$",
    r"\p{Ll}.*\p{Lu}",
    r"[ ./-]",
    r".{16}",
    r".{32}",
)


@dataclass(frozen=True)
class Labeler:
    """A labeling function (``vote``) for candidates of a given kind, with its prior accuracy."""

    name: str
    family: str
    prior_accuracy: float
    vote: Callable[[AmbiguousKind, Column], Column | None]


def _vote_if_matches(pattern: str | None, text: Column, vote: int) -> Column | None:
    return when(text.rlike(pattern), vote) if pattern else None


def _vote_if_after_cue(cues: str, match: Column, vote: int) -> Column:
    """Return ``vote`` if a cue precedes the match with at most two short words in between."""
    pattern = rf"(?iU)(?<!\p{{L}}){regex_alternation(cues)}(?:\W{{1,3}}(?:\w{{1,3}}|number)){{0,2}}\W{{0,6}}\z"
    return _vote_if_matches(pattern, match["before"], vote)


def _vote_usual_form(kind: AmbiguousKind, match: Column) -> Column | None:
    return _vote_if_matches(
        kind.usual_form and f"^(?:{kind.usual_form})$", match["value"], 1
    )


def _vote_checksum(kind: AmbiguousKind, match: Column) -> Column | None:
    return when(kind.check(match["value"]), 1).otherwise(-1) if kind.check else None


def _vote_placeholder(_: AmbiguousKind, match: Column) -> Column | None:
    return _vote_if_matches(_PLACEHOLDER, match["value"], -1)


def _vote_listed(kind: AmbiguousKind, match: Column) -> Column | None:
    return _vote_if_matches(kind.listed, match["value"], 1)


def _vote_excluded(kind: AmbiguousKind, match: Column) -> Column | None:
    return _vote_if_matches(kind.excluded, match["value"], -1)


LABELERS = (
    Labeler("usual_form", "regex", 0.85, _vote_usual_form),
    Labeler("checksum", "regex", 0.92, _vote_checksum),
    Labeler("placeholder", "regex", 0.97, _vote_placeholder),
    Labeler("listed", "gazetteer", 0.88, _vote_listed),
    Labeler("excluded", "gazetteer", 0.93, _vote_excluded),
    Labeler(
        "cue",
        "context",
        0.88,
        lambda kind, match: _vote_if_after_cue(kind.cues, match, 1),
    ),
    Labeler(
        "thing_cue",
        "context",
        0.93,
        lambda _, match: _vote_if_after_cue(_NON_PII_CUES, match, -1),
    ),
)


def labeler_votes(match: Column) -> Column:
    """Return an array with each labeler's vote on a candidate."""

    def build_vote_array(kind: AmbiguousKind) -> Column:
        votes = (labeler.vote(kind, match) for labeler in LABELERS)
        return array(
            *(lit(0) if vote is None else coalesce(vote, lit(0)) for vote in votes)
        )

    votes_by_kind = (
        when(match["kind"] == i, build_vote_array(kind))
        for i, kind in enumerate(AMBIGUOUS_KINDS)
    )
    return coalesce(*votes_by_kind)


def shape_features(match: Column) -> Column:
    """Return a 0/1 array indicating which of ``SHAPE_PATTERNS`` a candidate matches."""
    return array(
        *(match["value"].rlike(pattern).cast("int") for pattern in SHAPE_PATTERNS)
    )
