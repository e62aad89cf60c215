"""A homomorphic hash of the multiset of a text's paragraphs (Bellare and Micciancio, 1997).

Each paragraph is hashed to a wide vector, and a fingerprint is the hex-encoded sum of those vectors
modulo 2^32. It is independent of paragraph order, and paragraphs can be added or removed
incrementally without reading the rest of the text.

Vector entries are signed 16-bit integers, so the sums are also a random projection of the paragraph
counts (Alon, Matias and Szegedy, 1996) and can be used to estimate the similarity of two texts.
The hash resists accidental collisions, but not adversarial ones.

Everything here is a column expression that runs in the JVM without a shuffle.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    array_repeat,
    conv,
    greatest,
    least,
    lit,
    lower,
    lpad,
    pmod,
    regexp_extract_all,
    sha2,
    shiftright,
    split,
    transform,
    unhex,
    when,
    xxhash64,
    zip_with,
)

from orderloom.llm.columns import let, null_to_empty

LANES = 64

_ENTRY_BITS = 16
_MODULUS = 1 << 32
_LANE_DIGITS = 8


def with_fingerprints(docs: DataFrame) -> DataFrame:
    """Add or replace a ``fingerprint`` column computed from each row's full ``text``.

    Null, empty and blank texts have no paragraphs and get an all-zero fingerprint. All rows are
    preserved, including duplicates. Empty input produces empty output.
    """
    return docs.withColumn("fingerprint", fingerprint("text"))


def fingerprint(text: Column | str) -> Column:
    """Compute a text's fingerprint. Every non-blank line counts as a paragraph, including duplicates."""
    return _encode_lanes(
        _accumulate_paragraph_hashes(array_repeat(lit(0).cast("long"), LANES), text, 1)
    )


def update_fingerprint(
    original: Column, deleted: Column | str, inserted: Column | str
) -> Column:
    """Update a fingerprint by removing the ``deleted`` paragraphs and adding the ``inserted`` ones.

    The cost depends only on those two texts. Either may be null or empty.
    """
    return _encode_lanes(
        _accumulate_paragraph_hashes(
            _accumulate_paragraph_hashes(_decode_lanes(original), deleted, -1),
            inserted,
            1,
        )
    )


def fingerprint_similarity(left: Column, right: Column) -> Column:
    """Estimate the fraction of paragraphs that two fingerprints have in common, from 0 to 1.

    This is the Tanimoto coefficient, which equals Jaccard similarity when no paragraph repeats.
    It is exactly 1 for equal fingerprints; otherwise its standard error is about 0.1.
    """

    def sum_array(terms: Column) -> Column:
        return aggregate(terms, lit(0.0), lambda acc, x: acc + x)

    def tanimoto(pair: Column) -> Column:
        intersection = sum_array(zip_with(pair[0], pair[1], lambda a, b: a * b))
        union = sum_array(
            zip_with(pair[0], pair[1], lambda a, b: a * a + b * b - a * b)
        )
        return least(greatest(intersection / union, lit(0.0)), lit(1.0))

    pair = array(_decode_lanes(left), _decode_lanes(right)).cast("array<array<double>>")
    return when(left == right, 1.0).when(left != right, let(pair, tanimoto))


def _accumulate_paragraph_hashes(
    lanes: Column, text: Column | str, sign: int
) -> Column:
    def add_digest(acc: Column, digest: Column) -> Column:
        def hash_lane(lane: Column) -> Column:
            return shiftright(xxhash64(lane, digest), 64 - _ENTRY_BITS)

        return transform(acc, lambda value, lane: value + sign * hash_lane(lane))

    paragraphs = F.filter(
        split(null_to_empty(text), r"[\r\n]+"), lambda line: line.rlike(r"\S")
    )
    return aggregate(
        transform(paragraphs, lambda paragraph: unhex(sha2(paragraph, 256))),
        lanes,
        add_digest,
    )


def _encode_lanes(lanes: Column) -> Column:
    def to_hex(value: Column) -> Column:
        return lpad(F.hex(pmod(value, lit(_MODULUS))), _LANE_DIGITS, "0")

    return lower(array_join(transform(lanes, to_hex), ""))


def _decode_lanes(encoded: Column) -> Column:
    """Decode a hex fingerprint into signed 32-bit lane values."""

    def to_signed(hex_digits: Column) -> Column:
        half_modulus = _MODULUS // 2
        return (
            conv(hex_digits, 16, 10).cast("long") + half_modulus
        ) % _MODULUS - half_modulus

    return transform(regexp_extract_all(encoded, lit("." * _LANE_DIGITS), 0), to_signed)
