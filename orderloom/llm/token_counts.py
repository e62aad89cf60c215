"""Exact token counts in one pass without a shuffle. The Python worker returns only the counts."""

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, col, octet_length

from orderloom.llm.batches import slices_by_bytes, slices_by_size
from orderloom.llm.columns import null_to_empty, valid_text
from orderloom.llm.vocabularies import Vocabulary

# A single space or newline between visible characters. SentencePiece treats U+2581 as a space.
_SAFE_BOUNDARY = re.compile(r"(?<=[\w.,;:!?)。])[ \n](?=[^\s▁])")

# Prepended to every segment after the first, so the tokenizer doesn't treat it as a new text.
_SEGMENT_PREFIX = "a"


def with_token_counts(
    docs: DataFrame, vocabulary: Vocabulary, limit: int = 4096
) -> DataFrame:
    """Add ``n_bytes``, ``n_tokens`` and ``over_limit`` for each ``text``, without truncation.

    Null and empty texts have zero bytes and tokens. All rows are preserved, including duplicates,
    and empty input gives empty output. Existing columns with those names are replaced; all others
    are preserved.
    """
    with_counts = docs.withColumns(
        {
            "n_bytes": octet_length(null_to_empty("text")).cast("long"),
            "n_tokens": token_count("text", vocabulary),
        }
    )
    return with_counts.withColumn("over_limit", col("n_tokens") > limit)


def token_count(
    text: Column | str,
    vocabulary: Vocabulary,
    batch_bytes: int = 1 << 19,
    segment_chars: int = 2048,
) -> Column:
    """Count a text's tokens as the tokenizer library does, excluding BOS, EOS and padding tokens.

    Texts are split at the first safe boundary after every ``segment_chars`` characters, and
    segments are encoded in batches of about ``batch_bytes``, so the tokenizer's memory use doesn't
    depend on text length. A span without a safe boundary is encoded in one piece.
    """

    @arrow_udf("long")
    def count_tokens(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = vocabulary.encoder()
        n_prefix_tokens = len(encoder.encode([_SEGMENT_PREFIX])[0])

        def count_batch(texts: list[str]) -> np.ndarray:
            can_split = encoder.stops_at_white_space
            segments_by_doc = [
                _split_into_segments(doc, segment_chars) if can_split else [doc]
                for doc in texts
            ]
            segments = [
                segment for doc_segments in segments_by_doc for segment in doc_segments
            ]
            lengths = np.zeros(len(segments), np.int64)
            for batch_slice in slices_by_size(
                [len(segment.encode()) for segment in segments], batch_bytes
            ):
                lengths[batch_slice] = [
                    len(ids) for ids in encoder.encode(segments[batch_slice])
                ]
            segment_counts = np.array(
                [len(doc_segments) for doc_segments in segments_by_doc]
            )
            totals = np.add.reduceat(
                lengths, np.cumsum(segment_counts) - segment_counts
            )
            return totals - (segment_counts - 1) * n_prefix_tokens

        for texts in batches:
            counts = np.zeros(len(texts), np.int64)
            for batch_slice in slices_by_bytes(texts, 8 * batch_bytes):
                counts[batch_slice] = count_batch(texts[batch_slice].to_pylist())
            yield pa.array(counts)

    return count_tokens(valid_text(text))


def _split_into_segments(text: str, min_chars: int) -> list[str]:
    segments, start, prefix = [], 0, ""
    while boundary := _SAFE_BOUNDARY.search(text, start + min_chars):
        segments.append(prefix + text[start : boundary.start()])
        start, prefix = boundary.start(), _SEGMENT_PREFIX
    return [*segments, prefix + text[start:]]
