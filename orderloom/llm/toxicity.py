"""Detect toxic passages as the maximal scoring segments of a text's per-word log-odds.

A short insult in a long text is detected as reliably as a text that is toxic throughout. Each
segment gets a p-value: the probability that a clean text of the same length has a segment scoring
at least as high. A document's score is one minus the product of its segments' p-values.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    arrow_udf,
    broadcast,
    ceil,
    col,
    exp,
    explode,
    explode_outer,
    greatest,
    isnotnull,
    lit,
    log,
    pmod,
    size,
    split,
    transform,
    when,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from orderloom.llm import toxic_terms
from orderloom.llm.columns import let, valid_text
from orderloom.llm.segments import ExtremeValueLaw, Segment, maximal_segments
from orderloom.llm.toxic_terms import WORD, Lexicon
from orderloom.scratch import materialize, temporary_folder

_FOLDS = 5
_SHINGLE_WORDS = 5
# Cap each example's weight at this many words: a label says little about each word of a long text.
_EXAMPLE_WORDS = 1000
# Multiples of a power of two sum exactly in floating point, so totals don't depend on task order.
_WEIGHT_STEP = 2.0**-20
_PASSAGE_SCHEMA = "struct<start:int,end:int,log_odds:double,p_value:double>"


@dataclass(frozen=True)
class ToxicityModel:
    """A model trained by ``fit_toxicity``. Its size is bounded by that function's ``max_terms``."""

    lexicon: Lexicon
    law: ExtremeValueLaw

    def judge(self, text: Column | str, significance: float = 0.3) -> Column:
        """Return a struct of the text's overall ``score`` (0 to 1) and its significant ``passages``.

        A passage has ``start`` and ``end`` in code points, ``log_odds`` and a ``p_value`` of at
        most ``significance``. A text that is null, empty or has no lexicon matches scores 0.
        """

        def score_text(text: str) -> tuple[float, list[tuple]]:
            segments, n_words = _find_toxic_segments(text, self.lexicon)
            p_values = [
                self.law.p_value(segment.score, n_words) for segment in segments
            ]
            significant = [
                (*segment, p)
                for segment, p in zip(segments, p_values)
                if p <= significance
            ]
            boundary_indices = {
                idx for start, end, *_ in significant for idx in (start, end - 1)
            }
            matches = zip(
                range(max(boundary_indices, default=-1) + 1), WORD.finditer(text)
            )
            match_by_idx = {
                idx: match for idx, match in matches if idx in boundary_indices
            }
            passages = [
                (match_by_idx[a].start(), match_by_idx[b - 1].end(), *rest)
                for a, b, *rest in significant
            ]
            return 1.0 - math.prod(p_values), passages

        return _per_text_udf(
            score_text, f"score double, passages array<{_PASSAGE_SCHEMA}>"
        )(valid_text(text))


def with_toxicity(
    docs: DataFrame, model: ToxicityModel, threshold: float = 0.7
) -> DataFrame:
    """Add ``score``, ``predicted`` (1 if score >= threshold, else 0) and ``passages`` for ``text``.

    Existing columns with those names are replaced. All rows are preserved, including duplicates.
    Null and empty texts score 0, long texts are not truncated, and empty input gives empty output.
    No shuffle is required.
    """
    scored = docs.withColumn("score", model.judge("text"))
    score = col("score.score")
    passages = col("score.passages")
    predicted = (score >= threshold).cast("int")
    return scored.withColumns(
        {"score": score, "predicted": predicted, "passages": passages}
    )


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = 0.7
) -> DataFrame:
    """Keep the rows whose ``text`` scores below the threshold, preserving all columns."""
    return docs.where(model.judge("text")["score"] < threshold)


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 30_000,
    max_terms: int = 50_000,
    seed: int = 0,
) -> ToxicityModel:
    """Train on the ``text`` of the ``docs`` whose ``doc_id`` has a ``toxic`` label of 0 or 1.

    Uses a seeded sample of at most ``max_examples`` labelled ids and considers at most
    ``max_terms`` terms. Calibration uses out-of-fold scores. Null ids and labels are ignored, and
    conflicting labels resolve to 1. If either class has no examples, the model flags nothing as
    toxic.
    """
    with temporary_folder(docs.sparkSession) as temp_dir:
        examples = materialize(
            _build_training_examples(docs, labels, max_examples, seed), temp_dir
        )
        terms, counts, totals = _candidate_terms(examples, max_terms, temp_dir)

        def fit_lexicon(train_folds: np.ndarray) -> Lexicon:
            train_counts = counts[:, train_folds].sum(axis=1)
            return toxic_terms.estimate_lexicon(
                terms, train_counts, totals[train_folds].sum(axis=0)
            )

        folds = np.arange(_FOLDS)
        null_distribution = _calibrate(
            examples, [fit_lexicon(folds != fold) for fold in folds]
        )
        return ToxicityModel(fit_lexicon(folds), null_distribution)


def _build_training_examples(
    docs: DataFrame, labels: DataFrame, max_examples: int, seed: int
) -> DataFrame:
    """Sample labelled texts, deduplicate them by MinHash and assign cross-validation folds.

    Without deduplication, every word of a repeated toxic text would look like a toxic term.
    """
    sampled_labels = (
        labels.where(col("toxic").cast("int").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.max(col("toxic").cast("int")).alias("toxic"))
        .join(docs.select("doc_id").distinct(), "doc_id")
        .orderBy(xxhash64(lit(seed), "doc_id"), "doc_id")
        .limit(max_examples)
    )

    def compute_minhash(words: Column) -> Column:
        hashes = transform(
            words, lambda _, i: xxhash64(F.slice(words, i + 1, _SHINGLE_WORDS))
        )
        return array_min(hashes)

    return (
        docs.select("doc_id", "text")
        .join(broadcast(sampled_labels), "doc_id")
        .withColumn("text", valid_text("text"))
        .groupBy("toxic", let(split("text", " "), compute_minhash).alias("family"))
        .agg(F.min("text").alias("text"))
        .select("text", "toxic", pmod("family", lit(_FOLDS)).cast("int").alias("fold"))
    )


def _candidate_terms(
    examples: DataFrame, max_terms: int, temp_dir: str
) -> tuple[list[str], np.ndarray, np.ndarray]:
    """Return terms overrepresented in toxic text, with counts and word totals by fold and class.

    Each word is counted once per document and is downweighted in long documents.
    """

    def distinct_words(text: str) -> list[str]:
        return list({word.lower() for word in WORD.findall(text)})

    cell = 2 * col("fold") + col("toxic")
    count_cols = [f"cell_{n}" for n in range(2 * _FOLDS)]
    word_weight = _EXAMPLE_WORDS / greatest(size("words"), lit(_EXAMPLE_WORDS))
    weights = (when(col("cell") == n, col("weight")) for n in range(len(count_cols)))
    word_counts = (
        examples.withColumn(
            "words", _per_text_udf(distinct_words, "array<string>")("text")
        )
        .withColumn("weight", ceil(word_weight / _WEIGHT_STEP) * _WEIGHT_STEP)
        .select(explode_outer("words").alias("word"), "weight", cell.alias("cell"))
        .where(isnotnull("word"))
        .groupBy("word")
        .agg(*(F.sum(weight).alias(name) for weight, name in zip(weights, count_cols)))
    )
    word_counts = materialize(word_counts, temp_dir)
    sums = [zeroifnull(F.sum(name)).alias(name) for name in count_cols]
    totals = np.array(word_counts.agg(*sums).first(), np.float64).reshape(_FOLDS, 2)

    clean_count, toxic_count = (sum(map(col, count_cols[label::2])) for label in (0, 1))
    clean_total, toxic_total = map(float, totals.sum(axis=0))
    min_rate_ratio = math.exp(toxic_terms.MIN_LOG_ODDS / 2)
    candidates = (
        word_counts.select(
            explode(toxic_terms.extract_terms(col("word"))).alias("term"), *count_cols
        )
        .groupBy("term")
        .agg(*sums)
        .where(toxic_count >= toxic_terms.MIN_COUNT)
        .where(toxic_count * clean_total > clean_count * toxic_total * min_rate_ratio)
        .orderBy(toxic_count.desc(), "term")
        .limit(max_terms)
        .collect()
    )
    counts = np.array([row[1:] for row in candidates], np.float64).reshape(
        -1, _FOLDS, 2
    )
    return [row.term for row in candidates], counts, totals


def _calibrate(examples: DataFrame, lexicons: list[Lexicon]) -> ExtremeValueLaw:
    def score_best_segment(text: str, fold: int) -> tuple[float, int]:
        segments, n_words = _find_toxic_segments(text, lexicons[fold])
        return max((segment.score for segment in segments), default=0.0), n_words

    score_struct = _per_text_udf(score_best_segment, "best double, words int")(
        "text", "fold"
    )
    scored = examples.select(score_struct.alias("scan"), "toxic").select(
        "scan.*", "toxic"
    )
    # Bin scores and log lengths to the nearest 0.1, so the driver only collects a histogram.
    bin_cols = [F.round("best", 1), exp(F.round(log("words"), 1)), "toxic"]
    # Filter on the driver: a Spark filter would evaluate the UDF twice for every text.
    histogram = sorted(
        row for row in scored.groupBy(*bin_cols).count().collect() if row[0] > 0
    )
    return ExtremeValueLaw.fitted(*np.array(histogram, np.float64).reshape(-1, 4).T)


def _find_toxic_segments(text: str, lexicon: Lexicon) -> tuple[list[Segment], int]:
    words = WORD.findall(text)
    return maximal_segments(lexicon.gains(words), lexicon.drift), len(words)


def _per_text_udf(func, result_ddl: str):
    """Wrap ``func`` in an Arrow UDF that converts one row at a time to Python objects."""
    result_type = DataType.fromDDL(result_ddl)
    arrow_type = to_arrow_type(result_type)

    def apply(*columns: pa.Array) -> pa.Array:
        rows = ([value.as_py() for value in row] for row in zip(*columns))
        return pa.array((func(*row) for row in rows), arrow_type, size=len(columns[0]))

    apply.__name__ = func.__name__
    return arrow_udf(apply, result_type)
