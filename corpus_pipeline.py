"""Five-stage pipeline that turns a raw corpus into packed training sequences.

Each stage takes (spark, docs, sf_dir) and processes the full output of the previous stage. All but
the last preserve the input columns, regardless of their names, and empty input yields empty output.
Long texts are never truncated. Nulls pass through in any column that a stage's docstring doesn't
mention.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, length

from orderloom.llm import queries, simhash, toxicity
from orderloom.llm.batches import with_arrow_batch_limit
from orderloom.llm.pii.model import fit_span_classifier
from orderloom.llm.pii.spans import redact
from orderloom.plans.workspace import Dataset
from orderloom.scratch import materialize, temporary_folder


def drop_toxic_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents classified as toxic by a model trained on the dataset's ``labels``.

    Null and empty texts are kept. The score depends only on the text, so duplicate rows are all
    kept or all dropped. Documents that score exactly at the threshold are dropped.
    """
    docs = with_arrow_batch_limit(docs)
    return toxicity.drop_toxic(
        docs, queries.train_toxicity_model(docs, sf_dir), queries.TOXIC_SCORE
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate by SimHash cluster, keeping one copy of the row with the lowest id in each.

    Null and empty texts form one cluster. Null ids sort last, and a hash of the text breaks ties.
    """
    docs = with_arrow_batch_limit(docs)
    return simhash.drop_near_duplicates(
        docs, queries.SHINGLE_WORDS, queries.MAX_BIT_DISTANCE
    )


def redact_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII with placeholder tags and recompute ``n_chars``.

    All rows are kept, including duplicates. Null and empty texts are unchanged, and a null text
    keeps its original ``n_chars``.
    """
    redacted = redact(docs, fit_span_classifier(docs))
    return redacted.withColumn(
        "n_chars", coalesce(length("text").cast("long"), "n_chars")
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each document zero, one or two times to match the source mix. Copies keep their id.

    Null counts as a separate source. Null and empty texts have no words and are only included in
    full epochs over their source. Duplicate rows count as separate documents, and a seed breaks
    ties between documents of equal size.
    """
    return queries.mixed_documents(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return packed token id sequences, with the documents in each and their start offsets.

    Every copy of a document is packed, even if its id is null, and long documents are split into
    chunks. A null or empty text yields only the end token. A seed determines the placement of
    equal-length chunks.
    """
    return queries.training_sequences(with_arrow_batch_limit(docs))


STAGES = [
    ("toxicity", drop_toxic_documents),
    ("simhash_near_dedup", drop_near_duplicates),
    ("pii", redact_personal_data),
    ("source_mixing", mix_sources),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the dataset's ``documents``.

    Intermediate results are materialized as Parquet in the shared scratch folder.
    """
    docs = Dataset(spark, sf_dir).read("documents")
    *upstream_stages, (_, final_stage) = STAGES
    with temporary_folder(spark) as folder:
        for _, stage in upstream_stages:
            docs = materialize(
                stage(spark, docs, sf_dir), folder, drop_shuffle_files=True
            )
        return materialize(final_stage(spark, docs, sf_dir))
