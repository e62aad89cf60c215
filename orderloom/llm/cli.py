"""Command-line interface for the operators: ``python -m orderloom.llm COMMAND INPUT OUTPUT``.

Each command reads Parquet from ``INPUT`` and writes to ``OUTPUT``, which must not exist yet.
"""

from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from orderloom.llm import (
    embedding_dedup,
    mixing,
    packing,
    simhash,
    substring_dedup,
    toxicity,
)
from orderloom.llm.batches import with_arrow_batch_limit
from orderloom.llm.columns import word_count
from orderloom.llm.fingerprints import with_fingerprints
from orderloom.llm.pii.model import fit_span_classifier
from orderloom.llm.pii.spans import redact
from orderloom.llm.token_counts import with_token_counts
from orderloom.llm.vocabularies import Vocabulary
from orderloom.llm.warc import WebArchive
from orderloom.session import build_session

Job = Callable[[DataFrame, Namespace], DataFrame | None]
"""A command handler. Returns the DataFrame to write, or None if it writes its own output."""


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command in a Spark session configured by ``spark-submit`` or Spark's defaults."""
    args = _build_parser().parse_args(argv)
    result = args.job(
        with_arrow_batch_limit(build_session().read.parquet(args.input)), args
    )
    if result is not None:
        result.write.parquet(args.output)


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(
        prog="orderloom.llm", description="Turn a corpus into training data."
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    tokenizer_kwargs = {
        "required": True,
        "metavar": "FILE",
        "help": "a .json or .model tokenizer",
    }

    def add_command(name: str, job: Job) -> Callable:
        subparser = subparsers.add_parser(
            name, help=job.__doc__, description=job.__doc__
        )
        subparser.add_argument("input", metavar="INPUT")
        subparser.add_argument("output", metavar="OUTPUT")
        subparser.set_defaults(job=job)
        return subparser.add_argument

    add_option = add_command("drop-toxic", _drop_toxic)
    add_option(
        "--labels", required=True, metavar="PATH", help="Parquet with doc_id and toxic"
    )
    add_option("--threshold", type=float, default=0.7)

    add_option = add_command("drop-near-duplicates", _drop_near_duplicates)
    add_option("--shingle-words", type=int, default=3, metavar="N")
    add_option("--max-distance", type=int, default=3, metavar="BITS")

    add_option = add_command("group-vectors", _group_embeddings)
    add_option("--min-cosine", type=float, default=0.93)

    add_option = add_command("remove-repeats", _remove_duplicate_substrings)
    add_option("--window", type=int, default=200, metavar="BYTES")

    add_command("redact", _redact)
    add_command("fingerprint", _fingerprint)

    add_option = add_command("count-tokens", _count_tokens)
    add_option("--tokenizer", **tokenizer_kwargs)
    add_option("--limit", type=int, default=4096, metavar="TOKENS")

    add_option = add_command("mix", _mix)
    add_option(
        "--weight",
        required=True,
        action="append",
        nargs=2,
        metavar=("SOURCE", "WEIGHT"),
    )
    add_option(
        "--size",
        metavar="COLUMN",
        help="such as n_tokens (default: the words of the text)",
    )
    add_option(
        "--scale",
        type=float,
        default=1.0,
        help="the size of the mix against the corpus",
    )
    add_option("--max-copies", type=int, default=1, metavar="N")
    add_option("--seed", type=int, default=0)

    add_option = add_command("pack", _pack)
    add_option("--tokenizer", **tokenizer_kwargs)
    add_option(
        "--end-id", required=True, type=int, metavar="ID", help="follows each document"
    )
    add_option("--capacity", type=int, default=1024, metavar="TOKENS")

    add_command("archive", _archive)
    add_command("fetch", _fetch)("--archive", required=True, metavar="FOLDER")
    return parser


def _drop_toxic(docs: DataFrame, args: Namespace) -> DataFrame:
    """Learn from labelled documents what is toxic, and keep the others."""
    model = toxicity.fit_toxicity(docs, docs.sparkSession.read.parquet(args.labels))
    return toxicity.drop_toxic(docs, model, args.threshold)


def _drop_near_duplicates(docs: DataFrame, args: Namespace) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return simhash.drop_near_duplicates(docs, args.shingle_words, args.max_distance)


def _group_embeddings(vectors: DataFrame, args: Namespace) -> DataFrame:
    """Group near-duplicate embeddings, and mark one of each group as kept."""
    return embedding_dedup.with_near_duplicates(vectors, args.min_cosine)


def _remove_duplicate_substrings(docs: DataFrame, args: Namespace) -> DataFrame:
    """Cut out every passage that occurs twice."""
    return substring_dedup.strip_duplicate_substrings(docs, args.window)


def _redact(docs: DataFrame, _: Namespace) -> DataFrame:
    """Replace personal data by tags."""
    return redact(docs, fit_span_classifier(docs))


def _fingerprint(docs: DataFrame, _: Namespace) -> DataFrame:
    """Add a fingerprint that ignores the order of paragraphs."""
    return with_fingerprints(docs)


def _count_tokens(docs: DataFrame, args: Namespace) -> DataFrame:
    """Add each text's bytes and tokens."""
    return with_token_counts(docs, Vocabulary.load(args.tokenizer, "."), args.limit)


def _mix(docs: DataFrame, args: Namespace) -> DataFrame:
    """Choose and repeat documents so that the sources have the given weights."""
    weight_rows = [(source, float(weight)) for source, weight in args.weight]
    weights = docs.sparkSession.createDataFrame(
        weight_rows, "source string, weight double"
    )
    size = col(args.size) if args.size else word_count("text")
    return mixing.mix_documents(
        docs, size, weights, args.scale, args.max_copies, args.seed
    )


def _pack(docs: DataFrame, args: Namespace) -> DataFrame:
    """Encode the documents and pack them into training sequences."""
    vocabulary = Vocabulary.load(args.tokenizer, ".")
    return packing.pack_documents(docs, vocabulary, args.end_id, args.capacity)


def _archive(pages: DataFrame, args: Namespace) -> None:
    """Write web pages as WARC files with an index."""
    WebArchive(pages.sparkSession, args.output).write(pages)


def _fetch(urls: DataFrame, args: Namespace) -> DataFrame:
    """Read the records of some URLs, with their payloads, from an archive."""
    archive = WebArchive(urls.sparkSession, args.archive)
    return archive.with_revisited_payloads(archive.fetch(urls))
