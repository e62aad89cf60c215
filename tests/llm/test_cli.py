"""End-to-end tests of the CLI commands on Parquet files."""

import itertools
import os
import shlex

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from orderloom.llm import cli
from tests.llm.helpers import generate_text
from tests.llm.test_toxicity import example

TOKENIZER_PATH = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


@pytest.fixture
def run(spark, tmp_path, monkeypatch):
    """Return a function that runs a command on the given columns and returns its output path."""
    monkeypatch.setattr(cli, "build_session", lambda: spark)
    paths = (str(tmp_path / str(i)) for i in itertools.count())

    def run_command(command_line, **columns):
        input_path, output_path = next(paths), next(paths)
        pq.write_table(pa.table(columns), input_path)
        name, *options = shlex.split(command_line)
        cli.main([name, input_path, output_path, *options])
        return output_path

    return run_command


def read_column(folder, name, sort_column="doc_id"):
    return pq.read_table(folder).sort_by(sort_column)[name].to_pylist()


def test_drops_toxic_documents(run, tmp_path):
    ids, labels_path = range(300), tmp_path / "labels"
    pq.write_table(
        pa.table({"doc_id": ids, "toxic": [int(n % 6 == 0) for n in ids]}), labels_path
    )
    output_path = run(
        f"drop-toxic --labels {labels_path}", doc_id=ids, text=[*map(example, ids)]
    )
    assert read_column(output_path, "doc_id") == [n for n in ids if n % 6]


@pytest.mark.parametrize(
    ("command", "texts"),
    [
        ("drop-near-duplicates", ["mail jo@b.example", "x"]),
        ("remove-repeats --window 9", ["mail", "MAIL", "x"]),
        ("redact", ["mail <EMAIL>", "MAIL <EMAIL>", "x"]),
    ],
)
def test_text_cleaning_commands(run, command, texts):
    # The email address is synthetic.
    output_path = run(
        command, doc_id=[1, 2, 3], text=["mail jo@b.example", "MAIL jo@b.example", "x"]
    )
    assert read_column(output_path, "text") == texts


def test_annotates_documents_and_vectors(run):
    docs = {"doc_id": [1, 2], "text": ["a\nb", "b\na"]}
    assert len(set(read_column(run("fingerprint", **docs), "fingerprint"))) == 1
    assert read_column(
        run(f"count-tokens --tokenizer {TOKENIZER_PATH}", **docs), "n_tokens"
    ) == [3, 3]
    output_path = run(
        "group-vectors", vec_id=[1, 2], embedding=[[1.0, 0.0], [9.0, 1.0]], label=[0, 0]
    )
    assert read_column(output_path, "kept", "vec_id") == [True, False]


def test_mix_upsamples_high_weight_source(run):
    command = "mix --weight a 3 --weight b 1 --size tokens --max-copies 3"
    output_path = run(command, doc_id=range(4), source=list("abbb"), tokens=[10] * 4)
    assert read_column(output_path, "source") == list("aaab")


def test_packs_short_documents_into_one_sequence(run):
    output_path = run(
        f"pack --tokenizer {TOKENIZER_PATH} --end-id 2",
        doc_id=[1, 2],
        text=["a b", "c"],
    )
    assert read_column(output_path, "doc_ids", "sequence_id") == [[1, 2]]


def test_fetch_resolves_revisit_record_payload(run):
    html = generate_text(1, 50)
    urls = ["http://a.example", "http://b.example"]
    archive_path = run("archive", page_id=[1, 2], url=urls, html=[html] * 2)
    output_path = run(f"fetch --archive {archive_path}", url=urls[1:])
    assert read_column(output_path, "payload", "page_id") == [html.encode()]
