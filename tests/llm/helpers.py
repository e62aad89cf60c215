"""Small test corpora and reference implementations for validating the operators."""

import random
from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql.functions import lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# Synthetic edge cases: null, empty and short texts, whitespace, Unicode and special tokens.
EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    " \t\r\n\x0b\x0c",
    "x",
    "two words",
    "ÄÖÜ Straße İstanbul NBSP   wide \u0085 next",
    "﻿😀 emoji 👩‍💻 and 中文没有空格。\n第二行\x00nul",
    "<|endoftext|> <s> </s>  <|endoftext|>\n <|endoftext|>x ▁ under▁ score",
    "it's  spaced   out \n\n 'll end with space ",
]


def generate_text(seed: int, num_words: int) -> str:
    """Generate deterministic synthetic text with punctuation and line breaks."""
    rng = random.Random(seed)
    syllables = "ba ko mi tu re sol nan de qui zé ör lu pa vin".split()
    separators = [" "] * 16 + [", ", ". ", ".\n"]
    return "".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) + rng.choice(separators)
        for _ in range(num_words)
    ).strip()


def make_df(spark, rows, schema: str, num_partitions: int = 3):
    """Create a DataFrame via Arrow so that the JVM can read it without a Python worker."""
    struct = StructType.fromDDL(schema)
    records = [dict(zip(struct.names, row)) for row in rows]
    table = pa.Table.from_pylist(records, to_arrow_schema(struct))
    return spark.createDataFrame(table, struct).coalesce(num_partitions)


def make_documents_df(spark, texts):
    """Create a documents DataFrame with sequential IDs starting at 0."""
    return make_df(spark, enumerate(texts), "doc_id long, text string")


def with_conflicting_columns(df, *names):
    """Add columns whose names may collide with those an operator uses."""
    common_names = [
        "row",
        "group",
        "count",
        "rank",
        "node",
        "key",
        "bucket",
        "shard",
        "a.b",
    ]
    return df.withColumns({name: lit("decoy") for name in [*common_names, *names]})


def collect_sorted_by_id(df, id_column: str = "doc_id") -> list:
    """Collect all rows sorted by ID, nulls first."""
    return sorted(
        df.collect(), key=lambda row: (row[id_column] is not None, row[id_column])
    )


def compute_component_ids(
    num_nodes: int, edges: Iterable[tuple[int, int]]
) -> list[int]:
    """Return the smallest node ID in each node's connected component."""
    component_ids, edges = list(range(num_nodes)), list(edges)
    while any(component_ids[a] != component_ids[b] for a, b in edges):
        for a, b in edges:
            component_ids[a] = component_ids[b] = min(
                component_ids[a], component_ids[b]
            )
    return component_ids


def get_physical_plan(df) -> str:
    """Return the physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()
