"""Mix sources to target weights by sampling whole documents to fit each token budget.

Each source is repeated in full as many times as its target allows. For the remaining budget, its
documents are counted by exact size, a bounded knapsack picks how many of each size to sample, and a
seeded ranking picks which ones. Only this size histogram is ever gathered for a source; n tokens
have at most sqrt(2n) distinct sizes.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    greatest,
    least,
    lit,
    sequence,
    struct,
    when,
    xxhash64,
)

from orderloom.llm.columns import pack_columns, unpack_columns
from orderloom.llm.ranking import count_stripes, with_ranks
from orderloom.operators.ordering import with_prefix_sum
from orderloom.scratch import materialize, temporary_folder

# Tokens reserved for the knapsack; the rest of a budget is allocated proportionally across sizes.
_KNAPSACK_BUDGET = 1 << 14

_RESULT_COLUMNS = ["source_size", "target", "copies", "taken"]


def mix_sources(
    docs: DataFrame,
    weights: DataFrame,
    scale: float = 1.0,
    max_copies: int = 1,
    seed: int = 0,
) -> DataFrame:
    """Compute how many copies of each document to include in the mix.

    ``docs`` has ``doc_id``, ``source`` and ``size`` in tokens, and is read twice. ``weights`` has
    ``source`` and ``weight``. A budget of ``scale`` times the corpus size is split by weight. Each
    source is capped at ``max_copies`` times its own size, and the excess is redistributed.

    Every row is returned with ``source_size``, ``target`` (per source), ``copies`` and ``taken``
    (size times copies), overwriting any columns with those names. Null is treated as a regular
    source, sources without a positive weight contribute nothing, and null or negative sizes count
    as 0. Documents of size 0 are only included in full passes over their source. Duplicate rows are
    separate documents; which rows are sampled among those with the same id, source and size is
    unspecified. Otherwise the result is deterministic for a given seed. Very long documents are
    never truncated: they are included if that brings their source closer to its target. Empty input
    produces empty output.
    """
    size = greatest(col("size").cast("long"), lit(0)).alias("size")
    # Wrap the source in a struct, which is never null, to make the join key null-safe.
    group_key = struct(struct("source").alias("source"), size)
    rows = pack_columns(
        docs, _RESULT_COLUMNS, group=group_key, lot=xxhash64(lit(seed), "doc_id")
    )

    with temporary_folder(docs.sparkSession) as scratch_dir:
        stripes = materialize(count_stripes(rows), scratch_dir)
        histogram = stripes.groupBy("group.source", "group.size").agg(
            F.sum("count").alias("documents")
        )
        histogram = materialize(histogram, scratch_dir)
        targets = _compute_targets(histogram, weights, scale, max_copies, scratch_dir)
        stripes = materialize(
            stripes.join(
                _compute_quotas(histogram.join(targets, "source"), seed), "group"
            )
        )

    copies = col("passes") + (col("rank") < col("quota")).cast("int")
    sampled_tokens = copies * col("group.size")
    ranked = with_ranks(rows, stripes)
    return unpack_columns(
        ranked,
        "source_size",
        "target",
        copies.alias("copies"),
        sampled_tokens.alias("taken"),
    )


def explode_copies(mixed: DataFrame) -> DataFrame:
    """Explode the output of ``mix_sources`` into one row per copy, numbered from 1 in ``copy``."""
    copy_numbers = when(col("copies") > 0, sequence(lit(1), "copies"))
    return mixed.withColumn("copy", explode(copy_numbers))


def mix_documents(
    docs: DataFrame,
    size: Column,
    weights: DataFrame,
    scale: float = 1.0,
    max_copies: int = 1,
    seed: int = 0,
) -> DataFrame:
    """Resample ``docs`` with ``mix_sources`` using ``size``, returning only the input columns."""
    sized_docs = docs.select(
        "doc_id", "source", size.alias("size"), struct("*").alias("document")
    )
    return explode_copies(
        mix_sources(sized_docs, weights, scale, max_copies, seed)
    ).select("document.*")


def cyclic_weights(
    docs: DataFrame, cycle: Sequence[float], scratch_dir: str | None = None
) -> DataFrame:
    """Assign the weights in ``cycle`` round-robin to sources in code-point order, nulls last."""
    order = [col("source").asc_nulls_last()]
    sources = with_prefix_sum(
        docs.select("source").distinct(), "place", lit(1), order, scratch_dir
    )
    weight = lit(list(map(float, cycle)))[(col("place") % len(cycle)).cast("int")]
    return sources.select("source", weight.alias("weight"))


def fit_budget(
    sizes: np.ndarray, counts: np.ndarray, budget: int, seed: int = 0
) -> np.ndarray:
    """Return the number of documents to sample per size (ascending) to fit ``budget`` tokens."""
    selected = _allocate_proportionally(
        sizes, counts, max(budget - _KNAPSACK_BUDGET, 0)
    )
    return selected + _solve_bounded_knapsack(
        sizes, counts - selected, budget - int(selected @ sizes), seed
    )


def _compute_targets(
    histogram: DataFrame,
    weights: DataFrame,
    scale: float,
    max_copies: int,
    scratch_dir: str,
) -> DataFrame:
    """Compute token targets by water-filling until the sources below their cap absorb the budget."""
    source_weights = weights.groupBy(struct("source").alias("source")).agg(
        F.sum("weight").alias("given")
    )
    sources = (
        histogram.groupBy("source")
        .agg(F.sum(col("size") * col("documents")).alias("source_size"))
        .join(source_weights, "source", "left")
        .select("source", "source_size", greatest("given", lit(0.0)).alias("weight"))
    )
    sources = materialize(sources, scratch_dir)
    cap = col("source_size") * float(max_copies)
    tokens_per_weight = 0.0
    while True:
        share = col("weight") * tokens_per_weight
        remaining_budget, uncapped_weight = sources.agg(
            F.sum("source_size") * scale - F.sum(when(share >= cap, cap).otherwise(0)),
            F.sum(when(share < cap, col("weight"))),
        ).first()
        if (
            not uncapped_weight
            or remaining_budget / uncapped_weight <= tokens_per_weight
        ):
            return sources.select(
                "source", "source_size", least(share, cap).alias("target")
            )
        tokens_per_weight = remaining_budget / uncapped_weight


def _compute_quotas(histogram: DataFrame, seed: int) -> DataFrame:
    """Compute the full ``passes`` and the ``quota`` of extra documents for each source and size."""

    def fit_source(table: pa.Table) -> pa.Table:
        table = table.sort_by("size")
        target = table["target"][0].as_py()
        source_size = table["source_size"][0].as_py()
        passes, budget = divmod(round(target), max(source_size, 1))
        quota = fit_budget(
            table["size"].to_numpy(), table["documents"].to_numpy(), budget, seed
        )
        columns = {name: table[name] for name in table.column_names}
        return pa.table(
            columns | {"passes": np.full(len(table), passes, np.int32), "quota": quota}
        )

    schema = f"{histogram.schema.toNullable().toDDL()}, passes int, quota long"
    quotas = histogram.groupBy("source").applyInArrow(fit_source, schema)
    group_key = struct("source", "size").alias("group")
    return quotas.select(group_key, "source_size", "target", "passes", "quota")


def _allocate_proportionally(
    sizes: np.ndarray, counts: np.ndarray, budget: int
) -> np.ndarray:
    """Select the same fraction of each size within the budget, carrying over rounding remainders."""
    selected = np.zeros_like(counts)
    total_tokens = int(sizes @ counts)
    cumulative_tokens = 0
    used_tokens = 0
    for size_idx in np.flatnonzero(sizes)[::-1]:
        size = int(sizes[size_idx])
        count = int(counts[size_idx])
        cumulative_tokens += size * count
        selected[size_idx] = min(
            count, (budget * cumulative_tokens // total_tokens - used_tokens) // size
        )
        used_tokens += size * int(selected[size_idx])
    return selected


def _solve_bounded_knapsack(
    sizes: np.ndarray, counts: np.ndarray, budget: int, seed: int
) -> np.ndarray:
    """Return the counts whose token total is closest to the budget; ties go to the lower total.

    Uses binary splitting: each size is grouped into bundles of 1, 2, 4... documents, which can be
    combined to form any count.
    """
    limit, bundles = 2 * budget, []
    for size_idx in np.flatnonzero(sizes):
        remaining = min(counts[size_idx], limit // sizes[size_idx])
        bundle_size = 1
        while remaining:
            bundles.append((size_idx, min(bundle_size, remaining)))
            remaining = remaining - min(bundle_size, remaining)
            bundle_size = 2 * bundle_size

    reachable = np.arange(limit + 1) == 0
    last_bundle = np.zeros(limit + 1, np.int32)
    for bundle_idx in np.random.default_rng(abs(seed)).permutation(len(bundles)):
        if reachable[budget]:
            break
        size_idx, num_docs = bundles[bundle_idx]
        tokens = sizes[size_idx] * num_docs
        new_totals = np.flatnonzero(reachable[:-tokens] & ~reachable[tokens:]) + tokens
        reachable[new_totals], last_bundle[new_totals] = True, bundle_idx

    totals = np.flatnonzero(reachable)
    selected = np.zeros_like(counts)
    total = totals[np.abs(totals - budget).argmin()]
    while total:
        size_idx, num_docs = bundles[last_bundle[total]]
        selected[size_idx] += num_docs
        total -= sizes[size_idx] * num_docs
    return selected
