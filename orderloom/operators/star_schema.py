"""Sales star schema: an order-line fact table with customer and place dimensions."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct, zeroifnull

from orderloom.operators.ordering import with_prefix_sum
from orderloom.schemas import ITEM_COLUMNS
from orderloom.scratch import materialize, temporary_folder
from orderloom.sources.tables import Table

_LOAD_COLUMN = "load_no"
_CUSTOMER_COLUMNS = ["customer_id", "customer_fname", "customer_lname"]
_LOCATION_COLUMNS = ["state", "city", "pincode"]

FACT_COLUMNS = [
    _LOAD_COLUMN,
    "customer_key",
    "place_key",
    "order_id",
    *ITEM_COLUMNS.values(),
]


@dataclass(frozen=True)
class SalesStarSchema:
    """Fact and dimension tables, partitioned by load. Each partition is written atomically."""

    facts: Table
    customers: Table
    places: Table

    def load(self, lines: DataFrame, load_no: int) -> None:
        """Load order lines and any new dimension members. Idempotent for a given ``load_no``.

        Facts are written last to preserve referential integrity; interrupted loads can be retried.
        """
        placeholder_keys = {
            name: lit(0).cast("long") for name in ("customer_key", "place_key")
        }
        fact_template = lines.withColumns(
            {_LOAD_COLUMN: lit(load_no), **placeholder_keys}
        ).select(FACT_COLUMNS)
        self.facts.ensure(fact_template.schema, [_LOAD_COLUMN])
        if not self.facts.read().filter(col(_LOAD_COLUMN) == load_no).isEmpty():
            return
        with temporary_folder(lines.sparkSession) as scratch_dir:
            lines = materialize(lines, scratch_dir)
            facts = lines.withColumn(_LOAD_COLUMN, lit(load_no))
            for dim_table, key_col, attribute_cols in [
                (self.customers, "customer_key", _CUSTOMER_COLUMNS),
                (self.places, "place_key", _LOCATION_COLUMNS),
            ]:
                _insert_dimension_members(
                    dim_table,
                    key_col,
                    lines.select(attribute_cols),
                    load_no,
                    scratch_dir,
                )
                # Use a struct as the join key for null-safe equality.
                join_key = struct(*attribute_cols).alias("member")
                key_lookup = dim_table.read().select(join_key, key_col)
                facts = (
                    facts.select("*", join_key)
                    .join(key_lookup, "member")
                    .drop("member")
                )
            self.facts.replace_partitions(facts.select(FACT_COLUMNS))


def _insert_dimension_members(
    dim_table: Table, key_col: str, source_df: DataFrame, load_no: int, scratch_dir: str
) -> None:
    """Insert new members in attribute order, with surrogate keys following the current maximum."""
    load_col = lit(load_no).alias(_LOAD_COLUMN)
    dim_table.ensure(
        source_df.select(lit(0).cast("long").alias(key_col), "*", load_col).schema,
        [_LOAD_COLUMN],
    )
    existing_df = dim_table.read()
    new_df = materialize(
        source_df.distinct().subtract(existing_df.select(source_df.columns)),
        scratch_dir,
    )
    if not new_df.isEmpty():
        max_key = existing_df.agg(zeroifnull(F.max(key_col))).first()[0]
        ranked_df = with_prefix_sum(
            new_df, key_col, lit(1), source_df.columns, scratch_dir
        )
        insert_df = ranked_df.withColumn(key_col, col(key_col) + max_key + 1).select(
            "*", load_col
        )
        dim_table.replace_partitions(
            existing_df.filter(col(_LOAD_COLUMN) == load_no).unionByName(insert_df)
        )
