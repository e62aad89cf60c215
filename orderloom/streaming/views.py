"""Temporary views for querying orders with SQL. A view over a stream is itself a stream."""

from pyspark.sql import DataFrame, SparkSession

from orderloom.operators.orders import parse_messages
from orderloom.schemas import ITEM_COLUMNS

# Queries for create_derived_view: explode orders into items, then map items to the flat schema.
EXPLODE_ITEMS_SQL = """
SELECT key, value.* EXCEPT (line_items), lines
FROM IDENTIFIER(:source)
LATERAL VIEW explode(value.line_items) items AS lines
"""
FLATTEN_ITEMS_SQL = f"""
SELECT * EXCEPT (key, lines),
       {", ".join(f"lines.{field} AS {column}" for field, column in ITEM_COLUMNS.items())}
FROM IDENTIFIER(:source)
"""


def create_orders_view(messages: DataFrame, name: str) -> None:
    """Register messages as a temp view with a string ``key`` and the parsed order as ``value``."""
    parse_messages(messages).createOrReplaceTempView(name)


def create_derived_view(
    spark: SparkSession, name: str, query: str, source: str
) -> DataFrame:
    """Register a query that reads ``FROM IDENTIFIER(:source)`` as a temp view and return it."""
    spark.sql(query, args={"source": source}).createOrReplaceTempView(name)
    return spark.table(name)
