"""List the tables in a schema with their metadata and freshness."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, to_json

from orderloom.sources.tables import Table

_INVENTORY_SCHEMA = (
    "name string, description string, table_rows bigint, properties string, "
    "createdAt timestamp, lastModified timestamp"
)


def list_tables(spark: SparkSession, schema: str) -> DataFrame:
    """Return one metadata row per catalog table in ``schema``, excluding views.

    ``properties`` is a JSON object. This operation is read-only.
    """

    def describe_table(name: str) -> DataFrame:
        table = Table(spark, f"{schema}.{name}")
        row_count = lit(table.read().count())
        properties = to_json("properties")
        return table.detail().select(
            lit(name), "description", row_count, properties, "createdAt", "lastModified"
        )

    catalog_tables = spark.catalog.listTables(schema)
    table_names = [
        table.name
        for table in catalog_tables
        if not table.isTemporary and table.tableType != "VIEW"
    ]
    empty_inventory = spark.createDataFrame([], _INVENTORY_SCHEMA).limit(0)
    return reduce(DataFrame.union, map(describe_table, table_names), empty_inventory)
