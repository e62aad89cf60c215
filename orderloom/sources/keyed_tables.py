"""Tables that support upserts by key, at a cost proportional to the change, not the table size.

A keyed table ``t`` is a view over the changelog table ``t_changes``. A change has the key columns,
a ``VERSION`` and the key's ``ROWS`` as an array; an empty array is a tombstone. The view returns
the rows of each key's highest version, so late or duplicate changes are safe and each change is
atomic to readers.

With plain file formats, changes are appended and later merged by compaction. Formats that support
MERGE merge them on write.
"""

from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, size
from pyspark.sql.types import IntegralType, StructType

from orderloom import folders
from orderloom.sources import partitions
from orderloom.sources.partitions import sql_name
from orderloom.sources.tables import FILE_FORMATS, Table

VERSION, ROWS = "change_version", "change_rows"

MIN_VALUES_COLUMN = "change_least"
"""An optional struct column whose minimum across a key's changes is returned with its rows."""

DAY_COLUMN = "change_day"
"""An optional date column, derived from the key, that partitions the changelog."""

ORIGIN = "change_origin"
SEED = "seed"
STREAM = "stream"
"""An optional origin column. A key may have any number of seeds; a streamed change replaces them."""

_KEYED_MARKER = "_keyed"


class KeyedTable:
    """A handle to an existing keyed table."""

    def __init__(self, table: Table):
        self.changes = _get_changelog_table(table)
        self._schema = self.changes.read().schema
        self._group = [
            name
            for name in self._schema.names
            if name not in (VERSION, ROWS, MIN_VALUES_COLUMN)
        ]
        self._key = [name for name in self._group if name not in (DAY_COLUMN, ORIGIN)]

    @classmethod
    def ensure(cls, table: Table, change_schema: StructType) -> "KeyedTable":
        """Create the table if it doesn't exist and prepare it to receive changes."""
        has_files = table.folder and folders.first_entry_name(table.spark, table.folder)
        if (has_files or table.exists()) and not is_keyed(table):
            raise ValueError(
                f"{table.name} is not a keyed table; load its rows into a new one"
            )
        changelog = _get_changelog_table(table)
        changelog.ensure(
            change_schema, [n for n in (ORIGIN, DAY_COLUMN) if n in change_schema.names]
        )
        folders.create(table.spark, folders.join(changelog.home(), _KEYED_MARKER))
        changelog.adopt_late_files()
        return cls.reopen(table)

    @classmethod
    def reopen(cls, table: Table) -> "KeyedTable":
        """Open the table, re-registering it from its folder if it is missing from the catalog."""
        if not _get_changelog_table(table).exists():
            _get_changelog_table(table).attach(table.folder)
        keyed_table = cls(table)
        view_sql = keyed_table._rows_sql(keyed_table.changes.storage().qualified_name)
        table.sql(f"CREATE VIEW IF NOT EXISTS IDENTIFIER(:table) AS {view_sql}")
        return keyed_table

    def apply(self, changes: DataFrame) -> None:
        """Write a batch of at most one change per key, without reading or rewriting stored rows."""
        if self.changes.storage().format in FILE_FORMATS:
            self.changes.append(
                changes.hint("rebalance", DAY_COLUMN)
                if DAY_COLUMN in self._group
                else changes
            )
        else:
            self.changes.command(
                self._merge_sql(), changes=self.changes.conform(changes)
            )

    def latest(self, condition: Column) -> DataFrame:
        """Return the latest change per key, filtered on the key columns and ``DAY_COLUMN``."""
        return self._folded(self.changes.read().filter(condition))

    def fold(self) -> None:
        """Compact the changelog by removing superseded changes."""
        self.changes.settle()
        changes, target_partitions, should_retain = (
            self.changes.read(),
            None,
            isnotnull(ROWS),
        )
        if DAY_COLUMN in self._group:
            duplicate_keys_df = changes.groupBy(self._group).count().filter("count > 1")
            target_partitions = partitions.from_rows(duplicate_keys_df, [DAY_COLUMN])
        # Integer versions only increase, so a tombstone is needed only while its batch may be replayed.
        if isinstance(self._schema[VERSION].dataType, IntegralType):
            max_version = changes.agg(F.max(VERSION)).first()[0]
            should_retain = (size(ROWS) > 0) | (col(VERSION) == max_version)
        self.changes.rewrite(
            lambda df: self._folded(df).filter(should_retain), target_partitions
        )

    def _folded(self, changes: DataFrame) -> DataFrame:
        return changes.sparkSession.sql(self._latest_sql("{changes}"), changes=changes)

    def _latest_sql(self, relation: str) -> str:
        aggregates = {VERSION: f"max({VERSION})", ROWS: f"max_by({ROWS}, {VERSION})"}
        if MIN_VALUES_COLUMN in self._schema.names:
            aggregates[MIN_VALUES_COLUMN] = f"min({MIN_VALUES_COLUMN})"
        group_columns = [sql_name(name) for name in self._group]
        select_list = ", ".join(
            [
                *group_columns,
                *(f"{expr} AS {name}" for name, expr in aggregates.items()),
            ]
        )
        if ORIGIN not in self._group:
            return f"SELECT {select_list} FROM {relation} GROUP BY ALL"
        key_columns = ", ".join(map(sql_name, self._key))
        streamed_changes = f"{relation} WHERE {ORIGIN} = '{STREAM}'"
        return f"""
            SELECT {select_list} FROM {streamed_changes} GROUP BY ALL
            UNION ALL
            SELECT {", ".join([*group_columns, *aggregates])}
            FROM (SELECT * FROM {relation} WHERE {ORIGIN} = '{SEED}')
            ANTI JOIN (SELECT {key_columns} FROM {streamed_changes}) USING ({key_columns})"""

    def _rows_sql(self, relation: str) -> str:
        min_columns = (
            [f"{MIN_VALUES_COLUMN}.*"]
            if MIN_VALUES_COLUMN in self._schema.names
            else []
        )
        select_list = ", ".join(
            [*map(sql_name, self._key), f"inline({ROWS})", *min_columns]
        )
        return f"SELECT {select_list} FROM ({self._latest_sql(relation)})"

    def _merge_sql(self) -> str:
        match_conditions = [
            f"kept.{n} IS NOT DISTINCT FROM given.{n}"
            for n in map(sql_name, self._group)
        ]
        updates = [
            f"{ROWS} = if(given.{VERSION} >= kept.{VERSION}, given.{ROWS}, kept.{ROWS})",
            f"{VERSION} = greatest(given.{VERSION}, kept.{VERSION})",
        ]
        if MIN_VALUES_COLUMN in self._schema.names:
            updates.append(
                f"{MIN_VALUES_COLUMN} = least(given.{MIN_VALUES_COLUMN}, kept.{MIN_VALUES_COLUMN})"
            )
        return f"""
            MERGE INTO {{table}} AS kept USING {{changes}} AS given
            ON {" AND ".join(match_conditions) or "true"}
            WHEN MATCHED THEN UPDATE SET {", ".join(updates)}
            WHEN NOT MATCHED THEN INSERT *"""


def is_keyed(table: Table) -> bool:
    """Return whether a table is keyed, even if it has only a folder and no catalog entry."""
    changelog = _get_changelog_table(table)
    has_location = table.folder or changelog.exists()
    return bool(has_location) and folders.exists(
        table.spark, folders.join(changelog.home(), _KEYED_MARKER)
    )


def get_backing_table(table: Table) -> Table:
    """Return the table that holds the data files: the changelog if keyed, else the table itself."""
    return _get_changelog_table(table) if is_keyed(table) else table


def _get_changelog_table(table: Table) -> Table:
    return replace(table, name=f"{table.name}_changes")
