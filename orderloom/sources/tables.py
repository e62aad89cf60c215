"""Catalog table operations: create, append, read, describe and overwrite."""

import itertools
import json
import posixpath
from collections.abc import Callable, Collection, Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import from_json, greatest, lit, regexp_replace, zeroifnull
from pyspark.sql.types import StructType
from pyspark.sql.streaming import StreamingQuery

from orderloom import folders
from orderloom.schemas import SchemaMismatchError, as_struct, check_write_compatibility
from orderloom.sources import leases, partitions, versions
from orderloom.sources.file_streams import rate_limit_options, stream_files
from orderloom.sources.partitions import Partition, sql_name, sql_literal

# Formats stored as plain folders of files. Others (Delta, Iceberg) have a transaction log.
FILE_FORMATS = frozenset({"parquet", "orc", "avro", "json", "csv"})


class TableInUseError(RuntimeError):
    """Raised when a rewrite conflicts with a streaming query or a concurrent append."""


@dataclass(frozen=True)
class StorageInfo:
    """A table's storage metadata from the catalog."""

    qualified_name: str
    format: str
    location: str
    partition_columns: tuple[str, ...]


@dataclass(frozen=True)
class Table:
    """A reference to a catalog table, which may not exist yet.

    ``name`` may be qualified (``schema.table`` or ``catalog.schema.table``). ``folder`` is the
    location of a new table; omit it for a managed table. ``format`` applies only to a new table.
    """

    spark: SparkSession
    name: str
    folder: str | None = None
    format: str = "parquet"

    def exists(self) -> bool:
        """Return whether the table exists in the catalog."""
        return self.spark.catalog.tableExists(self.name)

    def read(self) -> DataFrame:
        """Refresh and read the table, including rows committed by a running stream."""
        self.spark.catalog.refreshTable(self.name)
        return self.spark.table(self.name)

    def stream(self) -> DataFrame:
        """Stream the table's existing rows, followed by newly appended files."""
        storage = self.storage()
        if storage.format not in FILE_FORMATS or storage.partition_columns:
            return self.spark.readStream.table(self.name)
        schema = self.read().schema
        options = rate_limit_options(self.spark)
        return stream_files(
            self.spark, storage.location, storage.format, schema, **options
        )

    def row_count(self) -> DataFrame:
        """Return the row count as a single-row DataFrame, without reading any columns."""
        return self.read().agg(F.count("*").alias("row_count"))

    def preview(self, num_rows: int = 5) -> DataFrame:
        """Return up to ``num_rows`` arbitrary rows, stopping the scan at the limit."""
        return self.read().limit(num_rows)

    def sql(self, statement: str, **params: object) -> DataFrame:
        """Run a statement that names this table as ``IDENTIFIER(:table)``."""
        return self.spark.sql(statement, args={"table": self.name, **params})

    def command(self, statement: str, **dataframes: DataFrame) -> DataFrame:
        """Run format-specific SQL with placeholders for ``{table}`` and the named DataFrames."""
        spark = next((df.sparkSession for df in dataframes.values()), self.spark)
        name = ".".join(map(sql_name, self.storage().qualified_name.split(".")))
        return spark.sql(statement.replace("{table}", name), **dataframes)

    def storage(self) -> StorageInfo:
        """Look up the table's qualified name, format, current location and partition columns."""
        rows = [
            row[:2]
            for row in self.sql("DESCRIBE EXTENDED IDENTIFIER(:table)").collect()
        ]
        info = _parse_describe_section(rows, "# Detailed Table Information")
        name_parts = [
            info[part] for part in ("Catalog", "Database", "Table") if part in info
        ]
        return StorageInfo(
            qualified_name=info.get("Name", ".".join(name_parts)),
            format=info["Provider"].lower(),
            location=info["Location"],
            partition_columns=tuple(
                _parse_describe_section(rows, "# Partition Information")
            ),
        )

    def detail(self) -> DataFrame:
        """Return a single row describing the table's storage, size and freshness.

        The columns are format, name, location, partitionColumns, numFiles, sizeInBytes, createdAt,
        lastModified, description and properties. No data files are opened. Logs, checksums and
        files from uncommitted micro-batches are excluded.
        """
        storage = self.storage()
        is_delta = storage.format == "delta"
        stats_df = (
            self.command("DESCRIBE DETAIL {table}") if is_delta else self._measures()
        )
        return stats_df.select(
            lit(storage.format).alias("format"),
            lit(storage.qualified_name).alias("name"),
            lit(storage.location).alias("location"),
            lit(list(storage.partition_columns))
            .cast("array<string>")
            .alias("partitionColumns"),
            *(
                "numFiles",
                "sizeInBytes",
                "createdAt",
                "lastModified",
                "description",
                "properties",
            ),
        )

    def annotate(self, description: str, **properties: str) -> None:
        """Set the table's description and the given table properties."""
        entries = {"comment": description, **properties}.items()
        assignments = ", ".join(
            f"{sql_literal(name)} = {sql_literal(value)}" for name, value in entries
        )
        self.sql(f"ALTER TABLE IDENTIFIER(:table) SET TBLPROPERTIES ({assignments})")

    def partition_sizes(self) -> dict[Partition, tuple[int, int]]:
        """Return the file count and total bytes for each partition that has data files."""
        columns = self.storage().partition_columns
        folder = regexp_replace("path", "/[^/]*$", "")
        sizes = (
            self._files().groupBy(folder).agg(F.count("*"), F.sum("length")).collect()
        )
        return {
            partitions.from_folder(path, columns): (count, size)
            for path, count, size in sizes
        }

    def outdated_files(self) -> DataFrame:
        """Return the ``path`` and ``length`` of each obsolete data file left by rewrites.

        The storage owner is responsible for expiring them. Call this only while no job is writing.
        """
        root = self.home()
        all_files_df = versions.list_data_files(
            self.spark, [root, *versions.list_all(self.spark, root)]
        )
        live_files_df = self._files().unionByName(
            versions.list_unreplaced_files(self.spark, root)
        )
        return all_files_df.join(live_files_df, "path", "left_anti").select(
            "path", "length"
        )

    def create(
        self, data: DataFrame | Sequence, columns: Sequence[str] | None = None
    ) -> None:
        """Create the table from a DataFrame, or from local rows and their column names.

        Fails without making changes if the table already exists.
        """
        writer = self._frame(data, columns).write.format(self.format)
        if self.folder:
            writer = writer.option(
                "path", folders.qualify_path(self.spark, self.folder)
            )
        writer.saveAsTable(self.name)

    def append(
        self, data: DataFrame | Sequence, columns: Sequence[str] | None = None
    ) -> None:
        """Append rows as new files. Columns are matched by name and must cast losslessly."""
        data = self.conform(self._frame(data, columns))
        if self.has_stream_log():
            raise ValueError(
                f"{self.name} shows only the files in its stream's log, so appended rows would be "
                "invisible; compact the table first"
            )
        data.write.insertInto(self.name)

    def conform(self, df: DataFrame) -> DataFrame:
        """Reorder and cast columns to the table schema, raising if they are incompatible."""
        table_schema = self.spark.table(self.name).schema
        check_write_compatibility(df.schema, table_schema)
        return df.to(table_schema)

    def ensure(self, schema: StructType, partition_by: Sequence[str] = ()) -> None:
        """Create the table if it does not exist, registering any files already in its folder."""
        if self.exists():
            return
        definition = f"({schema.toNullable().toDDL()}) USING {sql_name(self.format)}"
        if partition_by:
            definition += f" PARTITIONED BY ({', '.join(map(sql_name, partition_by))})"
        if not self.folder:
            self.sql(f"CREATE TABLE IDENTIFIER(:table) {definition}")
            return
        folders.create(self.spark, self.folder)
        version_paths = (
            [] if partition_by else versions.list_committed(self.spark, self.folder)
        )
        location = folders.qualify_path(
            self.spark, version_paths[-1] if version_paths else self.folder
        )
        self.sql(
            f"CREATE TABLE IDENTIFIER(:table) {definition} LOCATION :at", at=location
        )
        if partition_by and self.format in FILE_FORMATS:
            self._add_partitions(self._partition_folders(), partition_by)

    def attach(self, path: str, schema: StructType | None = None) -> None:
        """Create an external table over existing files, merging their schemas by default."""
        locations = [
            folders.qualify_path(self.spark, path),
            *versions.list_committed(self.spark, path),
        ]
        for location in reversed(locations if self.format in FILE_FORMATS else []):
            columns = partitions.discover_columns(self.spark, location)
            if (
                columns
                and not versions.list_data_files(self.spark, [location]).isEmpty()
            ):
                table_schema = (
                    schema
                    or self.spark.read.load(
                        location, self.format, mergeSchema=True
                    ).schema
                )
                replace(self, folder=path).ensure(table_schema, columns)
                return
        latest_path = locations[-1]
        self.spark.catalog.createTable(
            self.name, latest_path, self.format, schema, mergeSchema="true"
        )

    def add_columns(self, columns: StructType | str) -> None:
        """Add missing columns without rewriting files. They are null for existing rows."""
        table_schema = self.read().schema
        requested_schema = as_struct(columns)
        for field in requested_schema:
            if (
                field.name in table_schema.names
                and table_schema[field.name].dataType != field.dataType
            ):
                raise SchemaMismatchError(
                    f"{self.name} already has {field.name} with another type"
                )
        missing = StructType(
            [
                field
                for field in requested_schema
                if field.name not in table_schema.names
            ]
        )
        if missing.fields:
            self.sql(f"ALTER TABLE IDENTIFIER(:table) ADD COLUMNS ({missing.toDDL()})")

    def has_stream_log(self) -> bool:
        """Return whether a streaming file sink's metadata log tracks this table's files."""
        return folders.exists(self.spark, stream_log_path(self.storage().location))

    def home(self) -> str:
        """Return the table's root path, which is stable across rewrites."""
        folder = self.folder or versions.get_table_root(self.storage().location)
        return folders.qualify_path(self.spark, folder)

    def spare_folder(self) -> str:
        """Return a new staging path, hidden from readers and covered by ``outdated_files``."""
        return versions.next_version_path(self.spark, self.home())

    def used_by(self, query: StreamingQuery) -> StreamingQuery:
        """Acquire a lease that prevents file rewrites while the query runs, and return the query."""
        leases.hold_lease(self.spark, self.home(), query)
        return query

    def settle(self) -> None:
        """For a file-based table, raise if a stream holds a lease, else ``adopt_late_files``."""
        if self.storage().format in FILE_FORMATS:
            if lease_holders := leases.holders(self.spark, self.home()):
                raise TableInUseError(
                    f"stop {', '.join(lease_holders)} before rewriting {self.name}"
                )
            self.adopt_late_files()

    def adopt_late_files(self) -> None:
        """Move files written to an old location after a rewrite into the current location."""
        root = self.home()
        if not versions.list_committed(self.spark, root):
            return
        columns = self.storage().partition_columns
        locations = self._partition_folders()
        late_files_df = versions.list_unreplaced_files(self.spark, root).join(
            self._files(), "path", "left_anti"
        )
        for file in late_files_df.toLocalIterator():
            folder, name = posixpath.split(file.path)
            target = folders.join(
                locations[partitions.from_folder(folder, columns)], name
            )
            folders.move(self.spark, file.path, target)

    def rewrite(
        self,
        transform: Callable[[DataFrame], DataFrame],
        subset: Collection[Partition] | None = None,
    ) -> None:
        """Overwrite the table, or a ``subset`` of its partitions, by applying ``transform``.

        The result is written to a new folder and swapped in with one catalog update per partition.
        Old files are retained for the storage owner to expire. Formats with a transaction log
        overwrite all rows in a single transaction instead.
        """
        storage = self.storage()
        columns = storage.partition_columns
        if subset is not None and not subset:
            return
        if storage.format not in FILE_FORMATS:
            transformed_df = self.conform(transform(self.read()))
            self.command(
                "INSERT OVERWRITE {table} SELECT * FROM {rows}", rows=transformed_df
            )
            return
        if columns and self.has_stream_log():
            raise TableInUseError(
                f"the partitions of {self.name} belong to the log of a stream"
            )
        self.settle()
        version_path = self.spare_folder()
        target_partitions = set(subset or self._partition_folders())
        replaced_files_df = self._note_replaced(version_path, target_partitions)
        self._write(
            transform(
                self.read().filter(
                    partitions.build_predicate(target_partitions, columns)
                )
            ),
            version_path,
        )
        if (
            not self._files(target_partitions)
            .join(replaced_files_df, "path", "left_anti")
            .isEmpty()
        ):
            raise TableInUseError(
                f"{self.name} got new files during its rewrite, which was given up"
            )
        self._switch_to(version_path, target_partitions)

    def replace(self, df: DataFrame) -> None:
        """Overwrite all rows. To safely derive new rows from existing ones, use ``rewrite``."""
        self.rewrite(lambda _: df)

    def replace_partitions(self, df: DataFrame) -> None:
        """Overwrite only the partitions present in ``df`` (dynamic partition overwrite)."""
        storage = self.storage()
        if not storage.partition_columns:
            raise ValueError(f"{self.name} has no partitions")
        if storage.format not in FILE_FORMATS:
            self.conform(df).writeTo(self.name).overwritePartitions()
            return
        self.settle()
        version_path = self.spare_folder()
        self._write(df, version_path)
        written_partitions = partitions.discover(
            self.spark, version_path, storage.partition_columns
        )
        self._note_replaced(version_path, written_partitions)
        self._switch_to(version_path, written_partitions)

    def _write(self, df: DataFrame, version_path: str) -> None:
        storage = self.storage()
        writer = self.conform(df).write.partitionBy(*storage.partition_columns)
        writer.save(version_path, storage.format, "append")

    def _note_replaced(
        self, version_path: str, target_partitions: Collection[Partition]
    ) -> DataFrame:
        paths_df = self._files(target_partitions).select("path")
        paths_df.hint("rebalance").write.parquet(
            versions.replaced_manifest_path(version_path)
        )
        return self.spark.read.schema(paths_df.schema).parquet(
            versions.replaced_manifest_path(version_path)
        )

    def _switch_to(
        self, version_path: str, target_partitions: Collection[Partition]
    ) -> None:
        columns = self.storage().partition_columns
        if not columns:
            self.sql(
                "ALTER TABLE IDENTIFIER(:table) SET LOCATION :version",
                version=version_path,
            )
            versions.commit(self.spark, version_path)
            return
        for empty_partition in set(target_partitions) - set(
            partitions.discover(self.spark, version_path, columns)
        ):
            folders.create(
                self.spark,
                partitions.build_path(version_path, empty_partition, columns),
            )
        current_paths = self._partition_folders()
        new_paths = partitions.discover(self.spark, version_path, columns)
        self._add_partitions(
            {p: new_paths[p] for p in new_paths.keys() - current_paths}, columns
        )
        for partition in new_paths.keys() & current_paths:
            clause = (
                f"{partitions.to_sql_spec(partition, columns)} SET LOCATION :folder"
            )
            self.sql(
                f"ALTER TABLE IDENTIFIER(:table) {clause}", folder=new_paths[partition]
            )
        versions.commit(self.spark, version_path)

    def _add_partitions(
        self, locations: Mapping[Partition, str], columns: Sequence[str]
    ) -> None:
        clauses = (
            f"{partitions.to_sql_spec(partition, columns)} LOCATION {sql_literal(folder)}"
            for partition, folder in locations.items()
        )
        if locations:
            self.sql(
                f"ALTER TABLE IDENTIFIER(:table) ADD IF NOT EXISTS {' '.join(clauses)}"
            )

    def _partition_folders(self) -> dict[Partition, str]:
        storage = self.storage()
        columns = storage.partition_columns
        version_paths = (
            versions.list_committed(self.spark, self.home()) if columns else []
        )
        discovered = (
            partitions.discover(self.spark, path, columns)
            for path in [storage.location, *version_paths]
        )
        return {
            partition: folder
            for locations in discovered
            for partition, folder in locations.items()
        }

    def _files(self, subset: Collection[Partition] | None = None) -> DataFrame:
        if self.has_stream_log():
            return versions.list_data_files(self.spark, [self.storage().location])
        locations = self._partition_folders()
        target_partitions = locations if subset is None else locations.keys() & subset
        return versions.list_data_files(
            self.spark, map(locations.get, target_partitions)
        )

    def _measures(self) -> DataFrame:
        info = json.loads(
            self.sql("DESCRIBE EXTENDED IDENTIFIER(:table) AS JSON").first()[0]
        )
        created_at = lit(info["created_time"]).cast("timestamp")
        properties = lit(json.dumps(info.get("table_properties", {})))
        return self._files().agg(
            F.count("*").alias("numFiles"),
            zeroifnull(F.sum("length")).alias("sizeInBytes"),
            created_at.alias("createdAt"),
            greatest(created_at, F.max("modificationTime")).alias("lastModified"),
            lit(info.get("comment")).cast("string").alias("description"),
            from_json(properties, "map<string,string>").alias("properties"),
        )

    def _frame(
        self, data: DataFrame | Sequence, columns: Sequence[str] | None
    ) -> DataFrame:
        return (
            data
            if isinstance(data, DataFrame)
            else self.spark.createDataFrame(data, columns)
        )


def stream_log_path(location: str) -> str:
    """Return the path of the file sink's metadata log, which lists each micro-batch's files."""
    return folders.join(location, "_spark_metadata")


def _parse_describe_section(
    rows: list[tuple[str, str]], heading: str
) -> dict[str, str]:
    """Return the key-value pairs under ``heading`` in DESCRIBE output."""
    from_heading = itertools.dropwhile(lambda row: row[0] != heading, rows)
    section = itertools.takewhile(lambda row: row[0], from_heading)
    return {name: value for name, value in section if not name.startswith("# ")}
