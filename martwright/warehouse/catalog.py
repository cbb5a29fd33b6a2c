"""Read and update the session catalog. Nothing in this module modifies a table's data files."""

import json
from collections.abc import Mapping
from dataclasses import dataclass, replace
from itertools import takewhile
from urllib.parse import unquote

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructField, StructType

from martwright.functions.names import validate_name, quote_name, quote_sql_string
from martwright.session import create_isolated_session
from martwright.sources.filesystem import FileSystem
from martwright.sources.local_rows import create_local_df
from martwright.warehouse.datamart import VERSIONS, Table, generate_unique_name

PARQUET = "parquet"

# Table property that identifies views created by this library.
_VIEW_MARKER_PROPERTY = "martwright.view"
# Maps the DESCRIBE keys for a Hive table's SerDe and format classes to their OPTIONS names.
_HIVE_CLASSES = {
    "serde_library": "serde",
    "input_format": "inputFormat",
    "output_format": "outputFormat",
}


class ForeignTableError(RuntimeError):
    """The name belongs to a table or view that this library must not replace or drop."""


@dataclass(frozen=True)
class Entry:
    """Catalog metadata for an external table.

    ``using`` holds the file format, options and bucketing spec in ``CREATE TABLE`` syntax.
    """

    location: str
    columns: str
    partition_by: list[str]
    using: str = PARQUET

    def at(self, location: str) -> "Entry":
        """Return a copy of this entry with the given location."""
        return replace(self, location=location)

    def moved(self, source: str, destination: str) -> "Entry":
        """Return the entry after a folder move, unchanged if its location is outside ``source``."""
        if f"{self.location}/".startswith(f"{source}/"):
            return self.at(destination + self.location.removeprefix(source))
        return self


def build_entry(df: DataFrame, folder: str, partition_by: str | None = None) -> Entry:
    """Build the catalog entry for a Parquet table in ``folder`` with the schema of ``df``."""
    location = FileSystem(df.sparkSession, folder).qualified(folder)
    return Entry(
        location, _format_column_ddl(df.schema), [partition_by] if partition_by else []
    )


def is_in_memory(spark: SparkSession) -> bool:
    """Return whether Spark uses its in-memory catalog rather than a persistent metastore."""
    return spark.conf.get("spark.sql.catalogImplementation") == "in-memory"


def ensure_database(
    spark: SparkSession, database: str, location: str | None = None
) -> None:
    """Create a database if it does not exist. Names are case-insensitive."""
    name = quote_name(validate_name(database, "database"))
    location_clause = f" LOCATION {quote_sql_string(location)}" if location else ""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {name}{location_clause}")


def list_databases(spark: SparkSession) -> DataFrame:
    """List the catalog's databases in a ``namespace`` column."""
    return spark.sql("SHOW DATABASES")


def list_tables(spark: SparkSession, database: str) -> DataFrame:
    """List a database's tables and the session's temporary views.

    The result has the columns ``namespace``, ``tableName`` and ``isTemporary``.
    """
    return spark.sql(
        f"SHOW TABLES IN {quote_name(validate_name(database, 'database'))}"
    )


def list_table_names(spark: SparkSession, database: str) -> list[str]:
    """Return a database's sorted table names, excluding permanent and temporary views."""

    def collect_permanent_names(listing_df: DataFrame) -> set[str]:
        return {
            name for _, name, is_temporary in listing_df.collect() if not is_temporary
        }

    permanent_names = collect_permanent_names(list_tables(spark, database))
    return sorted(
        permanent_names
        - collect_permanent_names(spark.sql(f"SHOW VIEWS IN {quote_name(database)}"))
    )


def count_tables(spark: SparkSession, prefix: str = "") -> DataFrame:
    """Return ``namespace`` and ``table_count`` for databases whose names start with ``prefix``."""
    names = [row.namespace.lower() for row in list_databases(spark).collect()]
    counts = [
        (name, len(list_table_names(spark, name)))
        for name in names
        if name.startswith(prefix)
    ]
    return create_local_df(spark, counts, "namespace string, table_count bigint")


def describe_table(spark: SparkSession, table: Table) -> DataFrame:
    """Look up each column's ``col_no``, ``col_name``, ``data_type`` and ``comment``."""
    rows = spark.sql(f"DESCRIBE TABLE {table.sql_name}").collect()
    # Other sections may follow the columns; their header rows have an empty data type.
    columns = takewhile(lambda row: row.data_type, rows)
    numbered_columns = [
        (col_no, *column) for col_no, column in enumerate(columns, start=1)
    ]
    schema = "col_no int, col_name string, data_type string, comment string"
    return create_local_df(spark, numbered_columns, schema)


def table_exists(spark: SparkSession, table: Table) -> bool:
    """Return whether a table or view with this name exists in the catalog."""
    return spark.catalog.tableExists(table.sql_name)


def read_table(spark: SparkSession, table: Table) -> DataFrame:
    """Read a table by its qualified name, invalidating the cached file listing first."""
    invalidate_file_cache(spark, table)
    return spark.table(table.sql_name)


def invalidate_file_cache(spark: SparkSession, table: Table) -> None:
    """Invalidate a table's cached file listing. ``REFRESH TABLE`` would list the files twice."""
    _get_session_catalog(spark).invalidateCachedTable(
        _get_table_identifier(spark, table)
    )


def find_table(spark: SparkSession, database: str, name: str) -> Table:
    """Look up an external table by name, deriving its root folder from its catalog location."""
    entry = get_entry(spark, Table(database, name, "/"))
    if entry is None:
        raise LookupError(f"There is no table {database}.{name}")
    root, _, folder = entry.location.split(f"/{VERSIONS}/")[0].rpartition("/")
    # Catalog names are case-insensitive, but storage paths are case-sensitive.
    return Table(database, folder if folder.lower() == name.lower() else name, root)


def drop_table(spark: SparkSession, table: Table) -> None:
    """Drop an external table of any format, or a stream's view, without deleting any files.

    Managed tables are rejected, since dropping one would delete its files.
    """
    if get_view_properties(spark, table):
        spark.sql(f"DROP VIEW IF EXISTS {table.sql_name}")
    elif get_entry(spark, table):
        spark.sql(f"DROP TABLE IF EXISTS {table.sql_name}")


def get_entry(spark: SparkSession, table: Table) -> Entry | None:
    """Return the table's catalog entry, or None if it does not exist.

    Raises :class:`ForeignTableError` if the name belongs to anything but an external table.
    """
    details = _describe_table(spark, table)
    if not details:
        return None
    if details["type"] != "EXTERNAL":
        raise ForeignTableError(f"{table} exists and is not an external table")
    schema = StructType.fromJson(
        json.loads(_get_table_metadata(spark, table).schema().json())
    )
    partition_by = details.get("partition_columns", [])
    return Entry(
        details["location"],
        _format_column_ddl(schema),
        partition_by,
        _build_using_clause(details),
    )


def point(spark: SparkSession, table: Table, entry: Entry) -> None:
    """Create or update a table to match ``entry``. Readers see all old rows or all new rows.

    If only the location changes, comments and properties are preserved. A Hive metastore cannot
    replace a definition atomically, so any other change makes the table briefly unavailable there.
    """
    current_entry = get_entry(spark, table)
    if current_entry is None:
        _create(spark, table, entry)
    elif current_entry.at(entry.location) != entry:
        _replace_table_definition(spark, table, entry)
    elif current_entry != entry:
        if entry.partition_by:
            _apply_table_metadata(spark, table, _get_table_metadata(spark, table))
        spark.sql(
            f"ALTER TABLE {table.sql_name} SET LOCATION {quote_sql_string(entry.location)}"
        )
    invalidate_file_cache(spark, table)


def register(spark: SparkSession, table: Table, entry: Entry) -> None:
    """Apply ``entry`` with :func:`point`, then sync partitions and refresh the session cache."""
    point(spark, table, entry)
    # REPAIR TABLE opens every partition, so only run it when folders were added or removed.
    if entry.partition_by and not _knows_all_partitions(spark, table, entry):
        spark.sql(f"REPAIR TABLE {table.sql_name} SYNC PARTITIONS")
    spark.catalog.refreshTable(table.sql_name)


def define_view(
    spark: SparkSession,
    table: Table,
    select: str,
    properties: Mapping[str, str] | None = None,
) -> None:
    """Create or replace a view, unless it already exists with the same query."""
    current_properties = get_view_properties(spark, table)
    if not current_properties and table_exists(spark, table):
        raise ForeignTableError(f"{table} exists and is not a view of this library")
    if current_properties.get(_VIEW_MARKER_PROPERTY) != select:
        properties_sql = _format_properties(
            {_VIEW_MARKER_PROPERTY: select, **(properties or {})}
        )
        spark.sql(
            f"CREATE OR REPLACE VIEW {table.sql_name} TBLPROPERTIES ({properties_sql}) AS {select}"
        )


def get_view_properties(spark: SparkSession, table: Table) -> dict[str, str]:
    """Return the properties of a view created by :func:`define_view`, otherwise an empty dict."""
    properties = _describe_table(spark, table).get("table_properties", {})
    return properties if _VIEW_MARKER_PROPERTY in properties else {}


def list_partition_folders(spark: SparkSession, location: str) -> dict[str, str]:
    """Map each partition value under ``location`` to its folder name."""
    names = FileSystem(spark, location).names_in(location, "*=*")
    return {unquote(name.partition("=")[2]): name for name in names}


def _create(spark: SparkSession, table: Table, entry: Entry) -> None:
    ensure_database(spark, table.database)
    using_clause = entry.using
    if entry.partition_by:
        using_clause += f" PARTITIONED BY ({_format_column_names(entry.partition_by)})"
        # Use partition discovery until partitions are registered, or the table would read as empty.
        spark = create_isolated_session(
            spark, {"spark.sql.hive.manageFilesourcePartitions": "false"}
        )
    spark.sql(
        f"CREATE TABLE {table.sql_name} ({entry.columns}) "
        f"USING {using_clause} LOCATION {quote_sql_string(entry.location)}"
    )


def _replace_table_definition(spark: SparkSession, table: Table, entry: Entry) -> None:
    """Replace a table's definition, atomically if the catalog is in-memory.

    SQL cannot do this in one step, so with a metastore the table is dropped and recreated.
    """
    if is_in_memory(spark):
        temp_table = table.companion(generate_unique_name("draft"))
        _create(spark, temp_table, entry)
        definition = _get_table_metadata(spark, temp_table)
        spark.sql(f"DROP TABLE {temp_table.sql_name}")
        _apply_table_metadata(spark, table, definition)
    else:
        drop_table(spark, table)
        _create(spark, table, entry)


def _apply_table_metadata(
    spark: SparkSession, table: Table, definition: JavaObject
) -> None:
    """Apply a table definition, switching from catalog partitions to partition discovery."""
    session_catalog = _get_session_catalog(spark)
    identifier = _get_table_identifier(spark, table)
    field_indices = range(definition.productArity())
    fields = {
        definition.productElementName(i): definition.productElement(i)
        for i in field_indices
    }
    fields |= {"identifier": identifier, "tracksPartitionsInCatalog": False}
    session_catalog.alterTable(definition.copy(*fields.values()))
    external_catalog = session_catalog.externalCatalog()
    table_key = (identifier.database().get(), identifier.table())
    stale_partitions = external_catalog.listPartitions(
        *table_key, spark._jvm.scala.Option.empty()
    ).toIndexedSeq()
    if specs := [
        stale_partitions.apply(i).spec() for i in range(stale_partitions.size())
    ]:
        ignore_if_absent = True
        purge = False
        retain_data = True
        specs_seq = spark._jvm.PythonUtils.toSeq(specs)
        external_catalog.dropPartitions(
            *table_key, specs_seq, ignore_if_absent, purge, retain_data
        )


def _get_table_metadata(spark: SparkSession, table: Table) -> JavaObject:
    return _get_session_catalog(spark).getTableRawMetadata(
        _get_table_identifier(spark, table)
    )


def _knows_all_partitions(spark: SparkSession, table: Table, entry: Entry) -> bool:
    if _describe_table(spark, table).get("partition_provider") != "Catalog":
        return False
    catalog_partitions = {
        name for (name,) in spark.sql(f"SHOW PARTITIONS {table.sql_name}").collect()
    }
    return catalog_partitions == set(
        list_partition_folders(spark, entry.location).values()
    )


def _build_using_clause(details: dict) -> str:
    using_clause, options = details["provider"].lower(), details.get(
        "storage_properties", {}
    )
    if using_clause == "hive":
        options |= {
            option: details[key]
            for key, option in _HIVE_CLASSES.items()
            if key in details
        }
    # Ignore serialization.format, which a Hive metastore adds to every table.
    if options := {
        key: value for key, value in options.items() if key != "serialization.format"
    }:
        using_clause += f" OPTIONS ({_format_properties(options)})"
    if "num_buckets" in details:
        bucket_columns = _format_column_names(details["bucket_columns"])
        using_clause += (
            f" CLUSTERED BY ({bucket_columns}) INTO {details['num_buckets']} BUCKETS"
        )
    return using_clause


def _describe_table(spark: SparkSession, table: Table) -> dict:
    if not table_exists(spark, table):
        return {}
    (row,) = spark.sql(f"DESCRIBE TABLE EXTENDED {table.sql_name} AS JSON").collect()
    return json.loads(row[0])


def _get_session_catalog(spark: SparkSession) -> JavaObject:
    return spark._jsparkSession.sessionState().catalog()


def _get_table_identifier(spark: SparkSession, table: Table) -> JavaObject:
    identifier = (
        spark._jsparkSession.sessionState()
        .sqlParser()
        .parseTableIdentifier(table.sql_name)
    )
    return _get_session_catalog(spark).qualifyIdentifier(identifier)


def _format_column_ddl(schema: StructType) -> str:
    """Format column names and types as DDL. Parquet columns are always nullable."""
    plain_schema = StructType(
        [StructField(field.name, field.dataType) for field in schema]
    )
    return plain_schema.toNullable().toDDL()


def _format_column_names(columns: list[str]) -> str:
    return ", ".join(map(quote_name, columns))


def _format_properties(properties: Mapping[str, str]) -> str:
    return ", ".join(
        f"{quote_sql_string(key)} = {quote_sql_string(properties[key])}"
        for key in sorted(properties)
    )
