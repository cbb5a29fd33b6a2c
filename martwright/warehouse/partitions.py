"""Read and overwrite selected partitions of a table partitioned by a single column.

Partitions are identified by their values as strings. There is one value per folder, so lists of
partition values are small enough to collect to the driver.
"""

from collections.abc import Collection

from pyspark.sql import DataFrame

from martwright.functions.names import named
from martwright.sources.filesystem import FileSystem
from martwright.warehouse import catalog
from martwright.warehouse.datamart import Table
from martwright.warehouse.staging import staged_files
from martwright.warehouse.swap import changing, resolve_committed_folder
from martwright.warehouse.write import replace_table


def get_partition_values(df: DataFrame, partition_by: str) -> list[str]:
    """Return the sorted, distinct values of the partition column, which must not contain nulls."""
    values = [
        value
        for (value,) in df.select(named(partition_by).cast("string"))
        .distinct()
        .collect()
    ]
    if None in values:
        raise ValueError(f"The partition column {partition_by} holds nulls")
    return sorted(values)


def read_partitions(
    table: Table, partition_values: Collection[str], like: DataFrame
) -> DataFrame:
    """Read the given partitions with the schema of ``like``. A missing table yields no rows.

    Files are listed only for the requested partitions. Their folders are resolved without the
    catalog, so a table whose catalog entry was dropped loses no rows on its next update.
    """
    base_path = resolve_committed_folder(like.sparkSession, table)
    partition_folders = catalog.list_partition_folders(like.sparkSession, base_path)
    paths = [
        f"{base_path}/{partition_folders[value]}"
        for value in partition_values
        if value in partition_folders
    ]
    if not paths:
        return like.limit(0)
    reader = like.sparkSession.read.schema(like.schema).option("basePath", base_path)
    return reader.parquet(*paths).select(*map(named, like.columns))


def replace_partitions(
    df: DataFrame, table: Table, partition_by: str, partition_values: Collection[str]
) -> DataFrame:
    """Overwrite only the given partitions with ``df`` and return the updated table.

    A partition in ``partition_values`` is removed if ``df`` has no rows for it. ``df`` may add new
    partitions, and the table is created if it does not exist.
    """
    spark = df.sparkSession
    base_path = resolve_committed_folder(spark, table)
    current_entry = catalog.get_entry(spark, table)
    if current_entry is None and not FileSystem(spark, base_path).exists(base_path):
        return replace_table(df, table, partition_by)
    with staged_files(df, table, partition_by) as staged_entry:
        if current_entry not in (
            None,
            staged_entry.at(FileSystem(spark, base_path).qualified(base_path)),
        ):
            raise ValueError(
                f"The new rows do not have the columns and partitioning of {table}"
            )
        old_folders, new_folders = (
            catalog.list_partition_folders(spark, path)
            for path in (base_path, staged_entry.location)
        )
        if conflicting_partitions := (new_folders.keys() & old_folders.keys()) - set(
            partition_values
        ):
            raise ValueError(
                f"The new rows reach into other partitions: {sorted(conflicting_partitions)}"
            )
        with changing(spark, table) as transaction:
            transaction.swap_parts(
                staged_entry,
                {
                    *new_folders.values(),
                    *(
                        old_folders[value]
                        for value in partition_values
                        if value in old_folders
                    ),
                },
            )
    return catalog.read_table(spark, table)
