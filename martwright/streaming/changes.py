"""Append-only, merge-on-read tables, where the cost of writing a batch depends only on its size.

Each micro-batch appends its summary to the changelog table ``<name>_changes``, regardless of which
existing rows it updates. The published table is a view that merges the changelog. Run
:func:`compact_changes` periodically to materialize the merged result and keep reads cheap; it is
safe to run while the stream is active.

A replayed batch appends the same rows with the same batch ID, and the view deduplicates them.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from martwright.warehouse import catalog
from martwright.warehouse.compaction import ROWS_PER_FILE, rewrite
from martwright.warehouse.datamart import Table
from martwright.warehouse.swap import changing

# View property that stores the merge query, so compaction needs only the view's name.
_MERGE_QUERY_PROPERTY = "martwright.fold"


@dataclass(frozen=True)
class MergeSpec:
    """Rules for merging a changelog into a table.

    Attributes:
        fold: SQL query that reduces ``{changes}`` to the fewest equivalent rows, with the same
            columns.
        is_shown: SQL predicate that merged rows must satisfy to appear in the view.
    """

    fold: str
    is_shown: str = "true"


def get_changelog_table(table: Table) -> Table:
    """Return the external changelog table that backs a stream's view."""
    return table.companion("changes")


def append_changes(
    df: DataFrame, batch_id: int, table: Table, merge_spec: MergeSpec
) -> None:
    """Append one batch to the changelog without listing, reading or rewriting existing data."""
    spark = df.sparkSession
    changelog = get_changelog_table(table)
    batch_df = df.withColumn("batch", lit(batch_id).cast("bigint"))
    with changing(spark, changelog) as transaction:
        entry = catalog.build_entry(batch_df, transaction.folder())
        if catalog.get_entry(spark, changelog) not in (None, entry):
            raise catalog.ForeignTableError(
                f"{changelog} has other columns or another folder"
            )
        batch_df.write.parquet(entry.location, mode="append")
        catalog.point(spark, changelog, entry)
    view_sql = f"SELECT * FROM ({_build_merge_sql(merge_spec.fold, changelog)}) WHERE {merge_spec.is_shown}"
    catalog.define_view(
        spark, table, view_sql, {_MERGE_QUERY_PROPERTY: merge_spec.fold}
    )


def is_changelog_view(spark: SparkSession, table: Table) -> bool:
    """Return whether ``table`` is a view over a changelog."""
    return _MERGE_QUERY_PROPERTY in catalog.get_view_properties(spark, table)


def compact_changes(
    spark: SparkSession, table: Table, rows_per_file: int = ROWS_PER_FILE
) -> None:
    """Compact the changelog into a new table version without changing the view's results."""
    merge_query = catalog.get_view_properties(spark, table)[_MERGE_QUERY_PROPERTY]
    changelog = get_changelog_table(table)
    with changing(spark, changelog) as transaction:
        latest_batch_id = (
            catalog.read_table(spark, changelog).agg(F.max("batch")).first()[0] or 0
        )
        # The latest batch may still be replayed, so its rows must stay intact for deduplication.
        merged = spark.sql(
            _build_merge_sql(merge_query, changelog, f"batch < {latest_batch_id}")
        )
        latest_batch = spark.table(changelog.sql_name).filter(
            col("batch") == latest_batch_id
        )
        compacted = merged.withColumn("batch", lit(latest_batch_id - 1)).unionByName(
            latest_batch
        )
        rewrite(transaction, changelog, compacted, rows_per_file)


def _build_merge_sql(
    merge_query: str, changelog: Table, condition: str = "true"
) -> str:
    return merge_query.format(
        changes=f"(SELECT DISTINCT * FROM {changelog.sql_name} WHERE {condition})"
    )
