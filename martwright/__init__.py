"""Publish CSV files as external Parquet tables, and validate and analyse their data."""

import sys

from pyspark import cloudpickle

from martwright.operators.inspection import count_rows, drop_sentinel, lowest, preview
from martwright.operators.ordering import number_rows, sort_by
from martwright.operators.select import (
    SELECT_ALL,
    NotAQueryError,
    register_source,
    transform,
)
from martwright.plans.datamart import DatamartReport, build_datamart
from martwright.plans.explore import explore_csv
from martwright.plans.publish import (
    ParsedSources,
    PublishReport,
    publish_all,
    publish_csv,
)
from martwright.plans.request import PublishRequest
from martwright.sources.csv_files import (
    RFC_4180,
    RFC_4180_MULTILINE,
    InferredTypes,
    read_csv,
    write_csv,
)
from martwright.warehouse.catalog import (
    ForeignTableError,
    describe_table,
    drop_table,
    ensure_database,
    list_databases,
    list_tables,
    read_table,
)
from martwright.warehouse.compaction import compact_table
from martwright.warehouse.datamart import Datamart, Table
from martwright.warehouse.merge import merge_rows
from martwright.warehouse.recovery import recover_catalog
from martwright.warehouse.write import (
    create_table,
    publish_version,
    replace_table,
    restore_previous,
)

# Pickle by value so the few functions that run in Python workers are serialized with their tasks
# and executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

__all__ = [
    "RFC_4180",
    "RFC_4180_MULTILINE",
    "SELECT_ALL",
    "Datamart",
    "DatamartReport",
    "ForeignTableError",
    "InferredTypes",
    "NotAQueryError",
    "ParsedSources",
    "PublishReport",
    "PublishRequest",
    "Table",
    "build_datamart",
    "compact_table",
    "count_rows",
    "create_table",
    "describe_table",
    "drop_sentinel",
    "drop_table",
    "ensure_database",
    "explore_csv",
    "list_databases",
    "list_tables",
    "lowest",
    "merge_rows",
    "number_rows",
    "preview",
    "publish_all",
    "publish_csv",
    "publish_version",
    "read_csv",
    "read_table",
    "recover_catalog",
    "register_source",
    "replace_table",
    "restore_previous",
    "sort_by",
    "transform",
    "write_csv",
]
