"""Request parameters for the publishing job."""

from collections.abc import Mapping
from dataclasses import KW_ONLY, dataclass, field
from datetime import datetime

from martwright.functions.names import validate_name
from martwright.warehouse.datamart import Table, build_storage_uri

REQUIRED_FIELDS = ("src", "bucket", "datamart_folder", "database", "table", "select")


@dataclass(frozen=True)
class PublishRequest:
    """A request to run ``select`` on the CSV files at ``src`` and publish it as ``database.table``.

    Output is written to ``bucket/datamart_folder/table``, and the query reads the CSV data through
    the ``_src_`` view. Blank required parameters and unsafe names are rejected on construction.

    Attributes:
        schema: The source schema as a DDL string. Providing it skips schema inference.
        csv_options: Options for Spark's CSV reader, such as ``RFC_4180``.
        wall_clock: Infer timestamps without a time zone as ``timestamp_ntz``.
        partition_by: The result column to partition by, with one subdirectory per value.
        versioned: Write directly to a final location under the table's directory, moving no files.
            This suits concurrent runs and long queries during a refresh. Tables on an object
            store are always versioned, and a versioned table stays versioned.
        scheduled_at: Determines precedence among versioned runs: the latest becomes current.
            If equal or unset, the run that started last takes precedence.
    """

    src: str
    bucket: str
    datamart_folder: str
    database: str
    table: str
    select: str
    _: KW_ONLY
    schema: str | None = None
    csv_options: Mapping[str, str] = field(default_factory=dict)
    wall_clock: bool = False
    partition_by: str | None = None
    versioned: bool = False
    scheduled_at: datetime | None = None

    def __post_init__(self) -> None:
        if missing := [
            name for name in REQUIRED_FIELDS if not (getattr(self, name) or "").strip()
        ]:
            raise ValueError(f"Missing parameters: {', '.join(missing)}")
        validate_name(self.database, "database")
        validate_name(self.table, "table")

    @property
    def target(self) -> Table:
        """The table to publish."""
        return Table(
            self.database,
            self.table,
            build_storage_uri(self.bucket, self.datamart_folder),
        )
