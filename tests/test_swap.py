"""Test runs that fail, crash or stall during a table swap."""

import itertools
import time
from pathlib import Path

import pytest

from martwright import (
    publish_version,
    read_table,
    recover_catalog,
    replace_table,
    restore_previous,
)
from martwright.warehouse import catalog
from tests.faults import failing_at
from tests.support import rows

INITIAL_SQL = "SELECT * FROM VALUES (1, 'a'), (2, 'b') AS t(id, part)"
SAME_SCHEMA_SQL = "SELECT 3 AS id, 'c' AS part"
CHANGED_SCHEMA_SQL = "SELECT 'new' AS name, 0.5D AS share, 'a' AS part"


def test_replace_table_rolls_back_on_error_at_any_step(spark, table):
    old_rows = rows(replace_table(spark.sql(INITIAL_SQL), table))
    for step in itertools.count():
        with failing_at(step, OSError("made-up storage fault")) as failed_at:
            replace_table(spark.sql(CHANGED_SCHEMA_SQL), table)
        if not failed_at:
            break
        assert (
            rows(read_table(spark, table))
            == rows(spark.read.parquet(table.location))
            == old_rows
        )
    assert step > 6 and not any(Path(table.staging_folder).iterdir())
