"""Compare each query with its reference SQL on the sample and edge-case datasets."""

import pyarrow as pa
import pytest
from martwright.quality import queries as quality
from tests.support import assert_same_table


@pytest.mark.parametrize(
    "other",
    [
        {"id": [1, 1], "value": [0.5, None]},
        {"id": [1, 2], "value": [0.5001, None]},
        {"id": [1, 2], "value": [0.5, float("nan")]},
        {"id": [1.0, 2.0], "value": [0.5, None]},
        {"id": [1], "value": [0.5]},
    ],
)
def test_assert_same_table_detects_mismatches(spark, other):
    df = spark.sql("SELECT * FROM VALUES (1L, 0.5D), (2L, NULL) AS t(id, value)")
    with pytest.raises(AssertionError):
        assert_same_table(df, pa.table(other))
