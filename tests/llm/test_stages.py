import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, raise_error

from martwright.llm.stages import materialize_stage
from tests.made_up import write_rows
from tests.support import rows


def test_stage_is_recomputed_only_after_failure_or_input_change(spark, tmp_path):
    source_path = tmp_path / "numbers.parquet"
    calls = []

    def run_stage(result_expr):
        numbers_df = spark.read.parquet(str(source_path))

        def compute():
            calls.append(result_expr)
            return numbers_df.select(result_expr.cast("bigint").alias("result"))

        return rows(materialize_stage(compute, [numbers_df], str(tmp_path / "work")))

    # The second column shadows Spark's hidden file metadata column.
    schema = "n bigint, _metadata string"
    write_rows(source_path, schema, [(1, "mine")])
    with pytest.raises(PySparkException):
        run_stage(raise_error("made-up failure"))
    assert (
        run_stage(col("n") * 2) == run_stage(col("n") * 2) == [(2,)] and len(calls) == 2
    )
    write_rows(source_path, schema, [(3, "mine"), (4, None)])
    assert run_stage(col("n") * 2) == [(6,), (8,)] and len(calls) == 3
