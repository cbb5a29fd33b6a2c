import json

import pytest

from martwright import NotAQueryError, register_source, replace_table, transform
from martwright.operators.select import select_from
from martwright.plans import selects
from martwright.sources.local_rows import create_local_df
from tests.support import rows


@pytest.mark.parametrize(
    "text",
    [
        "SELECT max(id) FROM _src_ ;\n",
        "SELECT max(id) FROM _src_ -- the last one",
        "SELECT max(id) FROM _src_; -- nightly; at two\n/* or later */",
        "SELECT length('; --') - 2; -- in a string",
        "WITH top AS (SELECT max(id) FROM _src_) SELECT * FROM top",
        "SELECT id FROM _src_ ORDER BY id DESC LIMIT 1",
        "TABLE _src_ EXCEPT VALUES (0), (1)",
        "SELECT DISTINCT count(*) OVER () FROM _src_ a JOIN _src_ b ON a.id = b.id + 1",
        "SELECT length('{}') WHERE ';' = ';'",
    ],
)
def test_select_from_accepts_valid_queries(spark, text):
    assert rows(select_from(spark.range(3), text)) == [(2,)]


def test_non_query_statements_are_rejected_before_execution(spark, table):
    replace_table(spark.range(3), table)
    # Simulated SQL injection attempts.
    for statement in [
        f"DROP TABLE {table}",
        f"INSERT INTO {table} VALUES (9)",
        f"WITH x AS (SELECT 9) INSERT INTO {table} TABLE x",
        f"FROM {table} INSERT INTO {table} SELECT id",
        f"SELECT 1); DROP TABLE {table}; --",
        "SELECT 1) UNION ALL (SELECT 9",
        "SET spark.sql.shuffle.partitions=1",
        "",
    ]:
        with pytest.raises(NotAQueryError):
            transform(spark, statement)
    assert spark.table(str(table)).count() == 3


def test_result_keeps_original_source_after_view_is_replaced(spark, table):
    register_source(spark.range(3))
    original_df = transform(spark)
    register_source(spark.range(10))
    assert (replace_table(original_df, table).count(), transform(spark).count()) == (
        3,
        10,
    )


def test_json_field_is_extracted_only_if_valid_integer(spark):
    def parse_expected(text):
        def reject_constant(constant):
            raise ValueError(constant)

        try:
            value = json.loads(text, parse_constant=reject_constant).get("k")
        except (AttributeError, TypeError, ValueError):
            return None
        return value if type(value) is int and -(2**63) <= value < 2**63 else None

    # Synthetic JSON documents, many of them deliberately malformed.
    values = ["1", "-0", "1.0", "1e2", '"1"', "01", "null", "true", "[1]", '{"k": 3}']
    values += [
        str(2**63 - 1),
        str(2**63),
        '1, "k": "2"',
        '"2", "k": 3',
        '1, "a": NaN',
        "1,",
    ]
    values += ['4, "k": {"b": 1, "b": 2}', '1, "a": {"k": 2, "k": 3}', '1, "a": "x\ny"']
    docs = [f'{{"k": {value}}}' for value in values]
    docs += [
        None,
        "",
        "7",
        '{"K": 1}',
        "{'k': 1}",
        '[{"k": 1}]',
        '{"k": 1',
        ' {"\\u006b":\n5} ',
    ]
    docs += [
        '{"k": 1} x',
        '{"k": 1}{"k": 2}',
        '{"k": 1},{"k": 2}',
        '{"k": 1}]',
        '{"k": 1},{}]',
    ]
    source_df = create_local_df(spark, enumerate(docs), "n int, props string")
    result_df = select_from(
        source_df, selects.build_json_integer_sql(["n", "props"], "props", "k")
    )
    assert rows(result_df) == [
        (n, text, parse_expected(text)) for n, text in enumerate(docs)
    ]
