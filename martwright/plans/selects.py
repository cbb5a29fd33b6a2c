"""Predefined SQL queries for the publishing job's ``select`` parameter.

The queries cast their inputs because the inferred schema depends on the data: a column of small
IDs is inferred as ``int``, and an all-null column as ``string``.
"""

from martwright.functions.dates import MIN_YEAR, MAX_YEAR
from martwright.functions.names import quote_name, quote_sql_string
from martwright.functions.readings import MISSING_SENTINEL

# Temperature export rows with a city ID and a valid date; ``valid`` flags a usable temperature.
# ``make_date`` raises on invalid dates, so its arguments are range-checked first.
_DATED_READINGS_CTE = f"""
    typed AS (
        SELECT bigint(city_id) AS city_id, int(obs_year) AS y, int(obs_month) AS m,
               int(obs_day) AS obs_day, double(avgtemperature) AS avgtemperature
        FROM _src_
    ), in_months AS (
        SELECT *, CASE WHEN y BETWEEN {MIN_YEAR} AND {MAX_YEAR} AND m BETWEEN 1 AND 12
                       THEN make_date(y, m, 1) END AS month_start
        FROM typed
    ), dated AS (
        SELECT city_id, month_start, obs_day, avgtemperature,
               abs(avgtemperature) < double('inf') AND avgtemperature != {MISSING_SENTINEL} AS valid
        FROM in_months
        WHERE city_id IS NOT NULL AND obs_day BETWEEN 1 AND day(last_day(month_start))
    )
"""

# All columns of the rows whose temperature is neither null nor the sentinel value.
NOT_MISSING = f"SELECT * FROM _src_ WHERE try_cast(avgtemperature AS double) != {MISSING_SENTINEL}"

# An empty result with the source schema.
NO_ROWS = "SELECT * FROM _src_ WHERE false"

# Distinct non-null city IDs in the export.
REPORTING_CITIES = "SELECT DISTINCT city_id FROM _src_ WHERE city_id IS NOT NULL"

# City ID and temperature of the non-missing readings.
CITY_AND_TEMPERATURE = f"SELECT city_id, avgtemperature FROM ({NOT_MISSING})"

# Feed message payloads, without delivery metadata.
MESSAGE_CONTENTS = "SELECT message_id, city_id, obs_date, avgtemperature FROM _src_"

# Feed message payloads, excluding withdrawals.
ACTIVE_MESSAGES = f"{MESSAGE_CONTENTS} WHERE boolean(withdrawn) IS NOT TRUE"

# Valid readings in degrees Celsius, with a single date column.
CELSIUS_READINGS = f"""
    WITH {_DATED_READINGS_CTE}
    SELECT city_id, date_add(month_start, obs_day - 1) AS obs_date,
           (avgtemperature - 32) * 5 / 9 AS temp_c
    FROM dated WHERE valid
"""

# One row per city and month, with its readings as an array and its row counts as a map.
CITY_MONTHS = f"""
    WITH {_DATED_READINGS_CTE}
    SELECT city_id, month_start,
           sort_array(collect_list(struct(obs_day, avgtemperature)) FILTER (WHERE valid))
               AS readings,
           try_cast(min(avgtemperature) FILTER (WHERE valid) AS decimal(9, 1)) AS lowest,
           map('valid', count_if(valid), 'missing', count_if(valid IS NOT TRUE)) AS row_counts
    FROM dated GROUP BY city_id, month_start
"""

# Session-scoped SQL UDF required by the query from ``build_folder_activity_sql``.
IS_DATA_LINE_FUNCTION = """
    CREATE OR REPLACE TEMPORARY FUNCTION is_data_line(line_no BIGINT, line_text STRING)
    RETURNS BOOLEAN RETURN line_no != 1 AND ltrim(coalesce(line_text, '')) != ''
"""


def build_folder_activity_sql(files_table: str) -> str:
    """Build a query counting files, empty files, new rows and cumulative rows per folder and day.

    The source holds the uploaded files' lines, and ``files_table`` names the file listing table.
    """
    return f"""
        WITH filled AS (
            SELECT bigint(file_id) AS file_id,
                   count_if(is_data_line(bigint(line_no), string(line_text))) AS data_rows
            FROM _src_ GROUP BY 1
        ), files AS (
            SELECT bigint(file_id) AS file_id, string(src_folder) AS src_folder,
                   date(arrived_at) AS arrived_on
            FROM {files_table}
        ), sizes AS (
            SELECT file_id, data_rows FROM filled
            UNION ALL
            SELECT file_id, 0 FROM (SELECT file_id FROM files EXCEPT SELECT file_id FROM filled)
        )
        SELECT src_folder, arrived_on, count(*) AS file_count,
               count_if(data_rows = 0) AS empty_files, sum(data_rows) AS new_rows,
               sum(sum(data_rows)) OVER (PARTITION BY src_folder ORDER BY arrived_on) AS rows_so_far
        FROM files JOIN sizes USING (file_id) GROUP BY src_folder, arrived_on
    """


def build_json_integer_sql(columns: list[str], json_column: str, json_key: str) -> str:
    """Build a query selecting ``columns`` plus a top-level JSON field as a ``bigint`` column.

    The new column is null unless the input is exactly one well-formed object in which the last
    value for ``json_key`` is an integer written without quotes, fraction or exponent.
    """
    json_expr = f"string({quote_name(json_column)})"
    quoted_key = quote_name(json_key)
    strict_options = (
        "map('allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false')"
    )
    # The parser ignores trailing content, so wrap the input in an array followed by an object with
    # its checksum. That object is the second element only if the input is exactly one JSON value.
    checksum_json = (
        f"to_json(named_struct({quote_sql_string(json_key)}, md5({json_expr})))"
    )
    # Parsing as a string keeps the last duplicate key; parsing as a variant tells 7 from "7".
    string_schema = quote_sql_string(f"array<struct<{quoted_key}: string>>")
    variant_schema = quote_sql_string(f"{quoted_key} variant")
    select_list = ", ".join(map(quote_name, columns))
    return f"""
        WITH parsed AS (
            SELECT {select_list}, md5({json_expr}) AS _checksum,
                   from_json('[' || {json_expr} || ',' || {checksum_json} || ']', {string_schema}, {strict_options}) AS _pair,
                   from_json({json_expr}, {variant_schema}, {strict_options}).{quoted_key} AS _member
            FROM _src_
        )
        SELECT {select_list},
               CASE WHEN get(_pair, 1).{quoted_key} = _checksum AND schema_of_variant(_member) = 'BIGINT'
                    THEN try_cast(get(_pair, 0).{quoted_key} AS bigint) END AS {quoted_key}
        FROM parsed
    """
