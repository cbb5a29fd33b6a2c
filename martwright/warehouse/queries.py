"""Table management queries over the datasets in a data directory, each in a scratch datamart."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from martwright.functions.readings import MISSING_SENTINEL
from martwright.operators import inspection
from martwright.operators.select import SOURCE_VIEW, register_source, transform
from martwright.sources.datasets import load
from martwright.sources.local_rows import create_local_df
from martwright.warehouse import catalog, recovery
from martwright.warehouse.datamart import Datamart
from martwright.warehouse.health import get_column_health, get_datamart_health
from martwright.warehouse.scratch import make_scratch_datamart, make_scratch_table
from martwright.warehouse.write import create_table, replace_table, restore_previous

# Pre-aggregate by city, then by country, before the join.
COUNTRY_TOTALS_SELECT = """
    WITH per_city AS (
        SELECT country, city_id, count(*) AS n, count_if(avgtemperature = -99) AS missing
        FROM _src_ GROUP BY country, city_id
    ), per_country AS (
        SELECT country, sum(n) AS row_count, count(city_id) AS city_count,
               sum(missing) AS sentinel_rows
        FROM per_city GROUP BY country
    )
    SELECT country, country_code, row_count, city_count, sentinel_rows
    FROM per_country JOIN {countries} USING (country)
"""


def table_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the readings as a table and read it back by its qualified name."""
    table = make_scratch_table(spark, "readings")
    create_table(load(spark, data_dir, "city_temps"), table)
    return catalog.read_table(spark, table)


def count_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the readings as a table and count its rows."""
    return inspection.count_rows(table_scan(spark, data_dir))


def ctas_parquet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create a readings table, then show that creating it again is a no-op."""
    readings_df = load(spark, data_dir, "city_temps")
    table = make_scratch_table(spark, "readings")
    create_table(
        readings_df.select(
            "city_id", "obs_year", "obs_month", "obs_day", "avgtemperature"
        ),
        table,
    )
    return create_table(
        readings_df.filter(col("avgtemperature") == MISSING_SENTINEL), table
    )


def select_transform(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute country totals with SQL that joins the latest source view to a published table."""
    countries_table = make_scratch_table(spark, "countries")
    replace_table(load(spark, data_dir, "countries"), countries_table)
    register_source(load(spark, data_dir, "temp_feed"))
    register_source(load(spark, data_dir, "city_temps"))
    return transform(
        spark, COUNTRY_TOTALS_SELECT.format(countries=countries_table.sql_name)
    )


def create_database(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish to a new database, repeat the database creation, and report its tables' health."""
    mart = make_scratch_datamart(spark)
    replace_table(load(spark, data_dir, "city_temps"), mart.table("readings"))
    catalog.ensure_database(spark, mart.database)
    return get_datamart_health(spark, mart)


def drop_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report catalog and storage state after publishing a table and after each of two drops."""
    table = make_scratch_table(spark, "readings")

    def capture_state(stage: str) -> tuple[str, bool, int]:
        is_registered = table.name in catalog.list_table_names(spark, table.database)
        return stage, is_registered, spark.read.parquet(table.location).count()

    replace_table(load(spark, data_dir, "city_temps"), table)
    states = [capture_state("published")]
    for stage in ("dropped", "dropped_again"):
        catalog.drop_table(spark, table)
        states.append(capture_state(stage))
    return create_local_df(
        spark, states, "stage string, listed boolean, rows_in_folder bigint"
    )


def restore_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the readings, overwrite them with the wrong rows and schema, then roll back."""
    readings_df = load(spark, data_dir, "city_temps")
    table = make_scratch_table(spark, "readings")
    replace_table(readings_df, table)
    replace_table(
        readings_df.filter(col("avgtemperature") == MISSING_SENTINEL).select("city_id"),
        table,
    )
    restore_previous(spark, table)
    return catalog.read_table(spark, table)


def list_databases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create two databases, repeat both creations, and list them with their table counts."""
    raw_mart = make_scratch_datamart(spark, "listing_raw")
    make_scratch_datamart(spark, "listing_clean")
    replace_table(load(spark, data_dir, "countries"), raw_mart.table("countries"))
    for database in ("LISTING_RAW", "listing_clean"):
        catalog.ensure_database(spark, database)
    return catalog.count_tables(spark, prefix="listing_")


def list_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish two tables, refresh one, and list both along with the source view."""
    mart = make_scratch_datamart(spark, "weather_mart")
    register_source(load(spark, data_dir, "city_temps"))
    source_df = transform(spark)
    replace_table(source_df, mart.table("all_readings"))
    replace_table(
        inspection.drop_sentinel(source_df, "avgtemperature"),
        mart.table("valid_readings"),
    )
    replace_table(source_df, mart.table("all_readings"))
    tables_df = catalog.list_tables(spark, mart.database)
    return tables_df.filter(~col("isTemporary") | (col("tableName") == SOURCE_VIEW))


def recover_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish four tables, drop their catalog entries, and recover them from storage alone."""
    readings_df = load(spark, data_dir, "city_temps")
    mart = make_scratch_datamart(spark)
    valid_df = inspection.drop_sentinel(readings_df, "avgtemperature").select(
        "city_id", "avgtemperature"
    )
    for name, df in [
        ("all_readings", readings_df),
        ("valid_readings", readings_df),
        ("valid_readings", valid_df),
        ("no_readings", readings_df.filter(lit(False))),
        ("city_register", load(spark, data_dir, "cities")),
    ]:
        replace_table(df, mart.table(name))
    for name in catalog.list_table_names(spark, mart.database):
        catalog.drop_table(spark, mart.table(name))
    recovered_mart = Datamart(make_scratch_datamart(spark).database, mart.root)
    recovery.recover_catalog(spark, recovered_mart)
    return get_column_health(spark, recovered_mart)
