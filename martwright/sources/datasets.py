"""Read and write Parquet datasets stored at ``<data_dir>/<name>.parquet``."""

from pyspark.sql import DataFrame, SparkSession

# The daily temperature export, in degrees Fahrenheit.
CITY_TEMPS_SCHEMA = (
    "city_id bigint, world_region string, country string, state_name string, city string, "
    "obs_month int, obs_day int, obs_year int, avgtemperature double"
)
# Raw CSV exports, one row per line.
TEMP_LINES_SCHEMA = "export_id bigint, line_no bigint, line_text string"
# Change feed messages that report, correct or withdraw one city's reading for one day.
TEMP_FEED_SCHEMA = (
    "message_id bigint, city_id bigint, obs_date date, avgtemperature double, withdrawn boolean, "
    "sent_at timestamp_ntz, received_at timestamp_ntz"
)


def load(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a dataset, which may be a single file or a directory of files."""
    return spark.read.parquet(_path(data_dir, name))


def save(df: DataFrame, data_dir: str, name: str) -> None:
    """Write a new dataset to ``data_dir``. Fails without overwriting if it already exists."""
    df.write.parquet(_path(data_dir, name))


def _path(data_dir: str, name: str) -> str:
    return f"{str(data_dir).rstrip('/')}/{name}.parquet"
