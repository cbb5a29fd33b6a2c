"""Temperature anomalies aggregated on a latitude/longitude grid."""

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import avg, col, count, floor, least, lit, month, when

from martwright.climate.monthly import compute_monthly_means
from martwright.spatial.neighbourhoods import locate
from martwright.workspace import repartition_by_keys

CELL_DEGREES = 5


def anomaly_grid(
    daily: DataFrame, cities: DataFrame, cell_degrees: int = CELL_DEGREES
) -> DataFrame:
    """Return the mean city anomaly per grid cell and month. ``cell_degrees`` must divide 90.

    A city's anomaly is its monthly mean minus the average of its means for that calendar month,
    which requires at least two years of data. Cells are identified by their south-west corner.

    Monthly means are shuffled once, by city, for both the window and the join, and their partition
    count is preserved.
    """
    city_month_window = Window.partitionBy("city_id", "month")
    anomalies = (
        repartition_by_keys(compute_monthly_means(daily), "city_id")
        .withColumn("month", month("month_start"))
        .select(
            "city_id",
            "month_start",
            (col("mean_temp") - avg("mean_temp").over(city_month_window)).alias(
                "anomaly"
            ),
            count("*").over(city_month_window).alias("years"),
        )
        .filter(col("years") >= 2)
    )
    south, west = (
        (floor(col(name) / cell_degrees) * cell_degrees).cast("int")
        for name in ("latitude", "longitude")
    )
    cells = locate(cities).select(
        "city_id",
        least(south, lit(90 - cell_degrees)).alias("cell_south"),
        when(west == 180, -180).otherwise(west).alias("cell_west"),
    )
    return (
        anomalies.join(cells, "city_id")
        .groupBy("cell_south", "cell_west", "month_start")
        .agg(count("*").alias("city_count"), avg("anomaly").alias("mean_anomaly"))
    )
