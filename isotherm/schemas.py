"""Explicit schemas of the input tables.

Reading with a declared schema keeps types stable across deliveries and lets
Parquet scans prune columns without inference jobs.
"""

from pyspark.sql.types import (DateType, DoubleType, LongType, StringType, StructField,
                               StructType, TimestampType)

GLOBAL_MEASURES = [
    "land_avg_temp", "land_avg_temp_uncertainty",
    "land_max_temp", "land_max_temp_uncertainty",
    "land_min_temp", "land_min_temp_uncertainty",
    "land_ocean_avg_temp", "land_ocean_avg_temp_uncertainty",
]

GLOBAL_TEMPS = StructType(
    [StructField("dt", DateType())]
    + [StructField(c, DoubleType()) for c in GLOBAL_MEASURES]
    + [StructField("loaded_at", TimestampType())]
)

COUNTRY_TEMPS = StructType([
    StructField("dt", DateType()),
    StructField("avg_temp", DoubleType()),
    StructField("avg_temp_uncertainty", DoubleType()),
    StructField("country", StringType()),
    StructField("loaded_at", TimestampType()),
])

CITY_TEMPS = StructType([
    StructField("dt", DateType()),
    StructField("avg_temp", DoubleType()),
    StructField("avg_temp_uncertainty", DoubleType()),
    StructField("city", StringType()),
    StructField("country", StringType()),
    StructField("latitude", StringType()),
    StructField("longitude", StringType()),
    StructField("loaded_at", TimestampType()),
])

STATE_TEMPS = StructType([
    StructField("dt", DateType()),
    StructField("avg_temp", DoubleType()),
    StructField("avg_temp_uncertainty", DoubleType()),
    StructField("state", StringType()),
    StructField("country", StringType()),
    StructField("loaded_at", TimestampType()),
])

LANDING_LINES = StructType([
    StructField("file_name", StringType()),
    StructField("line_no", LongType()),
    StructField("line", StringType()),
    StructField("arrived_at", TimestampType()),
])

TABLES = {
    "global_temps": GLOBAL_TEMPS,
    "country_temps": COUNTRY_TEMPS,
    "city_temps": CITY_TEMPS,
    "state_temps": STATE_TEMPS,
    "landing_lines": LANDING_LINES,
}

# Header of delivered per-country CSV files, in field order.
COUNTRY_CSV_HEADER = ["dt", "AverageTemperature", "AverageTemperatureUncertainty", "Country"]
