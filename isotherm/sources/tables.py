"""Readers for the Parquet tables of a data folder, always with explicit schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from isotherm.schemas import TABLES


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet`` with its declared schema."""
    return spark.read.schema(TABLES[name]).parquet(table_path(data_dir, name))


def country_temps(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "country_temps")


def city_temps(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "city_temps")


def state_temps(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "state_temps")


def global_temps(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "global_temps")


def landing_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "landing_lines")
