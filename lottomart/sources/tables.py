"""Reading the raw tables from a folder of Parquet files or from the catalog."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lottomart.sources import schemas


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one raw table ``<data_dir>/<name>.parquet`` with its declared schema."""
    reader = spark.read
    schema = schemas.BY_NAME.get(name)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(data_dir, name))


def read_catalog_table(spark: SparkSession, name: str) -> DataFrame:
    """Read a table registered in the session catalog, e.g. ``db.lottery_sales``."""
    return spark.table(name)


def stack_extracts(extracts: list[DataFrame]) -> DataFrame:
    """Stack extracts of different years by column name; columns missing from one are NULL."""
    if not extracts:
        raise ValueError("no extracts to stack")
    out = extracts[0]
    for df in extracts[1:]:
        out = out.unionByName(df, allowMissingColumns=True)
    return out


def ticket_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "ticket_sales")


def zip_population(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "zip_population")


def retailers(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "retailers")


def draws(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "draws")
