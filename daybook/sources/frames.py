"""Conversions between DataFrames and small driver-side values, such as run dates or rule results."""

from collections.abc import Iterable, Sequence
from datetime import date
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


def ddl_to_arrow_schema(schema: str) -> pa.Schema:
    """Convert a DDL schema string to an Arrow schema."""
    return to_arrow_schema(StructType.fromDDL(schema))


def create_local_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a DataFrame via Arrow, so that Spark knows its size and no Python worker has to start."""
    spark_schema = StructType.fromDDL(schema)
    records = [dict(zip(spark_schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(spark_schema)), spark_schema
    )


def create_dates_df(spark: SparkSession, dates: Iterable[date]) -> DataFrame:
    """Create a DataFrame with a `dt` column and one row per distinct date."""
    return create_local_df(spark, [(day,) for day in sorted(set(dates))], "dt date")


def collect_distinct_dates(df: DataFrame, column: str = "dt") -> list[date]:
    """Collect a column's distinct non-null dates, sorted. Dates have low cardinality, so the result is small."""
    return sorted(row[0] for row in df.select(column).dropna().distinct().collect())


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)
