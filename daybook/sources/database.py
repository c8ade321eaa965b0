"""Read and write relational database tables over JDBC. The driver JAR must be on Spark's classpath."""

from pyspark.sql import DataFrame, SparkSession


def read_database_table(
    spark: SparkSession,
    url: str,
    table: str,
    partition_column: str = "id",
    connections: int = 16,
    **options: str,
) -> DataFrame:
    """Read a table over parallel connections, range-partitioned on the numeric `partition_column`.

    Column names are lowercased and timestamps are read without a time zone. `options` are JDBC options,
    such as the user and password.
    """

    def create_reader():
        return (
            spark.read.format("jdbc")
            .options(url=url, preferTimestampNTZ=True, fetchsize=10_000)
            .options(**options)
        )

    bounds_query = f"SELECT MIN({partition_column}) AS lowest, MAX({partition_column}) AS highest FROM {table}"
    lower, upper = create_reader().load(query=bounds_query).first()
    partition_options = {
        "partitionColumn": partition_column,
        "lowerBound": lower,
        "upperBound": upper,
        "numPartitions": connections,
    }
    df = create_reader().load(
        dbtable=table, **(partition_options if lower is not None else {})
    )
    return df.toDF(*[name.lower() for name in df.columns])


def append_database_table(
    df: DataFrame, url: str, table: str, connections: int = 16, **options: str
) -> None:
    """Insert rows by column name over at most `connections` connections, creating the table if needed."""
    df.write.format("jdbc").save(
        mode="append", url=url, dbtable=table, numPartitions=connections, **options
    )
