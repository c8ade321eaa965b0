"""Ready-to-run jobs and reports over a directory of input tables.

Each query takes `(spark, data_dir)` and returns a DataFrame. Queries that write tables use a new
scratch directory and return the data read back from it, so they act as dry runs of the jobs in
`daybook.plans` and `daybook.streaming`. `daybook.queries.sql` defines the exact results in SQL.
"""

from datetime import date

from pyspark.sql import SparkSession

from daybook.scratch import create_scratch_dir
from daybook.warehouse import Warehouse

# Default reference date for the queries' date checks. It is fixed so that results are reproducible.
TODAY = date(2025, 6, 30)

# Default reporting date range (inclusive). These days are reported even if they have no orders.
REPORTING_PERIOD = (date(2025, 1, 1), date(2025, 4, 30))


def create_temp_warehouse(
    spark: SparkSession, catalog_prefix: str | None = None
) -> Warehouse:
    """Create an empty warehouse that lasts until the application ends."""
    return Warehouse(
        spark, create_scratch_dir(spark, "warehouse"), catalog_prefix=catalog_prefix
    )
