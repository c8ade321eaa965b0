"""A directory of input tables, each stored as `<name>.parquet`."""

from collections.abc import Iterator, Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from daybook.schemas import INPUTS
from daybook.sources import files

BYTES_PER_BATCH = 64 * 2**30


@dataclass(frozen=True)
class Dataset(Mapping[str, DataFrame]):
    """Maps the table names in `schemas.INPUTS` to DataFrames. A table may be a single file or a directory.

    Files are listed on every lookup, so a long-running job picks up newly arrived snapshots.
    """

    spark: SparkSession
    folder: str

    def __getitem__(self, name: str) -> DataFrame:
        return self.spark.read.schema(INPUTS[name]).parquet(
            f"{self.folder}/{name}.parquet"
        )

    def __iter__(self) -> Iterator[str]:
        return iter(INPUTS)

    def __len__(self) -> int:
        return len(INPUTS)

    def stream(self, name: str, bytes_per_batch: int = BYTES_PER_BATCH) -> DataFrame:
        """Read a table as a file stream, processing any backlog in micro-batches of bounded size."""
        if not files.exists(self.spark, f"{self.folder}/{name}.parquet"):
            raise FileNotFoundError(f"{self.folder} has no table {name}")
        reader = self.spark.readStream.schema(INPUTS[name]).option(
            "maxBytesPerTrigger", bytes_per_batch
        )
        # A file stream accepts a single file only if the path is a glob pattern, hence the braces.
        return reader.parquet(f"{self.folder}/{{{name}}}.parquet")
