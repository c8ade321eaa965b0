"""File-based tables with write modes that make jobs idempotent.

`SnapshotTable` and `DatedTable` stage new data alongside the live data and then publish it
atomically (see `versions`), so readers never see a partial write and a failed write loses no data.
Each table expects one writer at a time.
"""

from collections.abc import Callable, Iterable, Mapping
from contextlib import nullcontext
from dataclasses import KW_ONLY, dataclass
from datetime import date
from functools import cached_property

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from daybook.functions.times import is_in_dates
from daybook.sources import files
from daybook.sources.frames import collect_distinct_dates, create_local_df
from daybook.sources.versions import VERSION_SLOTS, Version
from daybook.sources.writing import COMPRESSION_OPTIONS, unsorted

_FULL_TABLE_PARTITION = "whole"
_PUBLISHED_VERSION_PROPERTY = "daybook.version"


@dataclass(frozen=True)
class Table:
    """Files with a declared schema under one path. A table that was never written reads as empty.

    A `compact` table trades CPU time for smaller files: gzip for JSON, Zstandard for Parquet.
    """

    spark: SparkSession
    path: str
    schema: str
    format: str = "parquet"
    _: KW_ONLY
    compact: bool = False

    @cached_property
    def fields(self) -> StructType:
        return StructType.fromDDL(self.schema)

    def read(self) -> DataFrame:
        return self._load([self.path] if files.exists(self.spark, self.path) else [])

    def read_key_range(self, df: DataFrame, key_column: str) -> DataFrame:
        """Read the stored rows whose `key_column` is between its minimum and maximum in `df`.

        The result includes every row that shares a key with `df`. If keys increase over time, Parquet
        statistics let the scan skip nearly all historical data when a single day is loaded.
        """
        min_key, max_key = df.select(F.min(key_column), F.max(key_column)).first()
        return self.read().filter(F.col(key_column).between(min_key, max_key))

    def _load(self, paths: list[str], **options: str) -> DataFrame:
        if not paths:
            return create_local_df(self.spark, [], self.schema)
        df = self.spark.read.load(
            paths, self.format, self.schema, mode="FAILFAST", **options
        )
        return df.select(self.fields.names)

    def _writer(self, df: DataFrame) -> DataFrameWriter:
        return (
            df.write.options(**COMPRESSION_OPTIONS[self.format])
            if self.compact
            else df.write
        )

    def _by_name(self, df: DataFrame, *extra_columns: str) -> DataFrame:
        """Select the table's columns by name, cast them to their declared types and append `extra_columns`."""
        cast_exprs = [
            f"CAST({field.name} AS {field.dataType.simpleString()}) {field.name}"
            for field in self.fields
        ]
        return df.selectExpr(*cast_exprs, *extra_columns)


@dataclass(frozen=True)
class PlainTable(Table):
    """A table whose writes never depend on its existing rows, such as a log or a copy of a source."""

    def append(self, df: DataFrame) -> None:
        self._writer(self._by_name(df)).save(self.path, self.format, "append")

    def overwrite(self, df: DataFrame) -> None:
        self._writer(self._by_name(df)).save(self.path, self.format, "overwrite")


@dataclass(frozen=True)
class DateFolders(Table):
    """A table with one directory per date, overwritten in place so that other tools can find files by path."""

    date_column: str = "dt"
    few_rows_per_date: bool = False

    def dates(self) -> set[date]:
        """Return the dates of all written partitions, including those that have since been truncated."""
        return set(self._folders_in(self.path))

    def read_dates(self, dates: Iterable[date]) -> DataFrame:
        """Read the given date partitions without listing the files of any others."""
        partition_dirs = self._folders()
        return self._load(
            [partition_dirs[day] for day in sorted(partition_dirs.keys() & dates)],
            basePath=self.path,
        )

    def replace_dates(
        self, df: DataFrame, dates: Iterable[date] = (), regroup: bool = True
    ) -> None:
        """Overwrite every date partition present in `df`, and truncate any of `dates` that are absent from it.

        `regroup` repartitions and sorts the rows by date. Use `should_repartition` to check whether that is needed.
        """
        partition_dirs = self._folders()
        target_dirs = {
            day: partition_dirs[day] for day in partition_dirs.keys() & dates
        }
        for day in self._overwrite(
            self._spread(df, regroup), target_dirs, sort=regroup
        ):
            self._load([]).drop(self.date_column).write.save(
                partition_dirs[day], self.format, "overwrite"
            )

    def _folders(self) -> dict[date, str]:
        return self._folders_in(self.path)

    def _folders_in(self, parent: str) -> dict[date, str]:
        prefix = f"{self.date_column}="
        names = [
            name
            for name in files.list_dir(self.spark, parent)
            if name.startswith(prefix)
        ]
        return {
            date.fromisoformat(name.removeprefix(prefix)): f"{parent}/{name}"
            for name in names
        }

    def _overwrite(
        self,
        df: DataFrame,
        target_dirs: Mapping[date, str],
        *parent_columns: str,
        sort: bool,
    ) -> set[date]:
        """Overwrite the partitions in `df`. Return the dates in `target_dirs` that got no rows and kept stale files."""
        old_files = {
            day: files.find_any_file(self.spark, directory)
            for day, directory in target_dirs.items()
        }
        partition_by = [*parent_columns, self.date_column]
        with nullcontext(df) if sort else unsorted(df) as output_df:
            self._writer(output_df).save(
                self.path,
                self.format,
                "overwrite",
                partition_by,
                partitionOverwriteMode="dynamic",
            )
        return {
            day
            for day, file in old_files.items()
            if file and files.exists(self.spark, file)
        }

    def _spread(self, df: DataFrame, regroup: bool) -> DataFrame:
        """Repartition so small dates get one file and large dates many, without sending all tiny dates to one task."""
        df = self._by_name(df)
        if not regroup:
            return df
        if self.few_rows_per_date:
            return df.repartition(
                self.spark.sparkContext.defaultParallelism,
                F.unix_date(self.date_column),
            )
        return df.hint("rebalance", self.date_column)


@dataclass(frozen=True)
class PublishedTable(Table):
    """A table with atomic writes. Its directory also contains older versions, so read it through this class.

    Once it is registered under `catalog_name`, SQL clients see each published write. The `before_publish`
    hook runs after new rows are written but before they become visible, and can raise to abort the publish.
    """

    _: KW_ONLY
    catalog_name: str | None = None
    before_publish: Callable[["PublishedTable"], None] | None = None

    def declare(self) -> None:
        """Register the table in the catalog if needed, and point the catalog at its latest version."""
        partition_clause, location = self._layout()
        self.spark.sql(
            f"""CREATE TABLE IF NOT EXISTS IDENTIFIER(:name) ({self.schema}) USING {self.format} {partition_clause}
            LOCATION :location TBLPROPERTIES ('{_PUBLISHED_VERSION_PROPERTY}' = 0)""",
            {
                "name": self.catalog_name,
                "location": files.make_dir(self.spark, location),
            },
        )
        self._sync_catalog()

    def _layout(self) -> tuple[str, str]:
        """Return the partition clause and the location of the empty table."""
        raise NotImplementedError

    def _repoint(self, catalog_version: Version, latest_version: Version) -> None:
        """Update the catalog locations from those of `catalog_version` to those of `latest_version`."""
        raise NotImplementedError

    def _version(self) -> Version:
        return Version.of(self.spark, self.path)

    def _publish(
        self,
        version: Version,
        filled: Iterable[object] = (),
        emptied: Iterable[object] = (),
    ) -> None:
        if self.before_publish:
            self.before_publish(self)
        version.publish_next(self.spark, self.path, map(str, filled), map(str, emptied))
        if self.catalog_name and self.spark.catalog.tableExists(self.catalog_name):
            self._sync_catalog()

    def _sync_catalog(self) -> None:
        properties = self.spark.sql(
            "SHOW TBLPROPERTIES IDENTIFIER(:name)", {"name": self.catalog_name}
        ).collect()
        catalog_version_no = int(dict(properties).get(_PUBLISHED_VERSION_PROPERTY, 0))
        latest_version = self._version()
        if catalog_version_no != latest_version.number:
            self._repoint(
                Version.of(self.spark, self.path, catalog_version_no), latest_version
            )
            self._alter(
                f"SET TBLPROPERTIES ('{_PUBLISHED_VERSION_PROPERTY}' = {latest_version.number})"
            )
            self.spark.catalog.refreshTable(self.catalog_name)

    def _alter(self, clause: str, **directories: str) -> None:
        root = files.make_dir(self.spark, self.path)
        locations = {
            name: root + directory.removeprefix(self.path)
            for name, directory in directories.items()
        }
        self.spark.sql(
            f"ALTER TABLE IDENTIFIER(:name) {clause}",
            {"name": self.catalog_name} | locations,
        )


@dataclass(frozen=True)
class SnapshotTable(PublishedTable):
    """A table that is fully rewritten on each write, such as a dimension."""

    def read(self) -> DataFrame:
        return self._read(self._version())

    def update(self, transform: Callable[[DataFrame], DataFrame]) -> DataFrame:
        """Overwrite the table with `transform` applied to its existing rows, writing the result only once.

        Returns the new rows with any extra columns added by `transform`, such as the action taken on each row.
        """
        version = self._version()
        updated_df = transform(self._read(version))
        updated_df = self._by_name(
            updated_df,
            *[name for name in updated_df.columns if name not in self.fields.names],
        )
        slot_dir = f"{self.path}/slot={version.part(_FULL_TABLE_PARTITION).next_slot}"
        self._writer(updated_df).save(slot_dir, self.format, "overwrite")
        self._publish(version, filled=[_FULL_TABLE_PARTITION])
        return self.spark.read.load(slot_dir, self.format, updated_df.schema)

    def upsert(
        self, df: DataFrame, key_columns: list[str], replacing: DataFrame | None = None
    ) -> None:
        """Delete all existing rows whose key appears in `replacing` (`df` by default) and insert `df`."""
        df = self._by_name(df)
        delete_keys_df = (df if replacing is None else replacing).select(key_columns)
        self.update(
            lambda existing_df: existing_df.join(
                delete_keys_df, key_columns, "left_anti"
            ).unionByName(df)
        )

    def clear(self) -> None:
        """Truncate the table by publishing an empty version."""
        self._publish(self._version(), emptied=[_FULL_TABLE_PARTITION])

    def _folder(self, version: Version) -> str:
        state = version.part(_FULL_TABLE_PARTITION)
        return f"{self.path}/slot={state.slot if state.filled else 'none'}"

    def _read(self, version: Version) -> DataFrame:
        return self._load(
            [self._folder(version)]
            if version.part(_FULL_TABLE_PARTITION).filled
            else []
        )

    def _layout(self) -> tuple[str, str]:
        return "", self._folder(Version(0, {}))

    def _repoint(self, catalog_version: Version, latest_version: Version) -> None:
        self._alter("SET LOCATION :folder", folder=self._folder(latest_version))


@dataclass(frozen=True)
class DatedTable(DateFolders, PublishedTable):
    """A table whose date partitions can be read or overwritten independently."""

    def read(self) -> DataFrame:
        return self._load(list(self._folders().values()), basePath=self.path)

    def dates(self) -> set[date]:
        return set(map(date.fromisoformat, self._version().parts))

    def dates_holding(self, df: DataFrame, key_column: str) -> list[date]:
        """Return the dates of the partitions that contain any `key_column` value from `df`."""
        if not self.dates():
            return []
        matched_df = self.read_key_range(df, key_column).join(
            df.select(key_column).distinct(), key_column, "left_semi"
        )
        return collect_distinct_dates(matched_df, self.date_column)

    def replace_dates(
        self, df: DataFrame, dates: Iterable[date] = (), regroup: bool = True
    ) -> None:
        """Overwrite every date partition present in `df`, and truncate any of `dates` that are absent from it.

        All other partitions are left untouched. `df` may be derived from the table itself.
        """
        version = self._version()
        slot_expr = F.lit(0)
        for slot in range(1, VERSION_SLOTS):
            slot_dates = [
                day for day, state in version.parts.items() if state.next_slot == slot
            ]
            slot_expr = F.when(
                is_in_dates(slot_dates, self.date_column), slot
            ).otherwise(slot_expr)
        df = self._spread(df, regroup).withColumn("slot", slot_expr)
        stale_dates = self._overwrite(
            df, self._next_folders(version), "slot", sort=regroup
        )
        self._publish(
            version,
            filled=self._next_folders(version).keys() - stale_dates,
            emptied=dates,
        )

    def upsert(self, df: DataFrame, key_columns: list[str]) -> None:
        """Upsert `df` on `key_columns`, matching only within the date partitions present in `df`."""
        df = self._by_name(df)
        if dates := collect_distinct_dates(df, self.date_column):
            self.replace_dates(
                self.read_dates(dates)
                .join(df, key_columns, "left_anti")
                .unionByName(df)
            )

    def _folders(self) -> dict[date, str]:
        return self._folders_of(self._version())

    def _folders_of(self, version: Version) -> dict[date, str]:
        slots = {
            date.fromisoformat(day): state.slot
            for day, state in version.parts.items()
            if state.filled
        }
        return {
            day: f"{self.path}/slot={slot}/{self.date_column}={day}"
            for day, slot in slots.items()
        }

    def _next_folders(self, version: Version) -> dict[date, str]:
        """Return the target directory of each date's next write, where that directory already exists."""
        return {
            day: directory
            for slot in range(VERSION_SLOTS)
            for day, directory in self._folders_in(f"{self.path}/slot={slot}").items()
            if version.part(str(day)).next_slot == slot
        }

    def _layout(self) -> tuple[str, str]:
        return f"PARTITIONED BY ({self.date_column})", self.path

    def _repoint(self, catalog_version: Version, latest_version: Version) -> None:
        def partition_spec(day: object) -> str:
            return f"PARTITION ({self.date_column} = '{day}')"

        rows = self.spark.sql(
            "SHOW PARTITIONS IDENTIFIER(:name)", {"name": self.catalog_name}
        ).collect()
        catalog_dates = {date.fromisoformat(row[0].partition("=")[2]) for row in rows}
        latest_dirs = self._folders_of(latest_version)
        if new_dates := {
            f"at{day.toordinal()}": day for day in latest_dirs.keys() - catalog_dates
        }:
            partition_clauses = " ".join(
                f"{partition_spec(day)} LOCATION :{param}"
                for param, day in new_dates.items()
            )
            self._alter(
                f"ADD {partition_clauses}",
                **{param: latest_dirs[day] for param, day in new_dates.items()},
            )
        for day in catalog_dates:
            if day not in latest_dirs:
                self._alter(f"DROP {partition_spec(day)}")
            elif catalog_version.part(str(day)) != latest_version.part(str(day)):
                self._alter(
                    f"{partition_spec(day)} SET LOCATION :folder",
                    folder=latest_dirs[day],
                )
