"""Build current-state (SCD Type 1) dimensions from snapshot feeds, keeping the latest valid record per id."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from daybook.functions.times import calendar_parts
from daybook.operators.constraints import Constraints
from daybook.operators.ranking import latest_per_key

RECORD_ORDER_COLUMNS = ["snapshot_date", "record_no"]


@dataclass(frozen=True)
class Dimension:
    """Mapping from a feed to its dimension. `attributes` maps each dimension column to its source column."""

    name: str
    attributes: Mapping[str, str]
    constraints: Constraints

    @property
    def key(self) -> str:
        return f"{self.name}_id"

    @property
    def feed(self) -> str:
        return f"{self.name}_feed"

    def columns(self) -> list[Column]:
        """Return the feed columns aliased to their dimension column names."""
        return [
            F.col(source).alias(name)
            for name, source in {self.key: "id", **self.attributes}.items()
        ]

    def loadable(self, records: DataFrame, *extra_cols: str) -> DataFrame:
        """Return valid records in the dimension schema, with their ordering columns and the feed's `extra_cols`."""
        return records.filter(self.constraints.fits()).select(
            *self.columns(), *extra_cols, *RECORD_ORDER_COLUMNS
        )

    def unloadable(self, records: DataFrame) -> DataFrame:
        """Return the ordering columns, rejection `reason` and JSON payload of each invalid record."""
        invalid_records = records.filter(~self.constraints.fits())
        return invalid_records.select(
            "snapshot_date", self._defect(records).alias("defect")
        ).select("snapshot_date", "defect.*")

    def tally(self, records: DataFrame) -> DataFrame:
        """Count `records` per snapshot: one row with a null `reason` for all valid records, and one per invalid record."""
        violation = F.when(~self.constraints.fits(), self._defect(records)).alias(
            "defect"
        )
        counts = records.groupBy("snapshot_date", violation).agg(
            F.count("*").alias("records")
        )
        return counts.select("snapshot_date", "defect.*", "records")

    def _defect(self, records: DataFrame) -> Column:
        payload = F.struct(
            *[name for name in records.columns if name not in RECORD_ORDER_COLUMNS]
        )
        return F.struct(
            "record_no",
            self.constraints.problem().alias("reason"),
            F.to_json(payload).alias("record"),
        )

    def current(self, records: DataFrame, *extra_cols: str) -> DataFrame:
        """Return the latest valid record for each id. A newer null overwrites an older value."""
        return latest_per_key(
            self.loadable(records, *extra_cols), [self.key], RECORD_ORDER_COLUMNS
        ).drop(*RECORD_ORDER_COLUMNS)

    def merge(self, existing: DataFrame, records: DataFrame) -> DataFrame:
        """Upsert full snapshots into the `existing` dimension, whose rows carry their source `snapshot_date`.

        Members are never deleted or overwritten by an older snapshot. `action` is 'inserted',
        'updated', 'unchanged', or 'kept' when the incoming record is missing or older.
        """
        member = F.struct(F.struct(*self.attributes).alias("values"), "snapshot_date")
        old, new = F.col("old"), F.col("new")
        keep_existing = new.isNull() | (new["snapshot_date"] < old["snapshot_date"])
        action = (
            F.when(old.isNull(), "inserted")
            .when(keep_existing, "kept")
            .when(old["values"].eqNullSafe(new["values"]), "unchanged")
            .otherwise("updated")
        )
        latest = latest_per_key(
            self.loadable(records), [self.key], RECORD_ORDER_COLUMNS
        )
        return (
            existing.select(self.key, member.alias("old"))
            .join(latest.select(self.key, member.alias("new")), self.key, "full")
            .select(
                self.key,
                F.when(keep_existing, old).otherwise(new).alias("member"),
                action.alias("action"),
            )
            .select(self.key, "member.values.*", "member.snapshot_date", "action")
        )

    def versions(
        self, records: DataFrame, tracked_cols: Sequence[str] = ()
    ) -> DataFrame:
        """Build SCD Type 2 history, with a new `version` for each change in `tracked_cols` (default: all).

        A version is effective from `valid_from` (inclusive) to `valid_to` (exclusive), which is null
        for the current version. Each window partition holds at most one row per snapshot of a member.
        """
        tracked_cols = list(tracked_cols or self.attributes)
        valid_records = self.loadable(records).select(
            self.key, *tracked_cols, *RECORD_ORDER_COLUMNS
        )
        key_window = Window.partitionBy(self.key).orderBy("snapshot_date")
        values = F.struct(*tracked_cols)
        return (
            latest_per_key(valid_records, [self.key, "snapshot_date"], ["record_no"])
            .withColumn("changed", ~values.eqNullSafe(F.lag(values).over(key_window)))
            .filter("changed")
            .select(
                self.key,
                F.row_number().over(key_window).alias("version"),
                *tracked_cols,
                F.col("snapshot_date").alias("valid_from"),
                F.lead("snapshot_date").over(key_window).alias("valid_to"),
            )
        )


# Source column mappings, required columns and maximum string lengths for each dimension.
SELLERS = Dimension(
    "seller",
    {"name": "name", "country": "country", "joined_date": "joined_date"},
    Constraints(
        required=("id", "name"), max_length={"id": 30, "name": 100, "country": 100}
    ),
)
CUSTOMERS = Dimension(
    "customer",
    {"email": "email", "city": "city", "signup_date": "registered_date"},
    Constraints(required=("id",), max_length={"id": 30, "email": 200, "city": 100}),
)
PRODUCTS = Dimension(
    "product",
    {"name": "name", "category": "category", "base_price": "price"},
    Constraints(
        required=("id", "name"), max_length={"id": 30, "name": 100, "category": 50}
    ),
)
SNAPSHOT_DIMENSIONS = (SELLERS, CUSTOMERS, PRODUCTS)


def insert_missing_dates(existing: DataFrame, dates: DataFrame) -> DataFrame:
    """Add each new `dt` in `dates` to the date dimension, flagged as `inserted`. Existing rows are preserved."""
    missing_dates = dates.select("dt").distinct().join(existing, "dt", "left_anti")
    new_rows = missing_dates.select(
        "dt", *calendar_parts(), F.lit(True).alias("inserted")
    )
    return existing.withColumn("inserted", F.lit(False)).unionByName(new_rows)


def profile_snapshots(records: DataFrame, constraints: Constraints) -> DataFrame:
    """Count each snapshot's records, ids, constraint violations and ids dropped since the previous snapshot."""
    has_id = F.col("id").isNotNull()
    counts_per_id = records.groupBy("id", "snapshot_date").agg(
        F.count("*").alias("records"),
        F.count_if(constraints.missing()).alias("missing_required"),
        F.count_if(constraints.too_long()).alias("too_long"),
    )
    # Grouping ids by the snapshot they last appeared in leaves only a few rows per pair of snapshots.
    cohorts = (
        counts_per_id.withColumn(
            "listed_last",
            F.lag("snapshot_date").over(
                Window.partitionBy("id").orderBy("snapshot_date")
            ),
        )
        .groupBy("snapshot_date", "listed_last")
        .agg(
            F.sum("records").alias("records"),
            F.count_if(has_id).alias("distinct_ids"),
            F.count_if(has_id & (F.col("records") > 1)).alias("repeated_ids"),
            F.sum("missing_required").alias("missing_required"),
            F.sum("too_long").alias("too_long"),
        )
    )
    count_cols = [
        "records",
        "distinct_ids",
        "repeated_ids",
        "missing_required",
        "too_long",
    ]
    snapshots = cohorts.groupBy("snapshot_date").agg(
        *[F.sum(name).alias(name) for name in count_cols],
        F.max(F.struct("listed_last", "distinct_ids")).alias("newest_cohort"),
    )
    snapshot_window = Window.orderBy("snapshot_date")
    in_previous_snapshot = F.col("newest_cohort.listed_last") == F.lag(
        "snapshot_date"
    ).over(snapshot_window)
    retained_count = F.when(
        in_previous_snapshot, F.col("newest_cohort.distinct_ids")
    ).otherwise(0)
    dropped_count = (
        F.lag("distinct_ids", default=0).over(snapshot_window) - retained_count
    )
    return snapshots.select(
        "snapshot_date", *count_cols, dropped_count.alias("vanished_ids")
    )
