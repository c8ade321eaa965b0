"""Job scheduler health reports, computed from scraped counters and gauges.

A series is never sorted as a whole. It is partitioned into time slices that are processed in
parallel, so a very long or very dense series does not overload a single task.
"""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from daybook.functions.numbers import safe_divide
from daybook.functions.times import (
    epoch_micros,
    to_micros,
    seconds_between,
    time_bucket_index,
    time_bucket_start,
)
from daybook.operators.ranking import SLICE_COLUMN
from daybook.operators.sequences import (
    merge_partial_runs,
    find_partial_runs,
    with_previous,
)

# The metrics that a scheduler exposes.
HEARTBEAT = "scheduler_heartbeat_total"
SUCCESSES = "task_successes_total"
FAILURES = "task_failures_total"
DURATION_SUM = "task_duration_sum"
DURATION_COUNT = "task_duration_count"
IMPORT_ERRORS = "import_errors"
GAUGES = ("runs_running", "workflows_loaded", IMPORT_ERRORS)

SLICE_LENGTH = timedelta(minutes=15)
RATE_WINDOW = timedelta(minutes=5)


def filter_valid_samples(samples: DataFrame, *metrics: str) -> DataFrame:
    """Keep samples with a finite value, optionally limited to the given metrics. Supports streaming input."""
    finite_samples = samples.filter(F.abs("sample_value") < float("inf"))
    return (
        finite_samples.filter(F.col("metric").isin(*metrics))
        if metrics
        else finite_samples
    )


def _assign_time_slices(samples: DataFrame) -> DataFrame:
    """Deduplicate samples and add their time slice index."""
    deduplicated = samples.select(
        "metric", "series", "sampled_at", "sample_value"
    ).distinct()
    return deduplicated.withColumn(
        SLICE_COLUMN, time_bucket_index(F.col("sampled_at"), SLICE_LENGTH)
    )


def _counter_increase(earlier: Column, later: Column) -> Column:
    """Return a counter's increase between two samples, treating a decrease as a reset to 0."""
    return F.when(later < earlier, later).otherwise(later - earlier)


def _is_import_error_alarm() -> Column:
    return (F.col("metric") == IMPORT_ERRORS) & (F.col("sample_value") >= 1)


def _get_latest_samples(samples: DataFrame) -> DataFrame:
    return samples.groupBy("metric", "series").agg(
        F.max("sampled_at").alias("sampled_at"),
        F.max_by("sample_value", "sampled_at").alias("sample_value"),
    )


def get_samples_since(samples: DataFrame, start: Column, *metrics: str) -> DataFrame:
    """Return the valid, deduplicated samples of the given metrics at or after `start`."""
    return filter_valid_samples(
        samples.filter(F.col("sampled_at") >= start), *metrics
    ).distinct()


def latest_values(samples: DataFrame) -> DataFrame:
    """Return the latest value per metric and series, its age relative to the newest sample, and an alarm flag."""
    samples = filter_valid_samples(samples)
    age = seconds_between(
        F.col("sampled_at"), samples.select(F.max("sampled_at")).scalar()
    )
    return _get_latest_samples(samples).withColumns(
        {"age_seconds": age, "alarm": _is_import_error_alarm()}
    )


def mean_task_duration(
    samples: DataFrame, window: timedelta = RATE_WINDOW
) -> DataFrame:
    """Compute mean seconds per task over a trailing window, at each timestamp with both duration counters.

    Counter resets are corrected and nothing is extrapolated. Time is bucketed into blocks as long as
    the window, so each window spans the end of one block and the start of the next. Both parts are
    running sums of only the increases inside the window. This scales linearly on a dense series, and
    samples outside the window cannot affect the precision of the result.
    """
    counters = {"seconds": DURATION_SUM, "tasks": DURATION_COUNT}
    counter_values = {
        name: F.when(F.col("metric") == metric, F.col("sample_value"))
        for name, metric in counters.items()
    }
    window_micros = to_micros(window)
    points = (
        filter_valid_samples(samples, *counters.values())
        .groupBy("series", "sampled_at")
        .agg(*[F.max(value).alias(name) for name, value in counter_values.items()])
        .dropna()
        .withColumn("micros", epoch_micros(F.col("sampled_at")))
        .withColumn("phase", F.pmod("micros", F.lit(window_micros)))
        .withColumn("lent", F.explode(F.lit([0, 1])))
        .withColumn(
            "block", F.col("micros") - F.col("phase") + F.col("lent") * window_micros
        )
    )

    block_window = Window.partitionBy("series", "block")
    prefix_window = block_window.orderBy("micros").rowsBetween(
        Window.unboundedPreceding, -1
    )
    suffix_window = block_window.orderBy(F.desc("phase")).rangeBetween(
        Window.unboundedPreceding, -1
    )

    def sum_preceding_points(term: Column) -> Column:
        current_block_sum = F.sum(F.when(F.col("lent") == 0, term)).over(prefix_window)
        previous_block_sum = F.sum(F.when(F.col("lent") == 1, term)).over(suffix_window)
        return F.zeroifnull(current_block_sum) + F.zeroifnull(previous_block_sum)

    next_increases = {
        name: _counter_increase(
            F.col(name), F.lead(name).over(block_window.orderBy("micros"))
        )
        for name in counters
    }
    total_increases = {
        f"{name}_gained": sum_preceding_points(F.col(name)) for name in counters
    }
    return (
        points.withColumns(next_increases)
        .withColumns(
            {"points": (sum_preceding_points(F.lit(1)) + 1).cast("int")}
            | total_increases
        )
        .filter(F.col("lent") == 0)
        .select(
            "series",
            "sampled_at",
            "points",
            *total_increases,
            safe_divide(*total_increases).alias("mean_duration"),
        )
    )


def dashboard_panels(
    samples: DataFrame, lookback: timedelta = timedelta(hours=1)
) -> DataFrame:
    """Build the dashboard data for the `lookback` period up to the newest sample, one row per plotted reading.

    Includes all samples of the three counters, the latest reading of each gauge and the mean task duration.
    """
    samples = filter_valid_samples(samples)
    # Collect the start time as a literal so that the scans below can skip older data.
    start = F.lit(
        samples.select((F.max("sampled_at") - lookback).cast("string")).first()[0]
    ).cast("timestamp_ntz")
    in_range = F.col("sampled_at") >= start

    counters = get_samples_since(samples, start, HEARTBEAT, SUCCESSES, FAILURES)
    gauges = _get_latest_samples(
        filter_valid_samples(samples.filter(in_range), *GAUGES)
    )
    readings = counters.unionByName(gauges).select(
        "metric", "series", "sampled_at", "sample_value", _is_import_error_alarm()
    )
    durations = mean_task_duration(
        samples.filter(F.col("sampled_at") > start - RATE_WINDOW)
    ).filter(in_range)
    durations = durations.select(
        F.lit("mean_task_duration"),
        "series",
        "sampled_at",
        "mean_duration",
        F.lit(False),
    )
    return readings.union(durations).toDF(
        "panel", "series", "sampled_at", "reading", "alarm"
    )


def hourly_task_counts(samples: DataFrame) -> DataFrame:
    """Count task successes and failures per scheduler and hour, handling scrape gaps and counter resets."""
    counters = _assign_time_slices(filter_valid_samples(samples, SUCCESSES, FAILURES))
    lagged_counters = with_previous(
        counters, ["series", "metric"], ["sampled_at"], "sample_value"
    )

    def sum_increases(metric: str) -> Column:
        increase = _counter_increase(F.col("previous"), F.col("sample_value"))
        return F.zeroifnull(F.sum(F.when(F.col("metric") == metric, increase)))

    hourly_counts = lagged_counters.groupBy(
        "series",
        time_bucket_start(F.col("sampled_at"), timedelta(hours=1)).alias("hour_start"),
    ).agg(
        sum_increases(SUCCESSES).alias("successes"),
        sum_increases(FAILURES).alias("failures"),
        F.count_if(F.col("sample_value") < F.col("previous")).alias("resets"),
    )
    return hourly_counts.withColumn(
        "failure_rate", safe_divide("failures", F.col("successes") + F.col("failures"))
    )


def heartbeat_stalls(
    samples: DataFrame, threshold: timedelta = timedelta(minutes=1)
) -> DataFrame:
    """Find periods longer than `threshold` in which a heartbeat was flat or missing, and whether it `recovered`."""
    heartbeats = _assign_time_slices(filter_valid_samples(samples, HEARTBEAT))
    partial_runs = find_partial_runs(
        heartbeats, ["series"], "sampled_at", F.col("sample_value"), "sample_value"
    )
    ended_at = F.coalesce("ended_at", "last_seen_at")
    periods = merge_partial_runs(partial_runs, ["series"]).select(
        "series",
        "started_at",
        ended_at.alias("ended_at"),
        seconds_between(F.col("started_at"), ended_at).alias("seconds"),
        (F.col("samples") - 1).alias("flat_samples"),
        F.isnotnull("ended_at").alias("recovered"),
    )
    return periods.filter(F.col("seconds") > threshold.total_seconds())


def import_error_segments(samples: DataFrame) -> DataFrame:
    """Find the segments with and without import errors within each time slice. No slice crosses midnight."""
    return find_partial_runs(
        _assign_time_slices(filter_valid_samples(samples, IMPORT_ERRORS)),
        ["series"],
        "sampled_at",
        _is_import_error_alarm(),
        "sample_value",
    )


def import_error_episodes(segments: DataFrame) -> DataFrame:
    """Merge `import_error_segments` into alert episodes. An open episode has a null `cleared_at`."""
    episodes = merge_partial_runs(segments, ["series"]).filter("state")
    return episodes.select(
        "series", "started_at", F.col("ended_at").alias("cleared_at"), "samples", "peak"
    )
