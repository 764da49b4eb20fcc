"""Incrementally maintained daily profiles per IP address."""

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from botsieve.functions.epoch import utc_date
from botsieve.functions.rules import event_count_aggs
from botsieve.sinks.tables import BatchLog, UpsertTable
from botsieve.workspace import materialize

_KEYS = ["event_date", "ip"]
_TOTALS = ["request_count", "categories_count", "click_count", "view_count"]
_MAX_DATE_RANGES = 16


class DailyProfiles:
    """A table with one profile per UTC event date and IP address.

    Distinct counts are not additive, so a second table tracks the categories already counted for
    each profile. A merge reads both tables only for date ranges that cover the batch, and never
    rereads past events.
    """

    def __init__(self, spark: SparkSession, base_path: str):
        keys_ddl = "event_date DATE, ip STRING"
        totals_ddl = ", ".join(f"{name} BIGINT" for name in _TOTALS)
        self._profiles = UpsertTable(
            spark, f"{base_path}/profiles", _KEYS, f"{keys_ddl}, {totals_ddl}"
        )
        self._categories = BatchLog(
            spark, f"{base_path}/categories", f"{keys_ddl}, category_id INT"
        )

    def merge(self, events: DataFrame, batch_id: int) -> None:
        """Merge a batch of complete events into the profiles.

        Batch ids are consecutive and start at 0. A batch that was already merged is skipped.
        """
        next_batch_id = self._profiles.last_batch() + 1
        if batch_id < next_batch_id:
            return
        if batch_id > next_batch_id:
            raise ValueError(
                f"load {next_batch_id} must be merged before load {batch_id}"
            )

        by_category = events.groupBy(
            utc_date("ts").alias("event_date"), "ip", "category_id"
        )
        counts = materialize(by_category.agg(*event_count_aggs()), "load")
        date_filter = _build_date_range_filter(counts)

        category_keys = [*_KEYS, "category_id"]
        seen_categories = self._categories.read().filter(date_filter)
        new_categories = counts.select(category_keys).join(
            seen_categories, category_keys, "left_anti"
        )
        self._categories.append(
            new_categories.sortWithinPartitions("event_date"), batch_id
        )

        increments = counts.unionByName(
            self._categories.read_batch(batch_id).withColumn(
                "categories_count", F.lit(1)
            ),
            allowMissingColumns=True,
        )
        totals = (
            increments.withColumn("touched", F.lit(True))
            .unionByName(self.read().filter(date_filter), allowMissingColumns=True)
            .groupBy(_KEYS)
            .agg(
                *(F.sum(name).alias(name) for name in _TOTALS),
                F.max("touched").alias("touched"),
            )
        )
        updated_profiles = totals.filter("touched").drop("touched")
        self._profiles.upsert(
            updated_profiles.sortWithinPartitions("event_date"), batch_id
        )

    def read(self) -> DataFrame:
        return self._profiles.read().drop("batch_id")


def _build_date_range_filter(df: DataFrame) -> Column:
    """Build a range predicate covering all dates in ``df``, for Parquet row group skipping.

    Incorrect clocks can produce any number of distinct dates, so the number of ranges is capped
    and only the largest gaps between dates are excluded.
    """
    days = df.select(F.unix_date("event_date").alias("day")).distinct()
    # The unpartitioned window is safe because there is at most one row per calendar day.
    gaps = days.withColumn("previous", F.lag("day").over(Window.orderBy("day")))
    largest_gaps = gaps.orderBy(F.desc_nulls_first(F.col("day") - F.col("previous")))
    starts = sorted(largest_gaps.limit(_MAX_DATE_RANGES).collect())
    ends = [
        *(start.previous for start in starts[1:]),
        days.agg(F.max("day")).first()[0],
    ]
    range_filters = (
        F.col("event_date").between(
            *(F.date_from_unix_date(F.lit(n)) for n in (start.day, end))
        )
        for start, end in zip(starts, ends)
    )
    return reduce(or_, range_filters, F.lit(False))
