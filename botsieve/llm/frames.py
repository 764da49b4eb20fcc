"""DataFrame helpers shared by several operators."""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from botsieve.llm.columns import SPANS_TYPE, merge_spans
from botsieve.operators.joins import broadcast_if_small
from botsieve.workspace import materialize


def unique_column_name(df: DataFrame, name: str) -> str:
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name = f"_{name}"
    return name


def get_sql_type(df: DataFrame, column: str) -> str:
    return df.schema[column].dataType.simpleString()


def add_running_totals(
    df: DataFrame,
    order_by: Sequence[Column | str],
    amounts: Mapping[str, Column],
    keys: Sequence[str] = (),
) -> DataFrame:
    """Add a column per entry in ``amounts`` with its sum over preceding rows of the same ``keys``.

    Ties in ``order_by`` are broken arbitrarily, and ``keys`` must not contain nulls. Rows are
    range-partitioned so that a large group is spread across many tasks. Each partition then adds
    the totals of the preceding partitions as an offset.
    """
    # Range boundaries are sampled, so materialize to give both reads the same partitioning.
    partitioned = df.repartitionByRange(*keys, *order_by).withColumn(
        "_range", F.spark_partition_id()
    )
    partitioned = materialize(partitioned, "ranges")

    def sum_preceding(amount: Column, window: Window) -> Column:
        preceding_rows = window.rowsBetween(Window.unboundedPreceding, -1)
        return F.coalesce(F.sum(amount).over(preceding_rows), F.lit(0))

    offset_window = Window.partitionBy(*keys).orderBy("_range")
    local_window = Window.partitionBy(*keys, "_range").orderBy(*order_by)
    offsets = (
        partitioned.groupBy(*keys, "_range")
        .agg(*(F.sum(amount).alias(name) for name, amount in amounts.items()))
        .withColumns(
            {name: sum_preceding(F.col(name), offset_window) for name in amounts}
        )
    )
    return partitioned.join(broadcast_if_small(offsets), [*keys, "_range"]).select(
        *df.columns,
        *(
            (F.col(name) + sum_preceding(amount, local_window)).alias(name)
            for name, amount in amounts.items()
        ),
    )


def remove_spans(
    docs: DataFrame,
    spans: DataFrame,
    remove_fn: Callable[[Column, Column], Column],
    id_col: str,
    text_col: str,
    spans_col: str,
) -> DataFrame:
    """Merge each document's ``doc, start, end`` spans and remove them using ``remove_fn``."""
    join_key = unique_column_name(docs, "doc")
    merged_col = unique_column_name(docs, "spans")
    # collect_set keeps the array bounded by document length, even if the row has many duplicates.
    merged_spans = spans.groupBy(F.col("doc").alias(join_key)).agg(
        merge_spans(F.collect_set(F.struct("start", "end"))).alias(merged_col)
    )
    text = F.col(text_col)
    removed_spans = F.col(merged_col)
    return (
        docs.join(merged_spans, F.col(id_col).eqNullSafe(F.col(join_key)), "left")
        .withColumn(
            text_col,
            F.when(removed_spans.isNull(), text).otherwise(
                remove_fn(text, removed_spans)
            ),
        )
        .withColumn(spans_col, F.coalesce(removed_spans, F.array().cast(SPANS_TYPE)))
        .drop(join_key, merged_col)
    )
