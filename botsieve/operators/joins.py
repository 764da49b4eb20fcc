"""Size-checked broadcast joins and skew-aware joins that avoid shuffling hot keys."""

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, DataType, StringType, StructType

MAX_BROADCAST_BYTES = 32 * 2**20

# No key outside the top 200 can account for more than about 0.5% of the rows.
_HOT_KEYS = 200


def measure_size_bytes(df: DataFrame) -> int:
    """Return the uncompressed size: 8 bytes per row, field and element, plus string/binary data."""
    row_bytes = _value_bytes(F.struct(*df.columns), df.schema)
    return df.agg(F.sum(row_bytes)).first()[0] or 0


def fits_broadcast(size_bytes: int) -> bool:
    """Check a size against the broadcast limit, or the session's own threshold if set lower."""
    spark = SparkSession.active()
    limit = MAX_BROADCAST_BYTES
    if spark.conf.get("spark.sql.autoBroadcastJoinThreshold", None) is not None:
        limit = min(
            limit,
            spark._jsparkSession.sessionState().conf().autoBroadcastJoinThreshold(),
        )
    return size_bytes <= limit


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint if the DataFrame is small enough; otherwise return it unchanged."""
    return F.broadcast(df) if fits_broadcast(measure_size_bytes(df)) else df


def skew_aware_join(
    rows: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    busyness: str | None = None,
) -> DataFrame:
    """Join ``rows`` with skewed join keys to a lookup ``table`` with few rows per key.

    ``how`` must be an inner or left join type. A small table is broadcast in full. For a large
    table, only the hot keys are broadcast and the remaining keys use a shuffle join. Adaptive
    query execution (AQE) is not relied on, because it detects skew by compressed size and misses
    large numbers of near-identical rows.

    Both sides are scanned more than once. If ``table`` already has a column with the row count per
    key, pass its name as ``busyness`` to save one scan.
    """
    keys = list(keys)
    if fits_broadcast(measure_size_bytes(table)):
        return rows.join(F.broadcast(table), keys, how)
    key_hash = F.xxhash64(*(F.col(key).cast(rows.schema[key].dataType) for key in keys))
    if busyness:
        top_k = table.orderBy(F.desc(busyness)).limit(_HOT_KEYS)
        hot_key_hashes = [row[0] for row in top_k.select(key_hash).collect()]
    else:
        top_k = F.call_function(
            "approx_top_k", key_hash, F.lit(_HOT_KEYS), F.lit(5 * _HOT_KEYS)
        )
        hot_key_hashes = rows.agg(top_k["item"]).first()[0]
    is_hot = key_hash.isin(hot_key_hashes)
    # Null join keys never match, so those rows can skip the shuffle too.
    is_hot_or_null = reduce(or_, (F.col(key).isNull() for key in keys), is_hot)
    hot_lookup = table.filter(is_hot)
    # Ignore the session's threshold: broadcasting these few rows is what prevents the skew.
    if measure_size_bytes(hot_lookup) <= MAX_BROADCAST_BYTES:
        hot_lookup = F.broadcast(hot_lookup)
    hot_joined = rows.filter(is_hot_or_null).join(hot_lookup, keys, how)
    return hot_joined.unionByName(rows.filter(~is_hot_or_null).join(table, keys, how))


def cross_join_options(rows: DataFrame, options: DataFrame) -> DataFrame:
    """Cross join summary rows with ``options``, broadcasting ``options`` if it is small enough."""
    return rows.crossJoin(broadcast_if_small(options))


def _value_bytes(value: Column, data_type: DataType) -> Column:
    slot_bytes = F.lit(8).cast("long")
    if isinstance(data_type, StructType):
        return sum(
            (_value_bytes(value[field.name], field.dataType) for field in data_type),
            slot_bytes,
        )
    if isinstance(data_type, ArrayType):
        sizes = F.transform(
            value, lambda element: _value_bytes(element, data_type.elementType)
        )
        return F.coalesce(
            F.aggregate(sizes, slot_bytes, lambda acc, size: acc + size), slot_bytes
        )
    if isinstance(data_type, StringType | BinaryType):
        return F.coalesce(slot_bytes + F.octet_length(value), slot_bytes)
    return slot_bytes
