"""The wire format: one JSON object per event.

    {"unix_time": 1709547452, "category_id": 1042, "ip": "192.0.2.7", "type": "click"}

Parsing is strict. The text must start with a JSON object whose top-level ``ip`` and ``type`` are
strings and whose ``category_id`` and ``unix_time`` are integer-valued numbers. Other keys and
trailing text are ignored, and the last value of a duplicate key is used.
"""

from datetime import UTC, datetime
from enum import Enum

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from botsieve.functions.epoch import to_epoch_micros
from botsieve.functions.integers import int_div

EVENT_JSON_KEYS = ("unix_time", "category_id", "ip", "type")

_EARLIEST_MICROS = to_epoch_micros(datetime.min.replace(tzinfo=UTC))
_LATEST_MICROS = to_epoch_micros(datetime.max.replace(tzinfo=UTC))

_SQL_TYPE_TO_JSON_TYPE = {
    "STRING": "string",
    "BOOLEAN": "boolean",
    "VOID": "null",
    "ARRAY": "array",
    "OBJECT": "object",
}


class TimeUnit(Enum):
    """The unit of ``unix_time``. Each value is the number of microseconds per unit."""

    SECONDS = 1_000_000
    MILLISECONDS = 1_000
    MICROSECONDS = 1

    def to_timestamp(self, unix_time: Column) -> Column:
        """Convert ``unix_time`` to a timestamp; null outside the years 1 to 9999."""
        in_range = unix_time.between(
            _EARLIEST_MICROS // self.value, _LATEST_MICROS // self.value
        )
        return F.when(in_range, F.timestamp_micros(unix_time * self.value))

    def from_timestamp(self, ts: Column | str) -> Column:
        """Convert ``ts`` to units since the epoch, truncating toward zero."""
        return int_div(F.unix_micros(ts), self.value)


def allow_duplicate_json_keys(spark: SparkSession) -> None:
    """Make the session's JSON parser accept duplicate keys; Spark has no per-call option for it."""
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")


def decode_utf8(payload: Column) -> Column:
    """Decode bytes as UTF-8, replacing each malformed sequence with U+FFFD."""
    return F.make_valid_utf8(payload.cast("string"))


def json_members(document: Column) -> Column:
    """Return a parsed JSON document's top-level members as a map; null unless it is an object."""
    return F.try_variant_get(document, "$", "map<string,variant>")


def json_member(document: Column, key: str) -> Column:
    """Return the value of a top-level key in a parsed JSON document; null if it is missing."""
    return F.try_variant_get(document, f"$.{key}", "variant")


def json_type(value: Column) -> Column:
    """Return the JSON type name: 'string', 'number', 'boolean', 'null', 'array' or 'object'."""
    type_map = F.create_map(
        *(F.lit(name) for pair in _SQL_TYPE_TO_JSON_TYPE.items() for name in pair)
    )
    sql_type = F.substring_index(F.schema_of_variant(value), "<", 1)
    return F.coalesce(type_map[sql_type], F.lit("number"))


def json_string(value: Column) -> Column:
    """Return the text of a JSON string; null for any other type."""
    return F.when(F.schema_of_variant(value) == "STRING", value.cast("string"))


def json_integer(value: Column, exact_fallback: Column) -> Column:
    """Convert an integer-valued JSON number (1000, 1000.0, 1e3) to BIGINT; null for anything else.

    Uses ``exact_fallback`` where the parser has rounded the number to a double.
    """
    sql_type = F.schema_of_variant(value)
    bigint_value = value.try_cast("bigint")
    return (
        F.when(sql_type == "BIGINT", bigint_value)
        .when(sql_type == "DOUBLE", exact_fallback)
        .when(sql_type.like("DECIMAL(%,0)"), bigint_value)
    )


def serialize_event(unix_time: Column) -> Column:
    """Serialize the event as ASCII-only JSON, so that no string value can introduce a line break."""
    fields = F.struct(
        unix_time.alias("unix_time"),
        "category_id",
        "ip",
        F.col("event_type").alias("type"),
    )
    return F.to_json(fields, {"writeNonAsciiCharacterAsCodePoint": "true"})
