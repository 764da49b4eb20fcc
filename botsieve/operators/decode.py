"""Parse raw text into typed events. Malformed input never raises an error."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from botsieve.functions import json_limits, wire
from botsieve.functions.wire import TimeUnit

_DECODED_COLUMNS = ("unix_time", "category_id", "ip", "event_type", "ts")


def with_parsed_json(df: DataFrame, text: Column) -> DataFrame:
    """Add ``document``: the strict JSON value at the start of ``text`` as a VARIANT, or null.

    A failed parse is retried only for long text, which may be valid but exceed the parser's limits.
    """
    wire.allow_duplicate_json_keys(df.sparkSession)
    parsed_df = _with_columns_evaluated_once(
        df.withColumn("_text", text), document=F.try_parse_json("_text")
    )
    is_long = F.octet_length("_text") > json_limits.MIN_REJECTED_LENGTH
    fallback_parse = F.when(
        is_long, F.try_parse_json(json_limits.normalize_to_parser_limits("_text"))
    )
    return parsed_df.withColumn("document", F.coalesce("document", fallback_parse))


def decode(df: DataFrame, text: Column, unit: TimeUnit) -> DataFrame:
    """Add the event columns, the raw ``unix_time``, and ``reason``, which is null for valid rows.

    The reason is 'json' for text that does not start with a strict JSON object, and otherwise the
    first JSON key whose value is missing, null, of the wrong type, fractional or out of range.
    """
    document = F.col("document")
    raw_fields = {
        f"_{key}": wire.json_member(document, key) for key in wire.EVENT_JSON_KEYS
    }
    # These contain lambdas, which would disable codegen for the whole generator below.
    integer_fields = {
        name: wire.json_integer(
            F.col(name), json_limits.extract_exact_integer("_text", name[1:])
        )
        for name in ("_unix_time", "_category_id")
    }
    typed_df = _with_columns_evaluated_once(
        with_parsed_json(df, text).withColumns(raw_fields).withColumns(integer_fields),
        is_object=F.col("_ip").isNotNull() | wire.json_members(document).isNotNull(),
        unix_time=F.col("_unix_time"),
        category_id=F.col("_category_id").try_cast("int"),
        ip=wire.json_string(F.col("_ip")),
        event_type=wire.json_string(F.col("_type")),
    )
    reason = (
        F.when(~F.col("is_object"), "json")
        .when(F.col("category_id").isNull(), "category_id")
        .when(F.col("ts").isNull(), "unix_time")
        .when(F.col("ip").isNull(), "ip")
        .when(F.col("event_type").isNull(), "type")
    )
    return typed_df.withColumn("ts", unit.to_timestamp(F.col("unix_time"))).select(
        *df.columns, *_DECODED_COLUMNS, reason.alias("reason")
    )


def decode_records(
    records: DataFrame, unit: TimeUnit = TimeUnit.MILLISECONDS
) -> DataFrame:
    """Decode the binary ``payload`` of topic records."""
    return decode(records, wire.decode_utf8(F.col("payload")), unit)


def decode_for_detection(records: DataFrame, unit: TimeUnit) -> DataFrame:
    """Like :func:`decode_records`, but only invalid records keep their payload."""
    payload = F.when(F.col("reason").isNotNull(), F.col("payload"))
    return decode_records(records, unit).withColumn("payload", payload)


def decode_lines(lines: DataFrame, unit: TimeUnit = TimeUnit.SECONDS) -> DataFrame:
    """Decode the ``line_text`` of event-file lines."""
    return decode(lines, wire.decode_utf8(F.col("line_text")), unit)


def filter_valid_records(decoded_df: DataFrame) -> DataFrame:
    return decoded_df.filter(F.col("reason").isNull()).drop("reason")


def rejected(decoded_df: DataFrame) -> DataFrame:
    """Return the invalid rows with their original columns and rejection ``reason``."""
    return decoded_df.filter(F.col("reason").isNotNull()).drop(*_DECODED_COLUMNS)


def _with_columns_evaluated_once(df: DataFrame, **columns: Column) -> DataFrame:
    # Catalyst inlines a projected expression into every filter that it pushes down, which would
    # parse each row several times. A generator acts as an optimisation barrier.
    struct_col = F.struct(*(column.alias(name) for name, column in columns.items()))
    return df.select("*", F.inline(F.array(struct_col)))
