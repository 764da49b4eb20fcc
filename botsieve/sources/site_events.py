"""Adapter for the website's event feed, which has numeric user ids and JSON properties."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from botsieve.functions.addresses import USER_NETWORK, make_ip_address
from botsieve.functions.wire import json_member
from botsieve.operators.decode import with_parsed_json
from botsieve.operators.events import filter_complete_events

_FIRST_CATEGORY_ID = 1000
_NUM_CATEGORIES = 20


def to_ad_events(site_events: DataFrame) -> DataFrame:
    """Map site events to the detectors' input schema, dropping rows that cannot be mapped.

    The IP address is derived from ``user_id``, and the category from the integer ``k`` in
    ``props``. A ``ts`` without a time zone is interpreted as UTC.
    """
    k = json_member(F.col("document"), "k")
    k = F.when(F.schema_of_variant(k) == "BIGINT", k.try_cast("bigint"))
    ts = F.col("ts")
    if dict(site_events.dtypes)["ts"] == "timestamp_ntz":
        epoch = F.lit("1970-01-01").cast("timestamp_ntz")
        ts = F.timestamp_micros(F.timestamp_diff("MICROSECOND", epoch, ts))
    return filter_complete_events(
        with_parsed_json(
            site_events.filter(F.col("user_id") >= 0), F.col("props")
        ).select(
            make_ip_address(USER_NETWORK, F.col("user_id")).alias("ip"),
            ts.alias("ts"),
            F.when(k >= 0, k % _NUM_CATEGORIES + _FIRST_CATEGORY_ID)
            .cast("int")
            .alias("category_id"),
            "event_type",
        )
    )
