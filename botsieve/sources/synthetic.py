"""Generate labelled synthetic traffic at any scale, for load testing and rule validation."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from botsieve.functions.addresses import BOT_NETWORK, USER_NETWORK, make_ip_address
from botsieve.functions.integers import int_div

_ROWS_PER_TASK = 2_000_000


@dataclass(frozen=True)
class _TrafficProfile:
    is_bot: bool
    network: str
    categories: range
    click_percent: int


# Bots visit twice as many categories as users and click three times as often.
_USER_PROFILE = _TrafficProfile(
    False, USER_NETWORK, range(1000, 1010), click_percent=25
)
_BOT_PROFILE = _TrafficProfile(True, BOT_NETWORK, range(1000, 1020), click_percent=75)


@dataclass(frozen=True)
class Load:
    """Settings for the traffic generator.

    Attributes:
        start_s: start time in epoch seconds.
        user_rate: total events per second across all users, each from a distinct user.
        bot_rate: events per second from each bot.
    """

    start_s: int
    duration_s: int = 600
    users: int = 60_000
    bots: int = 1
    user_rate: int = 10
    bot_rate: int = 10
    seed: int = 0

    def __post_init__(self) -> None:
        if min(self.duration_s, self.bots, self.user_rate, self.bot_rate) < 0:
            raise ValueError(
                "the duration, the number of bots and the rates cannot be negative"
            )
        if self.users < max(self.user_rate, 1):
            raise ValueError(
                "there must be at least one user, and no fewer than user_rate"
            )

    @property
    def events_per_second(self) -> int:
        return self.user_rate + self.bots * self.bot_rate


def generate_traffic(spark: SparkSession, config: Load) -> DataFrame:
    """Return ``unix_time``, ``is_bot``, ``slot``, ``ip``, ``category_id`` and ``event_type``.

    ``slot`` indexes the rows within each second, separately for users and bots. Random values are
    hashes of the seed and the row key, so the output is independent of partitioning and retries.
    """
    # A fixed step from a random start yields distinct users as long as it covers under one cycle.
    max_step = config.users // max(config.user_rate, 1)
    step = _seeded_random_int(config, "step", max_step, "unix_time") + 1
    user_id = (
        _seeded_random_int(config, "start", config.users, "unix_time")
        + F.col("slot") * step
    ) % config.users
    bot_id = int_div(F.col("slot"), max(config.bot_rate, 1))
    return _events(spark, config, _USER_PROFILE, config.user_rate, user_id).unionByName(
        _events(spark, config, _BOT_PROFILE, config.bots * config.bot_rate, bot_id)
    )


def _events(
    spark: SparkSession,
    config: Load,
    profile: _TrafficProfile,
    rate: int,
    host_id: Column,
) -> DataFrame:
    num_rows = config.duration_s * rate
    num_partitions = max(
        spark.sparkContext.defaultParallelism, num_rows // _ROWS_PER_TASK
    )
    row_keys = spark.range(num_rows, numPartitions=num_partitions).select(
        (int_div(F.col("id"), max(rate, 1)) + config.start_s).alias("unix_time"),
        F.lit(profile.is_bot).alias("is_bot"),
        (F.col("id") % max(rate, 1)).cast("int").alias("slot"),
    )
    category = _seeded_random_int(
        config, "category", len(profile.categories), *row_keys.columns
    )
    is_click = (
        _seeded_random_int(config, "type", 100, *row_keys.columns)
        < profile.click_percent
    )
    return row_keys.select(
        "*",
        make_ip_address(profile.network, host_id).alias("ip"),
        (category + profile.categories.start).cast("int").alias("category_id"),
        F.when(is_click, "click").otherwise("view").alias("event_type"),
    )


def _seeded_random_int(config: Load, salt: str, bound: int, *key_cols: str) -> Column:
    return F.pmod(F.xxhash64(F.lit(f"{config.seed}/{salt}"), *key_cols), F.lit(bound))
