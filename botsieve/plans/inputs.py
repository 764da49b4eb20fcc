"""Input readers and reference timestamps shared by the predefined queries."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from botsieve.operators.events import filter_complete_events
from botsieve.sources.tables import read_table

# The recorded traffic covers three days; the blocklist snapshot was taken at noon on day three.
DAY_1_START = datetime(2024, 3, 4, tzinfo=UTC)
DAY_2_START = datetime(2024, 3, 5, tzinfo=UTC)
DAY_3_START = datetime(2024, 3, 6, tzinfo=UTC)
SNAPSHOT_TIME = datetime(2024, 3, 6, 12, tzinfo=UTC)
END_OF_RECORDING = datetime(2024, 3, 7, tzinfo=UTC)

# Labels assigned at or after this time are held out from training.
TEST_LABELS_START = datetime(2024, 3, 14, tzinfo=UTC)


def read_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the ingested events whose four required fields are all non-null."""
    return filter_complete_events(read_table(spark, data_dir, "ad_events"))


def read_raw(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a table of unparsed JSON, repartitioning if it would leave at least half the cores idle."""
    df = read_table(spark, data_dir, table_name)
    parallelism = spark.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() * 2 > parallelism:
        return df
    return df.repartition(parallelism, *df.columns[:2])
