"""Query plans for detecting coordinated groups of IPs."""

from pyspark.sql import DataFrame, SparkSession

from botsieve.analysis import rings
from botsieve.plans.inputs import read_events
from botsieve.sources.tables import read_table


def lockstep_ip_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of IPs that repeatedly click the same category in the same second."""
    return rings.find_synchronized_pairs(read_events(spark, data_dir))


def botnet_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find connected components of synchronized IP pairs, which can be blocked as a group."""
    return rings.find_synchronized_groups(read_events(spark, data_dir))


def lockstep_core(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the k-core of IPs that repeatedly click together, pruning chance co-occurrences."""
    return rings.find_k_core_addresses(read_events(spark, data_dir))


def suspicion_propagation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Propagate bot scores from confirmed bots to IPs that click the same categories."""
    labels = read_table(spark, data_dir, "ip_labels")
    return rings.propagate_bot_scores(read_events(spark, data_dir), labels)
