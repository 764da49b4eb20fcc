"""Query plans for rule evaluation, evasion analysis and parameter tuning."""

from pyspark.sql import DataFrame, SparkSession

from botsieve.analysis import evasion, tuning, verdicts
from botsieve.models.thresholds import learn_thresholds
from botsieve.plans.inputs import TEST_LABELS_START, read_events
from botsieve.sources.tables import read_table


def rule_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count detections by which combination of the three rules triggered them."""
    return verdicts.count_rule_combinations(read_events(spark, data_dir))


def detector_disagreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the ticks and IPs on which the windowed and trailing detectors disagree."""
    return verdicts.find_detector_disagreements(read_events(spark, data_dir))


def repeat_inflated_detections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find detections that would not occur if events were deduplicated."""
    return verdicts.find_detections_caused_by_duplicates(read_events(spark, data_dir))


def first_rule_breach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the event at which each IP first violated a rule."""
    return verdicts.find_first_violations(read_events(spark, data_dir))


def detection_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each bot's elapsed time and clicks before the trailing detector flagged it."""
    return verdicts.compute_time_to_detection(read_events(spark, data_dir))


def detection_evidence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the events in each bot's busiest flagged window, as evidence for disputes."""
    return verdicts.evidence(read_events(spark, data_dir))


def near_threshold_ips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find IPs that consistently stay just under the request threshold."""
    return evasion.find_near_limit_addresses(read_events(spark, data_dir))


def click_only_ips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find IPs that evade the ratio rule by sending clicks but no views."""
    return evasion.find_clicks_without_views(read_events(spark, data_dir))


def subnet_swarms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find subnets where IPs that are not flagged individually violate a rule in aggregate."""
    return evasion.find_suspicious_subnets(read_events(spark, data_dir))


def rule_set_evaluation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute precision and recall for each candidate set of thresholds."""
    rule_sets = read_table(spark, data_dir, "rule_sets")
    labels = read_table(spark, data_dir, "ip_labels")
    return tuning.score_rule_sets(read_events(spark, data_dir), rule_sets, labels)


def learned_rule_thresholds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit thresholds on the earlier training labels and evaluate them on the later test labels."""
    labels = read_table(spark, data_dir, "ip_labels")
    return learn_thresholds(read_events(spark, data_dir), labels, TEST_LABELS_START)


def profile_quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate upper quantiles of the three metrics, to compare thresholds with real traffic."""
    return tuning.compute_metric_quantiles(read_events(spark, data_dir))


def window_length_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare detections and flagged IPs across window lengths."""
    return tuning.compare_window_lengths(read_events(spark, data_dir))


def block_lifetime_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare blocked traffic and total blocked time across block TTLs."""
    writes = read_table(spark, data_dir, "block_writes")
    return tuning.compare_block_ttls(writes, read_events(spark, data_dir))


def watermark_delay_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the number of dropped late events across watermark delays."""
    return tuning.compare_watermark_delays(read_events(spark, data_dir))
