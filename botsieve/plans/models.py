"""Query plans for the machine learning detectors."""

from pyspark.sql import DataFrame, SparkSession

from botsieve.models.anomalies import score_anomalies
from botsieve.models.classifier import classify_addresses, train_interval_model
from botsieve.models.clusters import cluster_addresses
from botsieve.plans.inputs import TEST_LABELS_START, read_events
from botsieve.sinks.tables import SnapshotTable, UpsertTable
from botsieve.sources.replay import replay, split_evenly
from botsieve.sources.tables import read_table
from botsieve.streaming.scoring import SCORE_KEYS, start_scoring
from botsieve.workspace import new_scratch_path


def bot_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each IP's bot probability with a model trained on labels before the test cutoff."""
    events = read_events(spark, data_dir)
    labels = read_table(spark, data_dir, "ip_labels")
    return classify_addresses(
        events, labels, TEST_LABELS_START, new_scratch_path(spark, "classifier")
    )


def bot_scoring_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a model, score the ingested events as a stream, and return the scores per interval."""
    work_dir = new_scratch_path(spark, "scoring")
    events = read_events(spark, data_dir)
    labels = read_table(spark, data_dir, "ip_labels")
    train_interval_model(events, labels, TEST_LABELS_START, f"{work_dir}/model")
    table = UpsertTable(spark, f"{work_dir}/scores", SCORE_KEYS)
    for stream in replay(split_evenly(events, "arrival_ts"), f"{work_dir}/feed"):
        start_scoring(
            stream, f"{work_dir}/model", table, f"{work_dir}/checkpoint"
        ).wait()
    return table.read().drop("batch_id")


def behaviour_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group IPs into six clusters by behaviour."""
    model_table = SnapshotTable(spark, new_scratch_path(spark, "clusters"))
    return cluster_addresses(read_events(spark, data_dir), model_table)


def ip_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute an anomaly score for each IP and flag the top 5%."""
    return score_anomalies(read_events(spark, data_dir))
