"""Evaluate the models on held-out labels and check that their results are reproducible."""

import math
from collections import Counter, defaultdict

import numpy as np
import pandas as pd
import pytest

from botsieve.functions.epoch import to_epoch_micros
from botsieve.models.clusters import cluster_addresses
from botsieve.plans import models, traffic_sql
from botsieve.plans.inputs import TEST_LABELS_START
from botsieve.sinks.tables import SnapshotTable
from tests.support import brute_force
from tests.support.events import event, create_events_df
from tests.support.rows import MICROS_PER_SECOND, from_spark, from_sql, from_table

LABEL_CUTOFF_MICROS = to_epoch_micros(TEST_LABELS_START)


def load_known_labels(data_dir, since=0):
    labels = from_table(data_dir, "ip_labels")
    known_labels = (
        row
        for row in labels
        if row["is_bot"] is not None and row["labelled_at"] >= since
    )
    return {row["ip"]: row["is_bot"] for row in known_labels}


def load_profiles(data_dir):
    return (
        pd.DataFrame(from_sql(data_dir, traffic_sql.IP_PROFILES))
        .set_index("ip")
        .sort_index()
    )


def to_pandas_by_ip(df):
    return pd.DataFrame(from_spark(df)).set_index("ip").sort_index()


def roc_auc(scores, labels):
    labelled = pd.DataFrame(
        {"score": pd.Series(scores), "bot": pd.Series(labels)}
    ).dropna()
    is_bot = labelled["bot"].astype(bool)
    n_pos, n_neg = is_bot.sum(), (~is_bot).sum()
    assert min(n_pos, n_neg) >= 50
    return (labelled["score"].rank()[is_bot].sum() - n_pos * (n_pos + 1) / 2) / (
        n_pos * n_neg
    )


def kmeans_cost(points, rng):
    centroids = points[[rng.integers(len(points))]]
    while len(centroids) < 6:
        min_sq_distances = ((points[:, None] - centroids) ** 2).sum(2).min(1)
        centroids = np.vstack(
            [
                centroids,
                points[
                    rng.choice(len(points), p=min_sq_distances / min_sq_distances.sum())
                ],
            ]
        )
    for _ in range(100):
        sq_distances = ((points[:, None] - centroids) ** 2).sum(2)
        centroids = (
            pd.DataFrame(points).groupby(sq_distances.argmin(1)).mean().to_numpy()
        )
    return sq_distances.min(1).sum()


def test_classifier_scores_every_ip(spark, awkward_dir):
    scored = to_pandas_by_ip(models.bot_classifier(spark, awkward_dir))
    split_by_ip = dict.fromkeys(load_known_labels(awkward_dir), "train")
    split_by_ip |= dict.fromkeys(
        load_known_labels(awkward_dir, LABEL_CUTOFF_MICROS), "test"
    )
    assert list(scored.index) == list(load_profiles(awkward_dir).index)
    assert list(scored["label_set"]) == [
        split_by_ip.get(ip, "unlabelled") for ip in scored.index
    ]
    assert scored["score"].between(0, 1).all()
    assert (scored["predicted_bot"] == (scored["score"] >= 0.5)).all()


def test_classifier_detects_held_out_bots_reproducibly(spark, recorded_dir):
    scored, rerun = (
        to_pandas_by_ip(models.bot_classifier(spark, recorded_dir)) for _ in range(2)
    )
    assert list(scored["score"]) == pytest.approx(list(rerun["score"]), abs=1e-8)

    labels = load_known_labels(recorded_dir, LABEL_CUTOFF_MICROS)
    held_out = scored[scored["label_set"] == "test"]
    is_bot = held_out.index.map(labels).to_numpy(bool)
    predicted = held_out["predicted_bot"]
    assert roc_auc(scored["score"], labels) >= 0.95
    assert 2 * (is_bot & predicted).sum() / (is_bot.sum() + predicted.sum()) >= 0.85


def test_stream_scores_every_interval(spark, awkward_dir):
    interval = 600 * MICROS_PER_SECOND
    events = brute_force.drop_incomplete_rows(from_table(awkward_dir, "ad_events"))
    expected = Counter(
        ((e["arrival_ts"] // interval + 1) * interval, e["ip"]) for e in events
    )
    rows = from_spark(models.bot_scoring_stream(spark, awkward_dir))
    assert len(rows) == len(expected)
    assert {
        (row["interval_end"], row["ip"]): row["request_count"] for row in rows
    } == expected
    assert all(0 <= row["score"] <= 1 for row in rows)


def test_stream_scores_rank_held_out_bots_first(spark, recorded_dir):
    max_scores = defaultdict(float)
    for row in from_spark(models.bot_scoring_stream(spark, recorded_dir)):
        max_scores[row["ip"]] = max(max_scores[row["ip"]], row["score"])
    assert (
        roc_auc(max_scores, load_known_labels(recorded_dir, LABEL_CUTOFF_MICROS)) >= 0.9
    )


def test_clusters_are_compact_and_reproducible(spark, data_dir):
    profiles = load_profiles(data_dir)
    request_counts = profiles["request_count"]
    features = np.c_[
        np.log(request_counts),
        np.log(profiles["categories_count"]),
        profiles["click_count"] / request_counts,
    ]
    points = (features - features.mean(0)) / features.std(0)
    clustered, rerun = (
        to_pandas_by_ip(models.behaviour_clusters(spark, data_dir)) for _ in range(2)
    )
    assert clustered["cluster_no"].equals(rerun["cluster_no"])
    assert clustered["request_count"].equals(request_counts)

    assignments = clustered["cluster_no"].to_numpy()
    assert set(assignments) == set(range(6))
    centroids = pd.DataFrame(points).groupby(assignments).mean().to_numpy()
    distances = np.linalg.norm(points[:, None] - centroids, axis=2)
    assigned_distances = distances[np.arange(len(points)), assignments]
    assert list(clustered["distance"]) == pytest.approx(
        list(assigned_distances), abs=1e-9
    )
    assert (distances.argmin(1) == assignments).mean() >= 0.99
    rng = np.random.default_rng(0)
    assert (assigned_distances**2).sum() <= 1.15 * min(
        kmeans_cost(points, rng) for _ in range(10)
    )


@pytest.mark.parametrize("kinds", [1, 4, 6, 7])
def test_cluster_count_is_capped_by_distinct_points(spark, tmp_path, kinds):
    rows = [
        event(f"{n}-{suffix}", 0)
        for n in range(kinds)
        for suffix in "abc"
        for _ in range(n + 1)
    ]
    model_table = SnapshotTable(spark, str(tmp_path))
    clustered = to_pandas_by_ip(
        cluster_addresses(create_events_df(spark, rows), model_table)
    )
    assert set(clustered["cluster_no"]) == set(range(min(kinds, 6)))
    assert model_table.read().count() == min(kinds, 6)
    assert model_table.notes(0)["click_share"] == {"mean": 0, "spread": 0}


def test_outliers_are_exactly_the_top_five_percent(spark, data_dir):
    scored = to_pandas_by_ip(models.ip_anomaly_scores(spark, data_dir))
    assert scored["request_count"].equals(load_profiles(data_dir)["request_count"])
    assert np.isfinite(scored["anomaly_score"]).all()
    ranking = sorted(
        scored.index, key=lambda ip: (-scored["anomaly_score"][ip], ip.encode())
    )
    assert set(scored.index[scored["is_outlier"]]) == set(
        ranking[: math.ceil(len(ranking) / 20)]
    )


def test_anomaly_scores_rank_bots_first(spark, recorded_dir):
    scores = to_pandas_by_ip(models.ip_anomaly_scores(spark, recorded_dir))[
        "anomaly_score"
    ]
    assert roc_auc(scores, load_known_labels(recorded_dir)) >= 0.85
