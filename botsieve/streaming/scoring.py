"""Score live traffic with a trained model instead of the fixed rules."""

from pyspark.sql import DataFrame

from botsieve.folders import Folder
from botsieve.models.classifier import score
from botsieve.models.features import aggregate_interval_activity, interval_features
from botsieve.settings import DEFAULT_TIMING, Timing
from botsieve.sinks.tables import UpsertTable
from botsieve.streaming.runner import AVAILABLE_NOW, Job, Trigger, start

SCORE_KEYS = ("interval_end", "ip")


def start_scoring(
    events: DataFrame,
    model_path: str,
    table: UpsertTable,
    checkpoint: str,
    timing: Timing = DEFAULT_TIMING,
    trigger: Trigger = AVAILABLE_NOW,
) -> Job:
    """Upsert each IP's score per interval into a table keyed by ``SCORE_KEYS``.

    A checkpoint is pinned to the model it was created with, so a table never mixes two models.
    """
    checkpoint_dir = Folder(events.sparkSession, checkpoint)
    if not checkpoint_dir.has("model-path"):
        checkpoint_dir.write_text("model-path", model_path)
    elif (pinned_model_path := checkpoint_dir.read_text("model-path")) != model_path:
        raise ValueError(f"{checkpoint} belongs to the model at {pinned_model_path}")

    watermarked = events.withWatermark(
        "arrival_ts", f"{timing.watermark_delay_s} seconds"
    )
    scores = score(
        aggregate_interval_activity(watermarked), interval_features(), model_path
    )
    scores = scores.select(*SCORE_KEYS, "request_count", "score")
    return start(
        scores, table.upsert, checkpoint_dir.child("progress"), trigger, "update"
    )
