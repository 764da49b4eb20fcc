"""Detect bots in advertising clickstreams with Spark and maintain a blocklist with a TTL."""

from botsieve.settings import Thresholds, Timing

__all__ = ["Thresholds", "Timing"]
