"""The three bot detection rules and the two click-to-view ratios they use."""

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from botsieve.functions.integers import int_div
from botsieve.settings import Thresholds


def is_click() -> Column:
    return F.col("event_type") == "click"


def is_view() -> Column:
    return F.col("event_type") == "view"


def event_count_aggs() -> list[Column]:
    """Return aggregates for ``request_count`` (all events), ``click_count`` and ``view_count``."""
    return [
        F.count("*").alias("request_count"),
        F.count_if(is_click()).alias("click_count"),
        F.count_if(is_view()).alias("view_count"),
    ]


def whole_ratio(clicks: Column, views: Column) -> Column:
    """Return the windowed detector's ratio: truncated clicks per view, or 0 if there are no views."""
    return F.when(views > 0, int_div(clicks, views)).otherwise(0)


def fractional_ratio(clicks: Column, requests: Column) -> Column:
    """Return the trailing detector's ratio: clicks per non-click event, or 0 if there are none."""
    return F.when(requests > clicks, clicks / (requests - clicks)).otherwise(0.0)


def exceeds_limit(metric: Column, limit: Column | float | None) -> Column:
    """Check whether ``metric`` is strictly greater than ``limit``; false if either is null."""
    return F.coalesce(metric > F.lit(limit), F.lit(False))


@dataclass(frozen=True, eq=False)
class Figures:
    """The three per-IP metrics that the bot rules evaluate."""

    requests: Column
    categories: Column
    ratio: Column

    @classmethod
    def windowed(cls, prefix: str = "") -> "Figures":
        """Build the windowed detector's metrics from the profile columns with ``prefix``."""
        ratio = whole_ratio(F.col(f"{prefix}click_count"), F.col(f"{prefix}view_count"))
        return cls(
            F.col(f"{prefix}request_count"), F.col(f"{prefix}categories_count"), ratio
        )

    @classmethod
    def trailing(cls, prefix: str = "") -> "Figures":
        """Build the trailing detector's metrics from the profile columns with ``prefix``."""
        requests = F.col(f"{prefix}request_count")
        ratio = fractional_ratio(F.col(f"{prefix}click_count"), requests)
        return cls(requests, F.col(f"{prefix}categories_count"), ratio)

    def breaches(self, thresholds: Thresholds) -> dict[str, Column]:
        """Return a violation flag for each rule, keyed by output column name."""
        return {
            "by_requests": exceeds_limit(self.requests, thresholds.max_requests),
            "by_categories": exceeds_limit(self.categories, thresholds.max_categories),
            "by_ratio": exceeds_limit(self.ratio, thresholds.max_ratio),
        }

    def flagged(self, thresholds: Thresholds) -> Column:
        """Check whether any rule is violated, which flags the IP as a bot."""
        by_requests, by_categories, by_ratio = self.breaches(thresholds).values()
        return by_requests | by_categories | by_ratio

    def columns(self) -> list[Column]:
        """Return the metrics aliased to their column names in the detection schema."""
        return [
            self.requests.alias("request_count"),
            self.categories.alias("categories_count"),
            self.ratio.cast("double").alias("click_view_ratio"),
        ]
