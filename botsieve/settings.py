"""Thresholds and timing settings shared by all detectors, jobs and reports."""

from dataclasses import asdict, dataclass


@dataclass(frozen=True)
class Thresholds:
    """Maximum metric values an IP can reach without being flagged. None disables a rule."""

    max_requests: int | None = 20
    max_categories: int | None = 5
    max_ratio: float | None = 5


@dataclass(frozen=True)
class Timing:
    """Window, watermark and TTL durations, in seconds.

    Attributes:
        window_s: length of the event-time window that the rules are evaluated on.
        slide_s: slide interval between windows. Its multiples since the epoch are called ticks.
        arrival_window_s: how long the trailing detector retains an event after it arrives.
        watermark_delay_s: how long the windowed detector waits for late events.
        block_ttl_s: time to live of a blocklist write.
    """

    window_s: int = 600
    slide_s: int = 30
    arrival_window_s: int = 660
    watermark_delay_s: int = 660
    block_ttl_s: int = 600

    def __post_init__(self) -> None:
        for name, seconds in asdict(self).items():
            min_seconds = 0 if name == "watermark_delay_s" else 1
            if seconds < min_seconds:
                raise ValueError(
                    f"{name} must be at least {min_seconds}, not {seconds}"
                )
        if self.window_s % self.slide_s:
            raise ValueError(
                "window_s must be a multiple of slide_s, so that windows end on ticks"
            )

    @property
    def window_ticks(self) -> int:
        """The number of sliding windows that each event belongs to."""
        return self.window_s // self.slide_s


DEFAULT_THRESHOLDS = Thresholds()
DEFAULT_TIMING = Timing()
DEFAULT_TTL_S = DEFAULT_TIMING.block_ttl_s
