"""Library configuration options and their defaults."""

from __future__ import annotations

from dataclasses import dataclass


def _require_positive(settings: object, *names: str) -> None:
    for name in names:
        if getattr(settings, name) <= 0:
            raise ValueError(f"{name} must be positive, got {getattr(settings, name)}")


@dataclass(frozen=True)
class Credibility:
    """Review weighting: the purchase factor times ``1 + reputation_step * reputation``."""

    verified_factor: float = 1.5
    unverified_factor: float = 0.5
    reputation_step: float = 0.1


@dataclass(frozen=True)
class Batching:
    """Window duration and request size for batching incoming reviews for the scoring model."""

    window_seconds: int = 30
    reviews_per_request: int = 200

    def __post_init__(self) -> None:
        _require_positive(self, "window_seconds", "reviews_per_request")


@dataclass(frozen=True)
class DropRule:
    """Alert and severity thresholds for a drop in a product's recent scores below its baseline.

    The first ``baseline_size`` reviews form the baseline. After that the latest ``window_size``
    reviews are compared with it, and an alert starts a cooldown of ``window_size`` reviews.
    When idle checks are enabled, the cooldown also ends after ``idle_seconds`` without a review.
    """

    baseline_size: int = 60
    window_size: int = 15
    threshold_pct: float = 20.0
    critical_pct: float = 50.0
    high_pct: float = 40.0
    medium_pct: float = 20.0
    idle_seconds: float = 10.0

    def __post_init__(self) -> None:
        _require_positive(self, "baseline_size", "window_size", "idle_seconds")

    @property
    def first_check(self) -> int:
        """The 1-based position of a product's first review that can trigger an alert."""
        return self.baseline_size + self.window_size

    @property
    def idle_micros(self) -> int:
        return round(self.idle_seconds * 1_000_000)


@dataclass(frozen=True)
class Flushing:
    """Flush intervals in seconds for scoring batches and each table's writes; 0 means no delay."""

    scoring_seconds: float = 30.0
    reviews_seconds: float = 20.0
    analysis_seconds: float = 20.0
    ranking_seconds: float = 20.0
    alerts_seconds: float = 0.0


@dataclass(frozen=True)
class GenerationConfig:
    """Writing styles for model-generated labelled reviews, and the cause of a simulated drop."""

    styles: tuple[str, ...] = (
        "a one-line verdict",
        "a list of pros and cons",
        "a diary of the first evening",
        "advice on buying it as a gift",
    )
    cause: str = "servers that have been unreachable all week"


@dataclass(frozen=True)
class CallLimits:
    """Limits on calls to a language model.

    ``concurrency`` limits in-flight calls per task. A job persists its replies roughly every
    ``calls_per_save`` calls, so a job failure loses at most that many replies.
    """

    timeout_seconds: float = 300.0
    max_tokens: int = 8_000
    attempts: int = 3
    backoff_seconds: float = 1.0
    concurrency: int = 4
    calls_per_save: int = 100_000

    def __post_init__(self) -> None:
        _require_positive(
            self,
            "timeout_seconds",
            "max_tokens",
            "attempts",
            "concurrency",
            "calls_per_save",
        )
