"""Window and threshold parameters shared by the feature, label and scoring code."""

from __future__ import annotations

from dataclasses import dataclass, replace


@dataclass(frozen=True)
class Windows:
    """Feature and label windows in days before the anchor time.

    Features use ``[M - f_start, M - f_end)`` and labels ``[M - t_start, M - t_end)``,
    where ``M`` is the latest warehouse line time.
    """

    f_start: int = 60
    f_end: int = 30
    t_start: int = 30
    t_end: int = 0

    def shifted(self, days: int) -> "Windows":
        """Move every window ``days`` further back in time."""
        return replace(
            self,
            f_start=self.f_start + days,
            f_end=self.f_end + days,
            t_start=self.t_start + days,
            t_end=self.t_end + days,
        )


SCORING_WINDOWS = Windows(60, 30, 30, 0)
TRAINING_WINDOWS = SCORING_WINDOWS.shifted(60)

HISTORY_PERIOD_DAYS = 30
AUC_GATE = 0.7
DECISION_THRESHOLD = 0.5
SEGMENT_HIGH = 0.7
SEGMENT_MEDIUM = 0.4
DRIFT_THRESHOLD_PCT = 20.0
OUTCOME_HORIZON_DAYS = 30
