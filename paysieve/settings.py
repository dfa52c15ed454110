"""Settings shared by the audit and test-data jobs."""

from __future__ import annotations

from dataclasses import asdict, dataclass

# Default reporting month for jobs that take a month parameter.
DEFAULT_MONTH = "2026-01"


@dataclass(frozen=True)
class AnomalyRates:
    """Expected or injected rate of each known anomaly, as a fraction of its table's rows."""

    missing_email: float = 0.01
    missing_signup: float = 0.01
    before_signup: float = 0.02
    duplicate_id: float = 0.01
    missing_amount: float = 0.01
    orphan_user: float = 0.01
    missing_event_type: float = 0.005
    out_of_window: float = 0.01

    def __post_init__(self) -> None:
        for name, rate in asdict(self).items():
            if not 0 <= rate <= 1:
                raise ValueError(
                    f"the rate {name} must lie between 0 and 1, not {rate}"
                )
