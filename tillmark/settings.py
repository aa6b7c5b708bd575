"""Business rules and constants shared by all jobs."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date, timedelta

SEED = 42
DAYS_PER_MONTH = 30.44
HOME_COUNTRY = "United Kingdom"

# The name under which the calibrated production model logs its scores.
FINAL_MODEL = "final"

# Cutoff dates of the training snapshot and of the comparison snapshot used in drift reports.
TRAINING_CUTOFF = date(2011, 6, 9)
COMPARISON_CUTOFF = date(2011, 3, 9)

# Expected date range of the transaction data.
FIRST_TRADING_DAY = date(2009, 12, 1)
LAST_TRADING_DAY = date(2011, 12, 9)


@dataclass(frozen=True)
class ChurnDefinition:
    """Time windows that define non-contractual churn.

    A customer who bought merchandise in the ``lookback_days`` up to and including ``cutoff`` has churned
    if no sale follows within ``horizon_days``. Features exclude all data after the cutoff date.
    """

    cutoff: date = TRAINING_CUTOFF
    horizon_days: int = 183
    lookback_days: int = 365

    def __post_init__(self) -> None:
        if self.horizon_days <= 0 or self.lookback_days <= 0:
            raise ValueError(
                f"horizon and lookback must be positive, got {self.horizon_days} and {self.lookback_days}"
            )

    @property
    def history_end(self) -> date:
        """Exclusive end date of the feature window."""
        return self.cutoff + timedelta(days=1)

    @property
    def eligible_from(self) -> date:
        """Inclusive start date of the window in which a purchase makes a customer eligible."""
        return self.history_end - timedelta(days=self.lookback_days)

    @property
    def outcome_end(self) -> date:
        """Exclusive end date of the outcome window, in which a sale marks a customer as retained."""
        return self.history_end + timedelta(days=self.horizon_days)

    @property
    def feature_slice(self) -> dict[str, object]:
        """Spec of the feature partition that a build with this definition overwrites."""
        return {"cutoff_date": self.cutoff}

    @property
    def label_slice(self) -> dict[str, object]:
        """Spec of the label partition that a build with this definition overwrites."""
        return {"cutoff_date": self.cutoff, "horizon_days": self.horizon_days}


DEFAULT_DEFINITION = ChurnDefinition()
