"""Business rules shared by all jobs: transaction types, limits, score weights, tiers and costs."""

from typing import NamedTuple

# Transaction types. The two high-risk types move money out of a customer's control.
TRANSACTION_TYPES = ("CASH_IN", "CASH_OUT", "DEBIT", "PAYMENT", "TRANSFER")
HIGH_RISK_TYPES = ("TRANSFER", "CASH_OUT")
MERCHANT_PREFIX = "M"

# Monitoring rule thresholds. A value must be strictly above a threshold to trigger its rule.
REPORTING_LIMIT = 200_000
ELEVATED_AMOUNT = 100_000
BALANCE_TOLERANCE = 1
STRUCTURING_COUNT_THRESHOLD = 5
REPEATED_PAIR_THRESHOLD = 10
SPIKE_FACTOR = 3

# Weights of the classifier and the anomaly detector in the 0-100 risk score.
PROBABILITY_WEIGHT = 0.7
ANOMALY_WEIGHT = 0.3

# Fraud probability thresholds: the default, and the cost-sensitive one used for alerting.
DEFAULT_THRESHOLD = 0.5
OPERATING_THRESHOLD = 0.06

SEED = 42


class Costs(NamedTuple):
    """The cost in dollars of a false negative (missed fraud) and a false positive (false alarm)."""

    missed_fraud: float = 500.0
    false_alarm: float = 8.0

    def total(self, false_negatives, false_positives):
        """Return the total cost of the given error counts, which may be numbers or columns."""
        return false_negatives * float(self.missed_fraud) + false_positives * float(
            self.false_alarm
        )


DEFAULT_COSTS = Costs()


class RiskLevel(NamedTuple):
    """A risk score band with the SLA, routing and action for its transactions."""

    name: str
    score_min: int
    score_max: int
    sla_hours: int | None
    route: str
    action: str


# The four risk bands with their SLAs and analyst actions, in ascending order of severity.
LOW = RiskLevel("Low", 0, 25, None, "auto_approve", "Auto-approve (sample 1%)")
MEDIUM = RiskLevel("Medium", 25, 50, 24, "daily_review", "Daily batch review")
HIGH = RiskLevel("High", 50, 75, 1, "priority_queue", "Priority queue (SLA 1h)")
CRITICAL = RiskLevel(
    "Critical", 75, 100, 0, "page", "Immediate escalation / page on-call"
)
RISK_LEVELS = (LOW, MEDIUM, HIGH, CRITICAL)
