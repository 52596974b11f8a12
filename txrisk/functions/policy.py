"""The approve / review / block decision policy and its cost model."""

from dataclasses import dataclass
from decimal import Decimal

from txrisk.functions.sql import double


@dataclass(frozen=True)
class Thresholds:
    """Inclusive score thresholds for manual review and blocking. Infinity disables a threshold."""

    review: float
    block: float

    def __post_init__(self):
        if not self.review <= self.block:
            raise ValueError(
                f"review threshold {self.review} is above block threshold {self.block}"
            )

    def decide(self, score: str = "score") -> str:
        return decision(score, double(self.review), double(self.block))


def decision(score: str, review_threshold: str, block_threshold: str) -> str:
    """Build the expression that maps a score to a decision. The thresholds are SQL expressions too."""
    return f"CASE WHEN {score} >= {block_threshold} THEN 'block' WHEN {score} >= {review_threshold} THEN 'review' ELSE 'approve' END"


def _decimal_literal(value: float | Decimal) -> str:
    return f"{Decimal(str(value)):f}BD"


@dataclass(frozen=True)
class Costs:
    """Cost parameters for reviewing and blocking payments. Missed fraud costs the transaction amount."""

    review: float = 5.0
    false_decline: float = 25.0
    catch_rate: float = 1.0

    def __post_init__(self):
        if min(self.review, self.false_decline) < 0 or not 0 <= self.catch_rate <= 1:
            raise ValueError(
                f"costs must not be negative and the catch rate must lie in [0, 1]: {self}"
            )

    def of_reviewing(self, row_count: str, fraud_amount: str) -> str:
        miss_rate = 1 - Decimal(str(self.catch_rate))
        return f"({_decimal_literal(self.review)} * ({row_count}) + {_decimal_literal(miss_rate)} * ({fraud_amount}))"

    def of_blocking(self, legitimate_count: str) -> str:
        return f"({_decimal_literal(self.false_decline)} * ({legitimate_count}))"

    def of_decision(
        self,
        row_count: str = "1",
        fraud_count: str = "is_fraud",
        fraud_amount: str = "is_fraud * transaction_amt",
    ) -> str:
        """Build the cost expression for the ``decision`` column, for one payment or a pre-aggregated group."""
        return f"""CASE decision WHEN 'block' THEN {self.of_blocking(f"{row_count} - {fraud_count}")}
            WHEN 'review' THEN {self.of_reviewing(row_count, fraud_amount)} ELSE {fraud_amount} END"""
