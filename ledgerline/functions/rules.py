"""Business rules: customer segments, risk tiers and risk scores.

Thresholds and weights are parameters whose defaults are the published rules.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F


@dataclass(frozen=True)
class SegmentThresholds:
    """Lower bounds of unrounded total notional for each customer segment."""
    whale: float = 400000
    high_value: float = 100000
    active: float = 30000


@dataclass(frozen=True)
class RiskWeights:
    """Points per event of each severity and per compliance flag, and the cap."""
    high: int = 25
    medium: int = 10
    low: int = 3
    compliance_flag: int = 20
    cap: int = 100


# Accepted category values (the declared domains of the raw and mart columns).
TRADE_TYPES = ("buy", "sell")
TRADE_STATUSES = ("filled", "pending", "cancelled")
ACCOUNT_TYPES = ("standard", "premium", "institutional")
RISK_PROFILES = ("low", "moderate", "high")
INSTRUMENT_TYPES = ("equity", "forex", "crypto", "etf", "commodity")
TRANSACTION_TYPES = ("trade_settlement", "deposit", "withdrawal", "fee")
SEVERITIES = ("low", "medium", "high")
CUSTOMER_SEGMENTS = ("whale", "high_value", "active", "light")
RISK_TIERS = ("critical", "elevated", "moderate", "low")

# Event types with their own counters in the risk mart.
FLAGGED_EVENT_TYPES = ("compliance_flag", "large_position", "rapid_trading", "concentration_risk")


def customer_segment(total_notional: Column, t: SegmentThresholds = SegmentThresholds()) -> Column:
    """Segment on unrounded notional; NULL notional is ``light``."""
    return (
        F.when(total_notional >= F.lit(t.whale), "whale")
        .when(total_notional >= F.lit(t.high_value), "high_value")
        .when(total_notional >= F.lit(t.active), "active")
        .otherwise("light")
    )


def risk_tier(high: Column, medium: Column, compliance: Column) -> Column:
    return (
        F.when((high >= 3) | (compliance >= 2), "critical")
        .when(high >= 1, "elevated")
        .when(medium >= 3, "moderate")
        .otherwise("low")
    )


def risk_score(high: Column, medium: Column, low: Column, compliance: Column,
               w: RiskWeights = RiskWeights()) -> Column:
    """Weighted event count capped at ``w.cap``; a compliance flag also counts by severity."""
    raw = high * w.high + medium * w.medium + low * w.low + compliance * w.compliance_flag
    return F.least(F.lit(w.cap).cast("bigint"), raw.cast("bigint"))
