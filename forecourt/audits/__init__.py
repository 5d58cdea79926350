"""Data quality audits for the source tables and model datasets."""

from forecourt.audits.datasets import (
    anchor_leakage_audit,
    eligibility_funnel,
    late_data_restatement,
    weekly_outcome_backtest,
)
from forecourt.audits.sources import (
    attribution_coverage,
    bridge_fanout_audit,
    repeated_transaction_audit,
    source_quality_report,
)

__all__ = [
    "anchor_leakage_audit",
    "attribution_coverage",
    "bridge_fanout_audit",
    "eligibility_funnel",
    "late_data_restatement",
    "repeated_transaction_audit",
    "source_quality_report",
    "weekly_outcome_backtest",
]
