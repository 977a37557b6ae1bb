"""Service-level analytics for issue-tracker data, built on Spark DataFrames."""

from dueline.functions.business_clock import BusinessClock
from dueline.policy import STANDARD_POLICY, SlaPolicy
from dueline.session import build_session, configure

__all__ = [
    "STANDARD_POLICY",
    "BusinessClock",
    "SlaPolicy",
    "build_session",
    "configure",
]
