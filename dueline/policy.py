"""The service-level agreement (SLA) policy used to score issues."""

from collections.abc import Mapping
from dataclasses import dataclass, field

# Business hours allowed for each priority under the standard SLA.
STANDARD_TARGET_HOURS = {"High": 24, "Medium": 72, "Low": 120}


@dataclass(frozen=True)
class SlaPolicy:
    """Business hours, SLA targets and reporting labels.

    Attributes:
        target_hours: Business hours allowed per priority. Priorities are matched exactly; an
            unlisted priority has no target and always fails the SLA.
        work_start_hour: The hour at which the business day starts.
        work_end_hour: The hour at which the business day ends.
        time_zone: The IANA time zone for business hours and holidays.
        country_code: The country whose holiday calendar applies.
        hours_per_day: Divisor that converts hours to reported days. It is a reporting convention
            and independent of the length of the business day.
        open_status: The status that excludes an issue from Gold.
        unassigned_label: Placeholder for a missing id or name in the analyst report.
    """

    target_hours: Mapping[str, int] = field(default_factory=STANDARD_TARGET_HOURS.copy)
    work_start_hour: int = 8
    work_end_hour: int = 18
    time_zone: str = "UTC"
    country_code: str = "BR"
    hours_per_day: float = 8
    open_status: str = "Open"
    unassigned_label: str = "Unassigned"

    def __post_init__(self) -> None:
        if not self.target_hours or min(self.target_hours.values()) <= 0:
            raise ValueError(
                "target_hours needs at least one priority, and positive hours"
            )
        if self.hours_per_day <= 0:
            raise ValueError("hours_per_day must be positive")

    @property
    def priorities(self) -> list[str]:
        """The priorities that have a target."""
        return list(self.target_hours)


STANDARD_POLICY = SlaPolicy()
