"""Business parameters for a pipeline run."""

from dataclasses import dataclass
from datetime import date


@dataclass(frozen=True)
class Settings:
    """Configuration for a pipeline run.

    Reports use ``today`` instead of the system clock, so any past run can be reproduced.

    Attributes:
        today: last day that snapshots and lifecycles cover.
        tenant_channel: channel whose users the tenant and revenue-share marts describe.
        tenant_api_channel: the same tenant's name in the API log.
        masked_channel: channel replaced with the owner's brand in anonymised vouchers.
        trial_plans: internal plans excluded from the attempt funnel.
        inactivity_days: days without a purchase or visit after which a user lapses.
        currency: currency of spend reports; other currencies are excluded, never converted.
        slow_call_ms: latency threshold in milliseconds above which an API call counts as slow.
    """

    today: date = date(2024, 1, 1)
    tenant_channel: str = "BANK_A"
    tenant_api_channel: str = "API_A"
    masked_channel: str = "APP_B"
    trial_plans: tuple[str, ...] = ("Plan 5", "Plan 6")
    inactivity_days: int = 30
    currency: str = "GBP"
    slow_call_ms: int = 1000

    def month_start(self, months_ago: int = 0) -> date:
        """Return the first day of the month ``months_ago`` months before ``today``."""
        year, month = divmod(
            self.today.year * 12 + self.today.month - 1 - months_ago, 12
        )
        return date(year, month + 1, 1)


DEFAULTS = Settings()
