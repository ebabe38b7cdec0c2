"""Configuration for alert rules and log messages."""

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

# Maximum number of servers per request, and the polling interval in seconds.
REQUEST_LIMIT = 50
POLL_SECONDS = 300

# Three poll intervals: observations further apart than this are not continuous.
CONTINUITY_SECONDS = 900


@dataclass(frozen=True)
class AlertRule:
    """Alert when a server exceeds ``threshold`` players, at most ``daily_limit`` times a day."""

    threshold: int = 10
    daily_limit: int = 4

    def __post_init__(self) -> None:
        if self.threshold < 0 or self.daily_limit < 0:
            raise ValueError("threshold and daily_limit must not be negative")

    def busy(self, players_col: str = "top_players") -> Column:
        """Return a predicate for ``players_col`` being strictly above the threshold."""
        return F.col(players_col) > self.threshold


@dataclass(frozen=True)
class Wording:
    """Message templates for log lines and alert subjects.

    Log messages must not end in a colon and digits, which reports would parse as a player count.
    """

    idle: str = "No activity"
    active: str = "Activity found"
    alert: str = "Sending alert"
    no_alert: str = "Alert limit of {limit} reached."
    failure: str = "Delivery failed:"
    subject: str = "ACTIVITY"

    def limit_notice(self, rule: AlertRule) -> str:
        """Format the log message for an active poll that does not trigger an alert."""
        return self.no_alert.replace("{limit}", str(rule.daily_limit))


DEFAULT_RULE = AlertRule()
DEFAULT_WORDING = Wording()
