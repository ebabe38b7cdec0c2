"""Game-server activity monitoring, alerting and reporting on Spark.

A *feed* is one monitored game and map. A *response* is the raw server list that a poller fetched
for a feed, and a *poll* is a successfully decoded response. The monitor turns polls into decisions,
alerts and a text log; the reports aggregate that log into peak player counts.
"""

from lobbylens.rules import AlertRule, Wording
from lobbylens.session import build_session

__all__ = ["AlertRule", "Wording", "build_session"]
