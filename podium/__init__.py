"""Competition scoring and leaderboards on Spark.

The package turns raw result uploads, the portal's posted scores and the
open-outcry trade feed into cleaned fact tables, tiered weighted standings,
zero-filled team and trader standings, ledger rankings, penalty runs,
leaderboards and audits. Every report is a DataFrame plan; small tables that
several of its steps read are written once while the plan is built.
"""

__all__ = ["session", "sources", "functions", "operators", "plans", "streaming", "reports", "jobs"]
