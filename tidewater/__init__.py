"""tidewater: change-data-capture mirrors on Spark.

Landed change rows are wrapped in one envelope and appended to a raw change
log; per load batch the latest event of every key wins, and the winners are
merged into soft-deleting mirror tables.  Everything is expressed with the
DataFrame API so Catalyst can prune, push down and plan the shuffles.
"""

__version__ = "0.1.0"
