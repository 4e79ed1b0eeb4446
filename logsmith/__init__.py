"""logsmith: server-log analytics on Spark.

Raw web-server and FTP-server log lines are detected, parsed into four typed
event tables and queried with report panels, alert feeds, search, paging and
export, all as lazy DataFrame plans that Catalyst optimises and Spark
distributes.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
