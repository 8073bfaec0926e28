"""Analytics of online-store behaviour logs on Apache Spark.

The package turns raw event logs (views, cart changes, purchases) into
activity and turnover rollups, leaderboards, popularity rankings and
histograms, all as lazy DataFrame transformations.
"""

__version__ = "0.1.0"
