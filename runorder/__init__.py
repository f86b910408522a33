"""runorder: rank-history analytics on Spark.

The library loads race-timing feeds (meetings, sessions, a sparse change log of
running order, weather and rosters), numbers each moment at which the order
changed, and turns the sparse log into a dense timeline of every competitor's
rank, for any number of sessions at once. Every step is a DataFrame
transformation, so Catalyst plans it and the work spreads over the cluster.
"""

__version__ = "0.1.0"
