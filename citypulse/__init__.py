"""citypulse: crowd-movement analytics on Apache Spark.

GPS pings are cleaned, snapped to a grid, counted into heatmaps at several
time resolutions, grouped into per-user trajectories and mined for places that
people visit together (frequent itemsets and association rules).  Every job is
a DataFrame-to-DataFrame function; the end-to-end jobs in ``citypulse.plans``
read tables from a folder and return (or store) their results.
"""

__all__ = ["session"]
