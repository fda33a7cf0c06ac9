"""seagrid: map-ready tables from geo-tagged ocean observations, built on Spark.

The package turns raw weather, microplastic and ocean-surface readings into
validated, grid-snapped tables and map layers. Every job is a Spark
DataFrame plan; see README.md for the list of jobs.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
