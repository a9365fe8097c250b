"""Spark-native tournament analytics and forecasting.

Turns match, goal and shootout feeds into a team-by-edition feature panel,
trains weighted `pyspark.ml` ensembles for goals scored and stage reached,
validates them on a held-out edition and forecasts a roster.
"""

__version__ = "0.1.0"
