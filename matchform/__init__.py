"""Point-in-time football form features and outcome models on Spark.

The library turns shot-level match events into one row of pre-match
features per match, trains tree-ensemble classifiers for home win, draw
or away win, and evaluates forecasts and betting markets, all as
DataFrame plans that Spark distributes.
"""

__version__ = "0.1.0"
