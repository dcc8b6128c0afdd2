"""demandlens: consumer demand analytics on Spark.

Profiles and cleans weekly retail sales, daily web search volume and social
post counts, aligns them on a weekly calendar by product theme, and computes
market share, close competitors, emerging themes, seasonality and lead/lag
between the signals; then builds features and fits regression models with
Spark MLlib.  Every operator is a plain function over DataFrames that handles
all themes in one distributed job.
"""

__version__ = "0.1.0"
