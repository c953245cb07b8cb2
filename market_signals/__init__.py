"""Daily stock prices and financial news on Spark: datasets, features, models and signals."""

__version__ = "0.1.0"
