"""Train, compare, serve and monitor classifiers that predict high taxi fares, on Spark."""

__version__ = "0.1.0"
