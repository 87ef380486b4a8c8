"""A Spark data warehouse for fatal road crashes: data cleaning, star schema, reports and association rule mining."""

__version__ = "0.1.0"
