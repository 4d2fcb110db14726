"""Turn messy annual well production filings into validated analytical tables with Spark."""

__version__ = "0.1.0"
