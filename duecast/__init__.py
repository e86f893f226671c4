"""Forecast which loans will miss their next installment, with Spark DataFrames and Spark ML."""

from duecast.settings import Search, Settings, TreeSettings
from duecast.sources.book import LoanBook

__all__ = ["LoanBook", "Search", "Settings", "TreeSettings"]
