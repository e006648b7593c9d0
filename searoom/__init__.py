"""Searoom finds, explains and ranks close encounters between ships in AIS position reports."""

__version__ = "0.1.0"
