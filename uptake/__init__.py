"""Uptake: rank accounts for credit offers from a bank's raw files and explain each score."""

__version__ = "0.1.0"
