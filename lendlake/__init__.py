"""Loan-portfolio analytics on Apache Spark, built around a daily contract-level data tape."""

__version__ = "0.1.0"
