"""Holdfast: churn and retention analytics on Spark.

Uses a table of betting sessions to label churned users (those who never deposit after their first
session), profile them, predict churn and estimate the cost and return of retention campaigns.
"""

__version__ = "0.2.0"
