"""Retail credit-risk analytics on Spark.

Builds labelled customer cohorts from operational tables, turns landed
credit-proposal responses into hourly and daily applicant counts per store
(batch and Structured Streaming), profiles and prepares the wide analysis
extract, and trains and compares first-payment-default classifiers with
MLlib. Every job is a function of a SparkSession and a folder of tables.
"""

from creditflow.session import build_session, work_dir

__all__ = ["build_session", "work_dir"]
