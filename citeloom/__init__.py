"""Citeloom: convert a scholarly catalog snapshot to sorted relational tables and compute bibliometrics with Spark."""

__version__ = "0.1.0"
