"""Batch and streaming analytics for a mobile recharge platform and its shop, on Apache Spark."""
