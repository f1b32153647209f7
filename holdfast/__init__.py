"""Subscription churn analytics on Spark: from a raw activity log to a priced retention offer."""
