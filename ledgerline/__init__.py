"""Spark analytics for a cloud-products shop: cleaned views, contracted marts, metrics and data tests."""
