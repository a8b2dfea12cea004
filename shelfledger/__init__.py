"""Retail price tracking on Spark: a product catalogue, a price log and the reports built on them."""
