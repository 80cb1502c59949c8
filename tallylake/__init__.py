"""Payments and subscription revenue analytics on PySpark, from landing-zone exports to reporting tables."""
