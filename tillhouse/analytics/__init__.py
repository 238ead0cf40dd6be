"""Exact and approximate analyses of sales, customers and sessions."""
