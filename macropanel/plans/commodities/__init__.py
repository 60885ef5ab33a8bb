"""Commodity prices from wide CSV files and from monthly price-board workbooks."""
