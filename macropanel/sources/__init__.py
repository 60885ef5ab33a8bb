"""Readers for the input tables and for the CSV, XLSX, HTML and JSON documents stored in them."""
