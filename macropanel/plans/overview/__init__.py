"""Cross-source overview jobs."""
