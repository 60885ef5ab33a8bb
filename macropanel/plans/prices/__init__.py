"""Daily market prices from stored web pages: history, panels and price statistics."""
