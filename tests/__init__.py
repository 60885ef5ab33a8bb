"""Tests for macropanel."""
