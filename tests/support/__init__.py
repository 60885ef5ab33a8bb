"""Test data builders, comparison helpers and naive reference implementations of the jobs."""
