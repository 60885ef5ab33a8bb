"""Structured Streaming jobs that incrementally update published tables as input files arrive.

A job processes all available files and stops, or keeps running if given a ``poll`` interval. When
restarted with the same output folder, it resumes from its checkpoint. Revisions are accepted no
matter how late, so there are no watermarks. Rows carry their own precedence columns, so results do
not depend on batch boundaries or arrival order.

For a landed table, each micro-batch is one completed landing. It also retracts the rows of files
that the landing replaced or withdrew, so a stream always matches the batch job on the same table.
"""
