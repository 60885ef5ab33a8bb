"""Spark jobs, organized into one package per data domain.

A job is a function ``(spark, input_dir)`` that returns a DataFrame. Jobs that publish tables also
take ``output_dir`` and return the data they wrote. Their steps are DataFrame transformations
defined in the same modules and can be reused with any data source.
"""
