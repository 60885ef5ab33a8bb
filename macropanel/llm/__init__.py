"""Operators that prepare a text corpus for training a language model.

Unless documented otherwise, operators expect an integer ``doc_id`` column and a ``text`` column.
``queries`` applies each operator to the tables in an input directory. Nothing else in the library
depends on this package.
"""
