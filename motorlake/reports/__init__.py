"""Reporting model measures and the report pages built from them.

Every report takes a ``Star``, so any report can be filtered with ``star.sliced(...)``.
"""
