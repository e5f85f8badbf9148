"""Whole jobs and the ``(spark, root)`` query functions built from the operators.

``root`` is a folder holding one Parquet dataset per input table
(``<root>/features.parquet`` and so on).
"""
