"""Preparation of language-model training data: one module per operator.

Operators take and return DataFrames; the module-level functions of ``(spark, data_dir)``
apply an operator to its whole table.
"""
