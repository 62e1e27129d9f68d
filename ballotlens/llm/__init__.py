"""Preparing text for language-model training, on Spark DataFrames.

Each module holds one operator: a function of DataFrames with its own parameters, and a
thin job of ``(spark, folder)`` that applies it to the stored tables.
"""
