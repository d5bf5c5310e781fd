"""Predefined jobs over the warehouse tables. Each takes a SparkSession and the folder containing the tables.

Each ``*_sql`` module holds the DuckDB reference queries used to test the corresponding job module.
"""
