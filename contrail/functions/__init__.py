"""Column builders shared by batch and streaming jobs.

Every builder returns a ``pyspark.sql.Column`` made of built-in expressions,
so it stays inside whole-stage code generation.
"""
