"""Column expressions shared by batch and streaming jobs.

Everything here builds ``pyspark.sql.Column`` objects from built-in functions,
so the work stays in the JVM inside whole-stage code generation.
"""
