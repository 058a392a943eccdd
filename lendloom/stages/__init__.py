"""Preprocessing stages for ``pyspark.ml`` that can be fitted, saved and applied to new data."""
