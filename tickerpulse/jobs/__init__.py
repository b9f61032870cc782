"""Runnable jobs. Each takes a SparkSession and the root folder holding the input tables, runs one unit of
work over the whole tables, writes any table it produces under the warehouse root (or `target_root`),
and returns its result as a DataFrame."""
