"""Runnable jobs: each takes a SparkSession and the folder holding the stored
tables (`<data_dir>/<table>.parquet`) and returns the job's result DataFrame.

They fix the run parameters (clock, windows, limits) of the standard daily
workload and delegate all work to the operators and table builders.
"""
