"""Whole jobs over a folder of event tables.

Each job takes a ``SparkSession`` and the folder holding the tables and returns a
DataFrame; jobs that must write also take an output folder. They compose the
operators of ``sigsift.operators`` and leave planning to Catalyst.
"""
