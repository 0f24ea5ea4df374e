"""signalworks: Spark jobs for call records, web logs, posts, product catalogues and keyed tables.

Every job is a plain function from DataFrames to DataFrames built from Spark's own
expressions, so Catalyst can prune columns, push filters into the Parquet scan and
run the work as whole-stage generated code on the executors.  Each domain module in
``signalworks.plans`` also offers ``run_*(spark, tables_dir)`` functions that read the
named Parquet tables from a folder and run one report end to end.
"""

__version__ = "0.1.0"
