"""Entry points for all reports and jobs, each taking a SparkSession and a folder of input tables.

Jobs that write output use a new folder under ``spark.checkpoint.dir`` and return the written
data. Use ``pricemart.plans`` and ``pricemart.streaming`` to choose the output location.

Each function has a matching ``_SQL`` constant with an independent reference implementation in
DuckDB SQL, over views named after the input tables. The tests compare the two results.
"""
