"""deuce: season-file ingestion, validated warehouse loads and match analytics on Spark.

The package turns wide per-season match files into validated dimension and
fact tables, keeps them current as corrected files arrive, and runs the
profiling and regression analyses over the joined analysis table.  Every job
is expressed with the DataFrame API so Catalyst plans it and the work is
partitioned across the cluster.
"""

__all__ = ["functions", "sources", "operators", "warehouse", "plans", "streaming"]
