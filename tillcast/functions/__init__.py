"""Column expression helpers. These functions build Columns without triggering a Spark job."""
