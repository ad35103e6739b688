"""Query plans: each function takes ``(spark, folder)`` with ``folder`` holding
the pipeline tables and returns a DataFrame."""
