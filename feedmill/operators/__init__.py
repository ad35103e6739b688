"""DataFrame-to-DataFrame operators the queries and jobs are built from."""
