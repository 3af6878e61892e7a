"""DataFrame-to-DataFrame operators; every one stays a lazy Spark plan."""
