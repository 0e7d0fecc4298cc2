"""Column expressions that parse and normalise raw feed text (all native Spark functions)."""
