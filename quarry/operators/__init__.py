"""DataFrame -> DataFrame jobs, one module per data domain."""
