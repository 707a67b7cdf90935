"""General DataFrame operators. Each takes column names as arguments."""
