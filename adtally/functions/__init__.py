"""Column expressions shared by the adtally jobs; all built-in Spark functions."""
