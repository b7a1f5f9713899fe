"""Column-level helpers; every one is a composition of Spark built-ins."""
