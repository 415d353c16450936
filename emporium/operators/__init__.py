"""Generic DataFrame operators: each takes column names as arguments and
returns a DataFrame built from built-in Spark expressions."""
