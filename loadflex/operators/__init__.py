"""DataFrame operators built from Spark SQL functions, windows, joins and MLlib."""
