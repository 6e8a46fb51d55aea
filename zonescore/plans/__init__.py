"""Entry points, one per query, taking a Spark session and the folder of input tables."""
