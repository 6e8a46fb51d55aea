"""zonescore: rank city zones for real-estate investment with Spark.

Subpackages: ``functions`` (column rules), ``sources`` (exports, weights,
score table, versioned folders), ``operators`` (profiles, scoring, tuning,
extraction, ranking), ``plans`` (one entry point per query over a tables
folder) and ``streaming`` (Structured Streaming jobs).
"""

__version__ = "0.1.0"
