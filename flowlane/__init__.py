"""flowlane: stream analytics jobs on Spark DataFrames and Structured Streaming.

Operators take and return DataFrames and work on tables and streams alike. Jobs in
``flowlane.plans`` wire a source, operators and a sink together; each job takes a
SparkSession and the folder holding its input tables.
"""

__version__ = "0.1.0"
