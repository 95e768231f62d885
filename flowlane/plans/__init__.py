"""Named jobs. Each takes a SparkSession and the folder holding its input tables,
runs the job (as a stream where the job is a stream) and returns its result table
as a DataFrame. Checkpoints and outputs go to a fresh folder under the session's
``spark.checkpoint.dir``."""
