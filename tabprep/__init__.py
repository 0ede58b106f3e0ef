"""tabprep: table profiling, data preparation and regression evaluation on Spark.

Every operator takes and returns Spark DataFrames.  Stateless steps are plain
``DataFrame -> DataFrame`` functions; fitted steps (imputers, encoders, scalers) are
``pyspark.ml`` estimators whose models can be saved and reloaded.  Only bounded fitted
statistics (medians, means, vocabularies, bucket counts) ever reach the Spark driver.
"""

__version__ = "0.1.0"
