"""rivulet: batch and streaming analytics jobs expressed as Spark DataFrame plans.

Every public job is a function from DataFrames (or a SparkSession and a folder of
tables) to a DataFrame. Nothing is collected to the driver; Catalyst plans the work.
"""

__version__ = "0.1.0"
