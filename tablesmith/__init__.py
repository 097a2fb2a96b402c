"""tablesmith: table wrangling, data preparation and classical machine learning on Spark.

Every operator is a DataFrame function, a Column function or a ``pyspark.ml`` stage, so work is
planned by Catalyst and runs distributed. ``tablesmith.plans`` holds the named jobs built from them.
"""

__version__ = "0.1.0"
