"""emlak: cleaning, profiling, pricing and quoting of property listings on Spark.

The library turns scraped listing captures and CSV exports into a clean
training table, trains a boosted-tree price model with `pyspark.ml`, evaluates
it, and turns whole tables of free-text price requests into quotes, in batch
or as Structured Streaming jobs. Every step is a DataFrame transformation, so
Spark plans, partitions and scales it.
"""

__version__ = "0.1.0"
