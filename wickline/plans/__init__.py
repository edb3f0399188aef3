"""Job definitions. Each takes a SparkSession and an input directory, and returns a DataFrame.

Jobs that write output accept an ``output_dir``, which defaults to the application's scratch
space. Jobs that use a model accept a ``model_dir``; if it is omitted, the application trains a
model on first use and caches it in its scratch space.
"""
