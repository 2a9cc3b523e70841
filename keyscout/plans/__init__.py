"""Jobs and reports. Each report takes a SparkSession and a directory of input tables, and returns a DataFrame.

Reports that also persist tables write them to `output_dir`, or to a new directory under `spark.checkpoint.dir`.
"""
