"""Entry points: each job takes a SparkSession and the folder of the feed's tables."""
