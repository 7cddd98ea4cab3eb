"""Model training, scoring, comparison and persistence. All training is done by ``pyspark.ml``."""
