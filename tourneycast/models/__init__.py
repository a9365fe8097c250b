"""Learners, ensembles and accuracy measures built on pyspark.ml."""
