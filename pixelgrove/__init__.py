"""Spark jobs to scan, featurise, reduce, search, downsample and classify labelled image datasets."""

__version__ = "0.1.0"
