"""Distributed training, scoring and search for the image classifiers."""
