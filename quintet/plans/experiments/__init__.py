"""Evaluation of classifiers from a log of their cross-validation scores."""
