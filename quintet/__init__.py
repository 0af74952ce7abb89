"""Quintet: five families of analyses as Spark jobs.

Film recommendations, post sentiment, passenger survival, notebook mining and sound classification, built from
column functions (``functions``), DataFrame operators (``operators``) and readers and writers (``sources``).
Batch jobs are in ``plans`` and streaming jobs are in ``streaming``.
"""

__version__ = "0.1.0"
