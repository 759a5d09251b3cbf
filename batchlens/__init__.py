"""batchlens: which sensors watched each production batch, and between which times.

A library of Spark DataFrame operators and jobs for batch-plant data: it
turns raw sensor tag sheets into a described catalog, validates and collapses
stage logs, infers pipe transfers from rule sheets, matches sensors to the
batches they watched, and publishes the results with a load log.
"""

__version__ = "0.1.0"
