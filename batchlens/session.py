"""A Spark session with the settings these jobs are designed for.

For applications that run the jobs; the library itself never changes the
settings of a session it is given.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

RECOMMENDED = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256m",
    "spark.sql.files.maxPartitionBytes": "256m",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.sql.session.timeZone": "UTC",
}


def plant_session(app_name: str = "batchlens", checkpoint_dir: str | None = None, **overrides: str) -> SparkSession:
    """Builds (or returns) a session with the recommended settings plus ``overrides``.

    ``checkpoint_dir`` must name storage every executor can reach (HDFS, an
    object store); it becomes ``spark.checkpoint.dir`` when given.
    """
    builder = SparkSession.builder.appName(app_name)
    settings = dict(RECOMMENDED)
    if checkpoint_dir:
        settings["spark.checkpoint.dir"] = checkpoint_dir
    settings.update({k.replace("__", "."): v for k, v in overrides.items()})
    for key, value in settings.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()
