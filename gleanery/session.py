"""SparkSession creation and configuration. On a cluster, pass your own session to the jobs."""

import re
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

# By default Spark gives each task at least a few MB, which here can be millions of compressed rows.
SMALL_TASK_CONF = {
    "spark.sql.files.openCostInBytes": "128k",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "256k",
}


def local_session(cores: int | str = "*", memory: str = "4g") -> SparkSession:
    """Get or create a local SparkSession."""
    defaults = {
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
        "spark.driver.memory": memory,
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.shuffle.partitions": "8",
        # Recording the Python call site of every expression doubles the time to build a plan.
        "spark.python.sql.dataFrameDebugging.enabled": "false",
        **SMALL_TASK_CONF,
    }
    builder = SparkSession.builder.master(f"local[{cores}]").appName("gleanery")
    return builder.config(map=defaults).getOrCreate()


def is_local(spark: SparkSession) -> bool:
    """Return whether the session runs in local mode, with all tasks in the driver process."""
    return re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master) is not None


@contextmanager
def settings(spark: SparkSession, changes: Mapping[str, object]) -> Iterator[None]:
    """Temporarily override session settings, restoring the previous values on exit."""
    previous_conf = {key: spark.conf.get(key, None) for key in changes}
    for key, value in changes.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in previous_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
