"""Per-run logging of metrics, such as row counts, and of rejected inputs."""

import json
import logging
import uuid
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from gleanery.folder import Folder

logger = logging.getLogger("gleanery")


class RunLog:
    """The log of a single run, stored under `path` alongside those of earlier runs.

    Metrics are written to `events/` as JSON lines and to the `gleanery` logger. Row-level logs,
    which can be as large as the input, are written to `NAME/run=ID/` as Parquet.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.folder = Folder(spark, path)
        self.run_id = f"{datetime.now(UTC):%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:8]}"
        self.events: list[dict] = []

    def record(self, event: str, **metrics: object) -> None:
        """Record metrics for one step of the run."""
        entry = {
            "run": self.run_id,
            "step": len(self.events),
            "event": event,
            **metrics,
        }
        line = json.dumps(entry, default=str)
        (self.folder / "events").create_file(
            f"{self.run_id}-{entry['step']:06d}.json", line + "\n"
        )
        self.events.append(entry)
        logger.info(line)

    def write_list(self, name: str, df: DataFrame) -> None:
        """Append rows, such as rejected inputs, to this run's row-level log `name`."""
        df.write.mode("append").parquet(self._list_path(name))

    def read_list(self, name: str) -> DataFrame:
        """Return all rows that this run has logged under `name`."""
        return self.spark.read.parquet(self._list_path(name))

    def _list_path(self, name: str) -> str:
        return f"{self.folder.path}/{name}/run={self.run_id}"
