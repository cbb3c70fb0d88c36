"""An append-only folder of Parquet segments that supports batch and streaming reads."""

import uuid

from pyspark.sql import DataFrame, SparkSession

from rollcall.files import Folder
from rollcall.runtime import WRITE_OPTIONS
from rollcall.sinks.store import Step

# Limit the micro-batch size so that a stream catching up on a backlog commits its progress incrementally.
MAX_BYTES_PER_INCREMENT = 64 << 30

_SEGMENTS = "segments"


def stream_parquet(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read the Parquet files at or below `path` as a stream."""
    options = {
        "recursiveFileLookup": "true",
        "maxBytesPerTrigger": str(MAX_BYTES_PER_INCREMENT),
    }
    return spark.readStream.schema(schema).options(**options).parquet(path)


class SegmentFolder:
    """Stages each segment in a temporary folder and renames it into place, so streams never see a partial write.

    The rename is atomic on HDFS, ABFS and local disks, but not on S3.
    """

    def __init__(self, spark: SparkSession, root: str, schema: str):
        self.spark = spark
        self._folder = Folder(spark, root)
        self._schema = schema
        self._folder.make(_SEGMENTS)

    def has_applied(self, step: Step | None) -> bool:
        """Return whether a segment already exists for `step`."""
        return step is not None and self._folder.exists(_segment_path(step))

    def append(self, df: DataFrame, step: Step | None = None) -> DataFrame:
        """Write a segment unless one already exists for `step`, then read it back from storage."""
        segment = _segment_path(step or Step("once", uuid.uuid4().hex))
        if not self._folder.exists(segment):
            with self._folder.temporary("_drafts/") as staging_folder:
                df.write.options(**WRITE_OPTIONS).parquet(self._folder / staging_folder)
                self._folder.move(staging_folder, segment)
        return self._read(segment)

    def read(self) -> DataFrame:
        """Read all segments as a batch."""
        return self._read(_SEGMENTS)

    def stream(self) -> DataFrame:
        """Read all existing and future segments as a stream."""
        return stream_parquet(self.spark, self._folder / _SEGMENTS, self._schema)

    def _read(self, path: str) -> DataFrame:
        return (
            self.spark.read.schema(self._schema)
            .option("recursiveFileLookup", "true")
            .parquet(self._folder / path)
        )


def _segment_path(step: Step) -> str:
    return f"{_SEGMENTS}/{step.digest()}"
