"""Read-only lookup table that executors memory-map, sorted by the XXH64 digest of each key.

The file uses the Arrow IPC format, so column reads are zero-copy. All workers on a host share one
copy in the page cache, and only the pages accessed by a binary search are read.
"""

import uuid

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkFiles
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.llm.arrays import digests, lengths_to_parent_indices, ranges
from skyledger.storage.workspace import shared_folder

_WRITE_BYTES = 8 * 2**20


def publish_digest_array(entries: DataFrame) -> str:
    """Write `entries` to a file sorted by key digest and distribute it to all executors.

    The caller must ensure that `key` is unique and that the rows fit in driver memory. The file
    stays in the shared folder until the application ends, so replacement executors can fetch it
    too. Returns the file name to pass to `DigestArray.mapped`.
    """
    spark = entries.sparkSession
    table = entries.withColumn("digest", F.xxhash64("key")).orderBy("digest").toArrow()
    sink = pa.BufferOutputStream()
    with pa.ipc.new_file(sink, table.schema) as writer:
        writer.write(
            pa.record_batch([c.combine_chunks() for c in table.columns], table.schema)
        )
    content = memoryview(sink.getvalue())

    file = shared_folder(spark) / f"digests-{uuid.uuid4().hex}.arrow"
    stream = file.file_system.create(file.hadoop_path, False)
    try:
        for start in range(0, len(content), _WRITE_BYTES):
            stream.write(bytes(content[start : start + _WRITE_BYTES]))
    finally:
        stream.close()
    file.file_system.deleteOnExit(file.hadoop_path)
    spark.sparkContext.addFile(
        file.file_system.makeQualified(file.hadoop_path).toString()
    )
    return file.name


class DigestArray:
    """Lookup table over `rows` sorted by ascending `digest`, each storing its full `key`."""

    def __init__(self, rows: pa.RecordBatch):
        self.rows = rows
        self._digests = rows["digest"].to_numpy()

    @classmethod
    def mapped(cls, name: str) -> "DigestArray":
        """Memory-map this executor's copy of a published file."""
        return cls(pa.ipc.open_file(pa.memory_map(SparkFiles.get(name))).get_batch(0))

    def find(self, keys: pa.Array, digest=digests) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices of the keys found and the indices of their matching rows.

        The full key is compared for every row with a matching digest, so hash collisions cause
        neither false positives nor false negatives.
        """
        key_digests = digest(keys.to_pylist()).view(np.int64)
        starts = np.searchsorted(self._digests, key_digests)
        counts = np.searchsorted(self._digests, key_digests, "right") - starts
        key_indices = lengths_to_parent_indices(counts)
        row_indices = ranges(starts, counts)
        is_match = pc.equal(
            keys.take(key_indices), self.rows["key"].take(row_indices).cast(keys.type)
        )
        is_match = is_match.to_numpy(zero_copy_only=False)
        return key_indices[is_match], row_indices[is_match]
