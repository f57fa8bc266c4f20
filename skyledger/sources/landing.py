"""The landing zone: NDJSON files written by ingestion and read by the streaming job.

One file per poll would create millions of small files. Each delivery instead writes a few large
files, plus a Parquet manifest that maps line ranges in each file to the poll that produced them.

Delivery names include both the writer id and the delivery id, so writers can share a directory.
"""

import math
import uuid

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from skyledger import schemas
from skyledger.functions import bind_once
from skyledger.functions.clock import utc_day
from skyledger.operators.joins import lookup_join
from skyledger.schemas import INT, LANDED_RECORD, LONG, STRING
from skyledger.session import run_concurrently
from skyledger.sources.lines import parse_lines
from skyledger.storage.folder import Folder

FILES_PER_BATCH = 4
LINES_PER_FILE = 250_000
MIN_LINES_PER_FILE = 10_000

POLL_KEY = ("batch_name", "poller_id")
LINE_RANGE_SCHEMA = schemas.columns(
    batch_name=STRING, poller_id=LONG, first_line=LONG, lines=LONG
)
MANIFEST_SCHEMA = schemas.columns(file_no=INT, runs=ArrayType(LINE_RANGE_SCHEMA))

# Spark's file sources skip names that start with an underscore.
MANIFEST_FOLDER = "_manifest"
STAGING_FOLDER = "_staging"

LINE_OPTIONS = {"recursiveFileLookup": "true", "lineSep": "\n"}
JSON_OPTIONS = {"ignoreNullFields": "false", "maxRecordsPerFile": "0"}


def read_lines(landing: Folder) -> DataFrame:
    """Read raw lines from all files under a landing directory."""
    return landing.spark.read.options(**LINE_OPTIONS).text(landing.path)


def read_landed(landing: Folder) -> DataFrame:
    """Read and parse observations from all files under a landing directory."""
    return parse_lines(read_lines(landing))


def stream_landed(
    landing: Folder, files_per_batch: int | None = FILES_PER_BATCH
) -> DataFrame:
    """Stream observations from landed files, at most `files_per_batch` files per micro-batch.

    If `files_per_batch` is None, each micro-batch reads all available files.
    """
    reader = landing.spark.readStream.options(**LINE_OPTIONS)
    if files_per_batch is not None:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return parse_lines(reader.text(landing.create().path))


def restore_lines(
    landed_lines: DataFrame, landing: Folder, compression: str | None = None
) -> None:
    """Write a table of raw lines to a new landing directory, partitioned by landing date."""
    dated_lines = landed_lines.select(
        "line_text", utc_day("landed_at").alias("landed_on")
    )
    writer = dated_lines.hint("rebalance", "landed_on").write.partitionBy("landed_on")
    writer.text(landing.path, compression)


def get_or_create_writer_id(state_dir: Folder) -> str:
    """Return the id of the writer whose delivery state is in `state_dir`, creating it if needed."""
    writer_dir = state_dir / "_writer"
    if not writer_dir.names():
        writer_dir.mark(uuid.uuid4().hex)
    return writer_dir.names()[0]


def land_records(
    records: DataFrame,
    landing: Folder,
    writer_id: str,
    delivery_id: int,
    lines_per_file: int = LINES_PER_FILE,
) -> None:
    """Write records as one delivery, unless it is empty or this writer has already written it.

    `records` has the six landed fields, `response_id`, `batch_name` and `poller_id`, and should be
    cheap to recompute. The delivery is staged in a hidden directory and moved once complete.
    """
    delivery_dir = landing.create() / f"delivery_{writer_id}_{delivery_id}"
    if delivery_dir.exists() or not (count := records.count()):
        return
    # Write more, smaller files when cores would otherwise be idle.
    num_cores = landing.spark.sparkContext.defaultParallelism
    num_files = max(
        math.ceil(count / lines_per_file), min(num_cores, count // MIN_LINES_PER_FILE)
    )
    # Hash the response id along with the poll key so a large poll does not skew file sizes.
    bucketed = records.withColumn(
        "file_no", F.pmod(F.hash("response_id", *POLL_KEY), F.lit(num_files))
    )
    sorted_records = bucketed.repartition(num_files, "file_no").sortWithinPartitions(
        "file_no", *POLL_KEY
    )
    writer = sorted_records.select("file_no", *LANDED_RECORD.names).write.partitionBy(
        "file_no"
    )

    cumulative_lines = F.sum("lines").over(
        Window.partitionBy("file_no").orderBy(*POLL_KEY)
    )
    manifest = (
        bucketed.groupBy("file_no", *POLL_KEY)
        .agg(F.count("*").alias("lines"))
        .withColumn("first_line", cumulative_lines - F.col("lines") + 1)
        .groupBy("file_no")
        .agg(F.collect_list(F.struct(*LINE_RANGE_SCHEMA.names)).alias("runs"))
    )
    staging_dir = landing / STAGING_FOLDER / uuid.uuid4().hex
    run_concurrently(
        landing.spark,
        lambda: writer.options(**JSON_OPTIONS).json((staging_dir / "lines").path),
        lambda: (staging_dir / "manifest").write_parquet(manifest),
    )
    (staging_dir / "manifest").move_to(staging_dir / "lines" / MANIFEST_FOLDER)
    (staging_dir / "lines").move_to(delivery_dir)
    staging_dir.file_system.delete(staging_dir.hadoop_path, False)


def read_deliveries(landing: Folder) -> DataFrame:
    """Read each record written by `land_records`, with its writer, delivery id and poll key.

    Whole files are joined to their manifest rows before being split into lines.
    """
    spark = landing.spark
    delivery_dirs = [landing / name for name in landing.names("delivery_*_*")]

    def extract_from_path(pattern: str, data_type: str, name: str) -> Column:
        return (
            F.regexp_extract("_metadata.file_path", f".*/{pattern}/", 1)
            .cast(data_type)
            .alias(name)
        )

    delivery_cols = [
        extract_from_path(r"delivery_([^/]+)_\d+", "string", "writer"),
        extract_from_path(r"delivery_[^/]+_(\d+)", "long", "delivery_id"),
    ]
    manifests = (
        spark.read.schema(MANIFEST_SCHEMA)
        .parquet(
            *((folder / MANIFEST_FOLDER / "*.parquet").path for folder in delivery_dirs)
        )
        .select("*", *delivery_cols)
    )
    files = spark.read.text(
        [folder.path for folder in delivery_dirs],
        wholetext=True,
        recursiveFileLookup=True,
    ).select(
        "value", *delivery_cols, extract_from_path(r"file_no=(\d+)", "int", "file_no")
    )

    def slice_line_ranges(lines: Column) -> Column:
        return F.transform(
            "runs",
            lambda span: span.withField(
                "lines", F.slice(lines, span["first_line"], span["lines"])
            ),
        )

    line_ranges = F.inline(bind_once(F.split("value", "\n"), slice_line_ranges))
    record = F.inline(F.array(F.from_json("line", LANDED_RECORD)))
    return (
        lookup_join(files, manifests, ["writer", "delivery_id", "file_no"], "inner")
        .select("writer", "delivery_id", line_ranges)
        .withColumn("line", F.explode("lines"))
        .select("writer", "delivery_id", "poller_id", "batch_name", record)
    )
