"""Reading the lines of LZO-compressed text files.

Spark bundles an ``lzop`` codec (in aircompressor) but does not register it for the
``.lzo`` suffix. Without the codec option Spark returns the compressed bytes as text
and raises nothing, so every read here names the codec explicitly.

The file job reads ``*.lzo`` files directly in a table's directory or, for a
partitioned table, in a chain of ``k1=v1[/k2=v2]`` directories naming the table's
keys in order. That rule is a Hadoop glob (``<dir>/k1=*/k2=*/*.lzo``), so Spark's
own listing applies it in parallel and ``.lzo.index`` sidecars, markers, notes and
files in other directories are never opened. Directory values are unescaped and
``__HIVE_DEFAULT_PARTITION__`` reads as NULL, as partition discovery does.

LZO files are not splittable here, so a file is read by one task; callers that need
more parallelism downstream repartition after the scan.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager
from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# The lzop codec class bundled with Spark.
LZOP_CODEC = "io.airlift.compress.lzo.LzopCodec"

_LISTING_TASKS_CONF = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
_GLOB_META = set("\\*?[]{}")


class NoInputFilesError(FileNotFoundError):
    """No ``*.lzo`` file matched the directory (skipped data would otherwise go unseen)."""


def glob_escape(path: str) -> str:
    return "".join("\\" + ch if ch in _GLOB_META else ch for ch in path)


def lzo_glob(location: str, partition_keys: Sequence[str] = ()) -> str:
    base = glob_escape(location.rstrip("/"))
    return base + "".join(f"/{glob_escape(k)}=*" for k in partition_keys) + "/*.lzo"


def uri_to_path(uri: Column) -> Column:
    """File URI from ``_metadata.file_path`` to a plain path string."""
    decoded = F.coalesce(F.try_url_decode(F.replace(uri, F.lit("+"), F.lit("%2B"))), uri)
    return F.regexp_replace(decoded, r"^file:(//)?", "")


@contextmanager
def _few_listing_tasks(spark: SparkSession) -> Iterator[None]:
    """Let each task look up many of the files that a glob names; by default Spark starts up to 10,000 tasks for one file each."""
    before = spark.conf.get(_LISTING_TASKS_CONF)
    spark.conf.set(_LISTING_TASKS_CONF, str(min(int(before), 4 * spark.sparkContext.defaultParallelism)))
    try:
        yield
    finally:
        spark.conf.set(_LISTING_TASKS_CONF, before)


def read_lzo_lines(spark: SparkSession, location: str, partition_keys: Sequence[str] = ()) -> DataFrame:
    """Raw reader: ``value`` plus one string column per partition key.

    Raises ``NoInputFilesError`` when no file matches.
    """
    schema = ", ".join(["value STRING"] + [f"`{k}` STRING" for k in partition_keys])
    reader = (
        spark.read.option("io.compression.codecs", LZOP_CODEC)
        .option("basePath", location.rstrip("/"))
        .schema(schema)
    )
    try:
        with _few_listing_tasks(spark):
            return reader.text(lzo_glob(location, partition_keys))
    except AnalysisException as e:
        if "PATH_NOT_FOUND" in str(e) or "Path does not exist" in str(e):
            raise NoInputFilesError(f"no .lzo file under {location}") from e
        raise


def scan_lzo_text(spark: SparkSession, location: str, partition_keys: Sequence[str] = ()) -> DataFrame:
    """Every line of the table's LZO files: ``path, line, part_values``.

    Lines are exactly as stored (blank lines kept, nothing trimmed or split);
    ``part_values`` holds the directory values in key order (empty if unpartitioned).
    """
    raw = read_lzo_lines(spark, location, partition_keys)
    return raw.select(
        uri_to_path(F.col("_metadata.file_path")).alias("path"),
        F.col("value").alias("line"),
        F.array(*[F.col(f"`{k}`") for k in partition_keys]).cast("array<string>").alias("part_values"),
    )


def count_input_files(df: DataFrame) -> int:
    """Number of files a scan reads (from the listing, without reading them)."""
    return len(df.inputFiles())


def scan_lzo_tables(
    spark: SparkSession, tables: Iterable[tuple[int, str, Sequence[str]]]
) -> tuple[DataFrame | None, dict[int, int]]:
    """Lines of several tables' LZO files, and the number of files read per table.

    ``tables`` holds (table_id, location, partition keys). A table whose directory has
    no matching file reads zero files and contributes no lines. The counts come from
    Spark's listing, without reading the files.
    """
    parts, files = [], {}
    for table_id, location, keys in tables:
        try:
            df = scan_lzo_text(spark, location, keys)
        except NoInputFilesError:
            files[table_id] = 0
            continue
        files[table_id] = count_input_files(df)
        parts.append(df.select(F.lit(table_id).cast("bigint").alias("table_id"), "path", "line", "part_values"))
    return (reduce(DataFrame.unionByName, parts) if parts else None), files
