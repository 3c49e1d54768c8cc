"""Readers for the landed feeds.

Feeds arrive as tables of file lines (one row per data line of a
delivered file, with ``source_file``, ``line_no`` and ``landed_at``), or as
the delivered files themselves.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from propflow import schemas


def read_feed(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Read feed table ``name`` (a Parquet table under ``source_dir``)."""
    schema = schemas.FEEDS[name]
    return spark.read.schema(schema).parquet(f"{source_dir.rstrip('/')}/{name}.parquet")


#: The characters of code page 1252 that stand where ISO 8859-1 has control characters.
_C1 = "".join(chr(b) for b in range(0x80, 0xA0) if bytes([b]).decode("cp1252", "ignore"))
_CP1252 = _C1.encode("latin-1").decode("cp1252")


def decode_line(raw: Column, encoding: str) -> Column:
    """Text of raw bytes in UTF-8 or code page 1252."""
    if encoding.lower() in ("cp1252", "windows-1252"):
        return F.translate(F.decode(raw, "ISO-8859-1"), _C1, _CP1252)
    return F.decode(raw, encoding)


def read_lines(spark: SparkSession, path: str, encoding: str = "UTF-8") -> DataFrame:
    """Every line of delivered text files: source_file, line_no (from 1), line and landed_at.

    ``landed_at`` is the file's modification time.  Lines are numbered inside the blocks that
    tasks read, plus the lines of earlier blocks, so a large file isn't sorted in one task.
    """
    lines = spark.read.option("lineSep", "\n").text(path).select(
        F.col("_metadata.file_name").alias("source_file"),
        F.col("_metadata.file_modification_time").cast("timestamp_ntz").alias("landed_at"),
        F.col("_metadata.file_block_start").alias("_block"), F.monotonically_increasing_id().alias("_row"),
        decode_line(F.col("value").cast("binary"), encoding).alias("line"))
    block = Window.partitionBy("source_file", "_block")
    earlier = Window.partitionBy("source_file").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (lines.groupBy("source_file", "_block").agg(F.count(F.lit(1)).alias("_lines"))
               .select("source_file", "_block", F.coalesce(F.sum("_lines").over(earlier), F.lit(0)).alias("_before")))
    return (lines.withColumn("_n", F.row_number().over(block.orderBy("_row"))).join(offsets, ["source_file", "_block"])
            .select("source_file", (F.col("_n") + F.col("_before")).alias("line_no"), "line", "landed_at"))


def read_rates_json(spark: SparkSession, path: str) -> DataFrame:
    """Landed exchange-rate fetches: JSON lines of base, date and a map of rates.

    Gives the rate_feed shape, with ``source_file`` from the file name and
    ``fetched_at`` from the file's modification time when the line has none.
    """
    schema = T.StructType([
        T.StructField("base", T.StringType()), T.StructField("date", T.StringType()),
        T.StructField("rates", T.MapType(T.StringType(), T.DoubleType())),
        T.StructField("fetched_at", T.TimestampNTZType()),
    ])
    df = spark.read.schema(schema).json(path)
    return df.select(
        "base", "date", "rates",
        F.coalesce(F.col("fetched_at"),
                   F.col("_metadata.file_modification_time").cast("timestamp_ntz")).alias("fetched_at"),
        F.col("_metadata.file_name").alias("source_file"))


#: The delivered files of each feed, by name.
DELIVERED = {"listing_feed": "listings_*.csv", "deal_feed": "transactions_*.csv", "agent_lines": "agents_*.txt",
             "rate_feed": "rates_*.jsonl"}


def read_delivered(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The delivered files of a feed: rates as fetches, other files as lines, header included.

    Listing and transaction files are in code page 1252, agent files in UTF-8.
    """
    path = f"{folder.rstrip('/')}/{DELIVERED[name]}"
    if name == "rate_feed":
        return read_rates_json(spark, path)
    return read_lines(spark, path, "UTF-8" if name == "agent_lines" else "cp1252")
