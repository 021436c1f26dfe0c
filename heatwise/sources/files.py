"""Landing folders: whole JSON documents, one per file, and CSV files with a header each.

Both readers scan a folder in one job, take column types as declared and never stop at a
bad file or record; what cannot be read is handed back beside the rest.
"""

from __future__ import annotations

from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from heatwise.session import cut_lineage
from heatwise.sources.schemas import CORRUPT

#: Inner quotes are doubled.  Spark turns an absent value into ``nullValue`` before it compares,
#: so a value that no text has keeps null apart from quoted empty text.
CSV_OPTIONS = {"header": True, "escape": '"', "multiLine": True, "emptyValue": "", "nullValue": "\0null\0",
               "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False, "columnNameOfCorruptRecord": CORRUPT}


def file_name() -> Column:
    """Name of the file that a scanned row comes from; Spark gives it as part of a URI."""
    return F.url_decode(F.replace(F.col("_metadata.file_name"), F.lit("+"), F.lit("%2B"))).alias("file_name")


def read_documents(spark: SparkSession, folder: str) -> DataFrame:
    """``file_name, landed_at, body`` of every file in a folder, empty ones included.

    The time of landing is that of the file's last change; an empty file has none, as a scan
    passes it over and only its name is known.  Bytes that are not UTF-8 are replaced.
    """
    files = spark.read.format("binaryFile").load(folder)
    full = files.select(file_name(), F.col("modificationTime").alias("landed_at"), F.make_valid_utf8(F.col("content").cast("string")).alias("body"))
    listed = spark.createDataFrame([(unquote(path.rpartition("/")[2]),) for path in files.inputFiles()], "file_name string")
    empty = listed.join(files.select(file_name()), "file_name", "left_anti")
    return full.unionByName(empty.select("file_name", F.lit(None).cast("timestamp").alias("landed_at"), F.lit("").alias("body")))


def csv_headers(spark: SparkSession, folder: str) -> DataFrame:
    """``header`` (first line, without a byte-order mark) and the ``files`` that begin with it."""
    lines = spark.read.text(folder).select("value", F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("block"))
    # lines of a file's first block come from one task, in order
    numbered = lines.where(F.col("block") == 0).withColumn("line", F.monotonically_increasing_id())
    first = numbered.groupBy("file").agg(F.regexp_replace(F.min_by("value", "line"), "^\uFEFF|\r$", "").alias("header"))
    return first.groupBy("header").agg(F.sort_array(F.collect_list("file")).alias("files"))


def read_csv(spark: SparkSession, folder: str, schema: T.StructType) -> tuple[DataFrame, DataFrame]:
    """Records of all CSV files in a folder, and ``file_name, record`` of those that are broken.

    Columns are found by the names in each file's header, whatever their order; unknown ones
    are dropped and absent ones null.  A record is broken when it has too few or too many
    fields or a value that is not of its declared type.  One scan reads all files of the same
    header, so the driver plans as many scans as there are headers.
    """
    scans = []
    for row in csv_headers(spark, folder).orderBy("header").collect():
        names = [name.strip().strip('"') for name in row["header"].split(",")]
        fields = [schema[name] if name in schema.names and name not in names[:i] else T.StructField(f"_unused_{i}", T.StringType())
                  for i, name in enumerate(names)]
        scan = spark.read.schema(T.StructType([*fields, T.StructField(CORRUPT, T.StringType())])).options(**CSV_OPTIONS)
        absent = [F.lit(None).cast(f.dataType).alias(f.name) for f in schema if f.name not in names]
        scans.append(scan.csv([unquote(f) for f in row["files"]]).select("*", *absent, file_name()))
    if not scans:
        return spark.createDataFrame([], schema), spark.createDataFrame([], "file_name string, record string")
    # all fields are parsed once here: a scan of few columns would not notice that others are missing
    parsed = cut_lineage(scans[0] if len(scans) == 1 else _all(scans))
    rejects = parsed.where(F.col(CORRUPT).isNotNull()).select("file_name", F.rtrim(F.col(CORRUPT), F.lit("\r\n")).alias("record"))
    return parsed.where(F.col(CORRUPT).isNull()).select(*schema.names), rejects


def _all(scans: list[DataFrame]) -> DataFrame:
    out = scans[0]
    for scan in scans[1:]:
        out = out.unionByName(scan, allowMissingColumns=True)
    return out
