"""Landed feed files: headed CSV orders and nested JSON customers.

Readers take URIs (a file, a folder or a glob; ``file://``, ``s3a://`` and so on) and a declared
schema. Writers keep the dirt the cleaning stages exist for: padding spaces, case and NULLs.
"""

from __future__ import annotations

import csv
from collections import Counter
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType, StructField, StructType
from pyspark.sql.window import Window

from tidyfeed import schemas

# CSV dialect of the orders feed: comma separated, fields holding a comma, a quote or a line break
# enclosed in double quotes with inner quotes doubled, an empty field for NULL, microsecond
# timestamps. As a text may span lines, one task reads a whole file: land many files, not one.
CSV_OPTIONS = {
    "header": "true",
    "sep": ",",
    "quote": '"',
    "escape": '"',
    "nullValue": "",
    "emptyValue": "",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "multiLine": "true",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss[.SSSSSS]",
}
CSV_WRITE_OPTIONS = {**CSV_OPTIONS, "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS"}

# Keeps a written file near 25 MB: one task reads it whole, and type inference may add it to a full task's share.
RECORDS_PER_FILE = 250_000

JSON_OPTIONS = {"dateFormat": "yyyy-MM-dd", "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]"}
STRICT_JSON = {**JSON_OPTIONS, "mode": "FAILFAST", "allowSingleQuotes": "false"}

CORRUPT = "_corrupt_record"


class FeedLayoutError(ValueError):
    """A landed file does not have the layout it was declared to have."""


def write_orders_csv(df: DataFrame, uri: str, mode: str = "overwrite") -> None:
    """Write orders as a folder of headed CSV files of bounded length; text is written as is."""
    df.write.mode(mode).options(**CSV_WRITE_OPTIONS, maxRecordsPerFile=RECORDS_PER_FILE).csv(uri)


def read_orders_csv(spark: SparkSession, uris: str | list[str], schema: StructType = schemas.ORDERS_FEED) -> DataFrame:
    """Read headed CSV order files with the declared schema.

    Columns are bound by the header's names, in whatever order the files have them; all files of
    one read must share that order. A header with other names, a line with the wrong number of
    fields or a value that does not fit its type fails the read, whichever columns are used.
    """
    header = spark.read.options(**CSV_OPTIONS).csv(uris).columns
    as_landed = StructType([schema[c] for c in header]) if sorted(header) == sorted(schema.names) else schema
    return _read_as_landed(spark, uris, as_landed).select(*schema.names)


def _read_as_landed(spark: SparkSession, uris: str | list[str], schema: StructType) -> DataFrame:
    """Read headed CSV files whose columns stand in the order of ``schema``; any misfit fails the read."""
    reader = spark.read.options(**CSV_OPTIONS).option("enforceSchema", "false").option("columnPruning", "false")
    return reader.option("mode", "FAILFAST").schema(schema).csv(uris)


def read_orders_csv_with_rejects(
    spark: SparkSession, uris: str | list[str], schema: StructType = schemas.ORDERS_FEED
) -> tuple[DataFrame, DataFrame]:
    """Read CSV order files, separating well-formed lines from malformed ones.

    Returns ``(accepted, rejects)``: accepted rows with the declared schema, and one row per
    malformed line with ``source_file`` and ``raw_line``. Both come from one parse of the
    files; cache or store the parsed result before using both sides on large inputs.
    """
    with_corrupt = StructType(schema.fields + [StructField(CORRUPT, StringType())])
    parsed = (
        spark.read.options(**CSV_OPTIONS)
        .option("enforceSchema", "false")
        .option("mode", "PERMISSIVE")
        .option("columnNameOfCorruptRecord", CORRUPT)
        .schema(with_corrupt)
        .csv(uris)
        .withColumn("source_file", F.col("_metadata.file_path"))
    )
    accepted = parsed.where(F.col(CORRUPT).isNull()).select(*schema.fieldNames())
    rejects = parsed.where(F.col(CORRUPT).isNotNull()).select("source_file", F.col(CORRUPT).alias("raw_line"))
    return accepted, rejects


def read_orders_csv_of_changing_columns(
    spark: SparkSession, uris: str | list[str], schema: StructType = schemas.ORDERS_FEED
) -> tuple[DataFrame, DataFrame]:
    """Read headed CSV order files whose columns differ from file to file into one table.

    Returns the rows and a report. Each value stands under the name that its own file's header gives it.
    The table has the columns of ``schema``, NULL where a file lacks them, and then, as text, every further
    column that a file has. The report has one row per column that not every file agrees on with ``schema``:
    ``column_name``, ``change`` ('added' or 'missing') and the number of ``files`` concerned. A header that
    names a column twice, a line that does not fit its file's header or a value that does not fit its type
    is an error. Files without any line are skipped.

    Headers take one more scan of the plain text. Files with the same header are then read together, so
    there are as many reads as there are layouts, not files.
    """
    place = F.monotonically_increasing_id()  # rises along the lines of a file's first block
    lines = spark.read.text(uris).select("value", "_metadata.file_path", "_metadata.file_block_start", place.alias("place"))
    headers = lines.where("file_block_start = 0 AND value != ''").groupBy("file_path").agg(F.min_by("value", "place").alias("header"))
    path = F.url_decode(F.replace(F.col("file_path"), F.lit("+"), F.lit("%2B")))
    layouts = headers.groupBy("header").agg(F.collect_list(path).alias("files")).collect()  # the files that scans are planned from

    declared = {field.name: field for field in schema}
    tables, changes = [spark.createDataFrame([], schema)], Counter()
    for layout in layouts:
        names = next(csv.reader([layout.header]))
        if len(set(names)) < len(names):
            raise FeedLayoutError(f"a column is named twice in {layout.header!r}, the header of {layout.files[0]}")
        as_landed = StructType([declared.get(name, StructField(name, StringType())) for name in names])
        tables.append(_read_as_landed(spark, layout.files, as_landed))
        for name in declared.keys() ^ set(names):
            changes[name, "missing" if name in declared else "added"] += len(layout.files)
    rows = reduce(lambda some, more: some.unionByName(more, allowMissingColumns=True), tables)
    added = sorted(set(rows.columns) - declared.keys())
    report = [(name, change, files) for (name, change), files in sorted(changes.items())]
    return rows.select(*schema.names, *added), spark.createDataFrame(report, "column_name string, change string, files bigint")


def write_customers_json_lines(df: DataFrame, uri: str, mode: str = "overwrite") -> None:
    """Write customers as JSON Lines, with NULLs (nested ones too) written explicitly."""
    df.write.mode(mode).options(**JSON_OPTIONS).option("ignoreNullFields", "false").json(uri)


def read_customers_json_lines(
    spark: SparkSession, uris: str | list[str], schema: StructType = schemas.CUSTOMERS_FEED
) -> DataFrame:
    """Read JSON Lines customer files; a line that is not one valid JSON object fails the read."""
    lines = spark.read.text(uris).where(F.trim("value") != "").select("value", F.col("_metadata.file_path").alias("file"))
    return _parsed(lines, F.col("value").rlike(r"^\s*\{"), "malformed line, not one JSON object: ", schema).select("record.*")


def read_customers_json_array(
    spark: SparkSession, uris: str | list[str], schema: StructType = schemas.CUSTOMERS_FEED
) -> DataFrame:
    """Read files that each hold one JSON array of records, spread over many lines.

    A file is read in blocks by many tasks and parsed a few records at a time, so only a line and a record
    have to fit in memory. A file that is not one valid JSON array fails the read; a file of zero bytes
    is skipped, as Spark never hands it out.
    """
    parts = _array_parts(spark, uris)
    # A part is made an array of its own. Only a whole file may be an empty one: elsewhere, a comma stands alone.
    first, last = F.col("part") == 0, ~F.col("cut")
    value = F.concat(F.when(first, "").otherwise("["), F.when(last, F.col("text")).otherwise(F.concat(F.regexp_replace("text", r",\s*+$", ""), F.lit("]"))))
    filled = value.rlike(r"^\s*\[\s*[^\s\]]") | (first & last & value.rlike(r"^\s*\["))
    texts = parts.select(value.alias("value"), "file", (filled & (F.col("all_opened") == 0)).alias("fits"))
    return _parsed(texts, F.col("fits"), "not one JSON array: ", ArrayType(schema)).select(F.explode("record").alias("r")).select("r.*")


QUOTED = r'"(?:[^"\\]++|\\.)*+"'
# A comma at the start, or the text up to a comma behind a closing brace or to the end; quoted ones do not count.
PIECE = rf'\s*+,\s*+|(?:[^"}}]++|{QUOTED}|\}}(?!\s*+,)|")*+(?:\}}\s*+,\s*+)?+'


def _array_parts(spark: SparkSession, uris: str | list[str]) -> DataFrame:
    """The text of JSON array files, cut behind commas that separate the array's records.

    One row per part: ``file``, ``part`` (its number from 0), ``text``, ``cut`` (whether it ends in such a
    comma) and ``all_opened``, the file's brackets opened less those closed. JSON has no line breaks inside
    quotes, so brackets can be counted line by line.
    """
    lines = spark.read.text(uris).select(
        F.concat("value", F.lit("\n")).alias("line"), F.col("_metadata.file_path").alias("file"),
        F.col("_metadata.file_block_start").alias("block"), F.monotonically_increasing_id().alias("place"),
    )
    pieces = lines.select("file", "block", "place", F.posexplode(F.regexp_extract_all("line", F.lit(PIECE), F.lit(0))).alias("nth", "text"))
    unquoted = F.regexp_replace("text", QUOTED, "")
    opened = F.regexp_count(unquoted, F.lit(r"[\[{]")) - F.regexp_count(unquoted, F.lit(r"[\]}]"))
    pieces = pieces.where("text != ''").withColumn("opened", opened).withColumn("comma", F.col("text").rlike(r",\s*+$"))
    pieces = _running_sum(pieces, "opened").withColumn("cut", (F.col("comma") & (F.col("sum_opened") == 1)).cast("int"))
    pieces = _running_sum(pieces, "cut").withColumn("part", F.col("sum_cut") - F.col("cut"))
    in_order = F.sort_array(F.collect_list(F.struct("block", "place", "nth", "text")))
    return pieces.groupBy("file", "part").agg(
        F.array_join(in_order["text"], "").alias("text"), (F.max("cut") == 1).alias("cut"), F.first("all_opened").alias("all_opened")
    )


def _running_sum(pieces: DataFrame, name: str) -> DataFrame:
    """Add ``sum_<name>``, the sum of a column up to each piece of a file, and ``all_<name>``, that of the file.

    Blocks are summed up first, so that no task handles more of a file than a block.
    """
    file = Window.partitionBy("file")
    blocks = pieces.groupBy("file", "block").agg(F.sum(name).alias("here"))
    sums = blocks.select(
        "file", "block", (F.sum("here").over(file.orderBy("block")) - F.col("here")).alias("before"), F.sum("here").over(file).alias(f"all_{name}")
    )
    here = F.sum(name).over(Window.partitionBy("file", "block").orderBy("place", "nth"))
    return pieces.join(F.broadcast(sums), ["file", "block"]).withColumn(f"sum_{name}", F.col("before") + here).drop("before")


def _parsed(texts: DataFrame, fits: Column, complaint: str, schema: StructType | ArrayType) -> DataFrame:
    """Each text's single JSON value as ``record``; a text with none or several, or that does not fit, is an error.

    The parser stops behind the first complete value and passes over what follows. So the text is put
    into an array with its own hash behind it: only if the text is one value is the hash the second.
    """
    text = F.col("value")
    end = F.xxhash64(text).cast("string")
    pair = F.concat(F.lit("["), text, F.lit(","), end, F.lit("]"))
    alone = (F.json_array_length(pair) == 2) & (F.get_json_object(pair, "$[1]") == end)
    checked = F.when(alone & fits, text).otherwise(F.raise_error(F.concat(F.lit(complaint), "file")))
    return texts.select(F.from_json(checked, schema, STRICT_JSON).alias("record"))


def infer_schema(spark: SparkSession, uris: str | list[str], file_format: str, sampling_ratio: float = 1.0) -> StructType:
    """Column types Spark infers for landed files that come without a declared schema.

    CSV is read headed with type inference; JSON as JSON Lines unless the files start with '['.
    """
    if file_format == "csv":
        reader = spark.read.options(**CSV_OPTIONS).option("inferSchema", "true").option("samplingRatio", sampling_ratio)
        return reader.csv(uris).schema
    if file_format in ("json", "jsonl"):
        return spark.read.option("samplingRatio", sampling_ratio).option("multiLine", "false").json(uris).schema
    if file_format == "json_array":
        return spark.read.option("multiLine", "true").json(uris).schema
    raise ValueError(f"unknown file format {file_format!r}")


def schema_rows(spark: SparkSession, feed: str, schema: StructType) -> DataFrame:
    """A schema as rows (feed, position, column_name, data_type, nullable)."""
    rows = [(feed, i, f.name, f.dataType.simpleString(), f.nullable) for i, f in enumerate(schema.fields, start=1)]
    return spark.createDataFrame(rows, "feed string, position int, column_name string, data_type string, nullable boolean")
