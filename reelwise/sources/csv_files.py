"""Line numbering, parsing and schema inference for CSV rating files.

Files differ in column order and header spelling, quotes are literal characters, and rejected
records must be traceable to a line number. Spark's CSV reader applies one schema to all files and
has no line numbers, so files are read as text and split with column expressions.

A *lines* DataFrame has ``file_name``, ``line_no`` (1-based) and ``text``, plus the header metadata
parsed from the file's first line.
"""

import string

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelwise.functions.ratings import STATUS_OK, is_in_rating_range
from reelwise.session import task_count
from reelwise.sources.scratch import materialize

# The header name (case-insensitive) and data type of each ratings column.
CSV_COLUMNS = {
    "user_id": ("userId", "bigint"),
    "movie_id": ("movieId", "bigint"),
    "rating": ("rating", "double"),
}
ID_PATTERN = r"\A[0-9]{1,18}\z"
RATING_PATTERN = r"\A[0-9]+(\.[0-9]+)?\z"
WHOLE_NUMBER_PATTERN = r"\A-?[0-9]+\z"
NUMBER_PATTERN = r"\A-?[0-9]+(\.[0-9]+)?\z"
TYPES_NARROWEST_FIRST = ["int", "bigint", "double", "string"]

LINES_PER_CHUNK = 10_000
BYTE_ORDER_MARK = "\N{ZERO WIDTH NO-BREAK SPACE}"


def _with_header_metadata(df: DataFrame, first_line: Column) -> DataFrame:
    """Add ``header``, ``n_columns`` and each ratings column's index (null if absent or repeated)."""
    trimmed_header = F.when(
        first_line != "", F.regexp_replace(F.trim(first_line), " *, *", ",")
    )
    lowercase_header = F.translate(
        trimmed_header, string.ascii_uppercase, string.ascii_lowercase
    )

    def find_column_index(name: str) -> Column:
        occurs_once = (
            F.array_size(F.array_remove("lowered", name)) == F.array_size("lowered") - 1
        )
        return F.when(occurs_once, F.array_position("lowered", name) - 1).cast("int")

    column_indices = {
        f"{key}_at": find_column_index(name.lower())
        for key, (name, _) in CSV_COLUMNS.items()
    }
    return (
        df.withColumns(
            {
                "header": F.split(trimmed_header, ","),
                "lowered": F.split(lowercase_header, ","),
            }
        )
        .withColumns({"n_columns": F.array_size("header"), **column_indices})
        .drop("lowered")
    )


def split_bodies_into_lines(deliveries: DataFrame) -> DataFrame:
    """Explode whole files, given as ``file_name`` and ``body``, into one row per line.

    Lines are repartitioned in chunks before parsing, so a large file is distributed across all
    tasks.
    """
    lines = F.col("lines")
    chunk_starts = F.sequence(F.lit(1), F.size(lines), F.lit(LINES_PER_CHUNK))
    chunks = F.transform(
        chunk_starts, lambda start: F.slice(lines, start, LINES_PER_CHUNK)
    )
    line_no = F.col("chunk_no").cast("bigint") * LINES_PER_CHUNK + F.col("offset") + 1
    split_files = deliveries.select(
        "file_name", F.split("body", r"\r?\n").alias("lines")
    )
    # Strip a single leading BOM to match Spark's text reader.
    first_line = F.regexp_replace(lines[0], rf"\A{BYTE_ORDER_MARK}", "")
    return (
        _with_header_metadata(split_files, first_line)
        .select("*", F.posexplode_outer(chunks).alias("chunk_no", "chunk"))
        .drop("lines")
        .repartition(task_count(deliveries.sparkSession), "file_name", "chunk_no")
        .select("*", F.posexplode_outer("chunk").alias("offset", "text"))
        .withColumn("line_no", line_no)
        .drop("chunk_no", "chunk", "offset")
    )


def with_file_metadata(text: DataFrame, name: Column) -> DataFrame:
    """Add the file name, file size and split offset to a batch or streaming text scan."""
    return text.select(
        name.alias("file_name"),
        F.col("_metadata.file_size").alias("file_size"),
        F.col("_metadata.file_block_start").alias("split"),
        F.col("value").alias("text"),
    )


def with_scan_position(text: DataFrame) -> DataFrame:
    """Add a read-order ``position``. Materialize the result, as splits can differ between scans."""
    return text.withColumn("position", F.monotonically_increasing_id())


def assign_line_numbers(text: DataFrame) -> DataFrame:
    """Number the lines of a materialized, LF-delimited scan with file metadata and positions.

    A task reads a split in order, so a line's number is its position in the split plus the line
    count of preceding splits. The window processes only one summary row per split, so a file of
    any size stays distributed across tasks.
    """
    splits = text.groupBy("file_name", "file_size", "split").agg(
        F.min("position").alias("first_position"),
        F.min_by("text", "position").alias("first_text"),
        F.count("*").alias("n_lines"),
        F.sum(F.octet_length("text") + 1).alias("n_bytes"),
    )
    file_window = Window.partitionBy("file_name")
    running_window = file_window.orderBy("split")
    # Counting one LF per line overcounts by a byte if the file has no trailing newline. The scan
    # has already stripped any BOM.
    unread_bytes = F.col("file_size") - F.sum("n_bytes").over(file_window)
    lacks_final_lf = (unread_bytes + 1).isin(0, len(BYTE_ORDER_MARK.encode()))
    splits = splits.select(
        "file_name",
        "split",
        "first_position",
        (F.sum("n_lines").over(running_window) - F.col("n_lines")).alias(
            "lines_before"
        ),
        F.when(lacks_final_lf, F.sum("n_lines").over(file_window)).alias(
            "unended_line"
        ),
        F.first("first_text").over(running_window).alias("first_line"),
    )
    splits = _with_header_metadata(
        splits, _strip_line_ending("first_line", F.lit(1))
    ).drop("first_line")
    line_no = F.col("lines_before") + F.col("position") - F.col("first_position") + 1
    return (
        text.join(splits, ["file_name", "split"])
        .withColumns({"line_no": line_no, "text": _strip_line_ending("text", line_no)})
        .drop(
            "file_size",
            "split",
            "position",
            "first_position",
            "lines_before",
            "unended_line",
        )
    )


def _strip_line_ending(text: str, line_no: Column) -> Column:
    ends_in_crlf = F.col(text).endswith("\r") & ~line_no.eqNullSafe(
        F.col("unended_line")
    )
    return F.when(ends_in_crlf, F.left(text, F.length(text) - 1)).otherwise(F.col(text))


def read_file_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read numbered lines from a file, folder or glob, using the full path as ``file_name``."""
    text = with_file_metadata(
        spark.read.text(path, lineSep="\n"), F.col("_metadata.file_path")
    )
    return assign_line_numbers(materialize(with_scan_position(text)))


def read_quoted_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read ratings with Spark's CSV reader, for files that share a schema and may quote fields.

    Unparseable fields become null, and lines are not numbered.
    """
    raw_df = spark.read.csv(path, header=True, enforceSchema=False)
    return raw_df.select(
        *(
            F.col(name).try_cast(dtype).alias(column)
            for column, (name, dtype) in CSV_COLUMNS.items()
        )
    )


def parse_ratings(lines: DataFrame) -> DataFrame:
    """Parse and validate each non-empty data line against its file's header.

    Returns ``file_name``, ``line_no`` and ``status``, with the typed ratings columns for lines
    that are ``ok`` and the raw ``text`` for rejected lines.
    """
    fields = {
        column: F.trim(F.get("fields", F.col(f"{column}_at"))) for column in CSV_COLUMNS
    }
    has_bad_header = sum(F.col(f"{column}_at") for column in CSV_COLUMNS).isNull()
    rating = F.col("rating")
    status = (
        F.when(has_bad_header, "bad_header")
        .when(F.size("fields") != F.col("n_columns"), "field_count")
        .when(
            ~F.col("user_id").rlike(ID_PATTERN) | ~F.col("movie_id").rlike(ID_PATTERN),
            "bad_id",
        )
        .when(
            rating.rlike(RATING_PATTERN)
            & is_in_rating_range(rating.try_cast("double")),
            STATUS_OK,
        )
        .otherwise("bad_rating")
    )
    is_valid = F.col("status") == STATUS_OK
    typed_columns = [
        F.when(is_valid, F.col(column).try_cast(dtype)).alias(column)
        for column, (_, dtype) in CSV_COLUMNS.items()
    ]
    raw_text = F.when(~is_valid, F.col("text")).alias("text")
    return (
        lines.filter((F.col("line_no") > 1) & (F.col("text") != ""))
        .withColumn("fields", F.split("text", ","))
        .withColumns(fields)
        .withColumn("status", status)
        .select("file_name", "line_no", "status", *typed_columns, raw_text)
    )


def infer_columns(lines: DataFrame) -> DataFrame:
    """Infer the narrowest type and count the non-empty values for each column of each file.

    Lines whose field count differs from the header's are ignored. Empty columns default to string.
    """
    value = F.col("value")
    is_integer = value.rlike(WHOLE_NUMBER_PATTERN)
    type_index = (
        F.when(is_integer & value.try_cast("int").isNotNull(), 0)
        .when(is_integer & value.try_cast("bigint").isNotNull(), 1)
        .when(value.rlike(NUMBER_PATTERN), 2)
        .when(value.isNotNull(), 3)
    )
    inferred_type = F.coalesce(
        F.get(F.lit(TYPES_NARROWEST_FIRST), F.max(type_index)), F.lit("string")
    )
    return (
        lines.withColumn("fields", F.split("text", ","))
        .filter((F.col("text") != "") & (F.size("fields") == F.col("n_columns")))
        .select(
            "file_name",
            "line_no",
            "header",
            F.posexplode_outer("fields").alias("at", "field"),
        )
        .select(
            "file_name",
            (F.col("at") + 1).alias("column_no"),
            F.get("header", "at").alias("column_name"),
            F.when(F.col("line_no") > 1, F.nullif(F.trim("field"), F.lit(""))).alias(
                "value"
            ),
        )
        .groupBy("file_name", "column_no", "column_name")
        .agg(F.count(value).alias("n_values"), inferred_type.alias("inferred_type"))
    )
