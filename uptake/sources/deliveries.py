"""Read delivered semicolon-delimited files into one row per line, with the file's header attached.

Files arrive either as table rows, each holding a whole file body, or as files in a folder. Both
produce the columns `file_id`, `file_name`, `header`, `line_no` and `line`.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from uptake.functions.delimited import SEPARATOR, parse_header
from uptake.operators.reshape import repeat_rows
from uptake.operators.skew import broadcast_if_small, salted_join
from uptake.workspace import checkpointed

_BYTE_ORDER_MARK = "\N{BYTE ORDER MARK}"

CHUNK_LINES = 2_000
TYPICAL_LINE_BYTES = 100

# Broadcast join threshold for the total size of all headers, enough for about a million files.
BROADCAST_BYTES = 100 * 1024**2


def file_headers(files: DataFrame) -> DataFrame:
    """Split each file into `lines`, and extract its `header` names and header line number."""
    body = F.col("body")
    text = F.when(
        body.startswith(_BYTE_ORDER_MARK), F.substr(body, F.lit(2))
    ).otherwise(body)
    lines = F.split(F.replace(text, F.lit("\r\n"), F.lit("\n")), "\n")
    header_line = F.col("header_line")
    return (
        files.select("file_id", "file_name", lines.alias("lines"))
        .withColumn("header_line", F.get(F.array_remove("lines", ""), 0))
        .withColumn("header", parse_header(header_line))
        .withColumn("header_no", F.array_position("lines", header_line))
    )


def file_lines(files: DataFrame, chunk_lines: int = CHUNK_LINES) -> DataFrame:
    """Explode each file in the table into the non-empty lines after its header.

    Large files are split into chunks and repartitioned to avoid straggler tasks. Small files are
    not shuffled.
    """
    num_lines = F.size("lines")
    chunk_starts = F.sequence(
        F.col("header_no").cast("int") + 1, num_lines, F.lit(chunk_lines)
    )
    chunks = F.transform(
        F.when(F.col("header_no") < num_lines, chunk_starts),
        lambda start: F.struct(start, F.slice("lines", start, chunk_lines)),
    )
    file_columns = ["file_id", "file_name", "header"]
    is_large = F.octet_length("body") > chunk_lines * TYPICAL_LINE_BYTES
    small_file_chunks, large_file_chunks = (
        file_headers(df).select(*file_columns, F.inline(chunks).alias("start", "lines"))
        for df in (files.filter(~is_large), files.filter(is_large))
    )
    return (
        small_file_chunks.union(large_file_chunks.repartition("file_id", "start"))
        .select(*file_columns, "start", F.posexplode("lines").alias("at", "line"))
        .filter(F.col("line") != "")
        .select(*file_columns, (F.col("start") + F.col("at")).alias("line_no"), "line")
    )


def read_text_files(
    spark: SparkSession, path: str, pattern: str | None = None
) -> DataFrame:
    """Read raw lines recursively from `path`, optionally filtering file names by glob `pattern`."""
    return spark.read.text(
        path, lineSep="\n", pathGlobFilter=pattern, recursiveFileLookup=True
    )


def read_lines(
    raw_lines: DataFrame, broadcast_bytes: int = BROADCAST_BYTES
) -> DataFrame:
    """Return the non-empty lines after each file's header, given the output of `read_text_files`.

    Files of any size are read in parallel splits, so `line_no` is null, and a first pass fetches
    each file's header. `file_name` is the file's path, and `file_id` a hash of it. A CR in the
    last byte of a file is treated as a line terminator.
    """
    file_path = F.col("_metadata.file_path")
    value = F.col("value")
    lines = raw_lines.select(
        F.xxhash64(file_path).alias("file_id"),
        file_path.alias("file_name"),
        F.col("_metadata.file_block_start").alias("split_start"),
        F.when(value.endswith("\r"), F.left(value, F.length(value) - 1))
        .otherwise(value)
        .alias("line"),
    )

    headers = _first_lines(lines.filter(F.col("split_start") == 0))
    if not (
        missing_ids := headers.filter(F.isnull("header_line")).select("file_id")
    ).isEmpty():
        lines_to_rescan = lines.join(
            broadcast_if_small(missing_ids), "file_id", "left_semi"
        )
        headers = headers.dropna(subset="header_line").union(
            _first_lines(lines_to_rescan)
        )

    lines = lines.filter(F.col("line") != "")
    header_bytes = headers.agg(
        F.zeroifnull(F.sum(F.octet_length("header_line")))
    ).first()[0]
    if header_bytes <= broadcast_bytes:
        joined = lines.join(F.broadcast(headers), "file_id")
    else:
        joined = salted_join(lines, headers, "file_id", spread_by="line")

    # A split can't distinguish the header from a later duplicate, so count matches and drop one.
    columns = ["file_id", "file_name", "header", "line"]
    is_header = F.expr("line <=> header_line")
    duplicates = (
        joined.filter(is_header)
        .groupBy(columns)
        .agg((F.count("*") - 1).alias("copies"))
    )
    data_lines = (
        joined.filter(~is_header)
        .select(columns)
        .union(repeat_rows(duplicates, "copies"))
    )
    return data_lines.withColumn("line_no", F.lit(None).cast("int"))


def read_delimited(
    spark: SparkSession,
    path: str,
    separator: str = SEPARATOR,
    columns: dict[str, str] | None = None,
) -> DataFrame:
    """Read files with identical headers using Spark's CSV reader, for exploring trusted data.

    `columns` maps header names to types; if omitted, types are inferred. Fails on malformed input.
    """
    options = {"sep": separator, "header": True, "escape": '"', "mode": "FAILFAST"}
    df = spark.read.csv(
        path, inferSchema=columns is None, enforceSchema=False, **options
    )
    if columns is None:
        return df
    return df.select(
        *[F.col(name).cast(dtype).alias(name) for name, dtype in columns.items()]
    )


def _first_lines(lines: DataFrame) -> DataFrame:
    """Return each file's first non-empty line and parsed header, or null if `lines` has none."""
    sort_key = F.when(F.col("line") != "", F.struct("split_start", "position"))
    return checkpointed(
        lines.withColumn("position", F.monotonically_increasing_id())
        .groupBy("file_id")
        .agg(F.min_by("line", sort_key).alias("header_line"))
        .withColumn("header", parse_header(F.col("header_line")))
    )
