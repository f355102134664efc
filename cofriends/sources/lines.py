"""Friend-list lines: reading text exports, parsing, and quarantining bad lines.

The typed form of a line is ``person STRING, friends ARRAY<STRING>`` (the
adjacency table).  Lines come either from a table of raw lines
(``file_name, line_no, value``) or straight from the exported text files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cofriends.functions import comma_pieces, list_tokens, malformed_reason

ON_MALFORMED = ("fail", "drop")
#: Each part of an input is dealt out to this many tasks.
TASKS_PER_PART = 8


def read_friend_files(spark: SparkSession, path: str | list[str], line_sep: str | None = None, numbered: bool = True) -> DataFrame:
    """Read every text file under ``path`` (a file, folder or glob) as one dataset.

    Returns ``file_name, line_no, value``.  Line numbers are 1-based within
    each file and are derived without sending a file through one task: each
    file split is counted on its own, the small table of split sizes gets a
    running total per file, and every row adds its offset within the split.
    ``line_sep`` defaults to Hadoop's rule (LF, CR or CRLF ends a line).
    Without ``numbered`` the text is read once and ``line_no`` is left out.
    """
    reader = spark.read.format("text")
    if line_sep is not None:
        reader = reader.option("lineSep", line_sep)
    if not numbered:
        return reader.load(path).select(F.col("_metadata.file_path").alias("file_name"), "value")
    raw = reader.load(path).select(
        F.col("_metadata.file_path").alias("file_name"),
        F.col("_metadata.file_block_start").alias("_block"),
        F.monotonically_increasing_id().alias("_row"),
        F.col("value"),
    )
    return number_lines(raw)


def number_lines(raw: DataFrame) -> DataFrame:
    """Turn per-split row ids into 1-based line numbers within each file.

    ``raw`` carries ``file_name``, ``_block`` (split start offset) and
    ``_row`` (an id that rises by one per row inside a split).
    """
    blocks = raw.groupBy("file_name", "_block").agg(
        F.min("_row").alias("_first_row"), F.count("*").alias("_n")
    )
    # One row per file split: small (input bytes / split size), so the running
    # total over a file's splits is cheap.
    before = Window.partitionBy("file_name").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    offsets = blocks.select(
        "file_name",
        "_block",
        "_first_row",
        F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"),
    )
    return raw.join(offsets, ["file_name", "_block"]).select(
        "file_name",
        (F.col("_offset") + F.col("_row") - F.col("_first_row") + 1).alias("line_no"),
        "value",
    )


def spread(df: DataFrame) -> DataFrame:
    """Deal the rows of an input out to more tasks than the parts it is read in.

    A file that cannot be split (one Parquet row group, one gzip file) is read by a single
    task, and a part of a usual size (128 MB) holds lists that take gigabytes once every
    friend is a row. So there are at least as many tasks as cores, and several for each part.
    """
    parts, cores = df.rdd.getNumPartitions(), df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(max(cores, parts * TASKS_PER_PART))


def with_pieces(lines: DataFrame) -> DataFrame:
    return lines.withColumn("_pieces", comma_pieces("value"))


def _assert_well_formed(df: DataFrame) -> DataFrame:
    where = F.lit("")
    if "file_name" in df.columns and "line_no" in df.columns:
        where = F.concat(F.lit(" at "), F.col("file_name"), F.lit(":"), F.col("line_no").cast("string"))
    message = F.concat(
        F.lit("malformed friend-list line"), where, F.lit(": \""), F.col("value"), F.lit("\"")
    )
    return df.where(F.assert_true(F.size("_pieces") >= 2, message).isNull())


def parse_friend_lines(lines: DataFrame, on_malformed: str = "fail") -> DataFrame:
    """Parse raw lines into ``[file_name, line_no,] person, friends``.

    ``on_malformed='fail'`` stops the job on the first line with fewer than
    two non-empty comma pieces and quotes it; ``'drop'`` skips such lines
    (see :func:`malformed_friend_lines` for the quarantine report).  Friends
    keep the order written and their repeats.
    """
    if on_malformed not in ON_MALFORMED:
        raise ValueError(f"on_malformed must be one of {ON_MALFORMED}, not {on_malformed!r}")
    df = with_pieces(lines)
    if on_malformed == "fail":
        df = _assert_well_formed(df)
    else:
        df = df.where(F.size("_pieces") >= 2)
    keep = [c for c in ("file_name", "line_no") if c in lines.columns]
    return df.select(
        *keep,
        F.get("_pieces", 0).alias("person"),
        list_tokens(F.get("_pieces", 1)).alias("friends"),
    )


def malformed_friend_lines(lines: DataFrame) -> DataFrame:
    """Every line that cannot name a person and a list, with the reason.

    ``reason`` is ``'empty'`` when no non-empty comma piece is left and
    ``'no_list'`` when exactly one is.  Rows are reported as they are, so a
    repeated input row gives a repeated report row.
    """
    keep = [c for c in lines.columns if c != "value"]
    df = with_pieces(lines).where(F.size("_pieces") < 2)
    cols = [c for c in ("file_name", "line_no") if c in keep]
    extra = [c for c in keep if c not in cols]
    return df.select(*cols, "value", malformed_reason("_pieces").alias("reason"), *extra)


def well_formed_lines(lines: DataFrame) -> DataFrame:
    """The raw rows that parse, columns unchanged."""
    return with_pieces(lines).where(F.size("_pieces") >= 2).drop("_pieces")


def derive_roster(adjacency: DataFrame) -> DataFrame:
    """Everyone who has a well-formed line of their own, once each."""
    return adjacency.select("person").distinct()
