"""Checks of the exported friend-list files and the ids they carry.

These reports judge each delivery before it feeds the pair jobs: repeated
deliveries, late files, malformed lines, ids that cannot be written to the
index format, and ids spelled more than one way.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cofriends.functions import comma_pieces, is_ascii_digits, list_tokens, strip_leading_zeros, utc_date

FILE_DATE_PATTERN = r"exports/(\d{4}-\d{2}-\d{2})/"


def distinct_lines(lines: DataFrame) -> DataFrame:
    """One row per ``(file_name, line_no)``, with how many copies arrived.

    Rows equal in file and line number are copies of one delivered line.
    """
    return lines.groupBy("file_name", "line_no").agg(
        F.any_value("value").alias("value"), F.count(F.lit(1)).alias("copies")
    )


def _as_int(cond):
    return F.when(cond, F.lit(1)).otherwise(F.lit(0))


def line_defects_by_file(lines: DataFrame) -> DataFrame:
    """Per file: rows, distinct lines, malformed lines, empty lists, CR endings."""
    per_line = distinct_lines(lines).withColumn("_pieces", comma_pieces("value"))
    well_formed = F.size("_pieces") >= 2
    empty_list = well_formed & (F.size(list_tokens(F.get("_pieces", 1))) == 0)
    return per_line.groupBy("file_name").agg(
        F.sum("copies").cast("long").alias("n_rows"),
        F.count(F.lit(1)).alias("n_lines"),
        F.sum(_as_int(~well_formed)).cast("long").alias("n_malformed"),
        F.sum(_as_int(empty_list)).cast("long").alias("n_empty_lists"),
        F.sum(_as_int(F.col("value").endswith("\r"))).cast("long").alias("n_cr_endings"),
    )


def duplicate_deliveries(lines: DataFrame) -> DataFrame:
    """Files in which some line arrived more than once."""
    return (
        distinct_lines(lines)
        .groupBy("file_name")
        .agg(
            F.max("copies").alias("copies"),
            (F.sum("copies") - F.count(F.lit(1))).cast("long").alias("n_repeated_rows"),
        )
        .where(F.col("copies") > 1)
    )


def late_files(lines: DataFrame) -> DataFrame:
    """Files that landed on a later UTC day than the date in their path; names without a date are left out."""
    files = lines.groupBy("file_name").agg(F.min("landed_at").alias("landed_at"))
    file_date = F.try_to_date(F.regexp_extract("file_name", FILE_DATE_PATTERN, 1), "yyyy-MM-dd")
    days = F.datediff(utc_date("landed_at"), F.col("file_date"))
    return (
        files.withColumn("file_date", file_date)
        .withColumn("days_late", days.cast("int"))
        .where(F.col("days_late") >= 1)
        .select("file_name", "file_date", "landed_at", "days_late")
    )


def _ids(adjacency: DataFrame) -> DataFrame:
    """``id, as_person, as_friend`` per occurrence of an id, people and friends alike."""
    people = adjacency.select(F.col("person").alias("id"), F.lit(True).alias("as_person"), F.lit(False).alias("as_friend"))
    friends = adjacency.select(
        F.explode("friends").alias("id"), F.lit(False).alias("as_person"), F.lit(True).alias("as_friend")
    )
    return people.unionByName(friends)


def odd_ids(adjacency: DataFrame) -> DataFrame:
    """Ids holding anything but ASCII digits, and where they occur."""
    return (
        _ids(adjacency)
        .where(~is_ascii_digits("id"))
        .groupBy("id")
        .agg(F.bool_or("as_person").alias("as_person"), F.bool_or("as_friend").alias("as_friend"))
        .withColumn("has_tab", F.instr("id", "\t") > 0)
    )


def padded_id_collisions(adjacency: DataFrame) -> DataFrame:
    """All-digit ids with more than one spelling through leading zeros."""
    spellings = _ids(adjacency).select("id").where(is_ascii_digits("id")).distinct()
    return (
        spellings.groupBy(strip_leading_zeros("id").alias("canonical"))
        .agg(F.sort_array(F.collect_list("id")).alias("spellings"))
        .withColumn("n_spellings", F.size("spellings").cast("long"))
        .where(F.col("n_spellings") >= 2)
    )


def _delivered_once(lines: DataFrame) -> DataFrame:
    """Parsed well-formed lines, one per ``(file_name, line_no)``."""
    once = distinct_lines(lines).withColumn("_pieces", comma_pieces("value")).where(F.size("_pieces") >= 2)
    return once.select(
        "file_name",
        "line_no",
        F.get("_pieces", 0).alias("person"),
        list_tokens(F.get("_pieces", 1)).alias("friends"),
    )


def repeated_friend_entries(lines: DataFrame) -> DataFrame:
    """Ids a person lists more than once, counting a twice-delivered file once.

    Each list is sorted, so an entry that differs from the one before is the first of its id on
    that line. Lines are therefore counted without carrying their names along with every entry.
    """
    friends = F.sort_array("friends")
    before = F.slice(F.concat(F.array(F.lit(None).cast("string")), friends), F.lit(1), F.size(friends))
    entries = _delivered_once(lines).select("person", F.explode(F.arrays_zip(friends.alias("friend"), before.alias("before"))).alias("entry"))
    first = F.when(F.col("entry.friend").eqNullSafe(F.col("entry.before")), 0).otherwise(1)
    return (
        entries.groupBy("person", F.col("entry.friend").alias("friend"))
        .agg(F.count(F.lit(1)).alias("n_entries"), F.sum(first).alias("n_lines"))
        .where(F.col("n_entries") >= 2)
    )


def split_person_lines(lines: DataFrame) -> DataFrame:
    """People whose list is spread over two or more distinct lines."""
    per_file = _delivered_once(lines).groupBy("person", "file_name").agg(F.count(F.lit(1)).alias("n"))
    return (
        per_file.groupBy("person")
        .agg(F.sum("n").cast("long").alias("n_lines"), F.count(F.lit(1)).alias("n_files"))
        .where(F.col("n_lines") >= 2)
    )
