"""Friend lists exported as API pages (the table form of the lists).

Table input can hold nulls that text cannot, so these rules apply: a page
with a null person is ignored, a null friends array counts as empty, and
null elements inside an array are dropped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def page_adjacency(pages: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """``person, friends`` per page, with the table null rules applied."""
    friends = F.filter(F.coalesce(F.col("friends"), F.array().cast("array<string>")), lambda f: f.isNotNull())
    return pages.where(F.col("person").isNotNull()).select(*keep, "person", friends.alias("friends"))
