"""Column expressions for the friend-list and index text formats.

A friend-list line reads ``person, f1 f2 f3``.  The line is cut on commas and
empty pieces are skipped; the first piece is the person exactly as written
(never trimmed) and the second piece holds the friend ids, separated by runs
of whitespace.  Any further pieces are ignored.  Everything here is a built-in
Spark expression, so it stays inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters that separate friend ids inside a list: space, tab, carriage
# return, line feed and form feed.  Vertical tab is not a separator and stays
# inside an id.
LIST_SEPARATORS = " \t\r\n\f"

# All white space that exports are known to hold, vertical tabs included, and digits as wide as CJK characters.
WHITE_SPACE = " \t\r\n\v\f"
FULL_WIDTH_DIGITS = "０１２３４５６７８９"

# Characters that the saved-index text format cannot carry inside an id:
# tab (ends the friend), comma (separates members) and line breaks.
INDEX_FORBIDDEN = "\t,\n\r"

MALFORMED_EMPTY = "empty"
MALFORMED_NO_LIST = "no_list"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def comma_pieces(value: Column | str) -> Column:
    """The non-empty comma-separated pieces of a line, nothing trimmed."""
    return F.array_remove(F.split(_col(value), ",", -1), "")


def list_tokens(piece: Column | str) -> Column:
    """Split a friend-list piece into ids on runs of the list separators.

    The separators are first mapped to a plain space so that the split takes
    Java's single-character fast path instead of compiling a regex per row.
    """
    spaced = F.translate(_col(piece), LIST_SEPARATORS, " " * len(LIST_SEPARATORS))
    return F.array_remove(F.split(spaced, " ", -1), "")


def malformed_reason(pieces: Column | str) -> Column:
    """'empty' with no piece, 'no_list' with one piece, null when well formed."""
    n = F.size(_col(pieces))
    return (
        F.when(n == 0, F.lit(MALFORMED_EMPTY))
        .when(n == 1, F.lit(MALFORMED_NO_LIST))
        .otherwise(F.lit(None).cast("string"))
    )


def contains_any(s: Column | str, chars: str) -> Column:
    """True when the string holds at least one of ``chars``."""
    c = _col(s)
    cond = F.lit(False)
    for ch in chars:
        cond = cond | (F.instr(c, ch) > 0)
    return cond


def is_ascii_digits(s: Column | str) -> Column:
    """True when the id is made only of the ASCII digits 0-9 (and not empty)."""
    return _col(s).rlike(r"\A[0-9]+\z")


def strip_leading_zeros(s: Column | str) -> Column:
    """Canonical spelling of an all-digit id: leading zeros removed, '0' if none left."""
    stripped = F.regexp_replace(_col(s), "^0+", "")
    return F.when(stripped == "", F.lit("0")).otherwise(stripped)


def repaired_id(s: Column | str) -> Column:
    """One spelling for each numeric id: no white space at the ends, plain digits, no leading zeros. Other ids keep theirs."""
    plain = F.translate(F.btrim(_col(s), F.lit(WHITE_SPACE)), FULL_WIDTH_DIGITS, "0123456789")
    return F.when(is_ascii_digits(plain), strip_leading_zeros(plain)).otherwise(plain)


def pair_key(person_a: Column | str, person_b: Column | str) -> Column:
    """The text ``[a,b],`` whose bytes order the written result lines."""
    return F.concat(F.lit("["), _col(person_a), F.lit(","), _col(person_b), F.lit("],"))


def result_line(person_a: Column | str, person_b: Column | str, friends: Column | str) -> Column:
    """Render one result row as ``([a,b],[f1,f2])`` with no spaces or escaping."""
    return F.concat(
        F.lit("("),
        pair_key(person_a, person_b),
        F.lit("["),
        F.array_join(_col(friends), ","),
        F.lit("])"),
    )


def index_line(friend: Column | str, people: Column | str) -> Column:
    """Render one index row as ``friend<TAB>p1,p2,...``."""
    return F.concat(_col(friend), F.lit("\t"), F.array_join(_col(people), ","))


def index_friend(value: Column | str) -> Column:
    """The friend of a saved index line: the text before the first tab."""
    return F.substring_index(_col(value), "\t", 1)


def index_members(value: Column | str) -> Column:
    """The members of a saved index line: after the first tab, split on commas."""
    v = _col(value)
    tab_at = F.instr(v, "\t")
    rest = F.when(tab_at > 0, F.substr(v, tab_at + 1)).otherwise(F.lit(""))
    return F.array_remove(F.split(rest, ",", -1), "")


def utc_date(ts: Column | str) -> Column:
    """Calendar date of a timestamp in UTC, whatever the session time zone."""
    micros_per_day = 86_400_000_000
    return F.date_from_unix_date(F.floor(F.unix_micros(_col(ts)) / micros_per_day).cast("int"))
