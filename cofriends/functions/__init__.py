"""Built-in column expressions for parsing and rendering friend-list text."""

from cofriends.functions.text import (
    INDEX_FORBIDDEN,
    LIST_SEPARATORS,
    MALFORMED_EMPTY,
    MALFORMED_NO_LIST,
    comma_pieces,
    contains_any,
    index_friend,
    index_line,
    index_members,
    is_ascii_digits,
    list_tokens,
    malformed_reason,
    pair_key,
    result_line,
    strip_leading_zeros,
    utc_date,
)

__all__ = [
    "INDEX_FORBIDDEN",
    "LIST_SEPARATORS",
    "MALFORMED_EMPTY",
    "MALFORMED_NO_LIST",
    "comma_pieces",
    "contains_any",
    "index_friend",
    "index_line",
    "index_members",
    "is_ascii_digits",
    "list_tokens",
    "malformed_reason",
    "pair_key",
    "result_line",
    "strip_leading_zeros",
    "utc_date",
]
