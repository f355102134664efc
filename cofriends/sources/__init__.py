"""Sources and sinks: tables, text exports, saved indexes and result files."""
from cofriends.sources.lines import (
    derive_roster,
    malformed_friend_lines,
    parse_friend_lines,
    read_friend_files,
    well_formed_lines,
)
from cofriends.sources.pages import page_adjacency
from cofriends.sources.tables import read_table

__all__ = [
    "derive_roster",
    "malformed_friend_lines",
    "page_adjacency",
    "parse_friend_lines",
    "read_friend_files",
    "read_table",
    "well_formed_lines",
]
