"""Incremental maintenance: a foldable common-friends store and streaming jobs."""
from cofriends.streaming.streams import (
    materialize_edges,
    start_common_friends_stream,
    start_friend_index_stream,
    start_malformed_lines_stream,
    start_request_answers_stream,
    start_request_sessions_stream,
)

__all__ = [
    "materialize_edges",
    "start_common_friends_stream",
    "start_friend_index_stream",
    "start_malformed_lines_stream",
    "start_request_answers_stream",
    "start_request_sessions_stream",
]
