"""Readers for the library's inputs, each with an explicit schema."""

from trackflow.sources.tables import (
    read_archive,
    read_commits,
    read_legacy_archive,
    read_message_log,
    read_routes,
    read_trace_files,
    read_trace_manifest,
)

__all__ = [
    "read_archive",
    "read_commits",
    "read_legacy_archive",
    "read_message_log",
    "read_routes",
    "read_trace_files",
    "read_trace_manifest",
]
