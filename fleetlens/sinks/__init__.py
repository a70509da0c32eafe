"""Sinks: the points table, document folders, message folders, the console, snapshots."""

from fleetlens.sinks.files import (
    console_lines,
    print_console,
    publish_messages,
    read_points,
    write_documents,
    write_points,
    write_snapshot,
)

__all__ = ["console_lines", "print_console", "publish_messages", "read_points",
           "write_documents", "write_points", "write_snapshot"]
