"""Sources: landed tables, the points store, counter lines and JSON envelopes."""

from fleetlens.sources.tables import read_table, scan_points, read_counter_lines
from fleetlens.sources.envelopes import EnvelopeRead, read_envelopes

__all__ = ["read_table", "scan_points", "read_counter_lines", "EnvelopeRead", "read_envelopes"]
