"""Readers for raw drops, dimension tables and the run ledger."""

from tillwright.sources.decode import decode_lines, enable_legacy_charsets, scan_all_feeds, scan_drop_lines
from tillwright.sources.line_tables import FEED_PREFIXES, FEED_TABLES, FEEDS, read_feed_lines, read_table

__all__ = [
    "decode_lines",
    "enable_legacy_charsets",
    "scan_all_feeds",
    "scan_drop_lines",
    "FEED_PREFIXES",
    "FEED_TABLES",
    "FEEDS",
    "read_feed_lines",
    "read_table",
]
