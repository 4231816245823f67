"""Readers for landed inputs and the parsers that turn landed documents
(HTML pages, sheets, JSON payloads, RSS polls) into rows."""
