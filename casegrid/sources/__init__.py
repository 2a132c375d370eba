"""Readers of landed tables and topics, always with an explicit schema."""

from casegrid.sources.tables import read_table, table_path
