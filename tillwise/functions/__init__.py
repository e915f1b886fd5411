"""Shared column expressions for text parsing, monetary arithmetic and UTC dates and times."""
