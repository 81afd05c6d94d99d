"""Readers: the search log, delimited exports, the message topic and landing folders."""
