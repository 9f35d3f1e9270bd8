"""Readers and decoders: tables, message feeds, log lines and files."""
