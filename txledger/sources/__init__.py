"""Readers and writers: message tables and streams, dropped files, ledgers."""
