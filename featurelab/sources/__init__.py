"""Readers and writers: the credit tables, headered CSV folders and the selection log."""
