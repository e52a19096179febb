"""Readers and writers: the archive tables, raw text logs, CSV lookups and
exported result files.  Every reader declares its schema."""
