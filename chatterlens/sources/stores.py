"""File stores as tasks reach them, for jobs that write or read very many files of their own.

Local and shared folders, s3 and gs need nothing else; for hdfs, the machines must have libhdfs."""

from __future__ import annotations

from urllib.parse import urlparse

from pyarrow import fs

#: Names under which Spark knows stores that the file library calls otherwise.
_SCHEMES = {"s3a": "s3", "s3n": "s3"}


def open_store(path: str) -> tuple[fs.FileSystem, str]:
    """The store that holds `path`, and the path's name there."""
    parts = urlparse(path)
    if parts.scheme == "dbfs":  # mounted as a folder on every machine
        return fs.LocalFileSystem(), f"/dbfs{parts.path}"
    path = _SCHEMES.get(parts.scheme, parts.scheme) + path[len(parts.scheme) :]
    return fs.FileSystem.from_uri(path) if parts.scheme not in ("", "file") else (fs.LocalFileSystem(), parts.path)
