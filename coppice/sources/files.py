"""Delivered files on a file system that every executor reaches, read by byte ranges.

Paths may be plain or carry a scheme (``file:``, ``hdfs://``, ``s3://``, ``gs://``). The driver only
lists names and sizes; tasks open the files and read the ranges they are given.
"""

from __future__ import annotations

import re

from pyarrow import fs


def file_system(path: str) -> tuple[fs.FileSystem, str]:
    """The file system of a path, and the path as that system knows it."""
    if re.match(r"[a-zA-Z][\w+.-]+://", path) and not path.startswith("file:"):
        return fs.FileSystem.from_uri(path)
    return fs.LocalFileSystem(), re.sub(r"^file:/*", "/", path)


def list_files(path: str, suffixes: tuple[str, ...]) -> list[tuple[str, int]]:
    """(path, size) of a file, or of all files below a folder whose names end in a suffix.

    A path that does not exist is an error.
    """
    system, inner = file_system(path)
    info = system.get_file_info(inner)
    if info.type == fs.FileType.NotFound:
        raise FileNotFoundError(f"no such file or folder: {path}")
    if info.type == fs.FileType.File:
        return [(path, info.size)]
    prefix = path.rstrip("/")[:len(path.rstrip("/")) - len(inner.rstrip("/"))]
    found = system.get_file_info(fs.FileSelector(inner, recursive=True))
    return sorted((prefix + f.path, f.size) for f in found
                  if f.type == fs.FileType.File and f.path.lower().endswith(suffixes))


def read_range(path: str, start: int, length: int) -> bytes:
    """Up to ``length`` bytes of a file from ``start`` on."""
    system, inner = file_system(path)
    with system.open_input_file(inner) as file:
        return file.read_at(length, start) if start < file.size() else b""
