"""Files that Python tasks and the driver reach by the same path."""

from __future__ import annotations

from pyarrow import fs


def filesystem(path: str) -> tuple[fs.FileSystem, str]:
    """The file system of a path or URI, and the path within it, for use in Python tasks."""
    if "://" in path or path.startswith("file:"):
        return fs.FileSystem.from_uri("file://" + path[5:] if path.startswith("file:/")
                                      and not path.startswith("file://") else path)
    return fs.LocalFileSystem(), path
