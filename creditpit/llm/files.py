"""Plain files that tasks write to and read from shared storage."""

from __future__ import annotations

from pyarrow import fs


def open_folder(uri: str) -> tuple[fs.FileSystem, str]:
    """The file system of a path or URI, and the path in it."""
    if uri.startswith("file:/"):
        uri = "/" + uri[len("file:"):].lstrip("/")
    return fs.FileSystem.from_uri(uri)


def task_file(folder: str, ending: str) -> str:
    """A file name that no other task or attempt uses."""
    from pyspark import TaskContext

    task = TaskContext.get()
    return f"{folder}/{task.partitionId():06d}-{task.taskAttemptId()}{ending}"
