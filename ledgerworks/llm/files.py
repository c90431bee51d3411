"""Opening files from tasks, in any storage that pyarrow knows by its URI."""

from __future__ import annotations

import uuid

from pyarrow import fs


def _at(uri: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(uri)


def writer(uri: str):
    """A new file; missing folders are made."""
    system, path = _at(uri)
    system.create_dir(path.rpartition("/")[0], recursive=True)
    return system.open_output_stream(path, compression=None)


def reader(uri: str):
    """A file with random access."""
    system, path = _at(uri)
    return system.open_input_file(path)


def attempt_name(folder: str, part: int, suffix: str) -> str:
    """A name that no other attempt of the same task uses, so a repeated task disturbs nothing.

    Only files that the finished task reports are read later.
    """
    return f"{folder}/part-{part:06d}-{uuid.uuid4().hex[:12]}{suffix}"
