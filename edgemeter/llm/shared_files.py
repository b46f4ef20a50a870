"""Plain files in the folder that all executors share, written and mapped by tasks."""

from __future__ import annotations

import os
import tempfile

import numpy as np
from pyarrow import fs

from edgemeter.session import native_address


def write_parts(uri: str, parts: list[np.ndarray]) -> None:
    """One file of the arrays' bytes, one after another. ``uri`` is a path or a file-system address."""
    store, path = fs.FileSystem.from_uri(native_address(uri))
    store.create_dir(os.path.dirname(path), recursive=True)
    with store.open_output_stream(path) as out:
        for part in parts:
            out.write(np.ascontiguousarray(part).data if part.size else b"")


def map_file(uri: str) -> np.ndarray:
    """The file's bytes as a read-only memory map.

    A file outside mounted folders is first copied to an unnamed local file,
    which goes when the map does.
    """
    store, path = fs.FileSystem.from_uri(native_address(uri))
    if isinstance(store, fs.LocalFileSystem):
        return np.memmap(path, np.uint8, "r") if os.path.getsize(path) else np.zeros(0, np.uint8)
    with tempfile.TemporaryFile() as local, store.open_input_stream(path) as source:
        while block := source.read(1 << 24):
            local.write(block)
        local.flush()
        return np.memmap(local, np.uint8, "r") if local.tell() else np.zeros(0, np.uint8)
