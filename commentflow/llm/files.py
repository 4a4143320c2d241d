"""Binary files that tasks write to and map from a shared folder."""

from __future__ import annotations

import os
from contextlib import contextmanager
from urllib.parse import urlparse

import numpy as np


def _local(path: str) -> str | None:
    """The plain path of a file on a mounted folder, or None for an object or cluster store."""
    url = urlparse(path)
    return url.path if url.scheme in ("", "file") else None


@contextmanager
def write_file(path: str):
    """A new file open for writing bytes, in any store that Arrow knows."""
    plain = _local(path)
    if plain is not None:
        os.makedirs(os.path.dirname(plain), exist_ok=True)
        with open(plain, "wb") as out:
            yield out
    else:
        from pyarrow import fs

        store, name = fs.FileSystem.from_uri(path)
        with store.open_output_stream(name) as out:
            yield out


def open_array(path: str, kind: str) -> np.ndarray:
    """A flat file as an array: memory-mapped where the folder is mounted, else read."""
    plain = _local(path)
    if plain is not None:
        return np.memmap(plain, kind, "r") if os.path.getsize(plain) else np.zeros(0, kind)
    from pyarrow import fs

    store, name = fs.FileSystem.from_uri(path)
    with store.open_input_file(name) as data:
        return np.frombuffer(data.read(), kind)
