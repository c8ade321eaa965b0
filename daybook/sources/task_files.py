"""Executor-side file access, for formats that must be streamed or read in ranges rather than loaded in full."""

import sys
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark import cloudpickle

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def open_file(path: str) -> pa.NativeFile:
    """Open a file by its Hadoop path, which is a URI without percent-encoding."""
    scheme, _, rest = path.partition(":")
    if scheme == "file":
        return fs.LocalFileSystem().open_input_file(rest)
    filesystem, fs_path = fs.FileSystem.from_uri(
        f"{'s3' if scheme == 's3a' else scheme}:{quote(rest, safe='/:@')}"
    )
    return filesystem.open_input_file(fs_path)


def can_open(path: str) -> bool:
    """Return whether `open_file` can open the path. Some file systems are accessible only through Hadoop."""
    try:
        open_file(path).close()
    except (OSError, pa.ArrowException):
        return False
    return True
