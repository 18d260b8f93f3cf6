"""Direct file I/O from tasks, for formats that have no Spark reader or writer."""

import posixpath
import uuid

import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext


def open_for_reading(path: str) -> pa.NativeFile:
    """Open a file for random access. ``path`` must include a scheme; see ``files.qualify_path``."""
    file_system, fs_path = _get_fs_and_path(path)
    return file_system.open_input_file(fs_path)


def open_for_writing(path: str) -> pa.NativeFile:
    """Open a new file for writing, creating its parent directory. No compression is applied."""
    file_system, fs_path = _get_fs_and_path(path)
    file_system.create_dir(posixpath.dirname(fs_path))
    return file_system.open_output_stream(fs_path, compression=None, buffer_size=2**20)


def rename(path: str, new_path: str) -> None:
    """Move a completed file to its final path."""
    file_system, fs_path = _get_fs_and_path(path)
    file_system.move(fs_path, _get_fs_and_path(new_path)[1])


def make_attempt_filename(suffix: str) -> str:
    """Return a filename that is unique across tasks and task attempts."""
    return f"{TaskContext.get().partitionId():05d}-{uuid.uuid4().hex}{suffix}"


def _get_fs_and_path(path: str) -> tuple[fs.FileSystem, str]:
    scheme, _, rest = path.partition(":")
    if scheme == "file":
        return fs.LocalFileSystem(), "/" + rest.lstrip("/")
    return fs.FileSystem.from_uri(f"s3:{rest}" if scheme == "s3a" else path)
