"""Fault injection helpers that crash a job at a chosen point or corrupt files it must not read."""

from collections.abc import Iterator
from contextlib import contextmanager
from itertools import count
from pathlib import Path
from unittest.mock import patch

import pytest


class SimulatedCrash(Exception):
    """Raised to simulate a job crash."""


@contextmanager
def stopping_at(owner: type, method: str, call_no: int = 1) -> Iterator[None]:
    """Patch `method` to raise from call `call_no` onward and assert the block fails as a result."""
    original = getattr(owner, method)
    call_counter = count(1)

    def crash_or_run(*args, **kwargs):
        if next(call_counter) >= call_no:
            raise SimulatedCrash(f"stopped at {method}")
        return original(*args, **kwargs)

    with patch.object(owner, method, crash_or_run), pytest.raises(
        Exception, match="stopped at"
    ):
        yield


@contextmanager
def damaged(root: str, in_path: str) -> Iterator[list[Path]]:
    """Corrupt the Parquet files whose path contains `in_path` for the duration of the block."""
    matching_files = [
        file for file in Path(root).rglob("part-*.parquet") if in_path in str(file)
    ]
    original_contents = {file: file.read_bytes() for file in matching_files}
    assert original_contents
    for file in original_contents:
        file.write_text("made-up damage")
    yield matching_files
    for file, content in original_contents.items():
        assert file.read_text() == "made-up damage"
        file.write_bytes(content)
