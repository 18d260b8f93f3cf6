"""Track a table's maximum ID so that new IDs can be assigned without a table scan."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barolake import files

_UNKNOWN = "unknown"


class LastIdMarker:
    """The last ID of a single-writer table, stored as the name of one empty file in ``folder``.

    The marker is invalidated during writes, so an interrupted write costs one table scan.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self._spark = spark
        self._folder = folder

    def get(self, read_table: Callable[[], DataFrame], id_column: str) -> int:
        """Return the recorded ID, falling back to the maximum of ``id_column`` (0 if empty)."""
        match files.list_dir(self._spark, self._folder):
            case [marker_name] if marker_name != _UNKNOWN:
                return int(marker_name)
        return read_table().agg(F.coalesce(F.max(id_column), F.lit(0))).first()[0]

    @contextmanager
    def moving_to(self, last_id: int) -> Iterator[None]:
        """Record ``last_id`` once the ``with`` block has written the rows up to that ID."""
        self.forget()
        yield
        self._note(str(last_id))

    def forget(self) -> None:
        """Invalidate the marker."""
        self._note(_UNKNOWN)

    def _note(self, name: str) -> None:
        existing = files.list_dir(self._spark, self._folder)
        if not existing:
            files.touch(self._spark, f"{self._folder}/{name}")
        elif name not in existing:
            files.rename(
                self._spark, f"{self._folder}/{existing[0]}", f"{self._folder}/{name}"
            )
