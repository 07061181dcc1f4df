"""Checkpoint pipeline stage outputs so that an interrupted run can resume without recomputing completed stages."""

from collections.abc import Callable

from pyspark.sql import DataFrame

from tillhouse.sources.files import Folder, unique_name

_FINISHED = "_FINISHED"


class StageStore:
    """Writes each stage attempt as Parquet to a new `<stage>/<attempt>` folder, followed by a completion marker.

    Data is never moved or deleted, and partial output from a failed attempt is never read.
    """

    def __init__(self, folder: Folder, source: Folder):
        """Bind the store to `source` on first use. Raise ValueError if it is already bound to a different source."""
        self._folder = folder
        source_file = folder / "source.txt"
        if not source_file.exists():
            source_file.write_text(source.path)
        if (stored_source := source_file.read_text()) != source.path:
            raise ValueError(
                f"{folder.path} holds the results for {stored_source}, not for {source.path}"
            )

    def path(self, stage: str) -> str | None:
        """Return the stage's output path, or None if the stage has not completed."""
        markers = (self._folder / stage).matching(f"*/{_FINISHED}")
        return (
            f"{self._folder.path}/{stage}/{markers[0].removesuffix(f'/{_FINISHED}')}"
            if markers
            else None
        )

    def result(self, stage: str, compute: Callable[[], DataFrame]) -> DataFrame:
        """Return the stage's stored output, calling `compute` only if no checkpoint exists."""
        if not self.path(stage):
            attempt_folder = self._folder / f"{stage}/{unique_name()}"
            compute().write.parquet(attempt_folder.path)
            (attempt_folder / _FINISHED).write_text("")
        return self._folder.spark.read.parquet(self.path(stage))
