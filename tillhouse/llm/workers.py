"""Helpers for operators that run Python on executors: code distribution, filesystem access and Arrow arrays."""

import io
import zipfile
from collections.abc import Iterator
from pathlib import Path
from weakref import WeakSet

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import SparkContext
from pyspark.sql import SparkSession

import tillhouse
from tillhouse.sources.files import unique_name
from tillhouse.sources.scratch import create_temp_folder

_contexts_with_library: WeakSet[SparkContext] = WeakSet()


def distribute_library(spark: SparkSession) -> None:
    """Make this library importable on all current and future executors, even if it is not installed there."""
    sc = spark.sparkContext
    package_dir = Path(tillhouse.__file__).parent
    # If the package is not a directory, it was imported from an archive that spark-submit already distributed.
    if sc in _contexts_with_library or not package_dir.is_dir():
        return
    zip_buffer = io.BytesIO()
    with zipfile.ZipFile(zip_buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for module_path in sorted(package_dir.rglob("*.py")):
            archive.writestr(
                str(module_path.relative_to(package_dir.parent)),
                module_path.read_bytes(),
            )
    zip_file = create_temp_folder(spark) / f"tillhouse-{unique_name()}.zip"
    zip_file.write_bytes(zip_buffer.getvalue())
    sc.addPyFile(zip_file.path)
    _contexts_with_library.add(sc)


def resolve_filesystem(uri: str) -> tuple[fs.FileSystem, str]:
    """Return the Arrow filesystem and path for a fully qualified URI on a shared mount, HDFS, S3 or GCS."""
    if uri.startswith("file:"):
        return fs.LocalFileSystem(), "/" + uri.removeprefix("file:").lstrip("/")
    return fs.FileSystem.from_uri(uri.replace("s3a://", "s3://", 1))


def iter_utf8_bytes(texts: pa.Array) -> Iterator[bytes]:
    """Iterate over the UTF-8 bytes of each text. Nulls are treated as empty text."""
    return (text.as_py() or b"" for text in texts.cast(pa.large_binary()))


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert the lengths of consecutive segments to their start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the index ranges [start, start + length) into a single array."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def batch_slices_by_size(sizes: np.ndarray, max_size: int) -> Iterator[slice]:
    """Yield consecutive slices with a total size of at most `max_size`. An oversized item gets its own slice."""
    offsets, start = lengths_to_offsets(sizes), 0
    while start < len(sizes):
        end = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + max_size, "right")) - 1,
        )
        yield slice(start, end)
        start = end


def to_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Return a zero-copy binary array over `values`, with one element per pair of consecutive offsets."""
    byte_offsets = pa.array(offsets * values.itemsize, pa.int32()).buffers()[1]
    return pa.Array.from_buffers(
        pa.binary(), len(offsets) - 1, [None, byte_offsets, pa.py_buffer(values)]
    )
