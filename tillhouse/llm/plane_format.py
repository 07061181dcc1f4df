"""File format for a shard of token ids, stored as compressed byte planes.

The ids of consecutive documents form one stream, split into blocks of a fixed number of ids. Each block
is transposed so that the low bytes of all its ids come first, then the next bytes. High bytes vary
far less than low ones, so each plane is compressed separately.

    planes       one zstandard frame per plane, in block order
    chunk index  uint64: start offset of each plane, plus the end offset of the last
    documents    one zstandard frame: int64 doc ids, int64 lengths, uint8 doc id validity flags
    trailer      see _TRAILER

All numbers are little-endian. The chunk index lets a reader decode any range of ids independently.
"""

import struct

import numpy as np
import pyarrow as pa
import zstandard

_MAGIC = b"TOKPLN01"
# Bytes per id, ids per block, id count, document count, chunk index offset, magic bytes.
_TRAILER = struct.Struct("<IIQQQ8s")


class ShardWriter:
    """Writes documents to an open file, buffering one block of ids and both indexes in memory."""

    def __init__(
        self, file: pa.NativeFile, id_type: np.dtype, block_ids: int, level: int = 1
    ):
        self._file, self._block_ids = file, block_ids
        self._compressor = zstandard.ZstdCompressor(level=level, write_checksum=True)
        self._waiting = np.zeros(0, id_type)
        self._plane_bounds = [0]
        self._doc_ids, self._lengths = [], []
        self.n_ids = self.n_documents = 0

    def add(self, doc_ids: pa.Array, ids: np.ndarray, lengths: np.ndarray) -> None:
        self._doc_ids.append(doc_ids)
        self._lengths.append(lengths)
        self.n_ids += len(ids)
        self.n_documents += len(lengths)
        self._waiting = np.concatenate([self._waiting, ids])
        while len(self._waiting) >= self._block_ids:
            self._write_block()

    def finish(self) -> None:
        if len(self._waiting):
            self._write_block()
        doc_ids = pa.concat_arrays(self._doc_ids)
        doc_index = np.concatenate(
            [doc_ids.fill_null(0).to_numpy(), *self._lengths]
        ).astype("<i8")
        has_doc_id = doc_ids.is_valid().to_numpy(zero_copy_only=False)
        self._file.write(np.array(self._plane_bounds, "<u8").tobytes())
        self._file.write(
            self._compressor.compress(doc_index.tobytes() + has_doc_id.tobytes())
        )
        sizes = self._waiting.itemsize, self._block_ids, self.n_ids, self.n_documents
        self._file.write(_TRAILER.pack(*sizes, self._plane_bounds[-1], _MAGIC))

    def _write_block(self) -> None:
        block, self._waiting = (
            self._waiting[: self._block_ids],
            self._waiting[self._block_ids :],
        )
        for plane in block.view(np.uint8).reshape(-1, block.itemsize).T:
            frame = self._compressor.compress(np.ascontiguousarray(plane))
            self._plane_bounds.append(self._plane_bounds[-1] + self._file.write(frame))


class ShardReader:
    """Provides random access to an open shard's `doc_ids`, document `lengths` and token ids."""

    def __init__(self, file: pa.NativeFile):
        trailer_offset = file.size() - _TRAILER.size
        if trailer_offset < 0 or not (
            trailer := file.read_at(_TRAILER.size, trailer_offset)
        ).endswith(_MAGIC):
            raise ValueError("this is not a complete token shard")
        bytes_per_id, self._block_ids, self.n_ids, n_documents, index_offset, _ = (
            _TRAILER.unpack(trailer)
        )
        self._file = file
        self._decompressor = zstandard.ZstdDecompressor()
        self.id_type = np.dtype(f"<u{bytes_per_id}")
        indexes = file.read_at(trailer_offset - index_offset, index_offset)
        self._plane_bounds = np.frombuffer(
            indexes, "<u8", -(-self.n_ids // self._block_ids) * bytes_per_id + 1
        )
        doc_index = self._decompressor.decompress(indexes[self._plane_bounds.nbytes :])
        doc_ids, self.lengths = np.frombuffer(
            doc_index, "<i8", 2 * n_documents
        ).reshape(2, -1)
        self.doc_ids = pa.array(
            doc_ids, mask=~np.frombuffer(doc_index, bool, offset=16 * n_documents)
        )

    def read(self, start: int, stop: int) -> np.ndarray:
        """Read the token ids at positions [start, stop) in the shard. `stop` must be greater than `start`."""
        first_block = start // self._block_ids
        last_block = (stop - 1) // self._block_ids
        ids = np.concatenate(
            [
                self._block(block_index)
                for block_index in range(first_block, last_block + 1)
            ]
        )
        return ids[start - first_block * self._block_ids :][: stop - start]

    def _block(self, block_index: int) -> np.ndarray:
        bytes_per_id = self.id_type.itemsize
        ids = np.zeros(
            min(self._block_ids, self.n_ids - block_index * self._block_ids),
            self.id_type,
        )
        for plane in range(bytes_per_id):
            start, end = self._plane_bounds[block_index * bytes_per_id + plane :][
                :2
            ].tolist()
            plane_bytes = self._decompressor.decompress(
                self._file.read_at(end - start, start)
            )
            ids.view(np.uint8)[plane::bytes_per_id] = np.frombuffer(
                plane_bytes, np.uint8
            )
        return ids
