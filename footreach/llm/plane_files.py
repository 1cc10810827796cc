"""Token shard file format: blocks of token ids, each transposed into compressed planes.

    planes of block 0 | planes of block 1 | ... | index | index length (8 bytes) | magic

A block holds ``block_ids`` ids; only the last may be shorter. Plane k holds byte k, or bit k, of
every id in its block. The high-order planes of token ids are nearly constant, so they compress far
better separately than interleaved. Each plane is a checksummed zstandard frame, and all-zero planes
are omitted. The index is a single-row Arrow IPC stream with the layout, the size of every plane,
and the id and length of every document. This allows random access to any range of ids.
"""

from collections.abc import Iterator
from dataclasses import asdict, dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import zstandard

from footreach.llm.pieces import TOKEN_ID_DTYPE
from footreach.llm.texts import Ragged, lengths_to_offsets

MAGIC = b"IDPLANE1"

_TRAILER_BYTES = 8 + len(MAGIC)
_IDS_PER_READ = 1 << 20


@dataclass(frozen=True)
class ShardLayout:
    """Shard encoding options.

    ``plane_bits`` is 8 for byte planes or 1 for bit planes. ``level`` is the zstandard
    compression level.
    """

    block_ids: int = 1 << 16
    plane_bits: int = 8
    level: int = 3

    def __post_init__(self):
        if self.plane_bits not in (1, 8) or self.block_ids < 1:
            raise ValueError("plane_bits must be 1 or 8, and block_ids positive")

    @property
    def plane_count(self) -> int:
        return 32 // self.plane_bits

    def to_planes(self, ids: np.ndarray) -> np.ndarray:
        planes = ids.view(np.uint8).reshape(-1, 4).T
        if self.plane_bits == 1:
            bits = np.unpackbits(planes, axis=0, bitorder="little")
            planes = np.packbits(bits, axis=1, bitorder="little")
        return np.ascontiguousarray(planes)

    def from_planes(self, planes: np.ndarray, count: int) -> np.ndarray:
        if self.plane_bits == 1:
            bits = np.unpackbits(planes, axis=1, count=count, bitorder="little")
            planes = np.packbits(bits, axis=0, bitorder="little")
        return np.stack(planes, axis=1).view(TOKEN_ID_DTYPE).ravel()


class ShardWriter:
    """Appends documents to a stream, buffering less than one block of ids between calls."""

    def __init__(self, stream: pa.NativeFile, layout: ShardLayout):
        self._stream, self._layout = stream, layout
        self._compressor = zstandard.ZstdCompressor(layout.level, write_checksum=True)
        self._pending = np.empty(0, TOKEN_ID_DTYPE)
        self._plane_sizes: list[int] = []
        self._lengths: list[int] = []
        self.doc_ids: list[int | None] = []
        self.n_tokens = 0

    def add(self, doc_ids: pa.Array, ids: Ragged) -> None:
        self.doc_ids += doc_ids.to_pylist()
        self._lengths += ids.lengths.tolist()
        self.n_tokens += len(ids.values)
        pending = np.concatenate([self._pending, ids.values])
        block_size = self._layout.block_ids
        aligned_length = len(pending) - len(pending) % block_size
        for block in pending[:aligned_length].reshape(-1, block_size):
            self._write_block(block)
        self._pending = pending[aligned_length:]

    def finish(self) -> None:
        """Flush the last block and write the index. The file is unreadable until this is called."""
        if len(self._pending):
            self._write_block(self._pending)
        index_fields = {
            "planes": self._plane_sizes,
            "doc_ids": self.doc_ids,
            "lengths": self._lengths,
        }
        columns = {
            name: pa.array([values], pa.list_(pa.int64()))
            for name, values in index_fields.items()
        }
        index = pa.record_batch(columns | {"layout": [asdict(self._layout)]})
        sink = pa.BufferOutputStream()
        options = pa.ipc.IpcWriteOptions(compression="zstd")
        with pa.ipc.new_stream(sink, index.schema, options=options) as writer:
            writer.write_batch(index)
        index_bytes = sink.getvalue().to_pybytes()
        self._stream.write(index_bytes + len(index_bytes).to_bytes(8, "little") + MAGIC)

    def _write_block(self, ids: np.ndarray) -> None:
        for plane in self._layout.to_planes(ids):
            frame = self._compressor.compress(plane) if plane.any() else b""
            self._stream.write(frame)
            self._plane_sizes.append(len(frame))


class ShardReader:
    """Random-access shard reader. Raises an error if the file is incomplete or corrupt."""

    def __init__(self, file: pa.NativeFile):
        self._file = file
        self._decompressor = zstandard.ZstdDecompressor()
        index_end = max(file.size() - _TRAILER_BYTES, 0)
        trailer = file.read_at(_TRAILER_BYTES, index_end)
        if trailer[8:] != MAGIC:
            raise ValueError("not a finished token shard")
        index_length = int.from_bytes(trailer[:8], "little")
        index = pa.ipc.open_stream(
            file.read_at(index_length, index_end - index_length)
        ).read_next_batch()
        self.layout = ShardLayout(**index["layout"][0].as_py())
        self.doc_ids = index["doc_ids"].flatten()
        self.doc_offsets = lengths_to_offsets(index["lengths"].flatten().to_numpy())
        self._plane_offsets = lengths_to_offsets(index["planes"].flatten().to_numpy())

    def ids(self, start: int, end: int) -> np.ndarray:
        """Return the ids at positions ``[start, end)``, reading only the blocks that contain them."""
        block_size, end = self.layout.block_ids, min(end, self.doc_offsets[-1])
        blocks = [
            self._block(block_index)
            for block_index in range(start // block_size, -(-end // block_size))
        ]
        return np.concatenate([np.empty(0, TOKEN_ID_DTYPE), *blocks])[
            start % block_size :
        ][: end - start]

    def documents(self) -> Iterator[tuple[pa.Array, np.ndarray, Ragged]]:
        """Yield the ``doc_id``, start offset and token ids of all documents in bounded batches."""
        batch_starts = np.flatnonzero(
            np.diff(self.doc_offsets[:-1] // _IDS_PER_READ, prepend=-1)
        )
        for start, end in pairwise([*batch_starts, len(self.doc_ids)]):
            offsets = self.doc_offsets[start : end + 1]
            ids = Ragged(self.ids(offsets[0], offsets[-1]), offsets - offsets[0])
            yield self.doc_ids[start:end], offsets[:-1], ids

    def _block(self, block_index: int) -> np.ndarray:
        layout = self.layout
        count = min(
            layout.block_ids, self.doc_offsets[-1] - block_index * layout.block_ids
        )
        offsets = self._plane_offsets[block_index * layout.plane_count :][
            : layout.plane_count + 1
        ]
        frames = self._file.read_at(offsets[-1] - offsets[0], offsets[0])
        planes = np.zeros(
            (layout.plane_count, -(-count * layout.plane_bits // 8)), np.uint8
        )
        for plane, (start, end) in zip(
            planes, pairwise(offsets - offsets[0]), strict=True
        ):
            if end > start:
                plane[:] = np.frombuffer(
                    self._decompressor.decompress(frames[start:end]), np.uint8
                )
        return layout.from_planes(planes, count)
