"""Token id files in the Zstandard seekable format, with one frame per document.

    frame of document 1 | ... | frame of document n | directory | seek table

Each frame stores a document's token ids as little-endian unsigned integers. The directory stores
the token id width and the document ids. The seek table lists the compressed size, decompressed
size and checksum of every preceding frame. The directory and seek table are skippable frames, so
``zstd -d`` decompresses a file to the raw token id stream.
"""

import os
import struct
from collections.abc import Sequence
from itertools import pairwise
from typing import BinaryIO

import numpy as np
import pyarrow as pa
import xxhash
import zstandard

from cellarscope.llm.arrays import lengths_to_offsets

# Magic numbers, flags and layouts of the seekable format.
SEEK_TABLE_MAGIC = 0x184D2A5E
FOOTER_MAGIC = 0x8F92EAB1
HAS_CHECKSUMS = 0x80
SKIPPABLE_HEADER = "<II"
FOOTER = "<IBI"
SEEK_ENTRY_DTYPE = np.dtype(
    [("compressed", "<u4"), ("size", "<u4"), ("checksum", "<u4")]
)

# The directory header stores the bytes per token id and the number of null document ids.
DIRECTORY_MAGIC = 0x184D2A50
DIRECTORY_HEADER = "<II"


class CorruptFileError(ValueError):
    """A token file is cut off, or its content does not match its checksums."""


def checksum(content: bytes) -> int:
    """Return the low 32 bits of the XXH64 hash of a frame's decompressed content."""
    return xxhash.xxh64_intdigest(content) & 0xFFFFFFFF


def build_trailer(
    entries: Sequence[tuple], doc_ids: Sequence[int | None], id_width: int
) -> bytes:
    """Build the directory and seek table that follow the frames. Null doc ids must come first."""
    non_null_ids = np.array([doc_id for doc_id in doc_ids if doc_id is not None], "<i8")
    header = struct.pack(DIRECTORY_HEADER, id_width, len(doc_ids) - len(non_null_ids))
    directory = _build_skippable_frame(DIRECTORY_MAGIC, header + non_null_ids.tobytes())
    seek_table = np.array(
        [*entries, (len(directory), 0, checksum(b""))], SEEK_ENTRY_DTYPE
    )
    footer = struct.pack(FOOTER, len(seek_table), HAS_CHECKSUMS, FOOTER_MAGIC)
    return directory + _build_skippable_frame(
        SEEK_TABLE_MAGIC, seek_table.tobytes() + footer
    )


class TokenFile:
    """Random-access reader for an open token file. Only the trailer is read on construction."""

    def __init__(self, file: BinaryIO):
        self._file = file
        self._decompressor = zstandard.ZstdDecompressor()
        table_end = file.seek(0, os.SEEK_END) - struct.calcsize(FOOTER)
        n_frames, flags, magic = struct.unpack(
            FOOTER, self._read(table_end, struct.calcsize(FOOTER))
        )
        if (flags, magic) != (HAS_CHECKSUMS, FOOTER_MAGIC):
            raise CorruptFileError(
                "the file does not end in a seek table with checksums"
            )
        table_size = n_frames * SEEK_ENTRY_DTYPE.itemsize
        self._entries = np.frombuffer(
            self._read(table_end - table_size, table_size), SEEK_ENTRY_DTYPE
        )
        self._offsets = lengths_to_offsets(self._entries["compressed"]).tolist()

        directory = self._frames(n_frames - 1, n_frames - 1)[0][
            struct.calcsize(SKIPPABLE_HEADER) :
        ]
        self._id_width, n_null_ids = struct.unpack_from(DIRECTORY_HEADER, directory)
        non_null_ids = np.frombuffer(
            directory[struct.calcsize(DIRECTORY_HEADER) :], "<i8"
        )
        self.doc_ids = pa.concat_arrays(
            [pa.nulls(n_null_ids, pa.int64()), pa.array(non_null_ids)]
        )
        self.token_offsets = lengths_to_offsets(
            self._entries["size"][:-1] // self._id_width
        )

    def token_ids(self, doc_indices: np.ndarray) -> np.ndarray:
        """Read the token ids of the documents at the given ascending indices, verifying checksums.

        Contiguous frames are fetched in a single read to reduce object store requests.
        """
        contents = []
        for run in np.split(doc_indices, np.flatnonzero(np.diff(doc_indices) != 1) + 1):
            contents += map(self._verified, run, self._frames(run[0], run[-1]))
        return np.frombuffer(b"".join(contents), f"<u{self._id_width}")

    def _verified(self, frame_index: int, frame: bytes) -> bytes:
        try:
            content = self._decompressor.decompress(frame)
        except zstandard.ZstdError as error:
            raise CorruptFileError(
                f"frame {frame_index} cannot be decompressed"
            ) from error
        if checksum(content) != self._entries["checksum"][frame_index]:
            raise CorruptFileError(f"frame {frame_index} does not match its checksum")
        return content

    def _frames(self, first_index: int, last_index: int) -> list[bytes]:
        start = self._offsets[first_index]
        boundaries = [
            offset - start for offset in self._offsets[first_index : last_index + 2]
        ]
        data = self._read(start, boundaries[-1])
        return [data[begin:end] for begin, end in pairwise(boundaries)]

    def _read(self, start: int, size: int) -> bytes:
        if start < 0:
            raise CorruptFileError("the file is shorter than its seek table")
        self._file.seek(start)
        return self._file.read(size)


def _build_skippable_frame(magic: int, content: bytes) -> bytes:
    return struct.pack(SKIPPABLE_HEADER, magic, len(content)) + content
