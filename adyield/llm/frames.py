"""Patched frame-of-reference (PFOR) encoding of 32-bit ids (Zukowski, Héman, Nes and Boncz 2006).

Segment layout, with all integers little-endian::

    uint32              number of ids
    uint32 per block    block index: byte offset of each block of 128 ids
    per block:
        uint32          base: the block's minimum id, subtracted from every id
        uint8           bit width
        uint8           number of exceptions (ids that exceed the bit width)
        uint8           size of each exception's patch in bytes
        16 bytes        per bit of the width: a bit plane holding that bit of all 128 ids
        uint8           per exception: its position in the block
        patch           per exception: its high bits beyond the bit width
"""

from __future__ import annotations

import math

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from adyield.llm.arrays import counts_to_offsets, concat_ranges

BLOCK_SIZE = 128
_PLANE_BYTES = BLOCK_SIZE // 8
_HEADER = np.dtype(
    [("base", "<u4"), ("width", "u1"), ("exceptions", "u1"), ("patch_bytes", "u1")]
)


def _bit_lengths(values: np.ndarray) -> np.ndarray:
    return np.frexp(values.astype(np.float64))[1]


class _BlockLayout:
    """Byte layout of a set of blocks, derived from their headers."""

    def __init__(self, headers: np.ndarray):
        self.widths, self._exceptions, self._patch_bytes = (
            headers[name].astype(np.int64)
            for name in ("width", "exceptions", "patch_bytes")
        )
        self._packed = _HEADER.itemsize + _PLANE_BYTES * self.widths
        self.sizes = self._packed + self._exceptions * (1 + self._patch_bytes)

    def exceptions(self, starts: np.ndarray) -> tuple[np.ndarray, ...]:
        """Return each exception's block, byte offsets of its position and patch, and patch size."""
        block = np.repeat(np.arange(len(starts)), self._exceptions)
        ordinal = concat_ranges(0, self._exceptions)
        size = self._patch_bytes[block]
        offsets = (starts + self._packed)[block]
        return (
            block,
            offsets + ordinal,
            offsets + self._exceptions[block] + ordinal * size,
            size,
        )


def pack(ids: np.ndarray, percentile: float = 90.0) -> bytes:
    """Encode a segment, sizing each block's bit width to fit ``percentile`` percent of its ids."""
    count = np.array([len(ids)], "<u4").tobytes()
    if not len(ids):
        return count
    blocks = np.pad(ids.astype(np.uint32), (0, -len(ids) % BLOCK_SIZE), "edge").reshape(
        -1, BLOCK_SIZE
    )
    sorted_ids = np.sort(blocks, axis=1)
    bases = sorted_ids[:, 0]
    widths = _bit_lengths(
        sorted_ids[:, max(1, math.ceil(BLOCK_SIZE * percentile / 100)) - 1] - bases
    )
    blocks -= bases[:, None]
    is_exception = (
        blocks > (2 ** widths.astype(np.int64) - 1).astype(np.uint32)[:, None]
    )
    patch_bytes = -((widths - _bit_lengths(sorted_ids[:, -1] - bases)) // 8)
    headers = np.rec.fromarrays(
        [bases, widths, is_exception.sum(axis=1), patch_bytes], _HEADER
    )

    layout = _BlockLayout(headers)
    offsets = 4 * (1 + len(blocks)) + counts_to_offsets(layout.sizes)
    starts, end = offsets[:-1], offsets[-1]
    out = np.zeros(end + _PLANE_BYTES, np.uint8)
    out[: starts[0]] = np.frombuffer(count + starts.astype("<u4").tobytes(), np.uint8)
    out[concat_ranges(starts, np.full(len(starts), _HEADER.itemsize))] = np.frombuffer(
        headers, np.uint8
    )
    planes = sliding_window_view(out, _PLANE_BYTES, writeable=True)
    for bit in range(widths.max()):
        has_plane = widths > bit
        plane = np.packbits(blocks & np.uint32(1 << bit) != 0, bitorder="little")
        plane_offsets = starts[has_plane] + _HEADER.itemsize + _PLANE_BYTES * bit
        planes[plane_offsets] = plane.reshape(-1, _PLANE_BYTES)[has_plane]

    block, position_offsets, patch_offsets, size = layout.exceptions(starts)
    exception_idx = np.flatnonzero(is_exception)
    out[position_offsets] = exception_idx % BLOCK_SIZE
    patches = blocks.ravel()[exception_idx] >> layout.widths[block]
    for byte in range(4):
        out[patch_offsets[size > byte] + byte] = (
            patches[size > byte] >> 8 * byte
        ) & 0xFF
    return out[:end].tobytes()


def unpack(segment: bytes, start: int = 0, stop: int | None = None) -> np.ndarray:
    """Decode ids at positions ``[start, stop)``, using the index to read only the blocks needed."""
    count = int.from_bytes(segment[:4], "little")
    stop = count if stop is None else min(stop, count)
    if start >= stop:
        return np.empty(0, np.uint32)
    start_block = start // BLOCK_SIZE
    stop_block = -(-stop // BLOCK_SIZE)
    starts = np.frombuffer(
        segment, "<u4", stop_block - start_block, 4 * (1 + start_block)
    ).astype(np.int64)
    data = np.frombuffer(segment, np.uint8)
    headers = data[concat_ranges(starts, np.full(len(starts), _HEADER.itemsize))].view(
        _HEADER
    )

    layout = _BlockLayout(headers)
    blocks = np.zeros((len(starts), BLOCK_SIZE), np.uint32)
    for bit in range(layout.widths.max()):
        has_plane = layout.widths > bit
        plane = np.zeros((len(starts), _PLANE_BYTES), np.uint8)
        plane_offsets = starts[has_plane] + _HEADER.itemsize + _PLANE_BYTES * bit
        plane[has_plane] = sliding_window_view(data, _PLANE_BYTES)[plane_offsets]
        blocks |= np.unpackbits(plane, bitorder="little").reshape(
            -1, BLOCK_SIZE
        ) * np.uint32(1 << bit)

    block, position_offsets, patch_offsets, size = layout.exceptions(starts)
    patches = np.zeros(len(block), np.int64)
    for byte in range(4):
        patches[size > byte] |= (
            data[patch_offsets[size > byte] + byte].astype(np.int64) << 8 * byte
        )
    blocks[block, data[position_offsets]] |= (patches << layout.widths[block]).astype(
        np.uint32
    )
    blocks += headers["base"][:, None]
    return blocks.ravel()[
        start - start_block * BLOCK_SIZE : stop - start_block * BLOCK_SIZE
    ]
