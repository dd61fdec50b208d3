"""Varint (LEB128) encoding of non-negative integer arrays: 7 bits per byte, low bits first, plus a continuation bit."""

import numpy as np
import pyarrow as pa


def pack(values: np.ndarray) -> bytes:
    shifts = np.arange(0, max(int(values.max(initial=0)).bit_length(), 1), 7)
    shifted = values[:, None] >> shifts
    encoded = (shifted & 127 | (shifted > 127) << 7).astype(np.uint8)
    return encoded[(shifted > 0) | (shifts == 0)].tobytes()


def pack_each(values: np.ndarray) -> pa.Array:
    """Encode the values as an Arrow binary array with one varint per element."""
    packed = pa.py_buffer(pack(values))
    offsets = np.append(
        0, np.flatnonzero(np.frombuffer(packed, np.uint8) < 128) + 1
    ).astype(np.int32)
    return pa.Array.from_buffers(
        pa.binary(), len(values), [None, pa.py_buffer(offsets), packed]
    )


def unpack(packed: bytes) -> np.ndarray:
    encoded = np.frombuffer(packed, np.uint8)
    end_indices = np.flatnonzero(encoded < 128)
    lengths = np.diff(end_indices, prepend=-1)
    values = encoded[end_indices].astype(np.int64)
    for offset in range(1, lengths.max(initial=0)):
        pending = np.flatnonzero(lengths > offset)
        values[pending] = (
            values[pending] << 7 | encoded[end_indices[pending] - offset] & 127
        )
    return values
