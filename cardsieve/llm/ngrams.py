"""Hashed character n-grams of whole texts, in arrays of bounded size, for use inside tasks."""

from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa

# Small enough for the arrays to stay in a processor's cache.
CHARACTERS_AT_ONCE = 2**16
_COUNTS_AT_ONCE = 2**20
_SPACE = ord(" ")
# An odd multiplier with well-spread bits: about 2 ** 32 divided by the golden ratio.
_MULTIPLIER = np.uint32(0x9E3779B1)


def batch_texts(texts: pa.Array) -> Iterator[list[str]]:
    """The texts, which must not be null, in order and in groups that are worth one pass of array operations."""
    group, size = [], 0
    for text in texts:
        group.append(text.as_py())
        size += len(group[-1]) + 64
        if size >= CHARACTERS_AT_ONCE // 2:
            yield group
            group, size = [], 0
    if group:
        yield group


def hash_ngrams(
    texts: Sequence[str], orders: Sequence[int], keeps: Callable[[str], bool]
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pairs of arrays: the number of a text, and the 32-bit hash of one of its n-grams, for every n in ``orders``.

    Texts are lower-cased and framed by spaces. Each run of characters that ``keeps`` rejects becomes one space.
    An n-gram that straddles two texts has the number ``len(texts)``; ignoring it costs less than taking it out.
    """
    framed = [f" {text.lower()} " for text in texts]
    lengths = np.array([len(text) for text in framed])
    codes = np.frombuffer("".join(framed).encode("utf-32-le"), np.uint32)
    folded = np.full(codes.max() + 1, _SPACE, np.uint32)
    kept = [
        code for code in np.flatnonzero(np.bincount(codes)).tolist() if keeps(chr(code))
    ]
    folded[kept] = kept
    codes = folded.take(codes)
    stays = np.append(True, (codes[1:] != _SPACE) | (codes[:-1] != _SPACE))
    stays[lengths.cumsum()[:-1]] = True
    codes, owners = (
        codes[stays],
        np.arange(len(texts), dtype=np.int32).repeat(lengths)[stays],
    )

    for start in range(0, len(codes), CHARACTERS_AT_ONCE):
        hashes = np.full(min(CHARACTERS_AT_ONCE, len(codes)), _MULTIPLIER)
        for order in range(1, max(orders) + 1):
            lasts = slice(start + order - 1, start + order - 1 + CHARACTERS_AT_ONCE)
            count = len(codes[lasts])
            hashes = hashes[:count] ^ codes[lasts]
            hashes *= _MULTIPLIER
            hashes ^= hashes >> 15
            if order in orders:
                found_in = owners[lasts].copy()
                found_in[owners[start : start + count] != found_in] = len(texts)
                yield found_in, hashes


def iter_partial_counts(arrays: Iterable[np.ndarray]) -> Iterator[pa.RecordBatch]:
    """Partial counts (gram, n) of the values in the arrays. They are passed on whenever they grow too many to hold."""
    held, rows = [], 0
    for values in _concat_in_batches(arrays):
        grams, counts = np.unique(values, return_counts=True)
        held.append(pa.table({"gram": grams.astype(np.int64), "n": counts}))
        rows += len(grams)
        if rows > _COUNTS_AT_ONCE:
            held = [_merge_counts(held)]
            rows = len(held[0])
            if rows > _COUNTS_AT_ONCE // 2:
                yield from held.pop().to_batches()
                rows = 0
    if held:
        yield from _merge_counts(held).to_batches()


def _concat_in_batches(arrays: Iterable[np.ndarray]) -> Iterator[np.ndarray]:
    """Sorting many values at once is cheaper than merging many counts."""
    held, size = [], 0
    for values in arrays:
        held.append(values)
        size += len(values)
        if size >= 2 * _COUNTS_AT_ONCE:
            yield np.concatenate(held)
            held, size = [], 0
    if held:
        yield np.concatenate(held)


def _merge_counts(counts: list[pa.Table]) -> pa.Table:
    summed = (
        pa.concat_tables(counts)
        .group_by("gram", use_threads=False)
        .aggregate([("n", "sum")])
    )
    return pa.table({"gram": summed["gram"], "n": summed["n_sum"]})
