"""Periodic runs of words: stretches that repeat with a period at least three times.

A run whose period lies between a block length and twice that length covers an
aligned block together with the block's next occurrence.  So at each dyadic scale
the words are cut into blocks, and one convolution per block sums the squared
differences between the block and every place in the window that follows.  A sum of
zero gives a distance, from which the run is extended word by word.

Sums are exact in the integers modulo a prime, by number-theoretic transforms.  A
sum that is a multiple of the prime would only give a distance that does not
extend.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from .batches import bounded

#: A prime of the form 15 * 2**27 + 1 and a generator of its multiplicative group.
PRIME, GENERATOR = 2013265921, 31
#: The fewest words of a run, and the fewest times its period fits into it.
SHORTEST, REPEATS = 24, 3
#: The length of the smallest blocks.  An aligned one with its next occurrence fits
#: into every run of SHORTEST words with a period below twice this length.
SMALLEST_BLOCK = 8
#: Numbers transformed at a time.
CHUNK = 1 << 20


@cache
def roots(half: int, inverse: bool) -> np.ndarray:
    """The first ``half`` powers of a root of unity of order ``2 * half``."""
    step = pow(GENERATOR, (PRIME - 1) // (2 * half), PRIME)
    step = pow(step, -1, PRIME) if inverse else step
    powers = np.ones(1, np.int64)
    while len(powers) < half:
        powers = np.concatenate([powers, powers * pow(step, len(powers), PRIME) % PRIME])
    return powers


def transform(rows: np.ndarray) -> np.ndarray:
    """The number-theoretic transform of each row, in bit-reversed order."""
    count, size = rows.shape
    half = size // 2
    while half:
        pairs = rows.reshape(count, -1, 2, half)
        low, high = pairs[:, :, 0], pairs[:, :, 1]
        rows = np.stack([(low + high) % PRIME, (low - high) * roots(half, False) % PRIME], 2)
        half //= 2
    return rows.reshape(count, size)


def inverse_transform(rows: np.ndarray) -> np.ndarray:
    """Undoes ``transform``."""
    count, size = rows.shape
    half = 1
    while half < size:
        pairs = rows.reshape(count, -1, 2, half)
        low, high = pairs[:, :, 0], pairs[:, :, 1] * roots(half, True) % PRIME
        rows = np.stack([(low + high) % PRIME, (low - high) % PRIME], 2)
        half *= 2
    return rows.reshape(count, size) * pow(size, -1, PRIME) % PRIME


def mismatch_sums(blocks: np.ndarray, windows: np.ndarray) -> np.ndarray:
    """Sums of squared differences, modulo PRIME, between each block and its window
    at every distance below twice the block's length.

    ``windows`` start where the blocks do and are three times as long.
    """
    count, size = blocks.shape
    padded = np.zeros((2, count, 4 * size), np.int64)
    padded[0, :, :size], padded[1, :, : 3 * size] = blocks[:, ::-1], windows
    products = inverse_transform(transform(padded[0]) * transform(padded[1]) % PRIME)[:, size - 1 : 3 * size - 1]
    squares = np.cumsum(np.pad(windows * windows % PRIME, ((0, 0), (1, 0))), 1)
    return (squares[:, size : size + 1] + squares[:, size:-1] - squares[:, : 2 * size] - 2 * products) % PRIME


def next_gaps(words: np.ndarray) -> np.ndarray:
    """The distance from each word to its next occurrence."""
    order = np.argsort(words, kind="stable")
    gaps = np.full(len(words), len(words), np.int64)
    again = words[order[1:]] == words[order[:-1]]
    gaps[order[:-1][again]] = np.diff(order)[again]
    return gaps


def _agreement(a: np.ndarray, b: np.ndarray) -> int:
    """How many words ``a`` and ``b`` have in common from their start."""
    at, size = 0, 64
    while at < len(a):
        different = a[at : at + size] != b[at : at + size]
        if different.any():
            return at + int(different.argmax())
        at, size = at + size, 2 * size
    return len(a)


def _has_smaller_period(words: np.ndarray, start: int, period: int) -> bool:
    """Whether the run at ``start`` repeats with a proper divisor of ``period``."""
    unit, rest, factor = words[start : start + period], period, 2
    while rest > 1:
        if factor * factor > rest:
            factor = rest
        if rest % factor == 0:
            shift = start + period // factor
            if np.array_equal(unit, words[shift : shift + period]):
                return True
            while rest % factor == 0:
                rest //= factor
        factor += 1
    return False


def find_runs(words: np.ndarray, longest: int | None = None) -> np.ndarray:
    """All runs in a sequence of non-negative numbers: rows of start, length, period.

    A run is a stretch that no neighbouring word extends with the same smallest
    period, of at least SHORTEST words and REPEATS periods.  ``longest`` bounds the
    length of runs, if the caller knows a bound.
    """
    total, found = len(words), []
    block = SMALLEST_BLOCK
    # Only blocks whose words all occur again within the window can recur in it.
    gaps = next_gaps(words)[: total // block * block].reshape(-1, block).max(1, initial=0)
    reach = np.zeros(total + 1, np.int64)
    while REPEATS * block <= (total if longest is None else longest):
        starts = np.flatnonzero(gaps < 2 * block) * block
        # Inside a run of a smaller period every larger one is a multiple of it.
        starts = starts[reach[starts] < np.minimum(starts + 3 * block, total)]
        for start, period in _seeds(words, starts, block, reach):
            left = start - _agreement(words[:start][::-1], words[period : start + period][::-1])
            right = start + _agreement(words[start : total - period], words[start + period :])
            length = right + period - left
            if length >= max(SHORTEST, REPEATS * period) and not _has_smaller_period(words, left, period):
                found.append((left, length, period))
                reach[left] = max(reach[left], left + length)
        np.maximum.accumulate(reach, out=reach)
        block *= 2
        gaps = gaps[: len(gaps) // 2 * 2].reshape(-1, 2).max(1)
    return np.array(sorted(found, key=lambda run: (run[0], run[2])), np.int64).reshape(-1, 3)


def _seeds(words: np.ndarray, starts: np.ndarray, block: int, reach: np.ndarray) -> list[tuple[int, int]]:
    """Starts of blocks and the distances at which they occur again, one for each
    chain of neighbouring blocks with the same distance."""
    total, seeds = len(words), []
    lowest = block if block > SMALLEST_BLOCK else 1
    padded = np.concatenate([words, np.full(3 * block, -1)])
    step = max(CHUNK // (4 * block), 1)
    for first in range(0, len(starts), step):
        some = starts[first : first + step]
        windows = padded[some[:, None] + np.arange(3 * block)]
        blocks, distances = np.nonzero(mismatch_sums(windows[:, :block], windows)[:, lowest:] == 0)
        at, distances = some[blocks], distances + lowest
        inside = at + distances + block <= total
        new = inside & (reach[at] < at + distances + block)
        seeds.append(np.stack([distances[new], at[new]], 1))
    if not seeds:
        return []
    hits = np.concatenate(seeds)
    hits = hits[np.lexsort((hits[:, 1], hits[:, 0]))]
    follows = (np.diff(hits[:, 0], prepend=-1) == 0) & (np.diff(hits[:, 1], prepend=-1) == block)
    return [(start, period) for period, start in hits[~follows].tolist()]


def _runs_of_texts(texts: list[bytes]) -> tuple[list[np.ndarray], list[bytes]]:
    """The runs of each text, and its words without the repeats."""
    split = [text.split() for text in texts]
    sizes = np.array([len(words) for words in split], np.int64)
    ends = np.cumsum(sizes + 1)
    firsts = ends - sizes - 1
    flat = pa.array([word for words in split for word in words], pa.binary()).dictionary_encode().indices
    # A number of its own after each text keeps runs from crossing texts.
    numbers = np.insert(np.asarray(flat, np.int64), np.cumsum(sizes), len(flat) + np.arange(len(texts)))
    runs = find_runs(numbers, int(sizes.max(initial=0)))
    owners = np.searchsorted(ends, runs[:, 0], "right")
    change = np.zeros(len(numbers) + 1, np.int64)
    np.add.at(change, runs[:, 0] + runs[:, 2], 1)
    np.add.at(change, runs[:, 0] + runs[:, 1], -1)
    kept = np.cumsum(change) == 0
    collapsed = [b" ".join(words) for words in split]
    for i in np.unique(owners).tolist():
        keep = kept[firsts[i] : ends[i] - 1].tolist()
        collapsed[i] = b" ".join([word for word, stays in zip(split[i], keep) if stays])
    borders = np.searchsorted(owners, np.arange(len(texts) + 1))
    runs[:, 0] -= firsts[owners]
    return [runs[a:b] for a, b in zip(borders, borders[1:])], collapsed


RUNS = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())]))


def collapse_runs(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``runs`` and ``collapsed`` text of every document.

    Words are parted by ASCII white space and compared exactly.  ``runs`` holds
    start (word number), length and period in words of each periodic run, by start
    and then period.  ``collapsed`` has the words joined by single blanks, without
    those that a run repeats: of each run only the first period stays.

    Null and empty texts have no runs and collapse to the empty text.  Texts are
    searched whole, whatever their length.  Repeated rows give repeated results, and
    other columns are ignored.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in bounded(batches):
            texts = batch.column("text").cast(pa.binary()).to_pylist()
            runs, collapsed = _runs_of_texts([text or b"" for text in texts])
            rows = np.concatenate(runs)
            fields = [pa.array(rows[:, i]) for i in range(3)]
            offsets = pa.array(np.cumsum([0, *map(len, runs)]).astype(np.int32))
            lists = pa.ListArray.from_arrays(offsets, pa.StructArray.from_arrays(fields, fields=list(RUNS.value_type)))
            texts_out = pa.array(collapsed, pa.binary()).cast(pa.string())
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), lists, texts_out], ["doc_id", "runs", "collapsed"])

    schema = "doc_id long, runs array<struct<start: long, length: long, period: long>>, collapsed string"
    return docs.select("doc_id", "text").mapInArrow(run, schema)
