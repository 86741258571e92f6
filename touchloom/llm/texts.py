"""Vectorized tokenization and hashing of text batches stored as a single UTF-8 byte array."""

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from touchloom.llm.arrays import (
    bounded_spans,
    from_binary_array,
    lengths_to_offsets,
    concat_ranges,
    splitmix64,
)

# Intermediate arrays are tens of times larger than the input, and fastest when they fit in cache.
SLICE_BYTES = 1 << 20

_LOW_BYTES_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)
_ODD_MULTIPLIER = 0x9E3779B97F4A7C15


@dataclass(frozen=True)
class Words:
    """A batch of tokenized texts. The words of text ``i`` are at ``offsets[i]:offsets[i + 1]``."""

    hashes: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray
    offsets: np.ndarray

    def shingles(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the hashes and per-text offsets of ``width``-word shingles, including duplicates.

        A text with fewer than ``width`` words has one shingle, and a text with no words has none.
        """
        counts = np.diff(self.offsets)
        # Zero-pad after each text so that shingles never cross text boundaries.
        padded_offsets = self.offsets + np.arange(len(self.offsets)) * (width - 1)
        padded = np.zeros(padded_offsets[-1] + width, np.uint64)
        padded[concat_ranges(padded_offsets[:-1], counts)] = self.hashes
        rolling_hashes = padded[:-width].copy()
        for step in range(1, width):
            rolling_hashes *= _ODD_MULTIPLIER
            rolling_hashes += padded[step : step - width]
        counts = np.maximum(counts - width + 1, counts > 0)
        return splitmix64(
            rolling_hashes[concat_ranges(padded_offsets[:-1], counts)]
        ), lengths_to_offsets(counts)


@dataclass(frozen=True)
class Texts:
    """Texts stored in a contiguous buffer. Text ``i`` is ``data[offsets[i]:offsets[i + 1]]``."""

    data: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, column: pa.Array) -> "Texts":
        """Build a batch from an Arrow column, treating nulls as empty strings."""
        return cls(*from_binary_array(column))

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def slices(self, max_bytes: int = SLICE_BYTES) -> Iterator["Texts"]:
        """Yield consecutive slices of whole texts. Only a single text may exceed ``max_bytes``."""
        for start, stop in bounded_spans(self.offsets, max_bytes):
            offsets = self.offsets[start : stop + 1]
            yield Texts(self.data[offsets[0] : offsets[-1]], offsets - offsets[0])

    def runs(self, mask: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the starts, lengths and per-text offsets of maximal runs of True in ``mask``."""
        continues_run = np.zeros(len(mask) + 1, bool)
        continues_run[1:-1] = mask[1:] & mask[:-1]
        continues_run[self.offsets] = False
        starts = np.flatnonzero(mask & ~continues_run[:-1])
        lengths = np.flatnonzero(mask & ~continues_run[1:]) + 1 - starts
        return starts, lengths, np.searchsorted(starts, self.offsets)

    def words(self) -> Words:
        """Split on ASCII whitespace and hash each word after lowercasing A-Z."""
        data = self.data
        starts, lengths, offsets = self.runs(
            (data != ord(" ")) & (data - ord("\t") > 4)
        )
        lowercased = data + (data - ord("A") < 26).view(np.uint8) * 32
        return Words(hash_spans(lowercased, starts, lengths), starts, lengths, offsets)


def hash_spans(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Compute a 64-bit hash over all bytes of each span, reading eight bytes at a time."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    uint64_view = np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))
    hashes = splitmix64(
        uint64_view[starts] & _LOW_BYTES_MASKS.take(lengths, mode="clip")
    )

    long_spans = np.flatnonzero(lengths > 8)
    tail_counts = (lengths[long_spans] - 1) >> 3
    span_idx = np.repeat(long_spans, tail_counts)
    byte_offsets = 8 * concat_ranges(1, tail_counts)
    tail_blocks = uint64_view[starts[span_idx] + byte_offsets]
    tail_blocks &= _LOW_BYTES_MASKS.take(lengths[span_idx] - byte_offsets, mode="clip")
    tail_blocks += byte_offsets.view(np.uint64) * _ODD_MULTIPLIER
    hashes[long_spans] += np.add.reduceat(
        splitmix64(tail_blocks), lengths_to_offsets(tail_counts)[:-1]
    )
    return hashes + lengths.view(np.uint64) * _ODD_MULTIPLIER


def make_batch_udf(
    batch_func: Callable[[pa.Array], Iterable[pa.Array]], return_type: str
) -> Callable[[Column | str], Column]:
    """Create an Arrow UDF from ``batch_func``, which takes one batch and yields result chunks."""

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield from batch_func(batch)
        # Python workers are reused across tasks, and Arrow would otherwise retain freed memory.
        pa.default_memory_pool().release_unused()

    # Mark the UDF nondeterministic so Spark does not evaluate it again for a filter on its result.
    return F.arrow_udf(process_batches, return_type).asNondeterministic()


def to_struct_array(**fields: np.ndarray | pa.Array) -> pa.StructArray:
    """Build an Arrow struct array from named field arrays."""
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def with_struct_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Add the fields of ``struct`` as columns, replacing existing columns with the same names."""
    temp_col = "_" * (1 + max(map(len, df.columns)))
    df = df.withColumn(temp_col, struct)
    field_names = df.schema[temp_col].dataType.names
    return df.withColumns({name: F.col(temp_col)[name] for name in field_names}).drop(
        temp_col
    )
