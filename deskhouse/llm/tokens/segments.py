"""Deduplicate the words in a batch of texts so that each is encoded only once.

Most tokenizers never produce a token that spans a word and the following space. Splitting at these
boundaries and encoding each segment gives the same result, and most segments are duplicates.
"""

from collections.abc import Callable
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from deskhouse.llm.batches import counts_to_offsets, sum_by_group

Encode = Callable[[list[str]], list[list[int]]]

_SPACE_BYTE = 0x20
# Limit how many segments are materialized as Python objects at a time.
_SEGMENTS_PER_CALL = 4096


class Segments(NamedTuple):
    """Dictionary-encoded text segments.

    Text ``i`` consists of the ``distinct`` segments indexed by ``order[offsets[i]:offsets[i + 1]]``.
    """

    distinct: pa.Array
    order: np.ndarray
    offsets: np.ndarray

    @classmethod
    def whole(cls, texts: pa.Array) -> "Segments":
        """Treat each text as one segment, for tokenizers whose input cannot be split safely."""
        return cls._of(texts, np.arange(len(texts) + 1))

    @classmethod
    def at_spaces(cls, texts: pa.Array, keep_space: bool) -> "Segments":
        """Split before each space that follows a word and is not the last character of its text.

        Set ``keep_space`` to False to drop that space, for tokenizers that add a prefix space.
        """
        texts = texts.cast(pa.large_string())
        if not keep_space:
            texts = pc.binary_replace_slice(texts, 0, 0, " ")
        _, offset_buffer, data_buffer = texts.buffers()
        bounds = np.frombuffer(offset_buffer, np.int64)[texts.offset :][
            : len(texts) + 1
        ]
        data = np.frombuffer(data_buffer, np.uint8)[bounds[0] : bounds[-1]]
        bounds = bounds - bounds[0]

        is_inner_space = data == _SPACE_BYTE
        non_empty = np.diff(bounds) > 0
        is_inner_space[bounds[:-1][non_empty]] = is_inner_space[
            bounds[1:][non_empty] - 1
        ] = False
        spaces = np.flatnonzero(is_inner_space)
        split_points = spaces[_ends_word(data, spaces)]

        splits_before = np.searchsorted(split_points, bounds)
        segment_offsets = np.insert(split_points, splits_before, bounds)
        parts = pa.LargeStringArray.from_buffers(
            len(segment_offsets) - 1, pa.py_buffer(segment_offsets), pa.py_buffer(data)
        )
        segments = cls._of(parts, splits_before + np.arange(len(bounds)))
        if keep_space:
            return segments
        return segments._replace(distinct=pc.utf8_slice_codeunits(segments.distinct, 1))

    @classmethod
    def _of(cls, parts: pa.Array, offsets: np.ndarray) -> "Segments":
        encoded = parts.dictionary_encode()
        return cls(encoded.dictionary, encoded.indices.to_numpy(), offsets)

    def encode(self, encode: Encode) -> pa.ListArray:
        """Return the token ids of each distinct segment."""
        values, counts = [], []
        for start in range(0, len(self.distinct), _SEGMENTS_PER_CALL):
            chunk = self.distinct.slice(start, _SEGMENTS_PER_CALL)
            ids = encode(chunk.to_numpy(zero_copy_only=False).tolist())
            values.append(np.fromiter(chain.from_iterable(ids), np.int32))
            counts.append(np.fromiter(map(len, ids), np.int32))
        return pa.ListArray.from_arrays(
            counts_to_offsets(np.concatenate(counts)), np.concatenate(values)
        )

    def total(self, values: np.ndarray) -> np.ndarray:
        """Sum ``values``, given per distinct segment, over the segments of each text."""
        return sum_by_group(values[self.order], self.offsets)

    def assemble(self, ids: pa.ListArray) -> pa.ListArray:
        """Build each text's token ids by concatenating the token ids of its segments."""
        ordered_ids = ids.take(self.order)
        return pa.ListArray.from_arrays(
            ordered_ids.offsets.take(self.offsets), ordered_ids.values
        )


def _ends_word(data: np.ndarray, positions: np.ndarray) -> np.ndarray:
    """Flag positions whose preceding UTF-8 character is definitely not whitespace or a marker.

    Whitespace and markers are either ASCII up to 0x20 or start with byte C2, E1, E2 or E3.
    """
    last, second, third = (data.take(positions - lag, mode="clip") for lag in (1, 2, 3))
    is_ambiguous = (last >= 0x80) & (
        (second == 0xC2) | ((third >= 0xE1) & (third <= 0xE3))
    )
    return (last > _SPACE_BYTE) & ~is_ambiguous
