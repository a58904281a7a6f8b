"""Hash the words and word shingles of a batch of texts into flat arrays of 64-bit values."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from deskhouse.llm.batches import counts_to_offsets, offsets_to_group_ids, sum_by_group

# The increment and the multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


class Hashes(NamedTuple):
    """Flattened hashes of a batch. Text ``i`` maps to ``values[offsets[i]:offsets[i + 1]]``."""

    values: np.ndarray
    offsets: np.ndarray

    def per_text(self) -> list[np.ndarray]:
        return np.split(self.values, self.offsets[1:-1])


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer to unsigned 64-bit integers."""
    values = (values ^ (values >> np.uint64(30))) * _MIX_MULTIPLIERS[0]
    values = (values ^ (values >> np.uint64(27))) * _MIX_MULTIPLIERS[1]
    return values ^ (values >> np.uint64(31))


def hash_words(texts: pa.Array) -> Hashes:
    """Split texts on ASCII whitespace and hash each word. The texts must not be null."""
    tokens = pc.ascii_split_whitespace(texts)
    encoded = tokens.values.dictionary_encode()
    vocabulary = encoded.dictionary.cast(pa.large_binary()).to_numpy(
        zero_copy_only=False
    )
    hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, vocabulary), np.uint64, len(vocabulary)
    )
    is_word = pc.binary_length(tokens.values).to_numpy() > 0
    counts = sum_by_group(is_word, tokens.offsets.to_numpy())
    return Hashes(
        hashes[encoded.indices.to_numpy()[is_word]], counts_to_offsets(counts)
    )


def hash_windows(words: Hashes, width: int) -> np.ndarray:
    """Hash the window of ``width`` words starting at each word, truncated at the end of its text."""
    remaining = words.offsets[1:][offsets_to_group_ids(words.offsets)] - np.arange(
        len(words.values)
    )
    hashes = words.values.copy()
    for step in range(1, width):
        prefixes = hashes[:-step]
        np.add(
            mix64(prefixes),
            words.values[step:],
            out=prefixes,
            where=remaining[:-step] > step,
        )
    return hashes


def build_shingle_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    """Return the sorted, distinct shingle hashes of each text after ASCII lowercasing.

    A text shorter than ``width`` words yields one shingle, and a text with no words yields none.
    """
    words = hash_words(pc.ascii_lower(texts))
    windows = Hashes(hash_windows(words, width), words.offsets)
    sets = []
    for hashes in windows.per_text():
        shingles = np.sort(hashes[: max(len(hashes) - width + 1, 1)])
        sets.append(
            np.concatenate([shingles[:1], shingles[1:][shingles[1:] != shingles[:-1]]])
        )
    return sets
