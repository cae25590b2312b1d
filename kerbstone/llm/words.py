"""Tokenize batches of texts into flat arrays for vectorised processing within a task."""

from collections.abc import Iterable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

# Approximate amount of text a task processes at a time, regardless of Arrow batch size.
CHUNK_BYTES = 2 << 20
# Per-row overhead added to the text size, so that chunks of tiny texts are bounded too.
ROW_BYTES = 256

NOT_LETTERS = r"[^\pL\pM]+"
NOT_LETTERS_OR_DIGITS = r"[^\pL\pM\pN]+"

_RADIX = np.uint64(0x9E3779B97F4A7C15)


class Windows(NamedTuple):
    """Word n-grams as parallel arrays: source text index, position of the first word, and hash."""

    texts: np.ndarray
    positions: np.ndarray
    hashes: np.ndarray


class Words(NamedTuple):
    """Dictionary-encoded words. Text i consists of `vocabulary[codes[offsets[i]:offsets[i + 1]]]`."""

    vocabulary: pa.Array
    codes: np.ndarray
    offsets: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        """The word count of each text."""
        return np.diff(self.offsets)

    @property
    def owners(self) -> np.ndarray:
        """The source text index of each word occurrence."""
        return counts_to_group_ids(self.counts)

    def windows(self, length: int, pad: bool = False) -> Windows:
        """Return each text's n-grams of `length` words. With `pad`, a shorter text yields one if it has any words."""
        vocab_bytes = self.vocabulary.cast(pa.large_binary()).to_numpy(
            zero_copy_only=False
        )
        word_hashes = np.fromiter(
            map(xxhash.xxh3_64_intdigest, vocab_bytes), np.uint64, len(vocab_bytes)
        )[self.codes]
        counts = self.counts
        if pad:
            padding = np.where(counts > 0, np.maximum(length - counts, 0), 0)
            word_hashes = np.insert(
                word_hashes, np.repeat(self.offsets[1:], padding), 0
            )
            counts = counts + padding
        hashes = np.zeros(max(len(word_hashes) - length + 1, 0), np.uint64)
        for shift in range(length):
            hashes *= _RADIX
            hashes += word_hashes[shift : shift + len(hashes)]
        n_windows = np.maximum(counts - length + 1, 0)
        text_ids = counts_to_group_ids(n_windows)
        positions = concat_ranges(np.zeros_like(n_windows), n_windows)
        return Windows(
            text_ids,
            positions,
            mix64(hashes[counts_to_offsets(counts)[text_ids] + positions]),
        )


def split_words(texts: pa.Array) -> Words:
    """Split texts on ASCII whitespace without normalising them. Texts must not be null."""
    return _encode_nonempty_words(pc.ascii_split_whitespace(texts))


def split_lowercase_words(
    texts: pa.Array, separator: str = NOT_LETTERS_OR_DIGITS
) -> Words:
    """Lowercase and split texts on whitespace and `separator`. The expensive regex runs once per distinct token."""
    tokens = split_words(texts)
    parts = _encode_nonempty_words(
        pc.split_pattern_regex(pc.utf8_lower(tokens.vocabulary), separator)
    )
    n_parts = parts.counts[tokens.codes]
    codes = parts.codes[concat_ranges(parts.offsets[tokens.codes], n_parts)]
    return Words(parts.vocabulary, codes, counts_to_offsets(n_parts)[tokens.offsets])


def word_byte_offsets(text: bytes) -> np.ndarray:
    """Return the starting byte offset of each word from `split_words`, followed by the text length."""
    byte_values = np.frombuffer(text, np.uint8)
    in_word = (byte_values != ord(" ")) & (
        (byte_values < ord("\t")) | (byte_values > ord("\r"))
    )
    return np.append(np.flatnonzero(np.diff(in_word, prepend=False))[::2], len(text))


def iter_chunks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split batches into chunks of about `CHUNK_BYTES`. Requires a non-null `text` column."""
    for batch in batches:
        sizes = pc.binary_length(batch["text"]).to_numpy() + ROW_BYTES
        for start, end in pairwise(
            run_offsets(counts_to_offsets(sizes)[:-1] // CHUNK_BYTES)
        ):
            yield batch.slice(start, end - start)


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Convert consecutive group sizes to start offsets, followed by the end offset of the last group."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def counts_to_group_ids(counts: np.ndarray) -> np.ndarray:
    """Convert consecutive group sizes to a group index per element."""
    return np.repeat(np.arange(len(counts)), counts)


def run_offsets(values: np.ndarray) -> np.ndarray:
    """Return the start offset of each run of equal values, followed by the end offset of the last run."""
    is_boundary = np.ones(len(values) + 1, bool)
    is_boundary[1:-1] = values[1:] != values[:-1]
    return np.flatnonzero(is_boundary)


def concat_ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Concatenate `range(starts[i], starts[i] + counts[i])` for every i."""
    offsets = counts_to_offsets(counts)
    return np.repeat(starts - offsets[:-1], counts) + np.arange(offsets[-1])


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow list array with one list per pair of adjacent offsets."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser to 64-bit values, so each output bit depends on every input bit."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def _encode_nonempty_words(token_lists: pa.Array) -> Words:
    tokens = token_lists.flatten()
    is_word = pc.binary_length(tokens).to_numpy() > 0
    encoded = tokens.filter(is_word).dictionary_encode()
    return Words(
        encoded.dictionary,
        encoded.indices.to_numpy(),
        counts_to_offsets(is_word)[token_lists.offsets.to_numpy()],
    )
