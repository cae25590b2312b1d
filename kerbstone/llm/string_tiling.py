"""Greedy string tiling with running Karp-Rabin matching (Wise, 1993), for one pair of word sequences."""

import heapq
from collections import defaultdict
from collections.abc import Iterator, Sequence
from itertools import groupby
from typing import NamedTuple

_RADIX = 1_000_003
_MODULUS = (1 << 61) - 1

# None marks a word already covered by a tile, or a gap in the sequence that no tile may cross.
UnmarkedWords = list[str | None]


class Tile(NamedTuple):
    """A match of `length` words, starting at `pattern_start` in the pattern and `text_start` in the text."""

    pattern_start: int
    text_start: int
    length: int


def find_greedy_tiles(
    pattern: Sequence[str | None], text: Sequence[str | None], min_length: int
) -> list[Tile]:
    """Find tiles by repeatedly marking the longest common run of at least `min_length` unmarked words.

    Tiles never overlap and may occur in any order. Ties are broken by earliest position in the pattern, then in
    the text. Long runs are searched for first, because long windows rarely match by chance.
    """
    pattern = list(pattern)
    text = list(text)
    tiles = []
    search_length = max(len(pattern), min_length)
    while True:
        tiles += _mark_tiles(
            list(_find_maximal_matches(pattern, text, search_length)),
            pattern,
            text,
            search_length,
        )
        if (
            search_length == min_length
            or len(pattern) - pattern.count(None) < min_length
        ):
            return tiles
        search_length = max(search_length // 2, min_length)


def _rolling_hashes(words: UnmarkedWords, length: int) -> Iterator[tuple[int, int]]:
    """Yield the start index and rolling hash of each window of `length` unmarked words."""
    outgoing_weight = pow(_RADIX, length, _MODULUS)
    window_hash = 0
    run_length = 0
    for end, word in enumerate(words):
        if word is None:
            window_hash = run_length = 0
            continue
        run_length += 1
        outgoing_term = (
            hash(words[end - length]) * outgoing_weight if run_length > length else 0
        )
        window_hash = (window_hash * _RADIX + hash(word) - outgoing_term) % _MODULUS
        if run_length >= length:
            yield end - length + 1, window_hash


def _find_maximal_matches(
    pattern: UnmarkedWords, text: UnmarkedWords, length: int
) -> Iterator[Tile]:
    """Yield common runs of at least `length` unmarked words that cannot be extended in either direction."""
    pattern_index = defaultdict(list)
    for start, window_hash in _rolling_hashes(pattern, length):
        pattern_index[window_hash].append(start)

    def is_match(p: int, t: int) -> bool:
        return (
            0 <= p < len(pattern)
            and 0 <= t < len(text)
            and pattern[p] is not None
            and pattern[p] == text[t]
        )

    for t, window_hash in _rolling_hashes(text, length) if pattern_index else ():
        for p in pattern_index.get(window_hash, ()):
            if (
                not is_match(p - 1, t - 1)
                and pattern[p : p + length] == text[t : t + length]
            ):
                match_length = length
                while is_match(p + match_length, t + match_length):
                    match_length += 1
                yield Tile(p, t, match_length)


def _mark_tiles(
    matches: list[Tile], pattern: UnmarkedWords, text: UnmarkedWords, min_length: int
) -> Iterator[Tile]:
    """Mark and yield matches as tiles, longest first. The unmarked parts of a partly covered match are requeued."""
    queue = sorted((-length, p, t) for p, t, length in matches)
    while queue:
        neg_length, p, t = heapq.heappop(queue)
        length = -neg_length
        is_unmarked = [
            pattern[p + i] is not None and text[t + i] is not None
            for i in range(length)
        ]
        if all(is_unmarked):
            pattern[p : p + length] = text[t : t + length] = [None] * length
            yield Tile(p, t, length)
            continue
        for unmarked, run in groupby(range(length), is_unmarked.__getitem__):
            if unmarked and len(offsets := list(run)) >= min_length:
                heapq.heappush(queue, (-len(offsets), p + offsets[0], t + offsets[0]))
