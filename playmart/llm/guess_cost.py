"""Estimate how hard a value is to guess from its minimum-cost segmentation into patterns that attackers try first.

Based on Wheeler, "zxcvbn: Low-Budget Password Strength Estimation" (2016). Costs are in bits (log2 of the number
of guesses), so they are additive across segments and dynamic programming finds the minimum.
"""

from __future__ import annotations

import heapq
import re
from collections import defaultdict
from collections.abc import Iterable, Iterator
from math import inf, log2

# Common passwords and placeholder words, most frequent first. They rank ahead of corpus-specific words.
COMMON_WORDS = (
    "password secret token key api your my the here test example sample dummy change me none null true false empty "
    "redacted hidden required string value todo admin root user guest login pass default welcome love hello letmein "
    "master dragon monkey shadow sunshine princess football baseball summer winter spring autumn"
).split()
# US keyboard rows, unshifted and shifted. A space is a placeholder for a non-character key.
_KEYBOARD = (
    ("`1234567890-=", "~!@#$%^&*()_+"),
    (" qwertyuiop[]\\", " QWERTYUIOP{}|"),
    (" asdfghjkl;'", ' ASDFGHJKL:"'),
    (" zxcvbnm,./", " ZXCVBNM<>?"),
)
# (row, column) offsets from a key to its six adjacent keys.
_ADJACENT_KEY_OFFSETS = {(0, -1), (0, 1), (-1, 0), (-1, 1), (1, 0), (1, -1)}
_KEY_POSITIONS = {
    key: (row, column)
    for row, layers in enumerate(_KEYBOARD)
    for layer in layers
    for column, key in enumerate(layer)
    if key != " "
}
# Maps common leetspeak substitutions back to letters.
_LEET_TRANSLATION = str.maketrans("@4310$57!", "aaeiossti")

_DAY = r"(?:0[1-9]|[12]\d|3[01])"
_MONTH = r"(?:0[1-9]|1[0-2])"
_YEAR = r"(?:19|20)\d\d"
# Date formats, each with the number of dates it can represent.
_DATE_PATTERNS = (
    (_YEAR, 200),
    (rf"{_YEAR}[-/._]?{_MONTH}[-/._]?{_DAY}", 200 * 366),
    (rf"(?:{_DAY}[-/._]?{_MONTH}|{_MONTH}[-/._]?{_DAY})[-/._]?{_YEAR}", 2 * 200 * 366),
    (rf"(?:{_DAY}[-/._]?{_MONTH}|{_MONTH}[-/._]?{_DAY})[-/._]?\d\d", 2 * 100 * 366),
)
# Cost of choosing one of the five segment kinds.
SEGMENT_BITS = log2(5)
# Longer walks are split into segments and longer repeat units are not detected. This keeps the running time linear.
_MAX_WALK_LENGTH = 16
_MAX_REPEAT_UNIT_LENGTH = 12

Segment = tuple[str, int, int, float]


class GuessCostEstimator:
    """Estimates guess costs using ``COMMON_WORDS`` followed by a list of lowercase words, most frequent first."""

    def __init__(self, words: Iterable[str] = ()):
        ranked_words = dict.fromkeys([*COMMON_WORDS, *words])
        # Store non-word prefixes at infinite cost, so a search can stop at the first unknown prefix.
        self._bits = {
            word[:end]: inf for word in ranked_words for end in range(1, len(word))
        }
        self._bits |= {word: log2(rank) for rank, word in enumerate(ranked_words, 2)}

    def cheapest(self, value: str) -> tuple[float, list[str]]:
        """Return the cost in bits and the segment kinds of the minimum-cost segmentation."""
        # For each prefix, ``best`` holds its minimum cost and the start and kind of its last segment.
        best = [(0.0, 0, "")]
        candidates_by_end = defaultdict(list)
        brute_force = (inf, 0)
        segments = self.patterns(value)
        segment = next(segments, None)
        for position, character in enumerate(value):
            while segment and _detection_position(segment) == position:
                kind, start, end, bits = segment
                candidates_by_end[end].append(
                    (best[start][0] + SEGMENT_BITS + bits, start, kind)
                )
                segment = next(segments, None)
            bits, start = min(brute_force, (best[position][0] + SEGMENT_BITS, position))
            brute_force = (bits + brute_force_bits(character), start)
            best.append(
                min(
                    [
                        (*brute_force, "brute_force"),
                        *candidates_by_end.pop(position + 1, ()),
                    ]
                )
            )
        kinds, end = [], len(value)
        while end:
            _, end, kind = best[end]
            kinds.append(kind)
        return best[-1][0], kinds[::-1]

    def patterns(self, value: str) -> Iterator[Segment]:
        """Yield ``(kind, start, end, bits)`` for each word, date, repeat and keyboard walk, in detection order."""
        dates = (
            _find_dates(value, pattern, num_dates)
            for pattern, num_dates in _DATE_PATTERNS
        )
        repeats = (
            self._repeats(value, unit_length)
            for unit_length in range(
                1, min(_MAX_REPEAT_UNIT_LENGTH, len(value) // 2) + 1
            )
        )
        return heapq.merge(
            self._words(value),
            *dates,
            *repeats,
            _find_keyboard_walks(value),
            key=_detection_position,
        )

    def _words(self, value: str) -> Iterator[Segment]:
        """Yield dictionary matches, costing log2(rank) plus one bit per uppercase letter or leetspeak substitution."""
        normalized = "".join(character.lower()[0] for character in value).translate(
            _LEET_TRANSLATION
        )
        for start in range(len(value)):
            num_substitutions = 0
            for end in range(start + 1, len(value) + 1):
                bits = self._bits.get(normalized[start:end])
                if bits is None:
                    break
                num_substitutions += normalized[end - 1] != value[end - 1]
                if bits < inf:
                    yield "word", start, end, bits + num_substitutions

    def _repeats(self, value: str, unit_length: int) -> Iterator[Segment]:
        """Yield repeats, costing the unit's dictionary or brute-force bits plus log2 of the repeat count.

        Units that are themselves repeats are skipped.
        """
        match_length = 0
        for end, (earlier_character, character) in enumerate(
            zip(value, value[unit_length:]), unit_length + 1
        ):
            match_length = match_length + 1 if earlier_character == character else 0
            if (
                match_length >= unit_length
                and (unit := value[end - unit_length : end]) not in (2 * unit)[1:-1]
            ):
                num_repeats = match_length // unit_length + 1
                bits = min(self._bits.get(unit, inf), sum(map(brute_force_bits, unit)))
                yield "repeat", end - num_repeats * unit_length, end, bits + log2(
                    num_repeats
                )


def brute_force_bits(character: str) -> float:
    """Return the bits to brute-force a character's class: digits, single-case letters, ASCII symbols or non-ASCII."""
    return log2(
        100
        if not character.isascii()
        else 10 if character.isdigit() else 26 if character.isalpha() else 33
    )


def _detection_position(segment: Segment) -> int:
    """Return the position at which a left-to-right scan detects the segment."""
    kind, start, end, _ = segment
    return end - 1 if kind == "repeat" else start


def _find_dates(value: str, pattern: str, num_dates: int) -> Iterator[Segment]:
    for match in re.finditer(f"(?=({pattern}))", value, re.ASCII):
        yield "date", *match.span(1), log2(num_dates)


def _find_keyboard_walks(value: str) -> Iterator[Segment]:
    """Yield walks of three or more keys. The cost covers the first key, the length and each straight run's direction."""
    positions = [_KEY_POSITIONS.get(character) for character in value]
    offsets = [
        source and target and (target[0] - source[0], target[1] - source[1])
        for source, target in zip(positions, positions[1:])
    ]
    for start in range(len(offsets)):
        num_runs, direction = 0, None
        for length, offset in enumerate(
            offsets[start : start + _MAX_WALK_LENGTH - 1], 2
        ):
            if offset not in _ADJACENT_KEY_OFFSETS:
                break
            num_runs = num_runs + (offset != direction)
            direction = offset
            if length >= 3:
                yield "keyboard", start, start + length, log2(
                    len(_KEY_POSITIONS) * length
                ) + num_runs * log2(len(_ADJACENT_KEY_OFFSETS))
