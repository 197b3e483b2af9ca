"""Weighted lexicon matching with an Aho-Corasick automaton, on text normalized to undo obfuscation."""

import math
import sys
import unicodedata
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from functools import cache, cached_property

import ahocorasick
import numpy as np

# Maps Latin letters to their upper- and lowercase homoglyphs in Cyrillic, Greek and other alphabets.
HOMOGLYPHS = {
    "a": "аАαΑɑ",
    "b": "ВЬΒ",
    "c": "сС",
    "d": "ԁ",
    "e": "еЕεΕ",
    "g": "ɡ",
    "h": "һНΗ",
    "i": "іІιΙıİ",
    "j": "јЈ",
    "k": "кКκΚ",
    "l": "ӏ",
    "m": "мМΜ",
    "n": "ηΝ",
    "o": "оОοΟ",
    "p": "рРρΡ",
    "q": "ԛ",
    "s": "ѕЅ",
    "t": "тТτΤ",
    "u": "υ",
    "v": "ν",
    "w": "ԝω",
    "x": "хХχΧ",
    "y": "уУγΥ",
    "z": "Ζ",
}

# Leetspeak substitutions. "1" can mean "i" or "l", so it is resolved at match time.
SUBSTITUTES = {
    "0": "o",
    "1": "1",
    "3": "e",
    "4": "a",
    "5": "s",
    "7": "t",
    "8": "b",
    "9": "g",
    "@": "a",
    "$": "s",
}

# A weight is one match's log-odds contribution at USUAL_WORDS words. Word counts are floored at FEWEST_WORDS.
USUAL_WORDS, FEWEST_WORDS = 100, 10

_SPACE = ord(" ")


def normalize_text(text: str) -> str:
    """Lowercase and deobfuscate text, leaving a single space before and after each word.

    Compatibility forms and homoglyphs are mapped to plain letters, and invisible characters are removed. Leetspeak
    substitutions apply only to words that contain a letter, so numbers are preserved.
    """
    normalization_table, substitution_table, is_letter = _build_lookup_tables()
    codepoints = normalization_table[
        np.frombuffer(
            f" {unicodedata.normalize('NFKC', text)} ".encode("utf-32-le"), "<u4"
        )
    ]
    codepoints = codepoints[codepoints > 0]
    is_space = codepoints == _SPACE
    candidates = np.flatnonzero((codepoints <= ord("@")) & ~is_space)
    if len(candidates):
        boundaries = np.flatnonzero(is_space)
        candidates = candidates[
            np.logical_or.reduceat(is_letter[codepoints], boundaries)[
                np.searchsorted(boundaries, candidates) - 1
            ]
        ]
        codepoints[candidates] = substitution_table[codepoints[candidates]]
    return " " + codepoints[1:][~(is_space[1:] & is_space[:-1])].tobytes().decode(
        "utf-32-le"
    )


@cache
def _build_lookup_tables() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Build tables indexed by code point: normalized form (0 if removed), leetspeak substitution and is-letter flag."""
    normalization_table = np.fromiter(
        map(_normalize_character, map(chr, range(sys.maxunicode + 1))), "<u4"
    )
    for letter, homoglyphs in HOMOGLYPHS.items():
        normalization_table[list(map(ord, homoglyphs))] = ord(letter)
    substitution_table = np.array(
        [
            ord(SUBSTITUTES.get(chr(codepoint), chr(codepoint)))
            for codepoint in range(128)
        ],
        "<u4",
    )
    return (
        normalization_table,
        substitution_table,
        np.char.isalpha(np.arange(len(normalization_table), dtype="<u4").view("<U1")),
    )


def _normalize_character(character: str) -> int:
    category = unicodedata.category(character)
    if category == "Cf" or "\u0300" <= character <= "\u036f":
        return 0
    return (
        ord(character.lower()[0])
        if category[0] in "LMN" or character in SUBSTITUTES
        else _SPACE
    )


def length_scale(normalized: str) -> float:
    """Return the length normalization divisor for match weights, so an isolated match counts less in a longer text."""
    return math.sqrt(max(normalized.count(" ") - 1, FEWEST_WORDS) / USUAL_WORDS)


def _skeleton(normalized: str) -> str:
    return normalized.replace("l", "i").replace("1", "i")


@dataclass(frozen=True)
class Lexicon:
    """Term weights, exception phrases that suppress matches inside them, and a bias (the log odds with no matches).

    A term is a word or phrase and matches on word boundaries. A trailing ``*`` makes its last word a prefix match.
    """

    weights: Mapping[str, float]
    exceptions: tuple[str, ...] = ()
    bias: float = -4.0

    def score(self, text: str) -> float:
        """Return the text's logistic score, between 0 and 1."""
        normalized = normalize_text(text)
        scaled_weight = sum(
            self.weights[term] for term, _, _ in self.matches(normalized)
        ) / length_scale(normalized)
        return 0.5 + 0.5 * math.tanh((self.bias + scaled_weight) / 2)

    def matches(self, normalized: str) -> list[tuple[str, int, int]]:
        """Return ``(term, start, end)`` for each match in normalized text, excluding those inside exception phrases."""
        hits = sorted(
            self._hits(normalized), key=lambda hit: (hit[1], hit[0] is not None)
        )
        matches, exception_end = [], 0
        for term, start, end in hits:
            if term is None:
                exception_end = max(exception_end, end)
            elif end > exception_end:
                matches.append((term, start, end))
        return matches

    def _hits(self, normalized: str) -> Iterator[tuple[str | None, int, int]]:
        for last_index, entries in (
            self._automaton.iter(_skeleton(normalized)) if len(self._automaton) else ()
        ):
            for term, pattern in entries:
                start = last_index + 1 - len(pattern)
                matched = normalized[start : last_index + 1]
                if matched == pattern or all(
                    actual in (expected, "1")
                    for actual, expected in zip(matched, pattern)
                ):
                    yield term, start, last_index + 1

    @cached_property
    def _automaton(self) -> ahocorasick.Automaton:
        automaton = ahocorasick.Automaton()
        for term, phrase in [
            *zip(self.weights, self.weights),
            *((None, phrase) for phrase in self.exceptions),
        ]:
            pattern = normalize_text(phrase).removesuffix(
                " " if phrase.endswith("*") else ""
            )
            if pattern.strip():
                automaton.add_word(
                    _skeleton(pattern),
                    [*automaton.get(_skeleton(pattern), []), (term, pattern)],
                )
        automaton.make_automaton()
        return automaton
