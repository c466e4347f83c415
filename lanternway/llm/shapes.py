"""Vectorized tokenization and word-shape feature extraction for batches of texts.

A token is a run of letters and digits, or any other single non-whitespace character. Its type
encodes its shape (such as capitalized or hexadecimal), its length bucket, and whether it is adjacent
to the previous token. Punctuation marks and context keywords have dedicated types.
"""

import string
from itertools import product
from typing import NamedTuple

import numpy as np

from lanternway.llm.crf import BOUNDARY_TYPE, WINDOW_SIZE

# Keywords that precede or accompany PII, in English, German, French and Spanish.
CONTEXT_KEYWORDS = {
    "title": "mr mrs ms miss dr prof herr frau monsieur madame mme señor señora sra",
    "name": "name surname signed nom nombre",
    "street": "street avenue road lane drive boulevard straße rue calle",
    "phone": "phone tel telephone call mobile fax telefon téléphone teléfono",
    "birth": "born birth dob birthday geboren naissance nacido nacida",
    "identity": "ssn passport taxpayer ausweis dni",
    "card": "card visa mastercard amex karte carte tarjeta",
    "account": "iban account konto compte cuenta",
    "secret": "token key secret password passwd apikey bearer",
    "at": "at",
    "dot": "dot",
    "ending": "com org net edu",
    "harmless": "version order invoice isbn serial page commit checksum copyright",
}
# Length is not informative for plain words, so these shapes get no length features.
PLAIN_WORD_SHAPES = ("lower", "capitalized", "upper")
WORD_SHAPES = (*PLAIN_WORD_SHAPES, "mixed", "digits", "hex", "code", "jumble")
# Inclusive upper bounds of the token length buckets.
LENGTH_LIMITS = (1, 2, 3, 4, 5, 6, 8, 9, 10, 12, 15, 16, 19, 31, 32)
PUNCTUATION = string.punctuation
MAX_KEYWORD_LENGTH = 8

_HEX_LOWER = 1
_LOWER = 2
_UPPER = 4
_DIGIT = 8
_MARK = 16
_WORD_CHAR_MASK = _HEX_LOWER | _LOWER | _UPPER | _DIGIT


class Tokens(NamedTuple):
    """A padded stream of token types, plus each token's stream index, text index and offsets."""

    stream: np.ndarray
    at: np.ndarray
    text_no: np.ndarray
    start: np.ndarray
    end: np.ndarray


class ShapeTokenizer:
    """Map text to token types using lookup tables. `features` is the type-by-feature matrix."""

    def __init__(self):
        characters = list(map(chr, range(0x10000)))
        self._classes = np.array(
            [_classify_char(char) for char in characters], np.uint8
        )
        self._forms = np.array(
            [
                [
                    _classify_word_shape(class_mask, first_class)
                    for first_class in range(17)
                ]
                for class_mask in range(32)
            ]
        )
        self._length_classes = np.searchsorted(
            LENGTH_LIMITS, range(LENGTH_LIMITS[-1] + 1)
        )
        self._marks = np.array(
            [PUNCTUATION.find(char) + 1 for char in characters[:128]]
        )

        word_features = [
            (
                (shape,)
                if shape in PLAIN_WORD_SHAPES
                else (shape, f"length {limit}", f"{shape} {limit}")
            )
            for shape, limit in product(WORD_SHAPES, LENGTH_LIMITS)
        ]
        punct_features = [("mark", f"mark {mark}") for mark in ("other", *PUNCTUATION)]
        keyword_features = [
            (f"cue {category}", f"cue {category} {shape}")
            for category, shape in product(CONTEXT_KEYWORDS, WORD_SHAPES)
        ]
        self._first_mark = len(word_features)
        self._first_cue = len(word_features) + len(punct_features)
        features_by_type = [("boundary",)] + [
            (*names, spacing, f"{names[-1]} {spacing}")
            for names, spacing in product(
                word_features + punct_features + keyword_features,
                ("spaced", "touching"),
            )
        ]
        feature_names = sorted({name for names in features_by_type for name in names})
        self.features = np.array(
            [np.isin(feature_names, names) for names in features_by_type], float
        )

        keyword_entries = sorted(
            (int.from_bytes(word[:MAX_KEYWORD_LENGTH], "little"), category_id, word)
            for category_id, keywords in enumerate(CONTEXT_KEYWORDS.values())
            for word in keywords.encode("latin-1").split()
        )
        keys, category_ids, self._cue_words = zip(*keyword_entries)
        self._cue_keys = np.array(keys, np.uint64)
        self._cue_numbers = np.array(category_ids)

    def tokens(self, texts: list[str]) -> Tokens:
        """Tokenize `texts`. Offsets are in code points within each text, with an exclusive end."""
        joined_text = "\n" + "\n".join(texts) + "\n" * MAX_KEYWORD_LENGTH
        code_points = np.frombuffer(joined_text.encode("utf-32-le"), np.uint32)
        char_classes = self._classes.take(code_points, mode="clip")
        is_word_char = (char_classes & _WORD_CHAR_MASK) > 0
        is_boundary = ~(is_word_char[1:] & is_word_char[:-1])
        starts = np.flatnonzero(is_boundary & (char_classes[1:] > 0)) + 1
        ends = np.flatnonzero(is_boundary & (char_classes[:-1] > 0)) + 1

        first_classes = char_classes[starts]
        lengths = ends - starts
        word_shapes = self._forms[
            np.bitwise_or.reduceat(char_classes, starts), first_classes
        ]
        base_types = word_shapes * len(LENGTH_LIMITS) + self._length_classes.take(
            lengths, mode="clip"
        )
        punct_indices = np.flatnonzero(first_classes == _MARK)
        base_types[punct_indices] = self._first_mark + self._marks.take(
            code_points[starts[punct_indices]], mode="clip"
        )
        keyword_indices, category_ids = self._find_cues(joined_text, starts, lengths)
        base_types[keyword_indices] = (
            self._first_cue
            + category_ids * len(WORD_SHAPES)
            + word_shapes[keyword_indices]
        )

        text_offsets = np.cumsum([1, *(len(text) + 1 for text in texts)])
        text_indices = np.repeat(
            np.arange(len(texts)), np.diff(np.searchsorted(starts, text_offsets))
        )
        stream_indices = np.arange(len(starts)) + WINDOW_SIZE * (text_indices + 1)
        stream = np.full(len(starts) + WINDOW_SIZE * (len(texts) + 1), BOUNDARY_TYPE)
        stream[stream_indices] = 1 + 2 * base_types + (char_classes[starts - 1] > 0)
        return Tokens(
            stream,
            stream_indices,
            text_indices,
            starts - text_offsets[text_indices],
            ends - text_offsets[text_indices],
        )

    def _find_cues(
        self, joined_text: str, starts: np.ndarray, lengths: np.ndarray
    ) -> tuple:
        """Return the indices and category ids of keyword tokens, prefiltering by prefix."""
        lowercased = joined_text.encode("latin-1", "replace").lower()
        byte_windows = np.ndarray(
            len(lowercased) - MAX_KEYWORD_LENGTH + 1, "<u8", lowercased, strides=(1,)
        )
        masks = np.array(
            [256**n_bytes - 1 for n_bytes in range(MAX_KEYWORD_LENGTH + 1)], np.uint64
        )
        keys = byte_windows[starts] & masks.take(lengths, mode="clip")
        is_keyword_prefix = (
            np.bincount(self._cue_keys.astype(np.uint16), minlength=0x10000) > 0
        )
        candidates = np.flatnonzero(is_keyword_prefix[keys.astype(np.uint16)])
        entry_indices = np.searchsorted(self._cue_keys[:-1], keys[candidates])
        is_match = self._cue_keys[entry_indices] == keys[candidates]
        for i in np.flatnonzero(is_match & (lengths[candidates] >= MAX_KEYWORD_LENGTH)):
            token_index = candidates[i]
            token_bytes = lowercased[
                starts[token_index] : starts[token_index] + lengths[token_index]
            ]
            is_match[i] = token_bytes == self._cue_words[entry_indices[i]]
        return candidates[is_match], self._cue_numbers[entry_indices[is_match]]


def _classify_char(character: str) -> int:
    if character.isspace():
        return 0
    if character.isdecimal():
        return _DIGIT
    if character.isupper():
        return _UPPER
    if character.isalpha():
        return _HEX_LOWER if character in string.hexdigits else _LOWER
    return _MARK


def _classify_word_shape(class_mask: int, first_class: int) -> int:
    """Return a word's shape index from its character class bitmask and first character's class."""
    if class_mask & _DIGIT:
        shape = {0: "digits", _HEX_LOWER: "hex", _UPPER: "code"}.get(
            class_mask - _DIGIT, "jumble"
        )
    elif class_mask & _UPPER:
        shape = (
            "upper"
            if class_mask == _UPPER
            else "capitalized" if first_class == _UPPER else "mixed"
        )
    else:
        shape = "lower"
    return WORD_SHAPES.index(shape)
