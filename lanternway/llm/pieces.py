"""SentencePiece encoding and decoding. Encoding uses a table of the last token of each prefix.

A token sequence is a valid BPE encoding if and only if every adjacent pair is compatible, meaning
that encoding their concatenated text returns the same two tokens. An Aho-Corasick automaton lists
all pieces that end at a position, and exactly one of them is compatible with the last token of the
preceding prefix. A single pass records that token for every prefix, and the ids are recovered by
backtracking.
"""

import math
import re
from collections.abc import Callable, Iterator
from contextlib import closing
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, array_compact, arrow_udf, coalesce, col

from lanternway.llm.batches import (
    to_list_array,
    chunk_by_size,
    sanitize_text,
    with_columns_evaluated_once,
)
from lanternway.llm.piece_model import SPACE_MARK, PieceModel

PAIR_CACHE_SIZE = 1_000_000
REMEMBERED_WORD_BYTES = 4 * 2**20

_EXTRA_SPACE_PATTERN = re.compile(" (?<![^ ] )")
_INVALID_BYTE_PATTERN = re.compile("[\udc80-\udcff]")


def encode_pieces(
    docs: DataFrame,
    model: PieceModel,
    *,
    text_col: str = "text",
    add_begin: bool = False,
    add_end: bool = True,
    round_trip: bool = False,
) -> DataFrame:
    """Add an `ids` column that matches the SentencePiece library's output, without a shuffle.

    With `round_trip`, the ids are also decoded into `decoded` in the same pass. Null or empty text
    produces only the requested BOS and EOS ids. Runtime is linear in text length, even for text
    without spaces. All rows are kept, including duplicates. Other columns pass through unchanged,
    including nulls, except that columns named like the output columns are overwritten. Empty input
    produces empty output.
    """
    bos_ids = [model.begin_id] * add_begin
    eos_ids = [model.end_id] * add_end
    output_types = {"ids": "ARRAY<INT>"} | ({"decoded": "STRING"} if round_trip else {})

    @arrow_udf(
        ", ".join(f"{name} {data_type}" for name, data_type in output_types.items())
    )
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        decoder = PieceDecoder(model)
        with closing(PrefixTableEncoder(model)) as encoder:
            for texts in batches:
                for chunk in chunk_by_size(pc.binary_length(texts)):
                    ids = encoder.encode(texts[chunk].to_pylist(), bos_ids, eos_ids)
                    fields = [ids, decoder.decode(ids)] if round_trip else [ids]
                    yield pa.StructArray.from_arrays(fields, list(output_types))
        # Arrow's pool retains freed memory, and the Python worker is reused by later jobs.
        pa.default_memory_pool().release_unused()

    encoded = encode(sanitize_text(text_col))
    return with_columns_evaluated_once(
        docs, encoded, lambda result: {name: result[name] for name in output_types}
    )


def decode_pieces(
    rows: DataFrame, model: PieceModel, *, ids_col: str = "ids"
) -> DataFrame:
    """Add a `decoded` text column that matches the SentencePiece library's output.

    A null array decodes to an empty string, null ids are skipped, and each invalid UTF-8 byte is
    replaced with U+FFFD. An out-of-vocabulary id raises an error.
    """

    @arrow_udf("STRING")
    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        decoder = PieceDecoder(model)
        for ids in batches:
            for chunk in chunk_by_size(pc.list_value_length(ids)):
                yield decoder.decode(ids[chunk])

    ids = coalesce(array_compact(col(ids_col).cast("ARRAY<INT>")), array())
    return rows.withColumn("decoded", decode(ids))


class _MemoCache(dict):
    """A dict that memoizes a function, computing each value on first access."""

    __slots__ = ("_function",)

    def __init__(self, function: Callable):
        self._function = function

    def __missing__(self, key):
        value = self[key] = self._function(key)
        return value


class PrefixTableEncoder:
    """Encodes each distinct word only once, which is safe because pieces never span words.

    Automaton states and pair compatibility checks are computed lazily. The ids of recent words are
    cached across calls, so texts can be passed in small batches.
    """

    def __init__(self, model: PieceModel):
        self._model = model
        self._beginnings = {
            piece[:end] for piece in model.ids for end in range(len(piece) + 1)
        }
        self._lengths = [0] * len(model.surfaces)
        self._histories: list[list] = [[]] * len(model.surfaces)
        self._states = _MemoCache(self._new_state)
        self._tested_pairs: list[_MemoCache] = []
        self._forget_words()

    def close(self) -> None:
        """Free the caches now. Their reference cycles would let them accumulate in a worker."""
        for transitions, _ in self._states.values():
            transitions.clear()
        del self._states, self._tested_pairs
        self._forget_words()

    def encode(
        self, texts: list[str], bos_ids: list[int], eos_ids: list[int]
    ) -> pa.ListArray:
        """Return the token ids of each text, with `bos_ids` prepended and `eos_ids` appended."""
        if sum(map(len, self._tested_pairs)) > PAIR_CACHE_SIZE:
            for pair_cache in self._tested_pairs:
                pair_cache.clear()
        words = pc.split_pattern(
            pa.array(map(_mark_extra_spaces, texts), pa.string()), " "
        )
        dict_encoded = words.flatten().dictionary_encode()
        ids_by_word = self._ids_of(dict_encoded.dictionary).take(dict_encoded.indices)
        text_offsets = ids_by_word.offsets.take(words.offsets).to_numpy()
        insert_positions = np.column_stack(
            [text_offsets[:-1], text_offsets[1:]]
        ).repeat([len(bos_ids), len(eos_ids)], axis=1)
        ids = np.insert(
            ids_by_word.flatten().to_numpy(),
            insert_positions.ravel(),
            (bos_ids + eos_ids) * len(texts),
        )
        return to_list_array(ids, np.diff(text_offsets) + len(bos_ids + eos_ids))

    def _ids_of(self, words: pa.Array) -> pa.ListArray:
        """Return the token ids of distinct `words`, encoding only those not already cached."""
        if self._words.nbytes + self._word_ids.nbytes > REMEMBERED_WORD_BYTES:
            self._forget_words()
        cache_indices = np.flatnonzero(pc.is_in(self._words, words))
        new_words = words.filter(
            pc.invert(pc.is_in(words, self._words.take(cache_indices)))
        ).sort()
        cache_indices = np.concatenate(
            [cache_indices, len(self._words) + np.arange(len(new_words))]
        )
        self._words = pa.concat_arrays([self._words, new_words])
        self._word_ids = pa.concat_arrays(
            [self._word_ids, self._encode_words(new_words.to_pylist())]
        )
        return self._word_ids.take(cache_indices).take(
            pc.index_in(words, self._words.take(cache_indices))
        )

    def _forget_words(self) -> None:
        self._words, self._word_ids = pa.array([], pa.string()), pa.array(
            [], pa.list_(pa.int32())
        )

    def _encode_words(self, words: list[str]) -> pa.ListArray:
        """Encode words, reusing the table entries for the prefix shared with the previous word."""
        # Per prefix: the last token (None if out of vocabulary) and the automaton's transitions.
        last_tokens = [None]
        prefix_transitions = [self._states[""][0]]
        ids = []
        offsets = [0]
        previous_word = ""
        token_lengths = self._lengths
        for word in words:
            word = " " + word.replace(SPACE_MARK, " ")
            common_prefix_len = 0
            for current_char, previous_char in zip(word, previous_word):
                if current_char != previous_char:
                    break
                common_prefix_len += 1
            del (
                last_tokens[common_prefix_len + 1 :],
                prefix_transitions[common_prefix_len + 1 :],
            )
            for char in word[common_prefix_len:]:
                transitions, matches = prefix_transitions[-1][char]
                for token, length, is_compatible in matches:
                    if is_compatible[last_tokens[-length]]:
                        break
                else:
                    token = None
                last_tokens.append(token)
                prefix_transitions.append(transitions)

            reversed_ids, end = [], len(word)
            while end:
                if (token := last_tokens[end]) is None:
                    end -= 1
                    reversed_ids += [
                        self._model.byte_ids[byte] for byte in word[end].encode()[::-1]
                    ]
                else:
                    end -= token_lengths[token]
                    reversed_ids.append(token)
            ids += reversed_ids[::-1]
            offsets.append(len(ids))
            previous_word = word
        return pa.ListArray.from_arrays(offsets, pa.array(ids, pa.int32()))

    def _new_state(self, text: str) -> tuple[dict, list]:
        """Build the automaton state for `text`: its transitions and the pieces it ends with."""

        def next_state(char: str) -> tuple[dict, list]:
            suffix = text + char
            while suffix not in self._beginnings:
                suffix = suffix[1:]
            return self._states[suffix]

        if not text:
            return _MemoCache(next_state), []
        _, suffix_matches = self._states[text[1:]]
        if text not in self._model.ids or not (history := self._merge_history(text)):
            return _MemoCache(next_state), suffix_matches
        token = self._model.ids[text]
        self._lengths[token], self._histories[token] = len(text), history
        self._tested_pairs.append(_MemoCache(partial(self._may_follow, token)))
        return _MemoCache(next_state), [
            (token, len(text), self._tested_pairs[-1]),
            *suffix_matches,
        ]

    def _merge_history(self, piece: str) -> list[tuple[float, str, str]]:
        """Run BPE on `piece` alone and return (next merge score, first symbol, last symbol) steps.

        The history is empty if merging never produces the piece.
        """
        symbols, history = list(piece), []
        while len(symbols) > 1:
            pair_scores = [
                self._model.scores.get(a + b, -math.inf) for a, b in pairwise(symbols)
            ]
            best_score = max(pair_scores)
            if best_score == -math.inf:
                return []
            history.append((best_score, symbols[0], symbols[-1]))
            merge_index = pair_scores.index(best_score)
            symbols[merge_index : merge_index + 2] = [
                symbols[merge_index] + symbols[merge_index + 1]
            ]
        return [*history, (-math.inf, piece, piece)]

    def _may_follow(self, token: int, previous_token: int | None) -> bool:
        """Check that two adjacent tokens are compatible: no merge across their boundary wins.

        The highest-scoring pair merges first, and ties go to the leftmost pair.
        """
        if previous_token is None:
            return True
        left_history = self._histories[previous_token]
        right_history = self._histories[token]
        i = j = 0
        while True:
            (left_score, _, left_symbol), (right_score, right_symbol, _) = (
                left_history[i],
                right_history[j],
            )
            boundary_score = self._model.scores.get(
                left_symbol + right_symbol, -math.inf
            )
            if boundary_score > left_score and boundary_score >= right_score:
                return False
            if left_score == right_score == -math.inf:
                return True
            i, j = (i + 1, j) if left_score >= right_score else (i, j + 1)


def _mark_extra_spaces(text: str) -> str | None:
    """Replace leading and repeated spaces with `SPACE_MARK` so they stay with the next word.

    Returns None for empty text, so that splitting it produces no words.
    """
    text = text.replace(SPACE_MARK, " ")
    has_extra_spaces = text.startswith(" ") or "  " in text
    return (
        _EXTRA_SPACE_PATTERN.sub(SPACE_MARK, text) if has_extra_spaces else text or None
    )


class PieceDecoder:
    """Concatenates the pieces' bytes and strips the dummy prefix space added by encoding."""

    def __init__(self, model: PieceModel):
        self._surfaces = pa.array(model.surfaces, pa.binary())
        self._sizes = pc.binary_length(self._surfaces).to_numpy()
        self._adds_space = np.zeros(len(model.surfaces), bool)
        space_prefixed_ids = [
            piece_id for piece, piece_id in model.ids.items() if piece.startswith(" ")
        ]
        self._adds_space[space_prefixed_ids] = True

    def decode(self, ids: pa.Array) -> pa.Array:
        lengths = pc.list_value_length(ids).to_numpy()
        row_bytes = pc.binary_join(
            to_list_array(self._surfaces.take(ids.flatten()), lengths), b""
        )
        row_token_ids = (row.values.to_numpy() for row in ids)
        return pa.array(
            map(self._decode_row, row_token_ids, row_bytes.to_pylist()), pa.string()
        )

    def _decode_row(self, ids: np.ndarray, raw_bytes: bytes) -> str:
        sizes = self._sizes[ids]
        start = int(bool(raw_bytes) and self._adds_space[ids[(sizes > 0).argmax()]])
        # Control pieces produce no bytes, but a multi-byte character cannot span one.
        split_offsets = np.cumsum(sizes)[sizes == 0].clip(min=start).tolist()
        return "".join(
            _decode_utf8_lossy(raw_bytes[a:b])
            for a, b in pairwise([start, *split_offsets, len(raw_bytes)])
        )


def _decode_utf8_lossy(raw_bytes: bytes) -> str:
    try:
        return raw_bytes.decode()
    except UnicodeDecodeError:
        return _INVALID_BYTE_PATTERN.sub(
            "�", raw_bytes.decode(errors="surrogateescape")
        )
