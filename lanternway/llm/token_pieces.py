"""Tokenize documents and split the token ids into pieces that fit a training sequence.

Ids are stored as binary, four little-endian bytes each, the layout training loaders memory-map.
"""

import pickle
import string
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.types import StructType
from tokenizers import Tokenizer

from lanternway.llm.batches import chunk_by_size, sanitize_text

TOKEN_ID_DTYPE = np.dtype("<u4")
STEMS_PER_CALL = 200
# Limited to letters of up to two UTF-8 bytes, because Unicode versions disagree on the rest.
LETTERS = "".join(
    letter for letter in map(chr, range(0x800)) if letter.lower().isalpha()
)

_PIECE_SCHEMA = "piece INT, start BIGINT, length BIGINT, ids BINARY"
# Sized so that one entry (a space-padded word and its token ids) fills a CPU cache line.
_KEY_BYTES, _KEPT_IDS = 24, 9
_CACHE_ENTRY_DTYPE = np.dtype(
    [
        ("key", "<u8", _KEY_BYTES // 8),
        ("count", "<i4"),
        ("ids", TOKEN_ID_DTYPE, _KEPT_IDS),
    ]
)
_HASH_MULTIPLIERS = np.array(
    [0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9], np.uint64
)


class TextEncoder:
    """Encode full texts using a `tokenizers` file, without special tokens or truncation."""

    def __init__(self, path: str):
        self._tokenizer = Tokenizer.from_file(path)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()

    def encode(self, texts: pa.Array) -> pa.BinaryArray:
        return pa.array(
            [self._ids(text).tobytes() for text in texts.to_pylist()], pa.binary()
        )

    def _ids(self, text: str) -> np.ndarray:
        (encoded,) = self._tokenizer.encode_batch_fast([text], add_special_tokens=False)
        return np.array(encoded.ids, TOKEN_ID_DTYPE)


class WordEncoder(TextEncoder):
    """A faster, caching equivalent of `TextEncoder` for BPE tokenizers that lowercase text, drop
    whitespace, split letters from punctuation and mark the last token of each word.

    "Word," is split into the stem "word" and the remainder ",". Both are looked up in a direct-mapped
    cache of 2^`table_bits` entries. Only misses are tokenized, and they evict any colliding entry.
    """

    def __init__(self, path: str, table_bits: int = 21):
        super().__init__(path)
        if not (suffix := getattr(self._tokenizer.model, "end_of_word_suffix", None)):
            raise ValueError(
                f"{path} doesn't mark the ends of words; use a TextEncoder"
            )
        tokens = map(
            self._tokenizer.id_to_token, range(self._tokenizer.get_vocab_size())
        )
        self._ends_word = np.array([token.endswith(suffix) for token in tokens])
        self._table_bits, self._table = table_bits, None

    def encode(self, texts: pa.Array) -> pa.BinaryArray:
        if self._table is None:
            self._table = np.zeros(2**self._table_bits, _CACHE_ENTRY_DTYPE)
        word_lists = pc.ascii_split_whitespace(texts.cast(pa.string()))
        dict_encoded = word_lists.flatten().dictionary_encode()
        words = dict_encoded.dictionary
        stems = pc.ascii_rtrim(words, string.punctuation)
        remainders = pc.utf8_ltrim(words, LETTERS)
        has_stem = _sizes(stems) + _sizes(remainders) == _sizes(words)
        stem_ids = self._recalled(
            pc.if_else(has_stem, pc.ascii_lower(stems), ""), self._of_stems
        )
        remainder_ids = self._recalled(
            pc.if_else(has_stem, remainders, words), super().encode
        )
        ids_per_word = pc.binary_join_element_wise(stem_ids, remainder_ids, b"").take(
            dict_encoded.indices
        )
        return pc.binary_join(
            pa.ListArray.from_arrays(word_lists.offsets, ids_per_word), b""
        )

    def _recalled(
        self, parts: pa.Array, encode_fn: Callable[[pa.Array], pa.Array]
    ) -> pa.BinaryArray:
        dict_encoded = parts.dictionary_encode()
        padded = pc.ascii_rpad(dict_encoded.dictionary, _KEY_BYTES).view(pa.binary())
        keys = _get_data_buffer(pc.binary_slice(padded, 0, _KEY_BYTES), "<u8").reshape(
            -1, len(_HASH_MULTIPLIERS)
        )
        slots = (
            (keys ^ keys >> 29) @ _HASH_MULTIPLIERS >> 64 - self._table_bits
        ).astype(np.intp)
        entries = self._table.take(slots)
        fits_key = _sizes(dict_encoded.dictionary) <= _KEY_BYTES
        is_miss = ~(fits_key & (entries["key"] == keys).all(axis=1))
        id_mask = np.arange(_KEPT_IDS) < entries["count"][:, None]
        cached_ids = _to_binary_array(entries["ids"][id_mask], entries["count"])

        new_ids = encode_fn(dict_encoded.dictionary.filter(is_miss))
        is_cacheable = fits_key[is_miss] & (
            _sizes(new_ids) <= _KEPT_IDS * TOKEN_ID_DTYPE.itemsize
        )
        cacheable_indices = np.flatnonzero(is_miss)[is_cacheable]
        self._table.put(
            slots[cacheable_indices],
            _build_cache_entries(keys[cacheable_indices], new_ids.filter(is_cacheable)),
        )
        return pc.replace_with_mask(cached_ids, is_miss, new_ids).take(
            dict_encoded.indices
        )

    def _of_stems(self, stems: pa.Array) -> pa.BinaryArray:
        """Encode stems in batches and split the ids at end-of-word tokens.

        Falls back to encoding stems individually unless each non-empty stem yields one such token.
        """
        stem_strings = stems.to_numpy(zero_copy_only=False)
        is_non_empty = _sizes(stems) > 0
        batch_starts = range(0, len(stem_strings) + 1, STEMS_PER_CALL)
        lines = (
            " ".join(stem_strings[start : start + STEMS_PER_CALL])
            for start in batch_starts
        )
        ids = np.concatenate([self._ids(line) for line in lines])
        word_ends = np.flatnonzero(self._ends_word[ids])
        counts = np.zeros(len(stems), np.int32)
        if len(word_ends) != is_non_empty.sum():
            return super().encode(stems)
        counts[is_non_empty] = np.diff(word_ends, prepend=-1)
        return _to_binary_array(ids, counts)


class _PickleByValue:
    """Serialize a broadcast value with cloudpickle so executors don't need its class installed."""

    def __init__(self, value: object):
        self._pickled = cloudpickle.dumps(value)

    def __reduce__(self) -> tuple:
        return pickle.loads, (self._pickled,)


def _sizes(values: pa.Array) -> np.ndarray:
    return pc.binary_length(values).to_numpy()


def _get_data_buffer(values: pa.Array, dtype: np.dtype | str) -> np.ndarray:
    """Return the data buffer of a newly built (unsliced) array, viewed as `dtype`."""
    return np.frombuffer(values.buffers()[2], np.uint8, _sizes(values).sum()).view(
        dtype
    )


def _to_binary_array(ids: np.ndarray, counts: np.ndarray) -> pa.BinaryArray:
    offsets = np.cumulative_sum(
        counts * TOKEN_ID_DTYPE.itemsize, dtype=np.int32, include_initial=True
    )
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(ids)]
    return pa.Array.from_buffers(pa.binary(), len(counts), buffers)


def _build_cache_entries(keys: np.ndarray, ids: pa.BinaryArray) -> np.ndarray:
    entries = np.zeros(len(keys), _CACHE_ENTRY_DTYPE)
    entries["key"], entries["count"] = keys, _sizes(ids) // TOKEN_ID_DTYPE.itemsize
    entries["ids"][np.arange(_KEPT_IDS) < entries["count"][:, None]] = _get_data_buffer(
        ids, TOKEN_ID_DTYPE
    )
    return entries


def tokenize_and_chunk(
    docs: DataFrame,
    encoder: TextEncoder,
    max_length: int,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
    end_id: int = 0,
) -> DataFrame:
    """Tokenize each text, append `end_id`, and split documents longer than `max_length` tokens.

    Returns one row per piece: the document id, `piece` (zero-based index), `start` (token offset in
    the document), `length` and `ids`. Only a document's last piece can be shorter than `max_length`.
    No shuffle is required.

    A null or empty text yields one piece containing only `end_id`, and long texts are not truncated.
    Document ids are passed through, so duplicate rows produce duplicate pieces. Empty input returns
    no rows, and other columns are ignored.
    """
    if max_length < 1:
        raise ValueError("a piece must hold a token")
    # Broadcast the encoder so it is loaded once per worker and its cache persists across tasks.
    broadcast_encoder = docs.sparkSession.sparkContext.broadcast(
        _PickleByValue(encoder)
    )
    end_bytes = np.array(end_id, TOKEN_ID_DTYPE).tobytes()
    bytes_per_id = TOKEN_ID_DTYPE.itemsize

    def tokenize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in chunk_by_size(pc.binary_length(batch["text"])):
                encoded = (
                    ids.as_py() + end_bytes
                    for ids in broadcast_encoder.value.encode(batch["text"][chunk])
                )
                pieces = (
                    (
                        row_index,
                        start,
                        ids[start * bytes_per_id : (start + max_length) * bytes_per_id],
                    )
                    for row_index, ids in enumerate(encoded, start=chunk.start)
                    for start in range(0, len(ids) // bytes_per_id, max_length)
                )
                row_indices, starts, ids = map(list, zip(*pieces))
                yield pa.record_batch(
                    {
                        "id": batch["id"].take(row_indices),
                        "piece": (np.array(starts) // max_length).astype(np.int32),
                        "start": starts,
                        "length": [len(piece) // bytes_per_id for piece in ids],
                        "ids": ids,
                    }
                )

    texts_df = docs.select(
        col(id_col).alias("id"), sanitize_text(text_col).alias("text")
    )
    schema = StructType([texts_df.schema["id"], *StructType.fromDDL(_PIECE_SCHEMA)])
    return texts_df.mapInArrow(tokenize_partition, schema).withColumnRenamed(
        "id", id_col
    )
