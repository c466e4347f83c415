"""Mine frequent phrases with exact counts, using sampling and a negative border (Toivonen, 1996).

1. Phrases that are frequent in a sample, at a lowered threshold, become candidates.
2. A full pass counts the candidates and their negative border: all single words, and the phrases
   whose prefix (without the last word) and suffix (without the first word) are both candidates.
3. A border phrase that turns out to be frequent was missed by the sample, so longer phrases that
   contain it may be frequent too. It is added to the candidates and the new border is counted,
   repeating until there are no more misses.

Every frequent phrase that the first pass did not count contains one of that pass's misses. The
corpus is therefore scanned only once more, to select the few clauses that contain a miss, and all
expansions run on that subset.

Candidates are broadcast as a fixed-size Bloom filter, never as a list. A false positive is just an
extra candidate: it adds some work but cannot change a count.
"""

import logging
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from lanternway.functions.sql import with_sql_columns, to_named_columns
from lanternway.llm.batches import to_bytes_list, chunk_by_size
from lanternway.operators.parallelism import get_shuffle_partitions
from lanternway.operators.reuse import materialize

log = logging.getLogger(__name__)

# Phrases never span these delimiters.
CLAUSE_DELIMITERS = b".,;:!?\n\x0b\x0c\r"
CHUNK_BYTES = 2 * 2**20
SUMMED_BYTES = 128 * 2**20

_NORMALIZATION_TABLE = bytes.maketrans(
    CLAUSE_DELIMITERS, b"." * len(CLAUSE_DELIMITERS)
).lower()
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
# A key's high bits select a 64-bit filter cell; three groups of low bits each select a bit in it.
_BIT_SHIFTS = (0, 6, 12)
_SEGMENT_CELLS = 2**14
_COUNT_KEY = ["scope", "phrase", "on_border"]

Batches = Iterator[pa.RecordBatch]


@dataclass(frozen=True)
class SamplingConfig:
    """Settings for candidate generation. They affect the cost of each pass, but never the result.

    The candidate threshold is `slack` times the expected count of a minimally frequent phrase in a
    `fraction` of the texts. The Bloom filter has 2^`filter_bits` cells of 8 bytes, and keeps a low
    false positive rate up to about eight candidates per cell.
    """

    fraction: float = 0.125
    slack: float = 0.6
    filter_bits: int = 21
    seed: int = 0

    def __post_init__(self) -> None:
        if not (0 <= self.fraction <= 1 and 1 <= self.filter_bits <= 26):
            raise ValueError(
                "the fraction must be from 0 to 1, and filter_bits from 1 to 26"
            )


def frequent_phrases(
    texts_df: DataFrame,
    min_count: int,
    max_words: int,
    sampling: SamplingConfig = SamplingConfig(),
) -> DataFrame:
    """Return `(scope, phrase, times)` for phrases occurring at least `min_count` times in a scope.

    `texts_df` must have non-null `(scope, text)` columns. The count of the empty phrase is the
    total number of words in its scope.
    """
    broadcast = texts_df.sparkSession.sparkContext.broadcast
    sample_min_count = max(1, int(min_count * sampling.fraction * sampling.slack))
    sample_df = texts_df.sample(fraction=float(sampling.fraction), seed=sampling.seed)
    proposed = broadcast(
        _build_bloom_filter(
            sample_df, sample_min_count, max_words - 1, sampling.filter_bits
        )
    )
    frequent_df = new_frequent_df = _count_candidates(
        texts_df, None, proposed, min_count, max_words
    )

    for expansion in range(1, max_words):
        misses_df = new_frequent_df.filter("on_border").selectExpr(
            "scope", "phrase AS text"
        )
        if misses_df.isEmpty():
            break
        log.info("the negative border holds frequent phrases; expansion %d", expansion)
        misses_filter = _build_bloom_filter(
            misses_df, 1, max_words - 1, sampling.filter_bits
        )
        earlier = proposed
        proposed = broadcast(proposed.value | misses_filter)
        if expansion == 1:
            filter_clauses = partial(
                _filter_candidate_clauses,
                earlier=earlier,
                proposed=proposed,
                max_words=max_words,
            )
            texts_df = materialize(
                texts_df.mapInArrow(filter_clauses, "scope STRING, text STRING")
            )
        new_frequent_df = _count_candidates(
            texts_df, earlier, proposed, min_count, max_words
        )
        frequent_df = frequent_df.union(new_frequent_df)
    return frequent_df.select("scope", "phrase", "times")


class _ClauseBatch:
    """A batch of clauses flattened into one array of words. Each list holds one array per phrase
    length, starting at one word, with an entry for every possible start position."""

    def __init__(self, scopes: pa.DictionaryArray, clauses: pa.Array, max_words: int):
        self.scopes, self.clauses = scopes, clauses
        word_lists = pc.ascii_split_whitespace(clauses)
        is_word = pc.not_equal(word_lists.flatten(), "")
        self.clause = word_lists.value_parent_indices().filter(is_word).to_numpy()
        self.words = word_lists.flatten().filter(is_word).dictionary_encode()
        self.scope = scopes.indices.to_numpy()[self.clause]
        self.goes_on = self.clause[:-1] == self.clause[1:]

        self.of_scope = key = _hash_values(scopes)[self.clause]
        self.keys, word_hashes = [], _hash_values(self.words)
        for offset in range(max_words):
            last_word_hashes = word_hashes[offset:]
            key = (key[: len(last_word_hashes)] + last_word_hashes) * _HASH_MULTIPLIER
            key ^= key >> 32
            self.keys.append(key)

    def covered(
        self, cells: np.ndarray | None
    ) -> tuple[list[np.ndarray], list[np.ndarray]]:
        """Return start-position masks for candidates plus their border, and for candidates only.

        If `cells` is None, every phrase is a candidate.
        """
        covered_masks = [np.ones(len(self.words), bool)]
        candidate_masks = []
        for keys in self.keys[:-1]:
            is_candidate = covered_masks[-1].copy()
            if cells is not None:
                is_candidate[is_candidate] = _bloom_might_contain(
                    cells, keys[is_candidate]
                )
            candidate_masks.append(is_candidate)
            covered_masks.append(
                is_candidate[:-1]
                & is_candidate[1:]
                & self.goes_on[: len(is_candidate[1:])]
            )
        # Maximum-length phrases are never extended, so they are never treated as border misses.
        return covered_masks, [*candidate_masks, covered_masks[-1]]

    def counts(
        self, length: int, wanted: np.ndarray, proposed: np.ndarray, n_partitions: int
    ) -> pa.Table:
        """Count the `wanted` phrases of `length` words. Most occur only once or twice per batch,
        so phrases with the same count and target partition share one period-delimited row.
        """
        starts = np.flatnonzero(wanted)
        word_codes = self.words.indices.to_numpy()
        word_cols = {f"word{i}": word_codes[starts + i] for i in range(length)}
        partition_ids = np.int32(
            (self.keys[length - 1] if length else self.of_scope)[starts] % n_partitions
        )
        group_cols = {
            "scope": self.scope[starts],
            "task": partition_ids,
            "on_border": ~proposed[starts],
        }
        phrase_counts = _count_by_columns(**group_cols, **word_cols)
        decoded_words = [
            self.words.dictionary.take(phrase_counts[name]) for name in word_cols
        ]
        phrases = pc.binary_join_element_wise(
            *decoded_words or [pa.repeat("", len(phrase_counts))], " "
        )
        phrase_counts = phrase_counts.append_column("phrase", phrases)
        grouped = phrase_counts.group_by(
            [*group_cols, "times"], use_threads=False
        ).aggregate([("phrase", "list")])
        return pa.table(
            {
                "scope": self.scopes.dictionary.take(grouped["scope"]),
                **{name: grouped[name] for name in ("task", "on_border", "times")},
                "phrases": pc.binary_join(grouped["phrase_list"], "."),
            }
        )


def _read_clauses(batches: Batches, max_words: int) -> Iterator[_ClauseBatch]:
    """Yield lowercased clauses in batches of bounded size, even for a single long text."""
    for batch in batches:
        for text_chunk in chunk_by_size(pc.binary_length(batch["text"]), CHUNK_BYTES):
            texts = [
                text.translate(_NORMALIZATION_TABLE)
                for text in to_bytes_list(batch["text"][text_chunk])
            ]
            clause_lists = pc.split_pattern(
                pa.array(texts, pa.binary()).view(pa.string()), "."
            )
            scopes = (
                batch["scope"][text_chunk]
                .dictionary_encode()
                .take(clause_lists.value_parent_indices())
            )
            clauses = clause_lists.flatten()
            for clause_chunk in chunk_by_size(
                pc.binary_length(clauses), 2 * CHUNK_BYTES
            ):
                yield _ClauseBatch(
                    scopes[clause_chunk], clauses[clause_chunk], max_words
                )


def _hash_values(values: pa.DictionaryArray) -> np.ndarray:
    dictionary_hashes = map(xxhash.xxh3_64_intdigest, to_bytes_list(values.dictionary))
    return np.fromiter(dictionary_hashes, np.uint64)[values.indices.to_numpy()]


def _count_by_columns(**columns: np.ndarray) -> pa.Table:
    grouped = pa.table(columns).group_by(list(columns), use_threads=False)
    return grouped.aggregate([([], "count_all")]).rename_columns({"count_all": "times"})


def _bloom_might_contain(cells: np.ndarray, keys: np.ndarray) -> np.ndarray:
    cell = cells[(keys >> 65 - len(cells).bit_length()).view(np.int64)]
    return (
        np.bitwise_and.reduce([cell >> (keys >> shift & 63) for shift in _BIT_SHIFTS])
        & 1
        == 1
    )


def _build_bloom_filter(
    texts_df: DataFrame, min_count: int, max_words: int, bits: int
) -> np.ndarray:
    """Return the cells of a Bloom filter of the phrases that occur at least `min_count` times."""

    def count_keys(batches: Batches) -> Batches:
        for clause_batch in _read_clauses(batches, max_words):
            for keys, is_phrase in zip(
                clause_batch.keys, clause_batch.covered(None)[0]
            ):
                yield from _count_by_columns(
                    key=keys[is_phrase].view(np.int64)
                ).to_batches()

    def serialize_segment(nonzero_cells: pa.Table) -> pa.Table:
        cells = np.zeros(_SEGMENT_CELLS, np.int64)
        cells[nonzero_cells["cell"].to_numpy() % _SEGMENT_CELLS] = nonzero_cells["bits"]
        return pa.table(
            {"segment": nonzero_cells["segment"][:1], "cells": [cells.tobytes()]}
        )

    by_key = texts_df.mapInArrow(count_keys, "key BIGINT, times BIGINT").groupBy("key")
    frequent_keys_df = by_key.agg(*to_named_columns(times="sum(times)")).filter(
        col("times") >= min_count
    )
    bitmask_sql = " | ".join(
        f"shiftleft(1L, int(key >> {shift} & 63))" for shift in _BIT_SHIFTS
    )
    cells_df = frequent_keys_df.groupBy(
        *to_named_columns(cell=f"key >>> {64 - bits}")
    ).agg(*to_named_columns(bits=f"bit_or({bitmask_sql})"))
    by_segment = with_sql_columns(
        cells_df, segment=f"cell DIV {_SEGMENT_CELLS}"
    ).groupBy("segment")
    segments = by_segment.applyInArrow(
        serialize_segment, "segment BIGINT, cells BINARY"
    ).toArrow()

    cells = np.zeros((-(-(2**bits) // _SEGMENT_CELLS), _SEGMENT_CELLS), np.uint64)
    for segment_id, segment_bytes in zip(*segments.to_pydict().values()):
        cells[segment_id] = np.frombuffer(segment_bytes, np.uint64)
    return cells.ravel()[: 2**bits]


def _count_candidates(
    texts_df: DataFrame,
    earlier: Broadcast | None,
    proposed: Broadcast,
    min_count: int,
    max_words: int,
) -> DataFrame:
    """Return the frequent candidates and border phrases, excluding those covered by `earlier`."""
    n_partitions = get_shuffle_partitions(texts_df)

    def count_covered(batches: Batches) -> Batches:
        for clause_batch in _read_clauses(batches, max_words):
            count_masks, candidate_masks = clause_batch.covered(proposed.value)
            if earlier is None:
                yield from clause_batch.counts(
                    0, count_masks[0], count_masks[0], n_partitions
                ).to_batches()
            else:
                previous_masks, _ = clause_batch.covered(earlier.value)
                count_masks = [
                    current & ~previous
                    for current, previous in zip(count_masks, previous_masks)
                ]
            for length, masks in enumerate(zip(count_masks, candidate_masks), start=1):
                yield from clause_batch.counts(
                    length, *masks, n_partitions
                ).to_batches()

    schema = "scope STRING, task INT, on_border BOOLEAN, times BIGINT, phrases STRING"
    partial_counts_df = texts_df.mapInArrow(count_covered, schema).repartitionById(
        n_partitions, "task"
    )
    merged_counts_df = partial_counts_df.mapInArrow(
        partial(_merge_partial_counts, min_count=min_count, max_bytes=SUMMED_BYTES),
        "scope STRING, phrase STRING, on_border BOOLEAN, times BIGINT",
    )
    by_phrase = merged_counts_df.groupBy(*_COUNT_KEY)
    return materialize(
        by_phrase.agg(*to_named_columns(times="sum(times)")).filter(
            col("times") >= min_count
        )
    )


def _merge_partial_counts(batches: Batches, min_count: int, max_bytes: int) -> Batches:
    """Sum a partition's partial counts and drop infrequent phrases, which are the majority.

    Dropping them is safe because all counts for a phrase are in the same partition. If the counts
    exceed `max_bytes`, nothing is dropped and partial sums are emitted for Spark to aggregate.
    """
    buffer, buffered_bytes = [], 0

    def flush(threshold: int) -> Batches:
        grouped = pa.concat_tables(buffer).group_by(_COUNT_KEY, use_threads=False)
        sums = grouped.aggregate([("times", "sum")]).rename_columns(
            {"times_sum": "times"}
        )
        buffer.clear()
        yield from sums.filter(pc.greater_equal(sums["times"], threshold)).to_batches()

    for batch in batches:
        phrases = pc.split_pattern(batch["phrases"], ".")
        exploded = batch.drop_columns(["task", "phrases"]).take(
            phrases.value_parent_indices()
        )
        buffer.append(pa.table(exploded.append_column("phrase", phrases.flatten())))
        if (buffered_bytes := buffered_bytes + buffer[-1].nbytes) > max_bytes:
            buffered_bytes, min_count = 0, 1
            yield from flush(min_count)
    if buffer:
        yield from flush(min_count)


def _filter_candidate_clauses(
    batches: Batches, earlier: Broadcast, proposed: Broadcast, max_words: int
) -> Batches:
    """Yield the clauses containing a candidate that is in `proposed` but not in `earlier`."""
    for clause_batch in _read_clauses(batches, max_words):
        has_new_candidate = np.zeros(len(clause_batch.clauses), bool)
        for current, previous in zip(
            *(
                clause_batch.covered(bloom_filter.value)[1]
                for bloom_filter in (proposed, earlier)
            )
        ):
            has_new_candidate[
                clause_batch.clause[np.flatnonzero(current & ~previous)]
            ] = True
        scopes = clause_batch.scopes.filter(has_new_candidate).dictionary_decode()
        yield pa.record_batch(
            {"scope": scopes, "text": clause_batch.clauses.filter(has_new_candidate)}
        )
