"""Count corpus units, such as words or byte n-grams, and sum their log probabilities per text.

A language model is represented as a table mapping each distinct unit to a log probability. The table
grows with the corpus, so it stays distributed. Frequent units are broadcast, up to a size limit, and
the rest are joined. This keeps hot keys out of the join while still scoring every unit.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, monotonically_increasing_id

from lanternway.functions.sql import with_sql_columns, to_named_columns, struct_of
from lanternway.llm.batches import to_list_array, chunk_by_size, map_text_batches
from lanternway.operators.fetch import collect_small
from lanternway.operators.reuse import materialize

BROADCAST_BYTES = 16 * 2**20
CHUNK_BYTES = 2 * 2**20
MAX_BUFFERED_COUNTS = 500_000
# Rarer units seldom occur in a chunk, so joining them is cheaper than probing every chunk for them.
MIN_BROADCAST_FREQUENCY = 2.0**-23


@dataclass(frozen=True)
class UnitTokenizer:
    """Splits texts into units. `cut` yields `(row indices, units)` arrays in input order."""

    sql_type: str
    cut: Callable[[pa.Array], Iterator[tuple[np.ndarray, pa.Array]]]


@dataclass(frozen=True)
class LogProbTable:
    """A language model whose `table` has one `(unit, seen, trained, log_prob)` row per corpus unit."""

    units: UnitTokenizer
    table: DataFrame


def count_units(corpus: DataFrame, tokenizer: UnitTokenizer) -> DataFrame:
    """Count units in `(text, training)` rows, overall (`seen`) and in training rows (`trained`)."""
    partial_counts = corpus.select("text", "training").mapInArrow(
        partial(_count_partition_units, tokenizer.cut),
        f"unit {tokenizer.sql_type}, seen BIGINT, trained BIGINT",
    )
    agg_exprs = to_named_columns(seen="sum(seen)", trained="sum(trained)")
    return materialize(partial_counts.groupBy("unit").agg(*agg_exprs))


def _count_partition_units(
    cut: Callable, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    buffer: list[pa.RecordBatch] = []
    for batch in batches:
        for chunk in chunk_by_size(pc.binary_length(batch["text"]), CHUNK_BYTES):
            is_training = batch["training"][chunk].to_numpy(zero_copy_only=False)
            for row_indices, units in cut(batch["text"][chunk]):
                buffer.append(_aggregate_counts(units, None, is_training[row_indices]))
                if sum(map(len, buffer)) > MAX_BUFFERED_COUNTS:
                    buffer = [_aggregate_counts(*pa.concat_batches(buffer).columns)]
                    if len(buffer[0]) > MAX_BUFFERED_COUNTS // 2:
                        yield buffer.pop()
    yield from buffer


def _aggregate_counts(
    units: pa.Array, total_counts: pa.Array | None, train_counts: pa.Array
) -> pa.RecordBatch:
    """Sum the counts by unit. If `total_counts` is None, each element counts as one occurrence."""
    dict_encoded = units.dictionary_encode()
    codes = dict_encoded.indices.to_numpy().astype(np.intp)
    total_counts, train_counts = (
        np.bincount(codes, counts).astype(np.int64)
        for counts in (total_counts, train_counts)
    )
    return pa.record_batch(
        {"unit": dict_encoded.dictionary, "seen": total_counts, "trained": train_counts}
    )


def sum_log_probs(
    corpus: DataFrame,
    models: dict[str, LogProbTable],
    broadcast_bytes: int = BROADCAST_BYTES,
) -> DataFrame:
    """Replace `text` with one `(n_units, n_known, log_prob)` struct column per key of `models`."""
    lookups = {
        name: (model.units.cut, _collect_frequent_units(model.table, broadcast_bytes))
        for name, model in models.items()
    }

    def score_batch(texts: pa.Array) -> pa.Array:
        scores = [
            _score_frequent_units(texts, cut, frequent_units)
            for cut, frequent_units in lookups.values()
        ]
        return pa.StructArray.from_arrays(scores, list(lookups))

    return_schema = ", ".join(
        f"""{name} STRUCT<n_units: BIGINT, n_known: BIGINT, log_prob: DOUBLE,
            rare: ARRAY<STRUCT<unit: {model.units.sql_type}, times: BIGINT>>>"""
        for name, model in models.items()
    )
    partial_sums_df = corpus.withColumn(
        "_sums", map_text_batches("text", score_batch, return_schema, CHUNK_BYTES)
    )
    # Checkpoint the row ids so that a task retry cannot assign different ones.
    partial_sums_df = materialize(
        partial_sums_df.drop("text").withColumn("_row", monotonically_increasing_id())
    )

    totals_df = partial_sums_df
    for name, model in models.items():
        rare_units_df = partial_sums_df.selectExpr("_row", f"inline(_sums.{name}.rare)")
        rare_scores_df = rare_units_df.join(model.table.hint("merge"), "unit")
        rare_sums_df = rare_scores_df.groupBy("_row").agg(
            *to_named_columns(
                _known="sum(IF(trained > 0, times, 0))",
                _log_prob="sum(times * log_prob)",
            )
        )
        total_struct = struct_of(
            n_units=f"_sums.{name}.n_units",
            n_known=f"_sums.{name}.n_known + coalesce(_known, 0)",
            log_prob=f"_sums.{name}.log_prob + coalesce(_log_prob, 0)",
        )
        totals_df = with_sql_columns(
            totals_df.join(rare_sums_df, "_row", "left"), **{name: total_struct}
        )
        totals_df = totals_df.drop("_known", "_log_prob")
    return totals_df.drop("_row", "_sums")


def _collect_frequent_units(
    log_probs_df: DataFrame, broadcast_bytes: int
) -> pa.RecordBatch:
    """Collect frequent units' log probabilities, taking the top frequency bands that fit the limit."""
    banded_df = with_sql_columns(log_probs_df, band="floor(4 * log2(seen))")
    band_stats_df = banded_df.groupBy("band").agg(
        *to_named_columns(
            least="min(seen)",
            seen="sum(seen)",
            size="sum(16 + octet_length(string(unit)))",
        )
    )
    bands = sorted(collect_small(band_stats_df, "frequency bands"), reverse=True)
    min_count = MIN_BROADCAST_FREQUENCY * sum(band.seen for band in bands)
    within_limit = np.cumsum([band.size for band in bands]) <= broadcast_bytes
    selected_bands = [
        row.band
        for row, fits in zip(bands, within_limit)
        if fits and row.least >= min_count
    ]
    frequent_df = banded_df.filter(col("band").isin(selected_bands))
    arrow_table = frequent_df.selectExpr(
        "unit", "trained = 0 AS unknown", "log_prob"
    ).toArrow()
    return pa.record_batch(
        [column.combine_chunks() for column in arrow_table], arrow_table.column_names
    )


def _score_frequent_units(
    texts: pa.Array, cut: Callable, frequent_units: pa.RecordBatch
) -> pa.StructArray:
    """Return each text's partial sums over frequent units, plus its rare units and their counts."""
    sum_per_text = partial(np.bincount, minlength=len(texts))
    n_units, n_known, n_rare = np.zeros((3, len(texts)), np.int64)
    log_prob, rare_batches = np.zeros(len(texts)), []
    for row_indices, units in cut(texts):
        dict_encoded = units.dictionary_encode()
        codes = dict_encoded.indices.to_numpy().astype(np.intp)
        distinct_units = dict_encoded.dictionary
        # Build the hash table on the smaller side (this chunk's units) and probe with frequent units.
        frequent_codes = pc.index_in(frequent_units["unit"], distinct_units)
        matched = frequent_units.filter(frequent_codes.is_valid())
        matched_codes = frequent_codes.drop_null().to_numpy()
        unit_log_probs, (is_rare, is_unknown) = np.zeros(len(distinct_units)), np.ones(
            (2, len(distinct_units)), bool
        )
        (
            unit_log_probs[matched_codes],
            is_rare[matched_codes],
            is_unknown[matched_codes],
        ) = (matched["log_prob"], False, matched["unknown"])
        units_per_text = np.diff(np.searchsorted(row_indices, range(len(texts) + 1)))
        n_units += units_per_text
        n_known += units_per_text - sum_per_text(row_indices[is_unknown[codes]])
        log_prob += sum_per_text(row_indices, unit_log_probs[codes])
        rare_indices = np.flatnonzero(is_rare[codes])
        pair_keys, counts = np.unique(
            row_indices[rare_indices] * len(distinct_units) + codes[rare_indices],
            return_counts=True,
        )
        n_rare += sum_per_text(pair_keys // len(distinct_units))
        rare_columns = [distinct_units.take(pair_keys % len(distinct_units)), counts]
        rare_batches.append(pa.StructArray.from_arrays(rare_columns, ["unit", "times"]))
    return pa.StructArray.from_arrays(
        [
            n_units,
            n_known,
            log_prob,
            to_list_array(pa.concat_arrays(rare_batches), n_rare),
        ],
        ["n_units", "n_known", "log_prob", "rare"],
    )
