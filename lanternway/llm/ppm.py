"""Score texts using prediction by partial matching (PPM; Cleary and Witten, 1984; Moffat, 1990).

The model is a trie of byte contexts, most recent byte first, with next-byte counts at each node. A
byte is predicted from its longest context. If it was never seen in that context, the model applies
an escape probability, excludes the bytes that were seen, and backs off to the next shorter context.

Counts come from all training texts. The trie is distributed: each level is a DataFrame joined to
its parent level. A node has at most 256 next bytes and 256 children, so there are no hot keys.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, expr, lit, log10, when

from lanternway.functions.sql import with_sql_columns, to_named_columns
from lanternway.llm.batches import to_bytes_list, sanitize_text
from lanternway.llm.unit_prices import (
    BROADCAST_BYTES,
    LogProbTable,
    UnitTokenizer,
    count_units,
    sum_log_probs,
)
from lanternway.operators.fetch import collect_aggregates
from lanternway.operators.reuse import materialize

# This byte never occurs in UTF-8. It marks the end of each text and pads the context before its start.
BOUNDARY_BYTE = b"\xff"
ALPHABET_SIZE = 256
NGRAM_BATCH_SIZE = 2**20
SMOOTHING_ALPHA = 0.1


def compute_ppm_scores(
    docs: DataFrame,
    *,
    training: Column | None = None,
    id_col: str = "doc_id",
    text_col: str = "text",
    order: int = 4,
    broadcast_bytes: int = BROADCAST_BYTES,
) -> DataFrame:
    """Train a PPM model on the rows where `training` is true (default: all) and score every row.

    Returns one row per input row: the id, `training`, `score` (log10 probability of the text's
    UTF-8 bytes and end marker), `code_bits` and `bits_per_byte`. As a baseline, `base_score` is the
    log10 probability under a smoothed word unigram model, returned with the text's `n_tokens` and
    `n_known` tokens and the corpus's `train_tokens`. `broadcast_bytes` only affects performance.

    Null text is treated as empty, so only its end marker is scored. Long texts are not truncated.
    A null `training` value is treated as false. Ids are passed through, and duplicate rows are each
    counted and scored. Without training rows, all bytes are equally likely. Empty input returns no
    rows, and other columns are ignored.
    """
    if not 2 <= order <= 6:
        raise ValueError("the order must be from 2 to 6")
    is_training = lit(True) if training is None else coalesce(training, lit(False))
    corpus = docs.select(
        col(id_col).alias("id"),
        is_training.alias("training"),
        sanitize_text(text_col).alias("text"),
    )
    word_log_probs, train_tokens = compute_word_log_probs(corpus)
    log_prob_tables = {
        "words": word_log_probs,
        "grams": compute_byte_log_probs(corpus, order),
    }
    return sum_log_probs(corpus, log_prob_tables, broadcast_bytes).select(
        col("id").alias(id_col),
        "training",
        *to_named_columns(
            score="grams.log_prob",
            code_bits="-grams.log_prob * log2(10)",
            bits_per_byte="-grams.log_prob * log2(10) / grams.n_units",
            base_score="words.log_prob",
            n_tokens="words.n_units",
            n_known="words.n_known",
            train_tokens=f"{train_tokens}L",
        ),
    )


def compute_word_log_probs(corpus: DataFrame) -> tuple[LogProbTable, int]:
    """Return an additively smoothed word unigram model and its training token count."""
    tokenizer = UnitTokenizer("STRING", _words)
    counts_df = count_units(corpus, tokenizer)
    n_tokens, vocab_size = collect_aggregates(
        counts_df, "coalesce(sum(trained), 0)", "count_if(trained > 0)"
    )
    probability = (col("trained") + SMOOTHING_ALPHA) / (
        n_tokens + SMOOTHING_ALPHA * (vocab_size + 1)
    )
    return (
        LogProbTable(tokenizer, counts_df.withColumn("log_prob", log10(probability))),
        n_tokens,
    )


def _words(texts: pa.Array) -> Iterator[tuple[np.ndarray, pa.Array]]:
    """Split into ASCII-lowercased words plus an end token, uppercase so it can't collide with a word."""
    lowercased = pc.ascii_lower(texts.cast(pa.string()))
    terminated = pc.ascii_ltrim_whitespace(
        pc.binary_join_element_wise(lowercased, "E", " ")
    )
    words = pc.ascii_split_whitespace(terminated)
    yield pc.list_parent_indices(words).to_numpy(), words.flatten()


def compute_byte_log_probs(corpus: DataFrame, order: int) -> LogProbTable:
    """Compute the log10 probability of each byte in the corpus given the preceding `order` bytes."""
    tokenizer = UnitTokenizer("BIGINT", partial(_encode_ngrams, order))
    level_df = _build_trie_level(count_units(corpus, tokenizer), order)
    log_prob = _log_prob("trained", "total", "kinds", "escaped")
    log_probs_df = level_df.selectExpr(
        "unit", "seen", "trained", f"{log_prob} AS log_prob"
    )
    return LogProbTable(tokenizer, materialize(log_probs_df))


def _encode_ngrams(
    order: int, texts: pa.Array
) -> Iterator[tuple[np.ndarray, pa.Array]]:
    """Pack each byte or end marker with its context into an integer, newest byte most significant."""
    stream = (
        BOUNDARY_BYTE * 7
        + (BOUNDARY_BYTE * (order + 1)).join(to_bytes_list(texts))
        + BOUNDARY_BYTE
    )
    byte_windows = np.ndarray(len(stream) - 7, "<u8", stream, strides=(1,))
    end_offsets = np.cumsum(pc.binary_length(texts).to_numpy() + 1)
    for start in range(0, end_offsets[-1], NGRAM_BATCH_SIZE):
        stop = min(start + NGRAM_BATCH_SIZE, end_offsets[-1])
        row_indices = np.repeat(
            np.arange(len(texts)), np.diff(end_offsets.clip(start, stop), prepend=start)
        )
        ngrams = byte_windows[np.arange(start, stop) + order * row_indices] >> 8 * (
            7 - order
        )
        yield row_indices, pa.array(ngrams.view(np.int64))


def _build_trie_level(counts_df: DataFrame, depth: int) -> DataFrame:
    """Add trie node statistics to each n-gram with `depth` bytes of context.

    `total` and `kinds` are the total and distinct counts of the bytes seen after the context. For
    an unseen byte, `escaped` is its log10 probability in the shorter contexts after excluding the
    seen bytes.
    """
    context_window = Window.partitionBy(expr(f"unit % {ALPHABET_SIZE**depth}"))
    is_observed = col("trained") > 0
    node_stats = {
        "total": F.sum("trained").over(context_window),
        "kinds": count_if(is_observed).over(context_window),
    }
    if depth == 0:
        return with_sql_columns(
            counts_df.withColumns(node_stats),
            escaped=f"-log10({ALPHABET_SIZE} - kinds)",
        )

    keyed_df = with_sql_columns(counts_df, shorter="unit >> 8")
    parent_counts_df = keyed_df.groupBy(*to_named_columns(unit="shorter")).agg(
        *to_named_columns(trained="sum(trained)")
    )
    parents_df = _build_trie_level(parent_counts_df, depth - 1).selectExpr(
        "unit AS shorter", "struct(*) AS parent"
    )
    excluded_count = F.sum(when(is_observed, col("parent.trained")).otherwise(0)).over(
        context_window
    )
    level_df = keyed_df.join(parents_df, "shorter", "left").withColumns(
        node_stats | {"excluded": excluded_count}
    )
    backoff_log_prob = _log_prob(
        "parent.trained",
        "(parent.total - excluded)",
        "(parent.kinds - kinds)",
        "parent.escaped",
    )
    escaped_sql = f"IF(trained = 0, {backoff_log_prob}, NULL) AS escaped"
    return level_df.selectExpr(*counts_df.columns, *node_stats, escaped_sql)


def _log_prob(count: str, total: str, n_distinct: str, backoff_log_prob: str) -> str:
    """Build the log10 probability SQL for escape method C (escape count = distinct bytes at the node)."""
    return f"""CASE WHEN {count} > 0 THEN log10({count} / ({total} + {n_distinct}))
        WHEN {n_distinct} > 0 THEN log10({n_distinct} / ({total} + {n_distinct})) + {backoff_log_prob}
        ELSE {backoff_log_prob} END"""
