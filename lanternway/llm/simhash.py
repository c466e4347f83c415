"""Near-duplicate text detection using SimHash fingerprints (Charikar, 2002)."""

from itertools import islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from lanternway.llm.batches import to_bytes_list, map_text_batches
from lanternway.llm.grouping import with_component_ids
from lanternway.llm.vantage import find_hamming_edges
from lanternway.operators.joins import adaptive_skew_join
from lanternway.operators.reuse import materialize

HASH_SEED = 42
SHINGLE_BATCH_SIZE = 65_535


def cluster_by_simhash(
    docs: DataFrame,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
    shingle_words: int = 4,
    max_distance: int = 4,
    shards: int | None = None,
) -> DataFrame:
    """Cluster documents into connected components by the Hamming distance of their fingerprints.

    Returns one row per input row: the id, `fingerprint` (16 hex digits), `component_id` (the
    component's minimum id) and `kept` (whether the row has that id). The search is exact: every
    pair within `max_distance` bits is linked. Fingerprints are deduplicated first, so exact
    duplicates add no search cost.

    Null, empty and blank texts have fingerprint zero and are clustered normally. Long texts are not
    truncated. Ids may be of any orderable type. Duplicate rows get identical results; a row with a
    null id is clustered but never kept. Empty input returns no rows, and other columns are ignored.
    """
    if shingle_words < 1 or not 0 <= max_distance <= 64:
        raise ValueError(
            "a shingle needs a word, and the distance must be from 0 to 64 bits"
        )
    fingerprint = simhash_column(text_col, shingle_words)
    fingerprints_df = materialize(
        docs.select(col(id_col).alias("id"), fingerprint.alias("node"))
    )
    nodes_df = materialize(fingerprints_df.groupBy("node").agg(F.min("id").alias("id")))
    components_df = with_component_ids(
        nodes_df, find_hamming_edges(nodes_df, max_distance, shards)
    )
    return adaptive_skew_join(
        fingerprints_df, components_df.drop("id"), ["node"]
    ).select(
        col("id").alias(id_col),
        expr("lower(lpad(hex(node), 16, '0')) AS fingerprint"),
        "component_id",
        expr("coalesce(id = component_id, false) AS kept"),
    )


def simhash_column(text_col: str, shingle_words: int = 4) -> Column:
    """Return each text's SimHash as a long: the bits set in over half of its XXH64 shingle hashes.

    ASCII letters are lowercased and words are split on ASCII whitespace. A text with fewer than
    `shingle_words` words is treated as a single shingle.
    """

    def hash_batch(texts: pa.Array) -> pa.Array:
        return pa.array(
            [_compute_simhash(text, shingle_words) for text in to_bytes_list(texts)],
            pa.int64(),
        )

    return map_text_batches(text_col, hash_batch, "BIGINT")


def _compute_simhash(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    if not words:
        return 0
    shingle_size = min(shingle_words, len(words))
    n_shingles = len(words) - shingle_size + 1
    shingles = map(
        b" ".join, zip(*(islice(words, offset, None) for offset in range(shingle_size)))
    )
    hashes = map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED))
    bit_counts = np.zeros(64, np.int64)
    for batch_start in range(0, n_shingles, SHINGLE_BATCH_SIZE):
        batch_hashes = np.fromiter(
            hashes, np.uint64, min(SHINGLE_BATCH_SIZE, n_shingles - batch_start)
        )
        bit_counts += (
            np.unpackbits(batch_hashes.view(np.uint8))
            .reshape(-1, 64)
            .sum(axis=0, dtype=np.uint16)
        )
    return int(np.packbits(2 * bit_counts > n_shingles).view(np.int64)[0])
