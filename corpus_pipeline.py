"""Corpus pipeline that turns raw documents into a tokenized training mix.

Every stage takes `(spark, docs, sf_dir)`. All but the last return the `documents` schema. Each
stage's output is written as Parquet to the shared directory and read back, so losing an executor
recomputes at most part of one stage.
"""

import logging
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, expr, struct, xxhash64

from lanternway.llm.batches import repartition_small_table
from lanternway.llm.language import (
    identify_languages,
    primary_language_subtag,
    train_text_model,
)
from lanternway.llm.mixing import (
    summarize_mix,
    build_pfair_schedule,
    compute_target_weights,
)
from lanternway.llm.ordering import sort_by_position, with_positions
from lanternway.llm.pieces import encode_pieces
from lanternway.llm.pii import mask_pii, train_default_tagger
from lanternway.llm.queries import SOURCE_PROPORTIONS, piece_model, read_table
from lanternway.llm.simhash import cluster_by_simhash
from lanternway.operators.fetch import collect_aggregates
from lanternway.operators.joins import SkewSafeLookup, lookup_join
from lanternway.operators.reuse import materialize
from lanternway.session import new_scratch_location

log = logging.getLogger(__name__)

DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def keep_known_languages(
    spark: SparkSession,
    docs: DataFrame,
    sf_dir: str,
    wanted: Sequence[str] | None = None,
) -> DataFrame:
    """Keep documents confidently identified as a `wanted` language, and correct `lang`.

    The model is trained on the labelled corpus in `sf_dir`, and all of its languages are accepted
    by default. If the corpus has no language labels, all documents are kept.

    Null and empty texts are dropped, and long texts are not truncated. A missing or mismatched
    `lang` is replaced with the detected language. Duplicate rows are kept or dropped together.
    Empty input returns no rows, and extra columns are dropped.
    """
    keyed_df = _with_row_key(docs)
    model = train_text_model(read_table(spark, sf_dir, "documents"))
    if not model.languages:
        return keyed_df.drop("key")
    labelled_df = keyed_df.withColumn(
        "label", struct("key", primary_language_subtag("lang").alias("lang"))
    )
    predictions_df = identify_languages(
        labelled_df, model, id_col="label", address_col="source", wanted=wanted
    )
    changes_df = predictions_df.filter("NOT (accepted AND language <=> label.lang)")
    changes_df = changes_df.select("label.key", "language", "accepted").dropDuplicates(
        ["key"]
    )
    accepted_df = lookup_join(keyed_df, changes_df, ["key"], "left").filter(
        "coalesce(accepted, true)"
    )
    return accepted_df.withColumn("lang", coalesce("language", "lang")).select(
        *DOCUMENT_COLUMNS
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the lowest id in each SimHash cluster, sorting null ids last.

    Null and empty texts form one cluster, and long texts are not truncated. Identical rows are
    deduplicated. Empty input returns no rows, and extra columns are dropped.
    """
    keyed_df = _with_row_key(docs)
    clusters_df = cluster_by_simhash(
        keyed_df, id_col="key", shingle_words=4, max_distance=4
    )
    duplicates_df = (
        clusters_df.groupBy("key", "kept").count().filter("NOT kept OR count > 1")
    )
    duplicate_lookup = SkewSafeLookup(duplicates_df.drop("count"), "count_if(kept)")
    flagged_df = duplicate_lookup.join(keyed_df, ["key"], "left")
    deduplicated_df = flagged_df.filter("kept IS NULL")
    if duplicate_lookup.summary[0]:
        deduplicated_df = deduplicated_df.unionByName(
            flagged_df.filter("kept").dropDuplicates(["key"])
        )
    return deduplicated_df.select(*DOCUMENT_COLUMNS)


def mask_private_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with placeholders, and recompute `n_chars` for the modified documents.

    All rows are kept, including duplicates. Null and empty texts are unchanged, and long texts are
    scanned in full. Empty input returns no rows, and extra columns are dropped.
    """
    masked_df = mask_pii(docs.select(*DOCUMENT_COLUMNS), train_default_tagger(spark))
    n_chars = expr("IF(n_masked > 0, length(text), n_chars)")
    return masked_df.withColumn("n_chars", n_chars).select(*DOCUMENT_COLUMNS)


def mix_sources(
    spark: SparkSession,
    docs: DataFrame,
    sf_dir: str,
    shares: Mapping[str, float] = SOURCE_PROPORTIONS,
    exponent: float = 0.7,
    until: str | int = "all_placed",
) -> DataFrame:
    """Interleave the sources according to target weights, and return the rows in that order.

    `shares` and `exponent` set the weights, as in `compute_target_weights`. By default every
    document is included, and sources too small for their weight are oversampled; `until` may also
    be 'first_spent' or a row budget. A report of included and excluded documents per source is
    written and its path logged. Only keys are scheduled; the texts are joined back afterwards.

    Null, empty and long texts pass through, and a null source is treated as its own source.
    Identical rows count as one document. Empty input returns no rows, and extra columns are dropped.
    """
    keyed_df = _with_row_key(docs)
    keys_df = materialize(keyed_df.select("key", "source").distinct())
    weights = compute_target_weights(keys_df, shares, exponent=exponent)
    schedule_df = materialize(
        build_pfair_schedule(keys_df, weights, id_col="key", until=until)
    )
    summarize_mix(schedule_df).write.parquet(
        report_path := new_scratch_location(spark, "mix-report")
    )
    row_count, excluded_count = collect_aggregates(
        schedule_df, "count_if(in_mix)", "count_if(NOT in_mix)"
    )
    log.info(
        "the mix has %d rows and leaves out %d documents; see %s",
        row_count,
        excluded_count,
        report_path,
    )
    positions_df = schedule_df.filter("in_mix").select("key", "position")
    return sort_by_position(
        keyed_df.dropDuplicates(["key"]).join(positions_df, "key"), row_count
    )[DOCUMENT_COLUMNS]


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each row's `position` in the mix, its token `ids`, and whether they round-trip.

    A null or empty text encodes to just the EOS id, and long texts are not truncated. Duplicate
    rows are each encoded. Empty input returns no rows, and extra columns are dropped.
    """
    ordered_df = with_positions(docs.select(*DOCUMENT_COLUMNS))
    return encode_pieces(ordered_df, piece_model(), round_trip=True).selectExpr(
        "doc_id",
        "position",
        "lang",
        "source",
        "ids",
        "bigint(size(ids)) AS n_tokens",
        "decoded = coalesce(text, '') AS lossless",
    )


PIPELINE_STAGES = [
    ("language_id", keep_known_languages),
    ("simhash_dedup", drop_near_duplicates),
    ("pii", mask_private_data),
    ("source_mixing", mix_sources),
    ("sentencepiece", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table in `sf_dir`, and return the final output."""
    scratch_dir = new_scratch_location(spark, "corpus")
    docs = repartition_small_table(read_table(spark, sf_dir, "documents"))
    for name, stage in PIPELINE_STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{scratch_dir}/{name}")
        docs = spark.read.parquet(f"{scratch_dir}/{name}")
    return docs


def _with_row_key(docs: DataFrame) -> DataFrame:
    return docs.select(*DOCUMENT_COLUMNS, _row_key().alias("key"))


def _row_key() -> Column:
    """Build a key that sorts by `doc_id`, with a content hash to distinguish null or duplicate ids."""
    return struct(
        col("doc_id").isNull().alias("unnamed"),
        col("doc_id"),
        xxhash64(*DOCUMENT_COLUMNS).alias("content"),
    )
