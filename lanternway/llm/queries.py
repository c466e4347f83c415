"""Predefined `(spark, data_dir)` jobs that apply each operator to a full corpus table."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, crc32, expr, lit, struct

from lanternway.functions.sql import to_named_columns
from lanternway.llm.batches import repartition_small_table
from lanternway.llm.collocations import find_collocations
from lanternway.llm.impact_search import top_k_by_inner_product
from lanternway.llm.infill import fill_in_middle, restore_texts
from lanternway.llm.language import (
    identify_languages,
    train_text_model,
    extract_text_and_declared_language,
)
from lanternway.llm.mixing import build_pfair_schedule, compute_target_weights
from lanternway.llm.packing import SequenceCapacity, pack_pieces
from lanternway.llm.piece_model import PieceModel, load_piece_model
from lanternway.llm.pieces import encode_pieces
from lanternway.llm.pii import detect_pii, train_default_tagger
from lanternway.llm.pii_patterns import PATTERN_KINDS
from lanternway.llm.pivots import cluster_embeddings
from lanternway.llm.ppm import compute_ppm_scores
from lanternway.llm.quality import compute_quality_scores
from lanternway.llm.simhash import cluster_by_simhash
from lanternway.llm.token_pieces import WordEncoder, tokenize_and_chunk

PIECE_MODEL_FILE = "piece_bpe_32k.model"
WORD_MODEL_FILE = "word_bpe_49k.json"
# Fixed proportions of the data mix. Other sources split the remainder in proportion to their size.
SOURCE_PROPORTIONS = {"src0": 0.25, "src1": 0.10, "src2": 0.08}

NEAREST_VECTORS_SQL = """
WITH whole AS (
    SELECT vec_id, [floor(1024 * value::DOUBLE) FOR value IN embedding] AS vector
    FROM embeddings
    WHERE len([1 FOR value IN embedding IF isfinite(value)]) = len(embedding)
), scored AS (
    SELECT asking.vec_id AS query_id, other.vec_id,
        list_dot_product(asking.vector, other.vector)::BIGINT AS score
    FROM whole AS asking JOIN whole AS other ON asking.vec_id <> other.vec_id
    WHERE asking.vec_id % 100 = 0
)
SELECT query_id,
    row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id)::INT AS rank,
    vec_id, score
FROM scored
QUALIFY rank <= 10
"""

INFILL_EXAMPLES_SQL = """
WITH drawn AS (
    SELECT doc_id, coalesce(text, '') AS whole,
        regexp_extract_all(whole, '[A-Za-z]+|[^A-Za-z]') AS tokens, len(tokens) AS n,
        [('0x' || substr(sha256('1:' || doc_id), start, 8))::BIGINT
            FOR start IN [1, 9, 17, 25]] AS lots
    FROM documents
), cut AS (
    SELECT doc_id, whole, n,
        least(lots[1] % (n + 1), lots[2] % (n + 1)) AS low,
        greatest(lots[1] % (n + 1), lots[2] % (n + 1)) AS high,
        coalesce(array_to_string(tokens[1:low], ''), '') AS prefix,
        coalesce(array_to_string(tokens[low + 1:high], ''), '') AS middle,
        coalesce(array_to_string(tokens[high + 1:], ''), '') AS suffix,
        CASE WHEN n = 0 OR regexp_matches(whole, '<[PSM]>') OR lots[3] % 100 >= 90 THEN 'plain'
            WHEN lots[4] % 100 < 20 THEN 'spm' ELSE 'psm' END AS form
    FROM drawn
)
SELECT doc_id, n, form,
    IF(form = 'plain', NULL, length(prefix)) AS prefix_chars,
    IF(form = 'plain', NULL, length(middle)) AS middle_chars,
    sha256(CASE form WHEN 'psm' THEN '<P>' || prefix || '<S>' || suffix || '<M>' || middle
        WHEN 'spm' THEN '<S>' || suffix || '<P>' || prefix || '<M>' || middle
        ELSE whole END) AS output_sha256,
    sha256(whole) AS restored_sha256
FROM cut
"""

COMMON_PHRASES_SQL = r"""
WITH clauses AS (
    SELECT coalesce(lang, 'und') AS lang, unnest(regexp_split_to_array(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[.,;:!?\x0A-\x0D]')) AS clause
    FROM documents
), split AS (
    SELECT lang, regexp_extract_all(clause, '[^\x20\x09]+') AS words FROM clauses
), counts AS (
    SELECT lang, words, count(*) AS times
    FROM (
        SELECT lang, unnest(flatten([
            [words[start:start + size - 1] FOR start IN range(1, len(words) - size + 2)]
            FOR size IN range(1, 5)])) AS words
        FROM split)
    GROUP BY ALL HAVING times >= 30
), holders AS (
    SELECT lang, words[start:stop] AS words, max(times) AS longer
    FROM counts, range(1, 4) AS starts(start), range(2, 5) AS stops(stop)
    WHERE start < stop AND stop <= len(counts.words) AND stop - start + 1 < len(counts.words)
    GROUP BY ALL
), cuts AS (
    SELECT whole.lang, array_to_string(whole.words, ' ') AS phrase, whole.times AS a,
        head.times AS l, tail.times AS r, (2000000 * a::HUGEINT // (l + r))::BIGINT AS score
    FROM (SELECT *, unnest(range(1, len(words))) AS k FROM counts) AS whole
    JOIN counts AS head ON head.lang = whole.lang AND head.words = whole.words[1:k]
    JOIN counts AS tail ON tail.lang = whole.lang AND tail.words = whole.words[k + 1:]
    LEFT JOIN holders ON holders.lang = whole.lang AND holders.words = whole.words
    WHERE 100 * coalesce(longer, 0) < 80 * whole.times
    QUALIFY row_number() OVER (PARTITION BY whole.lang, phrase ORDER BY score, k) = 1
)
SELECT lang, row_number() OVER (PARTITION BY lang ORDER BY score DESC, a DESC, phrase) AS rank,
    phrase, a, l, r, n, score
FROM cuts JOIN (SELECT lang, sum(len(words))::BIGINT AS n FROM split GROUP BY lang) USING (lang)
QUALIFY rank <= 2000
"""


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read `<data_dir>/<name>.parquet`, which may be a single file or a directory."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def piece_model(tokenizer_dir: str | None = None) -> PieceModel:
    """Load the 32,000-piece vocabulary from `tokenizer_dir` (default: `$TOKENIZER_DIR`)."""
    model_dir = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    return load_piece_model(os.path.join(model_dir, PIECE_MODEL_FILE))


def load_word_encoder(tokenizer_dir: str | None = None) -> WordEncoder:
    """Load the 49,408-token vocabulary from `tokenizer_dir` (default: `$TOKENIZER_DIR`)."""
    return WordEncoder(
        os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], WORD_MODEL_FILE)
    )


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return repartition_small_table(read_table(spark, data_dir, "documents"))


def _fold_id(n_folds: int) -> Column:
    return crc32(col("doc_id").cast("string")) % n_folds


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster embeddings with cosine similarity >= 0.9 and keep the first in each cluster."""
    return cluster_embeddings(read_table(spark, data_dir, "embeddings"), threshold=0.9)


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the PII spans in each document, with counts and a digest of the pattern matches."""
    docs = _read_documents(spark, data_dir)
    pii_df = detect_pii(docs.select("doc_id", "text"), train_default_tagger(spark))
    pii_df = pii_df.withColumn("base", expr("filter(spans, each -> each.by_pattern)"))

    def format_spans_sql(spans_col: str) -> str:
        span_sql = "concat_ws(':', each.kind, string(each.start), string(each.end))"
        return f"array_join(transform({spans_col}, each -> {span_sql}), ',')"

    count_exprs = {
        f"n_{kind}": f"bigint(size(filter(base, each -> each.kind = '{kind}')))"
        for kind in PATTERN_KINDS
    }
    digest_sql = f"sha2({format_spans_sql('base')}, 256)"
    return pii_df.select(
        "doc_id",
        *to_named_columns(
            **count_exprs, base_sha256=digest_sql, spans=format_spans_sql("spans")
        ),
    )


def piece_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode each document, returning its token count and digests of both outputs."""
    docs = _read_documents(spark, data_dir)
    return encode_pieces(
        docs.select("doc_id", "text"), piece_model(), round_trip=True
    ).selectExpr(
        "doc_id",
        "bigint(size(ids)) AS n_tokens",
        "sha2(array_join(CAST(ids AS ARRAY<STRING>), ' '), 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Interleave all documents in the target source proportions, repeating exhausted sources."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "source")
    return build_pfair_schedule(docs, compute_target_weights(docs, SOURCE_PROPORTIONS))


def text_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents whose SimHashes over 4-word shingles are within Hamming distance 4."""
    return cluster_by_simhash(
        _read_documents(spark, data_dir), shingle_words=4, max_distance=4
    )


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality, holding out a third of the labels for evaluation."""
    is_held_out = _fold_id(3).eqNullSafe(1)
    train_labels = read_table(spark, data_dir, "labels").filter(~is_held_out)
    scored_df = compute_quality_scores(_read_documents(spark, data_dir), train_labels)
    return scored_df.select(
        "doc_id", is_held_out.alias("held_out"), "score", "predicted"
    )


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 10 neighbors by inner product for every 100th embedding, excluding itself."""
    vectors = read_table(spark, data_dir, "embeddings")
    return top_k_by_inner_product(
        vectors.filter("vec_id % 100 = 0"), vectors, k=10, scale=1024
    )


def text_likelihoods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document with language models trained on 90% of the corpus."""
    scored_df = compute_ppm_scores(
        _read_documents(spark, data_dir), training=_fold_id(10) != 0
    )
    return scored_df.selectExpr(
        "doc_id",
        "NOT training AS held_out",
        "n_tokens",
        "n_known",
        "train_tokens",
        "base_score",
        "score",
        "bits_per_byte",
    )


def corpus_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify the language of each document and web page; rows have a `doc_id` or a `page_id`.

    The text model is trained on the labels of the 90% of documents that are not `held_out`.
    A document's source is used as its host.
    """
    docs = _read_documents(spark, data_dir)
    pages = extract_text_and_declared_language(read_table(spark, data_dir, "pages"))
    doc_texts = docs.selectExpr("doc_id", "text", "source AS address")
    page_texts = pages.selectExpr("page_id", "text", "url AS address", "declared")
    texts = doc_texts.unionByName(page_texts, allowMissingColumns=True)
    predictions_df = identify_languages(
        texts.withColumn("ids", struct("doc_id", "page_id")),
        train_text_model(docs.filter(_fold_id(10) != 0)),
        id_col="ids",
        address_col="address",
        declared_col="declared",
    )
    flattened_df = predictions_df.select("ids.*", *predictions_df.columns[1:])
    return flattened_df.withColumn("held_out", coalesce(_fold_id(10) == 0, lit(True)))


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bin-pack documents into 2,048-token sequences, returning each piece's position and CRC."""
    capacity = SequenceCapacity(tokens=2048)
    pieces = tokenize_and_chunk(
        _read_documents(spark, data_dir), load_word_encoder(), capacity.longest_piece()
    )
    return pack_pieces(
        pieces.withColumn("ids_crc32", crc32("ids")).drop("ids"), capacity
    )


def infill_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply fill-in-the-middle to most documents; return digests of output and restored text."""
    examples = fill_in_middle(_read_documents(spark, data_dir).select("doc_id", "text"))
    return restore_texts(examples).selectExpr(
        "doc_id",
        "n",
        "form",
        "prefix_chars",
        "middle_chars",
        "sha2(output, 256) AS output_sha256",
        "sha2(restored, 256) AS restored_sha256",
    )


def common_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the top 2,000 collocations of two to four words in each language."""
    return find_collocations(
        _read_documents(spark, data_dir), min_count=30, max_words=4, top=2000
    )
