"""Bayesian language identification that combines a document's text with its source metadata.

    posterior = text likelihood x likelihood of the declared language x prior of the host

The text likelihood is naive Bayes over byte trigrams. The other terms are estimated from the corpus
being labelled: each text contributes one soft vote, its normalized likelihoods. Host priors use
hierarchical smoothing: host towards domain, domain towards suffix, and suffix towards the corpus.
Suffix and domain estimates exclude the child level's votes, and the host estimate excludes the
text's own vote (leave-one-out).
"""

import html
import re
import string
from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    lit,
    lower,
    nullif,
    regexp_extract,
    regexp_replace,
    when,
)

from lanternway.functions.sql import array_of, with_sql_columns
from lanternway.llm.batches import (
    to_bytes_list,
    chunk_by_size,
    map_text_batches,
    matrix_to_list_array,
    sanitize_text,
)
from lanternway.operators.fetch import collect_small
from lanternway.operators.joins import lookup_join, adaptive_skew_join
from lanternway.operators.reuse import with_pushdown_barrier, materialize

UNDETERMINED_LANGUAGE = "und"
# A task flushes its partial counts once it has buffered more than this many languages.
LANGUAGE_BATCH_SIZE = 64
BUCKET_BITS = 16
NUM_BUCKETS = 2**BUCKET_BITS
# Fraction of a language's trigrams modelled as uniform noise, such as names and quotations.
FOREIGN_TEXT_FRACTION = 0.1
# Prior probability that a declared language is correct, before updating on the corpus.
DECLARED_LANGUAGE_PRIOR = 0.9

_LETTERS = string.ascii_letters.encode() + bytes(range(128, 256))
_NORMALIZATION_TABLE = bytes(
    byte if byte in _LETTERS else ord(" ") for byte in range(256)
).lower()

# As in a browser, an unclosed comment, script or style hides the rest of the page, but an unclosed
# nav or footer does not.
_HIDDEN_HTML_PATTERN = (
    r"(?is)<!--.*?(?:-->|\z)|<(script|style)(?=[\s/>]).*?(?:</\1(?=[\s/>])[^<>]*+>|\z)"
)
_BOILERPLATE_PATTERN = (
    r"(?i)<(nav|footer)(?=[\s/>])(?:[^<]++|<(?!/?\1[\s/>]))*+</\1\s*>"
)
_HTML_TAG_PATTERN = r"<[A-Za-z/!?][^<>]*+>"
_HTML_ENTITY_PATTERN = re.compile(r"&#?\w{1,32};?")
_LANGUAGE_TAG_PATTERN = r"^\s*([a-z]{2,3})(?:[\s_-]|$)"
_DECLARED_LANGUAGE_PATTERNS = (
    r"""(?i)<html\b[^<>]*?[\s:]lang\s*=\s*["']?\s*([a-z]+)""",
    r"""(?i)<meta\b(?=[^<>]*content-language)[^<>]*?\scontent\s*=\s*["']?\s*([a-z]+)""",
)
_HOST_PATTERN = r"^\s*(?:(?:[a-z][a-z0-9+.-]*+:)?//)?(?:[^/?#@]*+@)?([^/?#:\s]*+)"
_DOMAIN_SUFFIX_PATTERN = r"(?:(?:ac|co|com|edu|gov|net|org)\.[a-z]{2}|[^.]++)$"


@dataclass(frozen=True)
class TextModel:
    """Each language's observed trigram buckets and their log-likelihood ratios to uniform noise."""

    languages: list[str]
    log_ratios: list[tuple[np.ndarray, np.ndarray]]

    def log_likelihoods(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return a log-likelihood matrix and a mask of the texts that contain letters.

        The matrix has one column per language and a final column for the undetermined class.
        """
        buckets, counts = _hash_trigrams(to_bytes_list(texts))
        has_letters = counts > 0
        starts = (np.cumsum(counts) - counts)[has_letters]
        sums = np.zeros((len(texts), len(self.languages) + 1))
        for column, (seen_buckets, seen_ratios) in enumerate(self.log_ratios):
            ratios = np.full(NUM_BUCKETS, np.log(FOREIGN_TEXT_FRACTION), np.float32)
            ratios[seen_buckets] = seen_ratios
            sums[has_letters, column] = np.add.reduceat(
                ratios[buckets], starts, dtype=float
            )
        # Each byte appears in three trigrams, so divide to avoid counting its evidence three times.
        return sums / 3, has_letters


def _hash_trigrams(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash bucket of the trigram around each letter, in order, and the count per text."""
    stream = (b" " + b" ".join(texts) + b"   ").translate(_NORMALIZATION_TABLE)
    is_letter = np.frombuffer(stream, np.uint8)[1:-2] != ord(" ")
    trigrams = np.ndarray(len(is_letter), "<u4", stream, strides=(1,)) << 8
    buckets = trigrams.compress(is_letter) * np.uint32(0x9E3779B1) >> 32 - BUCKET_BITS
    starts = np.cumsum([0, *(len(text) + 1 for text in texts[:-1])])
    return buckets.astype(np.intp), np.add.reduceat(is_letter, starts, dtype=np.int64)


def train_text_model(
    labelled: DataFrame, *, text_col: str = "text", language_col: str = "lang"
) -> TextModel:
    """Train a trigram model on all labelled rows, with no limit on the number of languages.

    A tag such as `pt-BR` is normalized to `pt`. Rows are ignored if the text has no letters or the
    tag does not start with a two- or three-letter code.
    """
    columns = primary_language_subtag(language_col).alias("tag"), sanitize_text(
        text_col
    ).alias("text")
    examples = labelled.select(*columns).where(col("tag") != UNDETERMINED_LANGUAGE)
    partial_counts = examples.mapInArrow(
        _count_trigrams, "tag STRING, bucket BIGINT, times BIGINT"
    )
    totals = (
        partial_counts.groupBy("tag", "bucket")
        .agg(F.sum("times").alias("times"))
        .toArrow()
    )
    languages, log_ratios = [], []
    for tag, counts in totals.to_pandas(strings_to_categorical=True).groupby(
        "tag", observed=True
    ):
        frequencies = counts.times.to_numpy() / counts.times.sum()
        ratios = np.log(
            (1 - FOREIGN_TEXT_FRACTION) * NUM_BUCKETS * frequencies
            + FOREIGN_TEXT_FRACTION
        )
        languages.append(tag)
        log_ratios.append(
            (counts.bucket.to_numpy(np.uint16), ratios.astype(np.float32))
        )
    return TextModel(sorted(languages), [log_ratios[i] for i in np.argsort(languages)])


def _count_trigrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts = defaultdict(lambda: np.zeros(NUM_BUCKETS, np.int64))

    def flush_counts() -> Iterator[pa.RecordBatch]:
        while counts:
            tag, bucket_counts = counts.popitem()
            seen_buckets = np.flatnonzero(bucket_counts)
            tags = pa.repeat(tag, len(seen_buckets))
            yield pa.record_batch(
                {
                    "tag": tags,
                    "bucket": seen_buckets,
                    "times": bucket_counts[seen_buckets],
                }
            )

    for batch in batches:
        for chunk in chunk_by_size(pc.binary_length(batch["text"])):
            texts_by_tag = defaultdict(list)
            for tag, text in zip(
                batch["tag"][chunk].to_pylist(), to_bytes_list(batch["text"][chunk])
            ):
                texts_by_tag[tag].append(text)
            for tag, texts in texts_by_tag.items():
                counts[tag] += np.bincount(
                    _hash_trigrams(texts)[0], minlength=NUM_BUCKETS
                )
                if len(counts) > LANGUAGE_BATCH_SIZE:
                    yield from flush_counts()
    yield from flush_counts()


def primary_language_subtag(column: str) -> Column:
    """Extract the leading language code from a tag such as `pt-BR`, or null if there is none."""
    tag = regexp_extract(lower(col(column).cast("string")), _LANGUAGE_TAG_PATTERN, 1)
    return nullif(tag, lit(""))


def extract_text_and_declared_language(
    pages: DataFrame, *, html_col: str = "html"
) -> DataFrame:
    """Add each page's visible `text`, excluding navigation and footers, and `declared` language.

    HTML entities such as `&eacute;` are decoded. A null page produces an empty text.
    """

    def decode_entities(texts: pa.Array) -> pa.Array:
        decode = partial(
            _HTML_ENTITY_PATTERN.sub, lambda match: html.unescape(match[0])
        )
        return pa.array(map(decode, texts.to_pylist()), pa.string())

    text = page = col(html_col)
    tags = (
        nullif(regexp_extract(page, pattern, 1), lit(""))
        for pattern in _DECLARED_LANGUAGE_PATTERNS
    )
    for markup_pattern in (
        _HIDDEN_HTML_PATTERN,
        _BOILERPLATE_PATTERN,
        _HTML_TAG_PATTERN,
    ):
        text = regexp_replace(text, markup_pattern, " ")
    stripped = pages.withColumns({"text": text, "declared": coalesce(*tags)})
    return stripped.withColumn(
        "text", map_text_batches("text", decode_entities, "STRING")
    )


def identify_languages(
    docs: DataFrame,
    model: TextModel,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
    address_col: str | None = None,
    declared_col: str | None = None,
    wanted: Sequence[str] | None = None,
    min_confidence: float = 0.8,
    smoothing: float = 10.0,
) -> DataFrame:
    """Predict the most likely language of each row.

    Returns one row per input row with the id, `language`, its posterior `confidence`,
    `text_language` (the text-only prediction) and `accepted`. A row is accepted if it meets
    `min_confidence` and its language is in `wanted`, which defaults to all the model's languages.
    `address_col` may contain a URL, host or source name. `smoothing` is the pseudo-count given to
    the parent prior.

    Text that matches no known language is labelled `und`. Text that is null, empty or has no
    letters is `und` with confidence 0. Neither is accepted. Long texts are not truncated. A null
    address or declared language contributes no evidence. Ties are broken alphabetically by
    language. Ids are passed through, and duplicate rows each contribute a vote. Empty input returns
    no rows, and other columns are ignored.
    """
    classes = [*model.languages, UNDETERMINED_LANGUAGE]
    address = lower(col(address_col).cast("string")) if address_col else lit("")
    tag = (
        primary_language_subtag(declared_col)
        if declared_col
        else lit(None).cast("string")
    )
    evidence = docs.select(
        col(id_col).alias("id"),
        coalesce(regexp_extract(address, _HOST_PATTERN, 1), lit("")).alias("host"),
        when(~tag.isin(classes), UNDETERMINED_LANGUAGE)
        .otherwise(tag)
        .alias("declared"),
        _text_log_likelihoods(text_col, model).alias("found"),
    )
    evidence = materialize(evidence.select("id", "host", "declared", "found.*"))

    tag_votes_df = _sum_votes(evidence, "declared", len(classes), "votes")
    tag_rows = collect_small(tag_votes_df, "declarations", limit=len(classes) + 1)
    tag_votes = {row.declared: np.array(row.votes) for row in tag_rows}
    corpus_votes = sum(tag_votes.values(), np.ones(len(classes)))
    host_priors = _compute_host_priors(
        evidence, corpus_votes / corpus_votes.sum(), smoothing
    )
    tag_log_probs = docs.sparkSession.createDataFrame(
        _declared_tag_log_probs(tag_votes, classes, smoothing)
    )

    scored = lookup_join(evidence, host_priors, ["host"])
    scored = scored.join(broadcast(tag_log_probs), "declared", "left")
    host_prior = _smoothed_distribution("host_votes", "votes", "wider", smoothing)
    scored = with_pushdown_barrier(scored, prior=f"IF(host = '', wider, {host_prior})")
    log_posterior = (
        "(value, at) -> value + ln(prior[at]) + coalesce(declared_log[at], 0)"
    )
    scored = with_pushdown_barrier(
        scored, fused=f"transform(text_log, {log_posterior})"
    )

    def argmax_language(scores_col: str) -> str:
        label = f"{array_of(classes)}[int(array_position({scores_col}, array_max({scores_col}))) - 1]"
        return f"IF(lettered, {label}, '{UNDETERMINED_LANGUAGE}')"

    predictions = with_sql_columns(
        with_sql_columns(scored, top="array_max(fused)"),
        language=argmax_language("fused"),
        text_language=argmax_language("text_log"),
        confidence="IF(lettered, 1 / aggregate(fused, 0D, (sum, log) -> sum + exp(log - top)), 0)",
    )
    is_wanted = col("language").isin(
        list(model.languages if wanted is None else wanted)
    )
    accepted = is_wanted & (col("confidence") >= min_confidence)
    return predictions.withColumn("accepted", accepted).select(
        col("id").alias(id_col), "language", "confidence", "text_language", "accepted"
    )


def _text_log_likelihoods(text_col: str, model: TextModel) -> Column:
    def score_batch(texts: pa.Array) -> pa.Array:
        log_likelihoods, has_letters = model.log_likelihoods(texts)
        likelihoods = np.exp(
            log_likelihoods - log_likelihoods.max(axis=1, keepdims=True)
        )
        votes = (
            likelihoods / likelihoods.sum(axis=1, keepdims=True) * has_letters[:, None]
        )
        fields = [
            matrix_to_list_array(log_likelihoods),
            matrix_to_list_array(votes),
            has_letters,
        ]
        return pa.StructArray.from_arrays(fields, ["text_log", "votes", "lettered"])

    return_type = "text_log ARRAY<DOUBLE>, votes ARRAY<DOUBLE>, lettered BOOLEAN"
    return map_text_batches(text_col, score_batch, return_type)


def _sum_votes(df: DataFrame, key: str, n_classes: int, output_col: str) -> DataFrame:
    sums = array(*(F.sum(col("votes")[i]) for i in range(n_classes)))
    return df.groupBy(key).agg(sums.alias(output_col))


def _smoothed_distribution(
    votes: str, excluded: str, prior: str, smoothing: float
) -> str:
    """Build SQL that normalizes `votes - excluded` plus `smoothing` pseudo-counts from `prior`."""
    remaining_votes = (
        f"zip_with({votes}, {excluded}, (cast_, own) -> greatest(cast_ - own, 0))"
    )
    counts = f"zip_with({remaining_votes}, {prior}, (other, share) -> other + {smoothing} * share)"
    return f"""aggregate({counts}, 0D, (sum, each) -> sum + each,
        total -> transform({counts}, each -> each / total))"""


def _compute_host_priors(
    evidence: DataFrame, corpus_prior: np.ndarray, smoothing: float
) -> DataFrame:
    """Return each host's `host_votes` and its parent prior (`wider`) from its domain and suffix."""
    host = col("host")
    domain = regexp_extract(host, rf"(?:^|\.)([^.]++\.{_DOMAIN_SUFFIX_PATTERN})", 1)
    hosts = _sum_votes(evidence, "host", len(corpus_prior), "votes").withColumns(
        {
            "domain": when(domain == "", host).otherwise(domain),
            "suffix": regexp_extract(host, rf"\.({_DOMAIN_SUFFIX_PATTERN})", 1),
        }
    )
    enriched = hosts = materialize(hosts)
    for level in ("domain", "suffix"):
        totals = _sum_votes(hosts, level, len(corpus_prior), f"{level}_votes")
        enriched = adaptive_skew_join(enriched, totals, [level])
    suffix_prior = _smoothed_distribution(
        "suffix_votes", "domain_votes", "overall", smoothing
    )
    enriched = with_sql_columns(
        enriched.withColumn("overall", lit(corpus_prior.tolist())),
        of_suffix=suffix_prior,
    )
    domain_prior = _smoothed_distribution(
        "domain_votes", "votes", "of_suffix", smoothing
    )
    parent_prior = f"IF(suffix = '', overall, {domain_prior}) AS wider"
    return enriched.selectExpr("host", "votes AS host_votes", parent_prior)


def _declared_tag_log_probs(
    tag_votes: dict, classes: list[str], smoothing: float
) -> pa.Table:
    """Return log P(declared tag | language), with one row per declared tag."""
    prior = DECLARED_LANGUAGE_PRIOR * np.eye(len(classes)) + (
        1 - DECLARED_LANGUAGE_PRIOR
    ) / len(classes)
    counts = np.array([tag_votes.get(tag, np.zeros(len(classes))) for tag in classes])
    counts += smoothing * prior
    log_probs = np.log(counts / counts.sum(axis=0))
    return pa.table(
        {"declared": classes, "declared_log": matrix_to_list_array(log_probs)}
    )
