"""Collocation extraction that ranks phrases by their minimum Dice score over all binary splits."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, desc, lit, make_valid_utf8

from lanternway.functions.sql import with_sql_columns, to_named_columns
from lanternway.llm.batches import sanitize_text
from lanternway.llm.phrase_counts import SamplingConfig, frequent_phrases
from lanternway.operators.joins import lookup_join, adaptive_skew_join
from lanternway.operators.merge import first, deduplicate_by_key
from lanternway.operators.parallelism import get_shuffle_partitions
from lanternway.operators.ranking import with_row_number, top_n_per_group

SCORE_SCALE = 1_000_000
UNDETERMINED_LANGUAGE = "und"
_PHRASE_KEY = ["scope", "phrase"]


def find_collocations(
    docs: DataFrame,
    *,
    text_col: str = "text",
    language_col: str = "lang",
    min_count: int = 30,
    max_words: int = 4,
    covered_percent: int = 80,
    top: int = 2000,
    sampling: SamplingConfig = SamplingConfig(),
) -> DataFrame:
    """Return the `top` phrases per language with 2 to `max_words` words and a count >= `min_count`.

    ASCII letters are lowercased. Text is split into clauses on `.,;:!?` and line breaks, and into
    words on spaces and tabs. `a` is the phrase's count within clauses, including overlapping
    occurrences. For a binary split, `l` and `r` are the counts of the left and right parts, and
    `score` is 2a / (l + r) in millionths, rounded down. The lowest-scoring split is used, with ties
    going to the first. A phrase is dropped if a single longer frequent phrase contains it and has
    at least `covered_percent` of its count. `n` is the total word count for the language.

    Returns `lang`, `rank`, `phrase`, `a`, `l`, `r`, `n` and `score`, all exact. Score ties are
    broken by count, then by the phrase's byte order. A null language becomes `und`. Null and empty
    texts contribute nothing, long texts are not truncated, and duplicate rows are each counted.
    Empty input returns no rows, and other columns are ignored.
    """
    if min_count < 1 or max_words < 2:
        raise ValueError("a phrase needs two words, and must occur")
    language = make_valid_utf8(
        coalesce(col(language_col).cast("string"), lit(UNDETERMINED_LANGUAGE))
    )
    texts = docs.select(language.alias("scope"), sanitize_text(text_col).alias("text"))
    counts = frequent_phrases(texts, min_count, max_words, sampling)
    candidates = counts.filter("contains(phrase, ' ')").selectExpr(
        *_PHRASE_KEY, "times AS a", "split(phrase, ' ') AS words"
    )
    scored = _score_weakest_splits(
        _drop_subsumed_phrases(candidates, covered_percent), counts
    )
    # Take the top N per shard, then use a distributed ranking, so no task handles a whole language.
    shard_keys = ["scope", f"pmod(hash(phrase), {get_shuffle_partitions(docs)})"]
    top_per_shard = top_n_per_group(
        scored, shard_keys, "score DESC, a DESC, phrase", top, "rank"
    ).drop("rank")
    order_by = [desc("score"), desc("a"), "phrase"]
    ranked = with_row_number(
        top_per_shard, ["scope"], order_by, "rank", "BIGINT"
    ).filter(col("rank") <= top)
    word_totals = counts.filter("phrase = ''").selectExpr("scope", "times AS n")
    return lookup_join(ranked, word_totals, ["scope"]).selectExpr(
        "scope AS lang", "rank", "phrase", "a", "l", "r", "n", "score"
    )


def _cast_to_decimal(number: str) -> str:
    return f"CAST({number} AS DECIMAL(20))"


def _drop_subsumed_phrases(candidates: DataFrame, covered_percent: int) -> DataFrame:
    subphrases_expr = """flatten(transform(sequence(2, size(words) - 1), length ->
        transform(sequence(1, size(words) - length + 1), start ->
            array_join(slice(words, start, length), ' '))))"""
    subphrases = with_sql_columns(
        candidates.filter("size(words) > 2"), phrase=f"explode({subphrases_expr})"
    )
    superphrase_counts = subphrases.groupBy(*_PHRASE_KEY).agg(
        *to_named_columns(longer="max(a)")
    )
    is_subsumed = f"100 * {_cast_to_decimal('longer')} >= {covered_percent} * {_cast_to_decimal('a')}"
    return candidates.join(superphrase_counts, _PHRASE_KEY, "left").filter(
        f"({is_subsumed}) IS NOT TRUE"
    )


def _score_weakest_splits(candidates: DataFrame, counts: DataFrame) -> DataFrame:
    """Score every binary split and keep the lowest-scoring one for each phrase.

    Every subphrase of a frequent phrase is also frequent, so `counts` contains all the parts.
    """
    splits = with_sql_columns(candidates, k="explode(sequence(1, size(words) - 1))")
    for side, slice_args in (("l", "1, k"), ("r", "k + 1, size(words)")):
        splits = with_sql_columns(
            splits, part=f"array_join(slice(words, {slice_args}), ' ')"
        )
        part_counts = counts.selectExpr("scope", "phrase AS part", f"times AS {side}")
        splits = adaptive_skew_join(splits, part_counts, ["scope", "part"])
    scored = with_sql_columns(
        splits,
        score=f"{2 * SCORE_SCALE} * {_cast_to_decimal('a')} DIV ({_cast_to_decimal('l')} + r)",
    )
    return deduplicate_by_key(
        scored, [*_PHRASE_KEY, "a"], first(["l", "r", "score"], by=["score", "k"])
    )
