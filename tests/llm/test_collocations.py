import logging
import random
import re
from collections import Counter, defaultdict

import pytest

from lanternway.llm import collocations as ranking
from lanternway.llm import phrase_counts
from lanternway.llm.collocations import find_collocations
from lanternway.llm.phrase_counts import SamplingConfig, frequent_phrases
from tests.builders import make_df, collect_sorted
from tests.comparing import settings
from tests.llm.samples import EDGE_CASE_TEXTS, with_conflicting_columns

SCHEMA = "lang STRING, text STRING"


def reference_counts(rows):
    counts = defaultdict(Counter)
    for lang, text in rows:
        lowered = (text or "").encode().lower().decode()
        for clause in re.split("[.,;:!?\x0a-\x0d]", lowered):
            words = re.findall("[^ \t]+", clause)
            counts["und" if lang is None else lang].update(
                tuple(words[start : start + size])
                for size in range(5)
                for start in range(len(words) - max(size, 1) + 1)
            )
    return counts


def reference_ranking(rows, min_count, top_k):
    for lang, counts in sorted(reference_counts(rows).items()):
        candidates = {
            " ".join(words): count
            for words, count in counts.items()
            if words[1:] and count >= min_count
        }
        scored = []
        for phrase, count in candidates.items():
            containing_counts = (
                n for other, n in candidates.items() if f" {phrase} " in f" {other} "
            )
            if sum(100 * n >= 80 * count for n in containing_counts) == 1:
                words = tuple(phrase.split(" "))
                split_counts = [
                    (counts[words[:k]], counts[words[k:]]) for k in range(1, len(words))
                ]
                weakest_split = min(
                    split_counts, key=lambda pair: 2_000_000 * count // sum(pair)
                )
                scored.append(
                    (
                        phrase,
                        count,
                        *weakest_split,
                        counts[()],
                        2_000_000 * count // sum(weakest_split),
                    )
                )
        scored.sort(key=lambda row: (-row[-1], -row[1], row[0].encode()))
        yield from (
            (lang, rank, *row) for rank, row in enumerate(scored[:top_k], start=1)
        )


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(0)
    words = [
        *"a b C d é É 😀 ￿ x y".split(" "),
        "new\tYork  city",
        "ha ha ha",
        *".,\n\x0b?",
    ]
    weights = [1 / (1 + i % 11) for i in range(len(words))]
    texts = (" ".join(rng.choices(words, weights, k=i % 60)) for i in range(600))
    random_rows = [(rng.choice(["en", "en", "", "und", None]), text) for text in texts]
    edge_case_rows = [("odd", text) for text in EDGE_CASE_TEXTS * 6]
    return [
        *random_rows,
        *edge_case_rows,
        ("long", "one clause without an end " * 50_000),
        ("few", "a b"),
    ]


@pytest.mark.parametrize(
    "sampling",
    [SamplingConfig(), SamplingConfig(slack=6), SamplingConfig(filter_bits=3)],
)
def test_ranking_matches_reference_regardless_of_sampling(spark, rows, sampling):
    docs_df = with_conflicting_columns(make_df(spark, SCHEMA, rows))
    ranked_df = find_collocations(docs_df, min_count=5, top=150, sampling=sampling)
    assert collect_sorted(ranked_df) == list(reference_ranking(rows, 5, 150))


@pytest.mark.parametrize("fraction, expansions", [(0, 3), (1, 0)])
def test_expands_negative_border_until_convergence_with_small_aggregation_buffer(
    spark, rows, caplog, monkeypatch, fraction, expansions
):
    monkeypatch.setattr(phrase_counts, "SUMMED_BYTES", 500)
    rows = [row for row in rows if None not in row]
    texts_df = make_df(spark, "scope STRING, text STRING", rows)
    small_batches = settings(
        spark, {"spark.sql.execution.arrow.maxBytesPerBatch": "2000"}
    )
    with small_batches, caplog.at_level(logging.INFO, "lanternway"):
        counts_df = frequent_phrases(texts_df, 5, 4, SamplingConfig(fraction=fraction))
    assert len(caplog.records) == expansions
    assert collect_sorted(counts_df) == sorted(
        (lang, " ".join(words), count)
        for lang, ngram_counts in reference_counts(rows).items()
        for words, count in ngram_counts.items()
        if count >= 5
    )


def test_score_is_exact_when_products_exceed_64_bits(spark, monkeypatch):
    phrase_count = 2**61 + 1
    left_count = 2**62 + 3
    right_count = 2**62 + 5
    counts = [
        ("en", "", 2**63 - 1),
        ("en", "x", left_count),
        ("en", "y", right_count),
        ("en", "x y", phrase_count),
    ]
    counts_df = make_df(spark, "scope STRING, phrase STRING, times BIGINT", counts)
    monkeypatch.setattr(ranking, "frequent_phrases", lambda *_: counts_df)
    ranked_df = find_collocations(make_df(spark, SCHEMA, []))
    assert (
        collect_sorted(ranked_df, "score")
        == [(2_000_000 * phrase_count // (left_count + right_count),)]
        == [(499_999,)]
    )


@pytest.mark.parametrize("rows", [[], [(None, None), ("en", ""), ("en", " . ")]])
def test_input_without_words_returns_no_rows(spark, rows):
    assert find_collocations(make_df(spark, SCHEMA, rows), min_count=1).isEmpty()
