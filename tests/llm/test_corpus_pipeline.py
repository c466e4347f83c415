"""Per-stage and end-to-end tests for the corpus pipeline. All PII is synthetic."""

import random
from collections import Counter

import pytest

import corpus_pipeline
from corpus_pipeline import DOCUMENT_COLUMNS, PIPELINE_STAGES
from lanternway.llm.pieces import decode_pieces
from lanternway.llm.queries import piece_model
from tests.builders import make_df, collect_sorted
from tests.llm.plain import max_share_deviation
from tests.llm.samples import SYLLABLES, generate_prose, with_conflicting_columns

SCHEMA = "doc_id BIGINT, text STRING, lang STRING, source STRING, n_chars BIGINT"
RNG = random.Random(0)
CLEAN_DOCS = [
    (
        i,
        text := generate_prose(RNG, 400, lang),
        lang,
        "ab"[i % 2] if i < 12 else "hot",
        len(text),
    )
    for i, lang in enumerate([*SYLLABLES] * 14)
]
LONG_TEXT = generate_prose(RNG, 200_000)
EDGE_CASE_DOCS = [
    (None, CLEAN_DOCS[0][1], None, None, None),
    *[(1, CLEAN_DOCS[1][1], "de", "a", 7)] * 2,
    (1, CLEAN_DOCS[2][1], "fr", "a", 7),
    (2, None, "en", "a", None),
    (3, "", "en", None, 0),
    (4, LONG_TEXT + " kim@example.org", "en", "b", 1),
]


@pytest.fixture(scope="module")
def corpus_dir(spark, tmp_path_factory):
    corpus_path = tmp_path_factory.mktemp("corpus")
    dirty_docs = [
        (100, CLEAN_DOCS[0][1], "en", "a", 0),
        (101, CLEAN_DOCS[3][1] + " And.", "en", "b", 0),
        (102, "Это другой язык, совсем не наш.", None, "a", 0),
        (103, None, "en", "b", None),
        (104, generate_prose(random.Random(1), 50) + " kim@example.org", None, "a", 0),
    ]
    make_df(spark, SCHEMA, CLEAN_DOCS + dirty_docs).write.parquet(
        f"{corpus_path}/documents.parquet"
    )
    return str(corpus_path)


def test_end_to_end_run_applies_every_stage(spark, corpus_dir):
    result = decode_pieces(
        corpus_pipeline.run(spark, corpus_dir), piece_model()
    ).collect()
    texts = {row.doc_id: row.decoded for row in result}
    source_counts = Counter({row.doc_id: row.source for row in result}.values())
    assert source_counts == {"a": 7, "b": 6, "hot": 30}
    positions, sources = zip(*sorted((row.position, row.source) for row in result))
    assert (
        positions == tuple(range(len(result))) and len(result) > source_counts.total()
    )
    assert (
        max_share_deviation(
            sources, {name: count**0.7 for name, count in source_counts.items()}
        )
        < 1
    )
    assert texts.pop(104).endswith(". [EMAIL]")
    assert all(text == CLEAN_DOCS[doc_id][1] for doc_id, text in texts.items())
    assert all(row.lossless and row.lang and row.ids[-1] == 2 for row in result)


def test_corrects_wrong_labels_and_drops_unwanted_languages(spark, corpus_dir):
    labels = ["en-GB", "en", "en", "no such"]
    docs_df = make_df(
        spark,
        SCHEMA,
        [(*row[:2], lang, *row[3:]) for row, lang in zip(CLEAN_DOCS, labels)],
    )
    filtered_df = corpus_pipeline.keep_known_languages(
        spark, docs_df, corpus_dir, wanted=["de", "en"]
    )
    assert collect_sorted(filtered_df, "doc_id", "lang") == [
        (0, "en-GB"),
        (1, "de"),
        (3, "en"),
    ]


def test_mix_sources_interleaves_rows(spark, corpus_dir):
    mixed_df = corpus_pipeline.mix_sources(
        spark, make_df(spark, SCHEMA, CLEAN_DOCS[:12]), corpus_dir
    )
    assert [row.source for row in mixed_df.collect()] == ["a", "b"] * 6


@pytest.mark.parametrize(
    "name, shown, expected",
    [
        (
            "language_id",
            "lang",
            [(None, "en"), (1, "de"), (1, "de"), (1, "fr"), (4, "en")],
        ),
        (
            "simhash_dedup",
            "lang",
            [(None, None), (1, "de"), (1, "fr"), (2, "en"), (4, "en")],
        ),
        (
            "pii",
            "n_chars",
            [(None, None), *[(1, 7)] * 3, (2, None), (3, 0), (4, len(LONG_TEXT) + 8)],
        ),
        (
            "sentencepiece",
            "n_tokens > 1",
            [(row[0], bool(row[1])) for row in EDGE_CASE_DOCS],
        ),
    ],
)
def test_stages_handle_edge_case_rows(spark, corpus_dir, name, shown, expected):
    result_df = dict(PIPELINE_STAGES)[name](
        spark,
        with_conflicting_columns(make_df(spark, SCHEMA, EDGE_CASE_DOCS)),
        corpus_dir,
    )
    assert collect_sorted(result_df, "doc_id", shown) == expected


def test_mix_sources_handles_edge_case_rows(spark, corpus_dir):
    mixed_df = corpus_pipeline.mix_sources(
        spark,
        with_conflicting_columns(make_df(spark, SCHEMA, EDGE_CASE_DOCS)),
        corpus_dir,
    )
    rows = collect_sorted(mixed_df)
    assert set(rows) == set(EDGE_CASE_DOCS) and len(rows) == 7


def test_stages_return_no_rows_and_expected_schema_for_empty_input(spark, corpus_dir):
    docs_df = with_conflicting_columns(make_df(spark, SCHEMA, []))
    results = [stage(spark, docs_df, corpus_dir) for _, stage in PIPELINE_STAGES]
    assert all(df.isEmpty() for df in results)
    assert all(df.dtypes == docs_df[DOCUMENT_COLUMNS].dtypes for df in results[:-1])
