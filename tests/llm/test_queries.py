"""End-to-end tests for the built-in corpus queries on full tables."""

import os
import zlib
from itertools import combinations

import duckdb
import numpy as np
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from lanternway.llm import queries
from tests.builders import collect_sorted
from tests.comparing import assert_tables_equal, reference_connected_components
from tests.llm import plain


@pytest.fixture(scope="module")
def texts(data_dir):
    table = pq.read_table(f"{data_dir}/documents.parquet").sort_by("doc_id")
    return {row["doc_id"]: row["text"] or "" for row in table.to_pylist()}


@pytest.mark.parametrize(
    "query, statement",
    [
        (queries.infill_examples, queries.INFILL_EXAMPLES_SQL),
        (queries.common_phrases, queries.COMMON_PHRASES_SQL),
    ],
    ids=["infill_examples", "common_phrases"],
)
def test_query_matches_reference_sql(spark, data_dir, query, statement):
    with duckdb.connect() as connection:
        connection.read_parquet(f"{data_dir}/documents.parquet").create_view(
            "documents"
        )
        expected = connection.sql(statement).to_arrow_table()
    assert expected.num_rows > 0
    assert_tables_equal(query(spark, data_dir).toArrow(), expected)


def test_packed_sequences_match_reference_token_ids_with_little_padding(
    spark, data_dir, texts
):
    path = os.path.join(os.environ["TOKENIZER_DIR"], queries.WORD_MODEL_FILE)
    encodings = Tokenizer.from_file(path).encode_batch(
        [*texts.values()], add_special_tokens=False
    )
    expected = [
        (doc_id, i, 2048 * i, len(chunk), zlib.crc32(chunk))
        for doc_id, ids in zip(
            texts, (np.array([*enc.ids, 0], "<u4") for enc in encodings)
        )
        for i, chunk in enumerate(np.split(ids, range(2048, len(ids), 2048)))
    ]
    rows = collect_sorted(queries.packed_sequences(spark, data_dir))
    assert [row[:5] for row in rows] == expected
    sequence_lengths = {}
    for *_, length, _, sequence_id, offset in sorted(rows, key=lambda row: row[-1]):
        assert (
            offset == sequence_lengths.get(sequence_id, 0) and offset + length <= 2048
        )
        sequence_lengths[sequence_id] = offset + length
    assert len(sequence_lengths) < 1.01 * sum(sequence_lengths.values()) / 2048 + 1


def test_source_mix_includes_all_documents_in_target_proportions(
    spark, data_dir, texts
):
    mix = queries.source_mix(spark, data_dir)
    _, sources, weights, ids = zip(
        *collect_sorted(mix, "position", "source", "target_weight", "doc_id")
    )
    targets = dict(zip(sources, weights))
    assert set(ids) == texts.keys() and plain.max_share_deviation(sources, targets) < 1
    assert targets == pytest.approx(targets | queries.SOURCE_PROPORTIONS)


def test_text_duplicates_match_brute_force(spark, data_dir, texts):
    hashes = {doc_id: plain.reference_simhash(text) for doc_id, text in texts.items()}
    edges = [
        (a, b)
        for a, b in combinations(hashes, 2)
        if (hashes[a] ^ hashes[b]).bit_count() <= 4
    ]
    roots = reference_connected_components(edges)
    result = queries.text_duplicates(spark, data_dir).select(
        "doc_id", "fingerprint", "component_id"
    )
    assert collect_sorted(result) == [
        (doc_id, f"{hashes[doc_id]:016x}", roots.get(doc_id, doc_id))
        for doc_id in hashes
    ]


def test_embedding_duplicates_match_brute_force(spark, data_dir):
    table = pq.read_table(f"{data_dir}/embeddings.parquet").sort_by("vec_id")
    vectors = np.array(table["embedding"].to_pylist())
    normalized = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    expected = zip(
        table["vec_id"].to_pylist(), (normalized @ normalized.T >= 0.9).sum(axis=1) - 1
    )
    assert collect_sorted(
        queries.embedding_duplicates(spark, data_dir), "vec_id", "n_links"
    ) == [*expected]
