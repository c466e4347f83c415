import hashlib
import os
import random
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from sentencepiece import SentencePieceProcessor

from lanternway.llm.piece_model import load_piece_model
from lanternway.llm.pieces import (
    PieceDecoder,
    PrefixTableEncoder,
    decode_pieces,
    encode_pieces,
)
from lanternway.llm.queries import PIECE_MODEL_FILE, piece_model, piece_round_trip
from tests.builders import make_df, collect_sorted
from tests.llm.samples import EDGE_CASE_TEXTS, documents, get_query_plan, generate_prose


@pytest.fixture(scope="module")
def model_file():
    return Path(os.environ["TOKENIZER_DIR"], PIECE_MODEL_FILE)


@pytest.fixture(scope="module")
def library(model_file):
    return SentencePieceProcessor(model_file=str(model_file))


@pytest.fixture(scope="module")
def model():
    return piece_model()


def test_encode_and_decode_match_sentencepiece_on_random_texts(model, library):
    rng, pieces = random.Random(0), list(model.ids)
    alphabets = [
        pieces,
        " ",
        "  ▁a\n\r",
        "-=*._/#",
        "ab",
        "aeinrst ",
        "漢𠀀é́\x00� <s>/",
    ]
    texts = [
        "".join(rng.choices(alphabet, k=rng.randint(0, 70)))
        for alphabet in alphabets
        for _ in range(600)
    ]
    texts += [
        *pieces,
        *("x" + " " * n_spaces + "the" + " " * n_spaces for n_spaces in range(70)),
    ]
    ids = PrefixTableEncoder(model).encode(texts, [], [])
    assert ids.to_pylist() == library.encode(texts)
    assert PieceDecoder(model).decode(ids).to_pylist() == library.decode(
        ids.to_pylist()
    )


def test_encode_pieces_handles_edge_case_and_long_texts(spark, model, library, capsys):
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "</s>",
        "a" * 200_001,
        generate_prose(random.Random(1), 200_000),
    ]
    docs = documents(spark, texts)
    encoded = encode_pieces(docs, model, add_begin=True, round_trip=True)
    expected = library.encode(
        [text or "" for text in texts], add_bos=True, add_eos=True
    )
    assert collect_sorted(encoded, "doc_id", "ids", "decoded", "kept") == [
        (doc_id, ids, library.decode(ids), "extra")
        for doc_id, ids in enumerate(expected)
    ]
    assert encoded.columns == docs.columns
    plan = get_query_plan(encoded.filter("size(ids) > 2"), capsys)
    assert plan.count("ArrowEvalPython") == 1 and "Exchange" not in plan


def test_decode_matches_sentencepiece_on_arbitrary_ids(spark, model, library):
    rng = random.Random(2)
    id_pool = [
        0,
        1,
        2,
        259,
        260,
        272,
        28705,
        28708,
        35,
        *model.byte_ids[0xA0:0xA4],
        198,
        233,
        243,
    ]
    id_lists = [rng.choices(id_pool, k=rng.randint(0, 6)) for _ in range(3000)]
    df = make_df(
        spark, "no INT, ids ARRAY<BIGINT>", enumerate([*id_lists, None, [None, 272]])
    )
    decoded = [
        text for _, text in collect_sorted(decode_pieces(df, model), "no", "decoded")
    ]
    assert decoded == [*map(library.decode, id_lists), "", "the"]


def test_empty_input_returns_empty_output(spark, model):
    assert decode_pieces(encode_pieces(documents(spark, []), model), model).isEmpty()


def test_rejects_unsupported_model(model_file, tmp_path):
    # The second-to-last field controls whether repeated spaces are collapsed; enable it in a copy.
    modified_file = tmp_path / "altered.model"
    modified_file.write_bytes(
        model_file.read_bytes().removesuffix(b" \x002\x00") + b" \x012\x00"
    )
    with pytest.raises(ValueError, match="preserved white space"):
        load_piece_model(str(modified_file))


def test_round_trip_query_hashes_match_sentencepiece(spark, data_dir, library):
    def sha256_hex(text):
        return hashlib.sha256(text.encode()).hexdigest()

    expected = []
    for row in pq.read_table(f"{data_dir}/documents.parquet").to_pylist():
        ids = library.encode(row["text"] or "", add_eos=True)
        ids_str = " ".join(map(str, ids))
        expected.append(
            (
                row["doc_id"],
                len(ids),
                sha256_hex(ids_str),
                sha256_hex(library.decode(ids)),
            )
        )
    assert collect_sorted(piece_round_trip(spark, data_dir)) == sorted(expected)
