"""Tests for encoder memory use in Python workers reused across tasks. All texts are synthetic."""

import gc
import os
import random
import string

import pyarrow as pa
import pyarrow.compute as pc
import pytest
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from lanternway.llm import pieces
from lanternway.llm.batches import CHUNK_BYTES
from lanternway.llm.pieces import PrefixTableEncoder, encode_pieces
from lanternway.llm.queries import PIECE_MODEL_FILE, piece_model
from tests.llm.samples import documents, generate_prose


@pytest.fixture(scope="module")
def model():
    return piece_model()


@pytest.fixture
def task(spark, model, monkeypatch):
    """Capture the Arrow UDF function that `encode_pieces` runs on each task's text batches."""
    captured_funcs, arrow_udf = [], F.arrow_udf

    def arrow_udf_spy(return_type):
        return lambda func: captured_funcs.append(func) or arrow_udf(return_type)(func)

    monkeypatch.setattr(F, "arrow_udf", arrow_udf_spy)
    encode_pieces(documents(spark, []), model, round_trip=True)
    return captured_funcs[0]


@pytest.mark.parametrize("read", [list, next], ids=["finished", "abandoned"])
def test_task_frees_lookup_tables_without_garbage_collection(task, read):
    batches = [pa.array([generate_prose(random.Random(0), 2000)])] * 2
    list(task(iter(batches)))
    gc.collect()
    gc.disable()
    try:
        read(task(iter(batches)))
        assert gc.collect() < 100
    finally:
        gc.enable()


def test_chunks_large_batch_and_encodes_each_word_once(task, monkeypatch):
    text = generate_prose(random.Random(1), 2000)
    encoded_words = []
    encode_words = PrefixTableEncoder._encode_words

    def encode_words_spy(encoder, words):
        encoded_words.extend(words)
        return encode_words(encoder, words)

    monkeypatch.setattr(PrefixTableEncoder, "_encode_words", encode_words_spy)
    texts = pa.array([text] * (8 * CHUNK_BYTES // len(text)))
    chunks = [chunk.field("decoded") for chunk in task(iter([texts]))]
    max_chunk_bytes = max(pc.sum(pc.binary_length(chunk)).as_py() for chunk in chunks)
    assert max_chunk_bytes < CHUNK_BYTES + len(text.encode())
    assert pa.concat_arrays(chunks) == texts
    assert sorted(encoded_words) == sorted(set(text.split(" ")))


def test_word_cache_eviction_does_not_change_token_ids(model, monkeypatch):
    monkeypatch.setattr(pieces, "REMEMBERED_WORD_BYTES", 3000)
    reference = SentencePieceProcessor(
        os.path.join(os.environ["TOKENIZER_DIR"], PIECE_MODEL_FILE)
    )
    rng = random.Random(2)
    encoder = PrefixTableEncoder(model)
    words = [
        "".join(rng.choices(string.ascii_letters + "é漢▁", k=i % 9)) for i in range(500)
    ]
    for batch_size in [*range(4)] * 30:
        texts = [
            " ".join(rng.choices(words, k=rng.randint(0, 15)))
            for _ in range(batch_size)
        ]
        assert encoder.encode(texts, [], []).to_pylist() == list(
            map(reference.encode, texts)
        )
        assert encoder._words.nbytes + encoder._word_ids.nbytes < 6000
