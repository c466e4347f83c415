import math
import random
import zlib

import pytest
from pyspark.sql.functions import col, lit, when

from lanternway.llm.ppm import compute_ppm_scores
from lanternway.llm.queries import text_likelihoods
from tests.builders import make_df, collect_sorted
from tests.llm import plain
from tests.llm.samples import EDGE_CASE_TEXTS, documents, generate_prose


def test_reference_model_probabilities_sum_to_one_in_each_context():
    model = plain.PpmModel(["abracadabra", "abba"], order=2)
    for context in (b"ab", b"zb", b"zz", b"\xff\xff"):
        assert sum(
            model.probability(context, byte) for byte in range(256)
        ) == pytest.approx(1)


@pytest.mark.parametrize("order, broadcast_bytes", [(2, 0), (4, 4000), (6, 2**24)])
def test_scores_match_reference_regardless_of_broadcast_size(
    spark, order, broadcast_bytes
):
    rng = random.Random(order)
    texts = [
        *EDGE_CASE_TEXTS * 2,
        "E e",
        *(generate_prose(rng, 60, lang) for lang in ["en", "de"] * 15),
    ]
    texts += ["", "", generate_prose(rng, 40, "fr") + "0Ω"]
    train_texts = [text for doc_id, text in enumerate(texts) if doc_id % 3 < 2]
    ppm = plain.PpmModel(train_texts, order)
    unigram = plain.UnigramModel(train_texts)
    is_training = when(col("doc_id") % 3 < 2, True)
    scored = compute_ppm_scores(
        documents(spark, texts),
        training=is_training,
        order=order,
        broadcast_bytes=broadcast_bytes,
    )
    metric_cols = ("score", "n_tokens", "n_known", "base_score", "train_tokens")
    assert collect_sorted(scored, "doc_id", *metric_cols) == [
        pytest.approx((doc_id, ppm.score(text), *unigram.figures(text), unigram.total))
        for doc_id, text in enumerate(texts)
    ]


def test_handles_long_text_and_duplicate_rows(spark):
    long_text = generate_prose(random.Random(1), 500) * 450
    rows = [(None, "ab"), (1, "ab"), (1, "ab"), (2, long_text)]
    model = plain.PpmModel([text for _, text in rows], 2)
    scored = compute_ppm_scores(
        make_df(spark, "doc_id BIGINT, text STRING", rows), order=2
    )
    assert len(long_text) > 2**20
    assert collect_sorted(scored, "doc_id", "score") == [
        (doc_id, pytest.approx(model.score(text))) for doc_id, text in rows
    ]


def test_untrained_model_uses_eight_bits_per_byte(spark):
    scored = compute_ppm_scores(documents(spark, ["añb", None]), training=lit(False))
    assert collect_sorted(scored, "round(code_bits, 9)", "n_known", "base_score") == [
        (8, 0, 0),
        (40, 0, 0),
    ]
    assert compute_ppm_scores(documents(spark, [])).isEmpty()


def test_query_scores_held_out_prose_above_shuffled_text(spark, tmp_path):
    rng = random.Random(2)
    texts = [generate_prose(rng, 80) for _ in range(200)]
    held_out_ids = [
        doc_id for doc_id in range(200) if zlib.crc32(str(doc_id).encode()) % 10 == 0
    ]
    clean_id, shuffled_id = held_out_ids[:2]
    texts[shuffled_id] = "".join(rng.sample(texts[clean_id], len(texts[clean_id])))
    documents(spark, texts).write.parquet(f"{tmp_path}/documents.parquet")
    scored = text_likelihoods(spark, str(tmp_path)).filter("held_out")
    scores = dict(collect_sorted(scored, "doc_id", "score"))
    assert list(scores) == held_out_ids
    assert -math.inf < scores[shuffled_id] < 2 * scores[clean_id] < 0
