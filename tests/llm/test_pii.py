"""Tests for PII detection and masking. All names, addresses, numbers and credentials are fake."""

import hashlib
import random
from itertools import pairwise, product

import numpy as np
import pyarrow.parquet as pq
import pytest

from lanternway.llm.crf import viterbi
from lanternway.llm.pii import detect_pii, mask_pii, train_default_tagger, train_tagger
from lanternway.llm.pii_examples import generate_examples
from lanternway.llm.pii_patterns import PATTERN_KINDS, find_pattern_spans
from lanternway.llm.queries import personal_data
from lanternway.llm.shapes import ShapeTokenizer
from tests.builders import make_df, collect_sorted
from tests.llm import plain
from tests.llm.samples import EDGE_CASE_TEXTS, SYLLABLES, documents, generate_prose
from tests.llm.written_sentences import NON_PII_SENTENCES, PII_SENTENCES, marked_span

EXAMPLES_SCHEMA = "text STRING, spans ARRAY<STRUCT<kind: STRING, start: INT, end: INT>>"


@pytest.fixture(scope="module")
def tagger(spark):
    return train_default_tagger(spark)


def test_linear_scans_match_reference_patterns():
    rng = random.Random(0)
    fragments = [
        *"@@..-+ ()a_é019",
        "b.c",
        "255",
        "256",
        "1.2.3",
        "4111 1111",
        "4111111111111111",
        "٣",
    ]
    seen_kinds = set()
    for _ in range(20_000):
        text = "".join(rng.choices(fragments, k=rng.randint(1, 16)))
        assert find_pattern_spans(text) == plain.pattern_spans(text), text
        seen_kinds |= {kind for kind, *_ in find_pattern_spans(text)}
    assert seen_kinds == set(PATTERN_KINDS)


def test_pattern_scan_does_not_hang_on_very_long_tokens():
    text = "a" * 10**6 + "@ " + "7" * 10**6 + " x " + "0" * 9000 + "1.2.3.4"
    assert find_pattern_spans(text) == [("ip", len(text) - 9007, len(text))]


def test_viterbi_finds_highest_scoring_path():
    rng = np.random.default_rng(0)
    emissions = rng.normal(size=(5, 30, 3))
    transitions = rng.normal(size=(3, 3))

    def score_path(path, seq_idx):
        transition_score = sum(transitions[step] for step in pairwise((0, *path, 0)))
        return transition_score + emissions[range(5), seq_idx, path].sum()

    for seq_idx, path in enumerate(viterbi(emissions, transitions).T.tolist()):
        assert tuple(path) == max(
            product(range(3), repeat=5), key=lambda p: score_path(p, seq_idx)
        )


def test_segmented_decoding_matches_full_viterbi(tagger):
    stream = tagger.shaper.tokens(
        generate_examples(400, seed=8)["text"].to_pylist()
    ).stream
    expected = viterbi(tagger.field.scores(stream)[:, None], tagger.field.transitions)[
        :, 0
    ]
    assert expected.any() and (tagger.field.decode(stream) == expected).all()


def test_exact_match_precision_and_recall_on_held_out_spans(tagger):
    held_out = generate_examples(1000, seed=9).to_pydict()
    expected = {
        (i, *span.values())
        for i, spans in enumerate(held_out["spans"])
        for span in spans
    }
    actual = {
        (i, *span)
        for i, spans in enumerate(tagger.spans(held_out["text"]))
        for span in spans
    }
    assert len(actual & expected) > 0.96 * max(len(actual), len(expected))


def test_accuracy_on_handwritten_sentences(tagger):
    texts, starts, ends = zip(*map(marked_span, PII_SENTENCES))
    covered = [
        any(
            pred_start <= start and end <= pred_end for _, pred_start, pred_end in spans
        )
        for spans, start, end in zip(tagger.spans(list(texts)), starts, ends)
    ]
    assert sum(covered) >= 0.65 * len(PII_SENTENCES)
    assert sum(map(bool, tagger.spans(list(NON_PII_SENTENCES)))) <= 0.25 * len(
        NON_PII_SENTENCES
    )


def test_no_false_positives_on_clean_texts(tagger):
    rng = random.Random(1)
    texts = [generate_prose(rng, 2000, lang) for lang in SYLLABLES]
    texts += [
        texts[0].title(),
        texts[1].upper(),
        "Of " * 300,
        "In 2021, version 3.1.4 cost $125.",
    ]
    assert tagger.spans(texts) == [[]] * len(texts)


def test_masks_pattern_and_contextual_pii(spark, tagger):
    cases = {
        "😀 Write to kim@example.org or 10.0.0.1.": "😀 Write to [EMAIL] or [IP].",
        "Please call Mrs. Jane Porter on (555) 010-2233.": "Please call Mrs. [NAME] on [PHONE].",
        "She lives at 12 Baker Street, they say": "She lives at [ADDRESS], they say",
        "try kim [at] example [dot] com today": "try [EMAIL] today",
        'use token = "0123456789abcdef0123456789abcdef" here': 'use token = "[SECRET]" here',
        "dial +1 (555) 010-2233 now": "dial [PHONE] now",
        "to 4111111111111111@example.org": "to [EMAIL]",
    } | {text: text for text in EDGE_CASE_TEXTS}
    result = collect_sorted(
        mask_pii(documents(spark, cases), tagger), "doc_id", "text", "kept"
    )
    assert result == [
        (doc_id, text, "extra") for doc_id, text in enumerate(cases.values())
    ]


def test_detects_pii_at_end_of_long_text(spark, tagger):
    prefix = generate_prose(random.Random(2), 250_000, "fr") + " et "
    docs = documents(spark, [prefix + "123-45-6789 ou a@b.cd"] * 2 + [None])
    spans = [("email", 15, 21, True), ("identity", 0, 11, False)]
    spans = [
        (kind, len(prefix) + start, len(prefix) + end, is_pattern)
        for kind, start, end, is_pattern in spans
    ]
    result = collect_sorted(detect_pii(docs, tagger), "doc_id", "spans")
    assert result == [(0, spans), (1, spans), (2, [])]
    assert detect_pii(documents(spark, []), tagger).isEmpty()


def test_tagger_learns_new_entity_type_from_small_training_set(spark):
    rng = random.Random(3)
    rows = [(None, None), ("no spans", [(None, 0, 2)])]
    for _ in range(200):
        prefix = generate_prose(rng, 5) + " "
        badge = f"XY/{rng.randrange(10_000, 99_999)}"
        suffix = f" {generate_prose(rng, 3)} {rng.randrange(10_000, 99_999)} {generate_prose(rng, 3)}"
        rows.append(
            (prefix + badge + suffix, [("badge", len(prefix), len(prefix + badge))])
        )
    badge_tagger = train_tagger(make_df(spark, EXAMPLES_SCHEMA, rows), max_rows=150)
    assert badge_tagger.spans(["it was AB/12345 and not 54321 then"]) == [
        [("badge", 7, 15)]
    ]
    assert train_tagger(make_df(spark, EXAMPLES_SCHEMA, [])).spans(
        ["AB/12345", ""]
    ) == [[], []]


def test_query_preserves_all_pattern_spans(spark, data_dir):
    rows_by_id = {row.doc_id: row for row in personal_data(spark, data_dir).collect()}
    for doc in pq.read_table(f"{data_dir}/documents.parquet").to_pylist():
        spans, row = plain.pattern_spans(doc["text"] or ""), rows_by_id.pop(
            doc["doc_id"]
        )
        serialized_spans = [":".join(map(str, span)) for span in spans]
        assert row[1:5] == tuple(
            sum(span[0] == kind for span in spans) for kind in PATTERN_KINDS
        )
        assert (
            row.base_sha256
            == hashlib.sha256(",".join(serialized_spans).encode()).hexdigest()
        )
        assert set(serialized_spans) <= set(row.spans.split(","))
        assert not row.spans or any(map(str.isdigit, doc["text"]))
    assert not rows_by_id


def test_context_cues_match_whole_words_only():
    words = [" copyrighted", " passports", " telephon", " copyright", " passport"]
    tokens = ShapeTokenizer().tokens(
        [*words, *(word[:4] + "z" + word[5:] for word in words)]
    )
    original, misspelled = tokens.stream[tokens.at].reshape(2, -1)
    assert (original != misspelled).tolist() == [False, False, False, True, True]
