import hashlib
import random
import re

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from lanternway.llm.infill import (
    Sentinels,
    fill_in_middle,
    build_multibyte_index,
    restore_texts,
)
from tests.builders import make_df, collect_sorted
from tests.llm.samples import EDGE_CASE_TEXTS, documents, get_query_plan, generate_prose

RESULT_COLUMNS = ("n", "form", "prefix_chars", "middle_chars", "output", "restored")
UNIT_PATTERNS = {"token": "[A-Za-z]+|[^A-Za-z]", "character": "(?s)."}


def reference_infill_example(doc_id, text, unit="token"):
    text = text or ""
    units = re.findall(UNIT_PATTERNS[unit], text)
    digest = hashlib.sha256(f"1:{doc_id}".encode()).hexdigest()
    hash_values = [int(digest[offset : offset + 8], 16) for offset in range(0, 32, 8)]
    if not text or re.search("<[PSM]>", text) or hash_values[2] % 100 >= 90:
        return len(units), "plain", None, None, text, text
    start, end = sorted(value % (len(units) + 1) for value in hash_values[:2])
    prefix, middle, suffix = map(
        "".join, (units[:start], units[start:end], units[end:])
    )
    form, context = "psm", f"<P>{prefix}<S>{suffix}"
    if hash_values[3] % 100 < 20:
        form, context = "spm", f"<S>{suffix}<P>{prefix}"
    return len(units), form, len(prefix), len(middle), f"{context}<M>{middle}", text


@given(st.text())
def test_multibyte_index_converts_between_char_and_byte_offsets(text):
    index = build_multibyte_index(np.frombuffer(text.encode(), np.uint8))
    char_offsets = np.arange(len(text) + 1)
    byte_offsets = np.array([len(text[:offset].encode()) for offset in char_offsets])
    assert (index.to_fine(char_offsets) == byte_offsets).all()
    assert (index.to_coarse(byte_offsets) == char_offsets).all()


@pytest.mark.parametrize("unit", UNIT_PATTERNS)
def test_examples_match_reference_and_round_trip(spark, unit):
    rng = random.Random(0)
    texts = [
        *EDGE_CASE_TEXTS * 5,
        generate_prose(rng, 300_000, "fr"),
        "a <M> b",
        "<P",
        "x<S",
    ]
    texts += [
        "".join(rng.choices("azAZ@[`{ \n<>PSMéß漢😀", k=i % 40)) for i in range(2000)
    ]
    examples_df = restore_texts(fill_in_middle(documents(spark, texts), unit=unit))
    assert collect_sorted(examples_df, "doc_id", *RESULT_COLUMNS, "lot") == [
        (doc_id, *reference_infill_example(doc_id, text, unit), "extra")
        for doc_id, text in enumerate(texts)
    ]


def test_handles_edge_case_ids_invalid_utf8_and_column_name_collisions(spark):
    # The last text is deliberately invalid UTF-8.
    rows = [
        (None, b"no id here"),
        (-7, b"twice over"),
        (-7, b"twice over"),
        (2, b"a\xff b\xe6"),
    ]
    docs_df = make_df(spark, "n BIGINT, output BINARY", rows).selectExpr(
        "*", "n AS doc_id", "1 AS form"
    )
    examples_df = restore_texts(fill_in_middle(docs_df, id_col="n", text_col="output"))
    assert collect_sorted(examples_df, "doc_id", *RESULT_COLUMNS) == [
        (
            doc_id,
            *reference_infill_example(
                "" if doc_id is None else doc_id, text.decode(errors="replace")
            ),
        )
        for doc_id, text in rows
    ]


def test_supports_custom_sentinels_and_percentages(spark, capsys):
    sentinels = Sentinels("《前》", "《後》", "《中》")
    docs_df = documents(spark, ["one <P> two, three"] * 20)
    examples_df = fill_in_middle(
        docs_df, percent=100, suffix_first_percent=100, sentinels=sentinels
    )
    restored_df = restore_texts(examples_df, sentinels)
    assert set(
        collect_sorted(restored_df, "form", "left(output, 3)", "restored = text")
    ) == {("spm", "《後》", True)}
    plan = get_query_plan(restored_df.filter("n > 0"), capsys)
    assert "Exchange" not in plan and plan.count("ArrowEvalPython") == 1


@pytest.mark.parametrize(
    "marks", [("", "b", "c"), ("a", "a", "c"), ("|p|", "<s>", "<m>")]
)
def test_rejects_ambiguous_sentinels(marks):
    with pytest.raises(ValueError, match="told apart"):
        Sentinels(*marks)


def test_empty_input_returns_no_rows(spark):
    assert restore_texts(fill_in_middle(documents(spark, []))).isEmpty()
