"""Tests for dictionary encoding of repeated strings, using synthetic rows and edge-case values."""

from pyspark.sql.functions import broadcast

from lanternway.functions.sql import with_sql_columns
from lanternway.operators.codes import DictionaryCodec, build_dictionaries
from lanternway.plans import columns
from lanternway.plans.facts import LandedFacts
from lanternway.sources.accident_rows import IS_VALID, check_rows
from lanternway.storage.dealing import prepare_facts
from tests.builders import make_df, make_landed_df, make_party_row, collect_sorted
from tests.comparing import sum_shuffle_metric

EDGE_CASE_VALUES = [
    None,
    "",
    " 晴",
    "晴",
    "a,b",
    "a",
    "it's",
    "\\u0041",
    "${x}",
    "\n",
    "\0",
    "long" * 99,
]


def test_dictionary_encoding_round_trips_any_string(spark):
    fields = [f"field{i}" for i in range(18)]
    schema = ", ".join(f"{field} STRING" for field in fields)
    seen_rows = [
        [EDGE_CASE_VALUES[(offset + i) % len(EDGE_CASE_VALUES)] for i in range(17)]
        + [None]
        for offset in range(len(EDGE_CASE_VALUES))
    ]
    unseen_rows = [
        [*seen_rows[0][:i], "new", *seen_rows[0][i + 1 :]] for i in range(18)
    ]
    codec = DictionaryCodec(
        "codes",
        fields,
        build_dictionaries(make_df(spark, schema, seen_rows * 2), fields),
    )
    df = make_df(
        spark,
        schema,
        seen_rows + unseen_rows + [[value] * 18 for value in EDGE_CASE_VALUES],
    )
    encoded_df = codec.encode(df).select(*codec.columns)
    assert len(encoded_df.columns) == 5
    assert collect_sorted(codec.decode(encoded_df), *fields) == collect_sorted(df)


def test_initial_load_limits_shuffle_bytes_per_row(spark, warehouse):
    attribute_columns = (
        *columns.PARTY_ATTRIBUTES,
        *columns.SCENE_ATTRIBUTES,
        *columns.TYPE_ATTRIBUTES,
    )
    value_template = (
        "md5(string(IF(id % 500 = 0, id, pmod(hash(id, {0}), 9) + 9 * {0})))"
    )
    df = with_sql_columns(
        spark.range(0, 6000, 1, 1).join(
            broadcast(make_landed_df(spark, "accident_rows", [make_party_row(0)]))
        ),
        row_id="id",
        latitude="string(25 + (id DIV 2) * 0.0001)",
        **{name: value_template.format(i) for i, name in enumerate(attribute_columns)},
    ).localCheckpoint()
    facts = prepare_facts(warehouse, check_rows(df).filter(IS_VALID), ["row_id"])
    for select_records in (
        lambda source: source.parties("row_hash", *columns.PARTY_COLUMNS),
        lambda source: source.accidents(*columns.ENVIRONMENT, *columns.TYPE_ATTRIBUTES),
    ):
        assert (
            sum_shuffle_metric(select_records(facts), "shuffleBytesWritten") < 45 * 6000
        )
        assert collect_sorted(select_records(facts)) == collect_sorted(
            select_records(LandedFacts(df))
        )
