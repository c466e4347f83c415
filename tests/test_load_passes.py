"""Tests for the number of passes a load makes over its input, using synthetic rows."""

from pyspark.sql.functions import udf

from lanternway.jobs.accidents import load_checked
from lanternway.sources.accident_rows import check_rows
from lanternway.storage import schema
from tests.builders import make_landed_df, make_party_row, collect_sorted


def test_dimensions_and_task_sizes_are_computed_in_one_pass(spark, warehouse):
    call_count = spark.sparkContext.accumulator(0)

    def count_call(value):
        call_count.add(1)
        return value

    rows = [
        make_party_row(i, road_form_major=road_form)
        for i, road_form in enumerate(["路口", " 路口", None, ""])
    ]
    checked_df = (
        check_rows(make_landed_df(spark, "accident_rows", rows))
        .coalesce(1)
        .localCheckpoint()
    )
    instrumented_column = udf(count_call, "boolean").asNondeterministic()(
        "is_well_formed"
    )
    load_checked(
        warehouse, checked_df.withColumn("is_well_formed", instrumented_column)
    )
    # One pass for dimensions and task sizes, plus one each for quarantine, accidents and parties.
    assert call_count.value == 4 * len(rows)
    assert collect_sorted(warehouse.read(schema.ROAD_DESIGNS), "road_form_major") == [
        (None,),
        ("路口",),
    ]
    assert collect_sorted(
        warehouse.read(schema.ACCIDENT_TYPES), "accident_category"
    ) == [("A2",)]
