"""Current accident and party records, deduplicated across redeliveries and corrections."""

from abc import ABC, abstractmethod
from collections.abc import Iterable, Sequence
from copy import copy
from dataclasses import replace
from typing import Self

from pyspark.sql import DataFrame

from lanternway.functions import text
from lanternway.functions.clock import Calendar
from lanternway.functions.sql import with_sql_columns
from lanternway.operators.codes import DictionaryCodec, FieldDictionaries
from lanternway.operators.joins import bloom_semi_join, adaptive_skew_join
from lanternway.operators.merge import ColumnPick, first, pick_last, deduplicate_by_key
from lanternway.operators.reuse import with_reusable_shuffle
from lanternway.plans.columns import (
    CASUALTIES,
    DERIVED_COLUMNS,
    FIRST_REPORT_ORDER,
    LAST_REPORT_ORDER,
    ACCIDENT_KEY,
    PARTY_IDENTITY,
    PARTY_RECORD_COLUMNS,
    TYPE_ATTRIBUTES,
    ColumnExpr,
    get_source_columns,
    select_columns,
)
from lanternway.plans.slices import Slice
from lanternway.sources.accident_rows import (
    IS_VALID,
    KEY_FORMATS,
    APPROX_ACCIDENT_KEY,
    ROW_FORMATS,
    check_rows,
)

# Later reports overwrite these columns. All others keep their first reported value.
UPDATABLE_COLUMNS = (
    *TYPE_ATTRIBUTES,
    *CASUALTIES,
    "weather_condition",
    "hit_and_run",
    *LAST_REPORT_ORDER,
)

_RAW_ACCIDENT_KEY = ("accident_at", "point_lon", "point_lat")

# Expressions over validated rows. Unlisted columns are the trimmed text of the same-named field.
_PARSE_EXPRESSIONS = {
    "accident_at": ColumnExpr("accident_at", ()),
    "longitude": ColumnExpr("point_lon", ()),
    "latitude": ColumnExpr("point_lat", ()),
    **{
        name: ColumnExpr(name, (name,))
        for name in (*FIRST_REPORT_ORDER, *LAST_REPORT_ORDER)
    },
    "death_count": ColumnExpr(
        "try_cast(regexp_extract(casualties_count, '死亡([0-9]+)') AS INT)",
        ("casualties_count",),
    ),
    "injury_count": ColumnExpr(
        "try_cast(regexp_extract(casualties_count, '受傷([0-9]+)') AS INT)",
        ("casualties_count",),
    ),
    "speed_limit_primary_party": ColumnExpr(
        text.parse_integer("speed_limit_primary_party", "[0-9]{1,4}"),
        ("speed_limit_primary_party",),
    ),
    "party_sequence": ColumnExpr(text.number("party_sequence"), ("party_sequence",)),
    "age": ColumnExpr(
        f"IF({text.strip('gender')} IN ('男', '女'), {text.parse_integer('age', '-?[0-9]{1,4}')}, -1)",
        ("age", "gender"),
    ),
    "hit_and_run": ColumnExpr(
        f"IF({text.strip('hit_and_run')} = '是', 1, 0)", ("hit_and_run",)
    ),
}


class Facts(ABC):
    """Accident and party facts. Only the columns that an analysis requests are computed.

    Column names are defined in `lanternway.plans.columns`. Every analysis runs unchanged on landed
    rows (`LandedFacts`) and on the warehouse (`Warehouse.facts()`).
    """

    # The join key from parties to accidents, all columns available on party records,
    # and the derived columns that are already stored on the records.
    accident_key: Sequence[str]
    party_columns: Sequence[str]
    precomputed: Sequence[str] = ()
    _times = Slice()

    def during(self, selection: Slice) -> Self:
        """Return a copy restricted to the accidents that match the selection's time filters."""
        filtered = copy(self)
        filtered._times = selection.times()
        return filtered

    def accidents(self, *columns: str) -> DataFrame:
        """Return one row per accident."""
        return self._selected(self._accidents(self._inputs_of(columns)), columns)

    def parties(self, *columns: str, cohort: ColumnExpr | None = None) -> DataFrame:
        """Return one row per party, with party and accident columns, optionally filtered by cohort."""
        required_columns = self._inputs_of(
            [*columns, *(cohort.inputs if cohort else ())]
        )
        accident_columns = [
            name for name in required_columns if name not in self.party_columns
        ]
        facts = self._around(cohort, required_columns) if cohort else self
        parties = facts._parties(
            [name for name in required_columns if name in self.party_columns]
        )
        if accident_columns:
            accidents = facts._accidents(accident_columns).selectExpr(
                *self.accident_key, *accident_columns
            )
            parties = self._with_accidents(parties, accidents)
        return self._selected(
            parties.filter(cohort.sql) if cohort else parties, columns
        )

    def _with_accidents(self, parties: DataFrame, accidents: DataFrame) -> DataFrame:
        return adaptive_skew_join(parties, accidents.hint("merge"), self.accident_key)

    def _inputs_of(self, columns: Sequence[str]) -> list[str]:
        return get_source_columns([*columns, *self._times.columns()], self.precomputed)

    def _selected(self, records: DataFrame, columns: Sequence[str]) -> DataFrame:
        if filter_columns := self._times.columns():
            records = self._times.apply(
                select_columns(records, *columns, *filter_columns)
            )
        return select_columns(records, *columns)

    def _around(self, cohort: ColumnExpr, columns: Sequence[str]) -> "Facts":
        """Return facts that include at least the cohort's accidents and the given columns."""
        return self

    @abstractmethod
    def _accidents(self, columns: Sequence[str]) -> DataFrame:
        """Return accident records with the accident key and at least the given source columns."""

    @abstractmethod
    def _parties(self, columns: Sequence[str]) -> DataFrame:
        """Return party records with the accident key and at least the given source columns."""


class LandedFacts(Facts):
    """Facts built by deduplicating landed accident rows. Invalid rows are excluded.

    `landing_order` names the integer columns that order the rows within a delivery. Rows are grouped
    by parsed timestamp and coordinates; text cleaning and ID hashing run after deduplication.
    """

    accident_key = ACCIDENT_KEY
    party_columns = (*ACCIDENT_KEY, *PARTY_RECORD_COLUMNS)

    def __init__(
        self,
        landed: DataFrame,
        landing_order: Sequence[str] = ("row_id",),
        calendar: Calendar = Calendar(),
    ):
        self._landed = landed
        self._calendar = calendar
        self._landing_order = landing_order
        self._arrival = ["delivered_at", *landing_order]

    def rows(self, *columns: str) -> DataFrame:
        """Return all valid rows, typed, before duplicates and corrections are resolved."""
        return self._selected(
            parse_typed_rows(self._valid(), get_source_columns(columns)), columns
        )

    def combinations(self, *fields: str) -> DataFrame:
        """Return the distinct combinations of text fields in valid rows, including superseded rows."""
        raw_values = self._valid().selectExpr(*fields).distinct()
        return raw_values.selectExpr(*map(_typed_column_sql, fields)).distinct()

    def versions(self, *columns: str) -> DataFrame:
        """Return the first row for each accident and `delivered_at`."""
        first_pick = first(_fields(columns), by=self._landing_order)
        first_rows = deduplicate_by_key(
            self._valid(), [*_RAW_ACCIDENT_KEY, "delivered_at"], first_pick
        )
        return parse_typed_rows(first_rows, ["delivered_at", *columns])

    def _valid(self) -> DataFrame:
        return check_rows(self._landed, self._calendar).filter(IS_VALID)

    def _accidents(self, columns: Sequence[str]) -> DataFrame:
        latest_delivery_first_row_order = [
            "delivered_at",
            *(f"~{name}" for name in self._landing_order),
        ]
        return self._records(
            self._valid(), (), columns, latest_delivery_first_row_order
        )

    def _parties(self, columns: Sequence[str]) -> DataFrame:
        keyed_rows = with_sql_columns(
            self._valid(), **{name: _reading(name).sql for name in PARTY_IDENTITY}
        )
        non_key_columns = [name for name in columns if name not in PARTY_IDENTITY]
        return self._records(keyed_rows, PARTY_IDENTITY, non_key_columns, self._arrival)

    def _records(
        self,
        df: DataFrame,
        identity_columns: Sequence[str],
        columns: Sequence[str],
        update_order: list[str],
    ) -> DataFrame:
        """Deduplicate to one record per accident key and `identity_columns`.

        Immutable columns come from the first row, updatable ones from the last by `update_order`.
        """
        immutable = [name for name in columns if name not in UPDATABLE_COLUMNS]
        updatable = [name for name in columns if name in UPDATABLE_COLUMNS]
        if not set(immutable).isdisjoint(FIRST_REPORT_ORDER):
            df = with_sql_columns(
                df, **dict(zip(FIRST_REPORT_ORDER, LAST_REPORT_ORDER, strict=True))
            )
        picks = first(_fields(immutable), by=self._arrival), pick_last(
            _fields(updatable), by=update_order
        )
        return parse_typed_rows(
            self._reduce(df, [*_RAW_ACCIDENT_KEY, *identity_columns], *picks),
            columns,
            keep=identity_columns,
        )

    def _reduce(
        self, df: DataFrame, key: Sequence[str], *picks: ColumnPick
    ) -> DataFrame:
        return deduplicate_by_key(df, key, *picks)

    def _around(self, cohort: ColumnExpr, columns: Sequence[str]) -> Facts:
        """Drop most accidents with no row in the cohort, using a Bloom filter before any costly step.

        The remaining accidents keep all their rows, because any row may correct the accident or be
        an earlier report of a party.
        """
        if not self._shows_in_one_row(cohort):
            return self
        required_fields = _fields([*self._arrival, *PARTY_IDENTITY, *columns])
        fields = [name for name in self._landed.columns if name in required_fields]
        landed = self._landed.selectExpr(*dict.fromkeys([*ROW_FORMATS, *fields]))
        cohort_rows = landed.selectExpr(
            *KEY_FORMATS, *map(_typed_column_sql, cohort.inputs)
        ).filter(cohort.sql)
        candidate_rows = bloom_semi_join(landed, cohort_rows, APPROX_ACCIDENT_KEY)
        valid_rows = check_rows(candidate_rows, self._calendar).filter(IS_VALID)
        if not set(columns).issubset(self.party_columns):
            valid_rows = with_reusable_shuffle(
                valid_rows.selectExpr(*_RAW_ACCIDENT_KEY, *fields)
            )
        return ValidFacts(valid_rows, self._landing_order)

    def _shows_in_one_row(self, cohort: ColumnExpr) -> bool:
        """Check whether a cohort filters only on non-key fields that come from the same landed row."""
        origins = {
            (name in self.party_columns, name in UPDATABLE_COLUMNS)
            for name in cohort.inputs
        }
        attribute_fields = (
            set(self._landed.columns) - KEY_FORMATS.keys() - DERIVED_COLUMNS.keys()
        )
        return len(origins) == 1 and attribute_fields.issuperset(cohort.inputs)


class ValidFacts(LandedFacts):
    """Facts from rows that have already passed `check_rows`."""

    def _valid(self) -> DataFrame:
        return self._landed

    def _around(self, cohort: ColumnExpr, columns: Sequence[str]) -> Facts:
        return self


class PartitionedFacts(ValidFacts):
    """Facts whose records are deduplicated in, and remain in, their accident's assigned partition.

    `task` is a SQL expression over the `ACCIDENT_KEY` columns that selects one of `num_partitions`
    partitions. String fields in `dictionaries` are dictionary-encoded for the shuffle.
    """

    def __init__(
        self,
        valid_rows: DataFrame,
        landing_order: Sequence[str],
        task: str,
        num_partitions: int,
        dictionaries: FieldDictionaries,
    ):
        super().__init__(valid_rows, landing_order)
        self._task = task
        self._tasks = num_partitions
        self._wordings = dictionaries

    def _reduce(
        self, df: DataFrame, key: Sequence[str], *picks: ColumnPick
    ) -> DataFrame:
        typed = with_sql_columns(
            df, **{name: _reading(name).sql for name in ACCIDENT_KEY}
        )
        string_columns = {name for name, dtype in typed.dtypes if dtype == "string"}
        dictionaries = {
            name: values
            for name, values in self._wordings.items()
            if name in string_columns
        }
        column_groups = (key, *(pick.columns for pick in picks))
        codecs = [
            DictionaryCodec(f"_codes{i}", fields, dictionaries)
            for i, fields in enumerate(column_groups)
        ]
        encoded = with_sql_columns(typed, _task=self._task)
        for codec in codecs:
            encoded = codec.encode(encoded)
        key, *pick_columns = (codec.columns for codec in codecs)
        records = deduplicate_by_key(
            encoded.repartitionById(self._tasks, "_task"),
            [*key, "_task"],
            *(
                replace(pick, columns=columns)
                for pick, columns in zip(picks, pick_columns)
            ),
        )
        for codec in codecs:
            records = codec.decode(records)
        return records


def parse_typed_rows(
    validated_rows: DataFrame, columns: Sequence[str], keep: Sequence[str] = ()
) -> DataFrame:
    """Parse the accident key and the named columns from the raw text of validated rows."""
    return validated_rows.selectExpr(
        *map(_typed_column_sql, dict.fromkeys([*ACCIDENT_KEY, *columns])), *keep
    )


def _reading(name: str) -> ColumnExpr:
    return _PARSE_EXPRESSIONS.get(name) or ColumnExpr(text.strip_to_null(name), (name,))


def _typed_column_sql(name: str) -> str:
    return f"{_reading(name).sql} AS {name}"


def _fields(columns: Iterable[str]) -> list[str]:
    """Return the landed fields that the columns are parsed from."""
    return list(
        dict.fromkeys(field for name in columns for field in _reading(name).inputs)
    )
