"""Dictionary encoding of repeated strings, to reduce the shuffle size of wide rows."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from lanternway.functions.sql import array_of, with_sql_columns, literal
from lanternway.operators.fetch import collect_small
from lanternway.operators.reuse import with_pushdown_barrier

MAX_DICTIONARY_SIZE = 255
MAX_ENTRY_BYTES = 200
_WORD_BITS = 63

FieldDictionaries = Mapping[str, Sequence[str]]


def build_dictionaries(
    sample_df: DataFrame, fields: Sequence[str]
) -> FieldDictionaries:
    """Return each field's top repeated values, most frequent first, excluding any with a comma."""
    values_df = sample_df.unpivot([], list(fields), "field", "wording").filter(
        f"octet_length(wording) <= {MAX_ENTRY_BYTES} AND is_valid_utf8(wording)"
        " AND NOT contains(wording, ',')"
    )
    ranked_df = with_sql_columns(
        values_df.groupBy("field", "wording").count().filter("count > 1"),
        place="row_number() OVER (PARTITION BY field ORDER BY count DESC, wording)",
    )
    top_values_df = ranked_df.filter(f"place <= {MAX_DICTIONARY_SIZE}").select(
        "field", "place", "wording"
    )
    dictionaries = {}
    for field, _, value in sorted(
        collect_small(top_values_df, "wordings", MAX_DICTIONARY_SIZE * len(fields))
    ):
        dictionaries.setdefault(field, []).append(value)
    return dictionaries


class DictionaryCodec:
    """Bit-packs the fields that have a dictionary into 64-bit words, and decodes them again.

    If a value is missing from its dictionary, the word is negative and a fallback column holds the
    raw strings of all its fields. So for any dictionaries, two rows are equal on the encoded
    `columns` if and only if they are equal on the original fields.
    """

    def __init__(
        self, name: str, fields: Sequence[str], dictionaries: FieldDictionaries
    ):
        self._wordings = dictionaries
        self._words: dict[str, dict[str, tuple[int, int]]] = {}
        self.columns = [field for field in fields if field not in dictionaries]
        used_bits = _WORD_BITS
        for field in (field for field in fields if field in dictionaries):
            bit_width = len(dictionaries[field]).bit_length()
            if used_bits + bit_width > _WORD_BITS:
                word, used_bits = f"{name}_{len(self._words)}", 0
                self.columns += [word, f"{word}_texts"]
            self._words.setdefault(word, {})[field] = (used_bits, 2**bit_width - 1)
            used_bits += bit_width

    def encode(self, df: DataFrame) -> DataFrame:
        """Add the packed word columns and their fallback string columns."""
        for word, layout in self._words.items():
            codes = (
                f"shiftleft({self._code(field)}, {offset})"
                for field, (offset, _) in layout.items()
            )
            fallback = {
                f"{word}_texts": f"IF({word} < 0, array({', '.join(layout)}), NULL)"
            }
            # A single projection for all words would generate code too large to JIT-compile.
            df = with_sql_columns(
                with_pushdown_barrier(df, **{word: " | ".join(codes)}), **fallback
            )
        return df

    def decode(self, df: DataFrame) -> DataFrame:
        """Restore the original fields from the encoded `columns`."""
        for word, layout in self._words.items():
            dictionaries_sql = ", ".join(
                array_of(self._wordings[field]) for field in layout
            )
            codes_sql = ", ".join(
                f"int(shiftright({word}, {offset}) & {mask})"
                for offset, mask in layout.values()
            )
            lookup_sql = f"zip_with(array({dictionaries_sql}), array({codes_sql}), (known, no) -> get(known, no))"
            df = with_sql_columns(df, _texts=f"coalesce({word}_texts, {lookup_sql})")
            df = with_sql_columns(
                df, **{field: f"get(_texts, {i})" for i, field in enumerate(layout)}
            )
        return df.drop("_texts")

    def _code(self, field: str) -> str:
        """Build SQL for the dictionary index: one past the last for null, -1 for unknown values."""
        dictionary = self._wordings[field]
        return f"coalesce(find_in_set({field}, {literal(','.join(dictionary))}), {len(dictionary) + 1}) - 1L"
