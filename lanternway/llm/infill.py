"""Fill-in-the-middle training examples (Bavarian et al., 2022), split using a sparse offset index.

Texts are processed as UTF-8 bytes and never decoded. Most characters are one byte long, so the
index stores only the position and extra byte count of each multibyte character. Converting between
code point and byte offsets then takes a binary search and an addition. The same structure maps
tokens to characters, since runs of letters are the only multi-character tokens.

The Python UDF returns only the split points. Spark slices the bytes and reorders the parts.
"""

from collections.abc import Iterator
from dataclasses import astuple, dataclass
from itertools import permutations, product

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    col,
    concat,
    conv,
    lit,
    sha2,
    substr,
    substring_index,
    when,
)

from lanternway.llm.batches import (
    to_bytes_list,
    chunk_by_size,
    sanitize_text,
    with_columns_evaluated_once,
)

UNITS = ("token", "character")
_SPLIT_FIELDS = ("n", "prefix_chars", "middle_chars", "prefix_bytes", "middle_bytes")


@dataclass(frozen=True)
class Sentinels:
    """Sentinel tokens that precede the prefix, suffix and middle.

    A sentinel must not contain or overlap another, or overlap itself.
    """

    prefix: str = "<P>"
    suffix: str = "<S>"
    middle: str = "<M>"

    def __post_init__(self) -> None:
        tokens = astuple(self)
        nested = any(token in other for token, other in permutations(tokens, 2))
        overlapping = any(
            other.startswith(token[i:])
            for token, other in product(tokens, tokens)
            for i in range(1, len(token))
        )
        if nested or overlapping:
            raise ValueError(
                f"the sentinels {tokens} couldn't be told apart in every output"
            )


class OffsetIndex:
    """Converts offsets between coarse units (e.g. characters) and fine units (e.g. bytes).
    Only units wider than one are stored, as fine-unit `starts` and `extra_widths` (width - 1).
    """

    def __init__(self, starts: np.ndarray, extra_widths: np.ndarray):
        self._excess_before = np.concatenate(
            [[0], np.cumsum(extra_widths, dtype=np.int64)]
        )
        self._fine = starts
        self._coarse = starts - self._excess_before[:-1]

    def to_fine(self, offsets: np.ndarray) -> np.ndarray:
        return offsets + self._excess_before[np.searchsorted(self._coarse, offsets)]

    def to_coarse(self, offsets: np.ndarray) -> np.ndarray:
        return offsets - self._excess_before[np.searchsorted(self._fine, offsets)]


def build_multibyte_index(utf8: np.ndarray) -> OffsetIndex:
    """Map code point offsets to byte offsets. A character's lead byte determines its width."""
    starts = np.flatnonzero(utf8 >= 0xC0)
    return OffsetIndex(starts, 1 + (utf8[starts] >= 0xE0) + (utf8[starts] >= 0xF0))


def _build_token_index(utf8: np.ndarray, char_index: OffsetIndex) -> OffsetIndex:
    """Map token offsets to code point offsets."""
    is_letter = (utf8 | 0x20) - np.uint8(ord("a")) < 26
    starts, ends = (
        np.flatnonzero(np.diff(is_letter, prepend=False, append=False)).reshape(-1, 2).T
    )
    return OffsetIndex(char_index.to_coarse(starts), ends - starts - 1)


def fill_in_middle(
    docs: DataFrame,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
    unit: str = "token",
    percent: int = 90,
    suffix_first_percent: int = 20,
    sentinels: Sentinels = Sentinels(),
    seed: int = 1,
) -> DataFrame:
    """Split `percent` of the texts at two random points and move the middle to the end.

    `unit` is a character or a token (a run of ASCII letters, or any other single character). The
    split points and `form` are derived from the SHA-256 of `<seed>:<id>`, so results are
    deterministic. `output` is the unsplit text for 'plain'; the prefix, suffix and middle, each
    preceded by its sentinel, for 'psm'; and the suffix, prefix and middle for 'spm'. Also adds `n`,
    the number of units, and `prefix_chars` and `middle_chars`, which are lengths in code points
    (null for 'plain'). No shuffle is required.

    Null text is treated as empty, and invalid UTF-8 is replaced with U+FFFD. Empty texts and texts
    containing a sentinel stay plain. Long texts can be split at any position, and equal split
    points give an empty middle. Duplicate rows produce identical output, and a null id is hashed as
    an empty string. Other columns pass through, unless overwritten by an output column of the same
    name. Empty input returns no rows.
    """
    if unit not in UNITS or not (
        0 <= percent <= 100 and 0 <= suffix_first_percent <= 100
    ):
        raise ValueError(
            f"the unit must be one of {UNITS}, and percentages from 0 to 100"
        )
    digest = sha2(concat(lit(f"{seed}:"), sanitize_text(id_col)), 256)
    hashes = [
        conv(digest.substr(pos, 8), 16, 10).cast("bigint") for pos in (1, 9, 17, 25)
    ]
    text = sanitize_text(text_col)
    is_plain = (text == "") | (hashes[2] % 100 >= percent)
    for sentinel in astuple(sentinels):
        is_plain |= text.contains(sentinel)
    form = (
        when(is_plain, "plain")
        .when(hashes[3] % 100 < suffix_first_percent, "spm")
        .otherwise("psm")
    )

    @arrow_udf(", ".join(f"{name} BIGINT" for name in _SPLIT_FIELDS))
    def find_split_points(
        batches: Iterator[tuple[pa.Array, pa.Array, pa.Array]],
    ) -> Iterator[pa.Array]:
        for texts, *hash_arrays in batches:
            for chunk in chunk_by_size(pc.binary_length(texts)):
                yield _compute_split_points(
                    to_bytes_list(texts[chunk]),
                    np.array([arr[chunk] for arr in hash_arrays]),
                    unit,
                )

    def build_output_columns(split: Column) -> dict[str, Column]:
        utf8 = text.cast("binary")
        prefix_bytes = split.prefix_bytes
        middle_bytes = split.middle_bytes
        prefix, suffix, middle = (
            concat(lit(sentinel), substr(utf8, *span).cast("string"))
            for sentinel, span in (
                (sentinels.prefix, (lit(1), prefix_bytes)),
                (sentinels.suffix, (prefix_bytes + middle_bytes + 1,)),
                (sentinels.middle, (prefix_bytes + 1, middle_bytes)),
            )
        )
        return {
            "n": split.n,
            "form": split.form,
            "prefix_chars": when(split.form != "plain", split.prefix_chars),
            "middle_chars": when(split.form != "plain", split.middle_chars),
            "output": when(split.form == "psm", concat(prefix, suffix, middle))
            .when(split.form == "spm", concat(suffix, prefix, middle))
            .otherwise(text),
        }

    return with_columns_evaluated_once(
        docs,
        find_split_points(text, *hashes[:2]).withField("form", form),
        build_output_columns,
    )


def restore_texts(examples: DataFrame, sentinels: Sentinels = Sentinels()) -> DataFrame:
    """Invert `fill_in_middle`, rebuilding the text as `restored` from only `output` and `form`.

    The result is null if `output` or `form` is null. All rows and other columns are preserved.
    """
    output, form = col("output"), col("form")
    context = substring_index(output, sentinels.middle, 1)

    def extract_part(start_sentinel: str, end_sentinel: str) -> Column:
        return substring_index(
            substring_index(context, start_sentinel, -1), end_sentinel, 1
        )

    reassembled = concat(
        extract_part(sentinels.prefix, sentinels.suffix),
        substring_index(output, sentinels.middle, -1),
        extract_part(sentinels.suffix, sentinels.prefix),
    )
    restored = when(form == "plain", output).when(form.isin("psm", "spm"), reassembled)
    return examples.withColumn("restored", restored)


def _compute_split_points(
    texts: list[bytes], hashes: np.ndarray, unit: str
) -> pa.StructArray:
    """Compute split points for a batch of texts, joined with spaces so they can share one index."""
    utf8 = np.frombuffer(b" ".join(texts), np.uint8)
    sizes = np.fromiter(map(len, texts), np.int64, len(texts))
    ends = np.cumsum(sizes + 1) - 1
    char_index = build_multibyte_index(utf8)
    unit_index = _build_token_index(utf8 if unit == "token" else utf8[:0], char_index)

    start, end = unit_index.to_coarse(
        char_index.to_coarse(np.array([ends - sizes, ends]))
    )
    char_offsets = unit_index.to_fine(
        np.vstack([start, start + np.sort(hashes % (end - start + 1), axis=0)])
    )
    lengths = (
        *np.diff(char_offsets, axis=0),
        *np.diff(char_index.to_fine(char_offsets), axis=0),
    )
    return pa.StructArray.from_arrays([end - start, *lengths], _SPLIT_FIELDS)
