"""Small synthetic corpora for tests."""

import random
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.builders import make_df

SYLLABLES = {
    "en": "th he in er an re on ing the and ly ed".split(),
    "de": "sch ein ung ich ü ä keit ver ge zu pf ß".split(),
    "fr": "é è eau oi que le ment ç aux ier ou ê".split(),
}
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n",
    "One",
    "ÀB Àb àB x y\x1cz\x85w",
    "a\x00b 😀 漢字 \U0010ffff",
    "so so so so so so so so",
]
# Output and intermediate column names used by the operators, plus names that need quoting.
CONFLICTING_COLUMNS = (
    "id node a b key score rank kept count label spans ids slot block host training vector"
    " component_id language decoded _row _hash doc lot bucket part with.dot with`tick"
).split()


def generate_prose(rng: random.Random, num_words: int, language: str = "en") -> str:
    """Generate sentences of random words, with a few sentences per line."""
    text = ""
    while num_words > 0:
        sentence_length = min(num_words, rng.randint(4, 14))
        word_syllables = (
            rng.choices(SYLLABLES[language], k=rng.randint(1, 4))
            for _ in range(sentence_length)
        )
        text += " ".join(map("".join, word_syllables)).capitalize() + rng.choice(
            [". ", ". ", ".\n"]
        )
        num_words -= sentence_length
    return text.strip()


def documents(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Build a documents DataFrame with zero-based IDs and extra columns to test name collisions."""
    return with_conflicting_columns(
        make_df(spark, "doc_id BIGINT, text STRING", enumerate(texts))
    )


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: lit("extra") for name in CONFLICTING_COLUMNS})


def get_query_plan(df: DataFrame, capsys) -> str:
    df.explain()
    return capsys.readouterr().out
