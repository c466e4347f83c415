"""Tests for language identification. All hosts and pages are synthetic."""

import random
import string
from itertools import product

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from lanternway.llm.language import (
    identify_languages,
    train_text_model,
    extract_text_and_declared_language,
)
from lanternway.llm.queries import corpus_languages
from lanternway.operators.joins import BROADCAST_BYTES_SETTING
from tests.builders import make_df, collect_sorted
from tests.comparing import settings
from tests.llm.samples import (
    SYLLABLES,
    documents,
    generate_prose,
    with_conflicting_columns,
)

PAGES_SCHEMA = "doc_id BIGINT, text STRING, url STRING, declared STRING"
# Equally frequent in every language's training data, so it carries no signal on its own.
NEUTRAL_TEXT = "xylyx"


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(0)
    rows = [
        (
            f"{tag.upper()}-x",
            generate_prose(rng, 600, tag).encode()[:2000].decode(errors="ignore"),
        )
        for tag in [*SYLLABLES] * 20
    ]
    rows += [(tag, f"{NEUTRAL_TEXT} " * 50) for tag in SYLLABLES]
    rows += [(None, "x"), ("", "x"), ("it", None), ("pt", "123")]
    return train_text_model(make_df(spark, "lang STRING, text STRING", rows))


def collect_language_predictions(spark, model, rows, **options):
    pages_df = with_conflicting_columns(
        make_df(spark, PAGES_SCHEMA, [(i, *row) for i, row in enumerate(rows)])
    )
    predictions_df = identify_languages(
        pages_df, model, address_col="url", declared_col="declared", **options
    )
    return sorted(predictions_df.collect())


def test_identifies_language_of_held_out_texts(spark, model):
    rng, tags = random.Random(1), [*SYLLABLES] * 50
    docs_df = documents(spark, [generate_prose(rng, 6, tag) for tag in tags])
    predictions = collect_sorted(
        identify_languages(docs_df, model, wanted=["de"]),
        "doc_id",
        "language",
        "accepted",
    )
    assert model.languages == ["de", "en", "fr"]
    assert predictions == [(i, tag, tag == "de") for i, tag in enumerate(tags)]


@pytest.mark.parametrize(
    "broadcast_bytes", ["0", "1000000"], ids=["salted", "broadcast"]
)
def test_each_metadata_signal_disambiguates_neutral_text(spark, model, broadcast_bytes):
    rng = random.Random(2)
    expected_languages = {
        ("https://user@FR.multi.example:80/x", None): "fr",
        ("http://new.multi.example", None): "en",
        ("new.site.de/page", None): "de",
        (None, "fr-CA"): "fr",
    }
    rows = [(NEUTRAL_TEXT, *metadata) for metadata in expected_languages]
    rows.append((generate_prose(rng, 40, "de"), "fr.multi.example", "en"))
    for i in range(60):
        rows.append((generate_prose(rng, 20, "fr"), "fr.multi.example", "fr"))
        rows.append((generate_prose(rng, 20, "de"), f"site{i}.de", None))
        rows += [(generate_prose(rng, 20, "en"), f"blog{i}.multi.example", "en")] * 3
    with settings(spark, {BROADCAST_BYTES_SETTING: broadcast_bytes}):
        predictions = collect_language_predictions(spark, model, rows)
    assert [row.language for row in predictions[:5]] == [
        *expected_languages.values(),
        "de",
    ]
    assert len(predictions) == len(rows)


def test_downweights_language_tag_declared_by_every_page(spark, model):
    rng = random.Random(3)
    texts = [(generate_prose(rng, 20, tag), tag) for tag in [*SYLLABLES] * 200]

    def get_confidence(rows):
        return collect_language_predictions(
            spark, model, [(NEUTRAL_TEXT, None, "en"), *rows]
        )[0].confidence

    assert get_confidence([(text, None, tag) for text, tag in texts]) > 0.95
    assert get_confidence([(text, None, "en") for text, _ in texts]) < 0.7


def test_handles_edge_case_rows(spark, model):
    long_text = "1 " * 600_000 + generate_prose(random.Random(4), 30, "fr")
    rows = [
        (text, "same.host", "en")
        for text in (None, "", "12 ?!", "Это другой язык, не наш.")
    ]
    rows += [(long_text, "::not a url", "tlh"), *[(NEUTRAL_TEXT, None, None)] * 2]
    predictions = collect_language_predictions(spark, model, rows)
    assert [(row.language, row.accepted) for row in predictions[:5]] == [
        *[("und", False)] * 4,
        ("fr", True),
    ]
    assert (
        predictions[0].confidence == 0
        and not predictions[5].accepted
        and predictions[5][1:] == predictions[6][1:]
    )


def test_handles_empty_input_and_empty_training_set(spark, model):
    assert identify_languages(documents(spark, []), model).isEmpty()
    empty_model = train_text_model(make_df(spark, "lang STRING, text STRING", []))
    predictions_df = identify_languages(documents(spark, ["word"]), empty_model)
    assert collect_sorted(predictions_df) == [(0, "und", 1, "und", False)]


def test_extracts_text_and_declared_language_from_html(spark):
    pages = [
        '<HTML dir=ltr LANG="de-AT"><script>x="</p>"</script><nav>menu</nav><p>Hallo&amp;du<!-- ',
        "<html><meta content='fr' http-equiv='Content-Language'><p lang=en>Salut",
        "plain",
        None,
    ]
    extracted_df = extract_text_and_declared_language(
        make_df(spark, "no INT, html STRING", enumerate(pages))
    )
    assert collect_sorted(extracted_df, "no", "declared", "trim(text)") == [
        (0, "de", "Hallo&du"),
        (1, "fr", "Salut"),
        (2, None, "plain"),
        (3, None, ""),
    ]


def test_extraction_preserves_visible_text(spark):
    expected_by_html = {
        "<nav-bar>eins</nav-bar><style-guide>zwei<footer>drei<p>vier": "eins zwei drei vier",
        "&#20013;&#x6587; caf&eacute; &uuml;ber &lt;b&gt; 1 < 2 > 0": "中文 café über <b> 1 < 2 > 0",
        "<nav>x" * 50_000
        + "<nav>"
        + "<a>menu</a>" * 50_000
        + "</nav>": " ".join("x" * 50_000),
    }
    extracted_df = extract_text_and_declared_language(
        make_df(spark, "no INT, html STRING", enumerate(expected_by_html))
    )
    assert [
        " ".join(text.split()) for _, text in collect_sorted(extracted_df, "no", "text")
    ] == [*expected_by_html.values()]


def test_trains_on_hundreds_of_languages_and_ignores_invalid_tags(spark):
    tags = ["".join(pair) for pair in product(string.ascii_lowercase, repeat=2)][:300]
    rows = [(tag, f"{tag}z " * 9) for tag in tags] + [
        (f"junk{i}", "word") for i in range(300)
    ]
    large_model = train_text_model(
        make_df(spark, "lang STRING, text STRING", rows).coalesce(1)
    )
    assert large_model.languages == tags
    predictions_df = identify_languages(documents(spark, ["kqz kqz kqz"]), large_model)
    assert collect_sorted(predictions_df, "language", "accepted") == [("kq", True)]


def test_posteriors_match_reference_implementation(spark, model):
    rng = random.Random(5)
    classes = [*model.languages, "und"]
    hosts = [(rng.choice("abc"), rng.choice("xy"), rng.choice("pq")) for _ in range(90)]
    texts = [
        rng.choice([NEUTRAL_TEXT, *rng.choice([*SYLLABLES.values()])[:3]])
        for _ in hosts
    ]
    tags = [rng.choice([None, *model.languages]) for _ in hosts]
    likelihoods = np.exp(model.log_likelihoods(pa.array(texts))[0])
    text_probs = likelihoods / likelihoods.sum(axis=1, keepdims=True)
    confusion_matrix = np.array(
        [
            text_probs[[declared == tag for declared in tags]].sum(axis=0)
            for tag in classes
        ]
    )
    confusion_matrix += 10 * (0.9 * np.eye(4) + 0.1 / 4)

    rows = zip(texts, map(".".join, hosts), tags)
    for i, prediction in enumerate(collect_language_predictions(spark, model, rows)):
        prior = (1 + text_probs.sum(axis=0)) / (4 + len(text_probs))
        domain_masks = [
            [host[start:] == hosts[i][start:] for host in hosts] for start in (2, 1, 0)
        ]
        for parent_rows, child_rows in zip(domain_masks, [*domain_masks[1:], [i]]):
            prior = (
                text_probs[parent_rows].sum(axis=0)
                - text_probs[child_rows].sum(axis=0)
                + 10 * prior
            )
            prior /= prior.sum()
        posterior = likelihoods[i] * prior
        if tags[i]:
            posterior *= confusion_matrix[
                classes.index(tags[i])
            ] / confusion_matrix.sum(axis=0)
        assert prediction.language == classes[posterior.argmax()]
        assert prediction.confidence == pytest.approx(posterior.max() / posterior.sum())


def test_corpus_languages_covers_documents_and_pages(spark, data_dir):
    predictions = corpus_languages(spark, data_dir).toArrow().to_pandas()
    docs, pages = (
        pq.read_table(f"{data_dir}/{name}.parquet") for name in ("documents", "pages")
    )
    assert (predictions.doc_id.count(), predictions.page_id.count()) == (
        len(docs),
        len(pages),
    )
    labelled = predictions[predictions.held_out].merge(docs.drop_null().to_pandas())
    assert (labelled.accepted & (labelled.language == labelled.lang)).mean() > 0.99
