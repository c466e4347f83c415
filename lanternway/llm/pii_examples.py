"""Synthetic labelled sentences for training the default PII tagger.

Every value is generated from a template and surrounded by random words, so the tagger learns word
shapes and context keywords rather than a language's vocabulary. Add hand-labelled rows to adapt it
to a corpus.
"""

import random
import re
import string

import pyarrow as pa

from lanternway.llm.shapes import CONTEXT_KEYWORDS

# «» encloses the labelled span. <key> is a keyword from CONTEXT_KEYWORDS[key], <Key> is the same
# capitalized, and <word> is a random word. {9:3-5} is 3 to 5 characters from _ALPHABETS["9"].
TEMPLATES = {
    "email": (
        "«<word> [at] <word> [dot] <ending>»",
        "«<word>.<word> (at) <word> (dot) <ending>»",
        "«<word>[at]<word>.<ending>»",
        "«<word> at <word> dot <ending>»",
    ),
    "ip": (
        "«{9:4}:{x:3-4}:{x:4}:{x:4}:{x:1-4}:{x:4}:{x:3-4}:{x:4}»",
        "«fe80::{x:4}:{x:4}:{x:4}»",
    ),
    "card": (
        "<card> «{9:15-16}»",
        "<Card>: «{9:16}»",
        "<card> <word> «{9:4} {9:4} {9:4} {9:4}»",
    ),
    "phone": (
        "«({9:3}) {9:3}-{9:4}»",
        "«+{9:1-2} ({9:3}) {9:3}-{9:4}»",
        "«{9:3}-{9:3}-{9:4}»",
        "<phone> «{9:3}.{9:3}.{9:4}»",
        "<Phone>: «{9:3-5} {9:6-8}»",
        "<Phone>. «{9:2} {9:2} {9:2} {9:2} {9:2}»",
        "<phone> «{9:10}»",
    ),
    "name": (
        "<Title>. «<Word> <Word>» <word>",
        "<Title> «<Word> <Word>»",
        "<Title>. «<Word>» <word>",
        "<Title> «<Word>»",
        "<Name>: «<Word> <Word>»",
        "<name> is «<Word> <Word>»",
    ),
    "address": (
        "«{9:1-4} <Word> <Street>»",
        "«{9:1-4} <Word> <Word> <Street>»",
        "«{9:1-3} <street> <Word>» <word>",
    ),
    "birth_date": (
        "<birth> «{9:4}-{9:2}-{9:2}»",
        "<birth> on «{9:1-2}/{9:1-2}/{9:4}»",
        "<Birth>: «{9:2}.{9:2}.{9:4}»",
    ),
    "identity": (
        "«{9:3}-{9:2}-{9:4}»",
        "<Identity>: «{9:9}»",
        "<identity> «{A:1-2}{9:7-8}»",
    ),
    "account": (
        "«{A:2}{9:2} {9:4} {9:4} {9:4} {9:4} {9:2}»",
        "«{A:2}{9:18-25}»",
        "<Account>: «{9:8-12}»",
    ),
    "secret": (
        '<secret> = "«{x:24-64}»"',
        "<word>_<secret>=«{z:20-40}»",
        "<Secret>: «{z:10-40}»",
        "<secret>: '«{x:32-40}»'",
        "<Secret> «{z:24-60}»",
    ),
}
# Hard negatives: text that resembles PII but is not.
NEGATIVE_TEMPLATES = (
    "<harmless> {9:1-16}",
    "<Harmless>: {x:32-64}",
    "<harmless> {9:1}.{9:1-2}.{9:1-3}",
    "<Harmless> (c) {9:4} <Word> <Word>",
    "<Word> <Word> <Word>",
    "{A:2-4} {A:2}-{A:2} {9:1}.{9:1}",
    "{A:3-12}!! {A:2-12}!!",
    "{9:1-5}",
    "{9:1-4} {9:1-6} {9:1-6} {9:1-4} {9:1-6}",
    "{9:4} {9:4} {9:4} {9:4}",
    "{9:4}-{9:4}-{9:4}-{9:4}",
    "{9:6-20}",
    "{x:6-64}",
    "{9:1-3}.{9:1-3}.{9:1-3}.{9:1-3}",
    "<word>.{9:1-2}@<word>{9:1}.<word>.<ending>",
    "https://<word>.<word>.<ending>/<word>/{9:1-5}",
    "{9:4}-{9:2}-{9:2}",
    "{9:1-2}/{9:1-2}/{9:4}",
    "{9:1-2}:{9:2}:{9:2}",
    "{9:1-4}-{9:1-4}",
    "${9:1-3},{9:3}.{9:2}",
    "({9:1-4})",
    '<word> = "<word>"',
    "<word>{!:3} <word> {!:1} <Word>",
    *(f"<{category}> <word>" for category in CONTEXT_KEYWORDS),
    *(f"<word>. <{category.title()}> <word>" for category in CONTEXT_KEYWORDS),
    "<word> at. <Word> at <word> at, <word>",
)
# Long runs of one word shape, as in headings, tables and spam, are also negative examples.
FILLER_TEMPLATES = (
    *("<Word>", "<Word>.", "<Word>,", "{A:1-9}", "{9:1-6}", "{x:2-8}"),
    *("<at>", "<At>", "<Title>", "<Street>", "<Secret>"),
)
_ALPHABETS = {
    "9": string.digits,
    "x": string.digits + "abcdef",
    "A": string.ascii_uppercase,
    "z": string.ascii_letters + string.digits * 2,
    "!": string.punctuation,
}
_PLACEHOLDER_PATTERN = re.compile(r"<(\w+)>|\{(.):(\d+)(?:-(\d+))?\}")
_SPANS_TYPE = pa.list_(
    pa.struct({"kind": pa.string(), "start": pa.int32(), "end": pa.int32()})
)


def generate_examples(n_rows: int = 3_000, seed: int = 0) -> pa.Table:
    """Generate a `(text, spans)` table, where each span is `(kind, start, end)` in code points."""
    rng = random.Random(seed)
    texts, spans = zip(*(_generate_sentence(rng) for _ in range(n_rows)))
    return pa.table({"text": pa.array(texts), "spans": pa.array(spans, _SPANS_TYPE)})


def _generate_sentence(rng: random.Random) -> tuple[str, list[tuple[str, int, int]]]:
    text = _generate_filler(rng, at_least=0)
    spans = []
    kinds = rng.sample([None, None, *rng.sample(list(TEMPLATES), 2)], 2)
    for kind, min_filler in zip(kinds, (1, 0)):
        phrase = _render_template(
            rng.choice(TEMPLATES[kind] if kind else NEGATIVE_TEMPLATES), rng
        )
        if kind:
            spans.append(
                (kind, len(text) + phrase.index("«"), len(text) + phrase.index("»") - 1)
            )
        text += re.sub("[«»]", "", phrase) + rng.choice([" ", " ", " ", ", ", ". "])
        text += _generate_filler(rng, at_least=min_filler)
    if rng.random() < 0.15:
        template = rng.choice(FILLER_TEMPLATES) + " "
        repeats = rng.randint(10, 40)
        text += (
            _render_template(template * repeats, rng)
            if repeats % 3 == 0
            else _render_template(template, rng) * repeats
        )
    return text.rstrip(), spans


def _generate_filler(rng: random.Random, at_least: int) -> str:
    options = ["<word> ", "<word>, ", "<word>. <Word> ", "<Word> <word> ", "<Word>. "]
    parts = rng.choices(options, [14, 2, 2, 1, 0.3], k=rng.randint(at_least, 5))
    return _render_template("".join(parts), rng)


def _render_template(template: str, rng: random.Random) -> str:
    def render_placeholder(match: re.Match) -> str:
        name, alphabet, min_length, max_length = match.groups()
        if alphabet:
            length = rng.randint(int(min_length), int(max_length or min_length))
            return "".join(rng.choices(_ALPHABETS[alphabet], k=length))
        if name.lower() in CONTEXT_KEYWORDS:
            word = rng.choice(CONTEXT_KEYWORDS[name.lower()].split())
        else:
            length = 1 + int(rng.gammavariate(2, 2.7))
            word = "".join(rng.choices(string.ascii_lowercase, k=length))
        return word.capitalize() if name[0].isupper() else word

    return _PLACEHOLDER_PATTERN.sub(render_placeholder, template)
