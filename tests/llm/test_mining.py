"""Secrets, spelling variants and phrases against plain versions that look at every text or pair. All texts are made up."""

from __future__ import annotations

import random
import re
from collections import Counter
from itertools import pairwise

import numpy as np
import pytest

from spreadbook.llm import automata, credentials, phrases, quotient_filter, spelling, words
from spreadbook.sources.storage import shared_folder

SCHEMA = "doc_id long, text string, lang string"


def lower(text):
    return re.sub("[A-Z]+", lambda x: x[0].lower(), text)


def made_texts(seed, n=60):
    """Few words in many orders, with punctuation, tabs, line ends and capitals between them."""
    random.seed(seed)
    vocabulary = ["the", "of", "Éclair", "new", "york", "New", "a", "naïve", "x" * 300, "東京", "b-c"]
    return [" ".join(random.choices(vocabulary, k=50)).replace(" a ", random.choice([" a\t", ". ", "\n", " a, ", "  "])) for _ in range(n)]


def plain_phrases(rows, top, least):
    seen, totals = Counter(), Counter()
    for text, lang in rows:
        for piece in re.split("[.,;:!?\n-\r]", lower(text or "")):
            found = [x for x in re.split("[ \t]+", piece) if x]
            totals[lang or "und"] += len(found)
            seen.update((lang or "und", *found[i : i + k]) for k in (1, 2, 3) for i in range(len(found) - k + 1))
    frequent = {x: n for x, n in seen.items() if len(x) > 2 and n >= least}
    ranked = {}
    for (lang, *phrase), a in frequent.items():
        if any(len(y) > len(phrase) + 1 and y[0] == lang and 100 * n >= 50 * a and tuple(phrase) in (y[1:3], y[2:4]) for y, n in frequent.items()):
            continue
        cuts = [(seen[lang, *phrase[:k]], seen[lang, *phrase[k:]]) for k in range(1, len(phrase))]
        score, _, left, right = min((1_000_000 * a * a // (x * y), k, x, y) for k, (x, y) in enumerate(cuts))
        ranked.setdefault(lang, []).append((-score, -a, " ".join(phrase).encode(), left, right))
    return {(lang, i, p.decode(), -a, x, y, totals[lang], -score)
            for lang, some in ranked.items() for i, (score, a, p, x, y) in enumerate(sorted(some)[:top], 1)}


@pytest.mark.parametrize("top", [3, 2000])
def test_phrases_are_those_of_a_plain_count(spark, top):
    shared_folder(spark)
    rows = [(x, random.choice(["en", "fr", None])) for x in made_texts(1)] + [(None, "en"), ("", None), ("one", "de")]
    documents = spark.createDataFrame([(i, *x) for i, x in enumerate(rows)], SCHEMA).repartition(5)
    assert {tuple(x) for x in phrases.find_phrases(documents, top=top).collect()} == plain_phrases(rows, top, 10)


def test_words_that_share_a_number_get_others(spark, monkeypatch):
    """The first numbers have 8 bits, so many words share one."""
    shared_folder(spark)
    rows = [(" ".join(f"w{i % 400} w{i % 7}" for i in range(5000)), "en")]
    real = words.numbers
    monkeypatch.setattr(phrases, "numbers", lambda x, seed: real(x, seed) & np.uint64(255 if seed < 2 else -1 & (1 << 64) - 1))
    found = phrases.find_phrases(spark.createDataFrame([(1, *rows[0])], SCHEMA))
    assert {tuple(x) for x in found.collect()} == plain_phrases(rows, 2000, 10)


@pytest.mark.parametrize("range_bits", [0, 3, 17])
def test_filters_give_back_what_they_were_given(range_bits):
    random.seed(2)
    ngrams = [tuple(random.choice([0, 1, 5, 1 << 63, (1 << 64) - 1, random.getrandbits(64)]) for _ in range(3)) for _ in range(2000)]
    columns = quotient_filter.permute([np.array(x, np.uint64) for x in zip(*ngrams)])
    halves = [quotient_filter.count([x[at] for x in columns]) for at in (slice(0, 900), slice(900, None))]
    halves.append(quotient_filter.Counts(halves[0].columns, halves[0].counts * 1000))
    merged = Counter()
    stored = [[(i, quotient_filter.read(i, range_bits, **x)) for i, x in quotient_filter.filters(half, range_bits)] for half in halves]
    for number in {i for half in stored for i, _ in half}:
        found = quotient_filter.merge([x for half in stored for i, x in half if i == number])
        assert (np.diff(found.columns[0].astype(object)) >= 0).all()
        merged.update(dict(zip(zip(*(x.tolist() for x in quotient_filter.restore(found.columns))), found.counts.tolist())))
    expected = Counter(ngrams)
    expected.update({x: 1000 * n for x, n in Counter(ngrams[:900]).items()})
    assert merged == expected


def one_edit(a, b):
    if len(a) > len(b):
        a, b = b, a
    return a != b and (any(a == b[:i] + b[i + 1 :] for i in range(len(b))) if len(a) < len(b) else len(a) == len(b) and sum(x != y for x, y in zip(a, b)) == 1)


def test_variants_are_those_of_a_comparison_of_all_pairs(spark):
    shared_folder(spark)
    random.seed(3)
    base = ["variant", "aaaaaaa", "abababab", "étéétéé", "longer" * 8, "ÿÀÿÀÿÀ"]
    counted = {x: 50_000 for x in base}
    for _ in range(400):
        word, at = random.choice(list(counted)), random.randrange(6)
        word = random.choice([word[:at] + word[at + 1 :], word[:at] + random.choice("abé") + word[at:], word[:at] + "x" + word[at + 1 :]])
        counted.setdefault(word, random.choice([5, 5, 30, 200, 1001]))
    near = {x: [y for y in counted if one_edit(x, y)] for x in counted}
    form = {x: min(y, key=lambda w: (-counted[w], w)) for x, y in near.items() if y}
    form = {x: y for x, y in form.items() if counted[y] >= 5 * counted[x]}

    def root(word):
        return root(form[word]) if word in form else word

    expected = {(x, form.get(x), root(x), n, len(near[x]), counted.get(form.get(x))) for x, n in counted.items()}
    rows = [*counted.items(), (None, 7), ("nothing", None)]
    assert {tuple(x) for x in spelling.group_variants(spark.createDataFrame(rows, "word string, n long")).collect()} == expected
    assert max(len(x) for x in near.values()) > 5 and any(root(x) != y for x, y in form.items())


def test_words_are_runs_of_latin_letters(spark):
    texts = ["Ünïcode ÜNÏCODE word-word ", "×÷×÷×÷ łatwość o'clocks", None, "", "ßßßßßß" * 3000, "clocks­clocks"]
    found = {x.word: x.n for x in spelling.count_words(spark.createDataFrame([(i, x, None) for i, x in enumerate(texts)], SCHEMA), least=1).collect()}
    expected = Counter(x for text in texts for x in map(lower, re.findall("[A-Za-zÀ-ÿ]+", text or "")) if len(x) >= 6)
    assert found == expected


def test_inferred_automata_tell_formats_apart():
    """Keys of a made-up format: two letters, a dash, then digits."""
    random.seed(4)
    keys = [f"{random.choice(['ab', 'cd'])}-{random.randrange(10**11, 10**12)}".encode() for _ in range(500)]
    automaton = automata.Automaton(keys[:400])
    assert len(automaton.kept) < 30
    others = [b"ab-abcdefghijk", b"123456789012345", b"ordinary-words", b"ab", b""]
    data = np.frombuffer(b"".join(keys[400:] + others), np.uint8)
    sizes = np.array([len(x) for x in keys[400:] + others])
    scores = automata.likelihoods(automaton.tables(), data, np.cumsum(sizes) - sizes, sizes)
    assert scores[:100].min() > scores[100:103].max()
    one_by_one = [automata.likelihoods(automaton.tables(), np.frombuffer(x, np.uint8), np.zeros(1, int), np.array([len(x)]))[0] for x in (*keys[400:], *others)]
    np.testing.assert_allclose(scores, one_by_one)


def test_a_known_format_is_found_without_its_keyword(spark):
    """Made-up secrets. Those after a keyword teach the format; others stand alone."""
    shared_folder(spark)
    random.seed(5)
    secret = lambda: "".join(random.choices("ABCDEFGHJKLMNPQRSTUVWXYZ23456789", k=32))
    prose = lambda: " ".join("".join(random.choices("etaoinshrdlu", k=random.randrange(2, 25))) for _ in range(60))
    rows = [(i, f"{prose()} password: '{secret()}' {prose()}") for i in range(150)]
    alone = {1000 + i: secret() for i in range(50)}
    rows += [(i, f"{prose()}\né {x}. {prose()}") for i, x in alone.items()]
    rows += [(2000 + i, prose()) for i in range(200)] + [(3000, None), (3001, ""), (3002, "x" * 200_000)]
    documents = spark.createDataFrame([(*x, None) for x in rows], SCHEMA).repartition(4)
    found = {x.doc_id: x.secrets for x in credentials.find_secrets(documents, credentials.learn_formats(documents)).collect()}
    texts = dict(rows)
    assert len(found) == len(rows)
    assert all(["assign"] == [x.kind for x in found[i]] for i in range(150))
    assert {i: texts[i][x.start : x.end] for i in alone for x in found[i]} == alone
    assert not any(found[i] for i in found if i >= 2000)


def test_patterns_find_leftmost_matches(spark):
    """Made-up credentials; short values end a match without being one."""
    text = "é token=token:abcdefgh SECRET = \"abc123==\" apikey:x api_key:'a.b.c.d' AKIA" + "A1" * 8 + " AKIAAKIA " + "0af" * 8 + "g" + "0" * 23
    found = credentials.find_secrets(spark.createDataFrame([(1, text, None)], SCHEMA), credentials.Formats({}, None)).first().secrets
    assert [(x.kind, text[x.start : x.end]) for x in found] == [
        ("assign", 'SECRET = "abc123=='), ("assign", "api_key:'a.b.c.d"), ("access", "AKIA" + "A1" * 8), ("hex", "0af" * 8),
    ]
    assert all(x.end <= y.start for x, y in pairwise(found))
