"""Exact patterns against plain ones, and the tagger on texts it has not seen.

All names, addresses and numbers are made up for the tests.
"""

from __future__ import annotations

import random
import re

import numpy as np
import pytest

from timeclock.llm import personal_data as P

PATTERNS = [
    r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    r"[0-9]([\x20-]?[0-9])+",
    r"\+[0-9][\x20().0-9-]+[0-9]",
]


def plain_spans(text):
    for kind, pattern in enumerate(PATTERNS):
        for m in re.finditer(pattern, text):
            digits = re.sub("[^0-9]", "", m[0])
            doubled = [int(d) if i % 2 == 0 else sum(divmod(2 * int(d), 10)) for i, d in enumerate(reversed(digits))]
            if (
                kind == 0
                or (kind == 1 and all(int(x) < 256 for x in m[0].split(".")))
                or (kind == 2 and 13 <= len(digits) <= 19 and sum(doubled) % 10 == 0)
                or (kind == 3 and 9 <= len(digits) <= 15)
            ):
                yield kind, *m.span()


def test_patterns_equal_plain_ones():
    rng = random.Random(2)
    for alphabet, length, n in (("a1@..-+% 2(é", 26, 30000), ("1234567890 -+.", 60, 10000)):
        for _ in range(n):
            text = "".join(rng.choice(alphabet) for _ in range(rng.randint(0, length)))
            assert list(P.exact_spans(text)) == list(plain_spans(text)), text


def sentence(rng) -> str:
    words = ["call", "me", "at", "the", "house", "of", "7", "since", "1999", "or", "write", "to", "price", "12.50"]
    name = "".join(rng.choice("abcdefgh") for _ in range(6))
    item = rng.choice(
        [
            f"{name}@{name[:3]}.example.org",
            ".".join(str(rng.randint(1, 255)) for _ in range(4)),
            f"+{rng.randint(1, 99)} {rng.randint(100, 999)} {rng.randint(100, 999)} {rng.randint(1000, 9999)}",
            "4111 1111 1111 1111",
        ]
    )
    return " ".join([*rng.choices(words, k=8), item, *rng.choices(words, k=8)])


@pytest.fixture(scope="module")
def tagger(spark):
    rng = random.Random(4)
    return P.train(spark.createDataFrame([(sentence(rng),) for _ in range(1500)], "text string"))


def test_tagger_on_unseen_sentences(tagger):
    rng = random.Random(99)
    texts = [sentence(rng) for _ in range(300)]
    want = {(i, *s) for i, t in enumerate(texts) for s in P.exact_spans(t)}
    got = {(i, *s) for i, spans in enumerate(P.learned_spans(tagger, texts)) for s in spans}
    assert len(want & got) > 0.8 * len(want)
    assert len(want & got) > 0.8 * len(got)


def test_gradients():
    rng = np.random.default_rng(1)
    tagger, x, y = P.Tagger(), rng.integers(32, 120, (3, P.WINDOW)).astype(np.int16), np.zeros((3, P.WINDOW), int)
    _, gradients = tagger.gradients(x, y)
    for name, g in gradients.items():
        at = np.unravel_index(np.abs(g).argmax(), g.shape)
        before, losses = tagger.w[name].copy(), []
        for step in (1e-2, -1e-2):
            tagger.w[name] = before.copy()
            tagger.w[name][at] += step
            losses.append(tagger.gradients(x, y)[0])
        tagger.w[name] = before
        assert (losses[0] - losses[1]) / 2e-2 == pytest.approx(float(g[at]), rel=0.1, abs=0.02), name


def test_odd_rows_keep_exact_spans(odd_docs, odd_rows, tagger):
    rows = P.find_personal_data(odd_docs, tagger).collect()
    got = [(r.doc_id, [(P.KINDS.index(s.kind), s.start, s.end) for s in r.exact]) for r in rows]
    assert sorted(got, key=str) == sorted(((i, list(plain_spans(t or ""))) for i, t, _ in odd_rows), key=str)
    assert all(set(r.exact) <= set(r.spans) for r in rows)
    assert P.find_personal_data(odd_docs.limit(0), tagger).count() == 0


def test_masking(spark, tagger):
    docs = spark.createDataFrame([(1, "Write to ann@mail.example.org now"), (2, None), (3, "")], "doc_id long, text string")
    texts = {r.doc_id: r.text for r in P.mask_personal_data(docs, tagger).collect()}
    assert texts == {1: "Write to [email] now", 2: None, 3: ""}


def test_training_sees_the_end_of_long_texts(spark):
    text = " ".join(f"{'word ' * 60}mail{i}@mail.example.org" for i in range(30))
    chars, _ = P.training_windows(spark.createDataFrame([(text,)], "text string"))
    assert any((window[at : at + 5] == [ord(c) for c in "ail29"]).all() for window in chars for at in range(P.WINDOW - 4))


def test_training_on_an_empty_table(spark):
    tagger = P.train(spark.createDataFrame([], "text string"))
    assert len(P.learned_spans(tagger, ["", "a 1"])) == 2
