"""License phrases against a plain search, and notices that are not quite verbatim."""

from __future__ import annotations

from tests.llm.test_decontamination import words
from timeclock.llm import licenses as L


def plain_phrases(doc, text):
    w, places, labels = words(text), [], set()
    for label, phrase in L.PHRASES:
        p = phrase.split()
        for i in range(len(w)):
            if w[i : i + len(p)] == p:
                places.append(i)
                labels.add(label)
    return doc, len(w), len(places), min(places, default=None), max(places, default=None), sorted(labels)


def test_phrases_equal_a_plain_search(spark, odd_docs, odd_rows):
    more = [
        (70, "Under the MIT license under the MIT Licence cc by nc cc by nc by nc", "en"),
        (71, "CC-BY-NC", "en"),
        (72, "cc by", "en"),
        (73, "under the mit lİcense Apache License, Version 2.0 under the mit license", "en"),
        (74, "cc by nc " * 20000, "en"),
    ]
    docs = odd_docs.select("doc_id", "text", "lang").unionByName(spark.createDataFrame(more, "doc_id long, text string, lang string"))
    got = [(r.doc_id, r.n_words, r.n_base, r.first_word, r.last_word, r.base_labels) for r in L.scan_licenses(docs).collect()]
    assert sorted(got, key=str) == sorted((plain_phrases(i, t) for i, t, _ in odd_rows + more), key=str)
    assert L.scan_licenses(odd_docs).count() == len(odd_rows)
    assert L.scan_licenses(odd_docs.limit(0)).count() == 0


def test_a_notice_with_small_changes(spark):
    label, notice = L.NOTICES[0]
    w = notice.split()
    changed = " ".join(["intro", *w[:5], "indeed", *w[5:], "outro"])
    rows = [(1, changed), (2, " ".join(w[: len(w) // 3])), (3, " ".join(reversed(w)))]
    found = {r.doc_id: r for r in L.scan_licenses(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert found[1].labels == [label] and found[1].base_labels == [] and found[1].score >= L.COVERED
    assert found[2].labels == found[3].labels == []


def test_one_changed_word_in_a_short_notice(spark):
    texts = {
        "Creative Commons Attribution 3.0 International License": ["cc-by"],
        "Creative Commons Attribution-ShareAlike 3.0 International License": ["cc-by-sa"],
        "Creative Commons Attribution-NoDerivatives 4.0 International License": [],
        "under the terms of the GNU Lesser General Public Licence": ["lgpl"],
        "under the terms of the GNU General Public License": [],
        "under the terms of the GNU Affero General Public License": [],
    }
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert {r.doc_id: r.labels for r in L.scan_licenses(docs).collect()} == dict(enumerate(texts.values()))


def test_only_built_in_functions(odd_docs):
    plan = L.scan_licenses(odd_docs)._jdf.queryExecution().optimizedPlan().toString()
    assert "Python" not in plan and "Arrow" not in plan and "Pandas" not in plan


def test_recall_of_notices_with_one_edit(spark):
    """Each notice with a word replaced, added or left out, at every place but its telling words."""
    rows = []
    for label, notice in L.NOTICES:
        w = notice.split()
        for i, word in enumerate(w):
            if word not in L.TELLING:
                rows += [(label, [*w[:i], "quux", *w[i + 1 :]]), (label, [*w[:i], "quux", *w[i:]]), (label, w[:i] + w[i + 1 :])]
    docs = spark.createDataFrame([(i, "some text " + " ".join(w) + " more text") for i, (_, w) in enumerate(rows)], "doc_id long, text string")
    found = {r.doc_id: r.labels for r in L.scan_licenses(docs).collect()}
    hits = [label in found[i] for i, (label, _) in enumerate(rows)]
    assert sum(hits) >= 0.9 * len(hits)
