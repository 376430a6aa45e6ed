import random
import re
from collections import Counter

import numpy as np

from blendrec.llm import quality_model, quality_rules

from . import brute_force as bf


def labelled(n=240):
    """Invented good texts, and bad ones full of signs or of one repeated word."""
    rng = random.Random(4)
    words = ["".join(rng.choices("abcdefgh", k=rng.randint(2, 7))) for _ in range(300)]
    rows, labels = [], []
    for i in range(n):
        own = rng.choices(words, k=60)
        bad = i % 4 == 0
        rows.append((i, " ".join(f"{w}%%%" for w in own) if bad and i % 8 else f"{own[0]} " * 60 if bad else " ".join(own)))
        labels.append((i, 0 if bad else 1))
    return rows, labels


def test_classifier_on_held_out_documents(spark):
    rows, labels = labelled()
    docs, truth = bf.corpus(spark, [*rows, (None, "a"), (998, None), (999, "")]), dict(labels)
    known = spark.createDataFrame([(i, q) for i, q in labels if i % 3] + [(None, 1), (1, None), (1, 1)], "doc_id long, quality int")
    model = quality_model.fit(docs, known)
    scored = quality_model.score(docs, model).collect()
    tested = [r for r in scored if r.doc_id in truth and r.doc_id % 3 == 0]
    assert sum(r.predicted == truth[r.doc_id] for r in tested) > 0.95 * len(tested)
    assert len(scored) == len(rows) + 3 and all(0 <= r.score <= 1 and r.predicted == (r.score >= 0.5) for r in scored)
    left = quality_model.remove_poor(docs, model)
    assert left.columns == docs.columns and left.count() == sum(r.predicted for r in scored)
    smaller = quality_model.fit(docs, known, max_rows=60)
    assert sum((s >= 0.5) == truth[i] for (i, t), s in zip(rows, smaller.scores([t.encode() for _, t in rows]))) > 0.9 * len(rows)


def test_classifier_without_labels_scores_all_texts_alike(spark):
    docs = bf.corpus(spark, [(1, "one text"), (2, None)])
    model = quality_model.fit(docs, spark.createDataFrame([], "doc_id long, quality int"))
    assert [r.score for r in quality_model.score(docs, model).collect()] == [0.5, 0.5]


def test_rule_counts_equal_brute_force():
    for text in [t for _, t in bf.sample_rows(9, 30)] + ["a b\n\na b\n \n a b\n#$ %", "é | ü x > 5", "one two three " * 7]:
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        lines = [x for x in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        runs = Counter(tuple(words[i : i + 8]) for i in range(len(words) - 7))
        again = {i + j for i in range(len(words) - 7) if runs[tuple(words[i : i + 8])] > 1 for j in range(8)}
        want = len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(again)
        assert quality_rules.measure(None if text is None else text.encode()) == want


def test_texts_unlike_the_trusted_ones_are_dropped(spark):
    rows, labels = labelled()
    trusted = spark.createDataFrame([(i,) for i, q in labels if q and i % 2] + [(None,)], "doc_id long")
    got = {r.doc_id: r for r in quality_rules.apply_rules(bf.corpus(spark, [*rows, (998, None)]), trusted).collect()}
    assert all(got[i].kept == bool(q) for i, q in labels) and got[998].base_failed and not got[998].kept
    assert quality_rules.apply_rules(bf.corpus(spark, rows), trusted.where("false")).where("kept").count() > 0


def test_filtering_hands_over_the_texts_only(spark):
    """The other columns stay with Spark, so that a batch of long rows is not held twice more."""
    docs = spark.createDataFrame([(1, "some words", "en"), (2, None, "de")], "doc_id long, text string, lang string")
    left = quality_model.remove_poor(docs, quality_model.fit_rows([], np.zeros(0, bool)))
    assert sorted(left.collect()) == sorted(docs.collect())
    assert "MapInArrow" not in left._jdf.queryExecution().toString()
