"""Personal data found by plain patterns and behind disguises. All names and numbers are made up for the test."""

import hashlib
import random
import re
import time

import pytest

from blendrec.llm import personal_data as pd
from blendrec.llm import queries


def _plain(text):
    """The undisguised data, by the patterns as they are defined."""

    def digits(s):
        return [int(c) for c in s if c.isdigit()]

    def luhn(s):
        d = digits(s)[::-1]
        return 12 <= len(d) <= 19 and (sum(d[::2]) + sum(sum(divmod(2 * x, 10)) for x in d[1::2])) % 10 == 0

    checks = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda s: True),
        "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda s: all(int(p) <= 255 for p in s.split("."))),
        "card": (r"[0-9]([\x20-]?[0-9])+", luhn),
        "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda s: 9 <= len(digits(s)) <= 15),
    }
    found = [(*m.span(), kind) for kind, (p, fits) in checks.items() for m in re.finditer(p, text) if fits(m[0])]
    return sorted(found, key=lambda s: (s[0], list(checks).index(s[2])))


def _random_text(rng):
    pieces = ["a", "b.", "@", "1", "12", ".", "-", " ", "+", "(", ")", "255", "256", "4111 1111 1111 1111", "a@b.c", "_", "é", "0", "\n"]
    return "".join(rng.choice(pieces) for _ in range(rng.randrange(1, 15)))


def test_plain_data_equal_the_definition():
    rng = random.Random(2)
    for text in (_random_text(rng) for _ in range(30_000)):
        assert [s for s in pd.search(text) if not s[2].startswith(pd.HIDDEN)] == _plain(text), text


@pytest.mark.parametrize(
    "text,hidden,kind",
    [
        ("Write to john.doe (at) example (dot) com now", "john.doe (at) example (dot) com", "email"),
        ("mail jane at example dot co dot uk, please", "jane at example dot co dot uk", "email"),
        ("é jоhn@ехample.com é", "jоhn@ехample.com", "email"),  # Cyrillic letters
        ("é ｊohn＠ｅxample．com é", "ｊohn＠ｅxample．com", "email"),
        ("jo​hn@exam­ple.com", "jo​hn@exam­ple.com", "email"),
        ("a@b [dot] com", "a@b [dot] com", "email"),
        ("call plus one five five five one two three four five six seven", "plus one five five five one two three four five six seven", "phone"),
        ("(five five five, one two three, four five six seven)", "five five five, one two three, four five six seven", "phone"),
        ("fünf fünf fünf eins zwei drei vier", "fünf fünf fünf eins zwei drei vier", "phone"),
        ("7536784127813050 4845168114407330 1", "7536784127813050", "card"),
    ],
)
def test_disguised_data_are_found_in_place(text, hidden, kind):
    start = text.index(hidden)
    assert (start, start + len(hidden), pd.HIDDEN + kind) in pd.search(text)


@pytest.mark.parametrize("text", ["Look at example.com for it.", "I met one of two or three at noon.", "At point 5 they dot the i.", "Привет, мир", "(at) last (dot)", "1 2 3 4 5 6"])
def test_ordinary_texts_are_left_alone(text):
    assert pd.search(text) == []


@pytest.mark.parametrize("piece", ["a", "1", "1.2.3", "a@", "+1((", "one ", "1 ", "x at x ", "[at]", "а", "a@b dot "])
def test_time_grows_with_the_length_only(piece):
    started = time.perf_counter()
    pd.search(piece * (1_000_000 // len(piece)))
    assert time.perf_counter() - started < 20


def test_masks_keep_rows_and_columns(spark):
    rows = [(1, "to a@b.co or +1 (555) 555-0100", "s"), (1, "to a@b.co or +1 (555) 555-0100", "s"), (None, None, None), (3, "", "t"), (4, "no data", "u")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, personal_data string")
    got = pd.mask_personal_data(docs)
    assert got.columns == docs.columns
    key = str
    assert sorted(map(tuple, got.collect()), key=key) == sorted([(r[0], r[1] and r[1].replace("a@b.co", "[EMAIL]").replace("+1 (555) 555-0100", "[PHONE]"), r[2]) for r in rows], key=key)
    found = pd.find_personal_data(docs).orderBy("doc_id").collect()
    assert [len(r["personal_data"]) for r in found] == [0, 2, 2, 0, 0]
    assert pd.find_personal_data(docs.limit(0)).collect() == []


def test_the_query_reports_counts_places_and_a_digest(spark, tmp_path):
    rng = random.Random(4)
    rows = [(i, _random_text(rng) * 3) for i in range(300)] + [(300, None), (301, "")]
    spark.createDataFrame(rows, "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    got = {r["doc_id"]: r for r in queries.document_personal_data(spark, str(tmp_path)).collect()}
    assert len(got) == len(rows)
    for doc, text in rows:
        plain = _plain(text or "")
        assert [got[doc][f"n_{k}"] for k in pd.KINDS] == [sum(s[2] == k for s in plain) for k in pd.KINDS]
        listed = ",".join(f"{k}:{a}:{b}" for a, b, k in plain)
        assert got[doc]["base_sha256"] == hashlib.sha256(listed.encode()).hexdigest()
        assert set(filter(None, listed.split(","))) <= set(got[doc]["spans"].split(","))
