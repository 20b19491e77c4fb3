"""Fingerprints, URL rules and language identification on small made-up rows."""

from __future__ import annotations

import random

import pytest

from precinct.llm import languages, url_filter
from precinct.llm.fingerprints import compare, fingerprint, fingerprint_text, likeness

SOUNDS = {"xa": "kalo mitu sora pena", "xb": "schtru brag wolft dron"}


def babble(language, rng, n=60):
    return " ".join("".join(rng.choices(SOUNDS[language].split(), k=2)) for _ in range(n))


def test_fingerprints_follow_shared_text():
    rng = random.Random(2)
    one, other = (" ".join(f"{rng.random():.5f}" for _ in range(300)).encode() for _ in range(2))
    half = one[:len(one) // 2] + other[:len(other) // 2]
    assert compare(fingerprint_text(one), fingerprint_text(one)) == 1
    assert compare(fingerprint_text(one), fingerprint_text(one[:700] + b"!" + one[700:])) > 0.9
    assert 0.3 < compare(fingerprint_text(one), fingerprint_text(half)) < 0.9
    assert compare(fingerprint_text(one), fingerprint_text(other)) == 0
    assert len(fingerprint_text(b"a" * 100_000)) < 1000


def test_fingerprints_of_repeated_lines():
    rng = random.Random(6)
    one, other = (" ".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=80)) + "\n" for _ in range(2))
    text = (one * 150).encode()
    changed = text[:9000] + b"another word" + text[9010:]
    assert len(fingerprint_text(text).split(":")[1]) >= 20
    assert compare(fingerprint_text(text), fingerprint_text(changed)) > 0.8
    assert compare(fingerprint_text(text), fingerprint_text(text[:len(text) // 2])) > 0.5
    assert compare(fingerprint_text(text), fingerprint_text((other * 150).encode())) == 0


def test_fingerprint_columns(spark):
    rows = spark.createDataFrame([(None,), ("",), ("short",), ("x" * 5000,)], "text string")
    found = rows.select(fingerprint(rows.text.cast("binary")).alias("f")).select("f", likeness("f", "f").alias("same"))
    assert [tuple(r) for r in found.collect()][:2] == [("1::", 1.0)] * 2


def test_url_rules_and_model(spark):
    urls = ["http://WWW.Example.org/es/1?x", "https://example.org/en/12", "https://a.org", "http://b.org/", "none",
            None, "ftp://x.com/fr/#/de/", "http://com/de/9", "http://discount-pills.example.net/en/1",
            "http://weather-report.example.net/en/1"]
    rows = spark.createDataFrame([(i, u, "x") for i, u in enumerate(urls)], "page_id long, url string, host string")
    found = url_filter.judged(rows, url_filter.fit(spark.sql(url_filter.LABELLED_URLS_SQL))).orderBy("page_id").collect()
    assert [r.rule for r in found] == ["example.org/es/", "example.org/en/1", None, "org/", None, None, "com/fr/",
                                       "com/de/", None, None]
    assert [(r.host, r.path) for r in found[:6]] == [("www.example.org", "/es/1"), ("example.org", "/en/12"),
                                                     ("a.org", ""), ("b.org", "/"), ("", ""), ("", "")]
    assert [r.verdict for r in found[6:]] == ["allow", "block", "block", "allow"]


def test_url_model_on_unseen_names_and_paths(spark):
    labelled = spark.sql(url_filter.LABELLED_URLS_SQL)
    seen = {r.host.split(".example")[0] for r in labelled.select(url_filter.host("url").alias("host")).collect()}
    unwanted = ["lottery-prize", "hot-singles", "greatcasino", "pokerroom", "jackpot-city", "cheaper-viagra", "pornhouse",
                "live-betting"]
    fine = ["nature", "newspaper", "kitchen", "physics", "cathedral", "download", "city-theatre", "mountains", "breadth",
            "northern-lights"]
    assert not seen & {*unwanted, *fine}
    urls = {f"https://{name}.example.net/en/77": "block" for name in unwanted}
    urls |= {f"https://{name}.example.net/en/77": "allow" for name in fine}
    urls |= {f"https://university.example.com/{name}/5": "block" for name in unwanted}
    urls |= {f"https://university.example.com/{name}/5": "allow" for name in fine}
    rows = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    found = url_filter.judged(rows, url_filter.fit(labelled), rules=(("org", "/", "allow"),)).orderBy("page_id").collect()
    for part in (slice(0, 18), slice(18, 36)):  # names, then paths
        wrong = [(r.host + r.path, round(r.score, 1)) for r, right in list(zip(found, urls.values()))[part]
                 if r.verdict != right]
        missed = sum(score < 0 for _, score in wrong)
        assert missed / 8 <= 0.25 and (len(wrong) - missed) / 10 <= 0.1, wrong


def test_languages_of_held_out_texts(spark):
    rng = random.Random(4)
    rows = [(i, babble(k, rng), k, "x") for i, k in enumerate(["xa", "xb"] * 40)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    model = languages.fit(docs, sample_rows=50)
    assert model.languages == ["xa", "xb"]
    asked = [(0, babble("xa", rng), None, None), (1, babble("xb", rng), "xa", "h.de"), (2, None, "xb", "h.de"),
             (3, "", None, "h.de"), (4, "Это другой язык, которого модель не знает. " * 9, "xa", None),
             (5, "12345 67890", "xa", "h.de")]
    rows = spark.createDataFrame(asked, "id long, text string, declared string, host string")
    found = languages.identified(rows, model).orderBy("id").collect()
    assert [r.language for r in found] == ["xa", "xb", "xb", "und", "und", "xa"]
    assert all(0 < r.probability <= 1 for r in found)


def test_language_stage(spark):
    rng = random.Random(4)
    rows = [(i, babble(k, rng), k, "x", "y") for i, k in enumerate(["xa", "xb"] * 20)]
    rows += [(90, babble("xa", rng), "xb", None, "y"), (91, "", None, None, "y")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, language string")
    kept = {r.doc_id: r.lang for r in languages.in_known_language(docs).collect()}
    assert kept == {**{r[0]: r[2] for r in rows[:40]}, 90: "xa"}
    assert languages.in_known_language(docs.limit(0)).count() == 0


def test_language_stage_judges_rows_without_own_id(spark):
    rng = random.Random(5)
    rows = [(i % 3 or None, babble(k, rng), k, "x") for i, k in enumerate(["xa", "xb"] * 20)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    assert sorted(map(repr, languages.in_known_language(docs).collect())) == sorted(map(repr, docs.collect()))


def test_languages_keep_large_ids_beside_missing_ones(spark):
    model = languages.fit(spark.createDataFrame([("kalo mitu sora", "xa")], "text string, lang string"))
    rows = [(2 ** 60 + 1, "kalo mitu", None, None), (None, "kalo sora", None, "h.de")]
    asked = spark.createDataFrame(rows, "id long, text string, declared string, host string").coalesce(1)
    assert {r.id for r in languages.identified(asked, model).collect()} == {2 ** 60 + 1, None}
