"""Quality figures and line removal against plain Python over the same rows."""

from __future__ import annotations

import random
import re

from precinct.llm.quality_rules import judged_quality

SCHEMA = "doc_id long, text string, source string, row string, key string"
FIGURES = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


def plain_figures(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows, covered = {}, set()
    for i in range(len(words) - 7):
        windows.setdefault(tuple(words[i:i + 8]), []).append(i)
    for places in windows.values():
        if len(places) > 1:
            covered.update(i + k for i in places for k in range(8))
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)),
            len(covered))


def test_figures_match_plain_python(spark):
    rng = random.Random(3)
    words = ["a", "B", "été", "#1", "x|y", "𝒳", " ", "end."]
    texts = [" ".join(rng.choices(words[:rng.randint(1, 8)], k=rng.randint(0, 60))) for _ in range(60)]
    texts += [None, "", " \n\t ", "a " * 8, "a " * 9, "\n".join(["same line"] * 5 + [" same line", "", ""]),
              " ".join(f"w{k}" for k in range(30000)) + " " + " ".join(f"w{k}" for k in range(100, 120)),
              "a\rb\x0bc\x0cd\te", "one two three four five six seven eight " * 3 + "nine"]
    rows = [(i, text, f"host{i % 3}", "clash", "clash") for i, text in enumerate(texts)]
    found = {r.doc_id: tuple(r[c] for c in FIGURES) for r in judged_quality(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert found == {i: plain_figures(text) for i, text in enumerate(texts)}


def own_text(i, words=40):
    return " ".join(f"word{i}x{k}" for k in range(words))


def test_lines_that_a_host_repeats(spark):
    notice = "This notice number {} stands on every page of the shop and is longer than any text beside it, by far."
    docs = [(i, f"{notice.format(i)}\nshort text {i}", "shop") for i in range(10)]
    docs += [(20 + i, f"{notice.format(i)}\n{own_text(i)}", "shop") for i in range(3)]
    docs += [(30 + i, f"{notice.format(i)}\nshort text {i}", "elsewhere") for i in range(5)]
    docs += [(40 + i, own_text("copy"), "shop") for i in range(12)]
    docs += [(None, own_text("n"), None), (None, own_text("m"), None), (60, None, "shop"), (60, own_text(60), "shop")]
    rows = [(*doc, None, None) for doc in docs]
    found = judged_quality(spark.createDataFrame(rows, SCHEMA)).collect()
    kept = sorted((r.doc_id if r.doc_id is not None else -1, r.kept) for r in found)
    assert kept == sorted(
        [(i, False) for i in range(10)] + [(i, True) for i in (20, 21, 22, 30, 31, 32, 33, 34, *range(40, 52))]
        + [(-1, True), (-1, True), (60, False), (60, True)])


def test_empty_table(spark):
    assert judged_quality(spark.createDataFrame([], SCHEMA)).collect() == []
