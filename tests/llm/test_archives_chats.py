"""Exact round trips through archives and chat templates."""

from __future__ import annotations

import hashlib
import uuid

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from precinct.llm import archives
from precinct.llm.chat_templates import (CONTROLS, INSTRUCTION_TEMPLATE, Node, TemplateError, compile_template, fold,
                                         formatted, parse, read_back, read_turns, unescape)

# Archive records made up for these tests.
BODY = b"HTTP/1.1 200 OK\r\nContent-Type: text/html\r\n\r\n"
PAYLOADS = [b"x" * 100, b"WARC/1.0\r\n\r\n" * 9, b"", b"short", b"x" * 100, b"short", "é\n\n".encode() * 80]


def arc(version, payloads, start):
    names = "URL IP-address Archive-date Content-type " + "Result-code Checksum Location Offset Filename " * (version == 2)
    about = f"{version} 0 Test\n{names}Archive-length\n".encode()
    out = [f"filedesc://t 0.0.0.0 19970101000000 text/plain {len(about)}\n".encode(), about, b"\n"]
    for k, payload in enumerate(payloads, start):
        more = " 200 - - 0 t" if version == 2 else ""
        line = f"http://a.test/{k} b 192.0.2.1 199701010000{k:02d} text/html{more} {len(BODY + payload)}\n"
        out += [line.encode(), BODY, payload, b"\n"]
    return b"".join(out)


def test_archives_round_trip(spark, tmp_path):
    files = [("one", arc(1, PAYLOADS[:4], 0)), ("two", arc(2, PAYLOADS[4:], 4)), ("none", b""), (None, None)]
    records = archives.arc_records(spark.createDataFrame(files, "path string, content binary"))
    folder = f"file://{tmp_path}/{uuid.uuid4().hex}"
    archives.write_warc(records, folder)
    found = archives.read_warc(spark, folder).orderBy("captured").collect()
    assert [r.payload_digest for r in found] == [hashlib.sha256(p).hexdigest() for p in PAYLOADS]
    assert [r.payload_bytes for r in found] == [len(p) for p in PAYLOADS]
    assert [r.record_type for r in found] == ["response"] * 4 + ["revisit"] + ["response"] * 2
    assert found[4].refers_to == found[0].record_id and found[4].payload is None
    assert all(bytes(r.payload) == p for r, p in zip(found, PAYLOADS) if r.record_type == "response")
    assert found[6].url == "http://a.test/6 b" and bytes(found[6].head) == BODY


def test_damaged_archives():
    whole = arc(1, [b"abc"], 0)
    assert [r["payload"] for r in archives.parse_arc("t", whole[:-2])] == [b"ab"]
    with pytest.raises(ValueError):
        list(archives.parse_arc("t", b"no archive\n"))


# Turns made up of control strings and pieces of them.
TEXTS = st.lists(st.sampled_from([*CONTROLS, "\\", "[", "<", "/", " ", "[INST", "ok", "\n", "é"]), max_size=8).map("".join)


@settings(deadline=None)
@given(st.lists(st.tuples(st.sampled_from(["user", "assistant", "system", ""]) | TEXTS, TEXTS), max_size=5))
def test_any_conversation_reads_back(turns):
    text, spans = compile_template(INSTRUCTION_TEMPLATE)([{"role": r, "text": t} for r, t in turns])
    assert read_turns(text) == turns
    assert [unescape(text[a:b]) for a, b in spans] == [t for r, t in turns if r == "assistant"]


def test_template_language():
    render = compile_template("{# note #}{% for m in messages %}{% if not m.x and m.role in 'ab' %}{{ m.role|upper ~ '!' }}"
                              "{% elif m.role == \"c\" or false %}-{% else %}{{ m.text }}{{ m.text.deep }}{% endif %}{% endfor %}")
    assert render([{"role": "a"}, {"role": "c"}, {"role": "d", "text": "t"}])[0] == "A!-t"
    assert fold(parse("a{{ 'b' ~ 1 }}{% if 'x' == 'y' %}no{% else %}c{% endif %}")).parts == (Node("constant", "ab1c"),)
    for wrong in ("{% if x %}", "{{ f(x) }}", "{{ x|eval }}", "{{ }}", "{% include 'x' %}", "{{ 'a' 'b' }}"):
        with pytest.raises(TemplateError):
            compile_template(wrong)


def test_conversation_rows(spark):
    rows = [(1, 1, "assistant", "yes", "x"), (1, 0, "user", None, "x"), (2, None, None, "t", "x"), (None, 0, "user", "q", "x")]
    found = read_back(formatted(spark.createDataFrame(
        rows, "conv_id long, turn long, role string, text string, formatted string"))).collect()
    turns = {r.conv_id: [tuple(t) for t in r.turns] for r in found}
    assert turns == {1: [("user", ""), ("assistant", "yes")], 2: [("", "t")], None: [("user", "q")]}
