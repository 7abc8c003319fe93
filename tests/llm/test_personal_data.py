"""Identifiers in made-up texts; all names, numbers and addresses are invented for the tests."""

import random
import re

import pytest

from quoteflow.llm.personal_data import KINDS, find_personal_data, masked, passes_luhn, personal_spans, plain_spans

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}


def by_pattern(text):
    out = []
    for kind, pattern in PATTERNS.items():
        for match in re.finditer(pattern, text):
            digits = re.sub("[^0-9]", "", match[0])
            if (kind == "email" or kind == "ip" and all(int(p) <= 255 for p in match[0].split("."))
                    or kind == "card" and 14 <= len(digits) <= 19 and passes_luhn(digits)
                    or kind == "phone" and 10 <= len(digits) <= 15):
                out.append((*match.span(), kind))
    return sorted(out, key=lambda s: (s[0], KINDS.index(s[2])))


def test_plain_identifiers_equal_the_patterns():
    rng = random.Random(5)
    for _ in range(20_000):
        text = "".join(rng.choice("a1.@-+ (2%9é") for _ in range(rng.randint(0, 40)))
        assert [s[:3] for s in plain_spans(text)] == by_pattern(text)


def test_luhn():
    assert passes_luhn("4539578763621486") and not passes_luhn("4539578763621487")


@pytest.mark.parametrize("text, piece, kind", [
    ("write jane [at] example (dot) com now", "jane [at] example (dot) com", "email"),
    ("write jane at example dot com", "jane at example dot com", "email"),
    ("jаne@exаmple.com", "jаne@exаmple.com", "email"),
    ("on １９２.168.0.1 it", "１９２.168.0.1", "ip"),
    ("call +one two three four five six seven eight nine zero one ok",
     "+one two three four five six seven eight nine zero one", "phone"),
    ("call +1 202 555 01 four 3 ok", "+1 202 555 01 four 3", "phone"),
    ("on 10.20.30.four it", "10.20.30.four", "ip"),
    ("write jane [  at  ] example.com now", "jane [  at  ] example.com", "email")])
def test_disguised_identifiers_keep_their_place(text, piece, kind):
    (span,) = personal_spans(text)
    assert (text[span.start:span.end], span.kind, span.disguised) == (piece, kind, True)
    assert masked(text) == text.replace(piece, f"[{kind.upper()}]")


@pytest.mark.parametrize("text, spans, left", [
    ("call +44 20 7946 09 five eight ok", [(5, 19, "phone", False), (5, 30, "phone", True)], "call [PHONE] ok"),
    ("as root [at] 10.0.0.1 ok", [(3, 21, "email", True), (13, 21, "ip", False)], "as [EMAIL] ok"),
    ("to five@example.com, 5 five", [(3, 19, "email", False)], "to [EMAIL], 5 five")])
def test_partly_disguised_identifiers_are_found_whole(text, spans, left):
    assert personal_spans(text) == spans and masked(text) == left


def test_ordinary_text_is_left_alone():
    for text in ("look at example.com", "one two three", "a dot is small", "at 5.30 or 12.1.3"):
        assert personal_spans(text) == [] and masked(text) == text


def test_letters_like_those_of_digit_words():
    assert personal_spans("ſix 5 and one 2, nıne [at] home") == []


def test_null_and_empty_texts(spark):
    docs = spark.createDataFrame([(1, None), (2, ""), (None, "a@b.cd")], "doc_id long, text string")
    assert sorted(len(r.spans) for r in find_personal_data(docs).collect()) == [0, 0, 1]
    assert find_personal_data(docs.limit(0)).count() == 0
