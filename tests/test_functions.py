"""Column functions against hand-written cases and against Python's own regex engine."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import functions as F
from hypothesis import given, settings
from hypothesis import strategies as st

from mailtrail.functions.emails import EMAIL_PATTERN, SAFE_EMAIL_PATTERN, find_emails
from mailtrail.functions.html import select_texts
from mailtrail.functions.keys import looks_like_doi, normalize_key
from mailtrail.functions.times import clock_text, duration_text
from mailtrail.functions.urls import effective_port, url_host, url_port, url_scheme

EMAIL_CASES = [
    ("a@b.com.", ["a@b.com"]),
    ("a@b.co.uk,c@d.org", ["a@b.co.uk", "c@d.org"]),
    ("a@b.comAffil", ["a@b.comAffil"]),
    ("..x@y.com", ["..x@y.com"]),
    ("a@b", []),
    ("a@@b.com", []),
    ("a@b.c1", []),
    ("é.ü@b.com", []),
    ("JOÃO.s@x.br", ["O.s@x.br"]),
    ("a@b.com@c.org", ["a@b.com"]),
    ("a@b.com.123", ["a@b.com"]),
    ("a@b..com", ["a@b..com"]),
    ("x%y+z-1@-.aa", ["x%y+z-1@-.aa"]),
    ("a@\nb.com", []),
    ("a@b.com\nc@d.net", ["a@b.com", "c@d.net"]),
    ("{a,b}@c.edu", []),
    ("a [at] b.com", []),
    ("a@b.cc.d@e.org", ["a@b.cc", ".d@e.org"]),
    ("", []),
    (None, []),
]


@pytest.mark.parametrize("text,want", EMAIL_CASES)
def test_email_cases_in_python(text, want):
    assert re.findall(EMAIL_PATTERN, text or "") == want


def test_email_cases_in_spark(spark):
    df = spark.createDataFrame([(i, t) for i, (t, _) in enumerate(EMAIL_CASES)], "i int, t string")
    got = {r.i: list(r.m) for r in df.select("i", find_emails(df.t).alias("m")).collect()}
    assert [got[i] for i in range(len(EMAIL_CASES))] == [w for _, w in EMAIL_CASES]


def test_long_letter_run_does_not_stall(spark):
    # A page of 200,000 letters without '@' followed by one address.
    df = spark.createDataFrame([("a" * 200_000 + " x@y.org",)], "t string")
    assert df.select(find_emails(df.t).alias("m")).first().m == ["x@y.org"]


_ALPHABET = "ab.%+-@xZ9é \n,"


@settings(max_examples=300, deadline=None)
@given(st.text(alphabet=_ALPHABET, max_size=40))
def test_safe_pattern_equals_plain_pattern(text):
    # The third-party regex module supports \G and possessive quantifiers like Java does.
    import regex

    assert regex.findall(SAFE_EMAIL_PATTERN, text) == re.findall(EMAIL_PATTERN, text)


def test_safe_pattern_equals_plain_pattern_in_spark(spark):
    import random

    rnd = random.Random(7)
    rows = ["".join(rnd.choice(_ALPHABET) for _ in range(rnd.randint(0, 60))) for _ in range(2000)]
    df = spark.createDataFrame([(i, t) for i, t in enumerate(rows)], "i int, t string")
    got = {r.i: list(r.m) for r in df.select("i", find_emails(df.t).alias("m")).collect()}
    assert all(got[i] == re.findall(EMAIL_PATTERN, t) for i, t in enumerate(rows))


URL_CASES = [
    ("http://User@Host.Example.com:8443/a?x=1#f", "http", "host.example.com", 8443, 8443),
    ("https://h.org", "https", "h.org", None, 443),
    ("ftp://h.org/x", "ftp", "h.org", None, 80),
    ("http://[::1]:80/", "http", "::1", 80, 80),
    ("/rel", None, None, None, 80),
    ("HTTPS://A.B:99999/x", "https", "a.b", None, 443),
]


def test_url_parts(spark):
    df = spark.createDataFrame([(u,) for u, *_ in URL_CASES], "u string")
    rows = df.select(
        url_scheme(df.u).alias("s"), url_host(df.u).alias("h"), url_port(df.u).alias("p"), effective_port(df.u).alias("e")
    ).collect()
    assert [tuple(r) for r in rows] == [tuple(c[1:]) for c in URL_CASES]


def test_keys_and_shape(spark):
    rows = [(" 10.1234/AbC\t",), ("\xa0\n",), (None,), ("N/A",), ("10.12/x",), ("10.12345/a b",)]
    df = spark.createDataFrame(rows, "d string")
    got = [tuple(r) for r in df.select(normalize_key(df.d).alias("k")).select("k", looks_like_doi(F.col("k"))).collect()]
    assert got == [
        ("10.1234/abc", True),
        (None, None),
        (None, None),
        ("n/a", False),
        ("10.12/x", False),
        ("10.12345/a b", False),
    ]


def test_durations_and_clock(spark):
    df = spark.createDataFrame([(1.005,), (0.5,), (None,), (3725.4,), (90061.0,)], "s double")
    got = [tuple(r) for r in df.select(duration_text(df.s, "none").alias("t"), clock_text(df.s).alias("c")).collect()]
    assert got == [
        ("1.01s", "00:00:01"),
        ("0.50s", "00:00:00"),
        ("none", None),
        ("3725.40s", "01:02:05"),
        ("90061.00s", "01:01:01"),
    ]


# Landing-page fragments written for these tests.
HTML_CASES = [
    ('<div class="e-address"><a><span class="anchor-text">a@b.org</span></a></div>', ["a@b.org"]),
    (
        '<div class="x e-address"><span class="anchor-text"> a@b.org </span></div>'
        '<div class="e-address"><span class="anchor-text">c&#64;d.org</span></div>',
        ["a@b.org", "c@d.org"],
    ),
    ('<div class="e-addresses"><span class="anchor-text">no@x.org</span></div>', []),
    ('<div class="e-address"><span>no anchor</span></div>', []),
    (
        '<div class="e-address"><span class="anchor-text">Ann <span class="anchor-text">ann@x.org</span>\n</span></div>',
        ["Ann ann@x.org"],
    ),
    ('<div class="e-address"><span class="anchor-text">open@x.org', ["open@x.org"]),
    ('<div class="e-address"><p><span class="anchor-text">p@x.org</p> tail</div>', ["p@x.org"]),
    ('<div class="e-address"></div><span class="anchor-text">outside@x.org</span>', []),
    ("", []),
    (None, []),
]


@pytest.mark.parametrize("html,want", HTML_CASES)
def test_selector_texts(html, want):
    assert select_texts(html) == want


def _checks_by_hand(address: str) -> list[str]:
    local, domain = address.split("@")
    labels = domain.split(".")
    found = []
    if labels[-1].lower() in {"png", "jpg", "jpeg", "gif", "svg", "webp", "bmp", "ico", "tif", "tiff", "pdf", "css", "js"}:
        found.append("file_name")
    if ".." in address:
        found.append("dot_run")
    if local.startswith(".") or local.endswith("."):
        found.append("edge_dot")
    if any(lb.startswith("-") or lb.endswith("-") for lb in labels):
        found.append("hyphen_label")
    if len(local) > 64:
        found.append("long_local")
    if len(domain) > 253:
        found.append("long_domain")
    return found


def test_address_checks_match_a_plain_version(spark):
    """Random matches of the address pattern (made up for the test), checked in Spark and by hand."""
    import random

    from mailtrail.functions.emails import address_checks

    rnd = random.Random(7)
    fixed = ["icon@2x.png", "a..b@x.org", ".a@x.org", "a.@x.org", "a@-x.org", "a@x-.org", "a@x.-y.org",
             "a" * 65 + "@x.org", "a@" + "b" * 254 + ".org", "ok@x.org", "Logo@2X.PNG"]
    addresses = fixed + [
        "".join(rnd.choice("ab.-_%+0") for _ in range(rnd.randint(1, 70)))
        + "@"
        + "".join(rnd.choice("ab.-1") for _ in range(rnd.randint(1, 12)))
        + "."
        + rnd.choice(["org", "png", "Js", "io", "pdf"])
        for _ in range(300)
    ]
    df = spark.createDataFrame([(i, a) for i, a in enumerate(addresses)], "i int, a string")
    got = {r.i: list(r.c) for r in df.select("i", address_checks(F.col("a")).alias("c")).collect()}
    assert got == {i: _checks_by_hand(a) for i, a in enumerate(addresses)}
