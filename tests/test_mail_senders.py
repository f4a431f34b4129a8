"""Sending domains from undecoded mail headers."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import functions as F

from orchard.plans import mail
from orchard.sources.mail import address_domain, header_value

# Mails made up for this test.
MAILS = [
    (b"From: Ann <ann@Shop.Example>\r\nTo: x@y.example\r\n\r\nFrom: no@body.example", "shop.example"),
    (b"To: x@y.example\nfROM: a@one.example \nFrom: b@two.example\n\n", "one.example"),
    (b"From: \"a <b\"\r\n <c@folded.example>\r\nX: 1\r\n\r\n", "folded.example"),
    (b"Subject: From: a@b.example\r\n\r\nFrom: body@c.example\r\n", None),
    (b"\r\nFrom: body@c.example\r\n", None),
    (b"From: nobody\r\n\r\n", None),
    (b"From: nobody@ \r\n\r\n", None),
    (b"From: a@left.example <b@right.example> <\r\n\r\n", "right.example> <"),
    ("From: 张@三 <z@中文.example>\r\n\r\n".encode("gbk"), "中文.example"),
    (b"From: cr@only.example\r\rbody", "only.example"),
    (b"", None),
]


def test_domains(spark):
    rows = spark.createDataFrame([(i, bytearray(m)) for i, (m, _) in enumerate(MAILS)], "id int, content binary")
    got = {r["id"]: r["d"] for r in rows.select("id", address_domain(header_value(F.col("content"), "From")).alias("d")).collect()}
    assert got == {i: d for i, (_, d) in enumerate(MAILS)}


def domain(content: bytes) -> str | None:
    headers = []
    for line in re.split("\r\n|\n|\r", content.decode("gbk", "replace")):
        if not line:
            break
        if line[0] in " \t" and headers:
            headers[-1] += line
        else:
            headers.append(line)
    value = next((h[5:] for h in headers if h.lower().startswith("from:")), "")
    start = value.rfind("<")
    if start >= 0 and ">" in value[start:]:
        value = value[start + 1 : value.index(">", start)]
    return value.rpartition("@")[2].strip().lower() or None if "@" in value else None


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_report_equals_brute_force(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    labels = {(r["folder"], r["file"]): r["label"] for r in mail.mail_label_index(spark, data_dir).collect()}
    want = {}
    for r in spark.read.parquet(f"{data_dir}/mail.parquet").collect():
        counts = want.setdefault(domain(bytes(r["content"])), [0, 0, 0, 0])
        label = labels.get((r["folder"], r["file"]))
        counts[0] += 1
        counts[{1: 1, 0: 2, None: 3}[label]] += 1
    got = {r["domain"]: r for r in mail.mail_sender_report(spark, data_dir).collect()}
    assert {d: [r["n_mails"], r["n_spam"], r["n_ham"], r["n_unlabelled"]] for d, r in got.items()} == want
    for r in got.values():
        assert r["spam_share"] == (r["n_spam"] / (r["n_spam"] + r["n_ham"]) if r["n_spam"] + r["n_ham"] else None)
