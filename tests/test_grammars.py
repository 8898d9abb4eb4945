"""Line cleaning and the three grammars on hand-made lines.

Every log line here is made up for the tests: addresses, hosts and user names
are invented, and the U+FFFD marks and cut-off lines imitate corrupted input.
"""

import datetime as dt

from pyspark.sql import functions as F

from logwarden.functions.text import clean_line, is_content_raw
from logwarden.sources import catalog, grammars
from logwarden.sources.lines import read_log_lines, with_clean_line

from .helpers import line_rows, sources


def _parse(spark, parser, texts, **kw):
    lines = with_clean_line(line_rows(spark, texts))
    if parser == "apache":
        df = grammars.parse_access(lines, **kw)
    elif parser == "ssh":
        df = grammars.parse_ssh(lines, kw.get("year", 2026))
    else:
        df = grammars.parse_windows(lines, strict=kw.get("strict", False))
    return {r.line_no: r for r in df.collect()}


def test_clean_line_strips_unicode_space_and_marks(spark):
    raw = ["\t  x y \r", "﻿a  b  ", "　\xa0z ", "a�b", "  � #c", "", "   "]
    df = spark.createDataFrame([(r,) for r in raw], "line string")
    got = df.select(clean_line(F.col("line")).alias("c"), is_content_raw(F.col("line")).alias("k")).collect()
    for r, row in zip(raw, got):
        expected = r.replace("�", "").strip()
        assert row.c == expected
        assert row.k == (expected != "" and not expected.startswith("#"))


def test_read_log_lines_drops_blank_comment_and_copies(spark):
    texts = ["", "   # header", "\tGET it\r", "#x", "ok line"]
    t = line_rows(spark, texts)
    t = t.unionByName(t.where("line_no = 5"))  # a replayed copy
    out = read_log_lines({"access_lines": t}).orderBy("line_no").collect()
    assert [(r.line_no, r.line) for r in out] == [(3, "GET it"), (5, "ok line")]


def test_apache_fields_and_defaults(spark):
    lines = [
        '192.0.2.7 - - [09/Mar/2024:08:15:02 +0000] "GET /home HTTP/1.1" 200 640',
        "hello there",
        '192.0.2.8 - bob [09/Mar/2024:08:15:03 +0100] "" 400 -',
        '192.0.2.9 - - [09/Mar/2024:08:15:04 +0000] "BREW" 400 12 "-" "agent"',
        '2001:db8::1 - - [09/Mar/2024:08:15:05 +0000] "GET / HTTP/1.1" 200 1',
        '192.0.2.10 - - [30/Feb/2026:08:15:05 +0000] "GET /x HTTP/1.1" 200 1',
    ]
    got = _parse(spark, "apache", lines)
    assert set(got) == {1, 3, 4, 6}
    a = got[1]
    assert (a.source_ip, a.user, a.method, a.path, a.status, a.bytes_sent) == ("192.0.2.7", None, "GET", "/home", 200, 640)
    assert a.timestamp == dt.datetime(2024, 3, 9, 8, 15, 2)
    assert (got[3].user, got[3].method, got[3].path, got[3].bytes_sent) == ("bob", "UNKNOWN", "/", 0)
    assert (got[4].method, got[4].path) == ("BREW", "/")
    assert got[6].timestamp is None


def test_apache_utc_offsets(spark):
    lines = [
        '192.0.2.7 - - [02/Mar/2026:10:00:00 +0100] "GET / HTTP/1.1" 200 1',
        '192.0.2.7 - - [02/Mar/2026:10:00:00 -0500] "GET / HTTP/1.1" 200 1',
        '192.0.2.7 - - [02/Mar/2026:10:00:00] "GET / HTTP/1.1" 200 1',
    ]
    got = _parse(spark, "apache", lines, to_utc=True)
    assert got[1].timestamp == dt.datetime(2026, 3, 2, 9, 0, 0)
    assert got[2].timestamp == dt.datetime(2026, 3, 2, 15, 0, 0)
    assert got[3].timestamp is None


def test_ssh_failed_accepted_and_rejected(spark):
    lines = [
        "Mar  9 08:15:02 gw sshd[77]: Failed password for root from 192.0.2.7 port 40100 ssh2",
        "Mar  9 08:15:02 gw sshd[77]: Failed password for user root from 192.0.2.7 port 40100 ssh2",
        "Mar  9 08:16:00 gw sshd[78]: Accepted publickey for ops from 192.0.2.8 port 40200 ssh2",
        "Mar  9 08:16:01 gw sshd[79]: Failed password for invalid user bob from 192.0.2.9 port 1 ssh2",
        "Mar  9 08:16:02 gw sshd[80]: Disconnected from user bob 192.0.2.9 port 1",
        "Feb 29 08:16:03 gw sshd[81]: Failed password for root from 192.0.2.7 port 2 ssh2",
        "2026-03-09T08:16:04.1+00:00 gw sshd[82]: Failed password for root from 192.0.2.7 port 3 ssh2",
    ]
    got = _parse(spark, "ssh", lines, year=2026)
    assert set(got) == {1, 3, 4, 6}
    assert (got[1].action, got[1].user, got[1].port, got[1].auth_type) == ("failed_login", "root", 40100, None)
    assert got[1].timestamp == dt.datetime(2026, 3, 9, 8, 15, 2)
    assert (got[3].action, got[3].auth_type, got[3].hostname) == ("accepted_login", "publickey", "gw")
    assert got[4].user == "bob"
    assert got[6].timestamp is None  # 29 Feb 2026 does not exist


def test_windows_quoted_bare_and_strict(spark):
    lines = [
        '2024-03-09 08:15:02,4625,"Bad password, really",192.0.2.9,Guest',
        "2024-03-09 08:15:02,4624,Logon ok,192.0.2.9,CORP\\alice trailing",
        "2024-03-09 08:15:02,4688,x,-,bob",
        "﻿2024-03-09 08:15:02,4697,x,192.0.2.9,bob",
        "2024-02-30 08:15:02,1102,cleared,192.0.2.9,bob",
    ]
    got = _parse(spark, "windows", lines)
    assert set(got) == {1, 2, 5}
    assert (got[1].action, got[1].description, got[1].account) == ("failed_login", "Bad password, really", "Guest")
    assert (got[2].action, got[2].description, got[2].account) == ("successful_login", "Logon ok", "CORP\\alice")
    assert (got[5].action, got[5].timestamp) == ("unknown", None)
    strict = _parse(spark, "windows", lines, strict=True)
    assert set(strict) == {1}


def test_source_status_order_of_checks(spark):
    ls = sources(spark, [
        ("a", "Apache", "/p", True), ("b", "ssh", None, True), ("c", "vsftpd", "/p", True),
        ("d", "ssh", "/p", False), ("e", None, "/p", True), ("f", " ssh", "/p", True),
    ])
    got = {r.source_name: (r.status, r.parser) for r in catalog.source_status(ls).collect()}
    assert got == {
        "a": ("loaded", "apache"), "b": ("skipped", None), "c": ("error", None),
        "d": ("disabled", None), "e": ("skipped", None), "f": ("error", None),
    }


def test_cleaning_twice_changes_nothing(spark):
    import random

    rng = random.Random(3)
    alphabet = [" ", "\t", "\r", "\n", "#", "a", "é", "�", "　", "\xa0", "﻿", "x"]
    # Made-up strings mixing white space, marks and text.
    raw = ["".join(rng.choice(alphabet) for _ in range(rng.randrange(0, 12))) for _ in range(300)]
    df = spark.createDataFrame([(r,) for r in raw], "line string")
    once = df.select(clean_line(F.col("line")).alias("c"))
    twice = once.select(clean_line(F.col("c")).alias("c2"), F.col("c"))
    rows = twice.collect()
    assert all(r.c == r.c2 for r in rows)
    assert [r.c for r in rows] == [x.replace("�", "").strip() for x in raw]


def test_strict_windows_rows_are_a_subset(spark, data_dir):
    import os

    from logwarden import jobs

    tables = os.path.join(data_dir, "sf0.001")
    strict = jobs.ingest_windows_strict(spark, tables)
    loose = jobs.ingest_windows(spark, tables)
    assert strict.count() > 0 and strict.exceptAll(loose).count() == 0
