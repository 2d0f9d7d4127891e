"""Sharding, web archives, page texts and licences on small and odd rows."""

from __future__ import annotations

import gzip
import hashlib
import io
import random
import time
import zipfile
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from filterlens.llm import html_text, licences, sharding, web_archives


def test_cuts_are_minimax(spark):
    rng = random.Random(1)
    for n, copies in ((3, 0), (40, 1), (200, 0)):
        keys = [rng.randrange(-(2**63), 2**63) >> (30 * copies) for _ in range(n)]
        rows = [(k, rng.choice([1, 5, 100])) for k in keys for _ in range(2)] + [(keys[0], 2000)] * copies
        sizes = defaultdict(int)
        for key, size in rows:
            sizes[key] += size

        def shards(capacity, sizes=sizes):
            count, room = 1, capacity
            for key in sorted(sizes):
                if sizes[key] > room:
                    count, room = count + 1, capacity
                room -= sizes[key]
            return count

        best = max(sizes.values())
        while shards(best) > 5:
            best += 1
        cuts = sharding.cut_points(spark.createDataFrame(rows, "key long, size long"), 5)
        held = Counter()
        for key, size in sizes.items():
            held[sum(key > c for c in cuts)] += size
        assert max(held.values()) == best and len(cuts) < 5


def test_shards_keep_equal_texts_together_and_number_rows(spark):
    rows = [(i, f"text {i % 50}", 7) for i in range(300)] + [(None, None, 7), (5, "", 7), (5, "", 7)]
    got = sharding.shard_texts(spark.createDataFrame(rows, "doc_id long, text string, slot int"), 4).collect()
    slots, places = defaultdict(list), defaultdict(set)
    for row in got:
        slots[row["shard"]].append(row["slot_"])
        places[row["text"] or ""].add(row["shard"])
    assert len(got) == len(rows) and all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert all(len(p) == 1 for p in places.values())
    assert sharding.shard_texts(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_archives_round_trip(spark, scratch):
    long = "é" * 600
    rows = [(1, "http://a/ü?q=%20", long), (2, None, long), (9, "http://b", long), (3, "x\r\ny", "short"), (4, "u", "short"), (5, "u", None), (None, "u", "")]
    packages = web_archives.write_archives(spark.createDataFrame(rows, "page_id long, url string, html string"), f"{scratch}/a", "page_id", package_bytes=200)
    got = {r["record_id"]: r for r in web_archives.read_archives(packages).collect()}
    assert packages.count() > 1 and len(got) == len(rows)
    for page, _, html in rows:
        row, data = got[str(page) if page is not None else ""], (html or "").encode()
        revisit = page in (1, 2)
        assert (row["record_type"], row["refers_to"]) == (("revisit", "9") if revisit else ("response", None))
        assert (row["payload_bytes"], row["payload_digest"]) == (len(data), hashlib.sha1(data).hexdigest())
        assert row["payload"] == (None if revisit else data)


def test_packages_of_other_tools_are_read_by_many_tasks(spark, scratch):
    # Two archives in one package, with a compressed index as other tools write it.
    path, index = f"{scratch}/other.wacz", []
    with zipfile.ZipFile(path, "w", zipfile.ZIP_STORED) as package:
        for name in ("one.warc.gz", "two.warc.gz"):
            data = b""
            for i in range(200):
                body = random.Random(i).randbytes(3000).hex().encode()
                packed = gzip.compress(web_archives.record(f"{name}-{i}", "http://a.example/", body, hashlib.sha1(body).hexdigest(), None))
                index.append(f'example,a)/ 20200101000000 {{"offset": "{len(data)}", "length": "{len(packed)}", "filename": "{name}"}}')
                data += packed
            package.writestr(f"archive/{name}", data)
        package.writestr("indexes/index.cdx.gz", gzip.compress("\n".join(index).encode()))
        package.writestr("datapackage.json", "{}")
    rows = web_archives.read_archives(spark.createDataFrame([(path,)], "path string")).withColumn("task", F.spark_partition_id()).collect()
    assert {r["record_id"] for r in rows} == {f"{name}-{i}" for name in ("one.warc.gz", "two.warc.gz") for i in range(200)}
    assert all(hashlib.sha1(r["payload"]).hexdigest() == r["payload_digest"] for r in rows) and len({r["task"] for r in rows}) > 1


def test_members_of_zip64_archives():
    file = io.BytesIO()
    with zipfile.ZipFile(file, "w", zipfile.ZIP_STORED) as archive:
        with archive.open("big", "w", force_zip64=True) as member:
            member.write(b"stored bytes")
        archive.writestr("packed", "x" * 100, zipfile.ZIP_DEFLATED)
    start, size = web_archives.members(file, len(file.getvalue()))["big"]
    assert file.getvalue()[start : start + size] == b"stored bytes"
    assert "packed" not in web_archives.members(file, len(file.getvalue()))


def test_main_text_leaves_out_what_surrounds_an_article():
    page = """<html><head><title>T</title><script>var a = "</p>";</script></head><body>
    <div class="site-header">Our site</div><nav><ul><li><a href=a>Home</a></ul></nav>
    <article><h1>Title &amp; more</h1><p>A first long paragraph<br>with a   break in it.<p>Short one.
    <form><button>Send</button></form></article>
    <div class="comments"><p>I write long comments below articles, longer than they are.</p></div>
    <footer>Imprint</footer></body></html>"""
    assert html_text.main_text(page) == "Title & more\nA first long paragraph with a break in it.\nShort one."
    assert html_text.main_text(None) == html_text.main_text("") == html_text.main_text("<nav>x</nav>") == ""
    assert html_text.main_text("<p>open <b>and <i>unclosed") == "open and unclosed"


def test_an_article_keeps_the_title_in_its_own_header():
    text = "A sentence of the article that is long enough to count as text."
    page = f"<body><header>Our site</header><article><header><h1>Its title</h1><nav>Back</nav></header><p>{text}</article></body>"
    assert html_text.main_text(page) == f"Its title\n{text}"


@pytest.mark.parametrize("page", ["<div>", "<b>", "<div class=widget>a b ", "<div>word</i>"])
def test_deeply_nested_pages_take_time_by_their_length(page):
    def seconds(n: int) -> float:
        start = time.process_time()
        html_text.main_text(page * n + "text")
        return time.process_time() - start

    assert seconds(40_000) < 30 * max(seconds(4_000), 0.05)


def test_names_and_links_do_not_cost_an_article_its_text():
    text = "A sentence of the article that is long enough to count as text."
    for name in ("site has-sidebar", "content no-sidebar", "elementor-widget elementor-widget-theme-post-content"):
        page = f"""<body><div class="menu"><a href=a>Home</a></div><div class="{name}"><h1>Title</h1><p>{text}<p>{text} <span class="share">Share</span> More.
        <ul><li><a href=b>First reference</a><li><a href=c>Second reference</a></ul></div><div class="sidebar"><p>Short note</p></div></body>"""
        assert html_text.main_text(page) == f"Title\n{text}\n{text} More.\nFirst reference\nSecond reference"


def test_licence_files_and_wrapped_headers(spark):
    # Made-up files with the usual wording of real licences.
    header = """# tool.py - a tool
#
# This program is free software: you can redistribute it and/or modify
# it under the terms of the GNU General Public License as published by
# the Free Software Foundation, either version 3 of the License, or
# (at your option) any later version.
#
# This program is distributed in the hope that it will be useful,
# but WITHOUT ANY WARRANTY; without even the implied warranty of
# MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE.  See the
# GNU General Public License for more details.
import os"""
    grant = """/* Permission is hereby granted, free of charge, to any person obtaining
 * a copy of this software and associated documentation files */
int main() {}"""
    texts = dict(t for t in licences.known_licences() if len(t[1]) > 1000)
    rows = [("x/tool.py", header), ("x/main.c", grant)]
    for licence, text in texts.items():
        rows += [(f"{licence}/LICENSE", "Copyright (c) 2020 Some Name\n\n" + text), (f"{licence}/src/a.py", "code")]
    got = {r["path"]: r["licence"] for r in licences.scan_licences(spark.createDataFrame(rows, "path string, text string")).collect()}
    assert (got.pop("x/tool.py"), got.pop("x/main.c")) == ("GPL-3.0", "MIT")
    assert {"MIT", "BSD-3-Clause", "GPL-2.0", "GPL-3.0", "MPL-2.0", "CC0-1.0"} <= set(texts)
    assert all(licence == path.split("/")[0] for path, licence in got.items())


def test_licences_are_stated_or_inherited(spark):
    rows = [
        ("a/LICENSE", "Released under the MIT License."), ("a/b/c/x.py", "no statement"), ("a/b/y.py", "code\nLicensed under CC BY-NC 4.0."),
        ("d/z.py", "nothing"), ("a/b/COPYING", "This work is licensed under the GNU General Public License, version 3."), ("e.py", None), (None, "x"),
    ]
    got = {r["path"]: (r["licence"], r["licence_from"]) for r in licences.scan_licences(spark.createDataFrame(rows, "path string, text string")).collect()}
    assert got["a/LICENSE"] == ("MIT", "a/LICENSE") and got["a/b/c/x.py"] == ("GPL-3.0", "a/b")
    assert got["a/b/y.py"] == ("CC-BY-NC-4.0", "a/b/y.py") and got["d/z.py"] == got["e.py"] == got[None] == (None, None)
