"""Archived pages against a plain search for equal payloads.  The pages are made up for the test."""

import os
import random
from hashlib import sha1

from pyspark.sql import functions as F

from tributary.llm import warc


def test_revisits_refer_to_the_largest_id_with_their_payload(spark, scratch):
    chosen = random.Random(2)
    rows = [(i, f"http://a.test/{i}", chosen.choice([None, "", "ab", "é" * 20, f"<p>{i % 90}</p>", f"only {i}"])) for i in range(600)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    for least in (0, 5):
        latest = {}
        for i, _, html in rows:
            payload = (html or "").encode()
            if len(payload) >= least:
                latest[payload] = max(i, latest.get(payload, i))
        archives = warc.write_archives(pages, os.path.join(scratch, str(least)), min_revisit_bytes=least)
        got = {int(r.record_id): r for r in warc.read_archives(archives).collect()}
        assert len(got) == len(rows)
        for i, _, html in rows:
            payload = (html or "").encode()
            source = latest.get(payload, i)
            assert (got[i].record_type, got[i].refers_to) == (("response", None) if source == i else ("revisit", str(source)))
            assert got[i].payload_bytes == len(payload)
            assert source != i or sha1(got[i].payload).digest() == sha1(payload).digest()


def test_pages_with_one_payload_spread_over_tasks(spark, scratch):
    pages = spark.range(2000).select(F.col("id").alias("page_id"), F.lit("u").alias("url"), F.lit("").alias("html"))
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        archives = warc.write_archives(pages, scratch).collect()
    finally:
        spark.conf.unset("spark.sql.adaptive.enabled")
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert len(archives) > 4 and max(a.records for a in archives) < 1000
