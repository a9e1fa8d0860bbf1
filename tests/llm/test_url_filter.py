import os
import random
import re
from collections import Counter
from math import log
from zlib import crc32

import pytest

from ledgerline.llm import url_filter
from ledgerline.sources.storage import materialize


@pytest.mark.parametrize("url,host,path,rule,verdict", [
    ("http://A.Example.COM/en/x?q=/fr/#t", "a.example.com", "/en/x", "example.com/en/", "block"),
    ("https://www.example.com/en/", "www.example.com", "/en/", "www.example.com/en/", "allow"),
    ("https://notexample.com/en/", "notexample.com", "/en/", "com/", "allow"),
    ("http://x.com", "x.com", "", None, None),
    ("http://x.net/es/1", "x.net", "/es/1", "net/es/", "block"),
    ("http://x.com?a://b/", "x.com", "", None, None),
    ("mailto:x", "", "", None, None), (None, "", "", None, None), ("", "", "", None, None),
    ("a://b\nc/d", "b\nc", "/d", None, None),
])
def test_rules(spark, url, host, path, rule, verdict):
    got = url_filter.judged(spark.createDataFrame([(1, url, "x")], "page_id long, url string, host string"))
    row = got.first()
    assert (row.host, row.path, row.rule) == (host, path, rule)
    assert row.verdict == verdict or verdict is None


def test_the_models_judge_urls_like_those_they_saw(spark):
    # Made-up URLs: shop pages are blocked by rule on one host, articles accepted on another.
    rows = [(i, f"http://{'bad.net/es/shop/buy-now' if i % 2 else 'good.com/article/history-of'}-{i}")
            for i in range(400)]
    rows += [(1000, "http://new.org/shop/buy-now-7"), (1001, "http://new.org/article/history-of-7")]
    got = {r.page_id: r.verdict for r in url_filter.judged(spark.createDataFrame(rows, "page_id long, url string")).collect()}
    assert (got[1000], got[1001]) == ("block", "allow")


def test_scores_use_every_string_however_rare(spark):
    # Made-up URLs of random letters, which have about 400,000 distinct strings.
    draw = random.Random(3)
    urls = [f"http://{('a.com/', 'b.net/es/', 'c.org/')[i % 3]}{''.join(draw.choices('abcdefghijklmnopqrstuvwxyzäöü', k=200))}"
            for i in range(900)]
    seen, total = (Counter(), Counter()), (Counter(), Counter())
    for i, url in enumerate(urls):
        if i % 3 < 2 and crc32(url.encode()) % 10:
            text = f"\x02{url}\x03"
            strings = [text[j - n:j + 1] for j in range(1, len(text)) for n in range(min(j, 5) + 1)]
            seen[i % 3].update(strings)
            total[i % 3].update(s[:-1] for s in strings)
    assert len(seen[0] | seen[1]) > 300_000

    def chance(string, k):
        shorter = chance(string[1:], k) if len(string) > 1 else 1 / 256
        return (seen[k][string] + 2 * shorter) / (total[k][string[:-1]] + 2)

    def score(url):
        text, gain = f"\x02{url}\x03", 0.0
        for j in range(1, len(text)):
            known = [s for n in range(min(j, 5) + 1) if (s := text[j - n:j + 1]) in seen[0] or s in seen[1]]
            gain += log(chance(known[-1], 0) / chance(known[-1], 1)) if known else 0
        return gain / (len(text) - 1)

    got = url_filter.judged(spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")).collect()
    assert len(got) == len(urls)
    for row in got[::10]:
        assert row.score == pytest.approx(score(urls[row.page_id]), abs=1e-8)


def test_all_pages_are_judged(spark, data_dir):
    base = os.path.join(data_dir, "odd")
    got = url_filter.page_verdicts(spark, base).toPandas()
    assert len(got) == spark.read.parquet(f"{base}/pages.parquet").count()
    assert set(got.verdict) <= {"allow", "block"}
    for row in got.dropna(subset="rule").itertuples():
        host, path = re.fullmatch("([^/]*)(/.*)", row.rule).groups()
        assert ("." + row.host).endswith("." + host) and row.path.startswith(path)
    assert url_filter.judged(spark.read.parquet(f"{base}/pages.parquet").limit(0)).count() == 0


def test_no_table_of_strings_is_broadcast(spark, scratch, capsys):
    rows = [(i, f"http://a.{'com' if i % 2 else 'net/es'}/{i}", "allow" if i % 2 else "block") for i in range(50)]
    urls = materialize(spark.createDataFrame(rows, "row long, url string, ruling string"), f"{scratch}/urls")
    counts = materialize(url_filter.count_strings(urls), f"{scratch}/counts")
    url_filter._scored(urls, counts).explain()
    plan = capsys.readouterr().out
    assert "SortMergeJoin" in plan and "Broadcast" not in plan
