from ledgerline.llm import fixity


def test_records_are_laid_out_without_gaps(spark):
    pages = spark.createDataFrame([(i, f"http://h/{i}", "é" * i, 1) for i in range(50)] + [(None, None, None, 1)] * 2,
                                  "page_id long, url string, html string, record int")
    rows = fixity.archive_records(pages, "2026-01-01T00:00:00Z").orderBy("file", "offset").collect()
    assert len(rows) == 52
    files = {}
    for r in rows:
        assert r.offset == len(files.get(r.file, b""))
        files[r.file] = files.get(r.file, b"") + bytes(r.record)
        head, body = bytes(r.record).split(b"\r\n\r\n", 1)
        assert head.startswith(b"WARC/1.1\r\n") and head.endswith(b"Content-Length: %d" % (len(body) - 4))


def test_damage_is_located(spark, monkeypatch):
    monkeypatch.setattr(fixity, "RANGE_BYTES", 64)
    rows = [(i, i // 100, i % 100 * 30, bytes([i % 250]) * 30) for i in range(400)]
    schema = "record_key long, file long, offset long, record binary"
    other = [r for r in rows if r[0] not in (7, 399)]
    other[50] = (*other[50][:3], b"damaged")
    other.append((1000, 9, 0, b"new"))
    a, b = (spark.createDataFrame(x, schema) for x in (rows, other))
    got = {r.record_key: r.damage for r in fixity.damaged_records(a, b).collect()}
    assert got == {7: "missing", 399: "missing", 51: "altered", 1000: "extra"}
    assert fixity.damaged_records(a, a).count() == 0
    assert fixity.damaged_records(a.limit(0), a.limit(0)).count() == 0
    odd = spark.createDataFrame([(1, None, None, None), (1, None, None, None)], schema)
    assert fixity.damaged_records(odd, odd).count() == 0
