"""Archives that are given twice."""

from __future__ import annotations

from collections import Counter

from tierwise.llm import archives


def test_an_archive_given_twice_has_each_record_twice(spark):
    about = b"1 0 made-up\nURL IP-address Archive-date Content-type Archive-length\n"
    content = b"filedesc://x.arc 0.0.0.0 20260301000000 text/plain %d\n%s\n" % (len(about), about)
    for number, payload in ((1, b"p" * 1500), (2, b"p" * 1500), (3, b"short")):  # made-up captures
        block = b"HTTP/1.1 200 OK\r\n%s: %d\r\n\r\n%s" % (archives.NUMBER_HEADER.encode(), number, payload)
        content += b"http://a/%d 192.0.2.1 20260301120000 text/html %d\n%s\n" % (number, len(block), block)
    arcs = spark.createDataFrame([("x.arc", content)] * 2, "path string, content binary")
    got = Counter((r.number, r.record_type, r.refers_to_number) for r in archives.convert(arcs).collect())
    assert got == {(1, "revisit", 2): 2, (2, "response", None): 2, (3, "response", None): 2}
