"""WARC derivatives of made-up pages."""

import hashlib
import json

from pricelens.llm.warc import derive


def test_records_are_linked_and_digested(spark):
    html = "<title>A</title><script>x<y</script><p>one &amp; <b>two</b></p><!-- no -->"
    pages = spark.createDataFrame([(1, "http://a.example/", html, "x"), (2, None, None, "x")], "page_id long, url string, html string, source string")
    found = {(r.page_id, r.record_type): r for r in derive(pages).collect()}
    text, facts = found[1, "conversion"], found[1, "metadata"]
    assert text.content.strip() == "A\n one & two" .replace("\n ", "\n")
    assert text.headers["WARC-Refers-To"] == facts.headers["WARC-Refers-To"] != found[2, "metadata"].headers["WARC-Refers-To"]
    assert text.headers["WARC-Block-Digest"] == "sha256:" + hashlib.sha256(text.content.encode()).hexdigest()
    assert text.headers["WARC-Source-Payload-Digest"] == "sha256:" + hashlib.sha256(html.encode()).hexdigest()
    assert len(found) == 4 and found[2, "conversion"].content == ""
    assert derive(pages.limit(0)).count() == 0


def test_what_a_response_came_with_is_kept(spark):
    # Made-up response.
    rows = [(1, "http://a.example/", "<p>&copy; 2020 &middot; caf&eacute; &#8364;5 &#x2603; &amp;lt;</p>", "<urn:uuid:1>", {"WARC-Date": "2020-01-01", "content-type": "text/html"}, "sha1:ABC"),
            (2, "http://b.example/", "b", None, None, None)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, id string, headers map<string,string>, digest string")
    found = {(r.page_id, r.record_type): r for r in derive(pages, response_id="id", response_headers="headers", payload_digest="digest").collect()}
    text, facts = found[1, "conversion"], found[1, "metadata"]
    assert text.content.strip() == "© 2020 · café €5 ☃ &lt;"
    for r in (text, facts):
        assert (r.headers["WARC-Refers-To"], r.headers["WARC-Date"], r.headers["WARC-Source-Payload-Digest"]) == ("<urn:uuid:1>", "2020-01-01", "sha1:ABC")
    assert text.headers["Content-Type"] == "text/plain" and "content-type" not in text.headers
    assert json.loads(facts.content)["response_headers"] == rows[0][4]
    assert found[2, "metadata"].headers["WARC-Refers-To"].startswith("<urn:uuid:")
