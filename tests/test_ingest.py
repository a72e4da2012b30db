import json
from html.parser import HTMLParser

import pytest

from barsmith.operators import ingest as I
from barsmith.sources.tables import read_table
FUNDAMENTAL_COLUMNS = ["response_id", "symbol", "report_date", "market_cap", "description", "sector", "industry"]


def test_vendor_bar_rules_on_built_rows(spark):
    # Made-up vendor responses for the test.
    elements = [
        {"timestamp": 1704153600000, "open": "10.00005", "high": 11, "low": 9, "close": 10.5, "volume": 100.9},
        {"timestamp": 1704240000000, "open": "NaN", "high": 11, "low": 9, "close": 10, "volume": 1},
        {"timestamp": 1704326400000, "open": 10, "high": 8, "low": 9, "close": 10, "volume": 1},
        {"timestamp": 1704412800000, "open": 10, "high": 11, "low": 9, "close": 10, "volume": -1},
        {"timestamp": 1709251200000, "open": 10, "high": 11, "low": 9, "close": 10, "volume": 1},
        {"timestamp": 1704153600000000000, "open": 10, "high": 11, "low": 9, "close": 10, "volume": 1},
        {"timestamp": 1704153600000, "open": 10, "high": 11, "low": 9, "close": 10, "volume": 1e20},
        {"timestamp": 1704153600000, "open": 1e12, "high": 1e12, "low": 9, "close": 10, "volume": 1},
    ]
    rows = [
        (1, "aggs", " abc ", " Stocks ", None, "2024-01-05", "2024-01-01", "2024-01-10 00:00:00", 200, json.dumps(elements)),
        (2, "aggs", "ABC", "indices", None, "2024-01-01", "2024-01-05", "2024-01-10 00:00:00", 200, json.dumps(elements)),
        (3, "aggs", "ABC", "stocks", None, "2024-01-01", "2024-01-05", "2024-01-10 00:00:00", 200, '[{"timestamp": 17'),
    ]
    vendor = spark.createDataFrame(rows, "id long, endpoint string, symbol string, asset_class string, url string, "
                                         "range_from string, range_to string, requested_at string, status_code int, body string")
    vendor = vendor.selectExpr("id", "endpoint", "symbol", "asset_class", "url", "date(range_from) range_from",
                               "date(range_to) range_to", "timestamp(requested_at) requested_at", "status_code", "body")
    symbols = spark.createDataFrame([("ABC",)], "symbol string")
    (bar,) = I.vendor_bars(vendor, symbols).collect()
    assert (bar.symbol, bar.data_type, str(bar.open), bar.volume) == ("ABC", "STOCK", "10.0001", 100)
    reasons = {(r.response_id, r.position): r.reason for r in I.vendor_bar_quarantine(vendor, symbols).collect()}
    assert reasons == {
        (1, 1): "missing or non-numeric field",
        (1, 2): "high below low",
        (1, 3): "negative volume",
        **{(1, n): "missing or non-numeric field" for n in (5, 6, 7)},
        (2, None): "unknown asset class",
        (3, None): "body is not a JSON array",
    }


class ArticleReader(HTMLParser):
    """Brute-force reading of article blocks with the standard HTML parser."""

    def __init__(self, title_tag="h2", text_tag="p"):
        super().__init__(convert_charrefs=True)
        self.title_tag, self.text_tag = title_tag, text_tag
        self.articles, self.in_script, self.current, self.capture = [], False, None, None

    def handle_starttag(self, tag, attrs):
        if tag == "script":
            self.in_script = True
        elif tag == "article":
            self.current = {"title": None, "summary": None}
            self.articles.append(self.current)
        elif self.current is not None:
            if tag == self.text_tag and self.capture == "summary":
                self.capture = None
            if tag == self.title_tag and self.current["title"] is None and self.capture is None:
                self.capture, self.current["title"] = "title", ""
            elif tag == self.text_tag and self.current["summary"] is None and self.capture is None:
                self.capture, self.current["summary"] = "summary", ""

    def handle_endtag(self, tag):
        if tag == "script":
            self.in_script = False
        elif tag == "article":
            self.current, self.capture = None, None
        elif (self.capture == "title" and tag == self.title_tag) or (self.capture == "summary" and tag == self.text_tag):
            self.capture = None

    def handle_data(self, data):
        if self.current is not None and self.capture and not self.in_script:
            self.current[self.capture] += data


def brute_force_articles(html):
    reader = ArticleReader()
    reader.feed(html)
    reader.close()
    return [(a["title"] and a["title"].strip(), a["summary"] and a["summary"].strip()) for a in reader.articles]


@pytest.mark.parametrize("tables", ["sf01", "odd"])
def test_articles_match_html_parser(spark, tables, request):
    folder = request.getfixturevalue(tables)
    vendor = read_table(spark, folder, "vendor_responses")
    got = {}
    for r in I.articles(vendor).collect():
        got.setdefault(r.response_id, []).append((r.position, r.title, r.summary))
    pages = vendor.where("endpoint = 'page' AND status_code = 200 AND body IS NOT NULL").select("id", "body").collect()
    assert pages
    for page in pages:
        want = brute_force_articles(page.body)
        have = [(t, s) for _, t, s in sorted(got.get(page.id, []))]
        assert have == want, page.id


def test_articles_on_built_page(spark):
    html = ("<HTML><script>var s = '<article><p>no</p></article>';</script><ARTICLE><H2>A &amp; B <a href='x'>"
            "<b>link</b></a></H2><P>first<p>second</P></ARTICLE><article><p>only text</article><footer><p>f</p></footer>")
    vendor = spark.createDataFrame([(1, "page", "u", 200, html)], "id long, endpoint string, url string, status_code int, body string")
    rows = [(r.position, r.title, r.summary) for r in I.articles(vendor).orderBy("position").collect()]
    assert rows == [(0, "A & B link", "first"), (1, None, "only text")]
