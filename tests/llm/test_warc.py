import gzip

from vitalframe.llm.warc import read_archives, read_records, write_archives

SCHEMA = "page_id long, url string, html string, digest string"


def test_repeated_payloads_are_stored_once(spark, tmp_path):
    page = "<p>é\r\n\r\nWARC/1.1\r\n</p>"  # made up: a page that looks like the start of a record
    rows = [(1, "http://a/", page, "x"), (7, "http://b/ c\n", page, None), (3, None, page, "x"), (4, "http://d/", "other", "x"), (5, "http://e/", None, "x"), (6, "http://f/", "", "x"), (None, "http://g/", "no id", "x")]
    pages = spark.createDataFrame(rows, SCHEMA)
    names = write_archives(pages, str(tmp_path))
    found = {r["page_id"]: r for r in read_archives(spark, str(tmp_path), names).collect()}
    assert {i: (r["record_type"], r["refers_to"]) for i, r in found.items()} == {
        1: ("revisit", 7), 3: ("revisit", 7), 7: ("response", None), 4: ("response", None), 5: ("revisit", 6), 6: ("response", None), None: ("response", None)
    }
    assert found[1]["payload_bytes"] == len(page.encode()) and found[1]["payload_digest"] == found[7]["payload_digest"]
    assert found[7]["url"] == "http://b/%20c%0A"
    records = [r for name in names for r in read_records(gzip.open(tmp_path / name))]
    assert sum(page.encode() in block for _, block in records) == 1
    large = read_archives(spark, str(tmp_path), write_archives(pages, str(tmp_path), min_payload_bytes=1)).collect()
    assert {r["page_id"] for r in large if r["record_type"] == "revisit"} == {1, 3}


def test_empty_table(spark, tmp_path):
    names = write_archives(spark.createDataFrame([], SCHEMA), str(tmp_path))
    assert names == [] and read_archives(spark, str(tmp_path), names).count() == 0
