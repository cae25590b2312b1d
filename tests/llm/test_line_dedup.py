import re

from kerbstone.llm.line_dedup import extract_host, strip_boilerplate
from kerbstone.session import create_small_dataframe
from tests.llm.corpus import documents, get_executed_plan
from tests.support import collect_sorted_rows


def test_removes_only_lines_above_per_site_frequency_threshold(spark):
    rows = [
        (1, "Menu\n\none\n Menu\r", "a"),
        (2, "Menu\n\nhalf", "a"),
        (3, "half\nMenu", "a"),
        (3, "twice\ntwice\ntwice", "a"),
        (4, "Menu\nalone", "b"),
        (None, "Menu", None),
        (None, "Menu", None),
        (5, None, None),
    ]
    docs = documents(spark, rows, "site string")
    stripped = strip_boilerplate(
        docs, "site", max_share=0.5, min_pages=2, count_as="count"
    )
    assert collect_sorted_rows(stripped.select("doc_id", "text", "count")) == [
        (None, "", 1),
        (None, "", 1),
        (1, "\none", 2),
        (2, "\nhalf", 1),
        (3, "half", 1),
        (3, "twice\ntwice\ntwice", 0),
        (4, "Menu\nalone", 0),
        (5, None, 0),
    ]
    assert stripped.columns == docs.columns and not re.search(
        "Python|Arrow", get_executed_plan(stripped)
    )
    assert collect_sorted_rows(stripped.drop("text", "count")) == collect_sorted_rows(
        docs.drop("text", "count")
    )


def test_extracts_host_from_url(spark):
    expected_hosts = {
        "HTTPS://me@WWW.Example.com:8080/a b?c#d": "example.com",
        "//m.example.org": "m.example.org",
        "http://[::1]/": "[::1]",
        "no url": None,
        None: None,
    }
    urls = create_small_dataframe(
        spark, [(url,) for url in expected_hosts], "url string"
    )
    assert dict(urls.select("url", extract_host("url")).collect()) == expected_hosts
