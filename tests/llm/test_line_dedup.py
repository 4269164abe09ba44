from collections import Counter
from random import Random

from tests.llm.support import (
    extra_columns_preserved,
    final_plan,
    random_text,
    run_reference_query,
    table,
    with_extra_columns,
)
from tidelog.llm import jobs
from tidelog.llm.line_dedup import drop_boilerplate, url_host

PAGE_SCHEMA = "site string, text string"


def run_line_dedup(spark, pages, **options):
    result = drop_boilerplate(table(spark, pages, PAGE_SCHEMA), "site", **options)
    return Counter(tuple(row) for row in result.collect())


def test_line_frequency_threshold_applies_per_host(spark):
    pages = [("a", f"menu\nown {n}") for n in range(3)] + [("a", "plain")]
    pages += [("b", f"menu\nown {n}") for n in range(3)] + [
        ("b", None),
        ("b", ""),
        ("b", "x"),
    ]
    assert run_line_dedup(spark, pages, ratio=0.5) == Counter(
        [("a", f"own {n}", 1) for n in range(3)] + [(*page, 0) for page in pages[3:]]
    )


def test_counts_lines_once_per_page_but_drops_every_occurrence(spark):
    pages = [
        ("a", "ad\nad\nad\nmenu"),
        ("a", " menu\r\n\nbody\n\tmenu\n"),
        ("a", "\nmenu\n"),
    ]
    assert run_line_dedup(spark, pages, ratio=0.5) == Counter(
        [("a", "ad\nad\nad", 1), ("a", "\nbody\n", 2), ("a", "\n", 1)]
    )


def test_pages_from_small_or_null_hosts_are_unchanged(spark):
    pages = [("a", "twice"), ("a", "twice")] + [(None, "menu")] * 5
    assert run_line_dedup(spark, pages) == Counter((*page, 0) for page in pages)


def test_long_duplicate_pages_become_empty(spark):
    long_text = "\n".join(f"line {n}" for n in range(60_000))
    pages = [("a", long_text), ("a", long_text), ("a", long_text + "\nown")]
    assert run_line_dedup(spark, pages) == {
        ("a", "", 60_000): 2,
        ("a", "own", 60_000): 1,
    }


def test_groups_by_url_host_and_preserves_extra_columns(spark):
    urls = [
        "http://Example.org/a",
        "https://example.org:8080/b?c",
        "http://example.org",
        "no url",
    ]
    pages = with_extra_columns(
        table(spark, [(url, "menu") for url in urls], PAGE_SCHEMA), "lines_dropped"
    )
    result = drop_boilerplate(pages, url_host("site"))
    rows = result.collect()
    assert {row.site: row.lines_dropped for row in rows} == dict(
        zip(urls, [1, 1, 1, 0])
    )
    assert result.columns == pages.columns and extra_columns_preserved(rows[0])
    assert "Python" not in final_plan(result)


def test_empty_input_returns_no_rows(spark):
    assert not run_line_dedup(spark, [])


def test_job_matches_reference_query(spark, sample_dir):
    rows = sorted(jobs.strip_boilerplate(spark, sample_dir).collect())
    assert rows == run_reference_query("strip_boilerplate", sample_dir)
    assert any(row.lines_dropped for row in rows)


def test_line_dedup_matches_reference_on_random_pages(spark):
    rng = Random(1)
    line_pool = [
        f"{pad}line {int(rng.paretovariate(0.5))}"
        for pad in ("", " ")
        for _ in range(200)
    ]
    pages = [
        (
            rng.choice("aaabc"),
            "\n".join(rng.choices([*line_pool, "", " "], k=rng.randrange(9))),
        )
        for _ in range(300)
    ]
    pages_per_site = Counter(site for site, _ in pages)
    doc_freq = Counter(
        (s, line) for s, t in pages for line in {*map(str.strip, t.split("\n"))}
    )

    def reference_line_dedup(site, text):
        counts = [(line, doc_freq[site, line.strip()]) for line in text.split("\n")]
        retained_lines = [
            line
            for line, n in counts
            if not line.strip() or n < 3 or n / pages_per_site[site] <= 0.05
        ]
        return site, "\n".join(retained_lines), len(counts) - len(retained_lines)

    assert run_line_dedup(spark, pages, ratio=0.05) == Counter(
        reference_line_dedup(*page) for page in pages
    )


def test_spare_copies_drops_only_boilerplate_from_exact_and_near_duplicates(spark):
    article = f"{random_text(1)}\n{random_text(2)}"
    other_article = f"{random_text(3)}\n{random_text(4)}"
    texts = (
        [f"own {n}" for n in range(20)] + ["short but copied"] * 3 + [article] * 3000
    )
    texts += [f"{other_article}\ncomment {n}" for n in range(5)]
    pages = [("a", f"menu\n{text}") for text in texts] + [("a", None)]
    expected = Counter([("a", text, 1) for text in texts] + [("a", None, 0)])
    assert run_line_dedup(spark, pages, spare_copies=True) == expected
