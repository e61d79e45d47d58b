import random
import re

from playmart.llm import queries
from playmart.llm.url_rules import apply_url_rules
from tests.builders import settings
from tests.compare import assert_same_rows
from tests.llm.rows import run_reference_sql, table, with_conflicting_columns

PAGES_SCHEMA = "page_id long, url string"
RULES_SCHEMA = "host string, path string, verdict string"


def brute_force(page_id, url, rules):
    parts = re.search(r"://([^/?#]*)([^?#]*)", url or "")
    host, path = (parts[1].encode().lower().decode(), parts[2]) if parts else ("", "")
    matching_rules = [
        (len(domain + prefix), len(domain), domain + prefix, verdict)
        for domain, prefix, verdict in rules
        if f".{host}".endswith(f".{domain}") and path.startswith(prefix)
    ]
    return page_id, host, path, *max(matching_rules, default=(0, 0, None, "allow"))[2:]


def test_nested_rules_match_brute_force_across_ranges_and_batches(spark):
    rng = random.Random(1)

    def generate_host(max_labels):
        return ".".join(
            rng.choices(["a", "ab", "a-b", "é"], k=rng.randint(1, max_labels))
        )

    def generate_path(max_segments):
        return "".join(
            rng.choices(["/", "/x", "/xy", "/😀"], k=rng.randint(0, max_segments))
        )

    rules = [
        (generate_host(3), generate_path(3), rng.choice(["allow", "block"]))
        for _ in range(150)
    ]
    suffixes = ["", "?q=/x", "#/x"]
    pages = [
        (
            n,
            f"https://{generate_host(4).replace('b', 'B')}{generate_path(4)}{rng.choice(suffixes)}",
        )
        for n in range(1000)
    ]
    pages += [(n, "http://a.a/x") for n in range(1000, 1500)]
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "50"}):
        result = apply_url_rules(
            table(spark, pages, PAGES_SCHEMA),
            table(spark, rules, RULES_SCHEMA),
            normalize=False,
        )
        result = result.drop("url").collect()
    assert_same_rows(result, [brute_force(*page, rules) for page in pages])
    assert len({row.rule for row in result}) > 30


def test_handles_edge_case_urls_and_rules(spark):
    rules = [
        ("EXAMPLE.net", None, "allow"),
        ("example.net", "/a", "allow"),
        ("example.net", "/a", "block"),
    ]
    rules += [
        (None, "/", "allow"),
        ("", "", "allow"),
        ("org", "/", None),
        ("com", "/", "allow"),
    ]
    # The username and password are fake test values.
    pages = [
        (1, None),
        (2, ""),
        (3, "example.net/"),
        (None, "x://example.net/a"),
        (None, "x://example.net/a"),
    ]
    pages += [
        (4, "http://me:pw@Example.net.:80/b"),
        (5, "http://notexample.net/"),
        (6, "http://example.com"),
    ]
    pages += [(7, "http://" + "a." * 50_000 + "example.org/" + "b" * 100_000)]
    result = apply_url_rules(
        with_conflicting_columns(table(spark, pages, PAGES_SCHEMA)),
        table(spark, rules, RULES_SCHEMA),
        default="review",
    )
    expected = [(n, None, "review") for n in (1, 2, 3, 5, 7)]
    expected += [(None, "example.net/a", "block")] * 2 + [
        (4, "example.net", "allow"),
        (6, "com/", "allow"),
    ]
    assert_same_rows(result.select("page_id", "rule", "verdict").collect(), expected)


def test_preserves_duplicate_rows_and_their_verdicts(spark):
    pages = (
        [(1, "http://www.example.net/en/a")] * 600
        + [(1, "http://other.net/")] * 2
        + [(None, None)] * 5
    )
    pages += [(n, "http://example.com/de/") for n in range(300)]
    result = apply_url_rules(
        table(spark, pages, PAGES_SCHEMA, 5),
        table(spark, queries.URL_RULES, RULES_SCHEMA),
        normalize=False,
    )
    assert_same_rows(
        result.drop("url").collect(),
        [brute_force(*page, queries.URL_RULES) for page in pages],
    )


def test_empty_tables(spark):
    assert not apply_url_rules(
        table(spark, [], PAGES_SCHEMA), table(spark, queries.URL_RULES, RULES_SCHEMA)
    ).collect()
    result = apply_url_rules(
        table(spark, [(1, "http://example.net/")], PAGES_SCHEMA),
        table(spark, [], RULES_SCHEMA),
    )
    assert result.select("rule", "verdict").collect() == [(None, "allow")]


def test_query_matches_brute_force_on_sample_data(spark, medium_data):
    pages = (
        queries.read_table(spark, medium_data, "pages")
        .select("page_id", "url")
        .collect()
    )
    expected = [brute_force(*page, queries.URL_RULES) for page in pages]
    actual = queries.url_verdicts(spark, medium_data).collect()
    assert_same_rows(actual, expected)
    assert_same_rows(actual, run_reference_sql(medium_data, "url_verdicts"))
