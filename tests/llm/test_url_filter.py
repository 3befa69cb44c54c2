import random
import re

import pyarrow as pa
import pytest

from arrcast.errors import InvalidInputError
from arrcast.llm import queries
from arrcast.llm.bloom_cascade import build_cascade
from arrcast.llm.url_filter import RuleShapes, with_url_verdicts
from arrcast.sources.warehouse import create_small_df
from tests.llm.support import (
    get_final_plan,
    sort_rows,
    collect_sorted_tuples,
    add_conflicting_columns,
)

PAGES = "page_id long, url string"
RULES = "host string, path string, verdict string"
COLUMNS = ("page_id", "host", "path", "rule", "verdict")


def brute_force_verdicts(pages, rules, default="allow") -> list[tuple]:
    """Compute the expected verdicts by checking every rule against every URL."""
    rows = []
    for page_id, url in pages:
        host, slash, path = re.split("[?#]", (url or "").partition("://")[2])[
            0
        ].partition("/")
        host, path = host.encode().lower().decode(), slash + path
        matching_rules = [
            (len(domain + path_prefix), len(domain), verdict, domain + path_prefix)
            for domain, path_prefix, verdict in rules
            if f".{host}".endswith(f".{domain}") and path.startswith(path_prefix)
        ]
        *_, verdict, rule = max(matching_rules, default=(default, None))
        rows.append((page_id, host, path, rule, verdict))
    return sort_rows(rows)


def test_cascade_is_exact_despite_bloom_filter_false_positives(spark):
    keys_df = spark.range(40_000).selectExpr("id", "string(id % 20000) AS key")
    cascade = build_cascade(
        keys_df.filter("id % 10 = 0"),
        keys_df.filter("id % 20 != 0"),
        20_000,
        min_filter_bits=1,
    )
    lookup_keys = [str(i) for i in range(20_000)]
    assert (
        len(cascade.filters) > 2
        and cascade.filters[0].may_contain([key.encode() for key in lookup_keys]).sum()
        > 2000
    )
    assert cascade.contains(pa.array(lookup_keys)).tolist() == [
        i % 10 == 0 for i in range(20_000)
    ]


def test_path_keys_are_generated_only_for_listed_hosts(spark):
    domains_df = create_small_df(
        spark, [("org",), ("listed.org",), ("other.org",)], "key string"
    )
    shapes = RuleShapes(
        [1, 2],
        list(range(80)),
        build_cascade(domains_df.filter("key = 'listed.org'"), domains_df, 3),
    )
    (keys,) = shapes.keys(
        pa.array(["www.listed.org", "www.other.org"]), pa.array(["/" * 100] * 2)
    )
    assert keys.value_lengths().to_pylist() == [160, 0]


def test_verdicts_match_hand_computed_examples(spark):
    cases = {
        "https://WWW.Example.ORG/es/x?a#b": (
            "www.example.org",
            "/es/x",
            "example.org/es/",
            "block",
        ),
        "http://example.org/en/19": (
            "example.org",
            "/en/19",
            "example.org/en/1",
            "block",
        ),
        "http://example.org/EN/19": ("example.org", "/EN/19", "org/", "allow"),
        "http://badexample.org/es/": ("badexample.org", "/es/", "org/", "allow"),
        "http://example.org": ("example.org", "", None, "allow"),
        "http://example.org?next=http://a.com/de/": ("example.org", "", None, "allow"),
        "http://example.org:80/es/": ("example.org:80", "/es/", None, "allow"),
        "x://É.COM/de/\n": ("É.com", "/de/\n", "com/de/", "block"),
        "example.org/es/": ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    pages_df = add_conflicting_columns(
        create_small_df(spark, [(None, url) for url in cases] * 2, PAGES),
        "fitting",
        "Verdict",
    )
    result = with_url_verdicts(
        pages_df, create_small_df(spark, queries.URL_RULES, RULES)
    )
    assert collect_sorted_tuples(result, "url", *COLUMNS[1:]) == sort_rows(
        [(url, *expected) for url, expected in cases.items()] * 2
    )
    assert result.columns == ["page_id", "url", "row", "a.b", "fitting", *COLUMNS[1:]]
    assert "Join" not in get_final_plan(result) and "Exchange" not in get_final_plan(
        result
    )


@pytest.mark.parametrize("max_cascade_bytes", [10**6, 300])
def test_random_rules_match_brute_force_with_one_or_multiple_cascades(
    spark, max_cascade_bytes
):
    rng = random.Random(3)

    def random_host_and_path(num_labels: int, path_length: int) -> tuple[str, str]:
        return (
            ".".join(rng.choices("abcd", k=num_labels)),
            ("/" + "".join(rng.choices("xyé/", k=5)))[:path_length],
        )

    verdicts = ["allow", "block"] * 75
    rules = [
        (*random_host_and_path(rng.randint(2, 4), rng.randint(0, 4)), verdict)
        for verdict in verdicts
    ]
    pages = [
        (
            page_id,
            "http://" + "".join(random_host_and_path(rng.randint(1, 5), page_id % 7)),
        )
        for page_id in range(3000)
    ]
    pages.append((3000, "http://" + "a." * 50_000 + "b/" + "x" * 100_000))
    invalid_rules = [
        (None, "/", "block"),
        ("a", "/", None),
        ("", "", "block"),
        ("a/x", "", "block"),
    ]
    rules_df = create_small_df(
        spark,
        [(host.upper(), path or None, verdict) for host, path, verdict in rules]
        + invalid_rules,
        RULES,
    )
    result = with_url_verdicts(
        create_small_df(spark, pages, PAGES), rules_df, "block", max_cascade_bytes
    )
    assert collect_sorted_tuples(result, *COLUMNS) == brute_force_verdicts(
        pages, rules, "block"
    )


@pytest.mark.parametrize(
    "pages, rules", [([], queries.URL_RULES), ([(1, "http://a.org/")], [])]
)
def test_handles_empty_pages_or_rules(spark, pages, rules):
    result = with_url_verdicts(
        create_small_df(spark, pages, PAGES), create_small_df(spark, rules, RULES)
    )
    assert collect_sorted_tuples(result, *COLUMNS) == brute_force_verdicts(pages, rules)


def test_rejects_unknown_verdict(spark):
    with pytest.raises(InvalidInputError):
        with_url_verdicts(
            create_small_df(spark, [], PAGES),
            create_small_df(spark, [("org", "/", "deny")], RULES),
        )


def test_url_verdicts_query_on_sample_corpus(spark, larger_source_dir, sample_rows):
    expected = brute_force_verdicts(
        sample_rows("pages", "page_id", "url"), queries.URL_RULES
    )
    assert (
        collect_sorted_tuples(queries.url_verdicts(spark, larger_source_dir))
        == expected
    )
