import random

import pytest

from tallyhouse.llm.queries import URL_RULES
from tallyhouse.llm.url_rules import apply_url_rules, create_rule_table
from tests.compare import collect_rows
from tests.llm.corpora import table, with_conflicting_columns


def judge(spark, rows, rules, **options):
    pages_df = with_conflicting_columns(
        table(spark, "page_id bigint, url string", rows)
    )
    return collect_rows(
        apply_url_rules(pages_df, create_rule_table(spark, rules), **options)
    )


def test_url_parsing_and_rule_matching_edge_cases(spark):
    deep_host = "a." * 20_000 + "org"
    cases = {
        "http://WWW.Example.ORG/en/12?x#y": (
            "www.example.org",
            "/en/12",
            "example.org/en/1",
        ),
        "http://example.org/en/2": ("example.org", "/en/2", "org/"),
        "http://example.org/ES/": ("example.org", "/ES/", "org/"),
        "http://badexample.org/es/": ("badexample.org", "/es/", "org/"),
        "http://example.org?/es/": ("example.org", "", None),
        "http://example.org:80/es/": ("example.org:80", "/es/", None),
        "x://com/de/\n://org/": ("com", "/de/\n://org/", "com/de/"),
        "http://É.com/fr": ("É.com", "/fr", None),
        f"http://{deep_host}/": (deep_host, "/", "org/"),
        "file:///de/": ("", "/de/", None),
        "example.org/es/": ("", "", None),
        "": ("", "", None),
        None: ("", "", None),
    }
    assert judge(spark, enumerate(cases), URL_RULES) == [
        (page_id, host, path, rule, URL_RULES.get(rule, "allow"))
        for page_id, (host, path, rule) in enumerate(cases.values())
    ]


def test_prefix_collisions_and_host_skew_do_not_affect_verdicts(spark, as_if_large):
    rng = random.Random(1)

    def generate_host_and_path():
        host = ".".join(rng.choices("abc", k=rng.randint(1, 4)))
        return host, "/" + "".join(rng.choices("xy/", k=rng.randint(0, 4)))

    rules = {
        generate_host_and_path(): rng.choice(["allow", "block"]) for _ in range(300)
    }
    url_parts = [
        *(generate_host_and_path() for _ in range(300)),
        *[("a.b.c", "/xy")] * 150,
    ]

    def compute_expected(host, path):
        matches = [
            (len(domain + prefix), verdict, domain + prefix)
            for (domain, prefix), verdict in rules.items()
            if f".{host}".endswith(f".{domain}") and path.startswith(prefix)
        ]
        _, verdict, rule = max(matches, default=(0, "block", None))
        return host, path, rule, verdict

    urls = enumerate(f"https://{host}{path}" for host, path in url_parts)
    formatted_rules = {"".join(rule): verdict for rule, verdict in rules.items()}
    actual = judge(spark, urls, formatted_rules, default="block", prefix_bytes=1)
    assert actual == [
        (page_id, *compute_expected(*parts)) for page_id, parts in enumerate(url_parts)
    ]


def test_handles_duplicate_ids_empty_rules_and_empty_input(spark):
    rows = [(None, "x://a"), (1, "x://b"), (1, "x://b"), (1, None)]
    assert judge(spark, rows, {"B": "block", "/": "allow"}) == [
        (1, "b", "", "b", "block")
    ]
    assert judge(spark, rows, {}) == [(1, "b", "", None, "allow")]
    assert judge(spark, [], URL_RULES) == []


def test_rejects_unknown_verdict(spark):
    with pytest.raises(ValueError, match="allow or block"):
        judge(spark, [], {"org/": "maybe"})
