import math
import re
from collections import Counter, defaultdict

import pytest

from refinery.llm.jobs import URL_RULES
from refinery.llm.url_templates import Rule, judged_urls

ODD_URLS = [
    None, "", "no scheme", "http://", "https://EXAMPLE.net", "https://a.example.net/en/1?x=://b.org/fr/", "x://example.com/de/",
    "http://badexample.com/de/1", "http://Org/fr/1#/de/", "http://a.org?/fr/", "http://a.org/fr", "http://net:80/", "http://ü.NET//",
]


def plain_parts(url):
    if url is None or "://" not in url:
        return "", ""
    host = re.match(r"[^/?#]*", rest := url.split("://", 1)[1])[0]
    path = re.match(r"[^?#]*", rest[len(host):])[0]
    return "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in host), path


def plain_rule(rules, host, path):
    fit = [r for r in rules if f".{host}".endswith(f".{r.host}") and path.startswith(r.path)]
    return max(fit, key=lambda r: len(r.name), default=None)


def plain_templates(urls):
    """The template of each (host, path, label), where a label is 0 (none), 1 (allowed) or 2 (blocked)."""
    templates, parts = [""] * len(urls), [path.split("/")[1:] for _, path, _ in urls]
    for depth in range(max(map(len, parts), default=0)):
        nodes = defaultdict(list)
        for i, (host, *_) in enumerate(urls):
            if len(parts[i]) > depth:
                nodes[host, templates[i]].append(i)
        for rows in nodes.values():
            often = Counter(parts[i][depth] for i in rows)
            spreads = defaultdict(Counter)
            branch = {i: s if often[s := parts[i][depth]] ** 2 > len(rows) else "*" for i in rows}
            for i in rows:
                after = parts[i][depth + 1] if len(parts[i]) > depth + 1 else None
                kind = 0 if after is None else 1 if not after else 2 if re.search("[0-9]", after) else 3
                spreads[branch[i]][urls[i][2], kind] += 1
            groups = defaultdict(list)
            for name, spread in spreads.items():
                labels = [sum(n for (label, _), n in spread.items() if label == k) for k in range(3)]
                groups[labels.index(max(labels))].append(name)
            merged = {}
            for names in groups.values():
                pool = sum((spreads[name] for name in names), Counter())
                free = len(pool) - 1
                def distance(name):
                    n = spreads[name].total()
                    shares = {cell: count * n / pool.total() for cell, count in pool.items()}
                    return sum((spreads[name][cell] - e) ** 2 / e for cell, e in shares.items())
                alike = [x for x in names if distance(x) <= max(free + 3 * math.sqrt(2 * free), 0.02 * spreads[x].total())]
                merged |= {name: min(alike) + "|.." for name in alike if len(alike) > 1}
            for i in rows:
                templates[i] += "/" + merged.get(branch[i], branch[i])
    return templates


def plain_verdicts(rules, urls):
    parts = [plain_parts(url) for url in urls]
    found = [plain_rule(rules, *part) for part in parts]
    labels = [("allow", "block").index(rule.verdict) + 1 if rule else 0 for rule in found]
    templates = plain_templates([(*part, label) for part, label in zip(parts, labels)])
    seen = Counter((host, t, label) for (host, _), t, label in zip(parts, templates, labels))
    result = []
    for (host, path), rule, template in zip(parts, found, templates):
        blocked, allowed = seen[host, template, 2], seen[host, template, 1]
        judged = "block" if (blocked + 1) / (blocked + allowed + 2) >= 0.9 else "allow"
        result.append((host, path, rule and rule.name, rule.verdict if rule else judged, template))
    return result


def verdicts(spark, rules, urls):
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    return [tuple(row)[1:6] for row in judged_urls(pages, rules).orderBy("page_id").collect()]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_verdicts_equal_a_plain_tree(spark, data_root, folder):
    urls = [row.url for row in spark.read.parquet(f"{data_root}/{folder}/pages.parquet").select("url").collect()]
    assert verdicts(spark, URL_RULES, urls + ODD_URLS) == plain_verdicts(URL_RULES, urls + ODD_URLS)


def test_a_template_is_blocked_by_its_labelled_urls(spark):
    # Made up for the test: the rules know only numbers that start with 1.
    rules = [Rule("block", "shop.example", "/offers/1"), Rule("allow", "shop.example", "/news/1")]
    urls = [f"http://shop.example/{part}/{i}/view" for part in ("offers", "news", "about") for i in range(100, 300)]
    found = verdicts(spark, rules, urls)
    assert found == plain_verdicts(rules, urls)
    assert {url.split("/")[3] for url, row in zip(urls, found) if row[3] == "block"} == {"offers"}
    assert all(row[3] == "block" for url, row in zip(urls, found) if "/offers/" in url)


def test_deep_paths_repeated_rows_and_empty_tables(spark):
    # Made up for the test.
    pages = spark.createDataFrame([(None, "http://a.b" + "/x" * 5000)] * 3, "page_id long, url string")
    clashing = pages.selectExpr("*", "1 AS id", "'x' AS host", "'y' AS template", "2 AS n")
    rows = judged_urls(clashing, URL_RULES).collect()
    assert [(row.host, len(row.path), row.verdict) for row in rows] == [("a.b", 10000, "allow")] * 3
    assert judged_urls(pages.limit(0), URL_RULES).collect() == []
