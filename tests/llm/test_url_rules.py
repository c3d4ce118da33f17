import random
import re

from ledgerlens.llm import url_rules


def judged(url, rules):
    m = re.match(r"(?s).*?://([^/?#]*)([^?#]*)", url or "")
    host, path = (re.sub("[A-Z]", lambda c: c[0].lower(), m[1]), m[2]) if m else ("", "")
    fits = []
    for rule, action in rules:
        rule_host, _, rule_path = (rule or "").partition("/")
        if rule and (host == rule_host or host.endswith("." + rule_host)) and path.startswith("/" + rule_path):
            fits.append((len(rule), len(rule_host), rule, action))
    best = max(fits, default=(0, 0, None, "allow"))
    return host, path, best[2], best[3]


def test_rules_match_trying_each(spark):
    rng = random.Random(8)
    labels = ["a", "b", "ab", "com", "net", "www", "x-y"]

    def host():
        return ".".join(rng.choice(labels) for _ in range(rng.randrange(1, 5)))

    rules = [(f"{host()}/{rng.choice(['', 'en/', 'en', 'e', 'fr/x/'])}", rng.choice(["allow", "block"])) for _ in range(60)]
    rules = list(dict(rules).items()) + [(None, "block")]
    urls = [f"{rng.choice(['http', 'HTTPS'])}://{host()}{rng.choice(['', '/', '/en/1?q=/fr/', '/e', '/fr/x/#a', '?u=http://b'])}" for _ in range(800)]
    urls += [None, "", "no scheme", "http://", "http:///en/", "http://COM/EN/", "a?b://com/en/", "http://com:80/", "http://.com/", "http://com./"]
    pages = spark.createDataFrame([(i, u, "x") for i, u in enumerate([*urls, urls[0]])], "page_id long, url string, rule string")
    table = spark.createDataFrame(rules, "rule string, action string")
    out = {r["page_id"]: tuple(r)[1:] for r in url_rules.judge_urls(pages, table).collect()}
    assert out == {i: judged(u, rules) for i, u in enumerate([*urls, urls[0]])}
    assert {r["verdict"] for r in url_rules.judge_urls(pages, table.limit(0), "block").collect()} == {"block"}
    assert url_rules.judge_urls(pages.limit(0), table).collect() == []
