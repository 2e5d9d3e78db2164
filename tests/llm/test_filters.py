"""Secret scan and URL filter on made-up rows; every key and password here is invented."""

import random
from collections import Counter

import numpy as np

from cohortlens.llm.secret_scan import scan_secrets, without_secrets
from cohortlens.llm.url_trust import DAMPING, RULES, STEPS, judge_pages


def test_secrets_are_found_and_replaced(spark):
    rng = random.Random(8)
    digits = lambda n: "".join(rng.choices("0123456789abcdef", k=n))
    rows, secrets = [], {}
    for i in range(80):
        secrets[i] = digits(20) + "7"
        rows.append((i, f"text before password={secrets[i]} and mail3.example.com or 4146510152328576 after"))
    rows += [(900, None), (901, ""), (902, "words only"), (None, f"token = '{digits(30)}9'"), (80, "x " * 50_000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "1 value", "2 score")
    found = scan_secrets(docs)
    got = {(r.doc_id, r.value): r.secret for r in found.collect()}
    assert all(got[i, secrets[i]] for i in secrets)
    assert not any(got[i, v] for i in secrets for v in ("mail3.example.com", "4146510152328576"))
    clean = {r.doc_id: r.text for r in without_secrets(docs, found).collect()}
    assert len(clean) == len(rows) and clean[900] is None and clean[902] == "words only"
    assert all(clean[i] == rows[i][1].replace(secrets[i], "[secret]") for i in secrets)
    assert scan_secrets(docs.limit(0)).count() == 0


def test_a_secret_in_many_documents_is_still_one(spark):
    leaked = "Qm7xkLpwRtZb9sHdNv"  # made up
    rows = [(i, f"notes {i} of the harbour office: password={leaked} for harbour-office-{i % 7}-notes") for i in range(60)]
    found = scan_secrets(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.secret for r in found if r.value == leaked} == {True}
    assert {r.secret for r in found if r.value.startswith("harbour")} == {False}


def test_assigned_values_of_any_form(spark):
    """Short ones, ones with signs or without a digit, and ones in quotes; all made up."""
    assigned = {
        "password=hunter2": "hunter2", "pwd: Tr0ub4dor&3": "Tr0ub4dor&3", "token = 'qwmzkxvbtrplnhgd'": "qwmzkxvbtrplnhgd",
        'db_password="pine 7 cone"': "pine 7 cone", "my1st_password=it's5,": "it's5", "secret: é😀x9": "é😀x9",
    }
    rows = [(i, f"é😀 in the hunter22 file {text} and 4146510152328576 after") for i, text in enumerate(assigned)]
    docs = spark.createDataFrame([*rows, (90, "password=" + "x'y" * 50_000)], "doc_id long, text string")
    found = scan_secrets(docs)
    got = {(r.doc_id, r.value): r for r in found.collect()}
    clean = {r.doc_id: r.text for r in without_secrets(docs, found).collect()}
    for (i, text), value in zip(rows, assigned.values(), strict=True):
        assert got[i, value].secret and got[i, value].start == text.index(value, text.index("file"))
        before, after = clean[i].split(" file ")
        assert before.endswith("the hunter22") and value not in after and after.endswith("after")


def test_ordinary_words_stay(spark):
    """Sentences with words like "secret:", among made-up passwords that the forest learns from."""
    sentences = [
        "The secret: the harbour opens at nine and the boats leave the pier",
        "A token: a small coin that the harbour gave the boats", "Password: the harbour knows",
    ]
    rows = [(i, f"the harbour and a boat {i} leave at nine, password=h{i * 7919}unter{i}") for i in range(40)]
    rows += [(100 + i, text) for i, text in enumerate(sentences)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    clean = {r.doc_id: r.text for r in without_secrets(docs, scan_secrets(docs)).collect()}
    assert [clean[100 + i] for i in range(3)] == sentences
    assert all(clean[i].endswith("password=[secret]") for i in range(40))


def test_every_place_of_a_value(spark):
    key = "Zk39dLq8vXw2Rt5b"  # made up
    text = f"é {key} then token={key}, and again {key}"
    rows = [(i, text) for i in range(2)] + [(5, "a plain-file-name-22 here")]
    found = scan_secrets(spark.createDataFrame(rows, "doc_id long, text string")).where(f"value = '{key}'").collect()
    at = [i for i in range(len(text)) if text.startswith(key, i)]
    assert sorted((r.doc_id, r.start) for r in found) == [(i, start) for i in range(2) for start in at]


def test_urls(spark):
    link = '<a href="https://bad.example.net/fr/1">x</a>'
    pages = [
        (1, "https://WWW.Example.com/en/1?q", "", "www.example.com", "/en/1", "www.example.com/en/", "allow"),
        (2, "http://a.example.com/en/2", None, "a.example.com", "/en/2", "example.com/en/", "block"),
        (3, "http://a.example.com/de/2#/en/", "", "a.example.com", "/de/2", "com/", "allow"),
        (4, "http://bad.example.net/fr/x", "", "bad.example.net", "/fr/x", "net/fr/", "block"),
        (5, "http://bad.example.net/de/x", "", "bad.example.net", "/de/x", None, "block"),
        (6, "http://friend.org/", link, "friend.org", "/", None, "block"),  # links to a blocked host
        (7, "http://other.org/a", "", "other.org", "/a", None, "allow"),
        (8, None, None, "", "", None, "allow"),
        (9, "no address", link, "", "", None, "allow"),
        (10, "http://x.com", "", "x.com", "", None, "allow"),
    ]
    table = spark.createDataFrame([p[:3] for p in pages], "page_id long, url string, html string").selectExpr("*", "'z' host", "'z' rule")
    rules = spark.createDataFrame([(r, v) for v, r in RULES], "rule string, verdict string")
    got = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in judge_pages(table, rules).collect()}
    assert got == {p[0]: p[3:] for p in pages}
    assert judge_pages(table.limit(0), rules).count() == 0


def plain_doubt(pages, rules):
    """Distrust less trust of each host, by whole matrices."""
    links, start = Counter(), {"allow": Counter(), "block": Counter()}
    for host, path, targets in pages:
        links.update((host, t) for t in set(targets) if t != host)
        fits = [(len(r), v) for v, r in rules for d, _, p in [r.partition("/")] if f".{host}".endswith(f".{d}") and path.startswith(f"/{p}")]
        if fits:
            start[max(fits)[1]][host] += 1
    for host in {h for h, _, _ in pages if h.count(".") > 1}:
        above = host.split(".", 1)[1]
        links.update([(host, above), (above, host)])
    hosts = sorted({h for pair in links for h in pair} | {h for h, _, _ in pages})
    matrix = np.array([[links[a, b] for b in hosts] for a in hosts], float)
    doubt = np.zeros(len(hosts))
    for verdict, moves, sign in (("allow", matrix, -1), ("block", matrix.T, 1)):
        share = moves / np.maximum(moves.sum(1, keepdims=True), 1)
        seeds = np.array([start[verdict][h] for h in hosts], float)
        scores = seeds
        for _ in range(STEPS):
            scores = DAMPING * scores @ share + (1 - DAMPING) * seeds
        doubt += sign * scores
    return dict(zip(hosts, doubt, strict=True))


def test_trust_spreads_like_a_plain_pagerank(spark):
    """Random made-up hosts and links; each page that no rule fits follows its host's doubt."""
    rng = random.Random(4)
    hosts = [f"{sub}h{i}.{top}" for i in range(12) for sub, top in [("", "com"), ("a.", "net"), ("", "org"), ("b.", "org")]]
    pages = [(h, rng.choice(["/es/1", "/de/1", "/fr/"]), rng.choices(hosts, k=rng.randrange(4))) for h in rng.choices(hosts, k=150)]
    rows = [(i, f"http://{h}{p}", "".join(f"<a href='//{t}/x'>" for t in links)) for i, (h, p, links) in enumerate(pages)]
    rules = spark.createDataFrame([(r, v) for v, r in RULES], "rule string, verdict string")
    got = judge_pages(spark.createDataFrame(rows, "page_id long, url string, html string"), rules).where("rule is null").collect()
    doubt = plain_doubt(pages, RULES)
    assert {r.verdict for r in got} == {"allow", "block"}
    assert all((r.verdict == "block") == (doubt[r.host] > 0) for r in got if abs(doubt[r.host]) > 1e-9 or doubt[r.host] == 0)
