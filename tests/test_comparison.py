"""The closer comparisons against row-by-row versions in plain Python."""

import itertools
import re
import statistics
from collections import Counter, defaultdict
from datetime import datetime, timezone

import pandas as pd
import pytest

import brute
from compare import assert_same_rows
from cohortlens.plans import comparison, study


@pytest.fixture(scope="module")
def folder(data_dir):
    return str(data_dir / "odd")


def test_linked_sites(spark, folder):
    names, links, posts, authors, total = brute.roster(folder), Counter(), Counter(), defaultdict(set), Counter()
    for line in brute.lines(folder):
        group = (line["kind"], "flagged" if line["author"] in names else "baseline")
        total[group] += 1
        runs = [re.match("[A-Za-z0-9.-]*", text[m.end():])[0] for _, text in line["fields"] for m in re.finditer("(?i)https?://", text)]
        sites = Counter(site for run in runs if (site := run.lower().rstrip(".")))
        for site, n in sites.items():
            links[*group, site] += n
            posts[*group, site] += 1
            authors[*group, site].add(line["author"])
    rows = [(*k, links[k], posts[k], len(authors[k]), 100.0 * posts[k] / total[k[:2]]) for k in links]
    columns = ["kind", "cohort", "site", "links", "posts", "authors", "pct"]
    assert_same_rows(pd.DataFrame(rows, columns=columns), comparison.linked_sites_by_cohort(spark, folder).toPandas())


def test_account_ties(spark, folder):
    names, days = brute.roster(folder), defaultdict(set)
    for line in brute.lines(folder):
        if line["author"] in names and line["community"] and re.fullmatch("[0-9]{1,12}", line["raw"] or ""):
            date = datetime.fromtimestamp(int(line["raw"]), timezone.utc).date()
            days[line["author"]].add((line["community"], date))
    rows = [
        (a, b, len(days[a] & days[b]), len(days[a] & days[b]) / len(days[a] | days[b]))
        for a, b in itertools.combinations(sorted(days), 2) if days[a] & days[b]
    ]
    columns = ["author_a", "author_b", "shared", "similarity"]
    assert_same_rows(pd.DataFrame(rows, columns=columns), comparison.flagged_account_ties(spark, folder).toPandas())


def test_distinctive_terms(spark, folder):
    counts = brute.term_frequency(folder)
    rows = []
    for kind, part in counts.groupby("kind"):
        n = {c: dict(zip(p.stem, p.n)) for c, p in part.groupby("cohort")}
        flagged, baseline = n.get("flagged", {}), n.get("baseline", {})
        all_f, all_b = sum(flagged.values()), sum(baseline.values())
        for stem in {*flagged, *baseline}:
            f, b = flagged.get(stem, 0), baseline.get(stem, 0)
            cells = [(f, all_f, f + b), (all_f - f, all_f, all_f + all_b - f - b),
                     (b, all_b, f + b), (all_b - b, all_b, all_f + all_b - f - b)]
            expected = [row * column / (all_f + all_b) for _, row, column in cells]
            statistic = None if 0 in expected else sum(
                max(abs(o - e) - 0.5, 0) ** 2 / e for (o, _, _), e in zip(cells, expected))
            rows.append((kind, stem, f, b, (f / all_f) / (b / all_b) if b and all_f else None, statistic))
    columns = ["kind", "stem", "flagged_n", "baseline_n", "ratio", "statistic"]
    got = comparison.distinctive_terms(spark, folder).toPandas().round({"ratio": 6, "statistic": 6})
    assert_same_rows(pd.DataFrame(rows, columns=columns).round({"ratio": 6, "statistic": 6}), got)


def test_baseline_trend_holds_the_flagged_trends(spark, folder):
    both = comparison.term_trend_baseline(spark, folder).toPandas()
    for series, report in (("stem", "term_trend"), ("topic", "topic_trend")):
        expected = getattr(study, report)(spark, folder).toPandas()
        got = both[both.series == series][["kind", "period", "month", "name", "flagged_n", "flagged_freq"]]
        assert_same_rows(expected, got.set_axis(expected.columns, axis=1), report)


def plain_rates(folder):
    """Lexicon rate, posts and cohort of each author with tokens, by kind."""
    names, posts = brute.roster(folder), Counter((line["kind"], line["author"]) for line in brute.lines(folder))
    rates = brute.lexicon_rate(folder, "author")
    return [(r.kind, "flagged" if r.author in names else "baseline", posts[r.kind, r.author], r.rate) for r in rates.itertuples()]


def test_matched_rates(spark, folder):
    strata = defaultdict(lambda: {"flagged": [], "baseline": []})
    for kind, cohort, n, rate in plain_rates(folder):
        strata[kind, n.bit_length() - 1][cohort].append(rate)
    rows = []
    for kind in ("comment", "submission"):
        own = [s for (k, _), s in strata.items() if k == kind]
        matched = [s for s in own if s["flagged"] and s["baseline"]]
        total = sum(len(s["flagged"]) for s in matched)
        spread = lambda x: statistics.variance(x) / len(x) if len(x) > 1 else 0
        error = sum((len(s["flagged"]) / total) ** 2 * (spread(s["flagged"]) + spread(s["baseline"])) for s in matched)
        rows.append((
            kind, total, sum(len(s["baseline"]) for s in matched), sum(len(s["flagged"]) for s in own) - total,
            sum(sum(s["flagged"]) for s in matched) / total,
            sum(len(s["flagged"]) / total * statistics.mean(s["baseline"]) for s in matched), error**0.5,
        ))
    columns = ["kind", "flagged_authors", "baseline_authors", "unmatched_flagged", "flagged_rate", "baseline_rate", "std_error"]
    assert_same_rows(pd.DataFrame(rows, columns=columns), comparison.matched_rate_comparison(spark, folder).toPandas())


def test_rates_of_flagged_communities(spark, folder):
    names, lines = brute.roster(folder), defaultdict(list)
    for line in brute.lines(folder):
        lines[line["kind"], line["community"]].append(line["author"] in names)
    rates = defaultdict(lambda: ([], []))
    for r in brute.lexicon_rate(folder, "community").itertuples():
        own = lines[r.kind, r.community]
        rates[r.kind][2 * sum(own) <= len(own)].append(r.rate)
    rows = [(k, len(a), len(b), *brute.ks(a, b)) for k, (a, b) in rates.items() if a and b]
    got = comparison.ks_lexicon_rates_by_community(spark, folder).toPandas()
    assert_same_rows(pd.DataFrame(rows, columns=["kind", "n1", "n2", "d", "p"]), got)
