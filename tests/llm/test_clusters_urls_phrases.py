"""Vector clusters, URL verdicts and phrases against plain Python versions on
small tables. All vectors, URLs and texts are made up for the tests."""

import hashlib
import math
import random
import re
from collections import Counter

import numpy as np
import pytest

from barsmith.llm import centroids, phrases, urls


def plain_clusters(rows, k, rounds):
    """k-means on whole numbers, one vector at a time."""
    kept = {i: [math.floor(256 * x) for x in v] for i, v in rows
            if v is not None and len(v) == 8 and all(x is not None and math.isfinite(x) for x in v)}
    order = sorted(kept, key=lambda i: hashlib.sha256(f"2:{i}".encode()).hexdigest())
    means = [kept[i] for i in order[:k]]

    def nearest(v):
        return min((sum((a - b) ** 2 for a, b in zip(v, m)), n) for n, m in enumerate(means))

    for _ in range(rounds):
        groups = {}
        for v in kept.values():
            groups.setdefault(nearest(v)[1], []).append(v)
        means = [[sum(x) // len(x) for x in zip(*groups[n])] if n in groups else m for n, m in enumerate(means)]
    found = {i: nearest(v) for i, v in kept.items()}
    return {(i, n, d, sum(e for e, m in found.values() if m == n), sum(e for e, _ in found.values()),
             hashlib.sha256(",".join(map(str, means[n])).encode()).hexdigest()) for i, (d, n) in found.items()}


@pytest.mark.parametrize("scale", [1.0, 3e5])
def test_clusters_equal_a_plain_loop(spark, scale):
    rng = random.Random(4)
    rows = [(i, [scale * rng.choice([rng.gauss(0, 1), 0.25]) for _ in range(8)]) for i in range(300)]
    rows += [(1000 + i, [scale * 0.5] * 8) for i in range(40)]
    rows += [(2000, None), (2001, []), (2002, [1.0] * 7), (2003, [None] + [1.0] * 7), (2004, [math.nan] * 8), (2005, [math.inf] * 8)]
    table = spark.createDataFrame([(i, v, "x") for i, v in rows], "vec_id long, embedding array<double>, cluster string").repartition(5)
    found = centroids.cluster_vectors(table, clusters=12, rounds=3, size=8).collect()
    assert {tuple(r) for r in found} == plain_clusters(rows, 12, 3) and len(found) == 340
    few = centroids.cluster_vectors(table.where("vec_id < 3"), clusters=12, rounds=1, size=8).collect()
    assert {tuple(r) for r in few} == plain_clusters(rows[:3], 12, 1)
    assert centroids.cluster_vectors(table.limit(0), size=8).collect() == []


def test_progressive_search_equals_full_distances():
    rng = np.random.default_rng(3)
    vectors, means = rng.integers(-300, 300, (500, 64)), rng.integers(-300, 300, (30, 64))
    means[7] = means[3]  # a tie goes to the first
    vectors[:5] = means[7]
    full = ((vectors[:, None] - means[None]) ** 2).sum(axis=2)
    cluster, distance = centroids.nearest(vectors, means)
    assert (cluster == full.argmin(axis=1)).all() and (distance == full.min(axis=1)).all()


RULES = {"com/": "allow", "example.com/en/": "block", "www.example.com/en/": "allow", "net/es/": "block", "net/fr/": "block"}


def plain_rule(url):
    match = re.match(r"(?s).*?://([^/?#]*)([^?#]*)", url or "")
    host, path = (match[1].lower(), match[2]) if match else ("", "")
    fits = [r for r in RULES if (host == r.split("/", 1)[0] or host.endswith("." + r.split("/", 1)[0]))
            and path.startswith("/" + r.split("/", 1)[1])]
    return host, path, max(fits, key=len, default=None)


def test_url_rules_and_models(spark):
    rng = random.Random(2)
    odd = [None, "", "no scheme", "http://", "http://com", "HTTPS://WWW.Example.COM/en/x?q=/fr/", "ftp://a.net/es", "a://b://c.com/d",
           "http://notexample.com/en/1", "http://x.example.com/en", "http://x.net/fr/?a#b", "http://x.org/" + "y" * 20_000]
    # Blocked pages are in French and Spanish here, allowed ones are shops, so pages of other domains can be told by their words.
    def url(kind):
        words = ["boutique", "maison", "fleurs"] if kind else ["garden", "tools", "kitchen"]
        return "/".join(rng.choices(words, k=3)) + f"/{rng.randrange(1000)}"
    learned = [f"http://h{rng.randrange(40)}.net/fr/{url(1)}" for _ in range(300)] + [f"http://h{rng.randrange(40)}.com/{url(0)}" for _ in range(300)]
    judged = [(f"http://s{i}.org/{url(i % 2)}", i % 2) for i in range(100)]
    texts = odd + learned + [u for u, _ in judged] + learned[:5]
    table = spark.createDataFrame([(i, u, "h") for i, u in enumerate(texts)], "page_id long, url string, host string").repartition(3)
    found = {r["page_id"]: r for r in urls.filter_urls(table, RULES).collect()}
    assert sorted(found) == list(range(len(texts)))
    for number, text in enumerate(texts):
        row, (host, path, rule) = found[number], plain_rule(text)
        assert (row["host"], row["path"], row["rule"]) == (host, path, rule)
        assert row["verdict"] == RULES[rule] if rule else row["verdict"] in ("allow", "block")
    start = len(odd) + len(learned)
    right = sum((found[start + i]["verdict"] == "block") == bool(kind) for i, (_, kind) in enumerate(judged))
    assert right >= 95
    assert urls.filter_urls(table.limit(0), RULES).collect() == []
    unlabelled = urls.filter_urls(table.where("url LIKE '%.org%'"), RULES).collect()
    assert {r["verdict"] for r in unlabelled} == {"allow"} and {r["score"] for r in unlabelled} == {0.0}


def plain_phrases(rows, least, top):
    counts, sizes = {}, Counter()
    for text, lang in rows:
        own = counts.setdefault(lang or "und", Counter())
        low = "".join(chr(ord(ch) + 32) if "A" <= ch <= "Z" else ch for ch in text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", low):
            words = re.findall(r"[^\x20\x09]+", piece)
            sizes[lang or "und"] += len(words)
            own.update(tuple(words[i: i + n]) for n in range(1, 5) for i in range(len(words) - n + 1))
    out = set()
    for lang, own in counts.items():
        found = []
        for p, a in own.items():
            longer = (q for q, b in own.items() if b >= least and len(q) > len(p) and 100 * b >= 80 * a)
            if len(p) > 1 and a >= least and not any(p == q[i: i + len(p)] for q in longer for i in range(len(q) - len(p) + 1)):
                score, k = min((2_000_000 * a // (own[p[:k]] + own[p[k:]]), k) for k in range(1, len(p)))
                found.append((-score, -a, " ".join(p).encode(), own[p[:k]], own[p[k:]]))
        out |= {(lang, n, p.decode(), -a, l, r, sizes[lang], -s) for n, (s, a, p, l, r) in enumerate(sorted(found)[:top], 1)}
    return out


@pytest.mark.parametrize("shard_bytes", [1_500, 10**9])
def test_phrases_equal_a_plain_count(spark, shard_bytes):
    rng = random.Random(6)
    vocabulary = ["New", "york", "city", "of", "the", "été", "x\xa0y", "İ", "a", "b", "c"]

    def text():
        parts = rng.choices([*vocabulary, "new York city hall", "state of the art"], k=rng.randrange(1, 30))
        return "".join(p + rng.choice([" ", " ", " ", "  ", "\t", ", ", ".\n", " ! "]) for p in parts)
    rows = [(text(), rng.choice(["en", "en", "fr", None, "und"])) for _ in range(400)]
    rows += [(None, "en"), ("", "en"), (" ,;\n", "de"), ("same words again and again " * 2_000, "fr")]
    table = spark.createDataFrame([(t, g, 1, "w") for t, g in rows], "text string, lang string, rank int, words string").repartition(6)
    found = phrases.collocations(table, min_count=8, top=50, shard_bytes=shard_bytes).collect()
    want = plain_phrases(rows, 8, 50)
    assert {tuple(r) for r in found} == want and len(found) == len(want) > 100
    assert phrases.collocations(table.limit(0)).collect() == []


def test_rows_counted_by_hash_grow_in_proportion_to_the_texts(spark):
    rng = random.Random(9)
    texts = [(" ".join(f"w{rng.randrange(3_000)}" for _ in range(20)), "en") for _ in range(2_000)]
    found = []
    for rows in (texts[:500], texts):
        table = spark.createDataFrame(rows, "text string, lang string").coalesce(1)
        counts = phrases._hash_counts(table, 4, 1_000, None).toPandas()
        assert counts["count"].sum() == len(rows) * (20 + 19)  # every word and every pair
        found.append(len(counts))
    assert 3.9 < found[1] / found[0] < 4.1
