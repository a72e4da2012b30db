"""Deduplication operators against brute-force readings of small tables.

All texts are made up for the tests.
"""

import random
from collections import Counter

import pytest

import corpus_pipeline
from barsmith.llm import chunks, lines, neardup, substrings

WORDS = [f"{a}{b}{c}" for a in ("ka", "lo", "mi", "nu", "ré") for b in ("st", "v", "nd") for c in ("an", "el", "ost", "ur")]


def prose(seed: int, n: int) -> str:
    return " ".join(random.Random(seed).choices(WORDS, k=n))


def table(spark, texts):
    """Texts numbered from 0, with columns whose names the operators use inside."""
    return spark.createDataFrame([(i, t, "x", i) for i, t in enumerate(texts)], "doc_id long, text string, id string, start int").repartition(3)


PASSAGE = prose(1, 80)
TEXTS = [None, "", " ", "short", prose(2, 100), prose(3, 60) + " " + PASSAGE + " " + prose(4, 60), "x" + PASSAGE + prose(5, 90),
         prose(6, 40) + PASSAGE[:220] + "!" + PASSAGE[221:], "a" * 700, prose(7, 3000), prose(8, 70), prose(8, 70),
         prose(9, 50) + PASSAGE[100:400] + prose(10, 50) + PASSAGE[50:300], PASSAGE[:199], PASSAGE[:200]]


def test_repeated_strings_match_a_count_of_all_strings(spark):
    size, data = 200, [(t or "").encode() for t in TEXTS]
    seen = Counter(d[i: i + size] for d in data for i in range(len(d) - size + 1))
    rows = {r["doc_id"]: r for r in substrings.dedup_substrings(table(spark, TEXTS), size).collect()}
    assert sorted(rows) == list(range(len(TEXTS)))
    for number, d in enumerate(data):
        hit = [False] * (len(d) + 1)
        for i in range(len(d) - size + 1):
            if seen[d[i: i + size]] > 1:
                hit[i: i + size] = [True] * size
        expected = (len(d), sum(hit), sum(a and not b for a, b in zip(hit, hit[1:])), bytes(c for c, h in zip(d, hit) if not h))
        row = rows[number]
        assert (row["n_bytes"], row["n_removed"], row["n_spans"], bytes(row["kept"])) == expected, number


def test_repeated_rows_are_copies_of_each_other(spark):
    docs = spark.createDataFrame([(1, PASSAGE), (1, PASSAGE), (None, prose(20, 90))], "doc_id long, text string")
    assert sorted((r["doc_id"] or 0, r["n_removed"] > 0) for r in substrings.dedup_substrings(docs).collect()) == [(0, False), (1, True), (1, True)]


def test_repeated_passages_go_from_later_documents_only(spark):
    rows = {r["doc_id"]: r for r in chunks.dedup_chunks(table(spark, TEXTS)).collect()}
    assert sorted(rows) == list(range(len(TEXTS)))
    assert all(rows[i]["n_removed"] == 0 for i in (0, 1, 2, 3, 4, 5, 9, 10))
    assert rows[11]["n_removed"] == rows[11]["n_bytes"]
    assert rows[6]["n_removed"] > 0.7 * len(PASSAGE.encode())
    assert prose(5, 80)[100:].encode() in bytes(rows[6]["kept"])


def test_short_repeated_passages_go_whole_at_any_offset(spark):
    def words(seed: int, n: int) -> str:
        rng = random.Random(seed)
        return " ".join("".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=rng.randint(2, 7))) for _ in range(n))

    passages = [words(1000 + i, 51) for i in range(150)]
    texts = [f"{words(2000 + i, 40 + i)}<{p}>{words(3000 + i, 40)}" for i, p in enumerate(passages)]
    around = [(words(4000 + i, 30 + 2 * i), words(5000 + i, 60)) for i in range(150)]
    texts += [f"{a}({p}){b}" for p, (a, b) in zip(passages, around)]
    rows = {r["doc_id"]: bytes(r["kept"]).decode() for r in chunks.dedup_chunks(table(spark, texts)).collect()}
    assert [rows[i] for i in range(150)] == texts[:150]

    def has_whole_chunk(passage: str) -> bool:
        return sum(end >= 32 for end in chunks.chunk_ends(passage.encode())[:-1]) > 1

    found = [i for i in range(150) if has_whole_chunk(passages[i])]
    assert len(found) >= 147
    assert [rows[150 + i] for i in found] == [f"{around[i][0]}(){around[i][1]}" for i in found]


def test_chunks_cover_the_text_and_resist_insertions():
    data = prose(11, 4000).encode() + b"z" * 5000
    ends = chunks.chunk_ends(data).tolist()
    assert ends[-1] == len(data) and max(b - a for a, b in zip([0, *ends], ends)) <= 1024
    shifted = {e - 3 for e in chunks.chunk_ends(b"new" + data).tolist()}
    assert len(set(ends) - shifted) <= 7


def test_repeated_lines_go_from_later_documents_only(spark):
    block = "\n".join(prose(30 + i, 12) for i in range(6))
    texts = [None, "", prose(1, 9), f"{prose(2, 9)}\n{block}\n{prose(3, 9)}", f"{block}\n\n{prose(4, 9)}", "\n".join([prose(5, 9)] * 2), block]
    rows = {r["doc_id"]: r for r in lines.dedup_lines(table(spark, texts)).collect()}
    assert [rows[i]["text"] for i in range(4)] == texts[:4]
    assert rows[4]["text"].strip() == prose(4, 9)
    assert rows[5]["text"] == texts[5]
    assert rows[6]["text"] == "" and rows[6]["n_removed"] == rows[6]["n_lines"] == 6


def test_repeated_runs_of_unequal_lines_go_whole(spark):
    rng = random.Random(3)
    texts = ["\n".join(prose(60 + i, n) for i, n in enumerate((10, 22, 93, 2)))]
    texts.append(texts[0])
    pool = [prose(100 + i, rng.choice((1, 2, 10, 22, 30, 49, 93))) for i in range(60)] + [""]
    for _ in range(30):
        first = rng.randrange(50)
        texts.append("\n".join(rng.choices(pool, k=3) + pool[first: first + rng.randint(1, 9)] + rng.choices(pool, k=3)))
    seen, expected = set(), []
    for text in texts:
        own = [(i, line) for i, line in enumerate(text.split("\n")) if line]
        gone = set()
        for b in range(1, len(own) + 1):
            for a in range(b):
                run = tuple(line for _, line in own[a:b])
                if sum(len(line.split()) for line in run) >= 50:
                    if run in seen:
                        gone |= {i for i, _ in own[a:b]}
                    seen.add(run)
        expected.append("\n".join(line for i, line in enumerate(text.split("\n")) if i not in gone))
    assert expected[1] == "" and len(set(expected) - set(texts)) > 5
    rows = {r["doc_id"]: r["text"] for r in lines.dedup_lines(table(spark, texts)).collect()}
    assert [rows[i] for i in range(len(texts))] == expected


def test_equal_lines_keep_their_first_run(spark):
    line = prose(7, 10)
    rows = {r["doc_id"]: r for r in lines.dedup_lines(table(spark, ["\n".join([line] * 10), "\n".join([line] * 7)])).collect()}
    assert rows[0]["text"] == "\n".join([line] * 5) and rows[1]["text"] == ""


def shingle_set(text):
    words = (text or "").split()
    return {tuple(words[i: i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


@pytest.mark.parametrize("block_rows", [256, 4])
def test_near_duplicates_match_all_pairs(spark, block_rows):
    base, rng = [prose(50 + i, 150) for i in range(4)], random.Random(0)
    texts = [None, "", "one two", "ONE two", *base, *base]
    for i in range(40):
        words = base[i % 4].split()
        for _ in range(rng.randint(0, 5)):
            words[rng.randrange(len(words))] = "changed"
        texts.append(" ".join(words))
    sets = [shingle_set(t and t.lower()) for t in texts]
    name = list(range(len(texts)))
    for _ in texts:
        for a in range(len(texts)):
            for b in range(a):
                if sets[a] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]):
                    name[a] = name[b] = min(name[a], name[b])
    found = {r["doc_id"]: r for r in neardup.near_duplicates(table(spark, texts), block_rows=block_rows).collect()}
    assert [found[i]["component_id"] for i in range(len(texts))] == name
    assert [found[i]["n_shingles"] for i in range(len(texts))] == [len(s) for s in sets]
    left = neardup.drop_near_duplicates(table(spark, texts))
    assert sorted(r["doc_id"] for r in left.collect()) == sorted(i for i, n in enumerate(name) if i == n)


def test_training_data_keeps_one_of_near_copies_from_80_percent_on(spark):
    words = [f"w{i}" for i in range(200)]
    texts = [" ".join(words), " ".join(words[:168] + ["changed"] * 32), " ".join(["other"] * 50 + words[50:])]
    sets = [shingle_set(t) for t in texts]
    alike = [len(sets[a] & sets[b]) / len(sets[a] | sets[b]) for a, b in ((0, 1), (0, 2), (1, 2))]
    assert 0.80 <= alike[0] < 0.85 and max(alike[1:]) < 0.80
    left = corpus_pipeline.near_dedup(spark, table(spark, texts), "")
    assert sorted(r["doc_id"] for r in left.collect()) == [0, 2]


@pytest.mark.parametrize("operator", [substrings.dedup_substrings, chunks.dedup_chunks, lines.dedup_lines, neardup.near_duplicates])
def test_empty_table(spark, operator):
    assert operator(spark.createDataFrame([], "doc_id long, text string")).count() == 0
