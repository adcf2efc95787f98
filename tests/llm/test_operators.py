"""The corpus operators on small made-up rows, against plain versions of what they compute."""

import hashlib
import math
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from pointframe.llm import (benchmark_leaks, language, mix_sources, repeated_bytes, shard_by_size,
                            similar_sets, url_rules, warc)

DOC = "doc_id long, text string, lang string, source string, n_chars long, size string, shard string"


def prose(seed: int, n: int) -> list[str]:
    rng = random.Random(seed)
    return ["".join(rng.choice(["ka", "lo", "mi", "ter", "sun", "va"]) for _ in range(rng.randint(1, 4))) for _ in range(n)]


@pytest.fixture(scope="module")
def rows():
    base, passage = prose(1, 300), prose(2, 70)
    near = [*base[:100], "changed", *base[101:]]
    texts = [" ".join(base), " ".join(near), " ".join(base), None, "", "  \n", "two words", "TWO  words", "é" * 40 + " ß",
             " ".join(prose(3, 200) + passage + prose(4, 50)), " ".join(prose(5, 20) + passage + prose(6, 90)),
             " ".join(prose(7, 30_000)), "123 456 !!"]
    out = [(i, t, "en" if i % 2 else "de", "ab"[i % 2] if i % 5 else None, 0, "x", "y") for i, t in enumerate(texts)]
    return out + [out[0], (None, " ".join(base), None, None, None, None, None)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, DOC)


def test_near_duplicates_match_all_pairs(docs, rows):
    def shingles(text):
        words = (text or "").encode().lower().split()
        return {tuple(words[i:i + 5]) for i in range(max(len(words) - 4, 1))} if words else set()

    sets = {r[0]: shingles(r[1]) for r in rows if r[0] is not None}
    group = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                    group[a] = group[b] = min(group[a], group[b])
    got = {(r.doc_id, r.n_shingles, r.component_id) for r in similar_sets.similar_documents(docs).collect() if r.doc_id is not None}
    assert got == {(i, len(s), group[i]) for i, s in sets.items()}
    kept = similar_sets.without_near_copies(docs)
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} == {i for i in group if group[i] == i} | {None}


def test_repeated_strings_match_a_plain_scan(docs, rows):
    first, want = {}, {}
    for doc_id, text in sorted({(r[0], r[1] or "") for r in rows if r[0] is not None}):
        raw, gone = text.encode(), set()
        for i in range(len(raw) - 49):
            if first.setdefault(raw[i:i + 50], doc_id) < doc_id:
                gone.update(range(i, i + 50))
        want[doc_id] = bytes(b for i, b in enumerate(raw) if i not in gone)
    for crowd in (1, 20_000):  # strings compared by Spark, and in suffix arrays
        found = repeated_bytes.remove_repeats(docs, crowd=crowd).collect()
        assert {r.doc_id: bytes(r.kept) for r in found if r.doc_id is not None} == want


def numbered(start: int, n: int) -> list[str]:
    return [f"w{i}" for i in range(start, start + n)]


def test_shards_are_gapless_and_keep_equal_texts_together(docs, rows):
    got = shard_by_size.assign_shards(docs, shards=3).collect()
    assert len(got) == len(rows)
    for s in {r.shard for r in got}:
        slots = sorted(r.slot for r in got if r.shard == s)
        assert slots == list(range(len(slots)))
    assert {r["size"] for r in got if r.doc_id == 3} == {16}


def test_equal_texts_share_a_shard_unless_they_exceed_it(spark):
    rng = random.Random(6)
    groups = [120, 90, 60, 60, *[rng.randint(2, 25) for _ in range(60)], *[1] * 500]  # rows of one text each
    made = [(f"{g} " + "x" * 200, n) for g, n in enumerate(groups)] + [("y" * 204, 700)]
    rows = [(i, text) for i, text in enumerate(text for text, n in made for _ in range(n))]
    got = shard_by_size.assign_shards(spark.createDataFrame(rows, "doc_id long, text string"), shards=10).collect()
    homes, loads = {}, Counter()
    for r in got:
        homes.setdefault(rows[r.doc_id][1], set()).add(r.shard)
        loads[r.shard] += r["size"]
    share = sum(loads.values()) / 10
    assert {len(shards) for text, shards in homes.items() if text[0] != "y"} == {1}
    assert len(homes["y" * 204]) > 1 and len(loads) == 10 and max(loads.values()) < 1.05 * share


def test_mix_reaches_its_targets(spark):
    rng = random.Random(3)
    made = [(i, " ".join(["w"] * rng.randint(1, 60)), rng.choice(["a", "b", "c", None])) for i in range(3000)]
    got = mix_sources.mix(spark.createDataFrame(made, "doc_id long, text string, source string")).collect()
    taken, goal = Counter(), {}
    for r in got:
        taken[r.source] += r["size"] * r.copies
        goal[r.source] = r.target
    assert len(got) == len(made) and {r.copies for r in got} <= {0, 1, 2}
    assert all(abs(taken[s] - goal[s]) <= 5 for s in goal)
    assert mix_sources.targets([10, 10], [3, 1], 1.5, 2) == [20, 10]


def test_mixed_keeps_columns(docs):
    assert mix_sources.mixed(docs).columns == docs.columns


def test_url_rules_nest(spark):
    urls = ["http://EXAMPLE.org/es/x", "https://a.b.example.org/en/12?q", "http://example.org", "ftp://x.com/de/#a", "x.com/de/",
            None, "http://notexample.org/es/", "http://u/://example.org/es/"]
    rules = spark.createDataFrame(url_rules.RULES, "rule string, verdict string")
    got = url_rules.judge_urls(spark.createDataFrame(list(enumerate(urls)), "page_id long, url string"), rules).collect()
    assert {r.page_id: (r.rule, r.verdict) for r in got} == {
        0: ("example.org/es/", "block"), 1: ("example.org/en/1", "block"), 2: (None, "allow"), 3: ("com/de/", "block"),
        4: (None, "allow"), 5: (None, "allow"), 6: ("org/", "allow"), 7: (None, "allow")}


def test_archives_round_trip(spark, tmp_path):
    html = ["<p>é</p>" * 40, None, "", "<p>é</p>" * 40, "short", "short", "line\r\n\r\nbreak" * 20]
    pages = spark.createDataFrame([(i, f"http://x/{i} ü\n", h) for i, h in enumerate(html)], "page_id long, url string, html string")
    archives = warc.write_archives(pages, str(tmp_path))
    got = {r.page_id: r for r in warc.read_archives(archives, str(tmp_path)).collect()}
    for i, h in enumerate(html):
        raw = (h or "").encode()
        assert got[i].payload_digest == hashlib.sha256(raw).hexdigest() and got[i].payload_bytes == len(raw)
        assert (got[i].record_type, got[i].refers_to) == (("revisit", 0) if i == 3 else ("response", None))
        assert i == 3 or bytes(got[i].payload) == raw


def test_language_of_unseen_texts(spark):
    made = [(" ".join(random.Random(i).choices(w, k=30)), l) for i in range(40)
            for w, l in ((["the", "house", "with"], "en"), (["das", "haus", "mit"], "de"))]
    model = language.train(spark.createDataFrame([*made, (None, "en"), ("x", None)], "text string, lang string"))
    asked = ["the houses", "die häuser das", None, "12 !?", "", "½ ² ⅓ Ⅷ ٣"]
    df = spark.createDataFrame(list(enumerate(asked)), "i int, t string")
    got = [r.x.lang for r in df.select("i", language.language_of(F.col("t"), model).alias("x")).orderBy("i").collect()]
    assert got == ["en", "de", "und", "und", "und", "und"]


def test_reworded_benchmark_items_are_found(spark):
    items = [(i, " ".join(prose(100 + i, 40))) for i in range(5)]
    texts = [" ".join(prose(200 + i, 120)) for i in range(60)]
    reworded = items[3][1].split()
    reworded[5], reworded[20] = "other", "words"
    texts[7] = " ".join([*prose(8, 33), *reworded, *prose(9, 50)])
    docs = spark.createDataFrame([*enumerate(texts), (60, None), (61, "")], "doc_id long, text string")
    benchmark = spark.createDataFrame([*items, (9, None)], "item_id long, text string")
    found = docs.select("doc_id", F.explode(benchmark_leaks.leaks(docs, benchmark)).alias("l")).collect()
    assert [(r.doc_id, r.l.item_id) for r in found] == [(7, 3)]


def test_short_items_with_a_third_of_their_words_changed_are_found(spark):
    items = [(i, " ".join(numbered(100 * i, 15 + i))) for i in range(30)]
    texts = []
    for i, text in items:
        reworded = [w if k % 3 else f"other{k}" for k, w in enumerate(text.split())]
        texts.append((i, " ".join([*prose(i, 30 + i), *reworded, *prose(50 + i, 60)])))
    docs = spark.createDataFrame(texts, "doc_id long, text string")
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    found = docs.select("doc_id", F.explode(benchmark_leaks.leaks(docs, benchmark)).alias("l")).collect()
    assert sorted((r.doc_id, r.l.item_id) for r in found) == [(i, i) for i in range(30)]
