"""Each operator against a plain brute-force version, on rows made up here.

The rows include nulls, empty and blank texts, ties, repeated rows and ids,
and extra columns whose names clash with those the operators use.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
import math
import os
import random
import re
import zlib
from collections import Counter, defaultdict
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from termshare.llm import decontamination, mixing, near_duplicates, quality_rules, repeated_text, site_lines, site_quality, token_files, warc

WORD = re.compile("[^\x20\x09-\x0d]+")
WORDS = ["sun", "rain", "Über", "été", "the", "of", "###", "a<b", "Zebra", "x" * 40, "naïve", "日本", "it's", "3.5"]


def text(rng: random.Random, n: int) -> str:
    return "".join(rng.choice(WORDS) + str(rng.randrange(30)) + rng.choice([" ", " ", " ", "\n", "  ", "\t"]) for _ in range(n))


@pytest.fixture(scope="module")
def texts() -> list[tuple[int | None, str | None]]:
    rng = random.Random(5)
    base = [text(rng, n) for n in (3, 4, 5, 12, 60, 150, 150, 400)]
    rows: list[tuple[int | None, str | None]] = list(enumerate(base * 2, 10))
    for k in range(40):
        words = WORD.findall(base[5 + k % 3])
        for _ in range(rng.randrange(6)):
            words[rng.randrange(len(words))] = f"edit{rng.randrange(10**6)}"
        rows.append((100 + k, " ".join(words)))
    rows += [(1, None), (2, ""), (3, " \n\t "), (None, base[5]), (10, base[0]), (4, "word " * 50), (5, "\xa0a 　b  c "), (6, "a" * 3000)]
    return rows


@pytest.fixture(scope="module")
def documents(spark, texts):
    rows = [(i, t, ["s1", "s2", None][len(t or "") % 3], "x", 1, 2, 3) for i, t in texts]
    return spark.createDataFrame(rows, "doc_id long, text string, source string, host string, row int, id int, label_0 int").repartition(3)


def lower(t: str) -> str:
    return re.sub("[A-Z]", lambda m: m[0].lower(), t)


def shingles(t: str | None) -> frozenset:
    w = WORD.findall(lower(t or ""))
    return frozenset(tuple(w[i : i + 5]) for i in range(len(w) - 4)) if len(w) >= 5 else frozenset([tuple(w)] if w else [])


@pytest.mark.parametrize("percent", [80, 85])
def test_near_duplicates_match_all_pairs(documents, texts, percent):
    sets = [(i, shingles(t)) for i, t in texts]
    group = {i: i for i, _ in sets if i is not None}

    def top(i):
        return i if group[i] == i else top(group[i])

    for i, a in sets:
        for j, b in sets:
            if a and b and i is not None and j is not None and 100 * len(a & b) >= percent * len(a | b):
                low, high = sorted((top(i), top(j)))
                group[high] = low
    want = Counter((i, len(s), None if i is None else top(i), i is None or top(i) == i) for i, s in sets)
    got = Counter(tuple(r) for r in near_duplicates.near_duplicates(documents, percent=percent).collect())
    assert got == want


def test_near_duplicates_split_a_large_band_into_blocks(documents, monkeypatch):
    want = {tuple(r) for r in near_duplicates.near_duplicates(documents).collect()}
    monkeypatch.setattr(near_duplicates, "BLOCK", 2)
    assert {tuple(r) for r in near_duplicates.near_duplicates(documents).collect()} == want


def test_a_stray_in_a_large_band_does_not_repeat_the_others(spark):
    groups = 50
    band = spark.range(groups * near_duplicates.BLOCK + 1)
    meetings = near_duplicates._meetings(F.col("id") > 0, (F.col("id") % groups).cast("int") * (F.col("id") > 0).cast("int"), F.lit(groups), F.lit(1))
    assert band.select(F.explode(meetings)).count() == groups * near_duplicates.BLOCK + groups


@pytest.mark.parametrize("most_contexts", [50_000, 1])
def test_repeated_strings_match_a_count_of_all_strings(spark, documents, texts, most_contexts, monkeypatch):
    monkeypatch.setattr(repeated_text.repeated_spans, "__defaults__", ("text", 400, most_contexts))
    rows = [(t or "").encode() for _, t in texts]
    times = Counter(t[i : i + 400] for t in rows for i in range(len(t) - 399))
    want = Counter()
    for (i, _), t in zip(texts, rows):
        gone = bytearray(len(t))
        for k in range(len(t) - 399):
            if times[t[k : k + 400]] > 1:
                gone[k : k + 400] = b"\1" * 400
        kept = bytes(b for b, g in zip(t, gone) if not g)
        want[i, len(t), sum(gone), len(re.findall(b"\1+", bytes(gone))), hashlib.sha256(kept).hexdigest()] += 1
    got = Counter(tuple(r)[:5] for r in repeated_text.without_repeated_text(documents).collect())
    assert got == want


def test_token_files_hold_the_ids_of_each_text_in_order(documents, texts, workdir):
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    from tokenizers import Tokenizer

    file = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    tokenizer = Tokenizer.from_file(file)
    got = [tuple(r) for r in token_files.read_token_files(token_files.write_token_files(documents, workdir, file), workdir).collect()]
    want = Counter()
    for i, t in texts:
        ids = [*tokenizer.encode(t or "", add_special_tokens=False).ids, 2]
        want[i, len(ids), zlib.crc32(b"".join(x.to_bytes(4, "little") for x in ids))] += 1
    assert Counter((i, n, crc) for i, _, n, crc in got) == want
    total = 0
    for i, start, n, _ in sorted(got, key=lambda r: r[1]):
        assert start == total
        total += n
    ids = [r[0] for r in sorted(got, key=lambda r: r[1])]
    assert ids == sorted(ids, key=lambda i: -1 if i is None else i)


def test_archives_round_trip(spark, texts, workdir):
    rows = [(i, f"http://host/{i}", t) for i, t in texts] + [(None, None, None)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    archives = warc.write_archives(pages, workdir)
    got = Counter(tuple(r)[:5] for r in warc.read_archives(archives, workdir).where("valid").collect())
    first: dict[str, int] = {}
    for i, _, t in rows:
        if i is not None:
            first[t or ""] = min(first.get(t or "", i), i)
    want = Counter()
    for i, _, t in rows:
        data = (t or "").encode()
        again = i is not None and i > first[t or ""]
        digest = base64.b32encode(hashlib.sha1(data).digest()).decode()
        want[i, len(data), digest, "revisit" if again else "response", first[t or ""] if again else None] += 1
    assert got == want
    name = archives.first()["file"]
    assert gzip.open(os.path.join(workdir, name)).read().startswith(b"WARC/1.1\r\n")


def test_damaged_archives_are_noticed():
    one = warc.record_bytes(1, "http://host/", b"payload " * 9000, None)
    found = list(warc.read_records(io.BytesIO(one + one), with_payload=True))
    assert [r["payload"] for r in found] == [b"payload " * 9000] * 2 and all(r["valid"] for r in found)
    with pytest.raises(ValueError):
        list(warc.read_records(io.BytesIO(one + one[:-20])))
    changed = gzip.compress(gzip.decompress(one).replace(b"payload payload", b"payload pAyload", 1))
    assert [r["valid"] for r in warc.read_records(io.BytesIO(changed))] == [False]


def test_benchmark_passages_are_found_with_a_word_substituted(spark):
    rng = random.Random(3)
    items = [" ".join(f"{rng.choice(WORDS)}{rng.randrange(99)}" for _ in range(n)) for n in (15, 30, 60, 200)] + ["too short", "", None]
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    rows, want = [], set()
    for k in range(60):
        words = [f"other{rng.randrange(10**6)}" for _ in range(80)]
        if k % 2:
            item = k % 4 if k % 8 < 4 else 3
            passage = items[item].split()
            passage[len(passage) // 2] = "changed"
            words[40:40] = passage
            want.add((k, item))
        rows.append((k, " ".join(words).title() if k % 3 else " ".join(words)))
    rows = [(i, re.sub("[a-z]", lambda m: m[0].upper(), t) if i % 5 == 0 else lower(t)) for i, t in rows] + [(None, None), (99, "")]
    items = [lower(t) if t else t for t in items]
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    table = spark.createDataFrame(rows, "doc_id long, text string")
    assert {(r.id, r["item"]) for r in decontamination.contaminated(table, benchmark).collect()} == want
    kept = {r.doc_id for r in decontamination.without_contaminated(table, benchmark).collect()}
    assert kept == {i for i, _ in rows} - {i for i, _ in want}


def test_short_benchmark_items_are_found_wherever_a_word_is_substituted(spark):
    # Made-up items of 1 to 16 words, none of which they share.
    items = {n: [f"item{n}word{k}" for k in range(n)] for n in range(1, 17)}
    cases = [(n, changed) for n in items for times in (0, 1, 2) for changed in combinations(range(n), times) if times < 2 or n in (9, 15, 16)]
    rows, want = [], set()
    for i, (n, changed) in enumerate(cases):
        passage = ["changed" if k in changed else word for k, word in enumerate(items[n])]
        around = [f"other{i}"] * (i % 3 * 20)
        rows.append((i, " ".join(around + passage * (1 + i % 2) + around)))
        if len(changed) <= (0 if n < 9 else 1 if n < 15 else 2):
            want.add((i, n))
    benchmark = spark.createDataFrame([(n, " ".join(words)) for n, words in items.items()], "item_id long, text string")
    table = spark.createDataFrame(rows, "doc_id long, text string")
    assert {(r.id, r["item"]) for r in decontamination.contaminated(table, benchmark).collect()} == want


def test_counts_match_their_definitions(spark, documents, texts):
    labels = spark.createDataFrame([], "doc_id long, quality int")
    got = Counter(tuple(r)[:7] for r in quality_rules.judge_quality(documents, labels).collect())
    want = Counter()
    for i, t in texts:
        t = t or ""
        w = WORD.findall(t)
        runs = Counter(tuple(w[k : k + 5]) for k in range(len(w) - 4))
        inside = {k + d for k in range(len(w) - 4) if runs[tuple(w[k : k + 5])] > 1 for d in range(5)}
        lines = [x for x in t.split("\n") if WORD.search(x)]
        failed = len(w) < 10 or 100 * len(inside) > 20 * len(w)
        want[i, len(w), sum(map(len, w)), sum(c in "#*$%&|<>" for c in t), len(lines) - len(set(lines)), len(inside), failed] += 1
    assert got == want


def test_quality_models_separate_held_out_rows(spark):
    # Made-up texts: bad ones are full of symbols, harmful ones hold one of two words.
    rng = random.Random(1)
    rows = []
    for i in range(900):
        words = [f"{rng.choice('bcdfgh')}{rng.choice('aeiou')}{rng.choice('lmnrst')}" for _ in range(60)]
        kind = i % 3
        if kind == 1:
            words = [w + rng.choice(["$$$", "***"]) for w in words]
        if kind == 2:
            for _ in range(4):
                words[rng.randrange(60)] = rng.choice(["awful", "horrid"])
        rows.append((i, " ".join(words), f"host{i % 7}", kind))
    table = spark.createDataFrame(rows, "doc_id long, text string, source string, kind int")
    labels = table.where("doc_id < 600").selectExpr("doc_id", "int(kind != 1) as quality", "int(kind = 2) as toxic")
    held = {r[0]: r[3] for r in rows if r[0] >= 600}
    found = {r.doc_id: r.kept for r in quality_rules.judge_quality(table, labels).collect()}
    assert sum(found[i] == (kind != 1) for i, kind in held.items()) >= 0.97 * len(held)
    judged = site_quality.site_quality(table, labels, F.col("source"), F.lit(None), ["doc_id"])
    found = {r["row"].doc_id: r.kept for r in judged.collect()}
    assert sum(found[i] == (kind == 0) for i, kind in held.items()) >= 0.95 * len(held)


def test_sites_lend_evidence_of_their_other_documents(spark):
    # Made-up texts: bad ones are full of symbols, and most of them stand on one host.
    rng = random.Random(8)
    rows = []
    for i in range(400):
        host = rng.choice(["a", "a", "a", "b", None, f"only{i}"])
        good = int(rng.random() < (0.2 if host == "a" else 0.9))
        words = [rng.choice(["sun", "rain", "wind", "tree"]) + ("" if good else rng.choice(["$$", "", "**"])) for _ in range(30)]
        rows.append((i, " ".join(words), host, rng.choice(["x", "y", None]), good))
    rows += [rows[0], (1000, None, "b", "x", 0), (1001, "", None, None, 0)]
    table = spark.createDataFrame(rows, "doc_id long, text string, host string, path string, own int")
    labels = table.where("doc_id < 300").selectExpr("doc_id", "own as quality", "0 as toxic")
    found = site_quality.site_quality(table, labels, F.col("host"), F.col("path"), ["doc_id", "host", "path"]).collect()
    assert Counter(r["row"].doc_id for r in found) == Counter(r[0] for r in rows)

    def worth(groups: list[list[float]], priors: list[float]) -> float:
        n = sum(map(len, groups))
        between = sum(len(g) * (sum(g) / len(g) - p) ** 2 - sum(x * (1 - x) for x in g) / len(g) for g, p in zip(groups, priors)) / n
        return min(max(sum(len(g) * p * (1 - p) for g, p in zip(groups, priors)) / n / between - 1, 1), 1e6) if between > 0 else 1e6

    hosts, paths = defaultdict(list), defaultdict(list)
    for r in found:
        hosts[r["row"].host].append(r.own)
        paths[r["row"].host, r["row"].path].append(r.own)
    overall = sum(r.own for r in found) / len(found)
    by_host = worth(list(hosts.values()), [overall] * len(hosts))
    rates = {h: (sum(g) + by_host * overall) / (len(g) + by_host) for h, g in hosts.items()}
    by_path = worth(list(paths.values()), [rates[h] for h, _ in paths])
    for r in found:
        host, path = hosts[r["row"].host], paths[r["row"].host, r["row"].path]
        rate = (sum(host) - r.own + by_host * overall) / (len(host) - 1 + by_host)
        rate = (sum(path) - r.own + by_path * rate) / (len(path) - 1 + by_path)
        odds = r.own / (1 - r.own) * rate / (1 - rate) * (1 - overall) / overall
        assert math.isclose(r.path_rate, rate, rel_tol=1e-6) and math.isclose(r.posterior, odds / (1 + odds), rel_tol=1e-6)
        assert r.kept == (r.posterior >= 0.5)


def test_mix_meets_its_targets(spark):
    rng = random.Random(2)
    rows = [(i, "w " * rng.randrange(1, 60), ["a", "b", "c", "é", None, "d"][min(int(rng.expovariate(0.7)), 5)]) for i in range(3000)]
    rows += [(5000, None, "empty"), (5001, "", "empty"), (7, "w w w", "a"), (7, "w w w", "a")]
    table = spark.createDataFrame(rows, "doc_id long, text string, source string")
    found = mixing.mix_sources(table, block_words=2000, shard_words=9000).select("row.*", "size", "source_size", "target", "copies", "shards").collect()
    assert len(found) == len(rows)
    sizes: Counter = Counter()
    for _, t, s in rows:
        sizes[s] += len((t or "").split())
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: (3, 1, 2)[k % 3] for k, s in enumerate(order)}
    left, target, open_ = 1.5 * sum(sizes.values()), {}, set(order)
    while open_:
        unit = left / sum(weight[s] for s in open_)
        full = {s for s in open_ if unit * weight[s] > 2 * sizes[s]}
        for s in full or open_:
            target[s] = 2 * sizes[s] if full else unit * weight[s]
            left -= target[s] if full else 0
        open_ -= full or set(open_)
    taken: Counter = Counter()
    for r in found:
        assert r["size"] == len((r.text or "").split()) and r.source_size == sizes[r.source]
        assert math.isclose(r.target, target[r.source], abs_tol=1e-6)
        assert 0 <= r.copies <= 2 and len(r.shards) == r.copies
        taken[r.source] += r["size"] * r.copies
    for s in order:
        assert abs(taken[s] - target[s]) <= 60
    again = mixing.mix_sources(table.repartition(5), block_words=2000, shard_words=9000).select("row.*", "copies", "shards").collect()
    assert Counter(map(str, again)) == Counter(str(r) for r in mixing.mix_sources(table, block_words=2000, shard_words=9000).select("row.*", "copies", "shards").collect())
    assert mixing.mixed_documents(table).columns == table.columns


def test_quotas_are_split_exactly_and_as_if_drawn_at_random(spark):
    given = {"a": 400, "b": 37, None: 5, "d": 1}
    depth, parts = 3, defaultdict(Counter)
    for r in mixing.shard_quotas(spark.createDataFrame(list(given.items()), "source string, quota long"), depth).collect():
        parts[r.shard][r.source] += r.quota
    assert sum(parts.values(), Counter()) == given
    sizes = [sum(parts[k].values()) for k in range(2**depth)]
    assert max(sizes) - min(sizes) <= 1
    # 300 nodes of 6 and 10 blocks, halved: the mean and variance of a hypergeometric number.
    nodes = spark.range(300).selectExpr("id as shard", "array(named_struct('source', 'a', 'quota', 6L), named_struct('source', 'b', 'quota', 10L)) as node")
    left = [r.left[0] for r in nodes.select(mixing._halved(F.col("node"), 0)["left"].alias("left")).collect()]
    mean = sum(left) / 300
    assert abs(mean - 3) < 0.25 and abs(sum((x - mean) ** 2 for x in left) / 300 - 1) < 0.3


def test_blocks_of_each_source_fill_the_quotas(spark):
    blocks = [(s, b, 1 + (b % 3 == 0)) for s, n in (("a", 90), ("b", 7), (None, 3)) for b in range(n)]
    table = spark.createDataFrame(blocks, "source string, block long, copies int")
    found = {(r.source, r.block): r.shards for r in mixing._shards(table, 2).collect()}
    assert {k: len(v) for k, v in found.items()} == {(s, b): n for s, b, n in blocks}
    quotas = mixing.shard_quotas(table.groupBy("source").agg(F.sum("copies").alias("quota")), 2).collect()
    assert Counter((k, s) for (s, _), shards in found.items() for k in shards) == {(r.shard, r.source): r.quota for r in quotas}


def test_lines_on_many_pages_of_a_host_go(spark):
    rows = [(i, "big" if i % 4 else None, f"own {i}\nmenu {i % 2}\n\nrare {i // 3}") for i in range(80)] + [(90, "small", "menu 0"), (91, "big", None)]
    table = spark.createDataFrame(rows, "doc_id long, source string, text string")
    on: dict = {}
    pages: Counter = Counter(s for _, s, _ in rows)
    for _, s, t in rows:
        for line in set((t or "").split("\n")):
            on[s, line] = on.get((s, line), 0) + 1
    got = {r["row"].doc_id: r.kept_text for r in site_lines.without_site_lines(table, F.col("source"), max_share=0.3).collect()}
    for i, s, t in rows:
        want = None if t is None else "\n".join(x for x in t.split("\n") if not x.strip() or on[s, x] < 5 or on[s, x] <= 0.3 * pages[s])
        assert got[i] == want


def test_licence_and_menu_lines_go_on_small_and_large_hosts(spark):
    # Made-up pages: each planted line stands on the given number of them.
    planted = {
        "small": (100, {"Licensed under the Example License.": 5, "Home | News | About": 30, "quoted": 4}),
        "middle": (500, {"Licensed under the Example License.": 6, "Home | News | About": 20, "quoted": 5}),
        "large": (5000, {"Licensed under the Example License.": 60, "Home | News | About": 240, "quoted": 50}),
    }
    rows = [
        (host, "\n".join([f"own {i}", *(line for line, on in lines.items() if i < on)])) for host, (pages, lines) in planted.items() for i in range(pages)
    ]
    table = spark.createDataFrame(rows, "source string, text string")
    left: Counter = Counter()
    for r in site_lines.without_site_lines(table, F.col("source")).collect():
        left.update((r["row"].source, line.split()[0]) for line in r.kept_text.split("\n"))
    assert left == {(host, "own"): pages for host, (pages, _) in planted.items()} | {(host, "quoted"): lines["quoted"] for host, (_, lines) in planted.items()}


def test_operators_accept_empty_tables(spark, workdir):
    table = spark.createDataFrame([], "doc_id long, text string, source string")
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    benchmark = spark.createDataFrame([], "item_id long, text string")
    assert near_duplicates.near_duplicates(table).isEmpty()
    assert repeated_text.without_repeated_text(table).isEmpty()
    assert quality_rules.judge_quality(table, labels).isEmpty()
    assert site_quality.site_quality(table, labels, F.col("source"), F.lit("x"), ["doc_id"]).isEmpty()
    assert decontamination.without_contaminated(table, benchmark).isEmpty()
    assert mixing.mixed_documents(table).isEmpty()
    assert site_lines.without_site_lines(table, F.col("source")).isEmpty()
    assert warc.read_archives(warc.write_archives(table.selectExpr("doc_id as page_id", "text as url", "text as html"), workdir), workdir).isEmpty()
