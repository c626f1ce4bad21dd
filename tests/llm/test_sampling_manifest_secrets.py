"""Draws by importance, hash-tree manifests and secret scans against brute force on made-up rows."""

from __future__ import annotations

import hashlib
import math
import random
import re
import zlib
from collections import Counter

import pytest
from pyspark.sql import functions as F

from cobasket.llm import importance_sampling, merkle_manifest, secret_scan


def features(text):
    lowered = "".join(c.lower() if c.isascii() else c for c in text or "")
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)
    return len(words), words + [f"{a} {b}" for a, b in zip(words, words[1:])]


def counted(texts):
    return Counter(zlib.crc32(f.encode()) % 10000 for text in texts for f in features(text)[1])


def test_draws_equal_those_of_brute_force(spark):
    rnd = random.Random(1)
    words = ["Ab", "c3", "É", "日本", "x_y", "don't", *map(str, range(40))]
    texts = [" ".join(rnd.choices(words, k=rnd.randrange(60))) for _ in range(300)] + [None, "", " \t", "word " * 30000]
    target = ["ab c3 ab É", None, "c3 ab"]
    rows = [(i if i % 50 else None, text, "own") for i, text in enumerate(texts)] + [(7, texts[7], "own")] * 2
    docs = spark.createDataFrame(rows, "doc_id long, text string, score string")
    s, t = counted(r[1] for r in rows), counted(target)
    gains = [math.floor(1000 * math.log((t[b] + 1) * (s.total() + 10000) / ((s[b] + 1) * (t.total() + 10000)))) for b in range(10000)]
    want = []
    for key, text, _ in rows:
        n_words, found = features(text)
        weight = sum(gains[zlib.crc32(f.encode()) % 10000] for f in found) // max(len(found), 1)
        h = int(hashlib.sha256(f"7:{'' if key is None else key}".encode()).hexdigest()[:8], 16)
        want.append([key, len(found), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32))), n_words])
    long_enough = sorted((w for w in want if w[4] >= 20), key=lambda w: (-w[3], w[0] is not None, w[0] or 0, w[1]))
    for place, w in enumerate(long_enough):
        w[4] = place + 1 if place < 25 * len(long_enough) // 100 else None
    want = [tuple(w[:4]) + (w[4] if w in long_enough else None,) for w in want]
    got = importance_sampling.draw_like_target(docs.repartition(3), spark.createDataFrame([(x,) for x in target], "text string"))
    assert got.columns == ["doc_id", "n_features", "weight", "score", "rank"]
    assert sorted(map(tuple, got.collect()), key=repr) == sorted(want, key=repr)


def test_ranks_hold_over_many_segments_and_ties(spark):
    rows = spark.range(60_000).select(F.col("id").alias("key"), F.lit(9).cast("long").alias("n_features"), (F.xxhash64("id") % 500).alias("score"))
    order = sorted((-r.score, r.key) for r in rows.collect())
    got = importance_sampling.top_ranks(rows, 60_000, 20_000)
    assert len(importance_sampling.regular_splitters(rows, 60_000)) == 5
    assert {r.key: r["rank"] for r in got.collect()} == {key: i + 1 if i < 20_000 else None for i, (_, key) in enumerate(order)}


@pytest.mark.parametrize("n_top", [0, 3])
def test_no_rows_give_no_draw(spark, n_top):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert importance_sampling.draw_like_target(docs, docs, share_percent=n_top).count() == 0


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def tree(nodes):
    """Root, and for each leaf what stands before and after it on every level."""
    paths, level = [[] for _ in nodes], [(node, [i]) for i, node in enumerate(nodes)]
    while len(level) > 1:
        parents = []
        for run in (level[i : i + 16] for i in range(0, len(level), 16)):
            for i, (_, below) in enumerate(run):
                for leaf in below:
                    paths[leaf].append(("".join(n for n, _ in run[:i]), "".join(n for n, _ in run[i + 1 :])))
            parents.append((sha("".join(n for n, _ in run)), [leaf for _, below in run for leaf in below]))
        level = parents
    return level[0][0], paths


def test_manifest_equals_a_tree_built_in_one_piece(spark):
    groups = {None: 17, "": 1, "a": 4370, "b": 16, "É": 257, **{f"s{i}": 1 for i in range(20)}}
    rows = [(g, None if g == "b" and i == 3 else 2**60 + i // 2, sha(f"{g}{i}")) for g, n in groups.items() for i in range(n)]
    claimed = {leaf: sha("changed") if i % 5 == 0 else leaf for i, (_, _, leaf) in enumerate(rows)}
    table = spark.createDataFrame([(*r, claimed[r[2]]) for r in rows], "group string, key long, leaf string, claimed string")
    got = {r.leaf: r for r in merkle_manifest.manifest(table.repartition(5)).collect()}
    order = sorted(groups, key=lambda g: (g is not None, (g or "").encode()))
    members = {g: sorted((r for r in rows if r[0] == g), key=lambda r: (r[1] is not None, r[1] or 0, r[2])) for g in order}
    trees = {g: tree([leaf for _, _, leaf in members[g]]) for g in order}
    root, tops = tree([trees[g][0] for g in order])
    assert len(got) == len(rows)
    for g, top in zip(order, tops):
        for (_, key, leaf), path in zip(members[g], trees[g][1]):
            folded = claimed[leaf]
            for before, after in path + top:
                folded = sha(before + folded + after)
            siblings = sha("".join(before + after for before, after in path + top))
            assert tuple(got[leaf]) == (key, leaf, trees[g][0], root, siblings, folded, claimed[leaf] == leaf)


def test_manifest_of_one_row_and_of_none(spark):
    schema = "group string, key string, leaf string, claimed string"
    one = merkle_manifest.manifest(spark.createDataFrame([(None, None, sha("x"), sha("x"))], schema)).first()
    assert tuple(one) == (None, sha("x"), sha("x"), sha("x"), sha(""), sha("x"), True)
    assert merkle_manifest.manifest(spark.createDataFrame([], schema)).count() == 0
    twice = merkle_manifest.manifest(spark.createDataFrame([("g", "k", sha("x"), sha("x"))] * 2, schema)).collect()
    assert len(twice) == 2 and all(r.verified and r.root == sha(sha("x") * 2) for r in twice)


def test_row_digests_tell_nulls_and_lengths_apart(spark):
    rows = spark.createDataFrame([(1, "é", None), (None, "", "-")], "a long, b string, c string")
    got = [r[0] for r in rows.select(merkle_manifest.row_digest(*map(F.col, "abc"))).collect()]
    assert got == [sha("1:12:é-"), sha("-0:1:-")]


# All credentials below are made up for these tests.
def test_secrets_by_form_and_by_guess_cost(spark):
    hexes, access = "0123456789abcdef" * 2, "AKIA" + "Q7" * 8
    texts = [
        f'é日 Token = "{hexes}" and {access}.',
        "password: ab passwd: password: changeme1 AKIA123 abcdef",
        "Her passphrase => 'Gr#7 vq!Lz0 x' and pwd=welcome2024",
        "API_KEY='" + "z9Kq" * 50_000 + "'",
        None,
        "",
        "password",
    ]
    docs = spark.createDataFrame([(i, t, "own") for i, t in enumerate(texts)], "doc_id long, text string, secrets string")
    found = secret_scan.with_secrets(docs)
    assert found.columns == docs.columns
    got = {r.doc_id: r.s.split(",") if r.s else [] for r in found.select("doc_id", secret_scan.written(F.col("secrets")).alias("s")).collect()}
    assert got[0] == ["assign:3:44", "hex:12:44", "value:12:44", "access:50:70"]
    # The first value is too short, and the second is the keyword of what looks like a third.
    assert got[1] == ["assign:13:29"]
    assert got[2] == ["value:19:32"]
    assert got[3] == ["assign:0:200009", "value:9:200009"]
    assert got[4] == got[5] == got[6] == []


def test_secrets_are_counted_by_kind(spark, work_dir):
    hexes, access = "0123456789abcdef" * 2, "AKIA" + "Q7" * 8
    texts = [f"{access} {access} {hexes} token=changeme1", f"{hexes} {hexes} {hexes}", "secret: ab", None]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    docs.write.parquet(f"{work_dir}/documents.parquet")
    got = {r.doc_id: r for r in secret_scan.document_secrets(spark, work_dir).collect()}
    assert [(got[i].n_assign, got[i].n_access, got[i].n_hex) for i in range(4)] == [(1, 2, 1), (0, 0, 3), (0, 0, 0), (0, 0, 0)]
    spans = "hex:0:32,hex:33:65,hex:66:98"
    assert got[1].spans == spans and got[1].base_sha256 == sha(spans) and got[3].base_sha256 == sha("")


def test_guess_cost_is_that_of_the_cheapest_parts():
    words = {"horse": 10.0, "password": 3.0}
    bits = lambda value: secret_scan.guess_bits(value, words)
    assert bits("horse") == 10 and bits("Horse") == 11 and bits("h0rse") == 11 and bits("horsepassword") == 13
    assert bits("") == 0 and abs(bits("k") - math.log2(26)) < 1e-9
    assert bits("aaaaaaaaaaaa") < 10 and bits("qwertyuiop") < 10 and bits("1990-12-24") < 20 and bits("24.12.1990") < 20
    assert bits("tH7kQpLzv") > secret_scan.SECRET_BITS > bits("P@ssword2024!")


def test_secrets_of_an_empty_table(spark):
    assert secret_scan.with_secrets(spark.createDataFrame([], "text string")).count() == 0
