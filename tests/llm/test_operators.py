"""Corpus operators on small made-up rows, against brute force and exact round trips."""

from __future__ import annotations

import hashlib
import os
import random
import re
import time
from itertools import accumulate

import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from cobasket.llm import bpe, fingerprints, html_text, line_dedup, mixing, near_duplicates, quality_classifier, quality_rules, sharding, web_archives
from cobasket.llm.components import connected_components

DOC = "doc_id long, text string, lang string, source string, n_chars long"
VOCABULARY = [f"{a}{b}" for a in "bdfgklmn" for b in ("a", "e", "io", "ur", "est", "ing")]


def prose(seed: int, n: int = 150) -> str:
    """Made-up prose with lines of about 30 words."""
    rnd = random.Random(seed)
    words = [rnd.choice(["the", "of", "and", *VOCABULARY]) for _ in range(n)]
    return "\n".join(" ".join(words[i : i + 30]).capitalize() + "." for i in range(0, n, 30))


def documents(spark, texts):
    rows = [(i, t, "en" if i % 7 else None, "s", len(t) if t is not None else None) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, DOC)


@pytest.fixture(scope="module")
def odd_texts():
    base = prose(1)
    return [base, base, base.replace("the", "a", 1), None, "", " \t\n", "one", "one", "<|endoftext|> é 日本", *map(prose, range(2, 40)), prose(99, 6000)]


def test_near_duplicates_match_brute_force(spark, odd_texts):
    sets = [frozenset(map(int, near_duplicates.shingle_set(t, 3))) for t in odd_texts]
    words = [(t or "").lower().split() for t in odd_texts]
    assert [len(s) for s in sets] == [len({tuple(w[i : i + 3]) for i in range(max(len(w) - 2, min(len(w), 1)))}) for w in words]
    root = list(range(len(sets)))
    for _ in sets:
        for i, a in enumerate(sets):
            for j, b in enumerate(sets):
                if a and b and 100 * len(a & b) >= 85 * len(a | b):
                    root[i] = root[j] = min(root[i], root[j])
    got = {r.doc_id: r.component_id for r in near_duplicates.near_duplicates(documents(spark, odd_texts), 3, 85).collect()}
    assert got == dict(enumerate(root))


def test_one_of_each_group_stays_and_repeated_rows_go(spark, odd_texts):
    docs = documents(spark, odd_texts).withColumn("node", F.lit("x"))
    kept = near_duplicates.keep_one_of_each_group(docs.unionByName(docs.where("doc_id = 20")))
    assert kept.columns == docs.columns
    ids = [r.doc_id for r in kept.collect()]
    assert len(ids) == len(set(ids)) and {0, 3, 4, 5, 6, 20} <= set(ids) and not {1, 7} & set(ids)


def test_documents_without_an_id_or_with_a_shared_one_are_judged_one_by_one(spark):
    near = prose(50) + " indeed"
    rows = [(1, prose(50)), (None, near), (None, prose(51)), (None, prose(52)), (None, prose(52) + " indeed"), (2, prose(53)), (2, near), (2, prose(54))]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = [(r.doc_id, r.text) for r in near_duplicates.keep_one_of_each_group(docs).collect()]
    one_of_two = {(None, prose(52)), (None, prose(52) + " indeed")}
    assert len(kept) == 5 and len(one_of_two & {*kept}) == 1
    assert {*kept} - one_of_two == {(1, prose(50)), (None, prose(51)), (2, prose(53)), (2, prose(54))}
    unnamed = spark.range(400).select(F.lit(None).cast("long").alias("doc_id"), F.col("id").cast("string").alias("text"))
    assert 120 < unnamed.agg(F.sum(mixing.copies(F.lit(0.5), F.xxhash64("text")))).first()[0] < 280


def test_components(spark):
    links = [(i, i + 1) for i in range(1, 40)] + [(100, 101), (101, 100), (7, 7), (None, 3), (200, 100)]
    found = {r.node: r.root for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {i: 1 for i in range(2, 41)} | {101: 100, 200: 100}


def test_tokens_equal_those_of_the_tokenizers_library(spark, odd_texts):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    tokenizer = Tokenizer.from_file(path)
    rnd = random.Random(2)
    pieces = ["a", "b ", "  ", "\n", "é", " ", "'s", "12 ", "...", "<|endoftext|>", "日本", " word", " don't"]
    spaces = [" " * 1_500_000 + "a", "a" + "\n" * 1_100_000 + "b", "é\u3000 " + "\t " * 600_000 + "<|endoftext|>" + " " * 20_000]
    texts = [*odd_texts, *spaces, *("".join(rnd.choice(pieces) for _ in range(2000)) for _ in range(20))]
    encoded = bpe.encode_documents(documents(spark, texts).withColumn("ids", F.lit(1)), path)
    for row in bpe.decode_documents(encoded, path).collect():
        want = tokenizer.encode(texts[row.doc_id] or "", add_special_tokens=False).ids
        assert row.ids == b"".join(i.to_bytes(4, "little") for i in want)
        assert row.decoded == tokenizer.decode(want, skip_special_tokens=False)


def test_chunks_are_reused_in_any_script_with_spaces():
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    encoder = bpe.Encoder(*bpe.vocabulary(path))
    for letters in ("абвгдежзиклмно", "αβγδεζηθικλμνο", "अआइईउऊएऐओऔकखगघ"):
        rnd = random.Random(1)
        text = " ".join("".join(rnd.choices(letters, k=5)) for _ in range(3000))
        encoder.known.clear()
        assert encoder.encode(text).tolist() == Tokenizer.from_file(path).encode(text).ids
        before = len(encoder.known)
        encoder.encode("Start " + text)
        assert before > 10 and len(encoder.known) <= before + 2


def test_shards_have_the_smallest_possible_maximum(spark, odd_texts):
    rows = sharding.shard_documents(documents(spark, odd_texts), n_shards=4).collect()
    shards = {odd_texts[r.doc_id] or "": set() for r in rows}
    for r in rows:
        shards[odd_texts[r.doc_id] or ""].add(r.shard)
        assert r.size == len((odd_texts[r.doc_id] or "").encode()) + 1
    assert all(len(s) == 1 for s in shards.values())
    for shard in range(4):
        slots = sorted(r.slot for r in rows if r.shard == shard)
        assert slots == list(range(len(slots)))
    for seed in range(4):
        rnd = random.Random(seed)
        sizes = {rnd.randrange(2**62): rnd.choice([1, 9, 400]) for _ in range(60)}
        cuts = sharding.shard_cuts(spark.createDataFrame([*sizes.items()], "position long, size long"), 5)
        totals = [sum(s for p, s in sizes.items() if sum(p >= c for c in cuts) == k) for k in range(5)]
        assert max(totals) == sharding.smallest_capacity([sizes[p] for p in sorted(sizes)], 5)
    assert sharding.greedy_ends([*accumulate([3, 3, 3])], 6) == [2, 3]


def test_repeated_lines_go_and_first_ones_stay(spark):
    first, other = prose(5, 90).split("\n")[:2]
    near = first + " indeed"
    texts = [f"{first}\nShort line\n{other}", f"Short line\n{near}\n{prose(6, 30)}", first, None, "", f"{first}\n{first}"]
    rows = line_dedup.without_repeated_lines(documents(spark, texts)).orderBy("doc_id").collect()
    assert [r.text for r in rows] == [texts[0], prose(6, 30), "", None, "", ""]


def test_short_lines_go_and_lines_without_a_word_stay(spark):
    texts = ["Menu\n \n\nRead more about this", "Read more about this\n\n \nMenu\nown", "menu"]
    rows = line_dedup.without_repeated_lines(documents(spark, texts)).orderBy("doc_id").collect()
    assert [r.text for r in rows] == [texts[0], "\n \nown", "menu"]


def test_lines_go_if_an_earlier_one_matches_as_in_brute_force(spark):
    rnd = random.Random(4)
    lines = [" ".join(VOCABULARY[:20]), " ".join([*VOCABULARY[:9], "changed", *VOCABULARY[10:20]])]
    for n in [1, 2, 3, 4, 5, 6, 9, 14, 20, 33, 48] * 3:
        words = rnd.sample(VOCABULARY, n)
        for _ in range(6):
            changed = [rnd.choice(VOCABULARY) if rnd.random() < 0.08 else w for w in words if rnd.random() > 0.04]
            lines.append(" ".join(changed or words))
    rnd.shuffle(lines)
    texts = ["\n".join(lines[i : i + 7]) for i in range(0, len(lines), 7)]
    earlier, want = [], []
    for text in texts:
        kept = []
        for line in text.split("\n"):
            words = {*line.split()}
            if not any(100 * len(words & e) >= 80 * len(words | e) for e in earlier):
                kept.append(line)
            earlier.append(words)
        want.append("\n".join(kept))
    clashing = documents(spark, texts).select("*", *[F.col("doc_id").alias(c) for c in ("removed", "text_key", "row", "key", "n_lines")])
    cut = line_dedup.without_repeated_lines(clashing)
    assert cut.columns == clashing.columns
    rows = cut.orderBy("doc_id").collect()
    assert [r.text for r in rows] == want and all(r.removed == r.row == r.n_lines == r.doc_id for r in rows)


def test_fingerprints(spark, odd_texts):
    prints = documents(spark, odd_texts).withColumn("f", fingerprints.fingerprint(F.col("text")))
    found = {r.doc_id: r.f for r in prints.collect()}
    assert found[0] == found[1] and found[3] == found[4] == found[5] and found[6] == found[7] and len(set(found.values())) == len(found) - 4
    near = prints.crossJoin(prints.where("doc_id = 0").select(F.col("f").alias("g"))).select("doc_id", fingerprints.likeness(F.col("f"), F.col("g")).alias("n"))
    likeness = {r.doc_id: r.n for r in near.collect()}
    assert likeness[1] == 1 and likeness[2] > 0.8 and max(likeness[i] for i in range(9, 40)) < 0.1


def test_the_next_document_is_found_across_uneven_ranges_of_ids(spark, monkeypatch):
    monkeypatch.setattr(fingerprints, "ROWS_PER_BLOCK", 10)
    ids = [*range(-40, 300), 10**15]
    docs = spark.createDataFrame([(i, str(i)) for i in ids], "doc_id long, text string")
    assert docs.groupBy(fingerprints.block_of(docs, "doc_id")).count().agg(F.max("count")).first()[0] <= 20
    nexts = fingerprints.with_next(docs, "doc_id", "text", ["doc_id"])
    assert {r.doc_id: r.next_doc_id for r in nexts.collect()} == dict(zip(ids, [ids[-1], *ids]))
    assert fingerprints.with_next(docs.limit(0), "doc_id", "text", ["doc_id"]).count() == 0
    unnamed = docs.unionByName(spark.createDataFrame([(None, "x"), (None, "y")], docs.schema))
    found = {r.text: r.next_text for r in fingerprints.with_next(unnamed, "doc_id", "text", ["text"]).collect()}
    assert found[str(10**15)] == "299" and found["-40"] in "xy" and {found["x"], found["y"]} < {"x", "y", str(10**15)}


def test_quality_rules(spark):
    table = " | ".join(random.Random(1).choices(VOCABULARY, k=200))
    texts = [*map(prose, range(60)), table, prose(3).upper(), "a b c " * 50, None, "", "x\nx\n\n\nx"]
    rows = {r.doc_id: r for r in quality_rules.quality_profile(documents(spark, texts)).collect()}
    assert all(rows[i].kept for i in range(60)) and not any(rows[i].kept for i in range(60, 66))
    assert (rows[62].n_words, rows[62].n_repeat_words, rows[62].word_chars) == (150, 150, 150)
    assert (rows[60].n_symbols, rows[65].n_dup_lines, rows[63].n_words) == (199, 2, 0)


def test_common_words_are_learned_for_any_language(spark):
    rnd = random.Random(8)  # a made-up language: every other word is one of six, and the rest are names

    def names(n):
        return ["".join(rnd.choices("aeioklmnprst", k=6)) for _ in range(n)]

    texts = [" ".join(w for name in names(80) for w in (rnd.choice(["ka", "lo", "mi", "ne", "tu", "sa"]), name)) for _ in range(40)]
    rows = [(i, t, "xx") for i, t in enumerate([*texts, " ".join(names(160))])]
    rows += [(100 + i, prose(i), "en") for i in range(60)]
    judged = quality_rules.quality_profile(spark.createDataFrame(rows, "doc_id long, text string, lang string"))
    found = {r.doc_id: r for r in judged.collect()}
    assert {i for i, r in found.items() if not r.kept} == {40}
    assert not found[40].base_failed and found[40].char_distance < 0.17 and found[40].word_distance > 0.5


def test_base_counts_equal_those_of_brute_force(spark, odd_texts):
    rnd = random.Random(9)
    texts = [*odd_texts, *("".join(rnd.choices(["a", "b", " ", " ", "\n", "#", "\t", "é", "\u00a0", "|"], k=rnd.randrange(200))) for _ in range(60))]
    for r in quality_rules.quality_profile(documents(spark, texts)).collect():
        text = texts[r.doc_id] or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
        again = {i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(3)} if len(words) < 1000 else None
        lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
        assert (r.n_words, r.word_chars, r.n_dup_lines) == (len(words), sum(map(len, words)), len(lines) - len({*lines}))
        assert r.n_symbols == sum(c in "#*$%&|<>" for c in text)
        assert again is None or r.n_repeat_words == len(again)
        assert r.base_failed == (len(words) < 50 or 100 * r.n_repeat_words > 50 * len(words))


def test_rare_languages_are_judged_by_their_own_texts(spark):
    caseless = str.maketrans("abdefgiklmnorstuhT", "ابدهفغيكلمنورستعحط")  # made-up text in letters without case
    texts = [(prose(i, 60), "en") for i in range(2600)]
    texts += [(prose(i, 60).lower().translate(caseless), "ar") for i in range(24)] + [(prose(i, 60), None) for i in range(12)]
    docs = spark.createDataFrame([(i, t, lang) for i, (t, lang) in enumerate(texts)], "doc_id long, text string, lang string")
    kept = quality_rules.keep_good_documents(docs).groupBy(F.coalesce("lang", F.lit("none")).alias("lang")).count()
    assert {r["lang"]: r["count"] for r in kept.collect()} == {"en": 2600, "ar": 24, "none": 12}


def test_classifier_and_mixing(spark, tmp_path):
    good, bad = [prose(i) for i in range(60)], [prose(i).replace(" ", " | ") for i in range(60, 90)]
    docs = documents(spark, [*good, *bad, None, ""])
    labels = spark.createDataFrame([(i, int(i < 60), int(i >= 60)) for i in range(90)] + [(None, 1, 0), (5, None, None)], "doc_id long, quality int, toxic int")
    weights = quality_classifier.train(docs, labels)
    scores = {r.doc_id: r.s for r in docs.select("doc_id", quality_classifier.score(F.col("text"), weights).alias("s")).collect()}
    assert min(scores[i] for i in range(60)) > 0.5 > max(scores[i] for i in range(60, 90)) and scores[90] == scores[91]
    assert mixing.mix_documents(docs, labels.limit(0)).count() == docs.count()
    mixed = mixing.mix_documents(docs, labels)
    ids = [r.doc_id for r in mixed.collect()]
    assert mixed.columns == docs.columns and len(set(ids) & set(range(60))) >= 57 and sum(60 <= i < 90 for i in ids) < 15


def test_rates_reach_the_targets_in_few_steps(spark):
    rnd = random.Random(3)
    toxic = [rnd.random() ** 8 if i % 10 else 0.99 for i in range(3000)]
    members = spark.createDataFrame([(rnd.randrange(1, 900), [1 - p, p]) for p in toxic], "tokens long, shares array<double>")
    steps = mixing.fit_rates(members, mixing.TARGETS)
    used = F.col("tokens") * mixing.rate(F.col("shares"), steps)
    plain, bad = members.agg(*[F.sum(used * F.get("shares", k)) for k in (0, 1)]).first()
    assert len(steps) < mixing.MAX_STEPS / 2 and abs(bad / (plain + bad) - mixing.TARGETS["toxic"]) < 0.001


def test_page_text():
    page = """<html><head><title>T</title></head><body class="no-sidebar"><header>Site name and more</header>
    <div class="ad">Buy this now and here</div><main><h1>Head &amp; line</h1><p>One  two&nbsp;<b>th</b>ree<script>x = "</p>"</script>
    <div class="reader-comments"><p>I don't agree</div><p>a < b</main><footer>Imprint and contact</footer>"""
    assert html_text.main_text(page, {"main": -5.0, "/main": -5.0}) == "Head & line\nOne two three\na < b"
    assert html_text.main_text(None, {}) == "" and html_text.main_text("plain words", {}) == "plain words"


def test_text_of_pages_that_lie_in_a_side_element():
    menu, text = "<nav>Home and more</nav>", "<h1>Head</h1><p>One two three</p>"
    for start, end in (("<form>", "</form>"), ("<div class='layout-sidebar'>", "</div>")):
        for tag in ("article", "main", "div"):
            page = f"<body>{start}{menu}<{tag}>{text}</{tag}><footer>Imprint</footer>{end}</body>"
            assert html_text.main_text(page, {}) == "Head\nOne two three"
    beside = "<aside><article>Read this too</article> and all of these other pages</aside>"
    assert html_text.main_text(f"<body>{beside}<main>{text}</main>{beside}</body>", {}) == "Head\nOne two three"
    comment = "<div class='comments'><article class='comment'>I agree with all of it</article></div>"
    assert html_text.main_text(f"<body><form><main>{text}{comment}</main>Send or reset</form>{comment}</body>", {}) == "Head\nOne two three"


def test_parts_of_a_line_and_of_an_article_stay():
    def text(body):
        return html_text.main_text(f"<body><main>{body}</main><p>All rights reserved by the owners of this site and all others</p></body>", {})

    assert text("<p>Press the <button>OK</button> key</p>") == "Press the key"
    assert text("<p>So <math><mi>x</mi><mo>=</mo><mn>2</mn></math> holds for all of these</p>") == "So x=2 holds for all of these"
    assert text('<h2 id="header-files">Header files</h2><section class="social-history">One two</section>') == "Header files\nOne two"
    assert text('<p>One of many</p><div class="share-buttons">Tell others</div><h2 class="header">Two three</h2>') == "One of many\nTwo three"


def test_page_text_does_not_depend_on_the_number_of_pages(spark):
    page = "<body><nav>Home</nav><article><h1>Head</h1><p>One two three</p></article><p>All rights reserved by the owners of this site and all others</p></body>"
    scores = [html_text.fit_tag_scores(spark.range(n).select(F.lit(page).alias("html"))) for n in (3, 4000)]
    assert scores[0] == scores[1] and html_text.main_text(page, scores[0]) == "Head\nOne two three"


def test_unclosed_tags_and_quotes_take_linear_time():
    start = time.perf_counter()
    assert html_text.main_text("<a " * 350_000 + '"', {}) == ""
    assert html_text.main_text("<p>One</p>" + "<b class='" * 100_001 + "> two", {}).startswith("One")
    assert time.perf_counter() - start < 5


def test_archives_of_both_versions(spark, tmp_path):
    def http(n: int, payload: str) -> str:
        return f"HTTP/1.1 200 OK\r\nX-N: {n}\r\nContent-Length: {len(payload)}\r\n\r\n{payload}"

    for version, more in ((1, ""), (2, "200 - - 0 x.arc ")):
        about = f"{version} 0 made-up\n"
        text = f"filedesc://x.arc 0.0.0.0 20240101 text/plain {len(about)}\n{about}\n"
        for n, payload in ((10 - version, "same\r\n\r\nWARC/1.0\r\n"), (20 + version, f"own {version}"), (30 + version, "")):
            text += f"http://a.b/c d 1.2.3.4 20240203 text/html {more}{len(http(n, payload))}\n{http(n, payload)}\n"
        (tmp_path / "arc").mkdir(exist_ok=True)
        (tmp_path / "arc" / f"{version}.arc").write_bytes(text.encode())
    web_archives.convert_arc_folder(spark, str(tmp_path / "arc"), str(tmp_path / "warc"), "X-N")
    rows = {int(web_archives.header(r.http_headers.encode(), "X-N")): r for r in web_archives.read_warc_folder(spark, str(tmp_path / "warc")).collect()}
    assert {n: r.record_type for n, r in rows.items()} == {8: "response", 9: "revisit", 21: "response", 22: "response", 31: "response", 32: "revisit"}
    assert rows[9].refers_to == rows[8].id and rows[9].payload_bytes == rows[8].payload_bytes == 18 and rows[8].payload == b"same\r\n\r\nWARC/1.0\r\n"
    assert rows[21].date == "2024-02-03T00:00:00Z" and rows[21].url == "http://a.b/c d"
    web_archives.convert_arc_folder(spark, str(tmp_path / "arc"), str(tmp_path / "short"), "X-N", records_per_file=2)
    assert len([*(tmp_path / "short").glob("*.gz")]) == 6 and web_archives.read_warc_folder(spark, str(tmp_path / "short")).count() == 6
    assert rows[32].payload_digest == web_archives.payload_digest(b"") and hashlib.sha1(b"").hexdigest()


@pytest.mark.parametrize("texts", [[], [None, ""]])
def test_pipeline_of_nothing(spark, tmp_path, texts):
    documents(spark, texts).write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([], "doc_id long, quality int, toxic int").write.parquet(str(tmp_path / "labels.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0


def test_pipeline_on_real_rows_keeps_clashing_columns(spark, tmp_path):
    clean = [prose(i) for i in range(40)]
    texts = [*clean, clean[0], clean[1] + " indeed", "\n".join([prose(90), clean[2].split("\n")[0]]), "a b c " * 50, None, ""]
    names = "n_words kept n_lines removed _id row text_key shares own_id key ids_of".split()
    docs = documents(spark, texts).select("*", *[(F.col("doc_id") * 2).alias(c) for c in names])
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([], "doc_id long, quality int, toxic int").write.parquet(str(tmp_path / "labels.parquet"))
    rows = {r.doc_id: r for r in corpus_pipeline.run(spark, str(tmp_path)).collect()}
    assert all(r[c] == 2 * i for i, r in rows.items() for c in names)
    encoder = bpe.Encoder(*bpe.vocabulary(corpus_pipeline.tokenizer_path()))
    read = {i: encoder.bpe.decode([int.from_bytes(r.ids[k : k + 4], "little") for k in range(0, len(r.ids), 4)]) for i, r in rows.items()}
    # The copies lose their lines and then count as empty; the text that borrows a line keeps its own.
    assert {i: read[i] for i in range(40)} == dict(enumerate(clean)) and read[42] == prose(90)
    assert {i for i in read if i > 39} - {40, 41} == {42} and not any(read.get(i) for i in (40, 41))
    assert all(r.n_chars == len(read[i]) for i, r in rows.items())
