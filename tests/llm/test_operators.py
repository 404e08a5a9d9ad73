"""Corpus operators against brute force and exact round trips, on small rows made up for the tests."""

import base64
import glob
import hashlib
import random
import zlib
from collections import Counter
from itertools import combinations

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from lakerecon.llm import components, disclosure, phrase_dedup, quality_rules
from lakerecon.llm.arrays import window_hashes
from lakerecon.llm.decontamination import drop_leaks, find_leaks
from lakerecon.llm.disclosure import KINDS, mark_personal_data, personal_spans, sanitise
from lakerecon.llm.html_text import MARKED_LEAST, extract_text, main_text
from lakerecon.llm.jobs import personal_data
from lakerecon.llm.packing import best_fit, pack_documents
from lakerecon.llm.phrase_dedup import remove_repeated_phrases, repeated_windows, window_anchors
from lakerecon.llm.quality_rules import rate_documents, text_counts
from lakerecon.llm.resampling import kth_largest, resample
from lakerecon.llm.simhash_dedup import drop_near_duplicates, fingerprint, simhash_components
from lakerecon.llm.token_files import read_token_files, token_checksums, write_token_files
from lakerecon.llm.tokens import WordTokenizer, tokenizer_file, word_tokenizer
from lakerecon.llm.warc import read_archives, write_archives
from lakerecon.session import new_work_path, shared_dir

# Columns whose names the operators use themselves.
SCHEMA = "doc_id long, text string, source string, id long, fp string, n_words string, quality string"


def prose(seed: int, n: int) -> str:
    rng = random.Random(seed)
    return " ".join(rng.choice("alpha beta gamma delta river stone cloud light paper house green".split()) + str(rng.randrange(40)) for _ in range(n))


@pytest.fixture(scope="module")
def texts():
    base, shared = prose(1, 120), prose(2, 60)
    return {
        1: base,
        2: base,
        3: base.replace("alpha", "ALPHA", 2),
        4: prose(3, 80) + " " + shared + " " + prose(4, 30),
        5: prose(5, 40) + "\n" + shared,
        6: None,
        7: "",
        8: " \t\n ",
        9: "one two",
        10: "no no no " * 60,
        11: prose(6, 3000),
    }


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(i, t, "hot" if i < 6 else None, 1, "x", None, "y") for i, t in texts.items()]
    return spark.createDataFrame(rows, SCHEMA).repartition(3).cache()


def test_near_duplicates(docs, texts):
    prints = {i: fingerprint((t or "").encode()) for i, t in texts.items()}
    parent = {i: i for i in texts}

    def root(i):
        return i if parent[i] == i else root(parent[i])

    for a, b in combinations(texts, 2):
        if (prints[a] ^ prints[b]).bit_count() <= 3:
            a, b = sorted((root(a), root(b)))
            parent[b] = a
    got = {r.doc_id: (r.fingerprint, r.component_id) for r in simhash_components(docs).collect()}
    assert got == {i: (f"{p:016x}", root(i)) for i, p in prints.items()}
    wide = docs.withColumns({"_id": F.lit(1), "_copy": F.lit(2), "a.b": F.lit(3)})
    kept = drop_near_duplicates(wide.union(wide))
    assert kept.columns == wide.columns
    assert sorted(r.doc_id for r in kept.collect()) == sorted({root(i) for i in texts})
    assert simhash_components(docs.limit(0)).count() == 0


def test_components_of_long_chains(spark, monkeypatch):
    links = spark.createDataFrame([(i, i + 1) for i in range(60)] + [(100, 101), (7, 7), (8, None)], "a long, b long")
    want = {i: 0 for i in range(1, 61)} | {101: 100}
    for limit in (1_000_000, 10):
        monkeypatch.setattr(components, "TASK_LINKS", limit)
        assert dict(components.component_roots(links).collect()) == want


def test_repeated_phrases(docs, texts):
    first, want = set(), {}
    for i, text in sorted(texts.items()):
        words = (text or "").encode().split()
        covered = set()
        for s in range(len(words) - 19):
            window = tuple(words[s : s + 20])
            if window in first:
                covered.update(range(s, s + 20))
            first.add(window)
        kept = b" ".join(w for k, w in enumerate(words) if k not in covered)
        want[i] = (len(words), len(covered), hashlib.sha256(kept).hexdigest())
    got = {r[0]: tuple(r[1:]) for r in remove_repeated_phrases(docs).collect()}
    assert got == want
    assert remove_repeated_phrases(docs.limit(0)).count() == 0


def test_leaks(spark, docs):
    item, other = prose(20, 40), prose(21, 30)
    bench = spark.createDataFrame([(1, item), (2, other), (3, None), (4, "too short")], "item_id long, text string")
    changed = item.split()
    changed[1] = "another"
    extra = [(50, prose(22, 90) + " " + item + " " + prose(23, 50)), (51, " ".join(changed)), (52, " ".join(item.split()[:15]))]
    rows = docs.unionByName(spark.createDataFrame(extra, "doc_id long, text string"), allowMissingColumns=True)
    found = {(r.doc_id, r.item_id): (r.start, r.similarity) for r in find_leaks(rows, bench).collect()}
    assert found.keys() == {(50, 1), (51, 1)}
    assert found[50, 1] == (90, 1.0)
    kept = drop_leaks(rows, bench)
    assert kept.columns == rows.columns and kept.count() == rows.count() - 2
    assert find_leaks(rows, bench.limit(0)).count() == 0


def test_leaks_against_all_windows(spark):
    # Made-up items and texts that all use one phrase.
    phrase, rng = "which of the following is the best answer", random.Random(40)
    items = {k: f"{prose(300 + k, 12 + 3 * k)} {phrase} {prose(330 + k, 10)}".split() for k in range(12)}
    texts = {k: f"{prose(400 + k, 40)} {phrase} {prose(450 + k, 30)}".split() for k in range(40)}
    for k in range(20, 40):
        part = list(items[k % 12])
        for _ in range(k % 4):
            part[rng.randrange(len(part))] = "changed"
        texts[k][50:50] = part

    def similarity(a, b):
        a, b = (Counter(zip(*(w[i:] for i in range(5)))) for w in (a, b))
        return (a & b).total() / (a | b).total()

    want = {
        (d, i)
        for d, text in texts.items()
        for i, item in items.items()
        if max(similarity(text[at : at + len(item)], item) for at in range(len(text) - len(item) + 1)) >= 0.8
    }
    frame = lambda rows, names: spark.createDataFrame([(k, " ".join(w)) for k, w in rows.items()], names)
    leaks = find_leaks(frame(texts, "doc_id long, text string"), frame(items, "item_id long, text string"))
    assert {(r.doc_id, r.item_id) for r in leaks.collect()} == want and len(want) > 5


def test_leaks_in_another_order(spark):
    item = prose(30, 59).split()
    swapped, thirds = item[29:] + item[:29], item[40:] + item[20:40] + item[:20]
    rows = [(k, " ".join([prose(31, 100), *parts, prose(32, 80)])) for k, parts in enumerate((swapped, thirds, item[:29]))]
    bench = spark.createDataFrame([(1, " ".join(item))], "item_id long, text string")
    found = {r.doc_id: (r.start, r.similarity) for r in find_leaks(spark.createDataFrame(rows, "doc_id long, text string"), bench).collect()}
    # Each cut costs four of the item's 55 shingles, and the text has four others there.
    assert found == {0: (100, 51 / 59)}


def test_archives_round_trip(spark):
    pages = [(3, "http://a", "<p>é"), (1, None, "<p>é"), (2, "http://b c", None), (5, "u", ""), (4, "u", "\r\n\r\nWARC/1.1\r\n")]
    path = new_work_path(spark, "test-archives")
    write_archives(spark.createDataFrame(pages, "page_id long, url string, html string"), path)
    got = {r.id: (r.payload_bytes, r.payload_digest, r.record_type, r.refers_to) for r in read_archives(spark, path).collect()}
    digest = lambda s: base64.b32encode(hashlib.sha1(s.encode()).digest()).decode()
    assert got == {
        1: (5, digest("<p>é"), "response", None),
        3: (5, digest("<p>é"), "revisit", 1),
        2: (0, digest(""), "response", None),
        5: (0, digest(""), "revisit", 2),
        4: (14, digest("\r\n\r\nWARC/1.1\r\n"), "response", None),
    }


def test_token_files_round_trip(spark, docs, texts):
    from tokenizers import Tokenizer

    path, vocabulary = new_work_path(spark, "test-tokens"), tokenizer_file("word_bpe_49k.json")
    write_token_files(docs, path, vocabulary)
    got = {r[0]: tuple(r[1:]) for r in token_checksums(read_token_files(spark, path)).collect()}
    tokenizer, start, want = Tokenizer.from_file(vocabulary), 0, {}
    for i, text in sorted(texts.items()):
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        want[i] = (start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes()))
        start += len(ids)
    assert got == want


def test_packing(docs, texts):
    places = pack_documents(docs, tokenizer_file("word_bpe_49k.json"), sequence_tokens=1000).toPandas()
    assert set(places.doc_id) == set(texts)
    assert places.groupby("sequence_id").n_tokens.sum().max() <= 1000
    hot = places[places.doc_id < 6]
    assert not hot.duplicated("sequence_id").any()
    # The tightest bin holds the same source, so the search goes on to the next one.
    assert best_fit([7, 6, 3], ["a", "b", "a"], [1, 2, 3], 10) == [(0, 0), (1, 0), (1, 6)]


def test_personal_data(docs, spark):
    # Made-up personal data.
    text = "x a@b.cd+y@e.fg 10.0.0.256 10.0.0.1 pay 4111 1111 1111 1111 call +1 (301) 555-0346"
    found = [(KINDS[k], text[a:b]) for k, a, b in personal_spans(text)]
    assert found == [("email", "a@b.cd"), ("email", "+y@e.fg"), ("ip", "10.0.0.1"), ("card", "4111 1111 1111 1111"), ("phone", "+1 (301) 555-0346")]
    near = [(k, f"{prose(k, 12)} Zaphod +1 (301) 555-0346 {prose(k + 50, 12)}") for k in range(5)]
    rows = [*near, (90, "Zaphod was here"), (91, None), *((200 + k, prose(200 + k, 20)) for k in range(40))]
    frame = spark.createDataFrame(rows, "doc_id long, text string")
    kinds = {r.doc_id: [s["kind"] for s in r.found] for r in mark_personal_data(frame).collect()}
    assert kinds[0] == [3, 4] and kinds[90] == [4] and kinds[91] == [] and kinds[200] == []
    clean = {r.doc_id: r.text for r in sanitise(frame).collect()}
    assert clean[90] == "[NAME] was here" and clean[91] is None and clean[200] == prose(200, 20)


def test_windows_are_dropped_once_phrases_are_routed(spark):
    stored = lambda: set(glob.glob(f"{shared_dir(spark).removeprefix('file://')}/phrase-windows-*/*.parquet"))
    before, shared = stored(), prose(5, 60)
    rows = [(1, shared), (2, f"{prose(6, 30)} {shared}")]
    found = remove_repeated_phrases(spark.createDataFrame(rows, "doc_id long, text string"))
    assert stored() == before
    assert {r.doc_id: r.n_removed for r in found.collect()} == {1: 0, 2: 60}


def test_only_the_first_of_equal_texts_is_searched(spark, monkeypatch):
    searched = []
    windows = phrase_dedup._window_rows
    monkeypatch.setattr(phrase_dedup, "_window_rows", lambda texts, n: searched.extend(r.id for r in texts.collect()) or windows(texts, n))
    text, part, short = prose(7, 60), prose(8, 30), "one two"
    rows = [(3, text), (1, text), (1, text), (None, text), (2, text), (4, part + " x"), (5, "y " + part), (6, part + " x"), (7, short), (8, short)]
    found = remove_repeated_phrases(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    want = [(1, 0), (1, 0), (2, 60), (3, 60), (4, 0), (5, 30), (6, 31), (7, 0), (8, 0), (None, 0)]
    assert sorted(((r.doc_id, r.n_removed) for r in found), key=str) == want
    assert sorted(searched) == [4, 5]
    assert {r.kept_sha256 for r in found if r.n_removed == r.n_words} == {hashlib.sha256().hexdigest()}


@pytest.mark.parametrize("window", [11, 12, 20, 31])
def test_window_anchors_and_repeats(window):
    hashes = np.random.default_rng(window).integers(0, 1 << 63, 90, np.uint64)
    for words in (hashes, np.concatenate((hashes, hashes[:40]))):
        inner, found = window_hashes(words, 10, seed=2), window_hashes(words, window).tolist()
        assert window_anchors(words, window).tolist() == [min(inner[k : k + window - 9]) for k in range(len(found))]
        assert repeated_windows(words, window).tolist() == [h in found[:k] for k, h in enumerate(found)]


def test_term_rows_come_in_bounded_frames():
    rows = ((k, "term") for k in range(120_000))
    frames = list(disclosure._frames(rows, ["_key", "term"]))
    assert max(map(len, frames)) <= disclosure.FRAME_ROWS
    assert [k for frame in frames for k in frame["_key"]] == list(range(120_000))


def test_personal_data_counts(spark, tmp_path):
    # Made-up personal data: three addresses, one IP address and two phone numbers in one text, a card number in another.
    texts = ["a@b.cd e@f.gh i@j.kl 10.0.0.1 +1 (301) 555-0346 +1 (301) 555-0347", "pay 4111 1111 1111 1111", None]
    spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    rows = {r.doc_id: (r.n_email, r.n_ip, r.n_card, r.n_phone) for r in personal_data(spark, str(tmp_path)).collect()}
    assert rows == {0: (3, 1, 0, 2), 1: (0, 0, 1, 0), 2: (0, 0, 0, 0)}


def formatted_plan(frame) -> list[str]:
    """The description of each step of the plan."""
    mode = frame.sparkSession._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted")
    return frame._jdf.queryExecution().explainString(mode).split("\n\n")


def test_texts_stay_where_they_are(spark):
    # Made-up personal data: a name beside the same phone number.
    rows = [*((k, f"{prose(k, 12)} Zaphod +1 (301) 555-0346 {prose(k + 50, 12)}") for k in range(5)), *((200 + k, prose(200 + k, 20)) for k in range(40))]
    frame = spark.createDataFrame(rows, "doc_id long, text string")
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        found = mark_personal_data(frame)
        moved = [step for step in formatted_plan(found) if step.lstrip().startswith("(") and ") Exchange" in step.split("\n")[0]]
        assert moved and not any("text#" in step for step in moved)
        assert {r.doc_id: len(r.found) for r in found.collect()} == {k: 2 if k < 5 else 0 for k, _ in rows}
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    # One Python worker per task cleans the texts, with revealing terms and without.
    for texts in (frame, frame.where("doc_id >= 200")):
        assert sum(") ArrowEvalPython" in step.strip().split("\n")[0] for step in formatted_plan(sanitise(texts))) == 1


def test_term_filter_passes_all_terms(spark):
    terms = [f"wört{k}" for k in range(3000)]
    may_be = disclosure.term_filter(spark.createDataFrame([(t,) for t in terms], "term string"))
    assert all(map(may_be, terms)) and sum(may_be(f"other{k}") for k in range(3000)) < 30


def test_terms_with_thin_evidence(spark):
    # Made-up personal data: a name in two texts, some words away from the same address, and a rare word in one.
    near = [(k, f"{prose(k, 30)} Zaphod {prose(k + 20, 8)} z.b@example.org {prose(k + 40, 30)}") for k in range(2)]
    rows = [*near, (2, f"{prose(60, 20)} Magrathea q@example.org {prose(61, 20)}"), *((100 + k, prose(100 + k, 40)) for k in range(200))]
    clean = {r.doc_id: r.text for r in sanitise(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert clean == {k: t.replace("Zaphod", "[NAME]").replace("z.b@example.org", "[EMAIL]").replace("q@example.org", "[EMAIL]") for k, t in rows}


def test_quality_rules(docs, texts):
    rated = {r.doc_id: r for r in rate_documents(docs).collect()}
    assert len(rated) == len(texts)
    assert rated[11].quality.kept and not rated[9].quality.kept and rated[10].quality.base_failed
    assert text_counts(b"a b\na b\n#\xc3\xa9")[:5] == (5, 6, 1, 1, 0)
    assert text_counts(b"a b c d e f a b c d e")[4] == 10


def test_counting_forgets_learned_words():
    tokenizer = word_tokenizer(tokenizer_file("word_bpe_49k.json"))
    before = tokenizer.encode([b"some words", b"more words"])
    assert len(tokenizer.codes) == 3
    quality_rules._counts.func(pd.Series([b"a text"]))
    assert len(tokenizer.codes) == 0
    again = tokenizer.encode([b"some words", b"more words"])
    assert all((a == b).all() for a, b in zip(before, again))


def test_words_are_learned_once_whatever_mark_follows():
    from tokenizers import Tokenizer

    path = tokenizer_file("word_bpe_49k.json")
    tokenizer, plain = WordTokenizer(path), Tokenizer.from_file(path)
    assert tokenizer.encode([b"River, stone. RIVER. stone, river stone"])[1].tolist() == [10]
    assert len(tokenizer.codes) == 4
    texts = ["", " \n", " it's, don't,'tis a.b!! x\u2026, ", "caf\u00e9, e\u0301. 1,000 a_1", "A,<|endoftext|>b, C", "<|EndOfText|>, a", "a\u00a0b, c<\u0338"]
    ids, sizes = tokenizer.encode([t.encode() for t in texts])
    want = [plain.encode(t, add_special_tokens=False).ids for t in texts]
    assert sizes.tolist() == [len(w) for w in want] and ids.tolist() == sum(want, [])


def test_marks_stay_with_words_where_the_tokenizer_keeps_them(tmp_path):
    from tokenizers import Tokenizer, models, pre_tokenizers

    plain = Tokenizer(models.WordLevel({"?": 0, "a": 1, "a,": 2, ",": 3}, unk_token="?"))
    plain.pre_tokenizer = pre_tokenizers.WhitespaceSplit()
    plain.save(str(tmp_path / "words.json"))
    assert WordTokenizer(str(tmp_path / "words.json")).encode([b"a, a , A"])[0].tolist() == [2, 1, 3, 0]


def test_few_words_late_in_a_text(spark):
    # Made-up junk after a normal beginning: few words, in an order that seldom repeats.
    rng = random.Random(9)
    junk = " ".join(rng.choice([f"w{k}" for k in range(20)]) for _ in range(1500))
    rows = [(k, prose(k, 1200)) for k in range(40)] + [(100, prose(100, 1000) + " " + junk), (101, junk + " " + prose(101, 1000))]
    kept = {r.doc_id: r.quality.kept for r in rate_documents(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert kept == {k: k < 100 for k in kept}


def test_votes_are_weighed(spark):
    # Made-up texts: long words alone, and a word that is no insult here, are outvoted; two rules that agree are not.
    long_words = " ".join(w * 2 + w[::-1] for w in prose(70, 300).split())
    animals = prose(71, 400) + " rat " + prose(72, 200) + " pig " + prose(73, 900)
    shouted = " ".join(w.upper() for w in prose(74, 300).replace("0", "").split())
    rows = [(k, prose(k, 300)) for k in range(60)] + [(100, long_words), (101, animals), (102, shouted)]
    frame = spark.createDataFrame(rows, "doc_id long, `the.text` string")
    rated = rate_documents(frame, "`the.text`")
    assert rated.columns == ["doc_id", "the.text", "quality"]
    assert {r.doc_id for r in rated.collect() if not r.quality.kept} == {102}
    assert rate_documents(frame.limit(0), "`the.text`").count() == 0


def test_quality_rules_on_labels(spark, data_dir):
    root = f"{data_dir}/sf0.01"
    rated = rate_documents(spark.read.parquet(f"{root}/documents.parquet"))
    both = rated.join(spark.read.parquet(f"{root}/labels.parquet").withColumnRenamed("quality", "label"), "doc_id")
    share = {r.label: r.kept for r in both.where("toxic = 0").groupBy("label").agg(F.avg(F.col("quality.kept").cast("int")).alias("kept")).collect()}
    assert share[1] > 0.95 and share[0] < 0.1


def test_kth_largest(spark):
    keys = spark.range(1000).select((F.col("id") * 7919 - 3_000_000).alias("key"))
    assert kth_largest(keys, 10) == 990 * 7919 - 3_000_000


@pytest.fixture(scope="module")
def held_out(spark, data_dir):
    """The draw for labelled documents of which none is in the target model."""
    root = f"{data_dir}/sf0.01"
    labels = spark.read.parquet(f"{root}/labels.parquet")
    good = labels.where("quality = 1 and toxic = 0 and doc_id % 2 = 0").select("doc_id")
    drawn = resample(spark.read.parquet(f"{root}/documents.parquet"), good, 0.75)
    return drawn.join(labels.where("doc_id % 2 = 1"), "doc_id").toPandas()


def test_resampling_leaves_out_junk(held_out):
    assert held_out[held_out.quality == 0].kept.mean() < 0.2


@pytest.mark.xfail(reason="with some 150 good documents to learn from, 84 % of clean held-out documents are kept")
def test_resampling_keeps_clean_text(held_out):
    assert held_out[(held_out.quality == 1) & (held_out.toxic == 0)].kept.mean() > 0.85


def test_page_text(spark):
    page = "<nav>Menu</nav><article><h1>A &amp; B</h1><p>Some  text,\nlong enough.<p>More<br>text</article><div class=comments><p>Nice</div>"
    assert main_text(page) == "A & B\nSome text, long enough.\nMore text"
    rows = spark.createDataFrame([(1, None, page, "x"), (2, "u", None, "x")], "page_id long, url string, html string, text string")
    assert {r.page_id: r.n_chars for r in extract_text(rows).collect()} == {1: len(main_text(page)), 2: 0}


def test_page_text_beside_the_longest_part():
    long = "".join(f"<p>{prose(k, 40)}</p>" for k in range(20))
    menu = "<ul><li><a href=a>One</a><li><a href=b>Two</a></ul>"
    page = f"<body><h1>Title</h1>{menu}<div><h2>Part</h2><p>Lead</p><div>{long}</div><div><p>Short section</div></div>"
    assert main_text(page).split("\n") == ["Title", "Part", "Lead", *(prose(k, 40) for k in range(20)), "Short section"]


LONG = [prose(k, 40) for k in range(200, 212)]
PARAGRAPHS = "".join(f"<p>{p}</p>" for p in LONG)


@pytest.mark.parametrize(
    "page, first",
    [
        (f"<body><div class='no-sidebar'><h1>Title</h1>{PARAGRAPHS}</div>", ["Title"]),
        (f"<div class='content has-sidebar share'><h1>Title</h1>{PARAGRAPHS}</div>", ["Title"]),
        (f"<div class='page'><div class='elementor-widget'><h1>Title</h1></div><div class='elementor-widget'>{PARAGRAPHS}</div></div>", ["Title"]),
        (f"<article><header class='entry-header'><h1>Title</h1></header>{PARAGRAPHS}</article>", ["Title"]),
        (f"<div id=top class=header><p>Our site</p></div><div><header><h1>Title</h1></header>{PARAGRAPHS}</div>", ["Title"]),
        (f"<body><header><h1>Our site</h1></header>{PARAGRAPHS}", []),
        (f"<article data-title='The hidden valley' data-x='class=menu'>{PARAGRAPHS}</article>", []),
        (f"<article hidden><p>Not shown</article><article>{PARAGRAPHS}</article>", []),
        (f"<div><div class=widget>Buy</div>{PARAGRAPHS}</div><div class='post-comments'>{PARAGRAPHS * 3}</div>", []),
    ],
)
def test_page_text_weighs_class_names(page, first):
    assert main_text(page).split("\n") == first + LONG


def test_pages_without_an_article():
    for page in ("", "<p> </p>", "<div class=ad>Buy this, now</div>", "<nav>Menu</nav>"):
        assert main_text(page) == ""
    assert main_text("<div>" * 5000 + "deep") == "deep"


def test_scores_choose_the_article(monkeypatch):
    page = f"<div class=ad><p>Buy this</p></div><article>{PARAGRAPHS}</article>"
    assert main_text(page).split("\n") == LONG
    monkeypatch.setattr("lakerecon.llm.html_text.Node.score", lambda node: MARKED_LEAST)
    assert "Buy this" in main_text(page)
