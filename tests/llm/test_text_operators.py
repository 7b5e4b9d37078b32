"""Text operators against brute-force versions, round trips and held-out accuracy, with odd rows.

All texts, urls and conversations here are made up for the tests.
"""

from __future__ import annotations

import random
import re
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from funnelkit.llm import bpe, chat_windows, contamination, grading, main_text, near_copies, repetition, shard_table, token_files, url_filter
from funnelkit.llm.common import read_tokenizer
from funnelkit.llm.shingles import WordHashes

ODD_TEXTS = [None, "", " ", "\n\n", "a", "Hello  <|endoftext|> World \x1c ", "ΑΣ İx café é 12ab!?", "it's DON'T 've\n's 　x\xa0 \t", "word " * 3000]


def made_words(seed: int, n: int, kinds: int = 400) -> str:
    draw = random.Random(seed)
    return " ".join(f"w{draw.randrange(kinds)}x" for _ in range(n))


def with_extra_columns(df):
    """Columns whose names the operators use themselves."""
    return df.select("*", *(F.lit(1).alias(c) for c in ("id", "row", "slot", "shard", "m", "size", "host")))


def docs(spark, texts, ids=None):
    return with_extra_columns(spark.createDataFrame(list(zip(ids or range(len(texts)), texts)), "doc_id long, text string"))


def test_bpe_equals_library_and_decodes(spark):
    from tokenizers import Tokenizer

    definition = read_tokenizer("word_bpe_49k.json")
    library = Tokenizer.from_str(definition)
    df = docs(spark, ODD_TEXTS)
    coded = df.select("doc_id", "text", bpe.encoder(spark, definition)(F.col("text")).alias("ids"))
    for row in coded.withColumn("back", bpe.decoder(spark, definition)(F.col("ids"))).collect():
        want = library.encode(row.text or "", add_special_tokens=False).ids
        assert np.frombuffer(row.ids, "<u4").tolist() == want
        assert row.back == library.decode(want, skip_special_tokens=False)
    both = df.select("doc_id", bpe.round_trip(spark, definition)(F.col("text")).alias("both")).select("doc_id", "both.*")
    assert sorted(both.collect()) == sorted(coded.select("doc_id", "ids", bpe.decoder(spark, definition)(F.col("ids"))).collect())
    assert df.limit(0).select(bpe.encoder(spark, definition)(F.col("text"))).count() == 0


def test_merging_takes_lowest_rank_then_leftmost():
    names = ["a", "b", "c", "bc", "aa", "aab"]
    ranks = {names.index(a) << 32 | names.index(b): i for i, (a, b) in enumerate([("b", "c"), ("a", "a"), ("aa", "b")])}

    def merge(word: str) -> list[str]:
        return [names[i] for i in bpe.merge_parts([names.index(c) for c in word], ranks, [3, 4, 5])]

    assert merge("aaabc") == ["aa", "a", "bc"]
    assert merge("aab") == ["aab"]
    assert merge("") == []


def test_long_words_are_merged_alike():
    from tokenizers import Tokenizer

    definition = read_tokenizer("word_bpe_49k.json")
    library, encoder = Tokenizer.from_str(definition), bpe.WordBpe(definition)
    draw = random.Random(1)
    for word in ("ab" * 20_000, "a" * 9_999, "".join(draw.choices("abcdeinorst", k=50_000)), "é" * 300 + "x" * 300, "".join(draw.choices("the and", k=400))):
        assert np.frombuffer(encoder.encode(word), "<u4").tolist() == library.encode(word, add_special_tokens=False).ids


def test_bpe_equals_library_on_every_common_character():
    from tokenizers import Tokenizer

    definition = read_tokenizer("word_bpe_49k.json")
    library, encoder = Tokenizer.from_str(definition), bpe.WordBpe(definition)
    letters = [chr(i) for i in range(1, 0x600)]
    for text in ("".join(letters), " ".join(letters), "a".join(letters), "'S ".join(letters)):
        assert np.frombuffer(encoder.encode(text), "<u4").tolist() == library.encode(text, add_special_tokens=False).ids


def test_plain_words_have_the_ids_of_the_library():
    from tokenizers import Tokenizer

    definition = read_tokenizer("byte_bpe_50k.json")
    encoder, library = token_files.RunEncoder(definition), Tokenizer.from_str(definition)
    texts = ["One two, two.\nTwo one! I'm it's.\n\n x\n y", " a.b Foo?bar  z.", "ab<|endoftext|>the. the", "Él été, déjà.\nÀ øre! ß×÷ªµº é\n\nÿ"]
    assert encoder.direct
    assert [np.frombuffer(b, "<u4").tolist() for b in encoder.encode(texts)] == [library.encode(t, add_special_tokens=False).ids for t in texts]


def test_runs_have_the_ids_of_the_library_in_any_order(monkeypatch):
    from tokenizers import Tokenizer

    monkeypatch.setattr(token_files, "MEMO_SIZE", 200)
    definition = read_tokenizer("byte_bpe_50k.json")
    encoder, library = token_files.RunEncoder(definition), Tokenizer.from_str(definition)
    # Made-up texts of parts that splitters treat differently, with control characters among them.
    parts = [" ", " ", " ", "\n", "\t", "\0", "\1", "the", "Été", "x", "'s", "'", ",", "$$$", "(", "12", "ΑΣ", "\u3000", "ø", "<|endoftext|>"]
    draw = random.Random(3)
    for _ in range(60):
        texts = ["".join(draw.choices(parts, k=draw.randrange(30))) for _ in range(40)]
        assert [np.frombuffer(b, "<u4").tolist() for b in encoder.encode(texts)] == [library.encode(t, add_special_tokens=False).ids for t in texts]
    assert encoder.encode([]) == [] and encoder.encode([""]) == [b""]


def test_token_files_round_trip(spark, tmp_path):
    from tokenizers import Tokenizer

    definition = read_tokenizer("byte_bpe_50k.json")
    library = Tokenizer.from_str(definition)
    ids = [5, 3, 9, 1, 7, 0, 2, 8, None]
    path = str(tmp_path / "tokens")
    token_files.write_tokens(docs(spark, ODD_TEXTS, ids), path, definition, 2)
    got = token_files.read_tokens(spark, path).orderBy("doc_id").collect()
    at = 0
    for (doc_id, text), row in zip(sorted(zip(ids, ODD_TEXTS), key=lambda x: (x[0] is not None, x[0] or 0)), got, strict=True):
        want = [*library.encode(text or "", add_special_tokens=False).ids, 2]
        assert (row.doc_id, row.start, row.n_tokens) == (doc_id, at, len(want))
        assert np.frombuffer(row.ids, "<u4").tolist() == want
        at += len(want)
    empty = str(tmp_path / "empty")
    token_files.write_tokens(docs(spark, ["x"]).limit(0), empty, definition, 2)
    assert token_files.read_tokens(spark, empty).count() == 0


@pytest.mark.parametrize("ids", [[7], [0, 2**32 - 1], [5] * 9000, list(range(10_000)), [1, 1, 1, 4_000_000_000] * 2000])
def test_blocks_round_trip(ids):
    ids = np.array(ids, dtype="<u4")
    payload = token_files.encode_segment(ids)
    assert (token_files.decode_segment(payload) == ids).all()
    assert (token_files.decode_segment(payload, 3, 5000) == ids[3:5000]).all()


def test_near_copies_equal_brute_force(spark):
    texts = [None, "", "one", "One!", "two words", made_words(1, 6000)]
    for seed in range(12):
        words = made_words(seed, 60 + seed, 4000).split()
        texts.append(" ".join(words))
        for copy in range(12):
            changed = list(words)
            for i in random.Random(copy).sample(range(len(words)), copy % 4):
                changed[i] = f"new{copy}"
            texts.append(" ".join(changed))
    hashes = WordHashes()
    sets = [set(near_copies.shingle_set(t, hashes).tolist()) for t in texts]
    parent = list(range(len(texts)))

    def top(x):
        while parent[x] != x:
            x = parent[x]
        return x

    links = [0] * len(texts)
    for a in range(len(texts)):
        for b in range(a):
            if sets[a] and len(sets[a] & sets[b]) >= 0.8 * len(sets[a] | sets[b]):
                links[a] += 1
                links[b] += 1
                x, y = top(a), top(b)
                parent[max(x, y)] = min(x, y)
    got = {r.doc_id: r for r in near_copies.near_copies(docs(spark, texts)).collect()}
    assert {i: r.class_id for i, r in got.items()} == {i: top(i) for i in range(len(texts))}
    assert [got[i].n_links for i in range(len(texts))] == links
    assert near_copies.near_copies(docs(spark, ["x"]).limit(0)).count() == 0


def test_near_copies_in_small_blocks(spark, monkeypatch):
    """Links between blocks are counted once, like those inside a block."""
    words = made_words(5, 120, 4000).split()
    texts = [" ".join([*words[:i], f"new{i}", *words[i + 1 :]]) for i in range(0, 60, 2)]
    whole = near_copies.near_copies(docs(spark, texts)).collect()
    assert {(r.class_id, r.n_links) for r in whole} == {(0, len(texts) - 1)}
    monkeypatch.setattr(near_copies, "BLOCK_TEXTS", 4)
    assert sorted(near_copies.near_copies(docs(spark, texts)).collect()) == sorted(whole)


def test_pruning_keeps_likely_pairs():
    for n, fewest in near_copies.least_matches():
        assert 0 < fewest < 0.8 * n


def test_contamination_equals_brute_force(spark):
    items = [(1, made_words(1, 25)), (2, "The cat"), (2, made_words(3, 12)), (None, "solo"), (4, None), (5, "..."), (6, made_words(1, 25))]
    inside = made_words(1, 25).upper()
    texts = [None, "", f"before {inside} after {inside}", f"{' '.join(inside.split()[:9])} no", "the CAT, the cat", made_words(3, 12), "so solo"]
    found = contamination.contamination(docs(spark, texts), spark.createDataFrame(items, "item_id long, text string"))

    def words(text):
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))

    windows = defaultdict(set)
    for item, text in items:
        w = words(text)
        for i in range(max(1, len(w) - 9) if w else 0):
            windows[tuple(w[i : i + 10])].add(item)
    for row in found.collect():
        w = words(texts[row.doc_id])
        hits, seen = set(), set()
        for window, names in windows.items():
            for i in range(len(w) - len(window) + 1):
                if tuple(w[i : i + len(window)]) == window:
                    hits.update(range(i, i + len(window)))
                    seen |= names
        assert (row.n_words, row.n_hit, row["items"]) == (len(w), len(hits), sorted(str(x) for x in seen if x is not None))
    nothing = contamination.contamination(docs(spark, texts), spark.createDataFrame([], "item_id long, text string"))
    assert nothing.agg(F.sum("n_hit")).first()[0] == 0


def test_repetition_equals_brute_force():
    for text in [*ODD_TEXTS, made_words(4, 300, 6), made_words(5, 300, 40), "a b\nc d\na b\n \n \nc d e | # x"]:
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        m = dict(zip((c.split()[0] for c in repetition.MEASURES.split(", ")), repetition.measure(text)))
        for size, chars in zip(repetition.MAX_COVERED, m["covered_chars"]):
            places = defaultdict(list)
            for i in range(len(words) - size + 1):
                places[tuple(words[i : i + size])].append(i)
            inside = {j for at in places.values() if len(at) > 1 for i in at for j in range(i, i + size)}
            assert chars == sum(len(words[j]) for j in inside)
            if size == 5:
                assert m["n_repeat_words"] == len(inside)
        lines = [x for x in (text or "").split("\n") if x.strip(" \t\n\v\f\r")]
        assert m["n_dup_lines"] == len(lines) - len(set(lines))
        assert (m["n_words"], m["word_chars"]) == (len(words), sum(map(len, words)))


def test_rules_keep_clean_text(spark):
    texts = [made_words(6, 200, 5000), "same words again and more " * 40, "### $$$ " * 50, None, "short"]
    m = F.col("found")
    rows = docs(spark, texts).withColumn("found", repetition.measures()(F.col("text"))).select("doc_id", repetition.passes(m).alias("kept")).collect()
    assert {r.doc_id for r in rows if r.kept} == {0}


def test_grades_on_held_out_documents(spark, sf_mid):
    texts = spark.read.parquet(f"{sf_mid}/documents.parquet")
    labels = spark.read.parquet(f"{sf_mid}/labels.parquet").where("toxic = 0").select("doc_id", (F.col("quality") + 0).alias("grade"))
    held_out = F.pmod(F.xxhash64("doc_id", F.lit(3)), F.lit(4)) == 0
    model = grading.train(texts, labels.where(~held_out), 1)
    scored = texts.join(labels.where(held_out), "doc_id").select("grade", grading.grader(model, spark)(F.col("text")).alias("g")).collect()
    right = [(r.g.top_probability >= 0.5) == (r.grade == 1) for r in scored]
    assert np.mean(right) > 0.9
    assert len({r.grade for r in scored}) == 2


def test_grading_without_labels_keeps_everything(spark):
    none = spark.createDataFrame([], "doc_id long, grade int")
    model = grading.train(docs(spark, ODD_TEXTS), none, 1)
    rows = docs(spark, ODD_TEXTS).select(grading.grader(model, spark)(F.col("text")).alias("g")).collect()
    assert all(r.g.top_probability >= grading.KEEP_FROM for r in rows)


def test_thresholds_stay_in_order():
    features = [np.array([g, 50 + i % 7], dtype=np.int32) for i, g in enumerate([0, 1, 2, 3] * 30)]
    model = grading.fit(features, np.array([0, 1, 2, 3] * 30), 3)
    assert (np.diff(model.thresholds) > 0).all()
    assert (np.diff([model.weights[g] for g in range(4)]) > 0).all()


def test_main_text(spark):
    frame = "<nav><a>Menu</a></nav><div class='x'>Every page says this</div>"
    pages = [(i, f"https://site.example.org/{i}", f"<body>{frame}<div class='y'><p>Text {i}<p>more {made_words(i, 5)}</div></body>") for i in range(8)]
    marked = "<header>Top</header><article><h1>A &amp; B</h1><p>one\n two<b>!</b><aside>no</aside><br>three<div class='comments'>no</div></article><footer>no</footer>"
    pages += [(90, "https://other.example.org/", marked), (91, None, None), (92, "x", ""), (93, "http://site.example.org", "<" * 500 + "<div>" * 3000 + "deep")]
    got = {r.page_id: r.text for r in main_text.main_text(with_extra_columns(spark.createDataFrame(pages, "page_id long, url string, html string"))).collect()}
    assert {i: got[i] for i in range(8)} == {i: f"Text {i} more {made_words(i, 5)}" for i in range(8)}
    assert got[90] == "A & B one two! three"
    assert got[91] == got[92] == ""
    assert got[93].endswith("deep")


@pytest.mark.parametrize(
    ("html", "text"),
    [
        ("<div class='social-page'><nav>m</nav><article>Text<div class='ad'>no</div></article></div>", "Text"),
        ("<article class='post comment-open'>Text <p class='notice'>no</article>", "Text"),
        ("<main><form><article>Text</article><button>no</button></form></main>", "Text"),
        ("<article>Text<div class='comments'><article>no</article></div></article><aside><article>no</article></aside>", "Text"),
    ],
)
def test_articles_in_parts_with_other_names(html, text):
    assert main_text.read_page(html)[0] == text


def test_main_text_of_a_site_that_mostly_shows_one_text(spark):
    frame = "<div class='top'>Every page says this</div>"
    texts = ["Not found"] * 90 + [f"Text {i} {made_words(i, 5)}" for i in range(10)]
    pages = [(i, "https://site.example.org/", f"<body>{frame}<div class='y'><p>{t}</div></body>") for i, t in enumerate(texts)]
    got = {r.page_id: r.text for r in main_text.main_text(spark.createDataFrame(pages, "page_id long, url string, html string")).collect()}
    assert [got[i] for i in range(100)] == [""] * 90 + texts[90:]


def test_main_text_cuts_the_boxes_of_a_site_out_of_its_articles(spark):
    box = "<div class='x'><p>Read us on your phone</p></div>"
    texts = [f"Text {i} {made_words(i, 9)}" for i in range(20)]
    pages = [(i, "https://a.example.org/", f"<article><h2>News</h2><p>{t}</p>{box}end</article>") for i, t in enumerate(texts)]
    # Copies of one article that differ in their date alone.
    copy = made_words(50, 40)
    pages += [(100 + i, "https://b.example.org/", f"<article><i class='d'>Day {i}</i><div class='y'><p>{copy}</p></div></article>") for i in range(20)]
    got = {r.page_id: r.text for r in main_text.main_text(spark.createDataFrame(pages, "page_id long, url string, html string")).collect()}
    assert [got[i] for i in range(20)] == [f"News {t} end" for t in texts]
    assert [got[100 + i] for i in range(20)] == [f"Day {i} {copy}" for i in range(20)]


def test_chat_windows_round_trip(spark):
    long_turn = "word " * 5000
    turns = [(1, 0, "system", "Be brief."), (1, 1, "user", long_turn), (1, 2, "assistant", "</s>[INST] \\ <|end|> ok [/INST]")]
    turns += [(1, i, "user" if i % 2 else "assistant", made_words(i, 300)) for i in range(3, 40)]
    turns += [(2, 0, None, None), (2, 0, None, None), (2, None, "assistant", ""), (None, 1, "assistant", "alone"), (3, 600, "user", "a"), (3, 5, "assistant", "b")]
    df = with_extra_columns(spark.createDataFrame(turns, "conv_id long, turn long, role string, text string"))
    windows = chat_windows.chat_windows(df)
    rows = windows.withColumn("turns", chat_windows.read_turns(F.col("text"))).orderBy("conv_id", "window").collect()
    read, learnt = defaultdict(list), defaultdict(list)
    for r in rows:
        read[r.conv_id] += [(t.role, t.text) for t in r.turns[r.n_context :]]
        learnt[r.conv_id] += [re.sub(r"\\(.)", r"\1", r.text[s.start : s.start + s.length], flags=re.DOTALL) for s in r.loss_spans]
        if r.conv_id == 1:
            assert (r.turns[0].role, r.turns[0].text) == ("system", "Be brief.")
    want = defaultdict(list)
    for conv, turn, role, text in sorted(turns, key=lambda t: (t[0] or 0, -1 if t[1] is None else t[1])):
        want[conv].append((role or "", text or ""))
    assert read == want
    assert learnt == {c: [t for role, t in ts if role == "assistant"] for c, ts in want.items()}
    assert len([r for r in rows if r.conv_id == 1]) > 3
    assert chat_windows.chat_windows(df.limit(0)).count() == 0


def test_url_verdicts(spark):
    listed = [("net", "/", "block"), ("example.net", "/en/", "allow")]
    urls = ["http://A.example.net/en/1?x", "https://b.net/q", "http://x.org/p#f", "no scheme", None, "http://net", "https://casino.example.org/en/5"]
    pages = with_extra_columns(spark.createDataFrame(list(enumerate(urls)), "page_id long, url string"))
    labelled = [(f"http://{'casino' if i % 3 == 0 else f'good{i % 9}'}.example.org/en/{i}", i % 3 == 0) for i in range(90)]
    rows = url_filter.judge_urls(pages, listed, spark.createDataFrame(labelled, "url string, bad boolean")).orderBy("page_id").collect()
    assert [(r.host, r.path, r.rule, r.verdict) for r in rows] == [
        ("a.example.net", "/en/1", "example.net/en/", "allow"),
        ("b.net", "/q", "net/", "block"),
        ("x.org", "/p", None, "allow"),
        ("", "", None, "allow"),
        ("", "", None, "allow"),
        ("net", "", None, "allow"),
        ("casino.example.org", "/en/5", None, "block"),
    ]
    assert rows[-1].mined_rule == "host=casino"
    assert url_filter.judge_urls(pages.limit(0), listed, spark.createDataFrame(labelled, "url string, bad boolean")).count() == 0
    none = url_filter.judge_urls(pages, listed, spark.createDataFrame([], "url string, bad boolean"))
    assert none.where("mined_rule is not null").count() == 0


def test_rules_of_many_tokens(spark):
    """Only four tokens together tell the bad section; any three of them also occur in good ones."""
    parts = ["a", "b", "c", "d"]
    labelled = [("http://" + ".".join(parts) + f".example/{i}", True) for i in range(20)]
    for gone in parts:
        labelled += [("http://" + ".".join(p for p in parts if p != gone) + f".example/{gone}{i}", False) for i in range(20)]
    # One long path that many urls share must not give every combination of its parts.
    long_path = "/".join(f"part{i}" for i in range(60))
    labelled += [(f"http://long.example/{long_path}/{i}", True) for i in range(50)]
    urls = ["http://a.b.c.d.example/new", "http://a.b.c.example/new", f"http://long.example/{long_path}/x", "http://other.example/part59/", "http://example/" + "x/" * 50_000]
    pages = spark.createDataFrame([(i, u) for i, u in enumerate(urls * 2)], "page_id long, url string")
    found = url_filter.judge_urls(pages, [], spark.createDataFrame(labelled, "url string, bad boolean")).collect()
    assert {r.page_id: r.verdict for r in found} == {i: "allow" if i % 5 in (1, 4) else "block" for i in range(10)}


def test_written_shards_hold_every_row(spark, tmp_path):
    df = docs(spark, ODD_TEXTS).drop("shard")
    shards = [f"s{i}" for i in range(3)]
    shard_table.write_shards(df, str(tmp_path / "some"), "doc_id", shards)
    back = shard_table.read_shards(spark, str(tmp_path / "some"), df.schema)
    placed = shard_table.place(df, "doc_id", shards)
    assert sorted(map(str, back.collect())) == sorted(map(str, placed.drop(placed.columns[-2]).collect()))
    shard_table.write_shards(df.limit(0), str(tmp_path / "none"), "doc_id", shards)
    assert shard_table.read_shards(spark, str(tmp_path / "none"), df.schema).count() == 0


def test_sharding(spark):
    shards = [f"s{i}" for i in range(7)]
    table = shard_table.fill_table(shards, 1009)
    sizes = [table.count(s) for s in shards]
    assert max(sizes) - min(sizes) <= 1
    fewer = shard_table.fill_table(shards[:-1], 1009)
    moved = sum(a != b for a, b in zip(table, fewer) if a != shards[-1])
    assert moved < 0.2 * 1009
    df = docs(spark, ODD_TEXTS, [0, 1, 1, 2, 3, 4, 5, 6, None])
    placed = shard_table.place(df, "doc_id", shards, 1009)
    rows = placed.collect()
    assert len(rows) == len(ODD_TEXTS)
    assert all(r["_shard"] == table[r["_slot"]] for r in rows)
    assert len({r["_shard"] for r in rows if r.doc_id == 1}) == 1
    with pytest.raises(ValueError):
        shard_table.fill_table(["a", "a"])
