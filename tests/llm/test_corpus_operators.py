"""Each corpus operator against a plain-Python version on small rows, odd rows included."""

import base64
import hashlib
import os
import random
import re
import string
import zlib
from collections import Counter

import numpy as np
import pytest
import zstandard
from pyspark.sql import functions as F

from tickforge.llm import lm_scoring, suffix_dedup
from tickforge.llm.decontamination import find_benchmark_passages
from tickforge.llm.html_text import main_text, read_page
from tickforge.llm.jaccard_join import near_duplicate_components
from tickforge.llm.jobs import mixture_by_source
from tickforge.llm.language_id import identify_languages, train_machines
from tickforge.llm.lm_scoring import score_documents
from tickforge.llm.mixing import mix_sources
from tickforge.llm.quality_rules import CompressionBands, measure, quality_measures
from tickforge.llm.sharding import assign_shards
from tickforge.llm.suffix_dedup import deep_shallow_order, remove_repeated_passages
from tickforge.llm.token_files import tokenized

SCHEMA = "doc_id long, text string, lang string, source string, component string, shard long"


def _words(seed, n):
    rng = random.Random(seed)
    return ["".join(rng.choices("abcdefghij", k=rng.randint(2, 7))) for _ in range(n)]


def _corpus(spark):
    """Made-up prose with near copies, exact copies, shared passages, nulls, blanks and a long text."""
    base = _words(1, 120)
    near = base.copy()
    near[60] = "changed"
    far = base[:60] + _words(2, 60)
    texts = [" ".join(base), " ".join(near), " ".join(far), " ".join(base), None, "", " \n ", "two words", "Two Words", " ".join(_words(3, 8000))]
    texts += [" ".join(_words(i, 90)) for i in range(10, 20)] + ["same line\n" * 30]
    rows = [(i, t, "en" if i % 2 else None, f"s{i % 3}", "x", 1) for i, t in enumerate(texts)] + [(3, texts[3], None, None, None, None), (None, "no id here", "en", "s1", None, None)]
    return spark.createDataFrame(rows, SCHEMA)


def _shingles(text):
    words = [w.lower() for w in re.findall(r"[^\x20\x09-\x0D]+", text or "")]
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def test_near_duplicates_match_all_pairs(spark):
    docs = _corpus(spark)
    rows = [(r.doc_id, _shingles(r.text)) for r in docs.collect() if r.doc_id is not None]
    lowest = {i: i for i, _ in rows}
    for _ in rows:
        for i, a in rows:
            for j, b in rows:
                if a and 100 * len(a & b) >= 75 * len(a | b):
                    lowest[i] = lowest[j] = min(lowest[i], lowest[j])
    got = near_duplicate_components(docs).where("doc_id is not null").collect()
    assert sorted(map(tuple, got)) == sorted((i, len(s), lowest[i]) for i, s in rows)
    assert near_duplicate_components(docs.limit(0)).count() == 0


@pytest.mark.parametrize("part", [2, 2_000])
def test_repeated_passages_match_every_window(spark, monkeypatch, part):
    monkeypatch.setattr(suffix_dedup, "PART", part)
    docs = _corpus(spark)
    rows = [(r.doc_id, (r.text or "").encode()) for r in docs.collect()]
    windows = Counter(b[i : i + 400] for _, b in rows for i in range(len(b) - 399))
    expected = []
    for doc_id, raw in rows:
        gone = np.zeros(len(raw), dtype=bool)
        for i in range(len(raw) - 399):
            if windows[raw[i : i + 400]] > 1:
                gone[i : i + 400] = True
        kept = bytes(np.frombuffer(raw, dtype=np.uint8)[~gone])
        spans = int((np.diff(gone, prepend=False) & gone).sum())
        expected.append((str(doc_id), len(raw), int(gone.sum()), spans, hashlib.sha256(kept).hexdigest()))
    got = remove_repeated_passages(docs).drop("kept").withColumn("doc_id", F.coalesce(F.col("doc_id").cast("string"), F.lit("None")))
    assert sorted(map(tuple, got.collect())) == sorted(expected)


def test_deep_shallow_order_sorts():
    rng = random.Random(4)
    texts = [bytes(rng.choices(b"ab", k=rng.randint(0, 60))) for _ in range(300)] + [b"a" * 50] * 3
    texts += [b"common start of many texts " + t for t in texts[:100]]
    assert [texts[i] for i in deep_shallow_order(texts)] == sorted(texts)


def test_shards_are_balanced_and_gapless(spark):
    docs = spark.createDataFrame([(i, " ".join(_words(i % 700, 20 + i % 50)), None, None, None, None) for i in range(900)], SCHEMA)
    got = assign_shards(docs, 4).toPandas()
    sizes = got.groupby("shard")["size"].sum()
    assert len(got) == 900 and sizes.max() < 1.03 * sizes.mean()
    assert all(sorted(g) == list(range(len(g))) for _, g in got.groupby("shard")["slot"])
    assert got.groupby("text_crc32")["shard"].nunique().max() == 1
    assert assign_shards(_corpus(spark), 4).count() == _corpus(spark).count()
    assert assign_shards(docs.limit(0), 4).count() == 0


def test_token_files_give_the_ids_of_whole_texts(spark):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    docs = _corpus(spark).where("doc_id is not null")
    at, expected = 0, []
    for row in sorted(docs.collect(), key=lambda r: r.doc_id):
        ids = tokenizer.encode(row.text or "", add_special_tokens=False).ids + [2]
        expected.append((row.doc_id, at, len(ids), zlib.crc32(np.array(ids, dtype="<u4").tobytes())))
        at += len(ids)
    assert sorted(map(tuple, tokenized(docs).collect())) == expected


def test_words_that_look_like_special_tokens_are_encoded(spark):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    docs = spark.createDataFrame([(1, "<|x"), (2, "<|startoftext|> <|x")], "doc_id long, text string")
    found = {r.doc_id: r.n_tokens for r in tokenized(docs).collect()}
    assert found == {r.doc_id: len(tokenizer.encode(r.text, add_special_tokens=False).ids) + 1 for r in docs.collect()}


def test_leaks_are_found_with_changed_slots_but_not_with_mixed_ones(spark):
    item = "the farmer has 12 apples and gives 12 apples to the teacher who walks 5 km home with all of them today"
    other = item.replace("12", "40").replace("5 km", "9 miles")
    mixed = item.replace("12 apples and", "40 apples and").replace("5 km", "9 miles")
    docs = [(1, "before it " + item + " and after"), (2, other), (3, mixed), (4, "nothing of it"), (5, None), (6, "")]
    found = find_benchmark_passages(
        spark.createDataFrame([(*d, None, None, None, None) for d in docs], SCHEMA),
        spark.createDataFrame([(7, item), (8, None), (9, "")], "item_id long, text string"),
    )
    assert sorted((r.doc_id, r.item_id, r.n_changed > 0) for r in found.collect()) == [(1, 7, False), (2, 7, True)]


def test_leaks_are_found_with_changed_names_at_sentence_starts(spark):
    item = "Anna has 12 apples and buys 5 more. Anna gives 3 apples to Tom. How many apples does Anna have left?"
    other = item.replace("Anna", "Maria").replace("Tom", "Paul").replace("12", "14")
    mixed = other.replace("Maria gives", "Clara gives")
    story = "The old miller sold the flour to many people in town. The young baker made the bread from all of it and then went home to sleep"
    edited = story.replace("The young", "This young")
    docs = [(1, other), (2, "Some text before it. " + other + " More text."), (3, mixed), (4, "He said: " + item), (5, edited)]
    found = find_benchmark_passages(
        spark.createDataFrame([(*d, None, None, None, None) for d in docs], SCHEMA), spark.createDataFrame([(7, item), (8, story)], "item_id long, text string")
    )
    assert sorted((r.doc_id, r.item_id, r.n_changed) for r in found.collect()) == [(1, 7, 3), (2, 7, 3), (4, 7, 0), (5, 8, 0)]


def test_lists_of_values_leak_by_their_values_only(spark):
    numbers = " ".join(str(n * n) for n in range(3, 33))
    story = "the sum of 3 and 4 and 5 is 12 and the sum of 3 and 4 and 5 and 6 is 18 in every school"
    docs = [(1, "Here: " + numbers + ". End"), (2, " ".join(str(n) for n in range(20_000))), (3, story.replace("12", "13")), (4, "the sum of 1 and 1 " * 900)]
    schema = "item_id long, text string"
    items = spark.createDataFrame([(7, numbers), (8, story), (8, "another text with the same id as the story before it")], schema)
    found = find_benchmark_passages(spark.createDataFrame([(*d, None, None, None, None) for d in docs], SCHEMA), items)
    assert sorted((r.doc_id, r.item_id) for r in found.collect()) == [(1, 7), (3, 8)]
    assert find_benchmark_passages(_corpus(spark), items.limit(0)).count() == find_benchmark_passages(_corpus(spark).limit(0), items).count() == 0


def test_mixture_gives_shortages_to_siblings_first(spark):
    rows = [(i, "w " * 10, lang, source, None, None) for i, (lang, source) in enumerate([("en", "a")] * 5 + [("en", "b")] * 100 + [("de", "c")] * 100)]
    docs = spark.createDataFrame(rows, SCHEMA)
    one = F.lit(1.0)
    mixed = mix_sources(docs, {"lang": F.col("lang"), "source": F.col("source")}, [one, one], 1000.0, max_epochs=2)
    used = {r["source"]: r["n"] for r in mixed.groupBy("source").agg(F.sum("mix_tokens").alias("n")).collect()}
    assert used == {"a": 100, "b": 400, "c": 500}
    assert mix_sources(_corpus(spark), {"lang": F.col("lang")}, [one]).select("doc_id").distinct().count() == _corpus(spark).select("doc_id").distinct().count()


def test_mixture_weights_do_not_follow_the_size_of_sources(spark):
    sources = ["hot"] * 60 + [f"s{i % 12}" for i in range(60)] + ["tiny"]
    docs = spark.createDataFrame([(i, "w " * 10, "en", source, None, None) for i, source in enumerate(sources)], SCHEMA)

    def used(mixed):
        words = mixed.groupBy("source", "mix_leaf.mix_collection").agg(F.sum("mix_tokens").alias("n"))
        return {r["source"]: (r["mix_collection"], r["n"]) for r in words.collect()}

    # The hot source is read once, at 600 words, and no other has 600 words in its two epochs.
    small = {f"s{i}": ("", 100) for i in range(12)} | {"tiny": ("", 20)}
    assert used(mixture_by_source(docs)) == {"hot": ("", 600)} | small
    # 480 words for each collection: more than the hot source needs of 960, and 460 for twelve sources beside the tiny one.
    apart = used(mixture_by_source(docs, {"hot": "crawl"}, 960.0))
    assert apart["hot"] == ("crawl", 480) and apart["tiny"] == ("", 20)
    assert all(40 <= apart[f"s{i}"][1] <= 50 for i in range(12))


def test_the_least_budget_reads_every_leaf_once(spark):
    rows = [(i, "w " * 10, lang, source, None, None) for i, (lang, source) in enumerate([("en", "a")] * 30 + [("en", "b")] * 4 + [("de", "c")] * 8 + [("de", "d")] * 2)]
    levels = {"lang": F.col("lang"), "source": F.col("source")}
    mixed = mix_sources(spark.createDataFrame(rows, SCHEMA), levels, [F.lit(1.0)] * 2, max_epochs=4)
    # English needs 300 words for its first source and 160 for four epochs of the second; German gets four epochs of both.
    assert {r["source"]: r["n"] for r in mixed.groupBy("source").agg(F.sum("mix_tokens").alias("n")).collect()} == {"a": 300, "b": 160, "c": 320, "d": 80}


def test_mixture_keeps_columns_with_names_of_its_own_steps(spark):
    names = ["doc_id", "text", "full", "cut", "reads", "mix_place", "row", "tokens", "leaf", "place", "rest", "mix_lang"]
    docs = spark.createDataFrame([(i, "two words", *"abcdefghij") for i in range(3)], names)
    mixed = mix_sources(docs, {"lang": F.col("full")}, [F.lit(1.0)])
    assert mixed.columns == [*names, "mix_tokens", "mix_leaf", "mix_epoch"]
    assert {tuple(r)[2:12] for r in mixed.collect()} == {tuple("abcdefghij")}


def test_page_text_leaves_out_page_parts_and_site_templates(spark):
    page = (
        "<html><head><title>t</title></head><body><header>Top</header><nav>Menu</nav><div class='cookie-notice'>Ok?</div>"
        "<article><h1>Head &amp; shoulders</h1><p>One  <b>bold</b>\nline {n}<p>Page {n}<br>end<div class='x7'><p>Join our club</p></div></article>"
        "<div class='comments'><article>Bad</article></div><aside>Side</aside><script>if (a<b) x('</p>')</script><footer>End</footer></body></html>"
    )
    rows = [(i, f"http://one.example/{i}", page.replace("{n}", str(i)), None) for i in range(12)] + [(98, None, None, None), (99, "bad url", "", None)]
    got = {r.page_id: r.text for r in main_text(spark.createDataFrame(rows, "page_id long, url string, html string, text string")).collect()}
    assert got[3] == "Head & shoulders\n\nOne bold line 3\n\nPage 3 end"
    assert got[98] == got[99] == "" and len(got) == 14
    assert read_page("plain <i>text</i> < 5 <p")[0] == ["plain text < 5 <p"]


def test_blocks_on_some_sections_of_a_large_site_are_left_out(spark):
    page = "<article><p>Story {n}</p><div class='x{k}'><p>Offer {k}</p></div></article>"
    rows = [(i, f"http://large.example/{i}", page.format(n=i, k=i % 5)) for i in range(100)]
    rows += [(100 + i, "http://large.example/few", f"<article><p>Story {100 + i}</p><p>Said on nine pages</p></article>") for i in range(9)]
    got = {r.page_id: r.text for r in main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert got == {i: f"Story {i}" if i < 100 else f"Story {i}\n\nSaid on nine pages" for i in range(109)}


@pytest.mark.parametrize("tag", ["p title='The hidden valley'", "div data-hidden='false'", "div class='text' data-role=\"a 'menu'\"", "p lang=en data-x=id=footer"])
def test_attributes_that_only_look_like_marks_keep_their_text(tag):
    assert read_page(f"<article><{tag}>Text and <a href=/hidden/x>link</a></{tag.split()[0]}></article>")[0] == ["Text and link"]
    assert read_page(f"<article><p>a<{tag} hidden>Text</{tag.split()[0]}></article>")[0] == ["a"]


def test_a_sentence_that_closes_many_articles_stays(spark):
    page = "<article><h1>Story {n}</h1><div><p>It was day {n}.</p><p>To be continued.</p></div><section><p>Read more</p></section></article>"
    rows = [(i, f"http://one.example/{i}", page.format(n=i)) for i in range(20)]
    got = {r.page_id: r.text for r in main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert got == {i: f"Story {i}\n\nIt was day {i}.\n\nTo be continued." for i in range(20)}


def test_languages_are_told_apart_on_held_out_texts(spark):
    letters = {"en": "the of and ing", "de": "der sch ung ein", "fr": "eau les que oi", "es": "cion que los ado"}
    rows = []
    for i in range(160):
        lang = list(letters)[i % 4]
        rows.append((i, " ".join(random.Random(i).choices(letters[lang].split(), k=30)), lang, None, None, None))
    docs = spark.createDataFrame([*rows, (900, None, None, None, None, None), (901, "12 !", "en", None, None, None)], SCHEMA)
    got = {r.doc_id: r for r in identify_languages(docs, docs.where("doc_id < 100")).collect()}
    assert all(got[i].lang_pred == lang for i, _, lang, *_ in rows)
    assert got[900].lang_pred == got[901].lang_pred == "und"


def test_copies_of_one_text_do_not_fill_the_language_sample(spark):
    texts = [(f"{a} {b}", lang) for lang, a, b in [("en", "the", "ing"), ("en", "of", "and"), ("de", "der", "ung"), ("de", "sch", "ein")]]
    copied = spark.createDataFrame([(t, lang) for k, (t, lang) in enumerate(texts) for _ in range(1 + 50 * (k % 2))], "text string, lang string")
    once = spark.createDataFrame(texts, "text string, lang string")
    weights = [train_machines(rows, "text", "lang", 2, {})[0][3] for rows in (copied, once)]
    assert weights[0] == pytest.approx(weights[1], abs=1e-5)


def test_scores_are_lower_for_texts_like_the_target(spark):
    rows = [(i, " ".join(random.Random(i).choices((["alpha", "beta"], ["xx", "yy"])[i % 2], k=50)), None, None, None, None) for i in range(40)]
    docs = spark.createDataFrame([*rows, (99, None, None, None, None, None)], SCHEMA)
    got = {r.doc_id: r.loss_difference for r in score_documents(docs, docs.where("doc_id < 20 and doc_id % 2 = 0")).collect()}
    assert max(got[i] for i in range(20, 40, 2)) < min(got[i] for i in range(21, 40, 2)) and got[99] is None


def test_scores_match_counts_of_all_word_pairs_of_other_texts(spark):
    texts = ["a b a b c", "A b d", "a b a b c", "e " * 30 + "a b", "b\nd e", " ", None, "z"]
    targets = {0, 1}
    docs = spark.createDataFrame([(i, t, None, None, None, None) for i, t in enumerate(texts)], SCHEMA)
    pairs = [[("", *w[:1]), *zip(w, w[1:])] if (w := (t or "").lower().split()) else [] for t in texts]
    vocabulary = len({w for p in pairs for _, w in p})

    def loss(i, side):
        known = Counter(p for j, found in enumerate(pairs) if j != i and (j in targets) == side for p in found)
        bits = []
        for before, word in pairs[i]:
            alone = (sum(n for (_, w), n in known.items() if w == word) + 1) / (known.total() + vocabulary)
            context = sum(n for (b, _), n in known.items() if b == before)
            bits.append(-np.log2(0.9 * known[before, word] / (context + 5) + (1 - 0.9 * context / (context + 5)) * alone))
        return pytest.approx(np.mean(bits)) if bits else None

    for r in score_documents(docs, docs.where("doc_id < 2")).collect():
        assert (r.n_tokens, r.target_loss, r.background_loss) == (len(pairs[r.doc_id]), loss(r.doc_id, True), loss(r.doc_id, False))


def test_scores_do_not_depend_on_chunks_and_texts_are_shuffled_once(spark, monkeypatch):
    texts = [" ".join(random.Random(i).choices("a b c d e f g".split(), k=i)) for i in range(30)]
    docs = spark.createDataFrame([(i, t, None, None, None, None) for i, t in enumerate(texts)], SCHEMA)
    whole = {r.doc_id: r.loss_difference for r in score_documents(docs, docs.where("doc_id % 3 = 0")).collect()}
    monkeypatch.setattr(lm_scoring, "CHUNK", 200)
    found = score_documents(docs, docs.where("doc_id % 3 = 0"))
    assert {r.doc_id: r.loss_difference for r in found.collect()} == pytest.approx(whole)
    final = found._jdf.queryExecution().executedPlan().toString().split("Initial Plan")[0]
    assert "ReusedExchange" in final and final.count("hashpartitioning(chunk") == 3


@pytest.mark.parametrize("text,kept", [(" ".join(_words(5, 200)), True), ("same words again and again here " * 40, False), (None, False), ("few words", False)])
def test_quality_rules(spark, text, kept):
    docs = spark.createDataFrame([(1, text, None, None, None, None)], SCHEMA)
    assert quality_measures(docs).first().quality.kept is kept


def _prose(seed, n):
    """Made-up prose of ``n`` bytes: syllables joined to words, some of them frequent."""
    rng = random.Random(seed)
    syllables = "er th on an re he in ed nd ha at en es of or nt ea ti to it st io le is ou ar as de rt ve ing ion".split()
    words = ["".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(n // 4)]
    return " ".join(rng.choice(["the", "and", "of", word]) for word in words for _ in range(2))[:n]


def _noise(kind, n):
    """Random text made up for the test."""
    rng = random.Random(7)
    if kind == "base64":
        return base64.encodebytes(rng.randbytes(n)).decode()[:n]
    if kind == "hex":
        return " ".join(rng.randbytes(16).hex() for _ in range(n // 33 + 1))[:n]
    return " ".join("".join(rng.choices(string.ascii_lowercase, k=rng.randint(2, 10))) for _ in range(n // 3))[:n]


@pytest.mark.parametrize("kind", ["base64", "hex", "letters"])
def test_random_text_is_rejected_alone_and_inside_a_long_text(kind):
    def in_band(text):
        return measure(text, CompressionBands(), zstandard.ZstdCompressor(level=3))[-1]

    clean = _prose(1, 40_960)
    assert in_band(clean)
    assert not any(in_band(_noise(kind, n)) for n in (4_000, 9_000, 20_000))
    assert kind == "hex" or not in_band(_noise(kind, 1_600))
    assert not in_band(clean[:20_000] + _noise(kind, 6_000) + clean[20_000:])
    assert not in_band(clean[:40_960] + _noise(kind, 3_500))
