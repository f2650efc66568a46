"""The corpus operators against brute force, on small texts made up for the tests."""

from __future__ import annotations

import collections
import math
import random
import re
import time
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from adpulse.llm.decontamination import ItemIndex, find_leaks, least_edits
from adpulse.llm.embedding_duplicates import embedding_duplicates
from adpulse.llm.language_id import held_out, identify_languages, learn_languages
from adpulse.llm.line_templates import drop_template_lines
from adpulse.llm.mixing import entropy, mix_sources, tempered, word_count
from adpulse.llm.near_duplicates import SAMPLES, near_duplicates, odd_sketches, similar_sketches
from adpulse.llm.packed_ids import pack, unpack
from adpulse.llm.page_text import extract_page_text, main_text
from adpulse.llm.queries import mixed_sources
from adpulse.llm.repeated_text import drop_repeated_text
from adpulse.llm.suffix_array import suffix_array
from adpulse.llm.token_counts import allocate, count_section_tokens
from adpulse.llm.token_files import read_token_files, write_token_files
from adpulse.llm.tokenizer import TextEncoder, text_encoder, tokenizer_file
from adpulse.llm.wordhash import word_hashes
from adpulse.operators.components import connected_components
from tests.conftest import data_dir

WORDS = [a + b for a in "ba ce di fo gu la me ni po ru".split() for b in "n r st lo ka mi".split()]
ODD = [None, "", " \n\t ", "one", "Zwei Wörter", "ba " * 3000, "日本語 🎈 <|endoftext|> x" * 20]


def texts(n: int, seed: int) -> list[str | None]:
    """Random texts, copies, near copies, and odd ones."""
    r = random.Random(seed)
    out: list[str | None] = [" ".join(r.choices(WORDS, k=r.randrange(5, 120))) for _ in range(n)]
    for i in range(n // 2):
        words = out[r.randrange(n)].split()
        for _ in range(i % 6):
            words[r.randrange(len(words))] = r.choice(WORDS)
        out.append(" ".join(words))
    return out + ODD


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, "x", f"s{i % 3}" if i % 7 else None, i) for i, t in enumerate(texts(60, 1))]
    return spark.createDataFrame(rows, "doc_id long, text string, block string, source string, n long").repartition(3)


def by_id(df, key="doc_id"):
    return {r[key]: r for r in df.collect()}


def test_packed_ids_round_trip():
    r = np.random.default_rng(1)
    for n in (0, 1, 255, 256, 1000):
        for ids in (r.integers(0, 50_000, n), r.integers(0, 2**32, n), np.zeros(n), r.pareto(0.5, n) % 2**32):
            assert (unpack(pack(ids)) == ids.astype("<u4")).all()
    ids = r.integers(0, 2**20, 2000)
    assert (unpack(pack(ids), 2, 4) == ids[512:1024]).all()


def test_token_files_hold_the_ids_of_whole_texts(spark, docs, tmp_path):
    from tokenizers import Tokenizer

    path = tokenizer_file("word_bpe_49k.json")
    write_token_files(docs, f"{tmp_path}/ids", path, 2, chunk_tokens=300)
    found, start, encoder = by_id(read_token_files(spark, f"{tmp_path}/ids")), 0, Tokenizer.from_file(path)
    for row in docs.orderBy("doc_id").collect():
        ids = np.array([*encoder.encode(row["text"] or "", add_special_tokens=False).ids, 2], dtype="<u4")
        got = found.pop(row["doc_id"])
        assert (got["start"], got["n_tokens"], zlib.crc32(got["ids"])) == (start, len(ids), zlib.crc32(ids.tobytes()))
        start += len(ids)
    assert not found


def test_section_tokens_add_up_to_those_of_the_text(spark):
    from tokenizers import Tokenizer

    path = tokenizer_file("byte_bpe_50k.json")
    encoder = Tokenizer.from_file(path)
    rows = list(enumerate([*ODD, "a\n\nb  c\n", "\n", "x\r\ny"]))
    counted = count_section_tokens(spark.createDataFrame(rows, "doc_id long, text string"), path)
    sums = by_id(counted.groupBy("doc_id").agg(F.sum("n_tokens").alias("n"), F.sum("n_chars").alias("chars")))
    assert {i: (r["n"], r["chars"]) for i, r in sums.items()} == {i: (len(encoder.encode(t or "").ids), len(t or "")) for i, t in rows}


def test_random_texts_are_encoded_as_by_the_library():
    from tokenizers import Tokenizer

    r = random.Random(12)
    rare = [chr(c) for c in range(0x20, 0x3000) if chr(c).isprintable()]
    common = [*"abcdefgABC ,.\n\t\u2003\u3000\x85\x1c日本😀éİΣßŉǰς", " ", "\n\n", ". ", ", "]
    texts = ["".join(r.choice(rare if r.random() < 0.3 else common) for _ in range(r.randrange(1, 20))) for _ in range(20_000)]
    texts = [t if i % 5 else t.replace("a", "<|endoftext|>") for i, t in enumerate(texts)] + [f"{c}{mark}" for c in rare for mark in ("", ".", "a,")]
    words, pieces = (Tokenizer.from_file(tokenizer_file(f"{name}.json")) for name in ("word_bpe_49k", "byte_bpe_50k"))
    ids = text_encoder(tokenizer_file("word_bpe_49k.json")).ids(texts)
    assert [t for t, found, code in zip(texts, ids, words.encode_batch(texts, add_special_tokens=False), strict=True) if found.tolist() != code.ids] == []
    spans = text_encoder(tokenizer_file("byte_bpe_50k.json")).spans(texts)
    expected = (code.offsets for code in pieces.encode_batch(texts, add_special_tokens=False))
    assert [t for t, (a, b), offsets in zip(texts, spans, expected, strict=True) if list(zip(a, b, strict=True)) != offsets] == []


def test_forms_of_a_word_are_encoded_once(monkeypatch):
    encoder, met = TextEncoder(tokenizer_file("word_bpe_49k.json")), []
    encode = encoder._encode_words
    monkeypatch.setattr(encoder, "_encode_words", lambda words: met.extend(words) or encode(words))
    forms = [f"{word}{mark}" for word in ("word", "Word", "WORD") for mark in ("", ",", ".", "!", "?", ";", ":")]
    encoder.ids([" ".join([*forms, *map(str, range(1000, 2000))])])
    assert len(met) <= 2 + 6 + 20  # the word and each digit, with and without a space before them, and the marks


def test_frequent_words_stay_known_in_a_small_table(monkeypatch):
    monkeypatch.setattr("adpulse.llm.tokenizer.REMEMBERED_PIECES", 1000)
    encoder, met = TextEncoder(tokenizer_file("word_bpe_49k.json")), []
    encode = encoder._encode_words
    monkeypatch.setattr(encoder, "_encode_words", lambda words: met.extend(words) or encode(words))
    letters = str.maketrans("0123456789", "abcdefghij")
    for i in range(40):
        words = [f"often{i % 2}x{n}" for n in range(100)] + [f"once{i}x{n}" for n in range(200)]
        encoder.ids([" " + " ".join(words).translate(letters)])
    assert sum("often" in str(w) for w in met) == 200


def test_crossing_tokens_go_to_the_section_with_most_characters():
    begins, ends = np.array([0, 2, 5, 8]), np.array([2, 5, 9, 10])
    assert allocate(begins, ends, np.array([4, 7, 10])).tolist() == [0, 0, 1, 2]


def shingles(text, width):
    words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
    return {tuple(words[i : i + width]) for i in range(len(words) - width + 1)} or ({tuple(words)} if words else set())


def components(n, links):
    root = list(range(n))
    for _ in range(n):
        for a, b in links:
            root[a] = root[b] = min(root[a], root[b])
    return root


@pytest.mark.parametrize("size", [18, 60, 75, 120, 400])
def test_leaks_of_any_length_are_found(size):
    r = random.Random(size)
    vocabulary = [f"w{i}" for i in range(5000)]
    items = [r.choices(vocabulary, k=size) for _ in range(60)]
    index = ItemIndex([(i, word_hashes([" ".join(words)])[0]) for i, words in enumerate(items)], 0.8)
    for change in ("insert", "delete", "replace"):
        texts = []
        for words in items:
            own = list(words)
            for place in sorted(r.sample(range(size), size // 5), reverse=True):
                own[place : place + (change != "insert")] = [] if change == "delete" else [r.choice(vocabulary)]
            texts.append(" ".join([*r.choices(vocabulary, k=50), *own, *r.choices(vocabulary, k=50)]))
        found = list(index.leaks(*word_hashes(texts)))
        assert all(doc == item and least_edits(index.coded[item], index.codes(word_hashes([texts[doc]])[0]))[0] == edits for doc, item, _, edits, _ in found)
        assert len({doc for doc, *_ in found}) >= 0.95 * len(items), change


@pytest.mark.parametrize("block_docs", [4096, 4])
def test_near_duplicates_equal_all_pairs(docs, block_docs):
    rows = docs.orderBy("doc_id").collect()
    sets = [shingles(r["text"], 3) for r in rows]
    links = [(i, j) for i, a in enumerate(sets) for j, b in enumerate(sets[:i]) if a and b and 100 * len(a & b) >= 60 * len(a | b)]
    found = by_id(near_duplicates(docs, 3, 60, block_docs))
    assert [(found[i]["n_shingles"], found[i]["component_id"]) for i in range(len(rows))] == list(zip(map(len, sets), components(len(rows), links), strict=True))


def test_sketches_keep_pairs_at_the_threshold():
    r = np.random.default_rng(5)
    a, b = r.integers(0, 2**32, (2, 10_000, SAMPLES), dtype=np.uint32)
    b = np.where(r.random(a.shape) < 0.8, a, b)
    pairs = np.stack([odd_sketches(a), odd_sketches(b)], axis=1)
    assert all(similar_sketches(pair, 0.8)[0, 1] for pair in pairs)


def test_components_of_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(40)] + [(900, i) for i in range(100, 180)] + [(7, 7), (950, 950)]
    found = {r["id"]: r["component_id"] for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {**dict.fromkeys(range(41), 0), **dict.fromkeys([900, *range(100, 180)], 100), 950: 950}


def test_embedding_links_equal_all_pairs(spark):
    r = np.random.default_rng(5)
    vectors = r.normal(size=(40, 16))
    vectors = [*vectors, *(vectors[:30] + r.normal(size=(30, 16)) * np.linspace(0, 0.5, 30)[:, None]), vectors[3] * 2, vectors[3]]
    odd = [None, [], [0.0] * 16, [math.nan, *[1.0] * 15], [math.inf] * 16, [None, *[1.0] * 15], [1.0, 2.0]]
    rows = [(i, v if v is None else list(map(lambda x: x if x is None else float(x), v)), 1) for i, v in enumerate([*vectors, *odd])]
    units = np.array([v / np.linalg.norm(v) for v in vectors])
    linked = units @ units.T >= 0.95
    np.fill_diagonal(linked, False)
    root = components(len(rows), list(zip(*np.nonzero(linked), strict=True)))
    counts = [*linked.sum(axis=1), *[0] * len(odd)]
    for tile in (8192, 16):
        found = by_id(embedding_duplicates(spark.createDataFrame(rows, "vec_id long, embedding array<double>, copies int"), tile_vectors=tile), "vec_id")
        assert [(found[i]["n_links"], found[i]["component_id"]) for i in range(len(rows))] == list(zip(counts, root, strict=True))


def test_embeddings_of_a_rare_length_are_linked_once(spark):
    r = np.random.default_rng(6)
    rows = [(i, r.normal(size=8).tolist()) for i in range(40)] + [(100 + i, [1.0, 2.0, 3.0 + i / 1000]) for i in range(6)]
    found = by_id(embedding_duplicates(spark.createDataFrame(rows, "vec_id long, embedding array<double>"), tile_vectors=8), "vec_id")
    assert [(found[100 + i]["n_links"], found[100 + i]["component_id"]) for i in range(6)] == [(5, 100)] * 6


def test_suffix_array_is_sorted():
    r = random.Random(2)
    for _ in range(500):
        s = [r.randrange(r.choice([1, 2, 5])) for _ in range(r.randrange(30))]
        assert suffix_array(s) == sorted(range(len(s)), key=lambda i: s[i:])


@pytest.mark.parametrize("group_runs", [500, 1])
def test_repeated_bytes_are_removed(docs, group_runs, monkeypatch):
    monkeypatch.setattr("adpulse.llm.repeated_text.GROUP_RUNS", group_runs)
    length, found = 40, by_id(drop_repeated_text(docs, 40))
    raw = {r["doc_id"]: (r["text"] or "").encode() for r in docs.collect()}
    counts: dict[bytes, int] = {}
    for b in raw.values():
        for i in range(len(b) - length + 1):
            counts[b[i : i + length]] = counts.get(b[i : i + length], 0) + 1
    for doc_id, b in raw.items():
        gone = bytearray(len(b))
        for i in range(len(b) - length + 1):
            if counts[b[i : i + length]] > 1:
                gone[i : i + length] = b"x" * length
        spans = len(re.findall(rb"x+", bytes(gone)))
        row = found[doc_id]
        assert (row["kept"], row["n_removed"], row["n_spans"]) == (bytes(x for x, g in zip(b, gone, strict=True) if not g), len(b) - gone.count(0), spans)


def test_leaks_are_found_up_to_a_fifth_of_the_words(spark):
    r = random.Random(4)
    items = [(i, " ".join(r.choices(WORDS, k=20))) for i in range(20)] + [(90, None), (91, ""), (92, "ba ce"), (3, "again " * 9)]
    rows = []
    for i, text in items[:20]:
        words = text.upper().split()
        for k in range(i % 6):
            words[3 * k + 1] = "other"
        rows.append((i, " ".join([*r.choices(WORDS, k=30), *words, *r.choices(WORDS, k=30)]), 5))
    rows += [(100 + i, t, 5) for i, t in enumerate(ODD)] + [(200, " ".join(r.choices(WORDS, k=4000)), 5)]
    found = find_leaks(spark.createDataFrame(rows, "doc_id long, text string, edits int"), spark.createDataFrame(items, "item_id long, text string"))
    assert {(x["doc_id"], x["item_id"], x["edits"]) for x in found.collect()} == {(i, i, i % 6) for i in range(20) if i % 6 <= 4}


def test_languages_are_told_apart(spark):
    r = random.Random(6)
    words = {"aa": "the and with from which there".split(), "bb": "der und mit von welche dort".split(), "cc": "één het van naar welke daar".split()}
    rows = [(" ".join(r.choices(words[lang], k=12)), lang) for lang in sorted(words) for _ in range(30)]
    model = learn_languages(spark.createDataFrame([*rows, (None, "aa"), ("text", None)], "text string, lang string"))
    asked = [(i, " ".join(r.choices(words[lang], k=9)), lang) for i, lang in enumerate(sorted(words) * 5)]
    odd = [(100, None, "aa"), (101, "", "aa"), (102, "123 ²!", "aa"), (103, "Ж", "aa")]
    found = by_id(identify_languages(spark.createDataFrame([*asked, *odd], "doc_id long, text string, lang string"), model))
    assert all(found[i]["lang_pred"] == lang and 0 < found[i]["score"] <= 1 for i, _, lang in asked)
    assert [found[i]["lang_pred"] for i in (100, 101, 102)] == ["und"] * 3
    assert found[103]["lang_pred"] in words


def test_rare_and_many_languages_are_learned(spark):
    r = random.Random(13)
    syllables = [a + b for a in "bcdfghjklmnprstvz" for b in "aeiou"]
    words = {f"l{i:02}": ["".join(r.choices(syllables, k=3)) for _ in range(40)] for i in range(70)}
    sizes = {lang: 200 if lang == "l00" else 8 for lang in words}
    rows = [(" ".join(r.choices(words[lang], k=30)), lang) for lang, n in sizes.items() for _ in range(n)]
    model = learn_languages(spark.createDataFrame(rows, "text string, lang string"), docs_per_language=20)
    held = [(" ".join(r.choices(own, k=20)), lang) for lang, own in words.items() for _ in range(3)]
    right = [lang == found for (_, lang), (found, _) in zip(held, model.predict([t for t, _ in held]), strict=True)]
    assert model.languages[0] == "l00" and sum(right) >= 0.97 * len(held)


def test_held_out_documents_get_their_language(spark):
    docs = spark.read.parquet(data_dir("sf0.01") + "/documents.parquet").where("lang IS NOT NULL")
    found = identify_languages(docs.where(held_out(F.col("doc_id"))), learn_languages(docs.where(~held_out(F.col("doc_id")))))
    assert found.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0] > 0.98


def test_main_text_leaves_out_what_is_no_article():
    page = """<html><head><title>no</title><style>p{}</style></head><body><header>Site</header><nav><ul><li>Menu</ul></nav>
      <div class="cookie-notice">Ok?</div><article><h1>A &amp;amp; B</h1><p>one
      <b>bo</b>ld<br>line<p>two<script>var t="</p>"</script><div id=comments><p>hi</div></article><aside>x</aside><footer>(c)</footer>"""
    assert main_text(page) == "A &amp; B\none bold line\ntwo"


def test_recurring_parts_of_a_site_are_deleted(spark):
    page = "<body><div>Our shop since 1900</div><div>Text {0}</div></body>"
    rows = [(i, "http://a.example/x", page.format(i)) for i in range(12)] + [(20, "http://b.example/", page.format(0)), (21, None, None), (22, "?", "")]
    found = by_id(extract_page_text(spark.createDataFrame(rows, "page_id long, url string, html string")), "page_id")
    assert [found[i]["text"] for i in (0, 11, 20, 21, 22)] == ["Text 0", "Text 11", "Our shop since 1900\nText 0", "", ""]


def test_recurring_boxes_within_articles_are_deleted(spark):
    page = "<article><h1>News {0}</h1><p>Text {0}</p><div class=xyz>Our shop <div>since 1900</div></div><table><tr><td>{1}</table></article>"
    rows = [(i, "http://a.example/x", page.format(i, i)) for i in range(12)]
    rows += [(20 + i, "http://b.example/x", f"<nav>{i}</nav>" + page.format("again", 7)) for i in range(12)]  # one article on many pages
    found = by_id(extract_page_text(spark.createDataFrame(rows, "page_id long, url string, html string")), "page_id")
    assert [found[i]["text"] for i in (0, 11)] == ["News 0\nText 0\n0", "News 11\nText 11\n11"]
    assert found[20]["text"] == found[31]["text"] == "News again\nText again\nOur shop\nsince 1900\n7"


@pytest.mark.parametrize("piece", ["<a ", "<a \"", "<!", "<b>", "</i>", "<b></i>", "<p>", "<a '\""])
def test_long_broken_pages_are_read_in_linear_time(piece):
    start = time.process_time()
    main_text(piece * (1_000_000 // len(piece)))
    assert time.process_time() - start < 20


def test_lines_of_recurring_templates_are_dropped(spark):
    r = random.Random(8)
    names = [w.capitalize() for w in WORDS]
    rows = [(i, f"{' '.join(r.choices(WORDS, k=15))}\nPosted by user {names[i]} at 10:{i} in the news section today\nPage {i} of 9\n", 1) for i in range(20)]
    copies = [(100 + i, "only one text\nin many copies", 1) for i in range(20)]
    odd = [(200 + i, t, 1) for i, t in enumerate(ODD)]
    found = by_id(drop_template_lines(spark.createDataFrame([*rows, *copies, *odd], "doc_id long, text string, line int")))
    for doc_id, text, _ in rows:
        assert found[doc_id]["text"] == text.split("\n")[0] + "\n" and found[doc_id]["n_dropped"] == 2
    assert all(found[i]["text"] == t for i, t, _ in [*copies, *odd])


def test_rare_variants_of_a_recurring_line_are_dropped(spark):
    line = "Read more about the weather in our daily letter"
    rows = [(i, f"{WORDS[i % 9]} {i} own\n{line if i < 30 else line.replace('daily', WORDS[i - 30])}") for i in range(34)]
    found = by_id(drop_template_lines(spark.createDataFrame(rows, "doc_id long, text string")))
    assert [found[i]["text"] for i, _ in rows] == [t.split("\n")[0] for _, t in rows]


def test_templates_that_share_their_leading_words_are_all_dropped(spark):
    r = random.Random(9)
    ends = ["wrote this long report for our local news page", "won first prize at that great summer flower show", "lost two keys near one old bridge last night", "sold some fresh bread from her small corner shop"]
    rows = [(i, f"The man called {r.choice(WORDS)} {ends[i % 4]}") for i in range(60)]
    rows += [(100 + i, f"The man called {' '.join(f'{r.choice(WORDS)}{chr(97 + i % 26)}{chr(97 + i // 26)}' for _ in range(10))}") for i in range(200)]
    found = by_id(drop_template_lines(spark.createDataFrame(rows, "doc_id long, text string")))
    assert [i for i, _ in rows if found[i]["n_dropped"]] == list(range(60))


def test_long_lines_that_are_half_equal_are_kept(spark):
    r = random.Random(10)
    common = r.choices(WORDS, k=400)
    rows = [(i, " ".join(w if k % 2 else f"{r.choice(WORDS)}{chr(97 + i % 26)}{chr(97 + i // 26)}" for k, w in enumerate(common))) for i in range(40)]
    rows = [(i, f"{' '.join(common[:3])} {t}") for i, t in rows]
    rows += [(100 + i, " ".join([*common[:200], WORDS[i], *common[201:]])) for i in range(12)]
    found = by_id(drop_template_lines(spark.createDataFrame(rows, "doc_id long, text string")))
    assert [i for i, _ in rows if found[i]["n_dropped"]] == list(range(100, 112))


def test_lines_with_a_frequent_value_in_one_field_are_dropped(spark):
    sections = "sports news weather travel".split()
    rows = [(i, f"{WORDS[i % 60]} {WORDS[i // 60]}\nPosted by our user {'Anna' if i % 5 == 0 else WORDS[i % 60]} for all readers of {sections[i % 4]}") for i in range(240)]
    found = by_id(drop_template_lines(spark.createDataFrame(rows, "doc_id long, text string")))
    assert [found[i]["text"] for i, _ in rows] == [t.split("\n")[0] for _, t in rows]


def test_a_variant_is_compared_with_every_template_it_may_follow(spark):
    # Made-up lines. Each word of the third kind is also in the first or second one, which are more frequent.
    first, second, third = ("they all said one two three four {} red blue", "they all said {} old new big five six seven", "they all said one two three four five six seven")
    rows = [first.format(f"{w}x") for w in WORDS[:20]] + [second.format(f"{w}x") for w in WORDS[:20]] + [third] * 10
    rows += [third.replace("four", "fore").replace("seven", "even"), third.replace("four", "fore").replace("six seven", "sax even")]
    rows = [(i, f"{WORDS[i % 60]} {i}\n{line}") for i, line in enumerate(rows)]
    found = by_id(drop_template_lines(spark.createDataFrame(rows, "doc_id long, text string")))
    assert [i for i, _ in rows if not found[i]["n_dropped"]] == [51]


def test_template_lines_equal_a_comparison_of_all_pairs(spark):
    r = random.Random(11)
    kinds = [[r.choice("abcd") for _ in range(9)] for _ in range(12)]
    lines = [["x", "y", "z", *(w if r.random() < 0.85 else r.choice("abcdefghijklmnopqrst") for w in r.choice(kinds))] for _ in range(600)]
    counts = collections.Counter((i, w) for line in lines for i, w in enumerate(line))
    fixed = [frozenset((i, w) for i, w in enumerate(line) if counts[i, w] >= 10) for line in lines]
    times = collections.Counter(f for f in fixed if len(f) >= 0.8 * 12)
    templates = [f for f, n in times.items() if n >= 10]
    expected = [i for i, f in enumerate(fixed) if any(len(f & t) >= 0.8 * 12 for t in templates)]
    rows = [(i, f"{WORDS[i % 60]}{WORDS[i // 60]}\n{' '.join(line)}") for i, line in enumerate(lines)]
    found = by_id(drop_template_lines(spark.createDataFrame(rows, "doc_id long, text string")))
    assert 100 < len(expected) < 500 and [i for i, _ in rows if found[i]["n_dropped"]] == expected


def test_sources_are_mixed_to_their_weights(spark):
    rows = [(i, "w " * 10, s, 1) for i, s in enumerate(["big"] * 4000 + ["small"] * 1000 + [None] * 500)] + [(9000, None, "none", 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, weight int").drop("weight")
    mixed = mix_sources(docs, word_count(F.col("text")), max_epochs=2)
    times = {r["source"]: r["n"] / r["ids"] for r in mixed.groupBy("source").agg(F.count("*").alias("n"), F.countDistinct("doc_id").alias("ids")).collect()}
    assert mixed.select("doc_id").distinct().count() == len(rows)
    assert times[None] == pytest.approx(2, abs=0.02) and times["big"] == 1 and 1.2 < times["small"] < 2
    target = entropy(tempered([0.7, 0.2, 0.1], 0.5))
    weights = {r["source"]: r["weight"] for r in mix_sources(docs, word_count(F.col("text")), target_entropy=target).select("source", "weight").distinct().collect()}
    assert entropy(list(weights.values())) == pytest.approx(target, abs=1e-6)


def test_sources_are_mixed_by_their_tokens(spark, tmp_path):
    from tokenizers import Tokenizer

    rows = [(i, t, s) for i, (t, s) in enumerate([("the house " * 40, "plain"), ("extraordinariamente " * 80, "long"), ("日本語" * 50, "unspaced")] * 20)]
    spark.createDataFrame(rows, "doc_id long, text string, source string").write.parquet(str(tmp_path / "documents.parquet"))
    mixed = mixed_sources(spark, str(tmp_path)).where("epoch = 0").select("doc_id", "n_tokens").distinct()
    tokenizer = Tokenizer.from_file(tokenizer_file("word_bpe_49k.json"))
    assert {r["doc_id"]: r["n_tokens"] for r in mixed.collect()} == {i: len(tokenizer.encode(t, add_special_tokens=False).ids) for i, t, _ in rows}


def test_empty_tables(spark):
    none = spark.createDataFrame([], "doc_id long, text string, source string, lang string")
    assert near_duplicates(none).count() == drop_repeated_text(none).count() == drop_template_lines(none).count() == 0
    assert find_leaks(none, spark.createDataFrame([], "item_id long, text string")).count() == 0
    assert identify_languages(none, learn_languages(none)).count() == 0
    assert mix_sources(none, word_count(F.col("text")), max_epochs=2).count() == 0
    assert extract_page_text(spark.createDataFrame([], "page_id long, url string, html string")).count() == 0
    assert embedding_duplicates(spark.createDataFrame([], "vec_id long, embedding array<float>")).count() == 0
