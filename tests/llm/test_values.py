"""Results against plain versions, round trips and held-out accuracy."""

import base64
import itertools
import math
import random
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from changeflow.llm import bpe, decontaminate, hmm, language_model, license_scan, quality, rans, sketch_join, token_files
from changeflow.llm import toxicity, url_lists, words
from changeflow.llm.deobfuscate import Restorer, character_counts, restored_words
from changeflow.llm.license_texts import LICENSES
from changeflow.llm.main_text import main_text
from changeflow.sources.tables import read_table

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
WORD = re.compile("[^\x20\x09-\x0d]+")
PLAIN_WORD = re.compile("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+")
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


@pytest.fixture(scope="module")
def texts(spark, small):
    return {r.doc_id: r.text or "" for r in read_table(spark, small, "documents").select("doc_id", "text").collect()}


def test_byte_bpe_equals_the_library(tokenizer_folder):
    path = f"{tokenizer_folder}/byte_bpe_50k.tiktoken"
    with open(path, "rb") as file:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, file)}
    library = tiktoken.Encoding("test", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
    random.seed(1)
    signs = ["'", "s", "t", "re", "ll", " ", "  ", "\n", "é", "字", "1", "!", " ", "the", "A", "🙂", "́", "\x1c", "Ᲊ"]
    made = ["".join(random.choices(signs, k=random.randint(0, 12))) for _ in range(5000)] + ["ab" * 2000, " " * 99]
    encoder, decoder = bpe.Encoder(path), bpe.Decoder(path)
    at = 0
    for block in words.text_blocks(pa.array(made), 4000):
        ids, counts = encoder.encode(block)
        data, offsets, _ = decoder.decode(ids, counts)
        for part, a, b in zip(np.split(ids, np.cumsum(counts)[:-1]), offsets[:-1], offsets[1:], strict=True):
            assert part.tolist() == library.encode_ordinary(made[at])
            assert data[a:b].tobytes().decode() == made[at]
            at += 1
    assert at == len(made)


def test_token_offsets_and_decoding(spark, odd_docs, tokenizer_folder):
    path = f"{tokenizer_folder}/byte_bpe_50k.tiktoken"
    for row in bpe.decode_tokens(bpe.encode_texts(odd_docs, path), path).collect():
        assert bytes(row.decoded) == (row.text or "").encode()
        assert (row.token_ends or [0])[-1] == len((row.text or "").encode())


def test_coder_round_trip():
    rng = np.random.default_rng(3)
    counts = rng.integers(0, 1000, 500) ** 2
    table = rans.Table(counts)
    for sizes in ([1], [255, 256, 257], [rans.SEGMENT, 3, 70_00]):
        parts = [rng.choice(500, size, p=counts / counts.sum()).astype(np.int32) for size in sizes]
        for part, found in zip(parts, rans.decode(rans.encode(parts, table), table), strict=True):
            assert (part == found).all()


def test_token_files_hold_the_library_ids(spark, small, texts, tokenizer_folder):
    library = Tokenizer.from_file(f"{tokenizer_folder}/word_bpe_49k.json")
    library.encode_special_tokens = True
    found = {r.doc_id: r for r in token_files.stored_token_ids(spark, small, tokenizer_folder).collect()}
    start = 0
    for doc_id in sorted(texts):
        ids = np.array([*library.encode(texts[doc_id], add_special_tokens=False).ids, 1], dtype="<u4")
        row = found[doc_id]
        assert (row.start, row.n_tokens, row.ids_crc32) == (start, len(ids), zlib.crc32(ids.tobytes()))
        start += len(ids)


def test_damaged_segment_is_an_error():
    table = rans.Table(np.ones(9))
    coded = rans.encode([np.arange(9)], table)[0]
    row = {"part": 0, "block": 0, "states": coded.states.tobytes(), "words": coded.words.tobytes()}
    row["segments"] = [{"count": 9, "words": len(coded.words), "crc": 1}]
    with pytest.raises(ValueError, match="checksum"):
        token_files.decode_block(row, table)


def test_benchmark_overlap_equals_a_scan(spark, small, texts):
    windows = defaultdict(set)
    for row in read_table(spark, small, "benchmark").collect():
        own = PLAIN_WORD.findall((row.text or "").translate(LOWER))
        size = min(10, len(own))
        for i in range(len(own) - size + 1 if size else 0):
            windows[tuple(own[i : i + size])].add(str(row.item_id))
    for row in decontaminate.benchmark_overlap(spark, small).collect():
        own, hit, items = PLAIN_WORD.findall(texts[row.doc_id].translate(LOWER)), set(), set()
        for size in {len(window) for window in windows}:
            for i in range(len(own) - size + 1):
                if names := windows.get(tuple(own[i : i + size])):
                    hit.update(range(i, i + size))
                    items |= names
        assert (row.n_words, row.n_hit, row.n_items) == (len(own), len(hit), len(items))


def test_passages_are_cut_out(spark):
    item = "alpha beta gamma delta epsilon zeta eta theta iota kappa lambda"
    docs = spark.createDataFrame([(1, f"Été. {item.upper()}! The rest of this text has many more words, and it stays as it is."), (2, item), (3, None)], "doc_id int, text string")
    kept = decontaminate.remove_passages(docs, spark.createDataFrame([(1, item)], "item_id int, text string"))
    assert {r.doc_id: r.text for r in kept.collect()} == {1: "Été. ! The rest of this text has many more words, and it stays as it is.", 3: None}


def test_word_scores_equal_plain_counts_in_any_row_order(spark, small):
    docs = read_table(spark, small, "documents").select("doc_id", "text")
    training = F.col("doc_id") % 3 != 0
    first = {r.doc_id: r for r in language_model.score_texts(docs, training, rounds=4).collect()}
    again = language_model.score_texts(docs.orderBy(F.desc("doc_id")).repartition(3), training, rounds=4)
    tokens = {r.doc_id: [*WORD.findall((r.text or "").translate(LOWER)), None] for r in docs.collect()}
    counts = Counter(token for doc_id, own in tokens.items() if doc_id % 3 for token in own)
    spread = sum(counts.values()) + 0.5 * (len(counts) + 1)
    for row in again.collect():
        own = tokens[row.doc_id]
        base = sum(math.log10((counts[token] + 0.5) / spread) for token in own)
        assert (row.n_tokens, row.n_known) == (len(own), sum(token in counts for token in own))
        assert row.train_tokens == sum(counts.values())
        assert row.base_score == pytest.approx(base, rel=1e-9)
        assert row.score == pytest.approx(first[row.doc_id].score, rel=1e-3)


@pytest.mark.parametrize(("width", "percent"), [(3, 90), (5, 80)])
def test_similar_documents_equal_all_pairs(spark, texts, width, percent):
    random.seed(2)
    made = dict(texts)
    long = [w for t in texts.values() for w in t.split()][:300]
    for i in range(60):  # near copies of one text, some of them linked only through others
        copy = list(long)
        for _ in range(random.randint(0, 12)):
            copy[random.randrange(300)] = f"new{i}"
        made[10_000 + i] = " ".join(copy)
    sets = {}
    for i, text in made.items():
        own = WORD.findall(text.translate(LOWER))
        sets[i] = {tuple(own[j : j + width]) for j in range(max(1, len(own) - width + 1))} if own else set()
    group = {i: i for i in made}
    for a, b in itertools.combinations(sorted(made), 2):
        common = len(sets[a] & sets[b])
        if common and 100 * common >= percent * len(sets[a] | sets[b]) and group[a] != group[b]:
            low, high = sorted((group[a], group[b]))
            group = {i: low if g == high else g for i, g in group.items()}
    docs = spark.createDataFrame(list(made.items()), "doc_id long, text string")
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in sketch_join.similar_documents(docs, width, percent).collect()}
    assert found == {i: (len(sets[i]), group[i]) for i in made}


def test_quality_measures(spark, small, texts):
    for row in quality.document_quality(spark, small).collect():
        text = texts[row.doc_id]
        own, runs = WORD.findall(text), defaultdict(list)
        for i in range(len(own) - 4):
            runs[tuple(own[i : i + 5])].append(i)
        repeated = {i + k for places in runs.values() if len(places) > 1 for i in places for k in range(5)}
        lines = [line for line in text.split("\n") if WORD.search(line)]
        assert row.n_words == len(own) and row.word_chars == sum(map(len, own))
        assert row.n_symbols == len(re.findall(r"[#*$%&|<>]", text)) and row.n_dup_lines == len(lines) - len(set(lines))
        assert row.n_repeat_words == len(repeated)
        assert row.base_failed == (len(own) < 10 or 100 * len(repeated) > 20 * len(own))


def test_common_lines_reject_depleted_documents(spark):
    menu = "home news sport weather travel culture business science health contact"
    rows = [(i, f"{menu}\nstory {i} " + " ".join(f"w{i}x{k}" for k in range(12)), "a") for i in range(30)]
    rows += [(100, f"{menu.upper()}\nmore", "a"), (101, f"{menu}\nmore", "b")]
    judged = quality.judge_documents(spark.createDataFrame(rows, "doc_id int, text string, source string"))
    assert {r.doc_id for r in judged.where("not kept").collect()} == {100}


def test_common_lines_do_not_depend_on_the_size_of_the_host(spark):
    rows = [(i, f"story {i} " + " ".join(f"w{i}x{k}" for k in range(12)) + ("\nall the news of the day" if i < 25 else ""), "a") for i in range(400)]
    docs = spark.createDataFrame(rows, "doc_id int, text string, source string")
    judged = quality.judge_documents(docs).where("n_common_words > 0").collect()
    assert len(judged) == 24 and all(r.n_common_words == 6 and r.text == rows[r.doc_id][1].split("\n")[0] for r in judged)
    kept = {r.doc_id: r.text for r in quality.keep_good(docs).collect()}
    assert len(kept) == 400 and sum("news" in text for text in kept.values()) == 1


def test_one_of_many_near_copies_is_kept(spark):
    body = "\n".join(" ".join(f"word{i}x{k}" for k in range(12)) for i in range(5))
    docs = spark.createDataFrame([(i, f"{body}\ncopy number {i}", "a") for i in range(40)], "doc_id int, text string, source string")
    assert [r.text.count("\n") for r in quality.keep_good(docs).collect()] == [5]


def test_state_model_equals_all_paths():
    rng = np.random.default_rng(0)
    model = hmm.Parameters(rng.dirichlet([1] * 3), rng.dirichlet([1] * 3, 3), rng.dirichlet([1] * 4, 3).T)
    lengths = np.array([3, 1, 4])
    classes = rng.integers(0, 4, 8)
    change, at, logs = np.zeros((3, 3)), 0, []
    for n in lengths:
        total, own = 0.0, np.zeros((3, 3))
        for path in itertools.product(range(3), repeat=int(n)):
            p = model.first[path[0]] * math.prod(model.emit[classes[at + i], s] for i, s in enumerate(path))
            p *= math.prod(model.change[a, b] for a, b in itertools.pairwise(path))
            total += p
            for a, b in itertools.pairwise(path):
                own[a, b] += p
        change += own / total
        logs.append(math.log(total))
        at += n
    assert np.allclose(hmm.log_likelihood(classes, lengths, model), logs)
    assert np.allclose(hmm.expected_counts(classes, lengths, model).change, change)


def test_language_model_beats_word_frequencies(spark, data_root):
    docs = read_table(spark, f"{data_root}/sf0.01", "documents")
    few = language_model.score_texts(docs, F.col("doc_id") % 5 != 1, common_words=2000, own_classes=500).toPandas()
    many = language_model.score_texts(docs, F.col("doc_id") % 5 != 1).toPandas()
    assert np.allclose(few.sort_values("doc_id").base_score, many.sort_values("doc_id").base_score)
    held_out = many[many.doc_id % 5 == 1]
    assert held_out.score.sum() > 0.95 * held_out.base_score.sum()


def test_disguised_words_are_restored(spark, data_root):
    restorer = Restorer(character_counts(read_table(spark, f"{data_root}/sf0.1", "documents")))
    # Insults disguised in all ways that the channel knows.
    disguises = {"w0rthl3ss": "worthless", "i d i o t": "idiot", "mooorooon": "moron", "tr4sh": "trash", "s.c.u.m": "scum"}
    disguises |= {"id107": "idiot", "lloser": "loser", "mmoron": "moron", "mo.ron": "moron", "lo-ser": "loser", "sc um": "scum", "tras4": "trash"}
    for disguised, plain in disguises.items():
        assert restorer.restore(disguised) == plain
        block = next(words.text_blocks(pa.array([f"you are {disguised} today", None, ""])))
        assert restored_words(block.data, block.offsets, restorer).to_pylist() == [plain, "", ""]


def test_toxicity_on_held_out_labels(spark, data_root):
    root = f"{data_root}/sf0.1"
    scored = toxicity.toxicity_scores(spark, root).where("held_out").join(read_table(spark, root, "labels"), "doc_id")
    right = {(r.toxic, r.predicted): r["count"] for r in scored.groupBy("toxic", "predicted").count().collect()}
    assert right[1, 1] > 0.8 * (right[1, 1] + right.get((1, 0), 0)) and right.get((0, 1), 0) < 0.02 * right[0, 0]


def test_main_text():
    page = """<html><head><title>No</title></head><body><header>Site</header><nav><a>Home</a></nav><main><h1>Title</h1>
      <p>First &amp; second,<br>third   line.<p>Hello <a href=x>there</a>, world.</p><div class="comments"><p>I agree.</p></div></main>
      <div id="cookie-notice">We use cookies.</div><form>Name</form><script>var a = "</p>";</script><footer>End</footer>"""
    assert main_text(page) == "Title\nFirst & second, third line.\nHello there, world."
    assert main_text(None) == main_text("<nav>Menu") == ""


def test_paragraphs_that_are_links_stay():
    around = "<p>A long paragraph of the article, with commas, and with an end.</p>"
    link = "<p><a href=x>Read the whole report, which came out today.</a></p>"
    related = "<ul><li><a href=y>Other news</a></li><li><a href=z>More news, with a comma</a></li></ul>"
    assert main_text(f"<article>{around}{link}{around}</article>{related}").split("\n")[1:] == [
        "Read the whole report, which came out today.", "A long paragraph of the article, with commas, and with an end."
    ]


def test_deeply_nested_pages_take_time_in_proportion():
    deep = "<div>" * 100_000 + "Some text, and an end." + "</span>" * 100_000
    assert main_text(deep) == "Some text, and an end."


def test_main_text_of_styled_wrappers():
    body = "<p>The first sentence, which is long enough. The second one follows.</p>"
    for attributes in ('style="overflow:hidden"', 'class="has-sidebar no-comments"', 'id="share-enabled"', 'data-x="class=menu"'):
        assert main_text(f"<body><div {attributes}>{body}</div></body>").startswith("The first")
    for attributes in ("hidden", 'class="wide sidebar"', "id=comments", 'class="share-buttons"'):
        assert main_text(f"<body><div {attributes}>{body}</div></body>") == ""


def test_short_items_within_an_article_are_kept():
    long = "<p>" + "A long sentence, with a comma, and more; then another. " * 40 + "</p>"
    items = [f"i{k}" for k in range(9)]
    listed = "<ul>" + "".join(f"<li>{x}</li>" for x in items) + "</ul>"
    lines = main_text(f"<body><div>{long}{listed}{long}</div></body>").split("\n")
    assert lines[1:-1] == items
    apart = main_text(f"<body><div>{long}</div>{listed}<div>{long}</div></body>").split("\n")
    assert "i4" not in apart


def test_licences_are_found_with_changes(spark):
    changed = LICENSES["MIT"].replace("free of charge", "gratis").replace("sell", "vend")
    text = f"x y {changed} tail {LICENSES['MIT']}"
    found = license_scan.find_licenses(spark.createDataFrame([(text,)], "text string")).first().licenses
    assert [x.name for x in found] == ["MIT", "MIT"] and found[0].coverage < found[1].coverage == 1.0
    assert found[0].first_word == 2


def test_notices_are_told_apart(spark):
    expected = {
        "Released under the BSD License.": "BSD notice",
        "This work is licensed under the GNU General Public License, version 2.": "GPL-2.0 notice",
        "Licensed under the GNU Lesser General Public License, version 2.1.": "LGPL-2.1 title",
        "Licensed under CC BY 4.0.": "CC-BY-4.0 notice",
        "Licensed under CC BY-NC 4.0.": "CC-BY-NC-4.0 notice",
        "Licensed under CC BY 9.0.": None,
    }
    expected |= {f"Some words. {LICENSES[name]}": name for name in ("Apache-2.0", "AGPL-3.0", "GPL-3.0", "BSD-2-Clause", "BSD-3-Clause", "Unlicense")}
    found = license_scan.find_licenses(spark.createDataFrame([(text,) for text in expected], "text string")).collect()
    assert {r.text: [x.name for x in r.licenses] for r in found} == {text: [name] if name else [] for text, name in expected.items()}


def test_captures_meet_the_list_of_their_day(spark):
    day = "timestamp'2026-0{}-01'".format
    lists = [f"('l', 'bad.example', {day(2)}, true)", f"('l', 'bad.example', {day(6)}, false)", f"('p', 'ok.example/x', {day(3)}, true)"]
    entries = spark.sql(f"select * from values {', '.join(lists)} as t(list, pattern, since, listed)")
    urls = [("http://www.bad.example/a", m) for m in (1, 2, 5, 6)] + [("https://ok.example/x/y?q=1", 9), ("https://ok.example/xy", 9), (None, 9)]
    captures = spark.createDataFrame(urls, "url string, month int").selectExpr("*", "make_timestamp(2026, month, 1, 0, 0, 0) as fetched_at")
    blocked = {(r.url, r.month) for r in url_lists.judge_captures(captures, entries).where("blocked").collect()}
    assert blocked == {(urls[1][0], 2), (urls[1][0], 5), (urls[4][0], 9)}
