"""Corpus operators against brute force, exact round trips and held-out texts.

All texts, labels and pages here are made up for the tests.
"""

import hashlib
import os
import random
import re
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from riskframe.llm import jaccard_join, partial_matching, queries
from riskframe.llm.components import components
from riskframe.llm.decontamination import find_passages
from riskframe.llm.html_text import extract_text, visible_text
from riskframe.llm.jaccard_join import link_near_duplicates
from riskframe.llm.packing import pack
from riskframe.llm.quality_classifier import score_quality, train_quality
from riskframe.llm.quality_rules import judge, measure, thresholds
from riskframe.llm.sharding import shard
from riskframe.llm.tokens import token_pieces
from riskframe.llm.toxicity import score_toxicity, train_toxicity
from riskframe.llm.warc import normalise_archives, read_records, write_archives
from riskframe.llm.word_baseline import count_words, score_words
from riskframe.session import new_work_dir

ODD_TEXTS = [None, "", "  \n ", "one", "One  one", "two words here", "x" * 5000, "ü ß　é y", "<|endoftext|> it's 3.5%"]
SCHEMA = "doc_id long, text string, score string, n_words string"


def sentences(seed, count, words=40):
    chance = random.Random(seed)
    vocabulary = ["".join(chance.choices("abcdefgh", k=chance.randint(2, 7))) for _ in range(400)]
    return [" ".join(chance.choices(vocabulary, k=chance.randint(words // 2, words))) for _ in range(count)]


def table(spark, texts):
    """Documents with columns whose names clash with outputs."""
    return spark.createDataFrame([(i, t, "kept", "kept") for i, t in enumerate(texts)], SCHEMA)


def test_pieces_hold_the_tokenizer_s_ids(spark):
    from tokenizers import Tokenizer

    folder = os.environ["TOKENIZER_DIR"]
    tokenizer = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    end = "<|endoftext|>"
    texts = ODD_TEXTS + sentences(1, 30, 200) + [end, end + end, f"a{end}b c {end}", f"wide\u3000blank {end}  x", "<|endof", f"text|>{end[:-1]}"]
    found = token_pieces(table(spark, texts), os.path.join(folder, "byte_bpe_50k.tiktoken"), capacity=64).collect()
    for i, text in enumerate(texts):
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 2], "<u4")
        pieces = sorted((p.piece, p.start, p.length, p.ids_crc32) for p in found if p.doc_id == i)
        assert [p[2] for p in pieces[1:]] == [64] * (len(pieces) - 1) and sum(p[2] for p in pieces) == len(ids)
        assert all(zlib.crc32(ids[s : s + n].tobytes()) == crc for _, s, n, crc in pieces)


def test_packing_fills_sequences_without_gaps(spark):
    chance = random.Random(3)
    lengths = [chance.randint(1, 100) for _ in range(900)] + [100] * 20 + [7] * 50
    rows = spark.createDataFrame([(n, "kept") for n in lengths], "length long, offset string")
    found = pack(rows, capacity=100).toPandas()
    assert sorted(found["length"]) == sorted(lengths)
    ordered = found.sort_values(["sequence_id", "offset"])
    ends = ordered.groupby("sequence_id")["length"].cumsum()
    assert (ends - ordered["length"] == ordered["offset"]).all() and ends.max() <= 100
    assert found["sequence_id"].nunique() <= 1.02 * sum(lengths) / 100 + 1
    assert pack(rows.limit(0), capacity=100).count() == 0


@pytest.mark.parametrize("block_windows", [100_000, 7])
def test_passages_match_brute_force(spark, block_windows):
    items = ["The quick, brown fox jumps over the lazy dog and runs far away", "tiny item", "tiny item", None, "!!", "one"]
    long = items[0].upper().replace(" ", "; ")
    texts = [*ODD_TEXTS, f"start {long} end", " ".join(items[0].split()[1:11]), "fox jumps over", "a TINY-item, tiny item", *sentences(5, 20)]
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    found = {r.doc_id: r for r in find_passages(table(spark, texts), benchmark, block_windows=block_windows).collect()}

    def split(text):
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))

    for i, text in enumerate(texts):
        words, hit, ids = split(text), set(), set()
        for item, content in enumerate(items):
            own = split(content)
            for at in range(max(len(own) - 9, 1) if own else 0):
                window = own[at : at + 10]
                for start in range(len(words) - len(window) + 1):
                    if words[start : start + len(window)] == window:
                        hit.update(range(start, start + len(window)))
                        ids.add(str(item))
        spans = {w for s in found[i].hit_words for w in range(s["first"], s["last"])}
        assert (found[i].n_words, spans, found[i].hit_items) == (len(words), hit, sorted(ids))
    assert len(found) == len(texts)


def linked(texts):
    """Number of shingles and component of each text, by comparing all pairs."""
    shingles = []
    for text in texts:
        words = (text or "").lower().replace(" ", "_").replace("　", "_").split()
        shingles.append({tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1))} if words else set())
    root = list(range(len(texts)))
    for _ in range(len(texts)):
        before = list(root)
        for i, a in enumerate(shingles):
            for j in range(i):
                shared = len(a & shingles[j])
                if shared and 100 * shared >= 75 * len(a | shingles[j]):
                    root[i] = root[j] = min(root[i], root[j])
        if root == before:
            break
    return {i: (len(s), root[i]) for i, s in enumerate(shingles)}


@pytest.mark.parametrize(("small_group", "frequent_from"), [(jaccard_join.SMALL_GROUP, jaccard_join.FREQUENT_FROM), (4, 3)])
def test_links_match_brute_force(spark, monkeypatch, small_group, frequent_from):
    monkeypatch.setattr(jaccard_join, "SMALL_GROUP", small_group)
    monkeypatch.setattr(jaccard_join, "FREQUENT_FROM", frequent_from)
    chance = random.Random(11)
    base = [s.split() for s in sentences(7, 12, 120)]
    texts = list(ODD_TEXTS)
    for words in base:
        for _ in range(12):
            copy = list(words)
            for _ in range(chance.randint(0, 4)):
                copy[chance.randrange(len(copy))] = f"new{chance.randint(0, 9)}"
            texts.append(" ".join(copy))
    texts += ["shared boilerplate line of nine words in every text " + s for s in sentences(9, 60, 10)]
    loose = [sentences(15, 1, 160)[0].split()]
    for _ in range(100):
        copy = list(chance.choice(loose))
        for turn in range(chance.randint(1, 6)):
            at = chance.randrange(len(copy))
            copy[at : at + chance.randint(0, 1)] = [f"other{len(loose)}x{turn}"] * chance.randint(0, 1)
        loose.append(copy)
    texts += [" ".join(words) for words in loose]
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in link_near_duplicates(table(spark, texts)).collect()}
    assert found == linked(texts)


def test_near_copies_link_although_another_text_quotes_half_of_them(spark):
    texts = []
    for seed in range(10):
        chance = random.Random(seed)
        common, *own = ([f"w{chance.getrandbits(40)}" for _ in range(n)] for n in (349, 55, 55, 10))
        texts += [" ".join(words) for words in (common + own[0], common + own[1], common[170:] + own[2])]
    expected = linked(texts)
    assert [root for _, root in expected.values()] == [i - (i % 3 == 1) for i in range(30)]
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in link_near_duplicates(table(spark, texts)).collect()} == expected


def test_frequent_tokens_are_those_of_many_different_documents(spark, monkeypatch):
    monkeypatch.setattr(jaccard_join, "FREQUENT_FROM", 5)
    texts = [f"common words that all texts share {i} and own" for i in range(9)] + ["copies of one text count only once here"] * 20
    bits = jaccard_join.frequent_tokens(spark.createDataFrame([(t,) for t in texts], "text string").repartition(4), 5)
    expected = set()
    shared, copied = (next(jaccard_join.token_sets(pa.array([t]), 5)) for t in ("common words that all texts share", texts[-1]))
    for token in shared.tolist():
        expected.add(token % jaccard_join.MAP_BITS)
    assert set(np.flatnonzero(np.unpackbits(bits, bitorder="little")).tolist()) == expected and not jaccard_join._marked(bits, copied).any()


def test_texts_with_the_same_id_are_linked_apart(spark):
    one, other = sentences(21, 2, 60)
    rows = [(1, one), (1, other), (1, other), (2, other), (3, one), (None, one), (4, None)]
    found = link_near_duplicates(spark.createDataFrame([(i, t, t) for i, t in rows], "doc_id long, text string, key string")).collect()
    assert len(found) == len(rows)
    assert {(r.doc_id, r.component_id) for r in found if r.key} == {(1, 1), (2, 1), (3, 1), (None, None)}


def test_columns_of_the_caller_survive(spark):
    names = ["row_number", "words", "times", "logs", "item", "limits", "of_lang", "of_source", "row", "rates"]
    rows = spark.createDataFrame([(i, "a few words", 5, "en", "web", *names) for i in range(3)], ["doc_id", "text", "length", "lang", "source", *names])
    measured = measure(rows)
    for found in (pack(rows, capacity=8), score_words(rows, count_words(rows)), judge(measured, thresholds(measured))):
        assert [tuple(r[n] for n in names) for r in found.collect()] == [tuple(names)] * 3


def test_components_of_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 130)] + [(7, 7), (101, 100)]
    found = dict(components(spark.createDataFrame(links, "a long, b long")).collect())
    assert found == {**dict.fromkeys(range(41), 0), **dict.fromkeys(range(100, 130), 100)}


def test_classifiers_on_held_out_texts(spark):
    clean = sentences(13, 600)
    toxic = [f"{s} nastyword {s[:9]}" for s in sentences(13, 200)]
    junk = [s.upper().replace(" ", "!! ") for s in sentences(13, 200)]
    documents = table(spark, clean + toxic + junk + ODD_TEXTS)
    rows = [(i, int(not 800 <= i < 1000), int(600 <= i < 800)) for i in range(1000)]
    labels = spark.createDataFrame(rows, "doc_id long, quality int, toxic int")
    for train, score, is_one in (
        (train_toxicity, score_toxicity, lambda i: 600 <= i < 800), (train_quality, score_quality, lambda i: i < 800)
    ):
        model = train(documents.filter("doc_id % 2 = 0"), labels.filter("doc_id % 2 = 0"))
        found = {r.doc_id: r.score for r in score(documents, model).collect()}
        right = [(found[i] >= 0.3) == is_one(i) for i in range(1, 1000, 2)]
        assert sum(right) / len(right) > 0.95
        assert len(found) == 1000 + len(ODD_TEXTS) and all(0 <= s <= 1 for s in found.values())


def test_the_pipeline_drops_what_the_query_calls_toxic(spark, monkeypatch):
    folder = new_work_dir(spark, "labels")
    spark.range(1).write.parquet(f"{folder}/labels.parquet")
    monkeypatch.setattr(corpus_pipeline, "train_toxicity", lambda docs, labels: None)
    monkeypatch.setattr(corpus_pipeline, "score_toxicity", lambda docs, model: docs.withColumn("score", docs["text"].cast("double")))
    kept = corpus_pipeline.drop_toxic(spark, table(spark, ["0.1", "0.29", "0.3", "0.49", "0.9"]), folder)
    assert sorted(r.text for r in kept.collect()) == ["0.1", "0.29"]


def test_context_model_is_a_probability_and_learns(spark):
    training, held_out = sentences(17, 300), sentences(17, 330)[300:]
    model = partial_matching.train(table(spark, training))
    levels = partial_matching.build_levels(*model)
    for context in (b"abcde", b"zzzzz", b"\xff\xff\xff ab", b"gh fe"):
        keys = np.uint64(int.from_bytes(context[-5:], "big") << 8) + np.arange(256, dtype=np.uint64)
        assert abs((10 ** partial_matching.log_probabilities(keys, levels)).sum() - 1) < 1e-9
    noise = ["".join(sorted(t)) for t in held_out]
    found = [r.score for r in partial_matching.score(table(spark, held_out + noise + ODD_TEXTS), model).orderBy("doc_id").collect()]
    assert all(a > b for a, b in zip(found[:30], found[30:60], strict=True)) and all(s < 0 for s in found)


def test_a_large_context_model_scores_like_a_small_one(spark, monkeypatch):
    training, texts = table(spark, sentences(17, 60)), table(spark, sentences(17, 80)[50:] + sentences(18, 10) + ODD_TEXTS)

    def scores():
        return [r.score for r in partial_matching.score(texts, partial_matching.train(training)).orderBy("doc_id").collect()]

    expected = scores()
    monkeypatch.setattr(partial_matching, "MOST_NODES", 500)
    monkeypatch.setattr(partial_matching, "BUCKET_KEYS", 20)
    assert scores() == pytest.approx(expected)


def test_word_baseline_matches_its_formula(spark, monkeypatch):
    from riskframe.llm import word_baseline

    monkeypatch.setattr(word_baseline, "MOST_FREQUENT", 200)
    training, texts = ["a b a", "B c", None], ["A b zz", None, "c c"]
    counts, total, kinds = {"a": 2, "b": 2, "c": 1, None: 3}, 8, 4
    found = score_words(table(spark, texts), count_words(table(spark, training))).orderBy("doc_id").collect()
    for row, text in zip(found, texts, strict=True):
        tokens = [*(text or "").lower().split(), None]
        expected = sum(np.log10((counts.get(t, 0) + 0.5) / (total + 0.5 * (kinds + 1))) for t in tokens)
        assert row.base_score == pytest.approx(expected) and row.n_known == sum(t in counts for t in tokens)
        assert (row.n_tokens, row.train_tokens) == (len(tokens), total)


def test_quality_rules(spark):
    texts = [*sentences(19, 150, 80), "a b c a b c d", "same line\nsame line\n\n", "#|# $$ &", *ODD_TEXTS, " ".join(["#$%&"] * 60)]
    rows = [(i, t, "xx", None if i % 2 else "s") for i, t in enumerate(texts)]
    measured = measure(spark.createDataFrame(rows, "doc_id long, text string, lang string, source string"))
    found = judge(measured, thresholds(measured)).orderBy("doc_id").collect()
    counts = [(r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) for r in found]
    assert counts[150:154] == [(7, 7, 0, 0, 6), (4, 16, 0, 1, 0), (3, 6, 6, 0, 0), (0, 0, 0, 0, 0)]
    assert all(r.accepted for r in found[:150]) and not found[-1].accepted and len(found) == len(texts)


def test_shards_fit_their_limit_even_for_repeated_rows(spark):
    sizes = [50] * 2000 + list(range(300)) + [5000, None]
    found = shard(spark.createDataFrame([(n,) for n in sizes], "size long"), "size", 1000).fillna(0).toPandas()
    shards = found.groupby("shard")["size"].agg(["sum", "size"])
    assert len(found) == len(sizes) and found["size"].sum() == sum(filter(None, sizes))
    assert ((shards["sum"] <= 1000) | (shards["size"] == 1)).all()
    labels = sorted(shards.index)
    assert not any(b.startswith(a) for a, b in zip(labels, labels[1:], strict=False))


@pytest.mark.parametrize("limit", [2000, 1 << 20])
def test_shards_hold_whole_documents(spark, monkeypatch, limit):
    monkeypatch.setattr(queries, "SHARD_BYTES", limit)
    texts = sentences(21, 60) + ODD_TEXTS[:4]
    folder = new_work_dir(spark, "documents")
    table(spark, texts).write.parquet(f"{folder}/documents.parquet")
    found = queries.document_shards(spark, folder)
    assert {r.doc_id: r.text for r in spark.read.parquet(*found.inputFiles()).collect()} == dict(enumerate(texts))
    shards = found.toPandas().groupby("shard")["n_bytes"].sum()
    assert shards.max() <= limit and shards.sum() == sum(len((t or "").encode()) for t in texts)


def test_archives_round_trip(spark):
    long = "<p>\r\n\r\nWARC/1.0 é" * 100
    pages = [(1, "http://a/", long), (2, "http://b/\r\nX: y", long), (3, None, None), (4, "http://c/", "short"), (5, "http://d/", "short"), (6, "u", long)]
    folder = new_work_dir(spark, "archives")
    write_archives(spark.createDataFrame(pages, "page_id long, url string, html string"), f"{folder}/monolithic")
    found = {int(r.page_id): r for r in read_records(normalise_archives(spark, f"{folder}/monolithic", folder)).collect()}
    assert {i: r.record_type for i, r in found.items()} == {1: "revisit", 2: "revisit", 3: "response", 4: "response", 5: "response", 6: "response"}
    assert found[1].refers_to == found[2].refers_to == "6" and found[1].payload_digest == found[6].payload_digest
    assert found[1].payload_bytes == len(long.encode()) and bytes(found[6].payload).decode() == long and found[3].payload_bytes == 0


def test_one_copy_of_a_repeated_page_is_the_response(spark):
    long = "<p>text</p>" * 200
    pages = [(1, "a", long), *[(7, "b", long)] * 3, (7, "a", long), (7, None, long), (None, "c", long), *[(9, "d", "short")] * 2]
    folder = new_work_dir(spark, "archives")
    write_archives(spark.createDataFrame(pages, "page_id long, url string, html string"), f"{folder}/monolithic")
    found = read_records(normalise_archives(spark, f"{folder}/monolithic", folder)).collect()
    assert sorted((r.page_id or "", r.url, r.record_type, r.refers_to or "") for r in found) == [
        ("", "c", "revisit", "7"), ("1", "a", "revisit", "7"), ("7", "", "revisit", "7"), ("7", "a", "revisit", "7"),
        ("7", "b", "response", ""), ("7", "b", "revisit", "7"), ("7", "b", "revisit", "7"), *[("9", "d", "response", "")] * 2,
    ]
    assert {(r.payload_bytes, r.payload_digest) for r in found if r.page_id != "9"} == {(len(long), hashlib.sha1(long.encode()).hexdigest())}


def test_visible_text(spark):
    page = (
        "<title>no</title><body>Hi <b>you</b><p>One<p>Two &amp; x<ul><li>a<li>b<ol start=3><li>c</ol></ul><div style='display: none'>no</div>"
        "<table><tr><th>Name<th>Q<tr><td>long name<td>1</table><script>var t='</p>'</script><pre>a\n  b</pre>end"
    )
    assert visible_text(page) == "Hi you\n\nOne\n\nTwo & x\n\n- a\n- b\n  3. c\n\nName       Q\nlong name  1\n\na\n  b\n\nend"
    assert visible_text("<div>" * 5000 + "deep") == "deep"
    pages = spark.createDataFrame([(1, None, "x"), (2, "</td></p><b>a", "x")], "page_id long, html string, text string")
    assert [r.text for r in extract_text(pages).orderBy("page_id").collect()] == ["", "a"]


@pytest.mark.parametrize(
    ("page", "text"),
    [
        ("<html><head><title>T</title><p>Text", "Text"),
        ("<head>\n<meta charset=utf-8><script>no</script>\nText <b>more</b>", "Text more"),
        ("<head><title>T</title><style>no</style></head><body>Text", "Text"),
        ("<div>One <svg/>two</div>three", "One two\nthree"),
        ("<p>One <svg><path d='M0 0'/><text>no</text></svg>two", "One two"),
    ],
)
def test_text_after_an_open_head_or_a_closed_image_is_visible(page, text):
    assert visible_text(page) == text


def test_one_long_cell_does_not_widen_its_column():
    long = "word " * 2_000
    page = "<table>" + "<tr><td>a<td>b</tr>" * 1_000 + f"<tr><td>{long}<td>end</tr></table>"
    text = visible_text(page)
    assert text.splitlines()[0] == "a  b" and long.strip() in text and len(text) < 2 * len(page)


def test_end_tags_without_start_take_constant_time():
    assert visible_text("<i><table><td>" + "<b>" * 60_000 + "</i>" * 60_000 + "x</table>") == "x"


def test_visible_part_of_an_invisible_element():
    page = "<div style='visibility:hidden'>no<p style='visibility: visible'>yes <b>too</b></p><table><td>no</table></div><p style='display:none'><b style='visibility:visible'>no</b>"
    assert visible_text(page) == "yes too"


def test_cells_without_a_row_stand_in_one():
    assert visible_text("<table><td>a<td>b<tr><td>c<td>d</table>") == "a  b\nc  d"
    assert visible_text("<table><tbody><th>a<td><table><td>in<td>ner</table></tbody></table>") == "a  in  ner"


def test_without_labels_nothing_is_toxic(spark):
    docs = table(spark, ODD_TEXTS)
    model = train_toxicity(docs, spark.createDataFrame([], "doc_id long, toxic int"))
    assert score_toxicity(docs, model).filter("score >= 0.3").isEmpty()


def test_rows_known_by_their_place_are_dealt_once(spark):
    path = f"{new_work_dir(spark, 'rows')}/table"
    spark.createDataFrame([(i % 7, "x" * (i % 50)) for i in range(900)], "n long, text string").repartition(3).write.parquet(path)
    rows = spark.read.parquet(path).withColumn("size", F.length("text"))
    dealt = shard(rows, "size", 300, [F.col("_metadata.file_path"), F.col("_metadata.row_index")])
    assert sorted(dealt.drop("shard").collect()) == sorted(rows.collect())
    found = dealt.groupBy("shard").agg(F.sum("size").alias("size")).collect()
    assert max(r["size"] for r in found) <= 300 and len(found) > 20
    names = sorted(r["shard"] for r in found)
    assert not any(b.startswith(a) for a, b in zip(names, names[1:], strict=False))  # no shard lies in another
