"""Spelling variants, nearest vectors and aligned tokens against brute force. All rows are made up."""

import hashlib
import os
import random
from collections import Counter

import numpy as np
import pytest

from riskframe.llm import posting_lists, token_alignment
from riskframe.llm.posting_lists import fit_centroids, near_lists, nearest_vectors
from riskframe.llm.spelling import spelling_forms, words_in
from riskframe.llm.token_alignment import PieceEncoder, align_tokens, merge_runs


def one_edit(a, b):
    if a == b or abs(len(a) - len(b)) > 1:
        return False
    start = next((i for i, (x, y) in enumerate(zip(a, b, strict=False)) if x != y), min(len(a), len(b)))
    return a[start + (len(a) >= len(b)) :] == b[start + (len(b) >= len(a)) :]


def expected_forms(counts):
    near = {w: [v for v in counts if one_edit(w, v)] for w in counts}
    form = {}
    for word, others in near.items():
        best = min(others, key=lambda v: (-counts[v], v), default=None)
        if best and counts[best] >= 5 * counts[word]:
            form[word] = best
    rows = set()
    for word, n in counts.items():
        root = word
        while root in form:
            root = form[root]
        rows.add((word, form.get(word), root, n, len(near[word]), counts.get(form.get(word))))
    return rows


def test_spelling_forms_equal_brute_force(spark):
    chance = random.Random(3)
    counts = {}
    for _ in range(60):  # repeated letters and shared beginnings make grams tie
        word = "".join(chance.choices("abé", k=chance.randint(6, 9)))
        counts[word] = chance.choice((5, 6, 30, 200))
        for _ in range(4):
            at = chance.randrange(len(word))
            other = word[:at] + chance.choice(("", "a", "ab", "é")) + word[at + 1 :]
            if len(other) >= 6:
                counts.setdefault(other, chance.choice((5, 25, 150)))
    rows = [(w,) for w, n in counts.items() for _ in range(n)] + [(None,), ("short",), ("seldom",)] + [("short",)] * 9
    assert {tuple(r) for r in spelling_forms(spark.createDataFrame(rows, "word string")).collect()} == expected_forms(counts)


def test_spelling_forms_of_no_words(spark):
    assert spelling_forms(spark.createDataFrame([], "word string")).collect() == []


def test_words_are_runs_of_latin_letters(spark):
    texts = spark.createDataFrame([(1, "Ärger's ÉTÉ x2y", "n"), (2, None, "n"), (3, "", "n")], "doc_id long, text string, word string")
    assert [tuple(r) for r in words_in(texts, "doc_id").collect()] == [(1, w) for w in ("Ärger", "s", "ÉtÉ", "x", "y")]


@pytest.fixture
def many_lists(monkeypatch):
    monkeypatch.setattr(posting_lists, "LIST_ROWS", 20)
    monkeypatch.setattr(posting_lists, "PART_ROWS", 30)


def test_nearest_vectors_are_mostly_found_and_exactly_scored(spark, many_lists):
    numbers = np.random.default_rng(5)
    centres = numbers.normal(size=(12, 16))
    vectors = centres[numbers.integers(0, 12, 900)] + 0.4 * numbers.normal(size=(900, 16))
    vectors[100:400] = vectors[0]  # a third are copies
    odd = [(2000, None, "x"), (2100, [], "x"), (2200, [0.0] * 16, "x"), (2300, [1.0, None] * 8, "x"), (2400, [float("nan")] * 16, "x"),
           (2500, [float("inf")] * 16, "x"), (2600, [1.0, 2.0], "x"), (None, [1.0] * 16, "x"), (5, vectors[5].tolist(), "again")]
    rows = spark.createDataFrame([(i, v.tolist(), "x") for i, v in enumerate(vectors)] + odd, "vec_id long, embedding array<double>, rank string")
    found = {}
    for query, rank, other, score in nearest_vectors(rows, rows.filter("vec_id % 20 = 0")).collect():
        found.setdefault(query, {})[rank] = (score, other)
    assert set(found) == set(range(0, 900, 20))
    hits = 0
    for query, ranked in found.items():
        away = np.sqrt(((vectors - vectors[query]) ** 2).sum(1))
        true = sorted((d, i) for i, d in enumerate(away) if i != query)[:10]
        answers = [ranked[rank] for rank in range(1, 11)]
        assert answers == sorted(answers) and query not in [i for _, i in answers]
        assert np.allclose([d for d, _ in answers], [away[i] for _, i in answers], rtol=1e-12, atol=0)
        hits += len({i for _, i in true} & {i for _, i in answers})
        if away[0] == 0:
            assert [i for _, i in answers] == [i for _, i in true]
    assert hits >= 0.9 * 10 * len(found)


def test_few_or_no_vectors(spark):
    schema = "vec_id int, embedding array<float>"
    assert nearest_vectors(spark.createDataFrame([], schema), spark.createDataFrame([], schema)).collect() == []
    rows = spark.createDataFrame([(0, [1.0, 0.0]), (1, [0.0, 1.0]), (2, [1.0, 0.0])], schema)
    found = nearest_vectors(rows, rows.filter("vec_id = 0")).orderBy("rank").collect()
    assert [(r.rank, r.vec_id, round(r.score, 6)) for r in found] == [(1, 2, 0.0), (2, 1, 1.414214)]


def test_a_walk_finds_the_lists_that_comparing_all_finds():
    numbers = np.random.default_rng(1)
    sample = numbers.normal(size=(4096, 8))
    centroids = fit_centroids(sample, 256)
    rows, lists, away = near_lists(sample[:200], centroids, 1.05)
    all_away = np.sqrt(((sample[:200, None] - centroids.points) ** 2).sum(2))
    wanted = set(zip(*map(np.ndarray.tolist, np.nonzero(all_away <= 1.05 * all_away.min(1)[:, None])), strict=True))
    assert len(wanted & set(zip(rows.tolist(), lists.tolist(), strict=True))) >= 0.97 * len(wanted)
    assert np.allclose(away, all_away[rows, lists])


def expected_alignment(texts, first, second):
    """Groups by walking both sides of each text token by token."""
    linked, documents = [], Counter()
    for text in texts:
        groups, a, b = [], [], []
        tokens_a, tokens_b = (first(text), second(text)) if text else ([], [])
        spaced = f" {text}".encode()
        if any(b"".join(t for _, t in side) != spaced for side in (tokens_a, tokens_b)):
            tokens_a = tokens_b = []
        left, right = list(tokens_a), list(tokens_b)
        end_a = end_b = 0
        while left or right:
            if end_a <= end_b and left:
                a.append(left[0][0])
                end_a += len(left.pop(0)[1])
            else:
                b.append(right[0][0])
                end_b += len(right.pop(0)[1])
            if end_a == end_b:
                groups.append((a, b))
                a, b = [], []
        links = Counter((x, y) for xs, ys in groups for x in xs for y in ys)
        documents.update(links.keys())
        linked.append((len(tokens_a), len(tokens_b), groups, links))
    highest = Counter()
    for (x, _), n in documents.items():
        highest[x] = max(highest[x], n)
    for n_a, n_b, groups, links in linked:
        written = ";".join(",".join(map(str, a)) + "|" + ",".join(map(str, b)) for a, b in groups)
        yield (n_a, n_b, len(groups), sum(links.values()), sum(n for p, n in links.items() if documents[p] == highest[p[0]]),
               sum(n * documents[p] for p, n in links.items()), hashlib.sha256(written.encode()).hexdigest() if groups else "")


def test_aligned_tokens_equal_brute_force(spark, monkeypatch):
    import sentencepiece
    from tokenizers import Tokenizer, decoders

    monkeypatch.setattr(token_alignment, "RUN_RECORDS", 50)  # many runs, merged in several rounds
    monkeypatch.setattr(token_alignment, "MERGED_RUNS", 2)
    folder = os.environ["TOKENIZER_DIR"]
    tokenizer = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    tokenizer.encode_special_tokens = True
    signs = {c: i for i, c in enumerate(bytes_to_signs())}
    pieces = sentencepiece.SentencePieceProcessor(model_file=os.path.join(folder, "piece_bpe_32k.model"))
    assert isinstance(tokenizer.decoder, decoders.ByteLevel)

    def first(text):
        found = tokenizer.encode(f" {text}", add_special_tokens=False)
        return [(i, bytes(signs[c] for c in t)) for i, t in zip(found.ids, found.tokens, strict=True)]

    def second(text):
        names = ((i, pieces.id_to_piece(i)) for i in pieces.encode(text))
        return [(i, bytes([int(p[3:5], 16)]) if pieces.is_byte(i) else p.replace("▁", " ").encode()) for i, p in names]

    chance = random.Random(8)
    parts = ["the", " the", "naïve ", "東京", "😀", "  ", "\n\n", "====", "3.14", "<s>", "<|endoftext|>", "unbelievably", "-", "е́"]
    texts = [None, "", " ", "▁ stands for a space", "a" * 3000, " " * 70, *("".join(chance.choices(parts, k=chance.randint(1, 60))) for _ in range(60))]
    texts.append(texts[-1])
    rows = spark.createDataFrame([(i, t, "kept") for i, t in enumerate(texts)], "doc_id long, text string, run string").repartition(3)
    found = align_tokens(rows, os.path.join(folder, "byte_bpe_50k.tiktoken"), os.path.join(folder, "piece_bpe_32k.model")).orderBy("doc_id").collect()
    assert [tuple(r)[1:] for r in found] == list(expected_alignment(texts, first, second))
    empty = align_tokens(rows.limit(0), os.path.join(folder, "byte_bpe_50k.tiktoken"), os.path.join(folder, "piece_bpe_32k.model"))
    assert empty.collect() == []


def bytes_to_signs():
    """The printable sign that a byte-level vocabulary writes for each byte."""
    plain = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = iter(range(256, 512))
    return [chr(b) if b in plain else chr(next(others)) for b in range(256)]


def test_pieces_decode_to_their_bytes():
    pieces = PieceEncoder(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    ids, counts = pieces.encode(["naïve 東京", "", "\n"])
    assert pieces.decode(ids).tobytes() == " naïve 東京 \n".encode() and counts[1] == 0


def test_merged_runs_add_up(monkeypatch):
    monkeypatch.setattr(token_alignment, "BLOCK_PAIRS", 3)
    numbers = np.random.default_rng(2)
    runs, total = [(np.zeros(0, np.uint64), np.zeros(0, np.int64))], Counter()
    for size in (1, 7, 40, 90):
        pairs = np.unique(numbers.integers(0, 100, size).astype(np.uint64))
        counts = numbers.integers(1, 9, len(pairs))
        runs.append((pairs, counts))
        total.update(dict(zip(pairs.tolist(), counts.tolist(), strict=True)))
    pairs, counts = merge_runs(runs)
    assert list(zip(pairs.tolist(), counts.tolist(), strict=True)) == sorted(total.items())
