"""Near copies among many texts that share a passage, and raking, against plain versions."""

import random
import tracemalloc
from collections import Counter

import pyarrow as pa

from contrail.llm import mixing, near_dups


def plain_similarity(a, b):
    """Probability Jaccard similarity of two texts' five-word shingles, by its definition."""
    a, b = (Counter(tuple(words[i : i + 5]) for i in range(len(words) - 4)) for words in (a, b))
    every = a.keys() | b.keys()
    return sum(1 / sum(max(a[k] / a[d], b[k] / b[d]) for k in every) for d in a.keys() & b.keys())


def test_classes_match_all_pairs_among_strangers_with_a_common_passage(spark):
    draw = random.Random(8)

    def words(count):
        return [f"w{draw.randrange(5000)}" for _ in range(count)]

    passage = words(40)
    texts = [words(20) + passage + words(20) for _ in range(90)]
    for i in range(0, 40, 2):  # copies with one to six changed words, some of them no near copies any more
        copy = list(texts[i])
        for place in draw.sample(range(80), 1 + i // 7):
            copy[place] = "changed"
        texts.append(copy)
    leader = list(range(len(texts)))

    def root(i):
        return i if leader[i] == i else root(leader[i])

    for i in range(len(texts)):
        for j in range(i):
            if plain_similarity(texts[i], texts[j]) >= 0.8:
                a, b = sorted((root(i), root(j)))
                leader[b] = a
    want = {i: root(i) for i in range(len(texts))}
    assert 90 < len(set(want.values())) < len(texts)
    table = spark.createDataFrame([(i, " ".join(text)) for i, text in enumerate(texts)], "doc_id long, text string")
    assert {row["doc_id"]: row["class_id"] for row in near_dups.near_duplicates(table).collect()} == want


def test_candidates_grow_with_the_number_of_altered_copies(spark, monkeypatch):
    draw = random.Random(3)
    base = [f"w{i}" for i in range(150)]

    def altered(words, places):
        return [f"x{draw.randrange(10**9)}" if i in places else word for i, word in enumerate(words)]

    strangers = [altered(base, set(range(draw.randrange(5, 30), 150, 33))) for _ in range(600)]
    texts = [base, *strangers, *[altered(text, {0}) for text in strangers[:20]], base[:132], base[:118]]
    want = {i: i for i in range(601)} | {601 + i: 1 + i for i in range(20)} | {621: 0, 622: 0}
    assert plain_similarity(strangers[0], base) < 0.8 and plain_similarity(base[:118], base) < 0.8  # joined by a chain

    counts = []  # candidates before and after the sketch
    saved = near_dups.saved

    def counting(table, name, rows=None):
        written = saved(table, name, rows)
        if name == "pairs":
            counts.append(written.count())
        return written

    monkeypatch.setattr(near_dups, "saved", counting)
    table = spark.createDataFrame([(i, " ".join(text)) for i, text in enumerate(texts)], "doc_id long, text string")
    assert {row["doc_id"]: row["class_id"] for row in near_dups.near_duplicates(table).collect()} == want
    assert sum(counts) < 40 * len(texts)  # all pairs are 311 times as many


def test_texts_of_two_sources_are_split_by_both(spark, monkeypatch):
    # Made-up texts: all share 60 words, each half shares 25 more, and 15 are their own.
    texts = [
        [f"common{i}" for i in range(60)] + [f"half{text % 2}_{i}" for i in range(25)] + [f"own{text}_{i}" for i in range(15)]
        for text in range(300)
    ]
    assert 0.7 < plain_similarity(texts[0], texts[2]) < 0.8
    counts = []
    saved = near_dups.saved

    def counting(table, name, rows=None):
        written = saved(table, name, rows)
        if name == "pairs":
            counts.append(written.count())
        return written

    monkeypatch.setattr(near_dups, "saved", counting)
    table = spark.createDataFrame([(i, " ".join(text)) for i, text in enumerate(texts)], "doc_id long, text string")
    assert all(row["class_id"] == row["doc_id"] for row in near_dups.near_duplicates(table).collect())
    assert sum(counts) < 20 * len(texts)  # the pairs within one half are 37 times as many as the texts


def test_hashing_a_batch_takes_little_memory():
    texts = [" ".join(f"word{i * j}" for j in range(300)) for i in range(1500)]
    batch = pa.RecordBatch.from_arrays([pa.array(range(1500)), pa.array(range(1500)), pa.array(texts)], ["doc_id", "text_hash", "text"])
    tracemalloc.start()
    rows = sum(part.num_rows for part in near_dups._describe([batch]))
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert rows == 1500 and peak < 30 << 20


def test_weights_match_plain_raking(spark):
    draw = random.Random(4)
    cells = [(s, l, t, draw.randrange(1, 900)) for s in "abc" for l in ("en", "fr") for t in ("general", "tables")]
    shares = {"source": {"a": 0.5, "b": 0.3, "c": 0.2}, "lang": {"en": 0.6, "fr": 0.4}, "topic": {"general": 0.7, "tables": 0.3}}
    total = 0.2 * sum(cell[3] for cell in cells)
    weight = {cell[:3]: 0.2 * cell[3] for cell in cells}
    for _ in range(500):
        for place, name in enumerate(mixing.DIMENSIONS):
            for value, share in shares[name].items():
                held = sum(w for cell, w in weight.items() if cell[place] == value)
                for cell in weight:
                    if cell[place] == value:
                        weight[cell] *= share * total / held
    assert all(weight[cell[:3]] < cell[3] for cell in cells)  # no cell is asked for more than it has
    table = spark.createDataFrame(cells, "source string, lang string, topic string, tokens long")
    found = {tuple(row)[:3]: row["weight"] for row in mixing.rake(table, shares, 0.2).select(*mixing.DIMENSIONS, "weight").collect()}
    assert found.keys() == weight.keys()
    assert sum(abs(found[cell] - weight[cell]) for cell in weight) < 0.005 * total


def test_tokens_are_runs_of_other_characters_than_white_space(spark):
    texts = {"one two\n": 2, "\n one\t\ttwo  three": 3, " \n ": 0, "": 0, None: 0}
    table = spark.createDataFrame([(i, text, "en", "web") for i, text in enumerate(texts)], "doc_id long, text string, lang string, source string")
    assert [row["tokens"] for row in mixing.mixture(table).orderBy("doc_id").collect()] == list(texts.values())
