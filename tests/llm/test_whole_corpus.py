"""Filter interactions, benchmark passages and whitening against plain versions, on small rows built here."""

import re
from itertools import permutations

import numpy as np
import pytest

from contrail.llm import decontamination, eigen, filter_audit, whitening

DOCS = "doc_id long, text string, lang string, part string, good string"


def plain_audit(docs, labels):
    """Apply every order of the filters to every document, one after another."""
    words = {i: re.findall(r"[^\x20\x09-\x0D]+", row[1] or "") for i, row in enumerate(docs)}
    fails = {}
    for i, (doc_id, text, *_) in enumerate(docs):
        text, own = text or "", words[i]
        same = [row[0] for row in docs if (row[1] or "") == text and row[0] is not None]
        fails[i] = {
            "A": len(own) < 100,
            "B": 100 * len(set(own)) < 80 * len(own),
            "C": 100 * len(re.findall("[A-Z]", text)) > 10 * len(text),
            "D": bool(re.search("[#$%&*|]", text)),
            "E": doc_id is not None and min(same) < doc_id,
        }
    good = {doc_id for doc_id, quality, _ in labels if quality == 1}
    toxic = {doc_id for doc_id, _, poison in labels if poison == 1}
    report = {}
    for part in {row[2] or "" for row in docs}:
        rows = [i for i, row in enumerate(docs) if (row[2] or "") == part]
        removals = {name: 0 for name in "ABCDE"}
        for order in map("".join, permutations("ABCDE")):
            left = rows
            for step, name in enumerate(order, 1):
                gone = [i for i in left if fails[i][name]]
                left = [i for i in left if not fails[i][name]]
                removals[name] += len(gone)
                failing = [i for i in rows if fails[i][name]]
                alone = [i for i in failing if sum(fails[i].values()) == 1]
                counts = [len(left), len(gone), len(failing) - len(gone), len(alone)]
                report[part, order, step] = counts + [sum(docs[i][0] in ids for i in gone) for ids in (good, toxic)]
        for (held, order, step), counts in report.items():
            if held == part:
                counts.append(removals[order[step - 1]])
    return report


def test_every_filter_order_matches_plain_filtering(spark):
    many = " ".join(f"word{i}" for i in range(120))
    texts = [many, many, many + " #", "Too SHORT", None, "", " \t\n", "same " * 150, many.upper() + " $", "é" * 50, many + " x\n" * 60]
    docs = [(i, text, "en" if i % 3 else None, "old", "old") for i, text in enumerate(texts)]
    docs += [docs[2], (None, many, "en", None, None), (40, many + " #", "de", None, None), (41, "a b\x0bc\x85d " * 40, "de", None, None)]
    labels = [(0, 1, 0), (1, 1, 1), (2, 1, 0), (3, 0, 1), (3, None, 0), (8, 1, None), (99, 1, 1)]
    tables = spark.createDataFrame(docs, DOCS).repartition(3), spark.createDataFrame(labels, "doc_id long, quality int, toxic int")
    found = filter_audit.audit(*tables).collect()
    assert {tuple(row)[:3]: list(row)[3:] for row in found} == plain_audit(docs, labels)
    assert len(found) == 600 * 3
    assert filter_audit.audit(tables[0].limit(0), tables[1]).count() == 0


def test_wide_sums_do_not_run_into_each_other(spark):
    orders = list(permutations(range(5)))
    rows = 2**40 + 3
    total = sum(rows * filter_audit.wide_outcome(mask, orders) for mask in range(32))
    removed = filter_audit._unpacked(total, orders)
    assert removed[:, 0].tolist() == [16 * rows] * 120 and removed[:, 4].tolist() == [rows] * 120


def plain_passages(text, items):
    def words(text):
        lower = re.sub("[A-Z]", lambda c: c[0].lower(), text or "")
        return [(m.start(), m.end(), m[0]) for m in re.finditer(decontamination.WORD, lower)]

    own = words(text)
    hit, held = set(), set()
    for item, body in items:
        theirs = [word for *_, word in words(body)]
        size = min(10, len(theirs))
        windows = {tuple(theirs[i : i + size]) for i in range(len(theirs) - size + 1)} if size else set()
        for i in range(len(own) - size + 1):
            if tuple(word for *_, word in own[i : i + size]) in windows:
                hit |= set(range(i, i + size))
                held.add("" if item is None else str(item))
    spans = []
    for i in sorted(hit):
        if i - 1 in hit:
            spans[-1][1] = own[i][1]
        else:
            spans.append([own[i][0], own[i][1]])
    return len(own), len(hit), [tuple(span) for span in spans], sorted(held)


@pytest.mark.parametrize("at_once", [1000, 40])
def test_passages_match_a_plain_search(spark, at_once):
    question = "What, in 1969, did the three men of Apollo leave on the Moon? É um 月 answer; a mirror"
    items = [(10, question), (9, "Short item"), (9, "one two three four five six seven eight nine ten eleven"), (2, question.lower()), (3, None), (4, " ?! ")]
    items += [(None, "without an id")] + [(100 + i, " ".join(f"w{(i * j) % 7}" for j in range(12))) for i in range(9)]
    texts = [
        question,
        "é" + question.replace(" ", "\n--\t").upper() + "!",
        "Before. " + question[9:80] + " after, a short item and a Short  ITEM, shortitem.",
        "short",
        "item",  # the rows above and this one hold an item only if texts ran into each other
        None,
        "",
        "one two three four five six seven eight nine ten ten eleven",
        "filler " * 40_000 + question,
        " ".join(f"w{i % 7}" for i in range(50)) + " without an id",
    ]
    docs = [(i, text, "en", "old", "old") for i, text in enumerate(texts)] + [(0, question, None, None, None), (None, question, None, None, None)]
    table = spark.createDataFrame(docs, DOCS).withColumnRenamed("part", "items").coalesce(1)
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    found = decontamination.benchmark_passages(table, benchmark, windows_at_once=at_once).collect()
    want = [(row[0], *plain_passages(row[1], items)) for row in docs]
    key = str
    assert sorted(((r[0], r[1], r[2], [tuple(s) for s in r[3]], r[4]) for r in found), key=key) == sorted(want, key=key)
    clean = decontamination.benchmark_passages(table, benchmark.limit(0)).collect()
    assert len(clean) == len(docs) and not any(row["n_hit"] or row["spans"] or row["items"] for row in clean)
    assert decontamination.benchmark_passages(table.limit(0), benchmark).count() == 0


def test_whitened_vectors_match_the_full_covariance(spark):
    draw = np.random.default_rng(7)
    vectors = (draw.standard_normal((400, 12)) * np.linspace(3, 1, 12) + 5).astype(np.float32)
    vectors[200:300] = vectors[0]
    rows = [(i, row.tolist(), "old") for i, row in enumerate(vectors)]
    odd = [None, [], [1.0] * 11, [float("nan")] * 12, [float("inf")] + [0.0] * 11, [None] + [1.0] * 11]
    rows += [(900 + i, vector, "old") for i, vector in enumerate(odd)] + [rows[5], (None, vectors[3].tolist(), None)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>, component string").repartition(5)
    found = whitening.whiten(table).collect()
    assert len(found) == 4 * 402

    x = np.floor(256 * vectors.astype(float))
    fit = np.unique(x, axis=0)
    centred = fit - fit.mean(axis=0)
    values, axes = np.linalg.eigh(centred.T @ centred / len(fit))
    values, axes = values[::-1], axes[:, ::-1]
    white = (x - fit.mean(axis=0)) @ axes[:, :4] / np.sqrt(values[:4])
    away = len(fit) * x.astype(int) - fit.astype(int).sum(axis=0)
    got = {(row["vec_id"], row["component"]): row for row in found}
    for component in range(4):
        mine = np.array([got[i, component + 1]["whitened"] for i in range(400)])
        assert np.allclose(mine * np.sign(mine[0] * white[0, component]), white[:, component], rtol=0, atol=1e-10)
        assert np.isclose(got[0, component + 1]["explained"], values[component] / values.sum(), rtol=1e-12)
    assert [got[i, 1]["deviation"] for i in range(400)] == (away * away).sum(axis=1).tolist()
    assert {row["n"] for row in found} == {len(fit)} and max(row["identity_error"] for row in found) < 1e-12


def test_whitening_without_variance_gives_no_rows(spark):
    schema = "vec_id long, embedding array<double>"
    assert whitening.whiten(spark.createDataFrame([], schema)).count() == 0
    assert whitening.whiten(spark.createDataFrame([(1, [1.0, 2.0]), (2, [1.0, 2.0])], schema)).count() == 0
    line = whitening.whiten(spark.createDataFrame([(i, [float(i), 2.0]) for i in range(5)], schema)).collect()
    assert len(line) == 5 and {row["component"] for row in line} == {1}


@pytest.mark.parametrize("falling", [0.0, 0.5])
def test_leading_pairs_of_a_large_matrix(falling):
    draw = np.random.default_rng(2)
    rows = draw.standard_normal((900, 300)) * np.arange(1, 301) ** -falling
    matrix = rows.T @ rows / 900
    values, vectors = eigen.leading_pairs(lambda columns: matrix @ columns, 300, 4)
    assert np.allclose(values, np.linalg.eigvalsh(matrix)[::-1][:4], rtol=1e-12)
    assert np.abs(matrix @ vectors - vectors * values).max() < 1e-12 * values[0]
