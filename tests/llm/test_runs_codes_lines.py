"""Periodic runs, vector codes and shared lines against plain Python versions, on small
made-up tables with odd rows."""

import random
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from lakeshore.llm import line_dedup, periodic_runs, vector_codes


def all_runs(words):
    """Every lag compared with every word."""
    found = {}
    for lag in range(1, len(words) // 2 + 1):
        equal = [False] * lag + [a == b for a, b in zip(words[lag:], words)] + [False]
        begin = None
        for i, same in enumerate(equal):
            if same and begin is None:
                begin = i
            elif not same and begin is not None:
                if i - begin >= max(lag, 12 - lag):
                    found.setdefault((begin - lag, i - begin + lag), lag)
                begin = None
    return sorted((start, length, lag) for (start, length), lag in found.items())


def test_runs_equal_a_search_of_all_lags():
    rng = random.Random(5)
    for _ in range(3000):
        words = [str(rng.randrange(rng.choice([1, 2, 3, 30]))) for _ in range(rng.randint(0, 90))]
        for _ in range(rng.randint(0, 3)):
            at, period = rng.randint(0, len(words)), rng.randint(1, 30)
            for i in range(at + period, rng.randint(at, len(words))):
                words[i] = words[i - period]
        assert periodic_runs.find_runs(words) == all_runs(words), words


def test_runs_of_very_long_texts():
    assert periodic_runs.find_runs("x y z".split() * 50_000) == [(0, 150_000, 3)]
    lines = (["-"] * 60 + ["."]) * 300
    assert periodic_runs.find_runs(lines)[1] == (0, len(lines), 61)


def test_repetitions_of_odd_texts(spark):
    loop = "start " + "go on and on " * 5 + "end"
    texts = [None, "", " \n\t", "word", loop, loop, "a " * 11, "a " * 12]
    docs = spark.createDataFrame([(t, "?") for t in texts], "text string, runs string")
    rows = docs.select(periodic_runs.repetitions("text").alias("r")).select("r.*").collect()
    assert [[tuple(x) for x in r.runs] for r in rows] == [
        [], [], [], [], [(1, 20, 4)], [(1, 20, 4)], [], [(0, 12, 1)]]
    assert [r.collapsed for r in rows] == [
        "", "", "", "word", "start go on and on end", "start go on and on end", " ".join("a" * 11), "a"]


def nearest_codes(x, books):
    distance = ((x[:, :, None, :] - books[None]) ** 2).sum(axis=3)
    return distance.argmin(axis=2), distance.min(axis=2)


def test_vector_codes_equal_plain_rounds(spark):
    rng = np.random.default_rng(2)
    centres = rng.normal(size=(5, 16))
    x = (centres[rng.integers(0, 5, 700)] + rng.normal(scale=0.2, size=(700, 16))).astype("float32")
    x[600:650] = x[0]
    rows = [(i, v.tolist(), "a" if i % 3 else None) for i, v in enumerate(x)]
    odd = [(1000, None, "a"), (1001, [float("nan")] * 16, "a"), (1002, [None] + [0.0] * 15, "a"),
           (1003, [float("inf")] * 16, "a"), (1004, [], "a"), rows[3]]
    table = spark.createDataFrame(rows + odd, "vec_id long, v array<float>, codes string")
    found, books = vector_codes.quantise(table, "vec_id", "v", parts=4, entries=6, rounds=3)

    points = np.floor(np.vstack([x, x[3]]).astype("float64") * 4096).astype("int64").reshape(-1, 4, 4)
    # Row 3 is there twice, so it is among the first six vectors twice.
    expected = points[[0, 1, 2, 3, 3, 4]].transpose(1, 0, 2).copy()
    for _ in range(3):
        codes, _ = nearest_codes(points, expected)
        for part in range(4):
            for entry in set(codes[:, part]):
                mine = points[codes[:, part] == entry, part]
                expected[part, entry] = mine.sum(axis=0) // len(mine)
    assert (books == expected).all()
    codes, error = nearest_codes(points, expected)
    want = sorted((i, None if i % 3 == 0 else "a", c.tolist(), int(e)) for i, c, e in
                  zip([*range(700), 3], codes, error.sum(axis=1)))
    got = sorted((r.row.vec_id, r.row.codes, r.codes, r.error) for r in found.collect())
    assert [g[0::2] for g in got] == [w[0::2] for w in want] and [g[3] for g in got] == [w[3] for w in want]

    none, books = vector_codes.quantise(table.filter("vec_id > 1000"), "vec_id", "v")
    assert none.count() == 0 and books.size == 0


def test_few_blocks_need_all_entries():
    points = np.random.default_rng(1).integers(-4096, 4096, (4096, 2))
    blocks = vector_codes.blocks_of(points)
    assert sorted(blocks.order) == list(range(4096))
    listed = vector_codes.shortlists(blocks, points[:16])
    assert listed.any(axis=1).all() and listed.mean() < 0.3


def test_cuckoo_filter_forgets_only_what_is_removed():
    lines = np.random.default_rng(4).integers(-2**62, 2**62, 40_000)
    table = line_dedup.build(lines[:20_000])
    assert line_dedup.contains(table, lines[:20_000]).all()
    assert line_dedup.contains(table, lines[20_000:]).mean() < 0.002
    smaller = line_dedup.remove(table, lines[:5_000])
    assert line_dedup.contains(smaller, lines[5_000:20_000]).all()
    assert line_dedup.contains(smaller, lines[:5_000]).mean() < 0.002
    assert (smaller != 0).sum() == 15_000
    assert line_dedup.insert(np.zeros((4, 4), "uint16"), lines[:17]) is None


LONG = "this line is long enough to count"


@pytest.fixture(scope="module")
def line_docs(spark):
    rng = random.Random(1)
    lines = [f"shared line number {i:04d}" for i in range(40)] + ["short", "", LONG]
    rows = [(i, "\n".join(rng.choices(lines, k=rng.randint(1, 8))), "?") for i in range(80)]
    rows += [(80, None, "?"), (81, "", "?"), (82, f"  {LONG.upper()}\t\n{LONG}\nÉ" + LONG, "?"), (None, LONG, "?"),
             (83, "only here, in one document\n" * 3, "?"), (84, "x\n" * 5_000 + LONG, "?")]
    return spark.createDataFrame(rows, "doc_id long, text string, lines string").checkpoint()


def without_repeats(rows):
    held = defaultdict(set)
    for i, text in rows:
        for line in (text or "").split("\n"):
            if i is not None and len(line.strip()) >= 20:
                held[line.strip().replace("É", "é").lower()].add(i)

    def goes(i, line):
        docs = held.get(line.strip().replace("É", "é").lower(), ())
        return i is not None and len(docs) >= 3 and i != max(docs)

    return {i: "\n".join(line for line in (text or "").split("\n") if not goes(i, line)) for i, text in rows}


@pytest.mark.parametrize("max_filter_bytes", [64 << 20, 0])
def test_shared_lines_stay_in_one_document(spark, line_docs, max_filter_bytes):
    index = line_dedup.add_documents(line_dedup.empty_index(spark, shards=4), line_docs)
    rows = line_dedup.drop_repeated_lines(index, line_docs, max_filter_bytes).collect()
    want = without_repeats([(r.doc.doc_id, r.doc.text) for r in rows])
    assert len(rows) == 86 and {r.doc.doc_id: r.text for r in rows} == want
    assert all(r.n_lines - r.n_dropped == r.text.count("\n") + 1 for r in rows if r.text)


def test_index_without_removed_documents_is_as_before(spark, line_docs):
    first, rest = line_docs.filter("doc_id < 50"), line_docs.filter("doc_id >= 50")
    before = line_dedup.add_documents(line_dedup.empty_index(spark, shards=4), first)
    after = line_dedup.remove_documents(line_dedup.add_documents(before, rest), rest)
    assert sorted(after.counts.collect()) == sorted(before.counts.collect())

    def marks(index):
        return sorted((r.shard, m) for r in index.filters.collect()
                      for m in np.frombuffer(r.marks, "uint16").tolist() if m)

    assert marks(after) == marks(before)
    cleaned = {r.doc.doc_id: r.text for r in line_dedup.drop_repeated_lines(after, first).collect()}
    assert cleaned == without_repeats([(r.doc_id, r.text) for r in first.collect()])


def test_shared_lines_of_no_documents(spark, line_docs):
    none = line_docs.filter(F.lit(False))
    index = line_dedup.add_documents(line_dedup.empty_index(spark), none)
    assert line_dedup.drop_repeated_lines(index, none).count() == 0
