"""Hard negatives, near-duplicate vectors and conversation repairs against plain versions of themselves."""

import hashlib
import math
import random
import re
from collections import defaultdict
from functools import cache

import numpy as np
import pytest
from pyspark.sql import functions as F

from riskflow.llm import conversations, hard_negatives, vector_dedup

VECTORS = "vec_id long, embedding array<float>, label int, n double, tile string"


def made_up_vectors():
    """Invented vectors around a few centres, with copies, opposite, zero, null and broken ones, and a short one."""
    rnd = np.random.default_rng(5)
    centres = rnd.normal(size=(4, 12))
    rows = [(i, (centres[i % 4] + rnd.normal(size=12) * (0.05 + 0.09 * (i % 7))).astype(np.float32).tolist(), i % 3) for i in range(260)]
    rows += [(300 + i, rows[8][1], 1) for i in range(6)] + [(310, [-x for x in rows[8][1]], 0), (311, rows[3][1][:9], 2)]
    rows += [(400, None, 1), (410, [0.0] * 12, 1), (420, [math.nan] * 12, 1), (430, [math.inf] + [1.0] * 11, 0), (440, [None] + [1.0] * 11, 0), (450, [], 2)]
    return rows + [(460, rows[0][1], None), (None, rows[0][1], 1)]


def usable(vector):
    return vector is not None and all(x is not None and math.isfinite(x) for x in vector)


def padded(vector):
    return [float(x) for x in vector] + [0.0] * (12 - len(vector))


@pytest.fixture(scope="module")
def vectors(spark):
    return spark.createDataFrame([(*row, 1.0, "x") for row in made_up_vectors()], VECTORS).repartition(3)


@pytest.mark.parametrize("sizes", [{}, {"MOST_ROWS": 40, "ANCHORS": 7, "SCORES": 100, "COMPONENTS": 5}])
def test_hard_negatives(vectors, monkeypatch, sizes):
    for name, size in sizes.items():
        monkeypatch.setattr(hard_negatives, name, size)
    rows = {i: ([math.floor(256 * x) for x in padded(v)], label) for i, v, label in made_up_vectors() if i is not None and label is not None and usable(v)}
    want = set()
    for anchor in (i for i in rows if i % 10 == 0):
        scores = sorted((-sum(x * y for x, y in zip(rows[anchor][0], v)), i) for i, (v, _) in rows.items() if i != anchor)
        for positive, p in [(-s, i) for s, i in scores if rows[i][1] == rows[anchor][1]][:5]:
            window = [(-s, i) for s, i in scores if rows[i][1] != rows[anchor][1] and 80 * positive <= -100 * s <= 100 * positive]
            want |= {(anchor, p, rank, i, positive, score) for rank, (score, i) in enumerate(window[:5], 1)}
    got = [tuple(r) for r in hard_negatives.hard_negatives(vectors, F.col("vec_id") % 10 == 0).collect()]
    assert len(want) > 100 and len(got) == len(want) and set(got) == want
    twice = hard_negatives.hard_negatives(vectors.union(vectors), F.col("vec_id") % 10 == 0)
    assert {tuple(r) for r in twice.collect()} == want


def test_scores_are_exact_however_large(spark):
    rnd = np.random.default_rng(1)
    for width, size in ((3, 2**29), (64, 256), (1500, 2**20)):
        a, b = (rnd.integers(-size, size, (5, width)) for _ in range(2))
        primes = hard_negatives.primes_for(width, width * size * size)
        want = [[sum(int(x) * int(y) for x, y in zip(u, v)) for v in b] for u in a]
        assert [row.tolist() for row in hard_negatives.inner_products(a.astype(float), b.astype(float), primes)] == want
    with pytest.raises(ValueError):
        hard_negatives.hard_negatives(spark.createDataFrame([(0, [1e30], 1)], "vec_id long, embedding array<double>, label int"), F.lit(True))


@pytest.mark.parametrize("rows_of_a_tile", [1 << 11, 30])
def test_near_duplicate_vectors(vectors, monkeypatch, rows_of_a_tile):
    monkeypatch.setattr(vector_dedup, "LEAST_ROWS", rows_of_a_tile)
    monkeypatch.setattr(vector_dedup, "PRODUCTS", 500)
    rows = {i: np.array(padded(v)) if usable(v) and any(v) else None for i, v, _ in made_up_vectors() if i is not None}
    alike = lambda a, b: a is not None and b is not None and a @ b / math.sqrt((a @ a) * (b @ b)) >= 0.9
    links = {i: [j for j, w in rows.items() if j != i and alike(v, w)] for i, v in rows.items()}
    least = {i: i for i in rows}
    for _ in rows:
        least = {i: min([least[i], *(least[j] for j in links[i])]) for i in rows}
    got = vector_dedup.near_duplicate_vectors(vectors).collect()
    assert len(got) == len(rows) + 1 and [r for r in got if r.vec_id is None] == [(None, 0, None, True)]
    assert {r.vec_id: (r.n_links, r.component_id, r.kept) for r in got if r.vec_id is not None} == {i: (len(links[i]), least[i], least[i] == i) for i in rows}
    assert 20 < len(set(least.values())) < len(rows) - 50


def test_hot_vectors(spark):
    near = [(i, [1.0, 0.001 * (i % 500), 0.0]) for i in range(3000)] + [(5000, [0.0, 0.0, 1.0])]
    got = {r.vec_id: r for r in vector_dedup.near_duplicate_vectors(spark.createDataFrame(near, "vec_id long, embedding array<float>")).collect()}
    angles = np.array([math.atan(0.001 * (i % 500)) for i in range(3000)])
    assert all(r.component_id == 0 for i, r in got.items() if i < 3000) and got[5000].n_links == 0
    for i in (0, 250, 499, 2999):
        assert got[i].n_links == int((np.cos(angles - angles[i]) >= 0.9).sum()) - 1


def plain_repair(rows, insert):
    """The report on one conversation by trying every edit. `rows` are (turn, role, text) in order, `insert` is the cost of a new turn."""
    solid = [re.sub("[\x20\x09-\x0d]+$", "", text) for _, _, text in rows]
    faults = ["b" if not solid[i] else "d" if row[1:] in [r[1:] for r in rows[:i]] else "" if solid[i][-1] in ".!?" else "t" for i, row in enumerate(rows)]
    follows = {"": "user", "s": "user", "u": "assistant", "a": "user"}

    @cache
    def cheapest(i, end, inserted):
        ways = [(0, "", ())] if i == len(rows) and end in ("", "a") else []
        if inserted < 3:
            role = follows[end]
            cost, edits, made = cheapest(i, role[0], inserted + 1)
            ways.append((cost + insert, "I" + edits, ((role, ""), *made)))
        if i < len(rows):
            _, role, text = rows[i]
            cost, edits, made = cheapest(i + 1, end, 0)
            ways.append((cost + 2, "D" + edits, made))
            if faults[i] not in ("b", "d"):
                new = {role: "K"} if role[:1] == follows[end][0] or (role[:1], end) == ("s", "") else {}
                new.setdefault(follows[end], "R")
                for name, edit in new.items():
                    cost, edits, made = cheapest(i + 1, name[0], 0)
                    ways.append((cost + (edit == "R") + 5 * (faults[i] == "t"), edit + edits, ((name, text), *made)))
        return min(ways, default=(10**9, "", ()))

    cost, edits, made = cheapest(0, "", 0)
    turns = {turn for turn, _, _ in rows if turn is not None}
    illegal = sum(a[1][:1] + b[1][:1] not in ("su", "ua", "au") for a, b in zip(rows, rows[1:]))
    digest = hashlib.sha256("\n".join(f"{role}:{text}" for role, text in made).encode()).hexdigest()
    return (max(turns) - min(turns) + 1 - len(turns) if turns else 0, *map(faults.count, "bdt"), illegal, cost, edits, digest)


@pytest.mark.parametrize("insert,edits", [(5, "DKR"), (1, "DIKR")])
def test_conversation_repairs(spark, monkeypatch, insert, edits):
    monkeypatch.setitem(conversations.COSTS, "I", insert)
    monkeypatch.setattr(conversations, "AT_END", (0, 2 * insert, insert, 0))
    rnd = random.Random(8)
    # made-up turns, many of them faulty
    rows = [
        (c, rnd.choice([None, *range(9)]), rnd.choice(["system", "user", "user", "assistant", "assistant", "tool", "", None]), rnd.choice([None, " \n", "Hi.", "So?", "Well", "Yes! \t", "é.", "And then", f"No {rnd.random()}."]))
        for c in [None, *range(400)] for _ in range(rnd.randint(1, 9))
    ]
    table = spark.createDataFrame([(*row, "x", 1) for row in rows], "conv_id long, turn long, role string, text string, edits string, place int").repartition(5)
    groups = defaultdict(list)
    for c, turn, role, text in rows:
        groups[c].append((turn, " " if role is None else role, text or ""))
    want = {c: plain_repair(sorted(turns, key=lambda t: (t[0] is not None, t[0] or 0, *t[1:])), insert) for c, turns in groups.items()}
    got = {r[0]: tuple(r[1:]) for r in conversations.repair_report(table).collect()}
    assert got == want
    assert {edit for row in want.values() for edit in row[6]} == set(edits)
    turns = conversations.repaired_turns(table).where("edit != 'D'").orderBy("conv_id", "place").collect()
    roles = defaultdict(str)
    for turn in turns:
        roles[turn.conv_id] += turn.role[0]
    assert all(re.fullmatch("s?(ua)+", found) for found in roles.values())


def test_long_conversations_cross_batches(spark):
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 7)
    try:
        # made-up turns: the same word from both sides, so that only a system turn at the start and every new number stay
        turns = spark.range(5000).selectExpr("1 AS conv_id", "id AS turn", "IF(id % 2 = 0, 'user', 'assistant') AS role", "concat('Turn ', id, '.') AS text")
        found = conversations.repair_report(turns.where("turn % 1000 != 1")).collect()[0]
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    assert (found.gaps, found.illegal, len(found.edits.replace("I", ""))) == (5, 5, 4995)
    assert found.cost == 10 and found.edits.count("D") == 5


def test_empty_tables(spark, vectors):
    none = vectors.limit(0)
    assert hard_negatives.hard_negatives(none, F.lit(True)).count() == 0
    assert vector_dedup.near_duplicate_vectors(none).count() == 0
    assert conversations.repair_report(spark.createDataFrame([], "conv_id long, turn long, role string, text string")).count() == 0
