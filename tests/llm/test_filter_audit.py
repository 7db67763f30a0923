"""The audit of filters against running them one after the other. All texts are made up for the tests."""

import random
import re
from collections import Counter
from itertools import permutations

from devpulse.llm.filter_audit import audit_filters

DOCS, LABELS = "doc_id long, text string, source string, quality int", "doc_id long, quality int, toxic int, source string"


def test_audit_equals_filters_run_in_turn(spark):
    rng = random.Random(9)
    texts = [None, "", " ", "A b", "x" * 300, "É# ñ"]
    for _ in range(60):
        words = [rng.choice("abcdefgh") * rng.randint(1, 4) + str(rng.randrange(rng.choice([3, 500]))) for _ in range(rng.choice([50, 199, 200, 300]))]
        texts.append(" ".join(words) + rng.choice(["", "", " | ", " ABCDEFGHIJKLMNOPQRSTUVWXYZ"]))
    rows = [(i, rng.choice(texts), rng.choice(["a", "b", "b", None, ""]), 7) for i in range(300)] + [(5, "tie", "a", 7), (5, "tie", "a", 7), (None, "tie", "a", 7)]
    labels = [(i, rng.choice([0, 1, None]), rng.choice([0, 1, None]), "z") for i in range(0, 300, 2)] + [(0, 1, 1, "z"), (None, 1, 1, "z")]
    found = audit_filters(spark.createDataFrame(rows, DOCS).repartition(3), spark.createDataFrame(labels, LABELS)).collect()

    good, toxic = {i for i, q, _, _ in labels if q and i is not None}, {i for i, _, t, _ in labels if t and i is not None}
    judged = []
    for i, text, source, _ in rows:
        t = text or ""
        words = re.findall("[^\x20\x09-\x0d]+", t)
        fails = {
            "A": len(words) < 200, "B": 100 * len(set(words)) < 50 * len(words), "C": 100 * len(re.findall("[A-Z]", t)) > 2 * len(t),
            "D": bool(re.search("[#$%&*|]", t)), "E": i is not None and any(j is not None and j < i and (u or "") == t for j, u, _, _ in rows),
        }
        judged.append((source or "", {f for f in fails if fails[f]}, i in good, i in toxic))
    expected, removals = {}, Counter()
    for part in ("", "a", "b"):
        own = [x for x in judged if x[0] == part]
        for order in map("".join, permutations("ABCDE")):
            left = own
            for step, f in enumerate(order, 1):
                gone, left = [x for x in left if f in x[1]], [x for x in left if f not in x[1]]
                removals[part, f] += len(gone)
                failing = sum(f in x[1] for x in own)
                alone = sum(x[1] == {f} for x in own)
                expected[part, order, step] = (len(left), len(gone), failing - len(gone), alone, sum(x[2] for x in gone), sum(x[3] for x in gone))
    assert {(r.part, r.filter_order, r.step): tuple(r)[3:9] for r in found} == expected
    assert all(r.shapley == removals[r.part, r.filter_order[r.step - 1]] for r in found)
    assert len(found) == 3 * 600


def test_no_documents_and_no_labels(spark):
    docs, labels = spark.createDataFrame([(1, "x", "s", 0)], DOCS), spark.createDataFrame([], LABELS)
    assert audit_filters(docs.filter("false"), labels).count() == 0
    assert {(r.good_lost, r.toxic_lost) for r in audit_filters(docs, labels).collect()} == {(0, 0)}
