"""The tree of hashes against one built in plain Python."""

from collections import defaultdict
from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from devpulse.llm import merkle


def digest(*texts):
    return sha256("".join(texts).encode()).hexdigest()


def climb(nodes, run):
    """Root of a list of hashes, and for each the siblings of every level as (left, right)."""
    siblings, places = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for own, p in zip(siblings, places, strict=True):
            first = p - p % run
            own.append(("".join(nodes[first:p]), "".join(nodes[p + 1 : first + run])))
        nodes = [digest(*nodes[i : i + run]) for i in range(0, len(nodes), run)]
        places = [p // run for p in places]
    return nodes[0], siblings


@pytest.mark.parametrize(("run", "height"), [(2, 8), (2, 2), (3, 2)])  # one round of blocks and several
def test_manifest_equals_a_plain_tree(spark, monkeypatch, run, height):
    monkeypatch.setattr(merkle, "HEIGHT", height)
    sizes = {"en": 70, "de": 17, None: 5, "": 1, "éo": 4}
    rows = [(i, lang, f"text {i}" if i % 9 else None, 0) for lang, n in sizes.items() for i in range(n)]
    rows += [(3, "de", "an id again", 0), (3, "de", "an id again", 0), (None, "de", None, 0)]
    docs = spark.createDataFrame(rows, "doc_id long, lang string, text string, place int").repartition(5)
    made = docs.withColumn("leaf", merkle.row_hash(F.col("doc_id"), F.col("text")))
    found = merkle.build_manifest(made, "lang", "doc_id", run).withColumn("folded", merkle.fold(F.col("leaf"), F.col("siblings"))).collect()

    trees = defaultdict(list)
    for i, lang, text, _ in rows:
        leaf = digest(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in (i, text)))
        trees[lang].append((-1 if i is None else i, leaf))
    order = sorted(trees, key=lambda x: (x is not None, (x or "").encode()))
    grown = {lang: climb([leaf for _, leaf in sorted(trees[lang])], run) for lang in order}
    root, above = climb([grown[lang][0] for lang in order], run)
    expected = [
        (lang, leaf, grown[lang][0], root, own + top)
        for lang, top in zip(order, above, strict=True) for (_, leaf), own in zip(sorted(trees[lang]), grown[lang][1], strict=True)
    ]
    got = [(r.lang, r.leaf, r.subroot, r.root, [tuple(s) for s in r.siblings]) for r in found]
    assert sorted(map(repr, got)) == sorted(map(repr, expected))
    assert all(r.folded == r.root for r in found)


def test_single_rows_and_empty_tables(spark):
    one = spark.createDataFrame([(1, None, "f" * 64)], "doc_id long, lang string, leaf string")
    row = merkle.build_manifest(one, "lang", "doc_id").withColumn("proof", merkle.proof_hash(F.col("siblings"))).first()
    assert (row.subroot, row.root, row.siblings, row.proof) == ("f" * 64, "f" * 64, [], digest())
    assert merkle.build_manifest(one.filter("false"), "lang", "doc_id").count() == 0
