import itertools
import random
import re
from collections import Counter

from pyspark.sql import functions as F

from sparkexpr.llm import filter_audit


def fails(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    return {
        "A": len(words) < 50,
        "B": 100 * len(set(words)) < 65 * len(words),
        "C": 100 * len(re.findall("[A-Z]", text)) > 5 * len(text),
        "D": re.search(r"[#$%&*|]", text) is not None,
    }


def test_every_order_equals_removing_documents_one_by_one(spark):
    rng = random.Random(3)
    words = ["the", "Cat", "sat", "on", "höher", "x\u00a0y", "50%", "LOUD", *(f"w{i}" for i in range(300))]
    texts = [None, "", " \n", "same copy", "same copy", "A" * 20]
    texts += [rng.choice([" ", "\t", "\n"]).join(rng.choices(words[: rng.choice([4, 9, 308])], k=rng.randint(1, 120))) for _ in range(150)]
    rows = [(i, rng.choice([None, "", "web", "books"]), t, rng.random() < 0.3) for i, t in enumerate(texts + rng.choices(texts, k=40))]
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string, good boolean").withColumn("part", F.lit("clash"))
    faults = filter_audit.document_faults(docs).join(docs.select("doc_id", "good"), "doc_id")
    got = {(r.part, r.filter_order, r.step): r for r in filter_audit.removal_audit(faults, lost=["good"]).collect()}

    seen, by_part = set(), {}
    for _, source, text, good in rows:
        failed = {f for f, bad in fails(text or "").items() if bad} | ({"E"} if (text or "") in seen else set())
        seen.add(text or "")
        by_part.setdefault(source or "", []).append((failed, good))
    assert len(got) == len(by_part) * 120 * 5
    for part, members in by_part.items():
        removed_by = Counter()
        for order in map("".join, itertools.permutations("ABCDE")):
            left = members
            for step, letter in enumerate(order, 1):
                gone = [m for m in left if letter in m[0]]
                left = [m for m in left if letter not in m[0]]
                removed_by[letter] += len(gone)
                row = got[part, order, step]
                assert (row.kept, row.removed, row.good) == (len(left), len(gone), sum(g for _, g in gone))
                assert row.redundant == sum(letter in m[0] for m in members) - len(gone)
                assert row.unique_fails == sum(m[0] == {letter} for m in members)
        for (p, order, step), row in got.items():
            if p == part:
                assert row.shapley == removed_by[order[step - 1]]


def test_repeated_ids_null_ids_and_empty_tables(spark):
    rows = [(None, "a"), (None, "a"), (1, "a"), (1, "b"), (1, "b"), (2, "b"), (3, "a")]
    docs = spark.createDataFrame([(i, t, None) for i, t in rows], "doc_id long, text string, source string")
    copies = sorted((r.doc_id or 0) for r in filter_audit.document_faults(docs).collect() if r.faults & 16)
    assert copies == [2, 3]
    assert filter_audit.removal_audit(filter_audit.document_faults(docs.limit(0))).count() == 0
