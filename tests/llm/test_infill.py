import hashlib
import random
import re

from pyspark.sql import functions as F

from sparkexpr.llm import infill


def expected(doc_id, text):
    units = re.findall("[A-Za-z]+|[^A-Za-z]", text)
    digest = hashlib.sha256(f"1:{doc_id}".encode()).hexdigest()
    h1, h2, h3, h4 = (int(digest[i : i + 8], 16) for i in range(0, 32, 8))
    left, right = sorted([h1 % (len(units) + 1), h2 % (len(units) + 1)])
    prefix, middle, suffix = "".join(units[:left]), "".join(units[left:right]), "".join(units[right:])
    if not text or re.search("<[PSM]>", text) or h3 % 100 >= 90:
        return len(units), "plain", None, None, text
    if h4 % 100 < 20:
        return len(units), "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return len(units), "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


def test_equals_cutting_units_one_by_one(docs_of, monkeypatch):
    monkeypatch.setattr(infill, "RUN_BYTES", 2000)
    rng = random.Random(8)
    alphabet = ["a", "Zz", "word", " ", "\n", "\0", "@", "[", "`", "{", "é", "ß", "東京", "🙂", "e\u0301", "<", "<S", "P>", "7", "\x7f", "\u0080"]
    texts = [None, "", "a", "é", "🙂", "x<P>y", "abcdefgh", "abcdefghi", "long " * 5000, "x" * 9999]
    texts += ["".join(rng.choices(alphabet, k=rng.randint(0, 60))) for _ in range(600)]
    docs = docs_of(texts, first=-5).withColumn("n", F.lit("clash")).withColumn("form", F.lit("clash"))
    rows = infill.fill_in_middle(docs).withColumn("restored", infill.restored_text(F.col("output"), F.col("form"))).collect()
    assert len(rows) == len(texts)
    for row in rows:
        text = texts[row.doc_id + 5] or ""
        assert tuple(row)[1:6] == expected(row.doc_id, text)
        assert row.restored == text
    assert {r.form for r in rows} == {"plain", "psm", "spm"}


def test_tables_of_empty_texts_or_no_rows(docs_of):
    assert [(r.n, r.form, r.output) for r in infill.fill_in_middle(docs_of(["", None])).collect()] == [(0, "plain", "")] * 2
    assert infill.fill_in_middle(docs_of(["a"]).limit(0)).count() == 0
