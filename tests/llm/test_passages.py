import random

import pyarrow as pa
import xxhash

from sparkexpr.llm import decontaminate, repeats


def words(rng, n):
    return ["".join(rng.choices("abcdefghij", k=6)) for _ in range(n)]


def test_repeated_passages_equal_brute_force(docs_of):
    rng = random.Random(3)
    shared = words(rng, 60)
    texts = [words(rng, 80) for _ in range(8)]
    texts[1][10:10] = shared
    texts[4] += shared
    texts[6][0:0] = shared[:49]  # one word short
    texts += [texts[7], ["x"] * 70, []]
    got = {i: set() for i in range(len(texts))}
    for r in repeats.repeated_passages(docs_of([" ".join(t) for t in texts])).collect():
        got[r.doc_id] |= set(range(r.start_word, r.end_word))
    seen, want = {}, {i: set() for i in got}
    for i, t in enumerate(texts):
        for at in range(len(t) - 49):
            seen.setdefault(tuple(t[at : at + 50]), []).append((i, at))
    for places in seen.values():
        for i, at in places if len(places) > 1 else []:
            want[i] |= set(range(at, at + 50))
    assert got == want


def test_each_distinct_word_is_hashed_once(monkeypatch):
    hashed, plain = [], xxhash.xxh64_intdigest
    monkeypatch.setattr(xxhash, "xxh64_intdigest", lambda word: hashed.append(word) or plain(word))
    texts = ["b\u00e4r  a\u3000a\n", "", " a b\u00e4r c"]
    found, starts = repeats.text_words(pa.array(texts))
    assert [found[a:b].tolist() for a, b in zip(starts, starts[1:])][::2] == [[plain(w.encode()) for w in t.split()] for t in texts[::2]]
    assert len(hashed) == len(set(hashed))


def test_suffixes_do_not_depend_on_the_texts_around(monkeypatch):
    rng = random.Random(8)
    texts = [" ".join(words(rng, n)) for n in (200, 49, 50, 0, 130, 51)] + ["a " * 90]

    def suffixes(texts):
        batch = pa.record_batch({"doc_id": pa.array([None] * len(texts), pa.int64()), "text_key": [hash(t) for t in texts], "text": texts})
        return [tuple(r.values()) for b in repeats._suffix_rows([batch]) for r in b.to_pylist()]

    alone = [row for t in texts for row in suffixes([t])]
    assert suffixes(texts) == alone
    monkeypatch.setattr(repeats, "PART", 1000)
    assert suffixes(texts) == alone


def test_windows_that_no_other_text_can_hold_are_left_out():
    rng = random.Random(9)
    shared = words(rng, 70)
    texts = [" ".join(words(rng, 30) + shared + words(rng, 30)) for _ in range(5)]
    docs = pa.record_batch({"doc_id": pa.array([None, 1, 1, 2, 3]), "text_key": range(5), "text": texts})
    wanted = [[] for _ in texts]
    for row in pa.Table.from_batches(repeats._suffix_rows([docs])).to_pylist():
        wanted[row["text_key"]].append(row["at"])
    contexts = pa.Table.from_batches(repeats._context_rows([docs.append_column("wanted", pa.array(wanted))]))
    contexts = contexts.sort_by([(c, "ascending") for c in ("seed", "right", "left", "text_key")])
    rows = pa.Table.from_batches(repeats._neighbour_matches(contexts.to_batches())).to_pylist()
    ends = {contexts["text_key"][i].as_py() for i in (0, -1)}
    assert {r["text_key"] for r in rows if r["window"] is not None} <= ends
    found = {k: [r for r in rows if r["text_key"] == k and r["end"] is not None] for k in range(5)}
    assert all(min(r["start"] for r in f) == 30 and max(r["end"] for r in f) == 100 for f in found.values())
    assert all(r["kept"] and r["first_doc_id"] is None for r in found[0]) and not all(r["kept"] for r in found[1])


def places_in_more_than_one(texts):
    seen, want = {}, {i: set() for i in range(len(texts))}
    for i, t in enumerate(texts):
        for at in range(len(t) - 49):
            seen.setdefault(tuple(t[at : at + 50]), []).append((i, at))
    for places in seen.values():
        for i, at in places if len(places) > 1 else []:
            want[i] |= set(range(at, at + 50))
    return want


def test_partners_among_many_that_share_only_a_part(docs_of):
    rng = random.Random(11)
    texts = []
    for _ in range(6):
        shared = words(rng, 50)
        for i in range(40):  # the start or the end of the passage, of any length
            n = rng.randint(20, 48)
            texts.append(words(rng, 12) + (shared[:n] if i % 2 else shared[-n:]) + words(rng, 40))
        texts += [words(rng, 20) + shared + words(rng, 20) for _ in range(2)]
    base = words(rng, 130)
    for _ in range(60):  # stretches of one text, with a word changed here and there
        a = rng.randint(0, 60)
        piece = base[a : a + rng.randint(40, 70)]
        piece[rng.randrange(len(piece))] = "changed"
        texts.append(words(rng, 5) + piece + words(rng, 5))
    rng.shuffle(texts)
    docs = docs_of([" ".join(t) for t in texts]).repartition(5)
    got = {i: set() for i in range(len(texts))}
    for r in repeats.repeated_passages(docs).collect():
        got[r.doc_id] |= set(range(r.start_word, r.end_word))
    assert got == places_in_more_than_one(texts)
    left = {r.doc_id: r.text.split() for r in repeats.remove_repeats(docs).collect()}
    assert {w for t in left.values() for w in t} == {w for t in texts for w in t}
    later, seen = {i: set() for i in range(len(texts))}, set()
    for i, t in enumerate(texts):  # words of windows that an earlier document holds
        windows = [tuple(t[at : at + 50]) for at in range(len(t) - 49)]
        for at, window in enumerate(windows):
            if window in seen:
                later[i] |= set(range(at, at + 50))
        seen.update(windows)
    assert left == {i: [w for at, w in enumerate(t) if at not in later[i]] for i, t in enumerate(texts)}


def test_later_copies_are_cut_and_other_columns_stay(docs_of):
    rng = random.Random(4)
    shared, own = " ".join(words(rng, 55)), [" ".join(words(rng, 20)) for _ in range(3)]
    df = docs_of([f"{own[0]}\n{shared}", f"{own[1]} {shared}\n{own[2]}", shared, None, ""], removed=list("abcde"))
    rows = {r.doc_id: r for r in repeats.remove_repeats(df).collect()}
    assert rows[0].text == f"{own[0]}\n{shared}" and rows[1].text.split() == f"{own[1]} {own[2]}".split()
    assert 2 not in rows and rows[3].text is None and rows[4].removed == "e"


def test_no_passage_vanishes_from_all_documents(docs_of):
    rng = random.Random(5)
    texts = []
    for _ in range(40):  # two passages, each in two documents, before the same notice
        notice = words(rng, 30)
        for passage in (words(rng, 25), words(rng, 25)):
            texts += [words(rng, 5) + passage + notice + words(rng, 5) for _ in range(2)]
    left = {r.doc_id: r.text.split() for r in repeats.remove_repeats(docs_of([" ".join(t) for t in texts])).collect()}
    assert {w for t in left.values() for w in t} == {w for t in texts for w in t}
    assert all(len(left[i]) == 10 for i in range(1, len(texts), 2))


def test_one_copy_of_a_passage_stays_in_any_order_of_documents(docs_of):
    rng = random.Random(6)
    shared = words(rng, 60)
    texts = [words(rng, 20) + shared + words(rng, 20) for _ in range(30)]
    left = {r.doc_id: r.text.split() for r in repeats.remove_repeats(docs_of([" ".join(t) for t in texts]).repartition(7)).collect()}
    assert left == {i: t if i == 0 else t[:20] + t[80:] for i, t in enumerate(texts)}


def test_template_words_are_taken_apart_once_for_all_texts(monkeypatch):
    # Texts are made up for this test.
    texts = ["Lena's 12 km_run, re-run 7%", "", "\x01 no slot \x02 12km", "one Two"] * 3
    templates = [decontaminate.template(t)[0] for t in texts]
    taken, plain = [], decontaminate.WORD

    class Pattern:
        @staticmethod
        def findall(piece):
            taken.append(piece)
            return plain.findall(piece)

    monkeypatch.setattr(decontaminate, "WORD", Pattern)
    found, starts = decontaminate.template_words(templates)
    want = [[xxhash.xxh64_intdigest(w.encode()) for w in plain.findall(t)] for t in templates]
    assert [found[a:b].tolist() for a, b in zip(starts, starts[1:])] == want
    assert len(taken) == len(set(taken))


def test_reworded_questions_are_found(spark, docs_of):
    # Questions and documents are made up for this test.
    question = "Yesterday Anna bought 12 apples for 3 dollars each and then Anna sold 12 apples again. How much did she pay in all?"
    changed = question.replace("Anna", "Peter").replace("12", "250").replace("3 dollars", "7 euros")
    broken = question.replace("sold 12", "sold 99")  # one value of the question would stand for two
    other = "Nobody asked anything here, and the weather was fine for the whole long week in the hills."
    items = spark.createDataFrame([(1, question), (2, None), (3, "too short")], "item_id long, text string")
    df = docs_of([f"{other} {question} {other}", f"{other}\n{changed}\n{other}", broken, other, None, ""])
    got = {(r.doc_id, r.item_id): r.same_values for r in decontaminate.benchmark_leaks(df, items).collect()}
    assert got == {(0, 1): True, (1, 1): False}
    assert sorted(r.doc_id for r in decontaminate.remove_leaks(df, items).collect()) == [2, 3, 4, 5]
    assert decontaminate.benchmark_leaks(df, items.limit(0)).count() == 0


def test_questions_that_repeat_their_own_wording_are_found(spark, docs_of):
    # Questions and documents are made up for this test.
    question = "On day 1 she ran 5 km and on day 2 she ran 7 km before lunch. How many km did she run in all on both days?"
    variants = [question.replace("5", a).replace("7", b) for a, b in (("3", "8"), ("6", "4"))]
    longer = question.replace("before lunch", "just before her lunch")
    items = spark.createDataFrame([(1, question)], "item_id long, text string")
    df = docs_of([question, " ".join(variants), longer, question.replace("day 2", "day 1")])
    got = {r.doc_id: r.same_values for r in decontaminate.benchmark_leaks(df, items, similarity=0.7).collect()}
    assert got == {0: True, 1: False, 2: True, 3: False}


def test_names_at_the_start_of_sentences_may_change(spark, docs_of):
    # Questions and documents are made up for this test.
    question = "Anna has 12 apples. Anna gives 5 to her brother. How many apples does Anna have?"
    items = spark.createDataFrame([(1, question)], "item_id long, text string")
    df = docs_of([question.replace("Anna", "Peter"), f"Exercise:\n{question}", question.lower(), question.upper(), question.replace("Anna gives", "Peter gives")])
    got = {r.doc_id: r.same_values for r in decontaminate.benchmark_leaks(df, items).collect()}
    assert got == {0: False, 1: True, 2: True, 3: True}


def test_questions_with_long_runs_of_numbers_are_found(spark, docs_of):
    # Questions and documents are made up for this test.
    rng = random.Random(12)
    questions = [
        f"Anna wrote down the numbers {', '.join(str(rng.randint(1, 999)) for _ in range(n))} on a sheet. What is the sum of all those that are even?"
        for n in (5, 30, 60, 200)
    ]
    items = spark.createDataFrame(list(enumerate(questions)), "item_id long, text string")
    filler = "The weather was fine in the hills and nobody had anything else to do on that day. "
    df = docs_of([filler * k + q for k in range(12) for q in questions])
    got = {(r.doc_id, r.item_id) for r in decontaminate.benchmark_leaks(df, items).collect()}
    assert got >= {(i, i % 4) for i in range(48)}


def test_places_of_windows_are_not_gathered_on_the_driver(spark):
    windows = spark.createDataFrame([(1, 5, 0, 9), (2, 6, 3, 9), (3, 7, 0, 8)], "doc_id long, text_key long, start long, window long")
    spans = repeats._window_spans(windows)
    assert {(r.doc_id, r.kept) for r in spans.collect()} == {(1, True), (2, False)}
    assert "Broadcast" not in spans._jdf.queryExecution().executedPlan().toString()
