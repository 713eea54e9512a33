import json
import random

import numpy as np
from pyspark.sql import functions as F

from sparkexpr.llm import licences, neighbours, toolcalls


def test_recall_against_brute_force(spark):
    rng = np.random.default_rng(6)
    vectors = rng.normal(size=(1500, 16)) * rng.uniform(0.5, 1, (1500, 1))
    vectors[100:160] = vectors[100]  # copies
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(9001, None), (9002, [0.0] * 16), (9003, [float("nan")] * 16)]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    got = neighbours.nearest_neighbours(df, df.where("vec_id % 20 = 0"), 10, shard_rows=400).toPandas()
    hits = 0
    for query in range(0, 1500, 20):
        scores = vectors @ vectors[query]
        want = [i for i in np.lexsort((np.arange(1500), -np.round(scores, 12))) if i != query][:10]
        mine = got[got.query_id == query].sort_values("rank")
        assert len(mine) == 10 and np.allclose(mine.score, scores[mine.vec_id])
        hits += len(set(want) & set(mine.vec_id))
    assert hits / 750 >= 0.95
    # Longer vectors may come before the copies; among copies the smallest ids come first.
    copies = [i for i in got[got.query_id == 100].sort_values("rank").vec_id if 100 <= i < 160]
    assert len(copies) > 5 and copies == list(range(101, 101 + len(copies)))


def test_licence_rules(docs_of):
    texts = [
        "Some prose\nReleased under the MIT License.\nmore",
        'Licensed under the Apache License, Version 2.0 (the "License");\nyou may not use this file except in compliance\nwith the License.',
        "the license of poets",
        None,
        "",
    ]
    got = {r.doc_id: r.licences for r in licences.scan_licences(docs_of(texts)).collect()}
    assert got == {0: ["MIT"], 1: ["Apache-2.0"]}


def test_every_known_sentence_and_rule_is_found_alone(docs_of):
    known = [f"{sentence}." for _, sentence in licences.SENTENCES]
    hinted = docs_of(known).where(F.col("text").rlike(licences.HINT))
    found = hinted.select("doc_id", licences._identifiers(F.col("text"), licences.SENTENCE_END).alias("found")).collect()
    assert {r.doc_id: r.found.split() for r in found} == {i: [name] for i, (name, _) in enumerate(licences.SENTENCES)}
    sentences = dict(licences.SENTENCES) | {"under:GPL-any": "it under the GNU GPL", "under:LGPL-any": "it under the LGPL", "under:AGPL-any": "it under the AGPL"}
    openings = {name: text.replace("it under", "You may modify it under") for name, text in sentences.items()}
    texts = [". ".join(openings[name] for name in sequence.split()) for _, sequence in licences.RULES]
    texts.append(
        "This program is free software; you can redistribute it and/or\nmodify it under the terms of the GNU General Public License\n"
        "as published by the Free Software Foundation; either version 2\nof the License, or (at your option) any later version."
    )
    got = {r.doc_id: r.licences for r in licences.scan_licences(docs_of(texts)).collect()}
    assert got == {i: [name] for i, name in enumerate([*(name for name, _ in licences.RULES), "GPL-2.0-or-later"])}


def test_licences_are_known_by_name_however_the_sentence_opens(docs_of):
    cases = {
        "This code is released under the MIT License": ["MIT"],
        "The software is licensed under the Apache License, Version 2.0": ["Apache-2.0"],
        "Licensed under the MIT license - see LICENSE for details": ["MIT"],
        "# SPDX-License-Identifier: GPL-2.0-only\nimport os": ["GPL-2.0-only"],
        "// SPDX-License-Identifier: (MIT OR Apache-2.0)": ["Apache-2.0", "MIT"],
        "/* SPDX-License-Identifier: LGPL-2.1+ */": ["LGPL-2.1-or-later"],
        "This library is distributed under the GNU Lesser General Public License v3.0.": ["LGPL-3.0"],
        "Our server is available under the terms of the AGPLv3 or later.": ["AGPL-3.0-or-later"],
        "Data are published under CC0 1.0 Universal.": ["CC0-1.0"],
        "Licensed under either of Apache License, Version 2.0 or MIT license at your option.": ["Apache-2.0", "MIT"],
        "Text is available under the Creative Commons Attribution-ShareAlike 4.0 International License": ["CC-BY-SA-4.0"],
        "You can modify it under the terms of the GNU General Public License as published by the Free Software Foundation, either "
        "version 3 of the License, or (at your option) any later version.": ["GPL-3.0-or-later"],
        "Intro. " * 50_000 + "Released under the BSD 3-Clause License.": ["BSD-3-Clause"],
        "This tool is not licensed under the MIT License.": None,
        "Released under the GPL.": None,
        "The licensed driver came under the bridge; MIT is a school.": None,
    }
    docs = docs_of([*cases, *cases])  # repeated rows
    got = {r.doc_id: r.licences for r in licences.scan_licences(docs).collect()}
    assert [got.get(i) for i in range(2 * len(cases))] == [*cases.values()] * 2
    assert licences.scan_licences(docs.limit(0)).count() == 0


def test_calls_are_linked_ordered_and_checked(spark):
    # Calls, results and tools are made up for this test.
    calls = spark.createDataFrame(
        [
            (1, 0, "b", "add", '{"y": 2, "x": 1}', ["a"]),
            (1, 1, "a", "add", '{"x": "one"}', []),
            (1, 2, "c", "add", "[1]", ["d"]),
            (1, 3, "d", "gone", "{}", ["c"]),
            (2, 0, None, "add", None, None),
        ],
        "conv_id long, turn long, call_id string, tool string, arguments string, needs array<string>",
    )
    results = spark.createDataFrame([(1, 5, "b", "3"), (1, 6, "b", "4"), (1, 7, "z", "?")], "conv_id long, turn long, call_id string, content string")
    schema = [("add", "x", "integer", True), ("add", "y", "integer", True)]
    tools = spark.createDataFrame(schema, "tool string, parameter string, type string, required boolean")
    rows = {r.call_id: r for r in toolcalls.link_tool_calls(calls, results, tools).collect()}
    assert rows["b"].message == '{"arguments":{"x":1,"y":2},"call_id":"b","result":"3","tool":"add"}' and rows["b"].problems == []
    assert (rows["a"].level, rows["b"].level) == (0, 1)
    assert rows["a"].problems == ["missing y", "no result", "x is not integer"]
    assert rows["c"].problems == ["arguments are not an object", "circular", "no result"]
    assert "unknown tool" in rows["d"].problems and rows["z"].problems == ["no call"]
    assert json.loads(rows["z"].message)["result"] == "?" and None in rows


def test_levels_equal_the_longest_chain_of_needs(spark):
    # The calls are made up for this test.
    rng, needs = random.Random(4), {}
    needs[1] = {"a": [], "b": ["a"], "c": ["b", "elsewhere"]}
    needs[2] = {f"n{i}": [f"n{i - 1}"] if i else [] for i in range(300)}
    needs[3] = {f"n{i}": [f"n{j}" for j in range(i) if rng.random() < 0.15] for i in range(25)}
    needs[4] = {"x": ["y"], "y": ["z"], "z": ["x"], "waits": ["x"], "own": ["own"], "free": [], "next": ["free"]}
    needs[5] = {f"{s}{i}": {"p": [f"l{i - 1}", f"r{i - 1}"] if i else [], "l": [f"p{i}"], "r": [f"p{i}"]}[s] for i in range(20) for s in "plr"}

    def level(conv, call, above=()):
        if call in above:
            return None
        below = [level(conv, n, (*above, call)) for n in needs[conv][call] if n in needs[conv]]
        return None if None in below else 1 + max(below, default=-1)

    want = {(conv, call): level(conv, call) for conv in (1, 3, 4) for call in needs[conv]}
    want |= {(2, f"n{i}"): i for i in range(300)} | {(5, f"{s}{i}"): 2 * i + (s != "p") for i in range(20) for s in "plr"}
    rows = [(conv, call, n) for conv, of in needs.items() for call, n in of.items()]
    calls = spark.createDataFrame([*rows, *rows[:40], (1, None, ["a"]), (None, "a", None)], "conv_id long, call_id string, needs array<string>")
    got = toolcalls.call_levels(calls).collect()
    assert len(got) == len(want) and {(r.conv_id, r.call_id): r.level for r in got} == want
    assert toolcalls.call_levels(calls.limit(0)).count() == 0
