"""Exon skipping and raw read quality against plain counts."""

import random

import pytest
from sparkexpr.operators.splicing import exon_skipping


def test_exon_skipping_equals_plain_counts(spark):
    rng = random.Random(3)
    blocks = [(100 * i, 100 * i + 40) for i in range(6)]
    transcripts = {"t1": blocks, "t2": [blocks[0], blocks[2], (310, 340), blocks[5]], "t3": blocks[1:3]}
    exons = [("g", t, "1", s, e) for t, of in transcripts.items() for s, e in of] + [("h", "t4", "1", *b) for b in blocks[:4]]
    units = [("a", "1", "KO"), ("a", "1", "KO"), ("b", "1", "Control"), ("c", "1", "KO"), ("c", "1", "Control"), ("d", "1", "other")]
    edges = [(x[1], y[0]) for x in blocks for y in blocks if x[1] < y[0]] + [(40, 310), (41, 300), (340, 500)]
    events = [(rng.choice("aabcd"), "1", "1", *rng.choice(edges)) for _ in range(400)]
    got = exon_skipping(
        spark.createDataFrame(events, "sample string, unit string, rname string, start long, end long"),
        spark.createDataFrame(exons, "gene_id string, transcript_id string, chrom string, start long, end long"),
        spark.createDataFrame(units, "sample string, unit string, condition string"),
        "KO",
        "Control",
    ).collect()

    want = {}
    for gene, name, _, s, e in exons:
        own = [x[3:] for x in exons if x[1] == name]
        if not (any(b <= s for _, b in own) and any(a >= e for a, _ in own)):
            continue
        counts = []
        for condition in ("KO", "Control"):
            members = {x[0] for x in units if x[2] == condition}
            seen = [x[3:] for x in events if x[0] in members]
            of_gene = [x[3:] for x in exons if x[0] == gene]
            counts.append(sum(b == s or a == e for a, b in seen))
            counts.append(sum(a <= s and b >= e and a in {y for _, y in of_gene} and b in {x for x, _ in of_gene} for a, b in seen))
        if counts[1] + counts[3]:
            want[gene, s, e] = counts
    rows = {(r.gene_id, r.start, r.end): r for r in got}
    assert len(got) == len(want) > 5
    for key, (kept, skipped, kept_control, skipped_control) in want.items():
        r = rows[key]
        assert [r.inclusion_treated, r.skipping_treated, r.inclusion_control, r.skipping_control] == want[key]
        assert r.delta_psi == pytest.approx(kept / (kept + 2 * skipped) - kept_control / (kept_control + 2 * skipped_control))
