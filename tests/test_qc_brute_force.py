"""Alignment QC jobs against plain-Python versions of their rules, record by record."""

import os
import re

import numpy as np
import pandas as pd

from sparkexpr.operators import annotation as AN
from sparkexpr.plans import alignment as PA

CIGAR_OP = r"(\d+)([MIDNSHP=X])"


def _last_block_end(cigar, pos):
    p, end, opened = pos - 1, None, False
    for n, op in re.findall(CIGAR_OP, cigar):
        n = int(n)
        if op in "M=XD":
            opened = True
            p += n
        elif op == "N":
            if opened:
                end, opened = p, False
            p += n
    return p if opened else end


def _inner_distance_brute(spark, path, lo=-250, hi=250, step=5):
    gtf = spark.read.parquet(f"{path}/gene_annotation.parquet")
    tx = AN.transcript_spans(gtf).select("r_chrom", "r_start", "r_end", "transcript_id").toPandas()
    ex = AN.exons(gtf).select("transcript_id", "start", "end").toPandas()
    aln = pd.read_parquet(f"{path}/aligned_reads.parquet").drop_duplicates()
    a = aln[((aln.flag & 0x704) == 0) & (aln.mapq >= 30) & ((aln.flag & 1) != 0) & (aln.rnext == "=")]
    a = a[(a.pos < a.pnext) | ((a.pos == a.pnext) & ((a.flag & 0x40) != 0))]
    by_chrom = {c: g for c, g in tx.groupby("r_chrom")}
    by_tx = {t: g for t, g in ex.groupby("transcript_id")}
    rows = []
    for r in a.itertuples(index=False):
        end, mate = _last_block_end(r.cigar, r.pos), r.pnext - 1
        gap = dist = mate - end
        t = by_chrom.get(r.rname)
        if t is not None and gap > 0:
            both = t[(t.r_start <= end) & (end < t.r_end) & (t.r_start <= mate) & (mate < t.r_end)]
            if len(both):
                exons = by_tx.get(both.transcript_id.min())
                ov = np.minimum(mate, exons.end) - np.maximum(end, exons.start) if exons is not None else np.array([])
                dist = int(ov[ov > 0].sum())
        rows.append((r.sample, r.unit, min(max((dist - lo) // step, 0), (hi - lo) // step - 1) * step + lo))
    h = pd.DataFrame(rows, columns=["sample", "unit", "bin_start"]).groupby(["sample", "unit", "bin_start"]).size()
    return h.rename("pairs").reset_index()


def test_inner_distance_matches_brute_force(spark, data_root):
    path = os.path.join(data_root, "sf0.01")
    got = PA.inner_distance(spark, path).toPandas()[["sample", "unit", "bin_start", "pairs"]]
    want = _inner_distance_brute(spark, path)
    key = ["sample", "unit", "bin_start"]
    got = got.sort_values(key).reset_index(drop=True).astype({"bin_start": "int64", "pairs": "int64"})
    want = want.sort_values(key).reset_index(drop=True).astype({"bin_start": "int64", "pairs": "int64"})
    pd.testing.assert_frame_equal(got, want)
