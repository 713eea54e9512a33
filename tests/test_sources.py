"""Text readers and table bundles."""

import gzip
import random

import pytest
from pyspark.sql import functions as F

from sparkexpr.operators.annotation import parse_gtf
from sparkexpr.sources.bundle import load_tables, save_tables
from sparkexpr.sources.gene_sets import read_gene_sets
from sparkexpr.sources.gtf import read_gtf
from sparkexpr.sources.sam import read_sam
from sparkexpr.sources.sheet import read_units


def test_sam_text(spark, tmp_path):
    # made-up alignment records for the test
    p = tmp_path / "u1.sam"
    p.write_text("@HD\tVN:1.6\n@SQ\tSN:1\tLN:1000\nr1\t99\t1\t10\t255\t5M\t=\t20\t15\tACGTA\tIIIII\tNH:i:1\tHI:i:1\nr2\t4\t*\t0\t0\t*\t*\t0\t0\tAC\t@I\n")
    m = spark.createDataFrame([("S-1", "lane1", str(p))], "sample string, unit string, path string")
    rows = read_sam(spark, m).orderBy("qname").collect()
    assert [(r["sample"], r["qname"], r["flag"], r["pos"], r["tags"]) for r in rows] == [
        ("S-1", "r1", 99, 10, "NH:i:1\tHI:i:1"), ("S-1", "r2", 4, 0, "")]


def test_gtf_text_and_merge(spark, tmp_path):
    p = tmp_path / "a.gtf"
    p.write_text('#!genome-build test\n1\tsrc\texon\t101\t200\t.\t+\t.\tgene_id "G1"; transcript_id "T1"; tag "b";\n'
                 '1\tsrc\texon\t101\t200\t.\t+\t.\ttranscript_id "T1"; gene_id "G1"; tag "a"; tag "b";\n')
    f = parse_gtf(read_gtf(spark, str(p))).collect()
    assert len(f) == 1 and f[0]["start"] == 100 and f[0]["attrs"]["tag"] == ["a", "b"] and f[0]["score"] is None


def test_gene_set_files(spark, tmp_path):
    good = tmp_path / "good.csv"
    good.write_text("gs_name,entrez_gene\nSET_A,1\nSET_A,2\n")
    bad = tmp_path / "bad.csv"
    bad.write_text("name,entrez_gene\nSET_B,3\n")
    assert read_gene_sets(spark, [str(good)]).count() == 2
    with pytest.raises(ValueError, match="gs_name"):
        read_gene_sets(spark, [str(bad)])


def test_bundle_round_trip(spark, tmp_path):
    df = spark.range(5).withColumn("x", F.col("id") * 2)
    save_tables(spark, {"model": df}, str(tmp_path / "b"))
    back = load_tables(spark, str(tmp_path / "b"), ["model"])["model"]
    assert sorted(r["x"] for r in back.collect()) == [0, 2, 4, 6, 8]
    with pytest.raises(FileNotFoundError):
        load_tables(spark, str(tmp_path / "b"), ["missing"])


def test_tsv_sheet(spark, tmp_path):
    p = tmp_path / "units.tsv"
    p.write_text("sample\tunit\tcondition\tfq1\tfq2\tstrandedness\nA-1\tl1\tControl\ta.fq\t\treverse\nB-2\tl1\tKO\tb.fq\tb2.fq\t\n")
    rows = read_units(spark, str(p)).orderBy("sheet_pos").collect()
    assert [(r["sample"], r["fq2"], r["strandedness"], r["sheet_pos"]) for r in rows] == [("A-1", None, "reverse", 0), ("B-2", "b2.fq", None, 1)]


def test_alignments_are_read_from_folders_uris_and_names_with_blanks(spark, tmp_path):
    line = "\t".join(["q", "0", "1", "5", "255", "4M", "*", "0", "0", "ACGT", "IIII", "NH:i:1"])
    places = {"folder": "folder/part+1.sam", "uri": "uri.sam", "blank": "my reads 100%.sam", "folder2": "folder2/x.sam"}
    (tmp_path / "folder").mkdir()
    (tmp_path / "folder2").mkdir()
    for name, place in places.items():
        (tmp_path / place).write_text(f"@HD\tVN:1.6\n{line}\n".replace("q\t", f"{name}\t"))
    paths = {"folder": f"{tmp_path}/folder/", "uri": f"file://{tmp_path}/uri.sam", "blank": f"{tmp_path}/my reads 100%.sam", "folder2": f"file:{tmp_path}/folder2"}
    manifest = spark.createDataFrame([(name, "1", path) for name, path in paths.items()], "sample string, unit string, path string")
    assert sorted((r["sample"], r["qname"]) for r in read_sam(spark, manifest).collect()) == sorted((n, n) for n in places)
    (tmp_path / "empty").mkdir()
    with pytest.raises(FileNotFoundError):
        read_sam(spark, manifest.union(spark.createDataFrame([("e", "1", f"{tmp_path}/empty")], manifest.schema)))
