"""DuckDB statements stating what the alignment and read jobs return.

Views are named like the tables (``aligned_reads``, ``gene_annotation``,
``seq_units``, ``fastq_records``).  CIGAR walking is spelled out with list
unnesting and running sums, independently of the Spark expressions.
"""

PARSED_RECORDS = """
SELECT sample, unit, qname AS read_id, flag, CASE WHEN rname <> '*' THEN rname END AS chrom,
       CASE WHEN rname <> '*' THEN pos - 1 END AS start, mapq, cigar,
       CASE WHEN rnext = '=' THEN rname WHEN rnext <> '*' THEN rnext END AS mate_chrom,
       CASE WHEN pnext <> 0 THEN pnext - 1 END AS mate_start, tlen,
       CAST(CASE WHEN regexp_matches(tags, '(^|\\t)NH:i:\\d+') THEN regexp_extract(tags, '(?:^|\\t)NH:i:(\\d+)', 1) END AS INTEGER) AS nh
FROM aligned_reads
"""

RECORD_CLASSES = """
WITH r AS (SELECT DISTINCT * FROM aligned_reads),
c AS (SELECT *, CASE WHEN flag & 512 <> 0 THEN 'qc_failed' WHEN flag & 1024 <> 0 THEN 'duplicate'
                     WHEN flag & 256 <> 0 THEN 'secondary' WHEN flag & 4 <> 0 THEN 'unmapped'
                     WHEN mapq < 30 THEN 'non_unique' ELSE 'unique' END AS cls FROM r),
w AS (SELECT sample, unit,
        count(*) AS total,
        count(*) FILTER (WHERE cls = 'qc_failed') AS qc_failed, count(*) FILTER (WHERE cls = 'duplicate') AS duplicate,
        count(*) FILTER (WHERE cls = 'secondary') AS secondary, count(*) FILTER (WHERE cls = 'unmapped') AS unmapped,
        count(*) FILTER (WHERE cls = 'non_unique') AS non_unique, count(*) FILTER (WHERE cls = 'unique') AS "unique",
        count(*) FILTER (WHERE cls = 'unique' AND flag & 64 <> 0) AS read1, count(*) FILTER (WHERE cls = 'unique' AND flag & 128 <> 0) AS read2,
        count(*) FILTER (WHERE cls = 'unique' AND flag & 16 <> 0) AS reverse, count(*) FILTER (WHERE cls = 'unique' AND flag & 16 = 0) AS forward,
        count(*) FILTER (WHERE cls = 'unique' AND contains(cigar, 'N')) AS spliced,
        count(*) FILTER (WHERE cls = 'unique' AND NOT contains(cigar, 'N')) AS non_spliced,
        count(*) FILTER (WHERE cls = 'unique' AND flag & 2 <> 0) AS proper_pair,
        count(*) FILTER (WHERE cls = 'unique' AND rnext <> '=' AND rnext <> '*') AS mate_other_chrom
      FROM c GROUP BY ALL)
UNPIVOT w ON total, qc_failed, duplicate, secondary, unmapped, non_unique, "unique", read1, read2, reverse, forward,
             spliced, non_spliced, proper_pair, mate_other_chrom INTO NAME metric VALUE records
"""

GC_HISTOGRAM = """
WITH r AS (SELECT DISTINCT * FROM aligned_reads WHERE flag & 1796 = 0 AND mapq >= 30 AND length(seq) > 0)
SELECT sample, unit, CAST(round(100.0 * (length(seq) - length(regexp_replace(seq, '[GCgc]', '', 'g'))) / length(seq), 2) AS DOUBLE) AS gc,
       count(*) AS reads
FROM r GROUP BY ALL
"""

UNMAPPED_MATES = """
WITH u AS (SELECT sample, unit, qname, CAST(CASE WHEN flag & 64 <> 0 THEN 1 WHEN flag & 128 <> 0 THEN 2 ELSE 0 END AS INTEGER) AS mate,
                  min({'seq': seq, 'qual': qual}) AS r
           FROM aligned_reads WHERE (flag & 4 <> 0 OR (flag & 1 <> 0 AND flag & 8 <> 0)) AND flag & 256 = 0 GROUP BY ALL)
SELECT sample, unit, qname, mate, r.seq AS seq, r.qual AS qual FROM u
"""

COORDINATE_RANKS = """
WITH k AS (SELECT *, CASE WHEN rname = '*' THEN 23
                          ELSE coalesce(list_position(['1','2','3','4','5','6','7','8','9','10','11','12','13','14','15','16','17','18','19','X','Y','MT'], rname) - 1, 22) END AS ci
           FROM aligned_reads)
SELECT sample, unit, qname, flag, rname, pos, cigar,
       dense_rank() OVER (PARTITION BY sample, unit ORDER BY ci, pos, qname, flag, cigar) AS rank
FROM k
"""

FASTQ_BY_UNIT = """
WITH u AS (SELECT DISTINCT * FROM seq_units),
m AS (SELECT DISTINCT sample, unit, 1 AS mate, fq1 AS path FROM u WHERE fq1 IS NOT NULL
      UNION SELECT DISTINCT sample, unit, 2, fq2 FROM u WHERE fq2 IS NOT NULL)
SELECT m.sample, m.unit, CAST(m.mate AS INTEGER) AS mate, regexp_extract(f.header, '^@?(\\S*)', 1) AS read_id, f.record_index, f.seq, f.qual
FROM fastq_records f JOIN m ON f.fq_path = m.path
"""

UNIT_LAYOUT = """
WITH u AS (SELECT DISTINCT sample, unit, fq1, fq2 FROM seq_units),
lay AS (SELECT DISTINCT sample, unit, CASE WHEN fq2 IS NOT NULL THEN 'paired' ELSE 'single' END AS layout FROM u),
m AS (SELECT DISTINCT sample, unit, 1 AS mate, fq1 AS path FROM u WHERE fq1 IS NOT NULL
      UNION SELECT DISTINCT sample, unit, 2, fq2 FROM u WHERE fq2 IS NOT NULL),
r AS (SELECT m.sample, m.unit, m.mate, f.record_index, regexp_extract(f.header, '^@?(\\S*)', 1) AS rid
      FROM fastq_records f JOIN m ON f.fq_path = m.path),
p AS (SELECT sample, unit, record_index, max(rid) FILTER (WHERE mate = 1) AS r1, max(rid) FILTER (WHERE mate = 2) AS r2,
             count(*) FILTER (WHERE mate = 1) AS n1, count(*) FILTER (WHERE mate = 2) AS n2 FROM r GROUP BY ALL),
a AS (SELECT sample, unit, sum(n1) AS m1, sum(n2) AS m2,
             count(*) FILTER (WHERE r1 IS NULL OR r2 IS NULL OR r1 <> r2) AS bad FROM p GROUP BY ALL)
SELECT lay.sample, lay.unit, lay.layout, CAST(coalesce(m1, 0) AS BIGINT) AS mate1_records,
       CAST(CASE WHEN layout = 'paired' THEN coalesce(m2, 0) ELSE 0 END AS BIGINT) AS mate2_records,
       CASE WHEN layout = 'single' THEN true ELSE coalesce(bad = 0, true) AND coalesce(m1, 0) = coalesce(m2, 0) END AS mates_in_step
FROM lay LEFT JOIN a USING (sample, unit)
"""

TRANSCRIPT_MODELS = """
WITH f AS (SELECT seqname AS chrom, feature, start - 1 AS s, "end" AS e, strand,
                  regexp_extract(attribute, '(?:^|;)\\s*transcript_id\\s+"([^"]*)"', 1) AS tid
           FROM gene_annotation WHERE regexp_matches(attribute, '(?:^|;)\\s*transcript_id\\s+"')),
tx AS (SELECT tid, any_value(chrom) AS chrom, min(s) AS start, max(e) AS "end", any_value(strand) AS strand
       FROM f WHERE feature = 'transcript' GROUP BY tid),
ex AS (SELECT DISTINCT tid, s, e FROM f WHERE feature = 'exon'),
b AS (SELECT tid, list(e - s ORDER BY s, e) AS sizes, list(s ORDER BY s, e) AS starts FROM ex GROUP BY tid),
cds AS (SELECT tid, min(s) AS cs, max(e) AS ce FROM f WHERE feature = 'CDS' GROUP BY tid)
SELECT tx.chrom, tx.start, tx."end", tx.tid AS name, 0 AS score, tx.strand,
       coalesce(cds.cs, tx.start) AS thick_start, coalesce(cds.ce, tx."end") AS thick_end, '0,0,0' AS rgb,
       CAST(coalesce(len(b.sizes), 0) AS INTEGER) AS block_count, coalesce(b.sizes, []) AS block_sizes,
       coalesce(list_transform(b.starts, lambda x: x - tx.start), []) AS block_starts
FROM tx LEFT JOIN b USING (tid) LEFT JOIN cds USING (tid)
"""

CIGAR_WALK = """
recs AS (SELECT DISTINCT sample, unit, qname, flag, rname, pos, cigar FROM aligned_reads WHERE rname <> '*'),
ops0 AS (SELECT *, unnest(regexp_extract_all(cigar, '\\d+[MIDNSHP=X]')) AS op,
                unnest(generate_series(1, len(regexp_extract_all(cigar, '\\d+[MIDNSHP=X]')))) AS i FROM recs),
ops1 AS (SELECT *, CAST(regexp_extract(op, '^(\\d+)', 1) AS BIGINT) AS n, right(op, 1) AS c FROM ops0),
ops AS (SELECT *, pos - 1 + coalesce(sum(CASE WHEN c IN ('M', 'D', 'N', '=', 'X') THEN n ELSE 0 END)
                      OVER (PARTITION BY sample, unit, qname, flag, pos, cigar ORDER BY i ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS off,
               coalesce(sum(CASE WHEN c = 'N' THEN 1 ELSE 0 END)
                      OVER (PARTITION BY sample, unit, qname, flag, pos, cigar ORDER BY i ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS nb
        FROM ops1),
blocks0 AS (SELECT sample, unit, qname, flag, rname, pos, cigar, nb, min(off) AS start, max(off + n) AS "end"
            FROM ops WHERE c IN ('M', '=', 'X', 'D') GROUP BY ALL),
blocks AS (SELECT *, CAST(row_number() OVER (PARTITION BY sample, unit, qname, flag, pos, cigar ORDER BY nb) - 1 AS INTEGER) AS idx FROM blocks0),
introns AS (SELECT sample, unit, qname, flag, rname, pos, cigar, CAST(nb AS INTEGER) AS idx, off AS start, off + n AS "end" FROM ops WHERE c = 'N')
"""

BLOCKS_AND_INTRONS = "WITH " + CIGAR_WALK + """
SELECT sample, unit, qname, flag, rname AS chrom, pos, cigar, 'block' AS kind, idx AS "index", start, "end" FROM blocks
UNION ALL
SELECT sample, unit, qname, flag, rname AS chrom, pos, cigar, 'intron', idx, start, "end" FROM introns
"""

REGION_RECORDS = "WITH " + CIGAR_WALK + """,
reg AS (SELECT DISTINCT seqname AS chrom, start - 1 AS rs, "end" AS re FROM gene_annotation
        WHERE feature = 'exon' AND (starts_with(regexp_extract(attribute, '(?:^|;)\\s*gene_name\\s+"([^"]*)"', 1), 'mt-')
              AND regexp_matches(attribute, '(?:^|;)\\s*gene_name\\s+"')
              OR regexp_matches(regexp_extract(attribute, '(?:^|;)\\s*gene_id\\s+"([^"]*)"', 1), '^[^.]*7(\\.|$)')))
SELECT DISTINCT b.sample, b.unit, b.qname, b.flag, b.rname, b.pos, b.cigar
FROM blocks b JOIN reg ON reg.chrom = b.rname AND b.start < reg.re AND reg.rs < b."end"
"""

JUNCTION_CLASSES = """
WITH r AS (SELECT DISTINCT * FROM aligned_reads WHERE flag & 1796 = 0 AND mapq = 255 AND rname <> '*'),
""" + CIGAR_WALK.replace("recs AS (SELECT DISTINCT sample, unit, qname, flag, rname, pos, cigar FROM aligned_reads WHERE rname <> '*')",
                         "recs AS (SELECT sample, unit, qname, flag, rname, pos, cigar, row_number() OVER () AS rid FROM r)").replace(
    "PARTITION BY sample, unit, qname, flag, pos, cigar", "PARTITION BY rid") + """,
ev AS (SELECT sample, unit, rname, start, "end" FROM introns WHERE "end" - start >= 50),
f AS (SELECT seqname AS chrom, feature, start, "end",
             regexp_extract(attribute, '(?:^|;)\\s*transcript_id\\s+"([^"]*)"', 1) AS tid
      FROM gene_annotation WHERE regexp_matches(attribute, '(?:^|;)\\s*transcript_id\\s+"')),
tx AS (SELECT DISTINCT tid FROM f WHERE feature = 'transcript'),
ex AS (SELECT DISTINCT chrom, tid, start, "end" FROM f WHERE feature = 'exon' AND tid IN (SELECT tid FROM tx)),
ex2 AS (SELECT *, min(start) OVER (PARTITION BY tid) AS fs, max(start) OVER (PARTITION BY tid) AS ls FROM ex),
s1 AS (SELECT DISTINCT chrom, "end" AS p FROM ex2 WHERE start <> ls),
s2 AS (SELECT DISTINCT chrom, start - 1 AS p FROM ex2 WHERE start <> fs),
c AS (SELECT ev.*, (CASE WHEN s1.p IS NOT NULL THEN 1 ELSE 0 END) + (CASE WHEN s2.p IS NOT NULL THEN 1 ELSE 0 END) AS k
      FROM ev LEFT JOIN s1 ON s1.chrom = ev.rname AND s1.p = ev.start LEFT JOIN s2 ON s2.chrom = ev.rname AND s2.p = ev."end")
SELECT sample, unit, CASE k WHEN 2 THEN 'known' WHEN 1 THEN 'partial_novel' ELSE 'complete_novel' END AS class,
       count(*) AS events, count(DISTINCT (rname, start, "end")) AS junctions
FROM c GROUP BY ALL
"""

STRAND_SHARES = """
WITH r AS (SELECT DISTINCT * FROM aligned_reads WHERE flag & 1796 = 0 AND mapq >= 30 AND rname <> '*'),
""" + CIGAR_WALK.replace("recs AS (SELECT DISTINCT sample, unit, qname, flag, rname, pos, cigar FROM aligned_reads WHERE rname <> '*')",
                         "recs AS (SELECT sample, unit, qname, flag, rname, pos, cigar, row_number() OVER () AS rid FROM r)").replace(
    "PARTITION BY sample, unit, qname, flag, pos, cigar", "PARTITION BY rid").replace(
    "blocks0 AS (SELECT sample, unit, qname, flag, rname, pos, cigar, nb,", "blocks0 AS (SELECT rid, sample, unit, qname, flag, rname, pos, cigar, nb,") + """,
t AS (SELECT DISTINCT seqname AS chrom, start - 1 AS ts, "end" AS te, strand FROM gene_annotation WHERE feature = 'transcript'),
hit AS (SELECT b.rid, any_value(b.sample) AS sample, any_value(b.unit) AS unit, any_value(b.flag) AS flag, list(DISTINCT t.strand) AS ss
        FROM blocks b JOIN t ON t.chrom = b.rname AND b.start < t.te AND t.ts < b."end" GROUP BY b.rid),
cls AS (SELECT sample, unit,
               CASE WHEN len(ss) > 1 THEN 'undetermined'
                    WHEN (CASE WHEN flag & 128 <> 0 THEN (CASE WHEN flag & 16 <> 0 THEN '-' ELSE '+' END) <> ss[1]
                               ELSE (CASE WHEN flag & 16 <> 0 THEN '-' ELSE '+' END) = ss[1] END) THEN 'sense'
                    ELSE 'antisense' END AS c FROM hit)
SELECT sample, unit, count(*) FILTER (WHERE c = 'sense') / count(*) AS sense,
       count(*) FILTER (WHERE c = 'antisense') / count(*) AS antisense,
       count(*) FILTER (WHERE c = 'undetermined') / count(*) AS undetermined, count(*) AS records
FROM cls GROUP BY ALL
"""

FRAGMENT_GENES = """
recs AS (SELECT DISTINCT * FROM aligned_reads),
r AS (SELECT sample, unit, qname, flag, rname, pos, cigar,
             CAST(CASE WHEN regexp_matches(tags, '(^|\\t)NH:i:\\d+') THEN regexp_extract(tags, '(?:^|\\t)NH:i:(\\d+)', 1) END AS INTEGER) AS nh,
             CASE WHEN flag & 128 <> 0 THEN (CASE WHEN flag & 16 <> 0 THEN '+' ELSE '-' END)
                  ELSE (CASE WHEN flag & 16 <> 0 THEN '-' ELSE '+' END) END AS fs,
             row_number() OVER () AS rid
      FROM recs WHERE rname <> '*'),
ops0 AS (SELECT *, unnest(regexp_extract_all(cigar, '\\d+[MIDNSHP=X]')) AS op,
                unnest(generate_series(1, len(regexp_extract_all(cigar, '\\d+[MIDNSHP=X]')))) AS i FROM r),
ops1 AS (SELECT *, CAST(regexp_extract(op, '^(\\d+)', 1) AS BIGINT) AS n, right(op, 1) AS c FROM ops0),
ops AS (SELECT *, pos - 1 + coalesce(sum(CASE WHEN c IN ('M', 'D', 'N', '=', 'X') THEN n ELSE 0 END)
                      OVER (PARTITION BY rid ORDER BY i ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS off,
               coalesce(sum(CASE WHEN c IN ('N', 'D') THEN 1 ELSE 0 END)
                      OVER (PARTITION BY rid ORDER BY i ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS nb
        FROM ops1),
blocks AS (SELECT rid, sample, unit, qname, rname, fs, nb, min(off) AS start, max(off + n) AS "end"
           FROM ops WHERE c IN ('M', '=', 'X') GROUP BY ALL),
ex AS (SELECT DISTINCT seqname AS chrom, start - 1 AS s, "end" AS e, strand,
              regexp_extract(attribute, '(?:^|;)\\s*gene_id\\s+"([^"]*)"', 1) AS g
       FROM gene_annotation WHERE feature = 'exon' AND regexp_matches(attribute, '(?:^|;)\\s*gene_id\\s+"')),
hits AS (SELECT b.sample, b.unit, b.qname, ex.g, ex.strand = b.fs AS same
         FROM blocks b JOIN ex ON ex.chrom = b.rname AND b.start < ex.e AND ex.s < b."end"),
hg AS (SELECT sample, unit, qname, count(DISTINCT g) AS nu, count(DISTINCT g) FILTER (WHERE same) AS nf,
              count(DISTINCT g) FILTER (WHERE NOT same) AS nr, min(g) AS gu, min(g) FILTER (WHERE same) AS gf,
              min(g) FILTER (WHERE NOT same) AS gr FROM hits GROUP BY ALL),
mapped AS (SELECT DISTINCT sample, unit, qname FROM blocks),
fm AS (SELECT sample, unit, qname, max(nh) AS nh FROM r GROUP BY ALL),
frag AS (SELECT f.sample, f.unit, f.qname, m.qname IS NOT NULL AS is_mapped, fm.nh,
                coalesce(hg.nu, 0) AS nu, coalesce(hg.nf, 0) AS nf, coalesce(hg.nr, 0) AS nr, hg.gu, hg.gf, hg.gr
         FROM (SELECT DISTINCT sample, unit, qname FROM recs) f
         LEFT JOIN mapped m USING (sample, unit, qname) LEFT JOIN fm USING (sample, unit, qname) LEFT JOIN hg USING (sample, unit, qname))
"""

GENE_FRAGMENT_COUNTS = "WITH " + FRAGMENT_GENES + """,
u AS (SELECT * FROM frag WHERE is_mapped AND nh = 1),
c AS (SELECT sample, unit, gu AS gene_id, 'u' AS m FROM u WHERE nu = 1
      UNION ALL SELECT sample, unit, gf, 'f' FROM u WHERE nf = 1
      UNION ALL SELECT sample, unit, gr, 'r' FROM u WHERE nr = 1),
agg AS (SELECT sample, unit, gene_id, count(*) FILTER (WHERE m = 'u') AS un, count(*) FILTER (WHERE m = 'f') AS fw,
               count(*) FILTER (WHERE m = 'r') AS rv FROM c GROUP BY ALL),
units AS (SELECT DISTINCT sample, unit FROM aligned_reads),
genes AS (SELECT DISTINCT g AS gene_id FROM ex)
SELECT units.sample, units.unit, genes.gene_id, coalesce(un, 0) AS unstranded, coalesce(fw, 0) AS forward, coalesce(rv, 0) AS reverse
FROM units CROSS JOIN genes LEFT JOIN agg ON agg.sample = units.sample AND agg.unit = units.unit AND agg.gene_id = genes.gene_id
"""

ASSIGNMENT_COUNTS = "WITH " + FRAGMENT_GENES + """,
w AS (SELECT sample, unit,
        CAST(count(*) FILTER (WHERE NOT is_mapped) AS DOUBLE) AS "N_unmapped|all",
        CAST(count(*) FILTER (WHERE is_mapped AND coalesce(nh, 1) > 1) AS DOUBLE) AS "N_multimapping|all",
        count(*) FILTER (WHERE is_mapped AND nh = 1) / count(*) AS "unique_rate|all",
        CAST(count(*) FILTER (WHERE is_mapped AND nh = 1 AND nu = 0) AS DOUBLE) AS "N_noFeature|unstranded",
        CAST(count(*) FILTER (WHERE is_mapped AND nh = 1 AND nu > 1) AS DOUBLE) AS "N_ambiguous|unstranded",
        CAST(count(*) FILTER (WHERE is_mapped AND nh = 1 AND nf = 0) AS DOUBLE) AS "N_noFeature|forward",
        CAST(count(*) FILTER (WHERE is_mapped AND nh = 1 AND nf > 1) AS DOUBLE) AS "N_ambiguous|forward",
        CAST(count(*) FILTER (WHERE is_mapped AND nh = 1 AND nr = 0) AS DOUBLE) AS "N_noFeature|reverse",
        CAST(count(*) FILTER (WHERE is_mapped AND nh = 1 AND nr > 1) AS DOUBLE) AS "N_ambiguous|reverse"
      FROM frag GROUP BY ALL),
l AS (UNPIVOT w ON COLUMNS(* EXCLUDE (sample, unit)) INTO NAME k VALUE value)
SELECT sample, unit, split_part(k, '|', 1) AS metric, split_part(k, '|', 2) AS mode, value FROM l
"""

DUPLICATION_HISTOGRAMS = """
WITH r AS (SELECT DISTINCT * FROM aligned_reads WHERE flag & 1796 = 0 AND mapq >= 30),
""" + CIGAR_WALK.replace("recs AS (SELECT DISTINCT sample, unit, qname, flag, rname, pos, cigar FROM aligned_reads WHERE rname <> '*')",
                         "recs AS (SELECT sample, unit, qname, flag, rname, pos, cigar, row_number() OVER () AS rid FROM r)").replace(
    "PARTITION BY sample, unit, qname, flag, pos, cigar", "PARTITION BY rid").replace(
    "blocks0 AS (SELECT sample, unit, qname, flag, rname, pos, cigar, nb,", "blocks0 AS (SELECT rid, sample, unit, qname, flag, rname, pos, cigar, nb,") + """,
pk AS (SELECT rid, any_value(sample) AS sample, any_value(unit) AS unit, any_value(rname) AS rname,
              list({'s': start, 'e': "end"} ORDER BY start) AS bl FROM blocks GROUP BY rid),
unblocked AS (SELECT rid, sample, unit, rname, [] AS bl FROM recs WHERE rid NOT IN (SELECT rid FROM pk)),
byseq AS (SELECT sample, unit, count(*) AS copies FROM r GROUP BY sample, unit, seq),
bypos AS (SELECT sample, unit, count(*) AS copies FROM (SELECT * FROM pk UNION ALL SELECT * FROM unblocked) GROUP BY sample, unit, rname, bl)
SELECT sample, unit, 'sequence' AS method, copies, count(*) AS n FROM byseq GROUP BY ALL
UNION ALL
SELECT sample, unit, 'position', copies, count(*) FROM bypos GROUP BY ALL
"""
