"""DuckDB SQL stating what the sheet and count-matrix jobs return.

Each constant is a complete query over views named like the tables
(``seq_units``, ``gene_counts``, ``gene_xref``, ``gene_annotation``); tests
compare the Spark jobs with them.  Sheet order is the stored row order.
"""

SHEET_ROWS = """
su AS (SELECT *, row_number() OVER () - 1 AS sheet_pos FROM seq_units),
d AS (SELECT sample, unit, condition, individual, batch, replicate, label, fq1, fq2, strandedness,
             min(sheet_pos) AS sheet_pos FROM su GROUP BY ALL),
vu AS (SELECT * FROM d
       WHERE condition IS NOT NULL AND (strandedness IS NULL OR strandedness IN ('none', 'yes', 'reverse'))
       QUALIFY row_number() OVER (PARTITION BY sample, unit ORDER BY sheet_pos) = 1)
"""

VALID_COUNTS = SHEET_ROWS + """,
gl AS (SELECT DISTINCT sample, unit, line_no, gene_id, unstranded, forward, reverse FROM gene_counts WHERE line_no >= 4),
sel AS (SELECT gl.gene_id, gl.sample, gl.unit,
               CASE WHEN vu.strandedness IS NULL OR vu.strandedness = 'none' THEN unstranded
                    WHEN vu.strandedness = 'yes' THEN forward ELSE reverse END AS count
        FROM gl JOIN vu USING (sample, unit)),
sums AS (SELECT gene_id, sample, CAST(sum(count) AS BIGINT) AS count, CAST(count(*) AS INTEGER) AS n_units
         FROM sel GROUP BY ALL),
samples AS (SELECT sample, min(sheet_pos) AS first,
                   first(condition ORDER BY sheet_pos) FILTER (WHERE condition IS NOT NULL) AS condition,
                   first(individual ORDER BY sheet_pos) FILTER (WHERE individual IS NOT NULL) AS individual,
                   first(batch ORDER BY sheet_pos) FILTER (WHERE batch IS NOT NULL) AS batch,
                   first(replicate ORDER BY sheet_pos) FILTER (WHERE replicate IS NOT NULL) AS replicate,
                   first(label ORDER BY sheet_pos) FILTER (WHERE label IS NOT NULL) AS label
            FROM vu GROUP BY sample),
genes AS (SELECT DISTINCT gene_id FROM sel),
cm AS (SELECT g.gene_id, s.sample, coalesce(x.count, 0) AS count
       FROM genes g CROSS JOIN samples s LEFT JOIN sums x ON x.gene_id = g.gene_id AND x.sample = s.sample)
"""

DENSE_COUNT_MATRIX = "WITH " + VALID_COUNTS + "SELECT gene_id, sample, count FROM cm"

UNIT_SUMS = "WITH " + VALID_COUNTS + "SELECT gene_id, sample, count, n_units FROM sums"

SAMPLE_SHEET = """
WITH su AS (SELECT *, row_number() OVER () - 1 AS sheet_pos FROM seq_units),
d AS (SELECT sample, unit, condition, individual, batch, replicate, label, fq1, fq2, strandedness,
             min(sheet_pos) AS sheet_pos FROM su GROUP BY ALL),
s AS (SELECT sample, min(sheet_pos) AS first,
             first(condition ORDER BY sheet_pos) FILTER (WHERE condition IS NOT NULL) AS condition,
             first(individual ORDER BY sheet_pos) FILTER (WHERE individual IS NOT NULL) AS individual,
             first(batch ORDER BY sheet_pos) FILTER (WHERE batch IS NOT NULL) AS batch,
             CAST(count(DISTINCT unit) AS INTEGER) AS n_units,
             count(DISTINCT condition) > 1 OR count(DISTINCT individual) > 1 OR count(DISTINCT batch) > 1
               OR (count(condition) > 0 AND count(condition) < count(*)) AS conflicting
      FROM d GROUP BY sample)
SELECT sample, CAST(row_number() OVER (ORDER BY first) - 1 AS INTEGER) AS sample_idx,
       condition, individual, batch, n_units, conflicting
FROM s
"""

UNIT_COUNT_LINES = """
SELECT DISTINCT g.sample, g.unit, g.gene_id, g.unstranded, g.forward, g.reverse
FROM (SELECT DISTINCT * FROM gene_counts WHERE line_no >= 4) g
WHERE (g.sample, g.unit) IN (SELECT (sample, unit) FROM seq_units)
"""

STRAND_SELECTION = """
WITH su AS (SELECT *, row_number() OVER () - 1 AS sheet_pos FROM seq_units),
u AS (SELECT sample, unit, strandedness FROM su
      QUALIFY row_number() OVER (PARTITION BY sample, unit ORDER BY sheet_pos) = 1),
gl AS (SELECT DISTINCT sample, unit, line_no, gene_id, unstranded, forward, reverse FROM gene_counts WHERE line_no >= 4)
SELECT gl.sample, gl.unit, gl.gene_id,
       CASE WHEN u.strandedness IS NULL OR u.strandedness = 'none' THEN unstranded
            WHEN u.strandedness = 'yes' THEN forward
            WHEN u.strandedness = 'reverse' THEN reverse END AS count,
       CASE WHEN u.strandedness IS NOT NULL AND u.strandedness NOT IN ('none', 'yes', 'reverse')
            THEN 'bad_strandedness:' || u.strandedness END AS error
FROM gl JOIN u USING (sample, unit)
"""

UNIT_MATRIX = "WITH " + VALID_COUNTS + """
SELECT g.gene_id, v.sample, v.unit, x.count
FROM genes g CROSS JOIN vu v LEFT JOIN sel x ON x.gene_id = g.gene_id AND x.sample = v.sample AND x.unit = v.unit
"""

REPLICATE_GROUPS = "WITH " + VALID_COUNTS + """,
grp AS (SELECT sample, first, coalesce(replicate, sample) AS "group" FROM samples),
firsts AS (SELECT "group", arg_min(sample, first) AS first_sample, CAST(count(*) AS INTEGER) AS n_samples
           FROM grp GROUP BY 1)
SELECT cm.gene_id, grp."group", f.first_sample AS sample, CAST(sum(cm.count) AS BIGINT) AS count, f.n_samples
FROM cm JOIN grp USING (sample) JOIN firsts f USING ("group")
GROUP BY cm.gene_id, grp."group", f.first_sample, f.n_samples
"""

LOW_COUNT_FILTER = "WITH " + VALID_COUNTS + """
SELECT gene_id, CAST(sum(count) AS BIGINT) AS total, CAST(count(*) FILTER (WHERE count = 0) AS INTEGER) AS zero_samples
FROM cm GROUP BY gene_id HAVING sum(count) > 1
"""

GENE_VERSION_STRIP = """
WITH ids AS (SELECT DISTINCT regexp_extract(attribute, '(?:^|;)\\s*gene_id\\s+"([^"]*)"', 1) AS gene_id
             FROM gene_annotation WHERE regexp_matches(attribute, '(?:^|;)\\s*gene_id\\s+"'))
SELECT gene_id, regexp_replace(gene_id, '\\.\\d*', '', 'g') AS stripped FROM ids
"""

GENE_SYMBOLS = """
WITH g AS (SELECT DISTINCT regexp_replace(gene_id, '\\.\\d*', '', 'g') AS gene_id FROM gene_counts WHERE line_no >= 4),
s AS (SELECT ensembl_gene_id, min(external_gene_name) AS sym FROM gene_xref
      WHERE species = 'mouse' AND external_gene_name IS NOT NULL GROUP BY 1)
SELECT g.gene_id, coalesce(s.sym, g.gene_id) AS gene_name FROM g LEFT JOIN s ON s.ensembl_gene_id = g.gene_id
"""

FACTOR_LEVELS = """
WITH lv AS (SELECT DISTINCT 'condition' AS factor, condition AS level FROM seq_units WHERE condition IS NOT NULL
            UNION SELECT DISTINCT 'individual', individual FROM seq_units WHERE individual IS NOT NULL
            UNION SELECT DISTINCT 'batch', batch FROM seq_units WHERE batch IS NOT NULL),
p AS (SELECT *, CASE level WHEN 'control' THEN 0 WHEN 'Control' THEN 1 WHEN 'CONTROL' THEN 2 ELSE 3 END AS prio FROM lv),
b AS (SELECT *, CASE WHEN prio < 3 AND prio = min(prio) OVER (PARTITION BY factor) THEN 0 ELSE 1 END AS k FROM p)
SELECT factor, level, CAST(row_number() OVER (PARTITION BY factor ORDER BY k, CAST(level AS BLOB)) - 1 AS INTEGER) AS position
FROM b
"""

SIZE_FACTORS = "WITH " + VALID_COUNTS + """,
kept AS (SELECT gene_id FROM cm GROUP BY gene_id HAVING sum(count) > 1 AND min(count) > 0),
lg AS (SELECT gene_id, sample, ln(count) AS l FROM cm WHERE gene_id IN (SELECT gene_id FROM kept)),
r AS (SELECT sample, l - avg(l) OVER (PARTITION BY gene_id) AS ratio FROM lg)
SELECT sample, exp(median(ratio)) AS size_factor FROM r GROUP BY sample
"""

GENE_MOMENTS = "WITH " + VALID_COUNTS + """,
kept AS (SELECT gene_id FROM cm GROUP BY gene_id HAVING sum(count) > 1),
nz AS (SELECT gene_id FROM cm WHERE gene_id IN (SELECT gene_id FROM kept) GROUP BY gene_id HAVING min(count) > 0),
lg AS (SELECT gene_id, sample, ln(count) AS l FROM cm WHERE gene_id IN (SELECT gene_id FROM nz)),
r AS (SELECT sample, l - avg(l) OVER (PARTITION BY gene_id) AS ratio FROM lg),
sf AS (SELECT sample, exp(median(ratio)) AS size_factor FROM r GROUP BY sample),
q AS (SELECT cm.gene_id, cm.count, cm.count / sf.size_factor AS q FROM cm JOIN sf USING (sample)
      WHERE cm.gene_id IN (SELECT gene_id FROM kept))
SELECT gene_id, avg(q) AS base_mean, var_samp(q) AS variance,
       CAST(count(*) FILTER (WHERE count = 0) AS INTEGER) AS zero_samples
FROM q GROUP BY gene_id
"""

SHEET_MATRIX_AGREEMENT = """
WITH su AS (SELECT *, row_number() OVER () - 1 AS sheet_pos FROM seq_units),
s AS (SELECT sample, CAST(row_number() OVER (ORDER BY min(sheet_pos)) - 1 AS INTEGER) AS sample_idx FROM su GROUP BY sample),
m AS (SELECT DISTINCT sample FROM gene_counts)
SELECT coalesce(s.sample, m.sample) AS sample, s.sample IS NOT NULL AS in_sheet, m.sample IS NOT NULL AS in_matrix, s.sample_idx
FROM s FULL JOIN m ON s.sample = m.sample
"""

CONTRAST_SUBSET = "WITH " + VALID_COUNTS + """
SELECT cm.gene_id, cm.sample, s.condition, cm.count FROM cm JOIN samples s USING (sample)
WHERE s.condition IN ('KO', 'Control')
"""

DEPTH_NORMALIZED_RATIO = "WITH " + VALID_COUNTS + """,
kept AS (SELECT gene_id FROM cm GROUP BY gene_id HAVING sum(count) > 1),
nz AS (SELECT gene_id FROM cm WHERE gene_id IN (SELECT gene_id FROM kept) GROUP BY gene_id HAVING min(count) > 0),
lg AS (SELECT gene_id, sample, ln(count) AS l FROM cm WHERE gene_id IN (SELECT gene_id FROM nz)),
r AS (SELECT sample, l - avg(l) OVER (PARTITION BY gene_id) AS ratio FROM lg),
sf AS (SELECT sample, exp(median(ratio)) AS size_factor FROM r GROUP BY sample),
q AS (SELECT cm.gene_id, s.condition, cm.count / sf.size_factor AS q FROM cm JOIN sf USING (sample) JOIN samples s USING (sample)
      WHERE cm.gene_id IN (SELECT gene_id FROM kept)),
rt AS (SELECT regexp_replace(gene_id, '\\.\\d*', '', 'g') AS gene_id,
              log2((avg(q) FILTER (WHERE condition = 'KO') + 1) / (avg(q) FILTER (WHERE condition = 'Control') + 1)) AS ratio
       FROM q GROUP BY q.gene_id),
nm AS (SELECT regexp_replace(regexp_extract(attribute, '(?:^|;)\\s*gene_id\\s+"([^"]*)"', 1), '\\.\\d*', '', 'g') AS gene_id,
              min(regexp_extract(attribute, '(?:^|;)\\s*gene_name\\s+"([^"]*)"', 1))
                FILTER (WHERE regexp_matches(attribute, '(?:^|;)\\s*gene_name\\s+"')) AS name
       FROM gene_annotation GROUP BY 1),
top AS (SELECT gene_id, ratio, CAST(row_number() OVER (ORDER BY abs(ratio) DESC, gene_id) AS INTEGER) AS rank FROM rt)
SELECT top.gene_id, coalesce(nm.name, top.gene_id) AS gene_name, ratio, rank
FROM top LEFT JOIN nm USING (gene_id) WHERE rank <= 100
"""

SHEET_VIOLATIONS = """
WITH su AS (SELECT *, row_number() OVER () - 1 AS sheet_pos FROM seq_units),
d AS (SELECT *, row_number() OVER (PARTITION BY sample, unit ORDER BY sheet_pos) AS dup FROM su),
v AS (SELECT sample, unit, 'missing:sample' AS rule, sample AS value FROM d WHERE sample IS NULL OR sample = ''
      UNION ALL SELECT sample, unit, 'missing:unit', unit FROM d WHERE unit IS NULL OR unit = ''
      UNION ALL SELECT sample, unit, 'missing:condition', condition FROM d WHERE condition IS NULL OR condition = ''
      UNION ALL SELECT sample, unit, 'missing:fq1', fq1 FROM d WHERE fq1 IS NULL OR fq1 = ''
      UNION ALL SELECT sample, unit, 'missing:individual', NULL FROM d WHERE individual IS NULL
      UNION ALL SELECT sample, unit, 'missing:batch', NULL FROM d WHERE batch IS NULL
      UNION ALL SELECT sample, unit, 'bad_strandedness', strandedness FROM d
                WHERE strandedness IS NOT NULL AND strandedness NOT IN ('none', 'yes', 'reverse')
      UNION ALL SELECT sample, unit, 'repeated_unit', unit FROM d WHERE dup > 1)
SELECT sample, unit, rule, min(value) AS value, count(*) AS n FROM v GROUP BY ALL
"""
