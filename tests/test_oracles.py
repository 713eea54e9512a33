"""Jobs against DuckDB statements of what they return, on the sf0.01 tables and the odd tables."""

import os

import pytest

import oracle
from sparkexpr.plans import enrichment as PE
from sparkexpr.plans import matrix as PM
from sparkexpr.plans import matrix_sql as MS

CASES = {
    "load_sample_sheet": (PM.load_sample_sheet, MS.SAMPLE_SHEET),
    "load_unit_counts": (PM.load_unit_counts, MS.UNIT_COUNT_LINES),
    "select_strand_counts": (PM.select_strand_counts, MS.STRAND_SELECTION),
    "assemble_unit_matrix": (PM.assemble_unit_matrix, MS.UNIT_MATRIX),
    "sum_technical_replicates": (PM.sum_technical_replicates, MS.UNIT_SUMS),
    "count_matrix": (PM.count_matrix, MS.DENSE_COUNT_MATRIX),
    "count_matrix_roundtrip": (PM.count_matrix_roundtrip, MS.DENSE_COUNT_MATRIX),
    "collapse_replicates": (PM.collapse_replicates, MS.REPLICATE_GROUPS),
    "filter_low_count_genes": (PM.filter_low_count_genes, MS.LOW_COUNT_FILTER),
    "strip_gene_versions": (PM.strip_gene_versions, MS.GENE_VERSION_STRIP),
    "annotate_gene_symbols": (PM.annotate_gene_symbols, MS.GENE_SYMBOLS),
    "reference_levels": (PM.reference_levels, MS.FACTOR_LEVELS),
    "size_factors": (PM.size_factors, MS.SIZE_FACTORS),
    "normalized_gene_moments": (PM.normalized_gene_moments, MS.GENE_MOMENTS),
    "align_sheet_to_matrix": (PM.align_sheet_to_matrix, MS.SHEET_MATRIX_AGREEMENT),
    "contrast_samples": (PM.contrast_samples, MS.CONTRAST_SUBSET),
    "depth_normalized_top_genes": (PM.depth_normalized_top_genes, MS.DEPTH_NORMALIZED_RATIO),
    "load_gene_map": (PE.load_gene_map, PE.GENE_MAP_SQL),
    "unique_entrez_map": (PE.unique_entrez_map, PE.UNIQUE_MAP_SQL),
    "load_set_catalog": (PE.load_set_catalog, PE.SET_CATALOG_SQL),
    "combine_gene_sets": (PE.combine_gene_sets, PE.COMBINED_SETS_SQL),
    "describe_pathways": (PE.describe_pathways, PE.PATHWAY_DESCRIPTIONS_SQL),
}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_duckdb(spark, data_root, folder, name):
    path = os.path.join(data_root, folder)
    if not os.path.isdir(path):
        pytest.skip(f"{path} missing")
    job, sql = CASES[name]
    problems = oracle.compare(job(spark, path), oracle.duck(path), sql)
    assert not problems, problems
