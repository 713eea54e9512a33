"""Gene-set enrichment jobs over the lookup and catalogue tables.

Tables used: ``gene_xref`` (species, ensembl_gene_id, external_gene_name,
entrezgene_id) and ``gene_set_members`` (gs_cat, gs_name, gs_description,
entrez_gene, species).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import enrichment as G
from ..sources.tables import read_table

# DuckDB statements of what the lookup and catalogue jobs return (tests compare the jobs with them)
GENE_MAP_SQL = """
SELECT DISTINCT ensembl_gene_id, external_gene_name, entrezgene_id FROM gene_xref WHERE species = 'mouse'
"""

UNIQUE_MAP_SQL = """
SELECT ensembl_gene_id, any_value(entrezgene_id) AS entrezgene_id FROM gene_xref WHERE species = 'mouse'
GROUP BY 1 HAVING count(*) = 1 AND any_value(entrezgene_id) IS NOT NULL
"""

SET_CATALOG_SQL = """
SELECT gs_name, entrez_gene, gs_description FROM gene_set_members WHERE species = 'mouse' AND gs_cat IN ('C2', 'C7')
"""

COMBINED_SETS_SQL = """
SELECT gs_name, list_sort(list(DISTINCT entrez_gene) FILTER (WHERE entrez_gene IS NOT NULL)) AS genes, count(*) AS n_rows
FROM gene_set_members WHERE species = 'mouse' AND gs_cat IN ('C2', 'C7', 'custom') GROUP BY 1
"""

PATHWAY_DESCRIPTIONS_SQL = """
WITH s AS (SELECT gs_name FROM gene_set_members WHERE species = 'mouse' AND entrez_gene IS NOT NULL
           GROUP BY 1 HAVING count(DISTINCT entrez_gene) BETWEEN 15 AND 500)
SELECT DISTINCT m.gs_name, m.gs_description FROM gene_set_members m JOIN s USING (gs_name) WHERE m.species = 'mouse'
"""


def load_gene_map(spark: SparkSession, data_dir: str, species: str = "mouse") -> DataFrame:
    """Distinct gene id mappings of one species."""
    return G.load_gene_map(read_table(spark, data_dir, "gene_xref"), species)


def unique_entrez_map(spark: SparkSession, data_dir: str, species: str = "mouse") -> DataFrame:
    """Genes with exactly one mapping row and a non-null Entrez id."""
    return G.unique_id_map(read_table(spark, data_dir, "gene_xref"), species)


def load_set_catalog(spark: SparkSession, data_dir: str, species: str = "mouse", categories: tuple[str, ...] = ("C2", "C7")) -> DataFrame:
    """Catalogue rows of the chosen categories, repeats kept."""
    return G.load_set_catalog(read_table(spark, data_dir, "gene_set_members"), species, categories)


def combine_gene_sets(spark: SparkSession, data_dir: str, species: str = "mouse") -> DataFrame:
    """Catalogue (C2, C7) and custom sets merged by name into one member list per set."""
    members = read_table(spark, data_dir, "gene_set_members")
    catalog = G.load_set_catalog(members, species, ("C2", "C7"))
    custom = G.load_set_catalog(members, species, ("custom",))
    return G.combine_gene_sets(catalog, custom)


def describe_pathways(spark: SparkSession, data_dir: str, species: str = "mouse", min_size: int = 15, max_size: int = 500) -> DataFrame:
    """Descriptions of every set of testable size (distinct non-null members in bounds)."""
    members = read_table(spark, data_dir, "gene_set_members")
    sized = G.set_members(members, species).groupBy("gs_name").agg(F.count(F.lit(1)).alias("n"))
    names = sized.filter((F.col("n") >= min_size) & (F.col("n") <= max_size)).select("gs_name")
    return G.describe_pathways(names, members, species).select("gs_name", "gs_description")
