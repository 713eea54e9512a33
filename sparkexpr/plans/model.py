"""Model jobs: negative-binomial fits, tests, shrinkage, rlog and the reports built on them.

Tables used: ``seq_units``, ``gene_counts``, ``gene_xref`` and
``gene_set_members``.  Every job starts from the dense count matrix of
valid units, drops genes with a total of at most 1, computes size factors
and fits the design ``individual + condition`` (or ``condition`` alone when
that design is not of full rank).
"""

from __future__ import annotations

import json
import math
import warnings
from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from dataclasses import asdict, dataclass
from functools import reduce

import numpy as np
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.genes import strip_version
from ..operators import cluster as CL
from ..operators import counts as C
from ..operators import enrichment as G
from ..operators import explore as X
from ..operators import model as M
from ..operators import normalize as N
from ..operators import results as R
from ..operators import sheet as S
from ..operators import shrink as SH
from ..session import new_output_dir
from ..sources.bundle import load_tables, save_tables
from ..sources.files import finished_path, parquet_once, write_once
from ..sources.tables import read_table
from .matrix import matrix

#: Designs to try when the caller names none, richest first.
DESIGNS = (("individual", "condition"), ("condition",))


@dataclass
class Fit:
    """Everything one model fit produces; DataFrames are checkpointed where reused."""

    samples: DataFrame
    conditions: list
    arrays: DataFrame
    spec: M.ModelSpec
    disp: DataFrame
    trend: M.Trend
    var_log: float
    prior_var: float
    model: DataFrame
    contrasts: dict
    baseline: str


def _spread(spark: SparkSession, df: DataFrame, genes_per_task: int = 2000, genes_hint: int = 60_000) -> DataFrame:
    """Round-robin the per-gene rows over enough tasks for the CPU-heavy kernels.

    The task count is sized for ``genes_hint`` genes (an annotation-sized
    bound), so no extra pass is needed to count the genes first.
    """
    parts = max(spark.sparkContext.defaultParallelism, math.ceil(genes_hint / genes_per_task))
    return df.repartition(parts)


def prepare(spark: SparkSession, data_dir: str, terms=None):
    """Count matrix, filtered genes and model design.

    ``terms`` names the design; one that is not of full rank is an error.
    Without it, the first of ``DESIGNS`` that fits is used, with a warning for
    each that does not; the coefficients in ``ModelSpec`` tell which it was.
    """
    cm = matrix(spark, data_dir)
    kept = M.checkpointed(_spread(spark, C.filter_low_counts(cm.arrays).select("gene_id", "counts")))
    factors = N.collect_size_factors(N.size_factors(kept, cm.sample_names), len(cm.sample_names))
    choices = [terms] if terms else DESIGNS
    for chosen in choices:
        design, names, full = S.design_matrix(cm.samples, chosen)
        if full:
            break
        warnings.warn(f"the design {' + '.join(chosen)} is not of full rank with residual degrees of freedom", stacklevel=2)
    else:
        raise ValueError(f"no design of full rank among {choices}")
    rows = design.orderBy("sample_idx").collect()
    spec = M.ModelSpec(np.array([r["x"] for r in rows], dtype=float), names, cm.sample_names, np.array(factors), full)
    return cm, kept, spec


def default_contrasts(cm: C.CountMatrix, spec: M.ModelSpec) -> tuple[dict, str]:
    """Every non-baseline condition level against the baseline, named ``<level>_vs_<baseline>``."""
    levels = S.order_levels([c for c in cm.column("condition") if c is not None])
    base = levels[0]
    return {f"{lv}_vs_{base}": spec.contrast_vector("condition", lv, base) for lv in levels[1:]}, base


def fit(spark: SparkSession, data_dir: str, terms=None, replace_outliers: bool = True) -> Fit:
    cm, kept, spec = prepare(spark, data_dir, terms)
    disp = M.checkpointed(M.gene_dispersions(kept, spec))
    trend = M.dispersion_trend(disp)
    var_log, prior_var = M.dispersion_prior(disp, trend, spec)
    model = M.checkpointed(M.fit_glm(disp, spec, trend, var_log, prior_var, replace_outliers))
    contrasts, base = default_contrasts(cm, spec)
    return Fit(cm.samples, cm.column("condition"), kept, spec, disp, trend, var_log, prior_var, model, contrasts, base)


FIT_TABLES = ("genes", "dispersions", "fitted", "samples")


def save_fit(spark: SparkSession, f: Fit, path: str) -> None:
    """Write a fitted model below ``path``; its design and constants go last, so their presence means it is complete."""
    save_tables(spark, dict(zip(FIT_TABLES, (f.arrays, f.disp, f.model, f.samples))), path)
    constants = {
        "x": f.spec.x.tolist(), "coefficients": f.spec.coefficients, "sample_names": f.spec.sample_names,
        "size_factors": f.spec.size_factors.tolist(), "full_rank": f.spec.full_rank, "trend": asdict(f.trend),
        "var_log": float(f.var_log), "prior_var": float(f.prior_var), "conditions": f.conditions, "baseline": f.baseline,
        "contrasts": {name: np.asarray(v).tolist() for name, v in f.contrasts.items()},
    }
    save_tables(spark, {"constants": spark.createDataFrame([(json.dumps(constants, default=lambda v: v.item()),)], "value string")}, path)


def load_fit(spark: SparkSession, path: str) -> Fit:
    """A model written by :func:`save_fit`; an incomplete one raises."""
    tables = load_tables(spark, path, [*FIT_TABLES, "constants"])
    c = json.loads(tables["constants"].first()["value"])
    spec = M.ModelSpec(np.array(c["x"], dtype=float), c["coefficients"], c["sample_names"], np.array(c["size_factors"]), c["full_rank"])
    contrasts = {name: np.array(v) for name, v in c["contrasts"].items()}
    genes, disp, fitted, samples = (tables[name] for name in FIT_TABLES)
    return Fit(samples, c["conditions"], genes, spec, disp, M.Trend(**c["trend"]), c["var_log"], c["prior_var"], fitted, contrasts, c["baseline"])


def saved_fit(spark: SparkSession, data_dir: str, path: str) -> Fit:
    """The model saved below ``path``, fitted and saved first if there is no complete one."""
    if not finished_path(spark, f"{path}/constants"):
        save_fit(spark, fit(spark, data_dir), path)
    return load_fit(spark, path)


def tested(f: Fit) -> DataFrame:
    """Wald tests of every contrast with Cook's filtering, independent filtering and BH.

    The Wald table is read by several aggregates (cutoff grid, rejection
    curve, final BH) and the filtered table by every shrinkage pass, so both
    are checkpointed instead of re-running the NumPy tasks each time.
    """
    wald = M.checkpointed(M.wald_test(f.model, f.spec, f.contrasts))
    return M.checkpointed(M.independent_filter(wald))


def shrunken(spark: SparkSession, f: Fit, res: DataFrame) -> DataFrame:
    """Shrunken fold changes for every contrast (Cauchy prior with data-estimated scale).

    The prior scales of all contrasts come from one grouped aggregate and the
    posterior modes from one pass over the fitted model.
    """
    scales = SH.prior_scales(res, list(f.contrasts))
    targets = [(name, f"condition_{name.split('_vs_')[0]}", scales[name]) for name in f.contrasts]
    return SH.shrink_contrasts(f.model, res, f.spec, targets)


def _symbols(spark, data_dir, species="mouse"):
    xref = read_table(spark, data_dir, "gene_xref").filter(F.col("species") == species)
    return xref.filter(F.col("external_gene_name").isNotNull()).groupBy(F.col("ensembl_gene_id").alias("_sid")).agg(
        F.min("external_gene_name").alias("_sym")
    )


def with_symbols(spark, data_dir, df: DataFrame) -> DataFrame:
    j = df.withColumn("_sid", strip_version("gene_id")).join(_symbols(spark, data_dir), "_sid", "left")
    return j.withColumn("gene_name", F.coalesce("_sym", "_sid")).drop("_sym", "_sid")


def gene_dispersions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per gene: normalized mean and variance and the Cox-Reid gene-wise dispersion."""
    cm, kept, spec = prepare(spark, data_dir)
    return M.gene_dispersions(kept, spec).drop("counts")


def dispersion_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fitted mean-dispersion trend per gene, with its two coefficients."""
    cm, kept, spec = prepare(spark, data_dir)
    disp = M.checkpointed(M.gene_dispersions(kept, spec))
    t = M.dispersion_trend(disp)
    return disp.select(
        "gene_id", "base_mean", "disp_gene", (F.lit(t.a0) + F.lit(t.a1) / F.col("base_mean")).alias("disp_trend"),
        F.lit(t.a0).alias("a0"), F.lit(t.a1).alias("a1"), F.lit(t.parametric).alias("parametric"),
    )


def dispersion_shrinkage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gene-wise, trend, MAP and final dispersions per gene with the prior width."""
    f = fit(spark, data_dir)
    return f.model.select(
        "gene_id", "base_mean", "disp_gene", "disp_trend", "disp_map", "disp", "disp_outlier",
        F.lit(f.var_log).alias("var_log_disp"), F.lit(f.prior_var).alias("prior_var"),
    )


def nb_glm_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-gene coefficients (log2) and standard errors on the design."""
    f = fit(spark, data_dir)
    return M.model_table(spark, f.model, f.spec)


def wald_tests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per contrast and gene: fold change, standard error, Wald statistic and p-value (no filtering)."""
    f = fit(spark, data_dir)
    return M.wald_test(f.model, f.spec, f.contrasts, cooks_filter=False)


def cooks_outlier_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per gene: the largest Cook's distance, the F cutoff flag and the filtered p-value per contrast."""
    f = fit(spark, data_dir, replace_outliers=False)
    res = M.wald_test(f.model, f.spec, f.contrasts)
    return res.join(f.model.select("gene_id", "max_cooks", "cooks_outlier"), "gene_id").select(
        "contrast", "gene_id", "max_cooks", "cooks_outlier", "pvalue"
    )


def outlier_replacement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Genes whose outlier counts in large design cells were replaced and refit."""
    f = fit(spark, data_dir)
    return f.model.select("gene_id", "replaced", "replaced_samples", "observed", "counts", "disp", "beta", "converged")


def independent_filtering(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per contrast and gene: the chosen base-mean cutoff and the filtered adjusted p-value."""
    f = fit(spark, data_dir)
    return tested(f).select("contrast", "gene_id", "base_mean", "pvalue", "padj", "filter_cutoff", "filter_theta")


def lfc_shrinkage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shrunken fold changes and posterior standard deviations per contrast and gene."""
    f = fit(spark, data_dir)
    return shrunken(spark, f, tested(f))


def rlog_transform(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regularized-log expression per gene and sample at the trend dispersion."""
    f = fit(spark, data_dir)
    return SH.rlog(f.arrays, f.spec, f.trend)


def differential_expression(spark: SparkSession, data_dir: str, out_dir: str | None = None, alpha: float = 0.05) -> DataFrame:
    """Whole model job.

    Fits the model, tests every contrast, shrinks fold changes, and writes
    per contrast the results table (statistics suffixed by contrast, rlog
    values per sample), the up, down and any lists and the MA table, and
    saves the fitted model, sample table, results and rlog values as a
    Parquet bundle for the PCA, heatmap and enrichment jobs.  Returns the
    shrunken results with gene names.
    """
    out = out_dir or new_output_dir(spark, "differential-expression")
    f = fit(spark, data_dir)
    res = tested(f)
    shr = M.checkpointed(shrunken(spark, f, res))
    expr = M.checkpointed(SH.rlog(f.arrays, f.spec, f.trend))
    table = R.results_table(shr, expr)
    names = with_symbols(spark, data_dir, shr.select("gene_id").distinct())
    R.export_results(spark, table, f.spec.sample_names, f"{out}/results", names)
    named = with_symbols(spark, data_dir, shr)
    for c in f.contrasts:
        sub = named.filter(F.col("contrast") == c)
        R.export_gene_lists(spark, R.gene_lists(sub, alpha), f"{out}/lists/{c}")
    ma = R.ma_table(shr)
    write_once(spark, f"{out}/ma.parquet", lambda p: ma.write.parquet(p))
    save_tables(spark, {"model": f.model, "samples": f.samples, "results": shr, "rlog": expr}, f"{out}/bundle")
    return named.select("contrast", "gene_id", "gene_name", "base_mean", "log2_fc", "lfc_se", "pvalue", "padj")


def sample_pca_report(spark: SparkSession, data_dir: str, batch: str | None = "batch", saved: Fit | None = None) -> DataFrame:
    """Whole PCA job: rlog, batch removal by a sheet column, 500 most variable genes, two components.
    ``saved`` is a model to use instead of fitting one."""
    f = saved or fit(spark, data_dir)
    expr = SH.rlog(f.arrays, f.spec, f.trend)
    expr = X.remove_batch_effect(expr, f.samples, batch)
    return X.sample_pca(spark, expr, f.samples, f.spec.sample_names, 500, 2)


def heatmap_report(spark: SparkSession, data_dir: str, alpha: float = 0.05, batch: str | None = "batch", saved: Fit | None = None, results: DataFrame | None = None) -> DataFrame:
    """Whole heatmap job for every contrast: contrast samples only, rlog, batch removal, z-scores of
    up and down genes with their clustered row order, fold change, standard error and effect z.
    ``saved`` and ``results`` are a model and its shrunken results to use instead of fitting one."""
    f = saved or fit(spark, data_dir)
    res = results or M.checkpointed(shrunken(spark, f, tested(f)))
    parts = [_heatmap(spark, f, res, name, alpha, batch) for name in f.contrasts]
    return with_symbols(spark, data_dir, reduce(DataFrame.unionByName, parts))


def _heatmap(spark: SparkSession, f: Fit, results: DataFrame, name: str, alpha: float, batch: str | None) -> DataFrame:
    levels = name.split("_vs_")
    keep_idx = [i for i, c in enumerate(f.conditions) if c in levels]
    sub_names = [f.spec.sample_names[i] for i in keep_idx]
    sub_spec = M.ModelSpec(f.spec.x[keep_idx], f.spec.coefficients, sub_names, f.spec.size_factors[keep_idx], f.spec.full_rank)
    idx = F.array(*[F.lit(i + 1) for i in keep_idx])
    sub_arrays = f.arrays.select("gene_id", F.transform(idx, lambda i: F.element_at("counts", i)).alias("counts"))
    expr = SH.rlog(sub_arrays, sub_spec, f.trend)
    expr = X.remove_batch_effect(expr, f.samples, batch)
    z = X.zscore_genes(expr)
    res = results.filter(F.col("contrast") == name)
    listed = R.significant_genes(res, "up", alpha).unionByName(R.significant_genes(res, "down", alpha)).dropDuplicates(["gene_id"])
    table = M.checkpointed(X.heatmap_table(z, listed, f.samples))
    pos = {s: i for i, s in enumerate(sub_names)}
    ix = F.create_map(*[v for s, i in pos.items() for v in (F.lit(s), F.lit(i))])[F.col("sample")]
    vec = table.withColumn("_i", ix).groupBy("gene_id").agg(
        F.array_sort(F.collect_list(F.struct("_i", "z"))).alias("_s"), F.count("z").alias("_nz"), F.count(F.lit(1)).alias("_n")
    ).filter(F.col("_nz") == F.col("_n")).select("gene_id", F.transform("_s", lambda e: e["z"]).alias("vec"))
    _, order = CL.cluster_with_order(spark, vec)
    ez = X.effect_z(listed).select("gene_id", "effect_z")
    return table.join(order, "gene_id", "left").join(ez, "gene_id", "left").withColumn("contrast", F.lit(name))


def _ranking(spark, data_dir, results: DataFrame, contrast: str):
    res = results.filter(F.col("contrast") == contrast).dropna()
    stats = res.select(strip_version("gene_id").alias("gene_id"), F.col("log2_fc").alias("stat"))
    id_map = G.unique_id_map(read_table(spark, data_dir, "gene_xref"), "mouse")
    ranks = G.rank_genes(stats, id_map)
    return M.checkpointed(G.entrez_ranking(ranks))


def enrichment_tables(spark: SparkSession, data_dir: str, n_perm: int = 1000, seed: int = 1, species: str = "mouse", saved: Fit | None = None, results: DataFrame | None = None):
    """For every contrast: its name, tested-set hits, number of ranked genes, ranked statistics and the
    permutation-tested pathway table.  The model is fitted once, or not at all
    with ``saved`` and its shrunken ``results``."""
    f = saved or fit(spark, data_dir)
    results = results or M.checkpointed(shrunken(spark, f, tested(f)))
    members = read_table(spark, data_dir, "gene_set_members")
    catalog = G.load_set_catalog(members, species, ("C2", "C7", "H", "custom"))
    sets = G.set_members(catalog.withColumn("species", F.lit(species)), species)

    def tables(name):
        ranking = _ranking(spark, data_dir, results, name)
        vec = G.ranked_vector(ranking)
        hits = M.checkpointed(G.tested_sets(sets, ranking))
        return name, hits, len(vec), vec, M.checkpointed(G.enrichment_test(spark, G.enrichment_scores(hits, len(vec)), vec, n_perm, seed))

    return _side_by_side(spark, tables, f.contrasts)


def _side_by_side(spark: SparkSession, job: Callable, items: Iterable) -> list:
    """``job`` of every item.  The Spark jobs of one contrast are short; those of several fill the cluster together."""
    with ThreadPoolExecutor(4) as pool:
        return list(pool.map(inheritable_thread_target(spark)(job), items))


def _per_contrast(tables: Iterable[tuple[str, DataFrame]]) -> DataFrame:
    return reduce(DataFrame.unionByName, [table.withColumn("contrast", F.lit(name)) for name, table in tables])


def enrichment_permutation_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Permutation p-values, normalized scores and BH-adjusted values per contrast and tested set."""
    return _per_contrast((name, tp) for name, _, _, _, tp in enrichment_tables(spark, data_dir))


def refine_enrichment_pvalues(spark: SparkSession, data_dir: str) -> DataFrame:
    """Multilevel Monte Carlo p-values (with log2 error) for sets beyond the permutation floor, per contrast."""
    return _per_contrast((name, G.refine_pvalues(spark, tp, vec, 1000)) for name, _, _, vec, tp in enrichment_tables(spark, data_dir))


def _gsea(spark, data_dir, **model) -> dict[str, DataFrame]:
    """Refined pathway table with leading edges by contrast."""

    def refined(tables):
        name, hits, n, vec, tp = tables
        edges = G.leading_edge(hits, n).select("gs_name", "leading_edge")
        return name, M.checkpointed(G.refine_pvalues(spark, tp, vec, 1000).join(edges, "gs_name", "left"))

    return dict(_side_by_side(spark, refined, enrichment_tables(spark, data_dir, **model)))


def gene_set_enrichment(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Whole enrichment job: rank genes by shrunken fold change, test catalogue and custom sets, and
    write all pathways (with descriptions) and the significant ones with leading-edge gene ids."""
    out = out_dir or new_output_dir(spark, "gene-set-enrichment")
    tables = _gsea(spark, data_dir)
    members, xref = read_table(spark, data_dir, "gene_set_members"), read_table(spark, data_dir, "gene_xref")
    for name, gsea in tables.items():
        described = G.describe_pathways(gsea, members).orderBy(F.col("padj").asc_nulls_last(), "gs_name")
        write_once(spark, f"{out}/{name}/all.parquet", lambda p, t=described: t.write.parquet(p))
        write_once(spark, f"{out}/{name}/all.csv", lambda p, t=described: t.drop("leading_edge").write.csv(p, header=True, nullValue="NA"))
        sig = G.significant_pathways(gsea, xref)
        write_once(spark, f"{out}/{name}/significant.parquet", lambda p, t=sig: t.write.parquet(p))
    return _per_contrast(tables.items()).select("contrast", "gs_name", "size", "es", "nes", "pval", "padj", "log2err", "leading_edge")


def significant_pathways(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per contrast, pathways at padj below 0.05 with leading edges mapped back to all matching gene ids."""
    xref = read_table(spark, data_dir, "gene_xref")
    return _per_contrast((name, G.significant_pathways(gsea, xref)) for name, gsea in _gsea(spark, data_dir).items())


def top_pathways(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per contrast, up to 25 pathways by padj, then nulls dropped, ordered by normalized score."""
    tables = _per_contrast((name, G.top_pathways(gsea, 25)) for name, gsea in _gsea(spark, data_dir).items())
    return tables.select("contrast", "gs_name", "nes", "padj", "neg_log10_padj", "position")


def saved_model_reports(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Fit the count model once, save it, and derive every report from the saved model.

    Writes ``model``, ``results``, ``heatmap``, ``enrichment`` and ``pca``
    below ``out_dir``; a rerun after a stop keeps what is finished and goes on
    with the rest.  Returns an overview of all reports: ``report, contrast,
    item`` (gene, pathway or sample), ``value`` (shrunken log2 fold change,
    effect z, normalized enrichment score or score on the first component) and
    ``padj`` where the report has one.
    """
    out = out_dir or new_output_dir(spark, "saved-model")
    f = saved_fit(spark, data_dir, f"{out}/model")
    results = parquet_once(spark, f"{out}/results", lambda: shrunken(spark, f, tested(f)))
    heatmap = parquet_once(spark, f"{out}/heatmap", lambda: heatmap_report(spark, data_dir, saved=f, results=results))
    pathways = parquet_once(spark, f"{out}/enrichment", lambda: _per_contrast(_gsea(spark, data_dir, saved=f, results=results).items()))
    pca = parquet_once(spark, f"{out}/pca", lambda: sample_pca_report(spark, data_dir, saved=f))
    none = F.lit(None)
    parts = [
        ("results", results, F.col("contrast"), "gene_id", "log2_fc", F.col("padj")),
        ("heatmap", heatmap.dropDuplicates(["contrast", "gene_id"]), F.col("contrast"), "gene_id", "effect_z", none),
        ("enrichment", pathways, F.col("contrast"), "gs_name", "nes", F.col("padj")),
        ("pca", pca.filter("component = 1"), none, "sample", "score", none),
    ]
    return reduce(DataFrame.unionByName, [
        table.select(
            F.lit(report).alias("report"), contrast.cast("string").alias("contrast"), F.col(item).alias("item"),
            F.col(value).alias("value"), padj.cast("double").alias("padj"),
        )
        for report, table, contrast, item, value, padj in parts
    ])
