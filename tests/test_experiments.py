"""Experiments without a sheet of units: exact likelihoods, outliers, numeric covariates and planted effects."""

import numpy as np
import pytest

from sparkexpr.operators import model as M
from sparkexpr.operators import nbkernels as K
from sparkexpr.operators import sheet as S


def draws(rng, mu, disp):
    return rng.negative_binomial(1 / disp, 1 / (1 + disp * mu)).astype(float)


def test_likelihood_peaks_where_a_fine_search_finds_it():
    rng = np.random.default_rng(4)
    sf, x = np.exp(rng.normal(0, 0.3, 10)), np.repeat(np.eye(2), 5, axis=0)
    y = draws(rng, np.exp(rng.uniform(-1, 6, (60, 1))) * sf, 0.3)
    y = y[(y[:, :5].sum(axis=1) > 0) & (y[:, 5:].sum(axis=1) > 0)]
    beta, cov, _, done, _ = K.max_likelihood(y, sf, x, np.full(len(y), 0.3))
    assert done.all()
    for level, cols in enumerate((slice(0, 5), slice(5, 10))):
        low, high = np.full(len(y), -12.0), np.full(len(y), 12.0)
        for _ in range(80):  # the score of a single level falls steadily
            mid = (low + high) / 2
            mu = np.exp(mid)[:, None] * sf[cols]
            up = ((y[:, cols] - mu) / (1 + 0.3 * mu)).sum(axis=1) > 0
            low, high = np.where(up, mid, low), np.where(up, high, mid)
        assert np.allclose(beta[:, level], low, atol=1e-7)
        mu = np.exp(low)[:, None] * sf[cols]
        assert np.allclose(cov[:, level, level], 1 / (mu / (1 + 0.3 * mu)).sum(axis=1), rtol=1e-5)


def tables(spark, folder, name, samples, schema, y, genes):
    names = [row[0] for row in samples]
    spark.createDataFrame(samples, schema).write.parquet(f"{folder}/{name}_samples.parquet")
    rows = [(s, g, int(v)) for g, row in zip(genes, y) for s, v in zip(names, row) if v]
    rows += rows[:50] + [("unlisted", g, 10**6) for g in genes]
    spark.createDataFrame(rows, "sample string, gene_id string, count long").write.parquet(f"{folder}/{name}_counts.parquet")


def test_the_model_is_fitted_in_one_python_step(spark):
    spec = M.ModelSpec(np.ones((4, 1)), ["Intercept"], list("abcd"), np.ones(4), True)
    genes = spark.createDataFrame([("g", [1, 2, 3, 4])], "gene_id string, counts array<long>")
    disp = M.gene_dispersions(genes, spec)
    plan = M.fit_glm(disp, spec, M.Trend(0.1, 1.0, True, 1), 0.1, 0.5)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("MapInPandas") == 2
