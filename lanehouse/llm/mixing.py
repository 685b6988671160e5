"""Mixes a document collection to target token shares of its sources, languages and topics."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lanehouse.session import prepare

#: Exponent that flattens the natural shares of a marginal: 1 keeps them, 0 makes all values equal.
TEMPER = 0.9
#: Sweeps over all marginals end when no share is further than this from its target.
TOLERANCE = 1e-9
MAX_SWEEPS = 1000
#: Share of the mix that may be missing where documents are too rare for their target. Without it, one
#: document of a rare value would set how much of all others is kept.
MISSING = 0.01


def rake(cells: np.ndarray, targets: Sequence[np.ndarray]) -> np.ndarray:
    """Iterative proportional fitting: scale ``cells`` until every marginal has its target shares.

    Targets of values without any tokens are dropped and the others keep their proportions. Targets that
    contradict each other on empty cells end at the last sweep's compromise.
    """
    fitted = cells / max(cells.sum(), 1e-300)
    wanted = []
    for axis, target in enumerate(targets):
        present = cells.sum(axis=tuple(i for i in range(cells.ndim) if i != axis)) > 0
        t = np.where(present, target, 0.0)
        wanted.append(t / t.sum() if t.sum() > 0 else present / max(present.sum(), 1))
    for _ in range(MAX_SWEEPS):
        worst = 0.0
        for axis, target in enumerate(wanted):
            others = tuple(i for i in range(cells.ndim) if i != axis)
            now = fitted.sum(axis=others)
            worst = max(worst, float(np.abs(now - target).max(initial=0.0)))
            factor = np.divide(target, now, out=np.zeros_like(now), where=now > 0)
            fitted = fitted * factor.reshape([-1 if i == axis else 1 for i in range(cells.ndim)])
        if worst < TOLERANCE:
            break
    return fitted


def inclusion(cells: np.ndarray, fitted: np.ndarray, token_share: float | None = None, missing: float = 0.0) -> np.ndarray:
    """Probability with which a document of each cell is kept.

    Proportional to fitted over present tokens, but at most 1. As many tokens as possible stay while cells
    that would need copies lack no more than the share ``missing`` of the mix; with 0 the target shares are
    met exactly. With ``token_share``, that share of all tokens is kept instead. The scale is found by
    bisection.
    """
    ratio = np.divide(fitted, cells, out=np.zeros_like(fitted), where=cells > 0)
    if not ratio.any():
        return ratio
    if token_share is None and not missing:
        return ratio / ratio.max()
    wanted = ratio * cells

    def small(scale: float) -> bool:
        kept = (np.minimum(1, ratio * scale) * cells).sum()
        return kept < token_share * cells.sum() if token_share is not None else kept >= (1 - missing) * scale * wanted.sum()

    low, high = 0.0, 1.0 / ratio[ratio > 0].min()
    for _ in range(200):
        scale = (low + high) / 2
        low, high = (scale, high) if small(scale) else (low, scale)
    return np.minimum(1, ratio * high)


def token_count(text: Column) -> Column:
    """Words between white space; a null or blank text has none."""
    return F.regexp_count(F.coalesce(text, F.lit("")), F.lit(r"\S+")).cast("long")


def topic_of(text: Column) -> Column:
    """A coarse topic from the form of a text: tabular, marked-up or running prose."""
    size = F.greatest(F.length(text), F.lit(1))
    bars = F.length(text) - F.length(F.replace(text, F.lit("|"), F.lit("")))
    return (F.when(text.isNull() | (text == ""), "empty").when(bars * 50 > size, "table").otherwise("prose"))


def mix_to_targets(docs: DataFrame, marginals: Mapping[str, Column], targets: Mapping[str, Mapping[str | None, float]] | None = None,
                   token_share: float | None = None, seed: int = 11) -> DataFrame:
    """Sample ``docs`` so that token shares of every marginal meet their targets.

    ``marginals`` names the grouping expressions. ``targets`` gives the wanted share of each value; a
    marginal without targets gets its natural shares flattened by ``TEMPER``. Values absent from given
    targets count together under the null value, whose target is 0 unless given. The tokens of every
    combination of values are counted over all documents in Spark; only these counts, at most the
    product of the numbers of values, reach the driver for the fitting. Values too rare for their target
    are kept whole; at most the share ``MISSING`` of the mix is lacking for them.

    Returns the kept rows with ``keep_probability`` added (an existing column of that name is replaced).
    A row is drawn by a hash of ``doc_id`` and text, so reruns agree and equal rows stay or go together.
    Nulls in a marginal are a value of their own. Documents without tokens are kept when their cell has a
    probability above 0, and dropped when no document of it has tokens.
    """
    names = list(marginals)
    columns = []
    for name in names:
        value = marginals[name].cast("string")
        listed = [v for v in (targets or {}).get(name, {}) if v is not None]
        columns.append((F.when(value.isin(listed), value) if listed else value).alias(name))
    counted = docs.select(*columns, token_count(F.col("text")).alias("tokens"))
    rows = counted.groupBy(*names).agg(F.sum("tokens").alias("tokens")).collect()
    values = [sorted({r[n] for r in rows}, key=lambda v: (v is None, v or "")) for n in names]
    cells = np.zeros([len(v) for v in values])
    for r in rows:
        cells[tuple(v.index(r[n]) for v, n in zip(values, names))] = r["tokens"] or 0
    wanted = []
    for axis, name in enumerate(names):
        natural = cells.sum(axis=tuple(i for i in range(cells.ndim) if i != axis)) / max(cells.sum(), 1)
        given = (targets or {}).get(name)
        wanted.append(np.array([given.get(v, 0.0) for v in values[axis]]) if given else natural**TEMPER * (natural > 0))
    keep = inclusion(cells, rake(cells, wanted), token_share, MISSING) if rows else cells
    table = [(*(v[i] for v, i in zip(values, at)), float(p)) for at, p in np.ndenumerate(keep)] if rows else []
    schema = ", ".join(f"_m{i} string" for i in range(len(names))) + ", keep_probability double"
    chances = F.broadcast(docs.sparkSession.createDataFrame(table, schema))
    drawn = F.pmod(F.xxhash64(F.lit(seed), "doc_id", "text"), F.lit(1 << 52)) / float(1 << 52)
    match = F.lit(True)
    for i, c in enumerate(columns):
        match = match & F.col(f"_v{i}").eqNullSafe(F.col(f"_m{i}"))
    marked = docs.drop("keep_probability").withColumns({f"_v{i}": c for i, c in enumerate(columns)} | {"_draw": drawn})
    return (marked.join(chances, match).where(F.col("_draw") < F.col("keep_probability"))
            .drop("_draw", *(f"_{x}{i}" for i in range(len(names)) for x in "vm")))


def standard_marginals() -> dict[str, Column]:
    return {"source": F.col("source"), "language": F.col("lang"), "topic": topic_of(F.col("text"))}


def mixed_documents_job(spark: SparkSession, root: str) -> DataFrame:
    """Documents sampled so that sources, languages and topics get flattened token shares."""
    prepare(spark)
    docs = spark.read.parquet(f"{root}/documents.parquet")
    return mix_to_targets(docs, standard_marginals()).select("doc_id", "source", "lang", "keep_probability")
