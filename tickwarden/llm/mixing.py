"""Resample a corpus to target mixture weights under soft domain assignments.

A document counts towards every domain in proportion to its posterior, and fully towards its source.
Its sampling *rate* is its expected number of copies in the output. With ``t`` the token counts and
``m`` the memberships, the rates solve

    minimise |sum(rate * t * m) - targets|^2    subject to    0 <= rate <= max_rate

by projected gradient descent from the uniform rate, one Spark aggregation per step. Each step adds
a per-source offset (``lifts``) and ``centred @ step`` to every rate, then clips it. ``centred`` is
the document's posteriors minus their per-source mean (``centre``). The optimiser state is therefore
just a few step vectors and a table with one row per source: any task can recompute the rates, and
nothing is stored per document. Texts are shuffled only if that table is too large to broadcast.

Tokens are counted as words and numbers, so no tokenizer is needed.
"""

from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass, replace
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_repeat,
    coalesce,
    col,
    explode,
    first,
    floor,
    greatest,
    least,
    lit,
    pmod,
    struct,
    try_divide,
    when,
    xxhash64,
)

from tickwarden.llm.batches import annotate
from tickwarden.llm.domains import DomainModel
from tickwarden.llm.features import extract_text_features
from tickwarden.llm.tables import unique_column_name, text_or_empty
from tickwarden.operators.frames import union_all
from tickwarden.storage.scratch import stage, stage_result

# Target weights by name, or a function that computes them from the available tokens per name.
Weights = Mapping[str | None, float] | Callable[[dict[str | None, float]], Mapping]

_UNIT = 1 << 53
# Every step rewrites the per-source table, so keep its file count low.
_SOURCES_PER_FILE = 20_000


@dataclass(frozen=True)
class DescentState:
    """Optimiser state: the uniform ``start`` rate, the ``max_rate`` cap and the ``steps`` taken."""

    start: float
    max_rate: float
    steps: tuple[np.ndarray, ...] = ()

    def replay(self, centred: np.ndarray, lifts: np.ndarray) -> np.ndarray:
        """Apply all steps and return two rows: the final rates and their momentum lookahead."""
        rates = lookahead = np.full(len(centred), float(self.start))
        for i, step in enumerate(self.steps):
            unclipped = lookahead + centred @ step + lifts[:, i]
            prev_rates = rates
            rates = np.clip(unclipped, 0, self.max_rate)
            lookahead = rates + i / (i + 3) * (rates - prev_rates)
        return np.stack([rates, lookahead])


@dataclass(frozen=True)
class Mixture:
    """Fitted sampling rates for a corpus.

    Attributes:
        model: the model that predicts domain posteriors.
        sources: the explicitly named sources, with all others grouped under null; or None if every
            source is its own group.
        targets, expected: target token counts and expected counts under the fitted rates, ordered
            as domains, then named sources, then the group of all other sources.
        by_source: one row per ``source``, with its ``available``, ``target`` and ``expected``
            tokens, ``centre`` and ``lifts``. It has the same lifetime as any other staged table.
    """

    model: DomainModel
    sources: tuple[str, ...] | None
    descent: DescentState
    targets: np.ndarray
    expected: np.ndarray
    by_source: DataFrame


@dataclass(frozen=True)
class _TemperatureWeights:
    exponent: float
    max_gain: float

    def __call__(self, available: dict[str | None, float]) -> dict[str | None, float]:
        base_shares = np.array(list(available.values())) / (
            sum(available.values()) or 1
        )
        weights = base_shares**self.exponent * (base_shares > 0)
        caps = base_shares * self.max_gain
        shares = base_shares
        is_capped = np.zeros(len(base_shares), bool)
        while weights[~is_capped].any():
            scale = (1 - caps[is_capped].sum()) / weights[~is_capped].sum()
            shares = np.where(is_capped, caps, weights * scale)
            if not (shares > caps).any():
                break
            is_capped |= shares > caps
        return dict(zip(available, shares))

    def column(self, groups_df: DataFrame, base_share: Column) -> Column:
        """Compute the same shares as a Spark column, which scales to any number of groups."""
        weight = when(base_share > 0, base_share**self.exponent).otherwise(0.0)
        cap, scale = base_share * self.max_gain, 0.0
        while True:
            is_capped = weight * scale > cap
            sums = F.sum(when(is_capped, cap).otherwise(0.0)), F.sum(
                when(~is_capped, weight)
            )
            capped_share, uncapped_weight = groups_df.agg(*sums).first()
            if not uncapped_weight or (1 - capped_share) / uncapped_weight <= scale * (
                1 + 1e-12
            ):
                return least(weight * scale, cap)
            scale = (1 - capped_share) / uncapped_weight


def temperature_weights(exponent: float, max_gain: float) -> Weights:
    """Return weights proportional to ``available ** exponent``.

    An exponent below 1 upsamples small groups. Each group's share is capped at ``max_gain`` times
    its original share, and the excess is redistributed to the other groups.
    """
    return _TemperatureWeights(exponent, max_gain)


def fit_mixture(
    docs: DataFrame,
    model: DomainModel,
    domain_weights: Weights,
    sources: Sequence[str] | None = (),
    source_weights: Weights | None = None,
    budget: float = 1.0,
    max_rate: float = 4.0,
    tolerance: float = 1e-3,
    max_steps: int = 40,
) -> Mixture:
    """Fit rates on all of ``docs`` that yield ``budget`` times its tokens in the given proportions.

    Weights need not sum to 1, and a missing name has weight 0. ``source_weights`` covers the named
    ``sources`` and, under None, all others; if omitted, sources keep their current shares. If
    ``sources`` is None, every source, including null, has its own target. ``temperature_weights``
    are then computed in Spark, while other weights collect each source's name and total to the
    driver.

    Fitting stops after ``max_steps``, or once every total is within relative ``tolerance`` of its
    target. For a target of 0, the tolerance is relative to the total at the uniform rate.
    Infeasible targets give the closest achievable totals: compare ``expected`` with ``targets``. A
    corpus without words keeps the uniform rate.
    """
    n_domains, names = len(model.domains), None if sources is None else tuple(sources)
    descent = DescentState(min(budget, max_rate), max_rate)
    targets = expected = np.zeros(n_domains)

    def profile_batch(texts: pa.Array) -> dict[str, Any]:
        features = extract_text_features(texts)
        return {
            "n_tokens": features.n_words,
            "posteriors": model.posteriors(features).tolist(),
        }

    def run_gradient_descent() -> DataFrame:
        nonlocal descent, targets, expected
        annotated_df = annotate(
            docs, profile_batch, "n_tokens long, posteriors array<double>"
        )
        profiles_df = stage(
            annotated_df.select(
                "n_tokens", "posteriors", _source_group(names).alias("source")
            )
        )
        by_source = stage(_source_totals(profiles_df, n_domains))
        n_sources, n_tokens = by_source.selectExpr(
            "count(*)", "nvl(sum(available), 0)"
        ).first()
        n_files = 1 + n_sources // _SOURCES_PER_FILE
        token_budget, uniform_tokens = budget * n_tokens, col("available") * float(
            descent.start
        )
        by_source = _with_target_shares(
            by_source, n_tokens, names, source_weights
        ).select(
            *by_source.columns,
            (col("share") * token_budget).alias("target"),
            array().cast("array<double>").alias("lifts"),
            uniform_tokens.alias("expected"),
            uniform_tokens.alias("ahead"),
        )
        gram_matrix, available, implied_tokens = _compute_moments(
            profiles_df, by_source, n_domains
        )
        targets = token_budget * _target_shares(
            domain_weights, model.domains, available
        )

        # Preconditioning the residuals with the inverse Gram matrix makes a step size of 1 safe.
        # Centred posteriors sum to 0 within a source, so each source's update is just a division.
        preconditioner = _scaled_pseudo_inverse(gram_matrix, available)
        lift = coalesce(try_divide(col("target") - col("ahead"), "available"), lit(0.0))
        expected, lookahead = descent.start * available, np.zeros(n_domains)
        max_error = tolerance * np.where(targets > 0, targets, expected)
        source_scale = when(col("target") > 0, col("target")).otherwise(uniform_tokens)
        exceeds_tolerance = (
            F.abs(col("target") - col("expected")) > tolerance * source_scale
        )
        while len(descent.steps) < max_steps:
            domains_converged = (abs(targets - expected) <= max_error).all()
            if domains_converged and by_source.filter(exceeds_tolerance).isEmpty():
                break
            step = preconditioner @ (targets - implied_tokens - lookahead)
            descent = replace(descent, steps=(*descent.steps, step))
            updated_df = by_source.withColumn("lifts", array_append("lifts", lift))
            expected, lookahead, by_source = _compute_expected_totals(
                profiles_df, updated_df, descent, n_domains, n_files
            )
        return by_source.drop("ahead")

    by_source = stage_result(docs.sparkSession, run_gradient_descent)
    if names is not None:
        source_totals = {
            row.source: (row.target, row.expected) for row in by_source.collect()
        }
        totals = np.array(
            [source_totals.get(name, (0.0, 0.0)) for name in (*names, None)]
        )
        targets, expected = np.append(targets, totals[:, 0]), np.append(
            expected, totals[:, 1]
        )
    return Mixture(model, names, descent, targets, expected, by_source)


def assign_rates(docs: DataFrame, mixture: Mixture, seed: int = 0) -> DataFrame:
    """Add ``n_tokens``, ``posteriors``, the sampling ``rate`` and the sampled number of ``copies``.

    ``copies`` is the rate rounded up or down by a hash of the seed, id and text, so retries and
    duplicate rows get the same count. A null or empty text has no tokens, and its posteriors equal
    the prior. Existing columns with these names are replaced.
    """
    return _sample_copy_counts(
        docs, mixture, seed, ["n_tokens", "posteriors", "rate", "copies"]
    )


def resample(docs: DataFrame, mixture: Mixture, seed: int = 0) -> DataFrame:
    """Repeat each row, unchanged, by the number of ``copies`` that ``assign_rates`` gives it."""
    temp_cols = [
        unique_column_name(docs, name)
        for name in ("n_tokens", "posteriors", "rate", "copies")
    ]
    copies_col = temp_cols[-1]
    exploded = explode(array_repeat(lit(0), col(copies_col)))
    return (
        _sample_copy_counts(docs, mixture, seed, temp_cols)
        .withColumn(copies_col, exploded)
        .drop(*temp_cols)
    )


def _sample_copy_counts(
    docs: DataFrame, mixture: Mixture, seed: int, output_cols: Sequence[str]
) -> DataFrame:
    n_tokens_col, posteriors_col, rate_col, copies_col = output_cols
    model, descent = mixture.model, mixture.descent

    def compute_rates(
        texts: pa.Array, centre: pa.Array, lifts: pa.Array
    ) -> dict[str, Any]:
        features = extract_text_features(texts)
        posteriors = model.posteriors(features)
        rates, _ = descent.replay(posteriors - _to_matrix(centre), _to_matrix(lifts))
        return {
            n_tokens_col: features.n_words,
            posteriors_col: posteriors.tolist(),
            rate_col: rates,
        }

    # Sources unseen during fitting get zero offsets and the mean posteriors of the mixed corpus.
    domain_tokens = mixture.expected[: len(model.domains)]
    defaults = {
        "centre": domain_tokens / (domain_tokens.sum() or 1),
        "lifts": np.zeros(len(descent.steps)),
    }
    fitted_col = unique_column_name(docs, "fitted")
    inputs = [
        coalesce(col(fitted_col)[name], lit(values.tolist()).cast("array<double>"))
        for name, values in defaults.items()
    ]
    by_source = mixture.by_source.select(struct("source", *defaults).alias(fitted_col))
    joined_df = docs.join(
        by_source,
        _source_group(mixture.sources).eqNullSafe(col(fitted_col).source),
        "left",
    )
    schema = f"{n_tokens_col} long, {posteriors_col} array<double>, {rate_col} double"
    rates_df = annotate(joined_df, compute_rates, schema, *inputs).drop(fitted_col)
    uniform_noise = (
        pmod(xxhash64(lit(seed), "doc_id", text_or_empty()), lit(_UNIT)) / _UNIT
    )
    return rates_df.withColumn(
        copies_col, floor(col(rate_col) + uniform_noise).cast("int")
    )


def _source_group(names: Sequence[str] | None) -> Column:
    source = col("source")
    return source if names is None else when(source.isin(list(names)), source)


def _source_totals(profiles_df: DataFrame, n_domains: int) -> DataFrame:
    """Aggregate ``available`` tokens and token-weighted mean posteriors (``centre``) by source."""
    tokens = col("n_tokens")
    divisor = greatest(F.sum(tokens), lit(1))
    means = [
        F.sum(tokens * col("posteriors")[domain]) / divisor
        for domain in range(n_domains)
    ]
    centre = array(*means).cast("array<double>")
    return profiles_df.groupBy("source").agg(
        F.sum(tokens).alias("available"), centre.alias("centre")
    )


def _with_target_shares(
    by_source: DataFrame,
    n_tokens: int,
    names: Sequence[str] | None,
    weights: Weights | None,
) -> DataFrame:
    """Add each source's target ``share``. Explicit weights also add named sources with no rows."""
    base_share = col("available") / (n_tokens or 1)
    if not weights:
        return by_source.withColumn("share", base_share)
    if isinstance(weights, _TemperatureWeights):
        return by_source.withColumn("share", weights.column(by_source, base_share))
    available = dict(by_source.select("source", "available").collect())
    sources = list(available if names is None else dict.fromkeys([*names, None]))
    shares = _target_shares(
        weights, sources, np.array([available.get(name, 0) for name in sources], float)
    )
    rows = list(zip(sources, shares.tolist()))
    shares_df = by_source.sparkSession.createDataFrame(
        rows, "name string, share double"
    )
    joined_df = shares_df.join(by_source, col("name").eqNullSafe(col("source")), "left")
    return stage(
        joined_df.drop("source")
        .withColumnRenamed("name", "source")
        .fillna(0, "available")
    )


def _target_shares(
    weights: Weights, names: Sequence[str | None], available: np.ndarray
) -> np.ndarray:
    weights_by_name = (
        weights(dict(zip(names, available))) if callable(weights) else weights
    )
    shares = np.array([weights_by_name.get(name, 0.0) for name in names], float)
    if (shares < 0).any() or set(weights_by_name) - set(names):
        raise ValueError(
            f"Weights must not be negative, and may only name {list(names)}."
        )
    return shares / (shares.sum() or 1)


def _to_matrix(list_array: pa.Array) -> np.ndarray:
    return list_array.flatten().to_numpy().reshape(len(list_array), -1)


def _join_source_stats(
    profiles_df: DataFrame, by_source: DataFrame, *columns: Column | str
) -> DataFrame:
    stats_df = by_source.select(col("source").alias("name"), *columns)
    return profiles_df.join(
        stats_df, col("source").eqNullSafe(col("name")), "left"
    ).drop("name")


def _compute_moments(
    profiles_df: DataFrame, by_source: DataFrame, n_domains: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the token-weighted Gram matrix of the centred posteriors and two per-domain totals.

    The totals are the available tokens and the tokens implied if every source met its target. Each
    task emits one small partial sum.
    """
    shape = n_domains + 2, n_domains

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(shape)
        for batch in batches:
            tokens = batch["n_tokens"].to_numpy()
            posteriors = _to_matrix(batch["posteriors"])
            centred = posteriors - _to_matrix(batch["centre"])
            total[:-2] += (centred.T * tokens) @ centred
            total[-2:] += (
                np.stack([tokens, tokens * batch["rate"].to_numpy()]) @ posteriors
            )
        yield pa.record_batch({"cell": np.arange(total.size), "value": total.ravel()})

    rate = (col("target") / greatest("available", lit(1))).alias("rate")
    joined_df = _join_source_stats(profiles_df, by_source, "centre", rate)
    sums_df = (
        joined_df.mapInArrow(sum_partition, "cell long, value double")
        .groupBy("cell")
        .sum("value")
    )
    result = np.zeros(shape)
    for cell, value in sums_df.collect():
        result.flat[cell] = value
    return result[:-2], result[-2], result[-1]


def _scaled_pseudo_inverse(
    gram_matrix: np.ndarray, available: np.ndarray
) -> np.ndarray:
    """Compute a pseudo-inverse whose eigenvalue cutoff is relative to each domain's token count."""
    scales = np.sqrt(np.maximum(available, 1))
    eigenvalues, eigenvectors = np.linalg.eigh(gram_matrix / np.outer(scales, scales))
    above_cutoff = eigenvalues > 1e-9
    scaled_vectors = eigenvectors[:, above_cutoff] / scales[:, None]
    return scaled_vectors / eigenvalues[above_cutoff] @ scaled_vectors.T


def _compute_expected_totals(
    profiles_df: DataFrame,
    by_source: DataFrame,
    descent: DescentState,
    n_domains: int,
    n_files: int,
) -> tuple[np.ndarray, np.ndarray, DataFrame]:
    """Return expected tokens and centred lookahead sums per domain, and updated source totals."""

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        columns = ["domain", "source", "expected", "ahead"]
        domain_sums = np.zeros((2, n_domains))
        for batch in batches:
            posteriors = _to_matrix(batch["posteriors"])
            centred = posteriors - _to_matrix(batch["centre"])
            rates = descent.replay(centred, _to_matrix(batch["lifts"]))
            tokens = rates * batch["n_tokens"].to_numpy()
            domain_sums += [tokens[0] @ posteriors, tokens[1] @ centred]
            sources = batch["source"].dictionary_encode("encode")
            source_sums = [
                np.bincount(sources.indices.to_numpy(), row) for row in tokens
            ]
            null_domains = pa.nulls(len(sources.dictionary), pa.int64())
            yield pa.record_batch(
                [null_domains, sources.dictionary.cast(pa.string()), *source_sums],
                columns,
            )
        null_sources = pa.nulls(n_domains, pa.string())
        yield pa.record_batch(
            [np.arange(n_domains), null_sources, *domain_sums], columns
        )

    schema = "domain long, source string, expected double, ahead double"
    sums_df = _join_source_stats(profiles_df, by_source, "centre", "lifts").mapInArrow(
        sum_partition, schema
    )
    stats_df = by_source.drop("expected", "ahead")
    totals_df = stage(
        union_all([stats_df, sums_df])
        .groupBy("domain", "source")
        .agg(
            *[
                first(name, True).alias(name)
                for name in stats_df.columns
                if name != "source"
            ],
            *[
                coalesce(F.sum(name), lit(0.0)).alias(name)
                for name in ("expected", "ahead")
            ],
        )
        .coalesce(n_files)
    )
    result = np.zeros((2, n_domains))
    for row in totals_df.filter("domain IS NOT NULL").collect():
        result[:, row.domain] = row.expected, row.ahead
    return result[0], result[1], totals_df.filter("domain IS NULL").drop("domain")
