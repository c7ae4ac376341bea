"""Local linear explanations of individual forecasts (LIME, Ribeiro et al. 2016).

Spark explodes each row into perturbed samples and scores them with the model. A weighted ridge
regression per row then estimates each feature's local effect. Imported models score in NumPy, so
each task generates, scores and fits the same samples without creating Spark rows for them.
"""

import sys
from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.ml import Transformer
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    array,
    col,
    explode,
    get,
    lit,
    sequence,
    sqrt,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType

from termwise.functions.draws import (
    build_alias_table,
    extend_key_hashes,
    key_hashes,
    normal,
    sample_normals,
    weighted_choice,
    sample_weighted_choices,
)
from termwise.models.imported import ImportedModel
from termwise.models.inputs import ModelInputs
from termwise.operators.quantiles import approx_even_quantiles
from termwise.operators.sequences import shuffle_partitions
from termwise.operators.shapes import melt
from termwise.operators.splits import SEED

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Number of evenly spaced quantiles used to summarize each numeric feature's training values.
N_QUANTILES = 200
# Spark's quantile sketch processes one value at a time. Above this row count, summarize in chunks.
MAX_SKETCHED_ROWS = 500_000
# With either method, the relative rank error of a quantile is at most 1 / _RANK_ACCURACY.
_RANK_ACCURACY = 10 * N_QUANTILES
# The interquartile range of a normal distribution, in standard deviations.
_NORMAL_IQR = 1.349
_PERTURBATION_BATCH_SIZE = 60_000

_FIT_SCHEMA = (
    "feature_rank int, slot int, weight double, intercept double, fit_r2 double"
)


@dataclass(frozen=True)
class SurrogateSettings:
    """Settings for sampling a row's neighbourhood and fitting its surrogate model."""

    n_samples: int = 5_000
    kernel_width: float = 3.0
    n_features: int = 10
    ridge: float = 1.0
    seed: int = SEED


@dataclass(frozen=True)
class _Neighbourhood:
    """Perturbation scales for numeric features and code frequencies for categorical features."""

    steps: Mapping[str, float]
    code_counts: Mapping[str, Mapping[int, int]]

    @classmethod
    def of(cls, train_df: DataFrame, inputs: ModelInputs) -> "_Neighbourhood":
        code_counts: dict[str, dict[int, int]] = {name: {} for name in inputs.coded}
        # At most one row per category code, plus one per categorical feature for unseen values.
        counts_df = (
            melt(train_df, inputs.coded, "name", "code").groupBy("name", "code").count()
        )
        for name, code, count in sorted(counts_df.collect()):
            code_counts[name][code] = count
        n_rows = (
            sum(code_counts[inputs.coded[0]].values())
            if inputs.coded
            else train_df.count()
        )
        if n_rows > MAX_SKETCHED_ROWS and inputs.numeric:
            quantiles = approx_even_quantiles(
                train_df.select(*inputs.numeric), N_QUANTILES, _RANK_ACCURACY
            )
        else:
            probs = [(k + 0.5) / N_QUANTILES for k in range(N_QUANTILES)]
            quantiles = train_df.approxQuantile(
                list(inputs.numeric), probs, 1 / _RANK_ACCURACY
            )
        steps = {
            name: _robust_std(q or [0.0]) for name, q in zip(inputs.numeric, quantiles)
        }
        return cls(steps, code_counts)


def _robust_std(values: Sequence[float]) -> float:
    """Return the standard deviation, capped at a nonzero IQR-based estimate to resist outliers.

    A single shared student ID inflates the spread of running totals far beyond realistic values.
    """
    q1, q3 = np.quantile(values, [0.25, 0.75])
    return float(min(np.std(values), (q3 - q1) / _NORMAL_IQR or np.inf))


def fit_local_surrogates(
    df: DataFrame,
    key: Sequence[str],
    model: Transformer | ImportedModel,
    inputs: ModelInputs,
    train_df: DataFrame,
    settings: SurrogateSettings = SurrogateSettings(),
) -> DataFrame:
    """Fit a proximity-weighted linear model around each row and return its largest weights.

    For a numeric feature, ``weight`` is the change in the rate when the feature increases by
    ``step``. For a categorical feature, it is the effect of the row's value relative to others.
    ``fit_r2`` measures how much of the model's local behaviour the returned weights explain.

    Args:
        df: The encoded rows to explain. Any number of rows is supported.
        key: Columns that identify a row.
        model: Adds ``prediction`` to assembled rows.
        inputs: The model's input features.
        train_df: Encoded rows used to estimate feature scales and category frequencies.
        settings: The neighbourhood's sample size and kernel width.
    """
    neighbourhood = _Neighbourhood.of(train_df, inputs)
    original_values = array(*inputs.names).cast("array<double>").alias("_values")
    originals_df = df.select(
        struct(*key, original_values).alias("original"), *inputs.names
    )
    # Repartition before exploding to avoid shuffling the perturbed samples.
    originals_df = originals_df.repartition(shuffle_partitions(df), "original")
    schema = StructType(
        [originals_df.schema["original"], *StructType.fromDDL(_FIT_SCHEMA)]
    )
    if isinstance(model, ImportedModel):
        fits_df = _fit_surrogates_in_batches(
            originals_df, neighbourhood, model, settings, schema
        )
    else:
        samples_df = inputs.assemble(
            _generate_perturbations(originals_df, neighbourhood, settings)
        )
        scored_df = model.transform(samples_df).select(
            "original", "design", "distance", "prediction"
        )
        # Each group holds one row's samples, so its size is bounded by ``n_samples``.
        groups = scored_df.groupBy("original")
        names = np.array(inputs.names)
        fits_df = groups.applyInArrow(
            lambda group: _fit_group(group, names, settings), schema
        )
    return fits_df.select(
        *(f"original.{name}" for name in key),
        "feature_rank",
        get(lit(inputs.names), "slot").alias("feature"),
        get("original._values", "slot").alias("feature_value"),
        get(lit(list(neighbourhood.steps.values())), "slot").alias("step"),
        "weight",
        "intercept",
        "fit_r2",
    )


def _generate_perturbations(
    originals_df: DataFrame, neighbourhood: _Neighbourhood, settings: SurrogateSettings
) -> DataFrame:
    """Generate perturbed samples with their ``design`` coordinates and ``distance``.

    Numeric features get Gaussian noise scaled by their step, and nulls stay null. Categorical
    features are resampled according to their training frequencies.
    """
    sample_ids = explode(sequence(lit(1), lit(settings.n_samples)))
    samples_df = originals_df.withColumn("_copy", sample_ids)
    samples_df = samples_df.withColumn("_copy", xxhash64("original", "_copy"))

    perturbed_cols, design = {}, []
    for name, step in neighbourhood.steps.items():
        can_perturb = col(name).isNotNull() & lit(step > 0)
        noise = when(can_perturb, normal(settings.seed, lit(name), "_copy")).otherwise(
            0.0
        )
        perturbed_cols[name] = col(name) + noise * step
        design.append(noise)
    for name, counts in neighbourhood.code_counts.items():
        key = (settings.seed, lit(name), "_copy")
        perturbed_cols[name] = weighted_choice(counts, *key) if counts else col(name)
        design.append(when(perturbed_cols[name] == col(name), 0.0).otherwise(-1.0))

    squared_distance = aggregate("design", lit(0.0), lambda acc, x: acc + x * x)
    perturbed_df = samples_df.withColumns({**perturbed_cols, "design": array(*design)})
    return perturbed_df.withColumn("distance", sqrt(squared_distance))


def _fit_surrogates_in_batches(
    originals_df: DataFrame,
    neighbourhood: _Neighbourhood,
    model: ImportedModel,
    settings: SurrogateSettings,
    schema: StructType,
) -> DataFrame:
    """Fit each row's surrogate on the same samples as :func:`_generate_perturbations`.

    Only the samples for a small chunk of rows are held in memory at a time.
    """
    names = [*neighbourhood.steps, *neighbourhood.code_counts]
    steps = list(neighbourhood.steps.values())
    alias_tables = [
        counts and build_alias_table(counts)
        for counts in neighbourhood.code_counts.values()
    ]
    hash_cols = (key_hashes(settings.seed, lit(name)) for name in names)
    feature_seeds = list(originals_df.sparkSession.range(1).select(*hash_cols).first())
    score = model.scorer()
    model_slots = [names.index(name) for name in model.inputs.names]

    def perturb_row(
        row_values: np.ndarray, row_hash: int
    ) -> tuple[np.ndarray, np.ndarray]:
        hashes = extend_key_hashes(
            row_hash, np.arange(1, settings.n_samples + 1, dtype=np.int32)
        )
        values = np.repeat(row_values[:, None], len(hashes), axis=1)
        design = np.zeros_like(values)
        for slot, step in enumerate(steps):
            if step > 0 and not np.isnan(row_values[slot]):
                design[slot] = sample_normals(feature_seeds[slot], hashes)
                values[slot] += design[slot] * step
        for slot, alias_table in enumerate(alias_tables, start=len(steps)):
            if alias_table:
                values[slot] = sample_weighted_choices(
                    alias_table, feature_seeds[slot], hashes
                )
                design[slot] -= values[slot] != row_values[slot]
        return values, design

    def explain(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, row_hashes = batch["original"], batch["hash"].to_pylist()
            features = (
                rows.field("_values")
                .flatten()
                .to_numpy(False)
                .reshape(len(rows), len(names))
            )
            for chunk in batched(
                range(len(rows)), max(_PERTURBATION_BATCH_SIZE // settings.n_samples, 1)
            ):
                values, designs = zip(
                    *(perturb_row(features[i], row_hashes[i]) for i in chunk)
                )
                by_slot = np.hstack(values)
                outputs = score([by_slot[slot] for slot in model_slots]).reshape(
                    len(chunk), -1
                )
                fits = []
                for i, design, output in zip(chunk, designs, outputs):
                    fit_args = design.T, np.linalg.norm(design, axis=0), output
                    fits.append(
                        _fit_surrogate(rows[i:], *fit_args, np.array(names), settings)
                    )
                yield from pa.concat_tables(fits).combine_chunks().to_batches()

    hashed_df = originals_df.select("original", xxhash64("original").alias("hash"))
    return hashed_df.mapInArrow(explain, schema)


def _fit_group(
    samples: pa.Table, feature_names: np.ndarray, settings: SurrogateSettings
) -> pa.Table:
    design = (
        samples["design"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(len(samples), -1)
    )
    distances = samples["distance"].to_numpy()
    outputs = samples["prediction"].to_numpy()
    return _fit_surrogate(
        samples["original"], design, distances, outputs, feature_names, settings
    )


def _fit_surrogate(
    original: pa.Array,
    design: np.ndarray,
    distances: np.ndarray,
    outputs: np.ndarray,
    feature_names: np.ndarray,
    settings: SurrogateSettings,
) -> pa.Table:
    """Fit on all features, then refit on those with the largest absolute weights.

    Ties are broken by name. The result is labelled with the first element of ``original``.
    """
    sample_weights = np.exp(-((distances / settings.kernel_width) ** 2) / 2)
    all_coefs, _, _ = _fit_ridge(design, outputs, sample_weights, settings.ridge)
    top_slots = np.lexsort((feature_names, -np.abs(all_coefs)))[: settings.n_features]
    coefs, intercept, r2 = _fit_ridge(
        design[:, top_slots], outputs, sample_weights, settings.ridge
    )
    order = np.lexsort((feature_names[top_slots], -np.abs(coefs)))
    return pa.table(
        {
            "original": original.take(np.zeros_like(order)),
            "feature_rank": np.arange(1, len(order) + 1, dtype=np.int32),
            "slot": top_slots[order].astype(np.int32),
            "weight": coefs[order],
            "intercept": np.full(len(order), intercept),
            "fit_r2": np.full(len(order), r2),
        }
    )


def _fit_ridge(
    design: np.ndarray, outputs: np.ndarray, sample_weights: np.ndarray, penalty: float
) -> tuple[np.ndarray, float, float]:
    """Fit a weighted ridge regression and return its coefficients, intercept and R2."""
    x_mean = np.average(design, 0, sample_weights)
    y_mean = np.average(outputs, 0, sample_weights)
    x, y = design - x_mean, outputs - y_mean
    weighted_xt = x.T * sample_weights
    coefs = np.linalg.solve(
        weighted_xt @ x + penalty * np.eye(len(x_mean)), weighted_xt @ y
    )
    ss_total = sample_weights @ y**2
    ss_residual = sample_weights @ (y - x @ coefs) ** 2
    r2 = 1 - ss_residual / ss_total if np.ptp(outputs) > 0 else 1.0
    return coefs, y_mean - x_mean @ coefs, r2
