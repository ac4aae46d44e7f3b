"""The three-parameter logistic (3PL) item response model, fitted by EM (Bock and Aitkin, 1981).

The probability of a correct response is ``c + (1 - c) / (1 + exp(-a * (ability - b)))``, for
discrimination ``a``, difficulty ``b`` and guessing rate ``c``. Answer sheets are bit-packed into blocks
within each partition. Each iteration computes expected counts per block with two matrix products,
sums them per booklet in Spark, and refits each booklet's items from those sums alone.
"""

import logging
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_repeat,
    arrays_zip,
    arrow_udf,
    avg,
    col,
    collect_list,
    count,
    expr,
    inline,
    isnotnull,
    lit,
    posexplode_outer,
    reverse,
    sort_array,
    sqrt,
    struct,
    var_pop,
)

from examlake.models import ConvergenceError
from examlake.operators.joins import join_lookup
from examlake.session import temporary_setting
from examlake.shipping import register_module_by_value
from examlake.workspace import (
    Measured,
    checkpoint,
    checkpoint_with_metrics,
    scratch_table,
)

register_module_by_value(__name__)

log = logging.getLogger(__name__)

# Quadrature grid for integrating over the standard normal ability prior.
_ABILITY_GRID = np.linspace(-4, 4, 33)
_LOG_PRIOR = -0.5 * _ABILITY_GRID**2 - np.log(np.exp(-0.5 * _ABILITY_GRID**2).sum())
# Items are parameterised as (log a, b, logit c), with normal priors centred on a = 1 and c = 0.2. The
# priors keep estimates finite for items with few responses, or with all correct or all incorrect ones.
_ITEM_PRIOR_MEAN = np.array([0.0, 0.0, np.log(0.2 / 0.8)])
_ITEM_PRIOR_PRECISION = 1 / np.array([0.5, 2.0, 0.5]) ** 2
_IDENTITY_SCALE = {"origin": 0.0, "unit": 1.0}
# A block's packed responses are split into chunks of this size; see _map_blocks.
_CHUNK_BYTES = 32


@dataclass(frozen=True)
class Calibration:
    """Fitted item parameters for each booklet, and the packed answer sheets used to fit them.

    Each booklet is fitted with abilities at mean 0 and standard deviation 1. Its ``origin`` and ``unit``
    are the intercept and slope that map abilities and item parameters to the reporting scale.
    """

    booklet: Sequence[str]
    blocks: DataFrame
    parameters: Measured

    def linked_to(self, score_col: str) -> "Calibration":
        """Return a copy with all booklets linked to the scale of the sheets' nullable ``score_col``.

        Within each booklet, abilities of scored sheets are rescaled to the mean and standard deviation of
        their scores. One pseudo-observation stabilises the standard deviations of very small samples.
        Booklets without scores are not rescaled.
        """
        by_booklet = (
            self._estimates().where(isnotnull(score_col)).groupBy(*self.booklet)
        )
        sum_squares = {
            name: count("*") * var_pop(name) + 1 for name in (score_col, "ability")
        }
        unit = sqrt(sum_squares[score_col] / sum_squares["ability"])
        scales = by_booklet.agg(
            (avg(score_col) - unit * avg("ability")).alias("origin"), unit.alias("unit")
        )
        linked = join_lookup(
            self.parameters.frame.drop(*_IDENTITY_SCALE), scales, self.booklet
        )
        return replace(
            self,
            parameters=checkpoint_with_metrics(
                linked.fillna(_IDENTITY_SCALE), scratch_table
            ),
        )

    def items(self) -> DataFrame:
        """Return item parameters by booklet and ``item_no``, the zero-based index in the response pattern."""
        items = self.parameters.frame.selectExpr(
            "*", "posexplode(items) AS (item_no, p)"
        )
        return items.selectExpr(
            *self.booklet,
            "item_no",
            "origin + unit * p[1] AS difficulty",
            "exp(p[0]) / unit AS discrimination",
            "1 / (1 + exp(-p[2])) AS guessing",
        )

    def abilities(self) -> DataFrame:
        """Return each sheet's columns with its posterior mean ``ability`` and standard error ``ability_error``."""
        ability = expr("origin + unit * ability")
        error = expr("unit * ability_error")
        return (
            self._estimates()
            .withColumns({"ability": ability, "ability_error": error})
            .drop(*_IDENTITY_SCALE)
        )

    def _estimates(self) -> DataFrame:
        blocks = join_lookup(self.blocks, self.parameters, self.booklet)
        shared_cols = [*self.booklet, *_IDENTITY_SCALE]
        return (
            _map_blocks(
                blocks,
                [*shared_cols, "sheets"],
                _estimate_abilities,
                ["ability", "ability_error"],
            )
            .select(
                *shared_cols, inline(arrays_zip("sheets", "ability", "ability_error"))
            )
            .select(*shared_cols, "sheets.*", "ability", "ability_error")
        )


def calibrate(
    sheets: DataFrame,
    booklet_keys: Sequence[str],
    pattern: str,
    tolerance: float = 0.02,
    max_steps: int = 300,
) -> Calibration:
    """Fit each booklet's items from ``pattern``, a string column with one ``1`` (correct) or ``0`` per item.

    Converges when every item response curve changes by less than ``tolerance`` for abilities in [-2, 2].
    Raises ``ConvergenceError`` if that takes more than ``max_steps`` iterations. Each booklet has its
    own scale until it is linked.
    """
    # With whole-stage codegen off, the sort consumes all its input before packing starts. Any Python worker
    # that produced the patterns has been released by then, so a task needs one worker instead of two.
    with temporary_setting(
        sheets.sparkSession, "spark.sql.codegen.wholeStage", "false"
    ):
        blocks = checkpoint(_pack_response_blocks(sheets, booklet_keys, pattern))
    refit_udf = arrow_udf(
        _refit_items, "struct<items: array<array<double>>, shift: double>"
    )
    initial_items = array_repeat(lit(_ITEM_PRIOR_MEAN.tolist()), col("n_items"))
    parameters = checkpoint_with_metrics(
        blocks.select(*booklet_keys, "n_items")
        .distinct()
        .select(*booklet_keys, initial_items.alias("items"))
    )
    for step in range(1, max_steps + 1):
        counts = (
            _map_blocks(
                join_lookup(blocks.drop("sheets"), parameters, booklet_keys),
                booklet_keys,
                _expected_counts,
                ["counts"],
            )
            .select(*booklet_keys, posexplode_outer("counts"))
            .groupBy(*booklet_keys, "pos")
            .agg(F.sum("col").alias("total"))
            .groupBy(*booklet_keys)
            .agg(
                sort_array(collect_list(struct("pos", "total")))["total"].alias(
                    "counts"
                )
            )
        )
        fitted = join_lookup(counts, parameters, booklet_keys).withColumn(
            "fit", refit_udf("counts", "items")
        )
        parameters = checkpoint_with_metrics(
            fitted.select(*booklet_keys, "fit.*"), scratch_table, shift=F.max("shift")
        )
        max_change = parameters.metrics["shift"] or 0.0
        log.info(
            "Calibration step %d moved an item's curve by %.4f at most",
            step,
            max_change,
        )
        if max_change < tolerance:
            scale = {name: lit(value) for name, value in _IDENTITY_SCALE.items()}
            return Calibration(
                booklet_keys,
                blocks,
                parameters.derive(parameters.frame.withColumns(scale), growth=2),
            )
    raise ConvergenceError(f"The calibration had not settled after {max_steps} steps.")


def _pack_response_blocks(
    sheets: DataFrame, booklet_keys: Sequence[str], pattern: str
) -> DataFrame:
    """Pack answer sheets into one row per booklet per Arrow batch, which bounds the block size."""
    sheet_cols = [
        name for name in sheets.columns if name not in (*booklet_keys, pattern)
    ]
    responses_df = sheets.select(
        *booklet_keys, struct(*sheet_cols).alias("sheet"), pattern
    )

    def pack_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            indexed_keys = pa.table(batch.select(booklet_keys)).append_column(
                "at", [np.arange(len(batch))]
            )
            for row_indices in indexed_keys.group_by(booklet_keys).aggregate(
                [("at", "list")]
            )["at_list"]:
                block = batch.take(row_indices.values)
                digits = np.frombuffer(
                    "".join(block[pattern].to_pylist()).encode(), np.uint8
                )
                bits = np.packbits(digits == ord("1")).tobytes()
                yield pa.record_batch(
                    {
                        **{name: block[name][:1] for name in booklet_keys},
                        "sheets": pa.ListArray.from_arrays(
                            [0, len(block)], block["sheet"]
                        ),
                        "n_sheets": pa.array([len(block)], pa.int32()),
                        "n_items": pa.array([len(digits) // len(block)], pa.int32()),
                        "bits": [
                            [
                                bits[i : i + _CHUNK_BYTES]
                                for i in range(0, len(bits) or 1, _CHUNK_BYTES)
                            ]
                        ],
                    }
                )

    types = dict(responses_df.dtypes)
    schema = ", ".join(f"{name} {types[name]}" for name in booklet_keys)
    schema += f", sheets array<{types['sheet']}>, n_sheets int, n_items int, bits array<binary>"
    return responses_df.sortWithinPartitions(*booklet_keys).mapInArrow(
        pack_batches, schema
    )


def _item_response_curves(
    items: np.ndarray, abilities: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return P(correct) and its gradient with respect to the three parameters, per item and ability."""
    a = np.exp(items[:, :1])
    b = items[:, 1:2]
    c = 1 / (1 + np.exp(-items[:, 2:]))
    logit = np.clip(a * (abilities - b), -30, 30)
    sigmoid = 1 / (1 + np.exp(-logit))
    dp_dlogit = (1 - c) * sigmoid * (1 - sigmoid)
    jacobian = np.stack(
        [dp_dlogit * logit, -dp_dlogit * a, (1 - sigmoid) * c * (1 - c)], axis=-1
    )
    return np.clip(c + (1 - c) * sigmoid, 1e-9, 1 - 1e-9), jacobian


def _map_blocks(
    blocks: DataFrame,
    keep: Sequence[str],
    func: Callable[[np.ndarray, np.ndarray], list[np.ndarray]],
    output_cols: Sequence[str],
) -> DataFrame:
    """Apply ``func`` to each block's responses and posterior, returning columns ``keep`` and ``output_cols``.

    Spark puts thousands of rows in an Arrow batch, so one row per block would send all of a task's sheets
    to Python at once. Each block is instead sent as one row per chunk, with its other columns on the last.
    """
    metadata = array(struct(*keep, "n_sheets", "n_items", "items")).alias("block")
    chunks = blocks.select(
        inline(reverse(arrays_zip(reverse("bits").alias("strip"), metadata)))
    )

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block, responses, posterior in _posteriors(batches):
            columns = [
                *map(block.field, keep),
                *map(_to_list_row, func(responses, posterior)),
            ]
            yield pa.record_batch(columns, [*keep, *output_cols])

    placeholders = (lit(None).cast("array<double>").alias(name) for name in output_cols)
    return chunks.mapInArrow(
        process_batches, blocks.select(*keep, *placeholders).schema
    )


def _reassemble_blocks(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[pa.StructArray, bytes]]:
    """Yield each block's columns and packed responses, concatenating chunks that may span batches."""
    chunks = []
    for batch in batches:
        start = 0
        for last in np.flatnonzero(batch["block"].is_valid()):
            yield batch["block"].slice(last, 1), b"".join(
                chunks + batch["strip"][start : last + 1].to_pylist()
            )
            chunks, start = [], last + 1
        chunks += batch["strip"][start:].to_pylist()


def _posteriors(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[pa.StructArray, np.ndarray, np.ndarray]]:
    """Yield each block, its response matrix and each sheet's posterior over the ability grid.

    Only one block is unpacked at a time; callers yield its result to Spark before requesting the next.
    """
    for block, packed in _reassemble_blocks(batches):
        n_sheets, n_items, parameters = (
            block.field(name)[0].as_py() for name in ("n_sheets", "n_items", "items")
        )
        responses = np.unpackbits(
            np.frombuffer(packed, np.uint8), count=n_sheets * n_items
        )
        responses = responses.reshape(n_sheets, n_items).astype(float)
        p_correct, _ = _item_response_curves(
            np.reshape(parameters, (n_items, 3)), _ABILITY_GRID
        )
        # Update in place, since every temporary array would be as large as the block.
        posterior = responses @ np.log(p_correct / (1 - p_correct))
        posterior += np.log(1 - p_correct).sum(axis=0)
        posterior += _LOG_PRIOR
        posterior -= posterior.max(axis=1, keepdims=True)
        np.exp(posterior, out=posterior)
        posterior /= posterior.sum(axis=1, keepdims=True)
        yield block, responses, posterior


def _to_list_row(values: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays([0, values.size], values.ravel())


def _expected_counts(right: np.ndarray, posterior: np.ndarray) -> list[np.ndarray]:
    """Return expected counts per ability: one row of examinees, then one row of correct responses per item."""
    return [np.vstack([posterior.sum(axis=0), right.T @ posterior])]


def _estimate_abilities(_: np.ndarray, posterior: np.ndarray) -> list[np.ndarray]:
    ability = posterior @ _ABILITY_GRID
    return [ability, np.sqrt(np.maximum(posterior @ _ABILITY_GRID**2 - ability**2, 0))]


def _refit_items(counts: pa.Array, items: pa.Array) -> pa.Array:
    fits = []
    for booklet_counts, parameters in zip(counts, items.to_pylist()):
        count_matrix = booklet_counts.values.to_numpy().reshape(-1, len(_ABILITY_GRID))
        old_items = np.reshape(parameters, (-1, 3))
        new_items = _fisher_scoring(old_items, count_matrix[0], count_matrix[1:])
        central_grid = _ABILITY_GRID[np.abs(_ABILITY_GRID) <= 2]
        max_change = np.abs(
            _item_response_curves(new_items, central_grid)[0]
            - _item_response_curves(old_items, central_grid)[0]
        ).max(initial=0)
        fits.append({"items": new_items.tolist(), "shift": max_change})
    return pa.array(
        fits,
        pa.struct({"items": pa.list_(pa.list_(pa.float64())), "shift": pa.float64()}),
    )


def _fisher_scoring(
    items: np.ndarray, ability_counts: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Update the item parameters from the expected counts by Fisher scoring (the M-step)."""
    # Restandardising the grid to the examinees' distribution removes the slow scale drift of plain EM. One
    # pseudo-observation from the prior keeps this defined for booklets with a single examinee.
    smoothed_counts = ability_counts + np.exp(_LOG_PRIOR)
    centred = _ABILITY_GRID - np.average(_ABILITY_GRID, weights=smoothed_counts)
    abilities = centred / np.sqrt(np.average(centred**2, weights=smoothed_counts))

    def compute_log_posterior(candidate: np.ndarray) -> np.ndarray:
        p_correct, _ = _item_response_curves(candidate, abilities)
        log_likelihood = right * np.log(p_correct) + (ability_counts - right) * np.log(
            1 - p_correct
        )
        return (
            log_likelihood.sum(axis=1)
            - 0.5 * (candidate - _ITEM_PRIOR_MEAN) ** 2 @ _ITEM_PRIOR_PRECISION
        )

    for _ in range(6):
        p_correct, jacobian = _item_response_curves(items, abilities)
        variance = p_correct * (1 - p_correct)
        gradient = np.einsum(
            "iq,iqp->ip", (right - ability_counts * p_correct) / variance, jacobian
        )
        gradient -= _ITEM_PRIOR_PRECISION * (items - _ITEM_PRIOR_MEAN)
        information = np.einsum(
            "iq,iqp,iqr->ipr", ability_counts / variance, jacobian, jacobian
        )
        step = np.linalg.solve(
            information + np.diag(_ITEM_PRIOR_PRECISION), gradient[..., None]
        )[..., 0]
        step /= np.maximum(1, np.abs(step).max(axis=1, keepdims=True))
        # Use a line search, since a full step can overshoot on a poorly fitting item.
        candidates = np.stack(
            [items + step_size * step for step_size in (1, 0.3, 0.05)]
        )
        best = np.argmax(
            [compute_log_posterior(candidate) for candidate in candidates], axis=0
        )
        items = candidates[best, np.arange(len(items))]
    return items
