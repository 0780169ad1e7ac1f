"""A two-way additive model with a ridge penalty, solved by the conjugate gradient method.

The model is ``value = mean + key effect + context effect``. Given the key effects, each context
effect depends only on that context's rows, so contexts can be eliminated, leaving one equation per
key. The solver is matrix-free: Spark computes each matrix-vector product in one pass over the
counts per context and key. Vectors are columns of a DataFrame with one row per key, and only a few
sums per iteration are collected to the driver.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame

from heliovine.operators.columns import with_columns
from heliovine.operators.grouping import aggregate_by
from heliovine.operators.joins import Sized, lookup_join, sized, total_bytes_expr
from heliovine.operators.ranking import over_clause
from heliovine.session import partitions_for
from heliovine.sources.scratch import cached, checkpoint_and_aggregate

# Maximum error in any effect, relative to the standard deviation of the cell means.
TOLERANCE = 1e-8
MAX_STEPS = 1000


def fit_ridge_effects(
    df: DataFrame,
    key_col: str,
    context_cols: Sequence[str],
    value_col: str,
    penalty: float,
) -> DataFrame:
    """Return ``n_rows``, the raw ``mean`` and ``adjusted`` (global mean plus effect) for each key.

    The effects minimise the squared errors plus ``penalty`` times the sum of all squared effects.
    """
    if penalty <= 0:
        raise ValueError("the effects are unique only with a positive penalty")
    cells = aggregate_by(
        df, [*context_cols, key_col], n="count(*)", total=f"sum({value_col})"
    )
    cells, stats = checkpoint_and_aggregate(
        cells,
        n_bytes=total_bytes_expr(cells),
        mean="coalesce(sum(total) / sum(n), 0)",
        spread="stddev_pop(total / n)",
    )
    global_mean = f"{stats['mean']}D"
    cells = cells.repartition(
        partitions_for(df.sparkSession, stats["n_bytes"]), *context_cols
    )
    cells = with_columns(
        cells, share=f"n / (sum(n) {over_clause(context_cols)} + {penalty}D)"
    )

    def subtract_context_effect(cell_total: str) -> str:
        """Build a SQL expression for a cell total minus the part explained by its context effect."""
        return f"{cell_total} - share * sum({cell_total}) {over_clause(context_cols)}"

    # Caching preserves the partitioning by context, so iterations do not reshuffle the cells.
    with cached(cells):
        equations = sized(
            aggregate_by(
                with_columns(
                    cells, excess=subtract_context_effect(f"total - n * {global_mean}")
                ),
                [key_col],
                n_rows="sum(n)",
                mean="sum(total) / sum(n)",
                residual="sum(excess)",
                diagonal=f"sum(n * (1 - share)) + {penalty}D",
            )
        )

        def with_matvec(vectors: DataFrame) -> DataFrame:
            joined = lookup_join(
                cells,
                Sized(vectors.select(key_col, "trial"), equations.n_bytes),
                [key_col],
            )
            cell_terms = joined.selectExpr(
                key_col, f"{subtract_context_effect('n * trial')} AS product"
            )
            penalty_terms = with_columns(vectors, product=f"{penalty}D * trial")
            terms = penalty_terms.unionByName(cell_terms, allowMissingColumns=True)
            passthrough_aggs = {
                name: f"max({name})" for name in vectors.columns if name != key_col
            }
            return aggregate_by(
                terms, [key_col], **passthrough_aggs, product="sum(product)"
            )

        # All eigenvalues are at least the penalty, so bounding the residual also bounds the error.
        residual_tolerance = penalty * TOLERANCE * (stats["spread"] or 1.0)
        solved = _solve_linear_system(equations.rows, with_matvec, residual_tolerance)
    return solved.selectExpr(
        key_col, "n_rows", "mean", f"{global_mean} + solution AS adjusted"
    )


def _solve_linear_system(
    equations: DataFrame,
    with_matvec: Callable[[DataFrame], DataFrame],
    tolerance: float,
) -> DataFrame:
    """Add the ``solution`` of a positive definite system, to a residual norm within ``tolerance``.

    Each equation has its right-hand side in ``residual`` and its diagonal entry in ``diagonal``.
    ``with_matvec`` adds a ``product`` column: the matrix multiplied by the ``trial`` vector. This
    variant of preconditioned conjugate gradient (Chronopoulos and Gear, 1989) computes all inner
    products together, so each iteration is a single query.
    """
    vectors = with_columns(equations, solution="0D", direction="0D", image="0D")
    previous_gamma, step_size = float("inf"), 1.0
    for _ in range(MAX_STEPS):
        vectors, stats = checkpoint_and_aggregate(
            with_matvec(with_columns(vectors, trial="residual / diagonal")),
            error="coalesce(sqrt(sum(residual * residual)), 0)",
            progress="sum(residual * trial)",
            curvature="sum(product * trial)",
        )
        if stats["error"] <= tolerance:
            return vectors
        gamma = stats["progress"]
        beta = gamma / previous_gamma
        step_size = gamma / (stats["curvature"] - beta * gamma / step_size)
        direction = f"(trial + {beta}D * direction)"
        direction_product = f"(product + {beta}D * image)"
        vectors = with_columns(
            vectors,
            direction=direction,
            image=direction_product,
            solution=f"solution + {step_size}D * {direction}",
            residual=f"residual - {step_size}D * {direction_product}",
        ).drop("product")
        previous_gamma = gamma
    raise ArithmeticError(f"the effects did not settle within {MAX_STEPS} steps")
