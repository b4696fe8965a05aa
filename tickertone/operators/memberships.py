"""Iterative algorithms over group memberships, such as words in titles, without pairwise joins.

Values propagate between members through group sums, so each iteration is linear in the number of
memberships. A ``members`` DataFrame has the columns ``group_id`` and ``member``. Group size is
bounded by the length of a title, but a member may belong to any number of groups.
"""

from contextlib import AbstractContextManager

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode_outer, lit

from tickertone.sources.scratch import Steps, cached


def cache_group_members(groups: DataFrame) -> AbstractContextManager[DataFrame]:
    """Explode and cache each group's ``members``, partitioned so that group sums need no shuffle."""
    partitioned = groups.repartition("group_id").sortWithinPartitions("group_id")
    return cached(
        partitioned.withColumn("member", explode_outer("members")).drop("members")
    )


def with_group_sum(members: DataFrame, values: DataFrame) -> DataFrame:
    """Add each member's ``value`` and its group's total as ``group_sum``.

    ``values`` should be materialised: Spark broadcasts it if its files are small, and otherwise
    shuffles both sides and splits skewed partitions.
    """
    group_sum = F.sum("value").over(Window.partitionBy("group_id"))
    return members.join(values, "member").withColumn("group_sum", group_sum)


def solve_symmetric(
    members: DataFrame,
    equations: DataFrame,
    is_solved: Column,
    max_iterations: int = 500,
) -> DataFrame:
    """Solve a linear system with one equation per member by preconditioned conjugate gradients.

    A member's equation is ``own_weight * x + sum(weight * group_sum) = target``, summed over its
    groups, with ``weight`` from ``members`` and ``own_weight`` and ``target`` from ``equations``.
    The system must be positive definite, and ``equations`` must provide its ``diagonal``.

    ``is_solved`` is the convergence criterion, an aggregate over ``solution`` and ``residual``.
    Returns ``equations`` with a ``solution`` column. Each iteration collects only five scalars.
    """
    solution, residual, direction, matvec, diagonal = map(
        col, ("solution", "residual", "direction", "image", "diagonal")
    )
    target, steps = col("target"), Steps()
    state = steps.store(equations).withColumns(
        {"solution": lit(0.0), "residual": target, "direction": target / diagonal}
    )
    aggregates = [
        is_solved.alias("solved"),
        F.sum(residual * residual / diagonal).alias("size"),
        F.sum(direction * matvec).alias("curvature"),
        F.sum(residual * matvec / diagonal).alias("overlap"),
        F.sum(matvec * matvec / diagonal).alias("image_size"),
    ]
    for _ in range(max_iterations):
        group_contributions = (
            with_group_sum(members, state.select("member", direction.alias("value")))
            .groupBy("member")
            .agg(F.sum(col("weight") * col("group_sum")).alias("image"))
        )
        state = steps.store(
            state.join(group_contributions, "member").withColumn(
                "image", matvec + col("own_weight") * direction
            )
        )
        converged, rho, curvature, cross_term, matvec_norm_sq = state.agg(
            *aggregates
        ).first()
        if converged or not rho:
            return state.select(*equations.columns, "solution")
        alpha = rho / curvature
        beta = max(rho - 2 * alpha * cross_term + alpha**2 * matvec_norm_sq, 0.0) / rho
        state = (
            state.withColumn("solution", solution + alpha * direction)
            .withColumn("residual", residual - alpha * matvec)
            .withColumn("direction", residual / diagonal + beta * direction)
            .drop("image")
        )
    raise ArithmeticError(f"no solution within {max_iterations} steps")
