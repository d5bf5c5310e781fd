"""Per-group error metrics for auditing a model.

The input is any DataFrame of scored rows with ``label`` and ``prediction`` columns, plus ``probability``
for log loss. All metrics use partial aggregation, so skewed group sizes are not a problem.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from evenhand.functions.columns import columns, steady_sum
from evenhand.functions.losses import Loss
from evenhand.operators.groups import GROUP_KEYS, is_population, explode_groups

_DENOMINATORS = {None: "row_count", 0: "negatives", 1: "positives"}


def classify(df: DataFrame, label_col: str) -> DataFrame:
    """Keep rows with a 0/1 label and a ``probability`` in [0, 1], and add ``label`` and ``prediction`` (1 if > 0.5)."""
    probability = F.col("probability")
    return df.filter(
        F.col(label_col).isin(0, 1) & probability.between(0, 1)
    ).withColumns(
        {"label": F.col(label_col), "prediction": (probability > 0.5).cast("int")}
    )


def _total(loss: Loss) -> str:
    return f"{loss.column}_total"


def loss_aggregates(
    losses: Sequence[Loss], float_sum: Callable[[Column], Column] = steady_sum
) -> dict[str, Column]:
    """Build the aggregate expressions that :func:`with_mean_losses` needs to compute a group's errors."""
    label = F.col("label")
    aggregates = {"row_count": F.count("*")}
    if any(loss.is_rate for loss in losses):
        aggregates.update(
            negatives=F.count_if(label == 0), positives=F.count_if(label == 1)
        )
    for loss in losses:
        row_loss = loss.of(label, F.col("prediction"), F.col("probability"))
        aggregates[_total(loss)] = (
            float_sum(row_loss) if loss.needs_probability else F.sum(row_loss)
        )
    return aggregates


def with_mean_losses(totals: DataFrame, losses: Sequence[Loss]) -> DataFrame:
    return totals.withColumns({loss.column: _mean_loss(loss) for loss in losses})


def _aggregate_losses(
    scored: DataFrame, by: Sequence[str], losses: Sequence[Loss]
) -> DataFrame:
    return scored.groupBy(*columns(by)).agg(
        *[expr.alias(name) for name, expr in loss_aggregates(losses).items()]
    )


def _mean_loss(loss: Loss) -> Column:
    return F.try_divide(_total(loss), _DENOMINATORS[loss.label_class])


def group_errors(
    scored: DataFrame, by: Sequence[str], losses: Sequence[Loss]
) -> DataFrame:
    """Return one row per ``by`` key with its ``row_count`` and the total and mean of each loss.

    Rate losses are averaged over ``negatives`` or ``positives``, and are null when that count is 0.
    """
    return with_mean_losses(_aggregate_losses(scored, by, losses), losses)


def errors_by_type(
    scored: DataFrame,
    by: Sequence[str],
    group_types: Sequence[str],
    losses: Sequence[Loss],
    population: bool = False,
) -> DataFrame:
    """Compute :func:`group_errors` for several group types, and optionally the population, in a single scan.

    Rows are pre-aggregated by the intersections of the group types, and only those totals are rolled up to each type.
    """
    intersections = _aggregate_losses(scored, [*by, *group_types], losses)
    sum_cols = intersections.columns[len(by) + len(group_types) :]
    return (
        explode_groups(intersections, group_types, population)
        .groupBy(*columns(by), *GROUP_KEYS)
        .agg(*[F.sum(name).alias(name) for name in sum_cols])
        .withColumns({loss.column: _mean_loss(loss) for loss in losses})
    )


def audit(
    scored: DataFrame,
    by: Sequence[str],
    group_types: Sequence[str],
    losses: Sequence[Loss],
) -> DataFrame:
    """Return one row per ``metric`` and group, plus population rows for losses defined over both classes.

    ``mean_loss`` divides the total by the loss's ``denominator``, and ``loss_per_row`` by the group's row count.
    """
    metrics = [
        F.struct(
            F.lit(loss.name).alias("metric"),
            F.lit(loss.is_rate).alias("is_rate"),
            F.col(_DENOMINATORS[loss.label_class]).alias("denominator"),
            F.col(loss.column).alias("mean_loss"),
            F.try_divide(_total(loss), "row_count").alias("loss_per_row"),
        )
        for loss in losses
    ]
    return (
        errors_by_type(scored, by, group_types, losses, population=True)
        .select(*columns(by), *GROUP_KEYS, F.inline(F.array(*metrics)))
        .filter(~(is_population() & F.col("is_rate")))
        .select(
            *columns(by),
            "metric",
            *GROUP_KEYS,
            "denominator",
            "mean_loss",
            "loss_per_row",
        )
    )


def find_worst_group(
    errors: DataFrame, by: Sequence[str], group_col: str, loss: Loss
) -> DataFrame:
    """Return the population error, the worst group and its error for each ``by`` key.

    ``errors`` is :func:`group_errors` output grouped by ``by`` and ``group_col``. Ties go to the group that sorts first.
    """
    worst = F.min(F.struct(-F.col(loss.column), group_col))
    return (
        errors.filter(F.col(loss.column).isNotNull())
        .groupBy(*by)
        .agg(
            F.sum("row_count").alias("row_count"),
            (
                steady_sum(F.col(_total(loss))) / F.sum(_DENOMINATORS[loss.label_class])
            ).alias("population_error"),
            F.max(loss.column).alias("worst_group_error"),
            worst[group_col].alias(f"worst_{group_col}"),
        )
    )
