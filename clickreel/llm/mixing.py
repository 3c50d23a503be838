"""Sample a corpus to target token shares with iterative proportional fitting (raking).

Documents are aggregated into cells, one per combination of margin values such as source, language
and topic. Cell weights are raked to each margin in turn using the DataFrame API, which yields a
sampling rate per cell (Deming and Stephan, 1940; for capped rates, Deville and Särndal, 1992).
"""

from __future__ import annotations

import logging
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import partial, reduce
from operator import and_, or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    ceil,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    map_from_arrays,
    octet_length,
    regexp_count,
    struct,
    to_json,
    try_divide,
    try_element_at,
    when,
)

from clickreel.llm.frames import (
    document_key,
    broadcast_if_small,
    uniform,
    get_unique_column_name,
)
from clickreel.operators.joins import lookup_join
from clickreel.session import run_in_parallel
from clickreel.storage.scratch import materialize, materialize_with_metrics

log = logging.getLogger(__name__)

# Phrases used to infer a topic for corpora that have no topic labels.
TOPIC_PHRASES = {
    "legal": ("License", "Copyright", "rights reserved"),
    "technical": ("://", "=", "{"),
    "tabular": (" | ", "\t"),
    "correspondence": ("@",),
}

_SWEEPS_PER_PLAN = 4
_STEPS_DOWN = 4
_CELLS_FOR_ONE_TASK = 100_000
_SMALLEST_WEIGHT, _LARGEST_WEIGHT = 1e-100, 1e100


@dataclass(frozen=True)
class Margin:
    """Target token shares for the values of one attribute, compared as strings.

    ``weights`` sets relative shares, and values without a weight are excluded from the sample. If
    it is not set, each share is proportional to the value's token count raised to ``power``: 1
    preserves the distribution and 0 makes it uniform. Null is treated as a regular value.
    """

    attribute: Column | str
    weights: Mapping[str | None, float] | None = None
    power: float = 1.0

    def value(self) -> Column:
        """Return the attribute as a string column."""
        is_column_name = isinstance(self.attribute, str)
        return (col(self.attribute) if is_column_name else self.attribute).cast(
            "string"
        )


@dataclass(frozen=True)
class Mixture:
    """Named target margins and the sample size as a fraction of the eligible tokens.

    ``max_rate`` caps the expected number of copies of a document. A value with too few tokens for
    its share is sampled at that rate, and the shortfall is redistributed to the other values.
    Raking stops once every margin's error is within ``tolerance``, relative to the sample size. If
    the margins conflict, it stops with a warning after ``max_sweeps`` and the last one fits best.
    """

    margins: Mapping[str, Margin]
    token_share: float = 0.5
    max_rate: float = 1.0
    tolerance: float = 1e-4
    max_sweeps: int = 40
    seed: int = 42

    def __post_init__(self) -> None:
        if (
            not self.margins
            or min(self.token_share, self.max_rate, self.max_sweeps) <= 0
        ):
            raise ValueError(
                "a mixture needs a margin and a positive share, rate and sweep count"
            )

    def cell(self) -> Column:
        """Return a struct with the document's value for each margin."""
        return struct(
            *[margin.value().alias(name) for name, margin in self.margins.items()]
        )


def token_count(text_col: str = "text") -> Column:
    """Count words plus one end-of-document token, so null and empty texts count as one."""
    return coalesce(regexp_count(text_col, lit(r"\S+")), lit(0)).cast("long") + 1


def classify_topic(
    text_col: str = "text", phrases: Mapping[str, Sequence[str]] = TOPIC_PHRASES
) -> Column:
    """Return the first topic with a phrase that occurs in the text, or "general" if none does."""
    topic_matches = [
        when(reduce(or_, map(col(text_col).contains, topic_phrases)), topic)
        for topic, topic_phrases in phrases.items()
    ]
    return coalesce(*topic_matches, lit("general"))


def calibrate(
    docs: DataFrame, mixture: Mixture, tokens: Column | None = None
) -> DataFrame:
    """Return (cell, tokens, rate) for every cell that the mixture samples from.

    The corpus is scanned once and aggregated map-side, so a dominant source does not skew the
    shuffle. Later steps operate only on the cells. ``tokens`` defaults to ``token_count()``.
    """
    token_counts = docs.select(
        mixture.cell().alias("cell"),
        (token_count() if tokens is None else tokens).alias("tokens"),
    )
    return _compute_sampling_rates(token_counts, mixture)


def _compute_sampling_rates(token_counts: DataFrame, mixture: Mixture) -> DataFrame:
    cells = token_counts.groupBy("cell").agg(F.sum("tokens").alias("tokens"))
    filters = [
        _get_target_weight(m, col("cell")[name]) > 0
        for name, m in mixture.margins.items()
    ]
    cells, (num_cells, total_tokens) = materialize_with_metrics(
        cells.filter(reduce(and_, filters, col("tokens") > 0)),
        count("*"),
        F.sum("tokens"),
    )
    if not num_cells:
        return cells.withColumn("rate", lit(0.0))

    budget = mixture.token_share * total_tokens
    single_task = num_cells <= _CELLS_FOR_ONE_TASK
    state = _with_targets(cells.coalesce(1) if single_task else cells, mixture, budget)
    state = state.withColumn("weight", lit(float(mixture.token_share)))
    for sweep in range(0, mixture.max_sweeps, _SWEEPS_PER_PLAN):
        raked = _rake(
            state,
            mixture,
            min(_SWEEPS_PER_PLAN, mixture.max_sweeps - sweep),
            single_task,
        )
        state, (max_error,) = materialize_with_metrics(raked, F.max("miss"))
        if max_error <= mixture.tolerance * budget:
            break
    else:
        log.warning(
            "a margin is still off by %.2g of the sample after raking",
            max_error / budget,
        )
    return state.select("cell", "tokens", _capped_rate(mixture).alias("rate"))


def _get_target_weight(margin: Margin, value: Column) -> Column:
    """Return a value's relative target share, from explicit weights or its ``tokens`` column."""
    if margin.weights is None:
        return F.pow("tokens", margin.power)
    weights = {
        name: float(weight)
        for name, weight in margin.weights.items()
        if name is not None
    }
    weight_map = map_from_arrays(
        lit(list(weights)).cast("array<string>"),
        lit(list(weights.values())).cast("array<double>"),
    )
    null_weight = when(value.isNull(), float(margin.weights.get(None, 0)))
    return coalesce(try_element_at(weight_map, value), null_weight, lit(0.0))


def _with_targets(cells: DataFrame, mixture: Mixture, budget: float) -> DataFrame:
    """Add ``target_<n>``, the target token count for the cell's value of the n-th margin."""
    jobs = [
        partial(_compute_margin_targets, cells, mixture, name, budget)
        for name in mixture.margins
    ]
    margin_targets = zip(mixture.margins, run_in_parallel(cells.sparkSession, *jobs))
    for index, (name, targets) in enumerate(margin_targets):
        cells = _join_margin_values(
            cells, name, targets.withColumnRenamed("target", f"target_{index}")
        )
    return cells


def _compute_margin_targets(
    cells: DataFrame, mixture: Mixture, name: str, budget: float
) -> DataFrame:
    """Return (value, target) for one margin: weights scaled to the budget and capped at capacity.

    As more values reach capacity, the scale is raised so that the others still fill the budget.
    """
    totals = cells.groupBy(_margin_join_key(name)).agg(F.sum("tokens").alias("tokens"))
    capacity = col("tokens") * float(mixture.max_rate)
    weight = _get_target_weight(mixture.margins[name], col("value.text"))
    scale = 0.0
    while True:
        is_capped = capacity <= weight * scale
        capped_tokens = when(is_capped, capacity).otherwise(0)
        uncapped_weight = when(~is_capped, weight)
        (next_scale,) = totals.agg(
            (budget - F.sum(capped_tokens)) / F.sum(uncapped_weight)
        ).first()
        if next_scale is None or next_scale <= scale:
            return totals.select(
                "value", least(capacity, weight * scale).alias("target")
            )
        scale = next_scale


def _margin_join_key(name: str) -> Column:
    """Wrap a cell's value for one margin in a struct to make a null-safe join key."""
    return struct(col("cell")[name].alias("text")).alias("value")


def _join_margin_values(cells: DataFrame, name: str, values: DataFrame) -> DataFrame:
    return lookup_join(cells.select("*", _margin_join_key(name)), values, "value").drop(
        "value"
    )


def _capped_rate(mixture: Mixture) -> Column:
    return least("weight", lit(float(mixture.max_rate)))


def _compute_scaling_factor(target: Column) -> Column:
    """Return the multiplier for a value's weights, ``target / reached`` if no cell is capped.

    Capped cells do not respond to scaling, so uncapped (``movable``) tokens must close the gap.
    Lowering a weight can uncap its cell and overshoot, so downward steps are bounded.
    """
    current = col("reached")
    uncapped_factor = 1 + try_divide(target - current, "movable")
    return greatest(
        uncapped_factor, least(target / current, (target / current) ** _STEPS_DOWN)
    )


def _rake(
    state: DataFrame, mixture: Mixture, num_sweeps: int, single_task: bool
) -> DataFrame:
    """Scale the weights to each margin in turn, then store the largest absolute error in ``miss``.

    With ``single_task``, cells are coalesced to one partition to avoid a shuffle per step.
    Otherwise they are aggregated map-side and joined back to avoid skew from a dominant language.
    """
    sampled = col("tokens") * _capped_rate(mixture)
    is_uncapped = col("weight") < mixture.max_rate
    aggs = {"reached": F.sum(sampled), "movable": F.sum(when(is_uncapped, sampled))}

    def with_margin_totals(cells: DataFrame, name: str) -> DataFrame:
        if single_task:
            window = Window.partitionBy(col("cell")[name])
            return cells.withColumns(
                {col_name: agg.over(window) for col_name, agg in aggs.items()}
            )
        cells = materialize(cells.drop(*aggs))
        totals = [agg.alias(col_name) for col_name, agg in aggs.items()]
        return _join_margin_values(
            cells, name, cells.groupBy(_margin_join_key(name)).agg(*totals)
        )

    state = (state.coalesce(1) if single_task else state).withColumn("miss", lit(0.0))
    margins = [
        (name, col(f"target_{index}")) for index, name in enumerate(mixture.margins)
    ]
    for name, target in margins * num_sweeps:
        weight = greatest(
            col("weight") * _compute_scaling_factor(target), lit(_SMALLEST_WEIGHT)
        )
        weight = least(weight, lit(_LARGEST_WEIGHT))
        state = with_margin_totals(state, name).withColumn("weight", weight)
    for name, target in margins:
        max_error = greatest("miss", F.abs(target - col("reached")))
        state = with_margin_totals(state, name).withColumn("miss", max_error)
    return state


def with_draws(
    docs: DataFrame,
    mixture: Mixture,
    id_col: str = "doc_id",
    text_col: str = "text",
    tokens: Column | None = None,
    output: str = "draw",
) -> DataFrame:
    """Add a struct column ``output`` with each row's cell, sampling rate and number of copies.

    Sampling hashes the seed, id and text, so it is deterministic across clusters and retries, and
    duplicate rows get the same result. An existing ``output`` column is overwritten.
    """
    rates = calibrate(
        docs, mixture, token_count(text_col) if tokens is None else tokens
    )
    random_value = uniform(lit(mixture.seed), document_key(id_col, text_col))
    return _with_sample_draw(docs, rates, mixture.cell(), random_value, output)


def list_draws(
    docs: DataFrame, mixture: Mixture, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Return (key, tokens, draw) per row, matching ``with_draws`` but scanning the texts once."""
    key = document_key(id_col, text_col)
    tokens = token_count(text_col)
    token_counts = materialize(
        docs.select(key, mixture.cell(), tokens).toDF("key", "cell", "tokens")
    )
    rates = _compute_sampling_rates(token_counts, mixture)
    random_value = uniform(lit(mixture.seed), "key")
    return _with_sample_draw(
        token_counts, rates, col("cell"), random_value, "draw"
    ).drop("cell")


def _with_sample_draw(
    docs: DataFrame, rates: DataFrame, cell: Column, random_value: Column, output: str
) -> DataFrame:
    temp_col = get_unique_column_name(docs, "calibrated")
    rates = rates.select(struct("cell", "rate").alias(temp_col))
    rates = broadcast_if_small(rates, octet_length(to_json(temp_col)) + 64)
    rate = coalesce(col(temp_col)["rate"], lit(0.0))
    draw = struct(
        coalesce(col(temp_col)["cell"], cell).alias("cell"),
        rate.alias("rate"),
        ceil(rate - random_value).cast("int").alias("copies"),
    )
    joined = docs.join(rates, cell == col(temp_col)["cell"], "left")
    return joined.withColumn(output, draw).drop(temp_col)


def mix(
    docs: DataFrame,
    mixture: Mixture,
    id_col: str = "doc_id",
    text_col: str = "text",
    tokens: Column | None = None,
) -> DataFrame:
    """Sample the documents, returning one row per sampled copy with its columns unchanged."""
    draw_col = get_unique_column_name(docs, "draw")
    copy_col = get_unique_column_name(docs, "copy")
    docs_with_draws = with_draws(
        docs, mixture, id_col, text_col, tokens, output=draw_col
    )
    copies = explode(array_repeat(lit(0), col(draw_col)["copies"]))
    return docs_with_draws.withColumn(copy_col, copies).drop(draw_col, copy_col)
