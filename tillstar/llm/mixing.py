"""Mix sources to target weights with hierarchical budgets, using only built-in Spark functions.

A token budget is allocated top-down over a tree of domains, languages and sources. Each node splits
its budget among its children by weight. Budget beyond a child's capacity is redistributed to its
siblings, and to the parent's siblings only once those are exhausted. Each leaf then orders its
documents by a new seeded permutation per epoch, and takes the prefix closest to its budget.

This avoids shuffling text or sorting an entire leaf: token sums per range of shuffle keys identify
the range in which a leaf's budget is exhausted, and only that range is sorted.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillstar.llm.words import WORD_PATTERN
from tillstar.operators.frames import column_named, prevent_filter_pushdown
from tillstar.operators.skew import lookup
from tillstar.session import get_shuffle_partitions
from tillstar.storage.scratch import materialise

LEVELS = ("domain", "lang", "source")
# Weights are scaled to integer millionths and budgets are whole tokens, so all sums are exact.
WEIGHT_SCALE = 1_000_000
INTEGER_DECIMAL_TYPE = "decimal(38, 0)"


@dataclass(frozen=True)
class MixtureConfig:
    """The target size and composition of a data mixture.

    Weights are relative among sibling nodes, and a weight of 0 excludes the node. Unlisted names,
    including null, default to a weight of 1.

    Attributes:
        domains: The sources in each domain. Unlisted sources belong to the domain ``other``.
        tokens: The total token budget. Defaults to ``corpus_share`` of the corpus's tokens.
        most_epochs: The maximum number of times a document may be sampled.
    """

    domains: Mapping[str, Sequence[str]] = field(default_factory=dict)
    domain_weights: Mapping[str, float] = field(default_factory=dict)
    language_weights: Mapping[str, float] = field(default_factory=dict)
    source_weights: Mapping[str, float] = field(default_factory=dict)
    tokens: int | None = None
    corpus_share: float = 1.0
    most_epochs: int = 1
    seed: int = 0

    def __post_init__(self) -> None:
        all_weights = [
            weight for weights in self.weights() for weight in weights.values()
        ]
        if (
            min([*all_weights, self.tokens or 0, self.corpus_share, self.most_epochs])
            < 0
        ):
            raise ValueError("Weights, sizes and epochs can't be negative.")

    def weights(self) -> tuple[Mapping[str, float], ...]:
        """Return the weight mappings in ``LEVELS`` order."""
        return self.domain_weights, self.language_weights, self.source_weights


def _map_column_values(
    col_name: str, mapping: Mapping[str, object], default: object
) -> Column:
    if not mapping:
        return F.lit(default)
    map_col = F.create_map(
        *[F.lit(part) for entry in mapping.items() for part in entry]
    )
    return F.coalesce(map_col[F.col(col_name).cast("string")], F.lit(default))


def _domain(config: MixtureConfig) -> Column:
    domains = {
        source: name for name, sources in config.domains.items() for source in sources
    }
    return _map_column_values("source", domains, "other")


def _weight(level: str, config: MixtureConfig) -> Column:
    weights = config.weights()[LEVELS.index(level)]
    scaled_weights = {
        name: round(weight * WEIGHT_SCALE) for name, weight in weights.items()
    }
    return _map_column_values(level, scaled_weights, WEIGHT_SCALE).cast(
        INTEGER_DECIMAL_TYPE
    )


def _node_key(depth: int) -> Column:
    """Build a null-safe key for a row's node at the given tree depth."""
    return F.to_json(
        F.array(F.lit("root"), *[F.col(c).cast("string") for c in LEVELS[:depth]])
    )


def _integer_divide(dividend: Column, divisor: Column) -> Column:
    return F.call_function("div", dividend, divisor)


def _allocate_budgets(children: DataFrame) -> DataFrame:
    """Split each ``parent``'s ``budget`` among its children by ``weight``, capped at ``capacity``.

    Children with the lowest capacity-to-weight ratio are capped first. The others split the
    remaining budget, rounded so that the total is preserved.
    """
    weight = F.col("weight")
    capacity = F.col("capacity")
    budget = F.col("budget")
    parent_window = Window.partitionBy("parent")
    running_window = parent_window.orderBy(capacity.cast("double") / weight, "node")
    remaining_budget = budget - F.sum(capacity).over(running_window) + capacity
    remaining_weight = (
        F.sum(weight).over(parent_window) - F.sum(weight).over(running_window) + weight
    )

    is_capped = F.col("runs_out")
    residual = budget - F.sum(F.when(is_capped, capacity).otherwise(0)).over(
        parent_window
    )
    uncapped_weight = F.sum(F.when(~is_capped, weight))
    cumulative = uncapped_weight.over(running_window)
    total = uncapped_weight.over(parent_window)
    share = _integer_divide(residual * cumulative, total) - _integer_divide(
        residual * (cumulative - weight), total
    )
    return children.withColumn(
        "runs_out", capacity * remaining_weight <= remaining_budget * weight
    ).select("node", F.when(is_capped, capacity).otherwise(share).alias("budget"))


def compute_leaf_budgets(token_counts: DataFrame, config: MixtureConfig) -> DataFrame:
    """Compute the ``available`` tokens and the token ``budget`` for each leaf of the tree.

    Args:
        token_counts: A DataFrame with ``lang``, ``source`` and ``n_tokens`` columns.
    """
    is_included = F.least(*[_weight(level, config) for level in LEVELS]) > 0
    capacity = F.when(is_included, F.col("available") * config.most_epochs).otherwise(0)
    leaves = materialise(
        token_counts.groupBy(_domain(config).alias("domain"), "lang", "source")
        .agg(F.sum("n_tokens").alias("available"))
        .withColumn("capacity", capacity)
    )
    scaled_budget = F.sum("available").cast(INTEGER_DECIMAL_TYPE) * round(
        config.corpus_share * WEIGHT_SCALE
    )
    total_budget = F.coalesce(
        F.lit(config.tokens), _integer_divide(scaled_budget, F.lit(WEIGHT_SCALE))
    )
    budgets = leaves.agg(total_budget.alias("budget")).select(
        _node_key(0).alias("node"), "budget"
    )
    for depth, level in enumerate(LEVELS):
        children = leaves.groupBy(
            _node_key(depth).alias("parent"),
            _node_key(depth + 1).alias("node"),
            _weight(level, config).alias("weight"),
        ).agg(F.sum("capacity").alias("capacity"))
        with_parent_budget = children.join(
            budgets.withColumnRenamed("node", "parent"), "parent"
        )
        budgets = _allocate_budgets(with_parent_budget.filter(F.col("capacity") > 0))
    return leaves.join(budgets, _node_key(len(LEVELS)) == F.col("node"), "left").select(
        *LEVELS, "available", F.zeroifnull("budget").alias("budget")
    )


def _shuffle_key(config: MixtureConfig, epoch_col: str) -> Column:
    """Build the seeded hex sort key that orders a document within an epoch."""
    return F.md5(F.concat_ws(":", F.lit(config.seed), epoch_col, "identity"))


def _find_epoch_cutoffs(
    token_counts: DataFrame, plans: DataFrame, config: MixtureConfig
) -> DataFrame:
    """Find the inclusive shuffle key cutoff, ``last_draw``, for each leaf with a partial epoch."""
    # Use more ranges than shuffle partitions, so a range is smaller than an average partition
    # even if one leaf holds every row.
    prefix_length = len(f"{get_shuffle_partitions(token_counts.sparkSession):x}")
    candidates = (
        lookup(
            token_counts,
            plans.filter(F.col("remainder") > 0),
            "leaf",
            identity=["identity"],
        )
        .withColumn("draw", _shuffle_key(config, "full_epochs"))
        .withColumn("range", F.substring("draw", 1, prefix_length))
        .withColumn("cell", F.concat("range", "leaf"))
    )
    tokens = F.col("n_tokens")
    remainder = F.col("remainder")

    def compute_remaining_budget(
        df: DataFrame, order_col: str, *keys: str
    ) -> DataFrame:
        """Sum tokens per ``order_col`` value and compute the leaf's remaining budget before it."""
        totals = df.groupBy("leaf", "remainder", order_col, *keys).agg(
            F.sum(tokens).alias("n_tokens")
        )
        prior_tokens = (
            F.sum(tokens).over(Window.partitionBy("leaf").orderBy(order_col)) - tokens
        )
        return totals.withColumn("remainder", remainder - prior_tokens)

    cutoff_ranges = compute_remaining_budget(candidates, "cell").filter(
        (remainder > 0) & (remainder <= tokens)
    )
    cutoff_ranges = materialise(cutoff_ranges.select("cell", "remainder"))
    boundary_rows = candidates.drop("remainder").join(cutoff_ranges, "cell")
    # A range's prefix sorts before its own shuffle keys and after those of all earlier ranges.
    cutoff = F.max(
        F.when(tokens <= 2 * remainder, F.col("draw")).otherwise(F.col("range"))
    )
    return (
        compute_remaining_budget(boundary_rows, "draw", "range")
        .groupBy("leaf")
        .agg(cutoff.alias("last_draw"))
    )


def mix_sources(
    documents: DataFrame, config: MixtureConfig, tokens: Column | None = None
) -> DataFrame:
    """Sample a mixture from documents with ``doc_id``, ``text``, ``lang`` and ``source`` columns.

    The result is deterministic for the same rows and seed. It falls short of the requested size
    only if every included leaf has exhausted its epochs. A null language or source forms its own
    node, and documents with no tokens are never sampled. Rows with the same id and text are sampled
    or skipped together.

    Args:
        tokens: The token count of a document. Defaults to its whitespace-delimited word count.

    Returns:
        One row per sampled document per epoch, with its ``domain``, ``n_tokens``, zero-based
        ``epoch``, and ``draw``, the sort key within the epoch. These overwrite any input columns
        with the same names.
    """
    tokens = F.regexp_count("text", F.lit(WORD_PATTERN)) if tokens is None else tokens
    passthrough_cols = documents.drop("domain", "n_tokens", "epoch", "draw").columns
    keyed_docs = documents.select(
        F.struct(*map(column_named, passthrough_cols)).alias("document"),
        _domain(config).alias("domain"),
        "lang",
        "source",
        F.concat_ws(":", "doc_id", F.md5("text")).alias("identity"),
        tokens.cast("long").alias("n_tokens"),
    ).withColumn("leaf", _node_key(len(LEVELS)))
    keyed_docs = prevent_filter_pushdown(keyed_docs, "n_tokens").filter(
        F.col("n_tokens") > 0
    )

    token_counts = materialise(keyed_docs.drop("document", "domain"))
    budget = F.col("budget")
    available = F.col("available")
    plans = materialise(
        compute_leaf_budgets(token_counts, config).select(
            _node_key(len(LEVELS)).alias("leaf"),
            _integer_divide(budget, available).cast("int").alias("full_epochs"),
            (budget % available).alias("remainder"),
        )
    )
    plans = materialise(
        plans.join(_find_epoch_cutoffs(token_counts, plans, config), "leaf", "left")
    )
    in_partial_epoch = _shuffle_key(config, "full_epochs") <= F.col("last_draw")
    n_epochs = F.col("full_epochs") + F.when(in_partial_epoch, 1).otherwise(0)
    return (
        lookup(keyed_docs, plans, "leaf", guide=token_counts, identity=["identity"])
        .withColumn(
            "epoch",
            F.explode(F.slice(F.sequence(F.lit(0), "full_epochs"), 1, n_epochs)),
        )
        .select(
            "document.*",
            "domain",
            "n_tokens",
            "epoch",
            _shuffle_key(config, "epoch").alias("draw"),
        )
    )
