"""Mixing the sources of a corpus to target weights, by Pareto order sampling (Rosén, 1997).

Every document first gets the whole copies that its source's target makes certain. The rest of the target is
drawn without replacement: documents are ranked by random odds divided by their odds of inclusion, and a fixed
number of the first is taken. That number is fixed for each class of documents of about one size, from the
largest class down with the rounding carried along, so the words drawn come very close to the target.

Only sizes are shuffled. What reaches the documents is one cut-off rank for each source and class.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rackwatch.functions.sql import columns, literal, to_aliased_columns, struct_of
from rackwatch.llm.columns import TEXT_EXPR, WORD_PATTERN
from rackwatch.scaling.skew import join_lookup
from rackwatch.scaling.timeline import Timeline, total
from rackwatch.storage import materialize

# A null source is a source too. As a key that can be joined it sorts after all others.
_SOURCE_KEY = "if(source IS NULL, '1', concat('0', source))"
_STRATUM_KEYS = ("source_key", "size_class")
_STRATA_PER_DOUBLING = 4


@dataclass(frozen=True)
class MixConfig:
    """Sources, in order of their names with null last, get the `weights` in turn, over and over.

    Together they make up `share` of the corpus's words, but none more than `max_copies` times its own, and the
    others share what it cannot take. Within a class of sizes, a document's chance of being drawn is proportional to
    `importance`, an SQL expression over its columns and its `size`; one that is not a positive number counts as tiny.
    """

    weights: Sequence[float] = (5, 2, 1)
    share: float = 1.0
    max_copies: int = 3
    importance: str = "size"
    seed: int = 0

    def __post_init__(self) -> None:
        if min(self.weights, default=0) <= 0 or self.share < 0 or self.max_copies < 1:
            raise ValueError(
                "weights and max_copies must be positive, and share must not be negative"
            )


def plan_mix(docs: DataFrame, mix: MixConfig = MixConfig()) -> DataFrame:
    """For each row its `doc_id`, `size` in words and `copies`, and its source's `source_size` and `target`.

    Null and empty texts have size 0 and get no copies. The draw depends only on the seed and on each document's id
    and size, so reruns agree; rows that are equal in these, null ids included, are drawn all or none.
    """
    sizes = materialize(_compute_document_sizes(docs, mix).drop("row"))
    return _with_copies(sizes, _compute_rank_cutoffs(sizes, mix)).select(
        "doc_id", "size", "source_size", "target", "copies"
    )


def mix_documents(docs: DataFrame, mix: MixConfig = MixConfig()) -> DataFrame:
    """Each row as often as `plan_mix` says, with its columns unchanged."""
    sized = _compute_document_sizes(docs, mix)
    planned = _with_copies(
        sized, _compute_rank_cutoffs(materialize(sized.drop("row")), mix)
    )
    return planned.select(F.inline(F.array_repeat("row", F.col("copies"))))


def _compute_document_sizes(docs: DataFrame, mix: MixConfig) -> DataFrame:
    size = F.explode(
        F.array(F.expr(f"bigint(regexp_count({TEXT_EXPR}, {WORD_PATTERN}))"))
    )
    # Behind a generator, words are counted once however often the size is used.
    counted = docs.withColumn("_row", F.struct("*")).withColumn("size", size)
    return counted.select(
        "doc_id",
        "size",
        *to_aliased_columns(
            row="_row",
            source_key=_SOURCE_KEY,
            size_class=f"if(size = 0, -1, floor({_STRATA_PER_DOUBLING} * log2(size)))",
            importance=f"least(greatest(nanvl(double({mix.importance}), 0), 1e-100), 1e100)",
            chance=f"(shiftrightunsigned(xxhash64({mix.seed}, doc_id, size), 12) + 0.5D) / {2**52}",
        ),
    )


def _with_copies(sized: DataFrame, cut_offs: DataFrame) -> DataFrame:
    drawn = "if(rank <= cut_off, 1, 0)"
    return _with_sampling_rank(sized, cut_offs).withColumn(
        "copies", F.expr(f"if(size = 0, 0, int(whole_copies) + {drawn})")
    )


def _with_sampling_rank(sized: DataFrame, classes: DataFrame) -> DataFrame:
    """The `rank` is q / (1 + q) for the ratio of odds q: the same order, but between 0 and 1."""
    inclusion = "least(1, draws * importance / importances)"
    random_odds = f"chance * (1 - {inclusion})"
    inclusion_odds = f"(1 - chance) * {inclusion}"
    rank = f"{random_odds} / ({random_odds} + {inclusion_odds})"
    return join_lookup(sized, classes, _STRATUM_KEYS).withColumn("rank", F.expr(rank))


def _compute_rank_cutoffs(sizes: DataFrame, mix: MixConfig) -> DataFrame:
    """Each class with the rank of the last document that it draws.

    A histogram of about √n bins shows in which bin that rank lies, and only this bin is sorted.
    """
    tallies = to_aliased_columns(
        documents="count(*)",
        words="sum(size)",
        importances="sum(importance)",
        weighted="sum(importance * size)",
    )
    classes = materialize(
        _with_sample_counts(
            materialize(sizes.groupBy(*_STRATUM_KEYS).agg(*tallies)), mix
        )
    )
    binned = _with_sampling_rank(sizes, classes.filter("draws > 0")).withColumn(
        "bin", F.expr("floor(rank * sqrt(documents))")
    )
    before = F.sum("count").over(
        Window.partitionBy(*_STRATUM_KEYS).orderBy("bin")
    ) - F.col("count")
    histogram = (
        binned.groupBy(*_STRATUM_KEYS, "bin", "draws")
        .count()
        .withColumn("needed", F.col("draws") - before)
    )
    last_bins = materialize(
        histogram.filter("needed BETWEEN 1 AND count").select(
            *_STRATUM_KEYS, "bin", "needed"
        )
    )
    ranks = (
        join_lookup(binned, last_bins, [*_STRATUM_KEYS, "bin"])
        .groupBy(*_STRATUM_KEYS, "needed", "rank")
        .count()
    )
    reached = ranks.withColumn(
        "reached",
        F.sum("count").over(Window.partitionBy(*_STRATUM_KEYS).orderBy("rank")),
    )
    cut_offs = (
        reached.filter("reached >= needed")
        .groupBy(*_STRATUM_KEYS)
        .agg(F.min("rank").alias("cut_off"))
    )
    return materialize(classes.join(cut_offs, list(_STRATUM_KEYS), "left"))


def _with_sample_counts(classes: DataFrame, mix: MixConfig) -> DataFrame:
    """Add to each class its source's figures, and how many `draws` it makes beyond the `whole_copies`.

    A fold goes down a source's classes, of which there are about a hundred at most. It knows the words still
    `wanted` and those still `offered`. Each class draws its share, rounded at random, but never so few or so
    many that the smaller classes could not make up for it.
    """
    typical = "greatest(class.weighted / class.importances, 1)"
    smaller = "(so_far.offered - class.words)"
    luck = f"pmod(xxhash64({mix.seed}, source_key, class.size_class), 1000) / 1000"
    share = f"floor(so_far.wanted * class.words / greatest(so_far.offered, 1) / {typical} + {luck})"
    fewest = f"ceil((so_far.wanted - {smaller}) / {typical})"
    most = f"floor(so_far.wanted / {typical})"
    nearest = f"floor((so_far.wanted - {smaller} / 2) / {typical} + 0.5)"
    rounded = (
        f"if({fewest} > {most}, {nearest}, least({most}, greatest({fewest}, {share})))"
    )
    draws = f"least(class.documents, greatest(0, {rounded}))"
    start = {
        "wanted": "target - whole_copies * source_size",
        "offered": "source_size",
        "draws": "array_repeat(0L, 0)",
    }
    step = {
        "wanted": f"so_far.wanted - n * {typical}",
        "offered": smaller,
        "draws": "array_append(so_far.draws, n)",
    }
    fold = f"""aggregate(
        classes, {struct_of(start)}, (so_far, class) -> transform(array({draws}), n -> {struct_of(step)})[0]
    ).draws"""
    figures = F.struct("size_class", "documents", "words", "importances", "weighted")
    listed = classes.groupBy("source_key").agg(
        F.sort_array(F.collect_list(figures), asc=False).alias("classes")
    )
    sources = listed.join(
        _compute_source_targets(classes, mix), "source_key"
    ).withColumns(columns(whole_copies="floor(target / greatest(source_size, 1))"))
    drawn = sources.withColumn("all_draws", F.expr(fold)).selectExpr(
        "*", "posexplode(classes) AS (place, class)"
    )
    return drawn.selectExpr(
        "source_key",
        "source_size",
        "target",
        "whole_copies",
        "class.*",
        "all_draws[place] AS draws",
    )


def _compute_source_targets(classes: DataFrame, mix: MixConfig) -> DataFrame:
    """Each source's `source_size` and `target`. The words per unit of weight rise until no more sources are full."""
    sizes = classes.groupBy("source_key").agg(F.sum("words").alias("source_size"))
    numbered = Timeline.of(sizes, [], ["source_key"]).scan(number=total("1")).rows()
    weights = F.lit([float(weight) for weight in mix.weights])
    weight = F.get(weights, ((F.col("number") - 1) % len(mix.weights)).cast("int"))
    sources = materialize(
        numbered.withColumns(
            {"weight": weight, "room": F.col("source_size") * float(mix.max_copies)}
        )
    )
    level, full_before = 0.0, None
    while True:
        is_full = f"room <= weight * {literal(level)}"
        left = f"({literal(float(mix.share))} * sum(source_size) - sum(if({is_full}, room, 0)))"
        full, raised = sources.selectExpr(
            f"count_if({is_full})", f"{left} / sum(if({is_full}, NULL, weight))"
        ).first()
        if raised is None or full == full_before:
            return sources.select(
                "source_key",
                "source_size",
                *to_aliased_columns(target=f"least(room, weight * {literal(level)})"),
            )
        level, full_before = max(level, raised), full
