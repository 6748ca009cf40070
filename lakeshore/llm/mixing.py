"""Mix sources to target weights along a curriculum whose weights change during training.

Every source follows a schedule: its weight at each moment of training progress, from 0 to 1. The schedule's
integral is the source's weight in the whole mix, and sets how many of its words are used (its target). Documents
of a source queue in a fixed pseudo-random order. A document enters training at the moment at which the source's
cumulative demand reaches the words queued before it: the inverse of the integrated schedule. Sorting all
documents by that moment gives the training order.

A source is used at most ``max_passes`` times; what it can't supply goes to the other sources by weight.

Running totals take two levels, so that no task sees a whole source: each source's queue is cut into slices, one
row per slice gives the words before it, and a window adds up the words within the slice.

Defined results: NULL and empty texts have 0 words and are never used; a source without any word has a target of 0.
NULL is a source of its own, after all others. Identical rows are separate documents that may stand in for each other. An empty table gives an empty mix.
Other columns travel inside the ``document`` struct, so their names can't clash.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakeshore.llm.tables import read_corpus, stored, word_count

#: A schedule: (progress, weight) knots from progress 0 to 1, straight lines between them.
Schedule = Sequence[tuple[float, float]]

#: Dealt to the sources in turn, by name: fading out, steady, fading in. They integrate to 3, 1 and 2.
CURRICULUM: tuple[Schedule, ...] = (((0.0, 4.0), (1.0, 2.0)), ((0.0, 1.0), (1.0, 1.0)), ((0.0, 1.0), (1.0, 3.0)))

#: 2 to this power slices per source; a task sorts one slice's documents.
SLICE_BITS = 10


def _segments(schedule: Schedule) -> list[tuple[float, float, float, float, float]]:
    """(start, width, weight at the start, weight at the end, area before) of each straight piece."""
    found, before = [], 0.0
    for (at, weight), (to, next_weight) in zip(schedule, schedule[1:]):
        found.append((at, to - at, weight, next_weight, before))
        before += (to - at) * (weight + next_weight) / 2
    return found


def schedule_weight(schedule: Schedule) -> float:
    return sum(width * (first + last) / 2 for _, width, first, last, _ in _segments(schedule))


def progress_at(schedule: Column, area: Column) -> Column:
    """The moment at which the integral of a schedule (array of segment structs) reaches ``area``."""
    piece = F.element_at(F.filter(schedule, lambda s: (s["before"] <= area) | (s["start"] == 0)), -1)
    rest = F.greatest(area - piece["before"], F.lit(0.0))
    slope = (piece["last"] - piece["first"]) / piece["width"]
    root = piece["first"] + F.sqrt(F.greatest(piece["first"] * piece["first"] + 2 * rest * slope, F.lit(0.0)))
    return piece["start"] + F.when(rest == 0, F.lit(0.0)).otherwise(F.least(2 * rest / root, piece["width"]))


def queue(documents: DataFrame, carry: Sequence[str], doc_id: str = "doc_id", text: str = "text", source: str = "source") -> DataFrame:
    """Each document's size and its place in its source's queue, with the carried columns in a struct."""
    order = F.xxhash64(documents[doc_id], documents[text])
    return documents.select(
        F.struct(*[documents[c] for c in carry]).alias("document"),
        word_count(documents[text]).alias("size"),
        documents[source].isNull().alias("unnamed"),
        F.coalesce(documents[source].cast("string"), F.lit("")).alias("source"),
        order.alias("order"),
        F.shiftright(order, 64 - SLICE_BITS).alias("slice"),
    )


def source_targets(sizes: DataFrame, curriculum: Sequence[Schedule], share: float, max_passes: int) -> DataFrame:
    """One row per source: its size, schedule and target words. ``sizes`` has one row per source or part of one.

    With sources ordered by the words per weight at which they run out, those that run out come first; the level of
    the others is what is left of the budget over their weight."""
    weights = F.array(*[F.lit(float(schedule_weight(s))) for s in curriculum])
    schedules = F.array(*[
        F.array(*[
            F.struct(*[F.lit(float(v)).alias(n) for n, v in zip(("start", "width", "first", "last", "before"), piece)])
            for piece in _segments(s)
        ])
        for s in curriculum
    ])
    names = Window.orderBy("unnamed", "source")
    by_limit = Window.orderBy("limit", "unnamed", "source")
    everything = Window.partitionBy()
    return (
        sizes.groupBy("unnamed", "source").agg(F.sum("size").alias("source_size"))
        .withColumn("slot", ((F.row_number().over(names) - 1) % len(curriculum) + 1).cast("int"))
        .withColumn("weight", F.element_at(weights, F.col("slot")))
        .withColumn("limit", max_passes * F.col("source_size") / F.col("weight"))
        .withColumn("budget", share * F.sum("source_size").over(everything))
        .withColumn("used_up", F.coalesce(F.sum(max_passes * F.col("source_size")).over(by_limit.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
        .withColumn("open_weight", F.sum("weight").over(by_limit.rowsBetween(0, Window.unboundedFollowing)))
        .withColumn("level", (F.col("budget") - F.col("used_up")) / F.col("open_weight"))
        .withColumn("level", F.max(F.when(F.col("level") < F.col("limit"), F.col("level"))).over(everything))
        .select(
            "unnamed", "source", "source_size", "weight",
            F.element_at(schedules, F.col("slot")).alias("schedule"),
            F.least(F.col("weight") * F.coalesce("level", "limit"), (max_passes * F.col("source_size")).cast("double")).alias("target"),
        )
    )


def mix(queued: DataFrame, sizes: DataFrame, curriculum: Sequence[Schedule] = CURRICULUM, share: float = 1.5, max_passes: int = 2) -> DataFrame:
    """Place queued documents in the mix.

    ``queued`` comes from :func:`queue`; ``sizes`` has its columns but ``document``, and is read for the totals.
    ``share`` is the mix's size as a part of all words. Returns per document: ``document``, ``size``,
    ``source_size``, ``target`` (its source's), ``taken`` (words used over all passes; the last document of a
    source is used up to the target) and ``positions`` (the moment of each pass that uses it)."""
    slices = sizes.groupBy("unnamed", "source", "slice").agg(F.sum("size").alias("slice_size"))
    targets = source_targets(sizes, curriculum, share, max_passes)
    before = Window.partitionBy("unnamed", "source").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    within = Window.partitionBy("unnamed", "source", "slice").orderBy("order", "size").rowsBetween(Window.unboundedPreceding, -1)
    offsets = slices.select("unnamed", "source", "slice", F.coalesce(F.sum("slice_size").over(before), F.lit(0)).alias("offset"))
    passes = F.array(*[F.lit(i).cast("long") for i in range(max_passes)])

    def words_in(i: Column) -> Column:
        return F.least(F.greatest(F.round("target").cast("long") - i * F.col("source_size") - F.col("start"), F.lit(0)), F.col("size"))

    def moment(i: Column) -> Column:
        demand = F.try_divide(i * F.col("source_size") + F.col("start"), F.col("target"))
        return progress_at(F.col("schedule"), demand * F.col("weight"))

    return (
        queued.join(offsets, ["unnamed", "source", "slice"])
        .withColumn("start", F.col("offset") + F.coalesce(F.sum("size").over(within), F.lit(0)))
        .join(targets, ["unnamed", "source"])
        .withColumn("uses", F.transform(passes, lambda i: F.struct(words_in(i).alias("words"), moment(i).alias("position"))))
        .select(
            "document", "size", "source_size", "target",
            F.aggregate("uses", F.lit(0).cast("long"), lambda total, use: total + use["words"]).alias("taken"),
            F.filter("uses", lambda use: use["words"] > 0).alias("uses"),
        )
    )


def mix_sources(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document the mix takes, in training order (documents not used come last).

    Sources weigh 3, 1 and 2 in turn and share 150% of all words; none is used more than twice."""
    sizes = stored(queue(read_corpus(spark, folder, "documents"), ["doc_id"]), "mix-sizes")
    mixed = mix(sizes, sizes)
    first = F.try_element_at(F.col("uses.position"), F.lit(1))
    return mixed.select("document.doc_id", "size", "source_size", "target", "taken", first.alias("position")).orderBy(
        F.coalesce("position", 1 + F.abs(F.xxhash64("doc_id") / 2.0**63))
    )


def training_order(documents: DataFrame) -> DataFrame:
    """The documents that the mix uses, whole, once per pass, in training order, with their own columns. A pass
    that uses less than half of its last document leaves it out."""
    columns = documents.columns
    mixed = mix(queue(documents, columns), stored(queue(documents, []).drop("document"), "mix-sizes"))
    uses = F.filter("uses", lambda use: 2 * use["words"] >= F.col("size"))
    return (
        mixed.select("document", F.explode(uses).alias("use"))
        .repartitionByRange(F.col("use.position"))
        .sortWithinPartitions("use.position")
        .select(*[F.col("document")[c].alias(c) for c in columns])
    )
