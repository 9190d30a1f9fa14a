"""Samples of a corpus whose make-up follows target shares.

Documents fall into cells by source, language and topic. Iterative proportional fitting
rakes the cells' token weights to the target shares of each dimension in turn until all
hold at once, with the tokens that a cell has as its upper bound. A document is then kept
with a probability in proportion to its cell's weight against its cell's tokens.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from motorlens.session import materialize

DIMENSIONS = ("source", "lang", "topic")
TEMPERATURE = 0.7  # targets are shares to this power: rare sources, languages and topics gain
SAMPLED_SHARE = 0.6
ROUNDS_AT_ONCE = 3
MAX_STEPS = 20
PATIENT_STEPS = 3  # steps before the sample shrinks because full cells keep targets from being met
SMALLER = 0.95
TOLERANCE = 1e-3


def count_tokens(text: Column) -> Column:
    """Words of a text, by its spaces and line ends: the tokens that weights are counted in."""
    return F.when(F.length(F.trim(text)) > 0, F.length(text) - F.length(F.translate(text, " \n\t", "")) + 1).otherwise(0).cast("long")


def text_topic(text: Column) -> Column:
    """What kind of text it is, by marks of legal, tabular, contact and running text."""
    bars = F.length(text) - F.length(F.replace(text, F.lit("|"), F.lit("")))
    return (
        F.when(F.coalesce(F.length(text), F.lit(0)) == 0, "empty")
        .when(bars * 50 > F.length(text), "table")
        .when(F.contains(text, F.lit("icense")) | F.contains(text, F.lit("opyright")), "legal")
        .when(F.contains(text, F.lit("@")), "contact")
        .when(F.length(text) < 1_000, "note")
        .otherwise("prose")
    )


def tempered_targets(cells: DataFrame, temperature: float = TEMPERATURE) -> DataFrame:
    """(dimension, value, share): each value's share of tokens, flattened by a power."""
    stacked = cells.select(F.explode(F.array(*(F.struct(F.lit(d).alias("dimension"), F.col(d).alias("value")) for d in DIMENSIONS))).alias("of"), "tokens")
    sums = stacked.groupBy("of.dimension", "of.value").agg(F.pow(F.sum("tokens"), F.lit(temperature)).alias("weight"))
    return sums.select("dimension", "value", (F.col("weight") / F.sum("weight").over(Window.partitionBy("dimension"))).alias("share"))


def _value_sums(cells: DataFrame, amount: Column) -> DataFrame:
    """(dimension, value, share, amount): the sum of an amount over the cells of each value."""
    values = F.array(*(F.struct(F.lit(d).alias("dimension"), F.col(d).alias("value"), F.col(f"{d}_share").alias("share")) for d in DIMENSIONS))
    return cells.select(F.inline(values), amount.alias("amount")).groupBy("dimension", "value", "share").agg(F.sum("amount").alias("amount"))


def rake(cells: DataFrame, targets: DataFrame, share: float = SAMPLED_SHARE, tolerance: float = TOLERANCE) -> DataFrame:
    """``cells`` with ``weight``, shares of the sampled tokens that meet the targets of every
    dimension, ``probability``, and each dimension's target as ``source_share`` and so on.

    No cell gives more tokens than it has. The sample holds ``share`` of all tokens, or less
    where a target needs more of a value than there is: a smaller sample meets it. Cells of
    a value without a target are dropped. Targets of values without tokens are ignored; the
    other shares then fill up. Targets that contradict each other are met as far as possible.
    """
    for d in DIMENSIONS:
        wanted = targets.where((F.col("dimension") == d) & (F.col("share") > 0)).select(F.col("value").alias(f"{d}_value"), F.col("share").alias(f"{d}_share"))
        cells = cells.join(wanted, cells[d].eqNullSafe(F.col(f"{d}_value"))).drop(f"{d}_value")
    cells = materialize(cells.where("tokens > 0").withColumn("weight", F.col("tokens") / F.sum("tokens").over(Window.partitionBy())), "mix-cells")
    total = 1
    for d, whole, least, total in _value_sums(cells, F.col("tokens")).groupBy("dimension").agg(F.sum("share"), F.min(F.col("amount") / F.col("share")), F.sum("amount")).collect():
        cells = cells.withColumn(f"{d}_share", F.col(f"{d}_share") / whole)
        share = min(share, least * whole / total)
    for step in range(MAX_STEPS):
        given = F.least("weight", F.col("tokens") / (share * total))
        for _ in range(ROUNDS_AT_ONCE):
            for d in DIMENSIONS:
                cells = cells.withColumn("weight", F.col("weight") * F.col(f"{d}_share") / F.sum(given).over(Window.partitionBy(d)))
        cells = materialize(cells, "mix-cells")
        gap = _value_sums(cells, given).agg(F.max(F.abs(F.col("amount") / F.col("share") - 1))).first()[0]
        if gap is None or gap <= tolerance:
            break
        if PATIENT_STEPS <= step < MAX_STEPS - 1 and not cells.where(given < F.col("weight")).isEmpty():
            share *= SMALLER
    return cells.withColumn("weight", given).withColumn("probability", F.least(F.lit(1.0), F.col("weight") * (share * total) / F.col("tokens")))


def mix_sources(docs: DataFrame, targets: DataFrame | None = None, share: float = SAMPLED_SHARE, topic: Column | None = None, seed: int = 0) -> DataFrame:
    """The sampled rows of ``docs(doc_id, text, source, lang)`` with all their columns, and
    ``mix_topic``, ``mix_weight`` (target share of the cell) and ``mix_probability``. For
    the row's source, language and topic, ``mix_source_target`` and so on give the target
    share and ``mix_source_reached`` and so on the share that the sample is expected to have.
    The sample holds at most ``share`` of all tokens, less where targets need it.

    ``targets(dimension, value, share)`` defaults to tempered shares of the corpus. Null
    sources, languages and topics are values of their own. Texts without words carry no
    weight and are left out. Whether a document is drawn depends on its id and the seed
    alone, so repeated rows share their fate and a rerun draws the same sample; rows without
    an id are drawn by their text. Columns that an earlier sample added are replaced.
    """
    docs = docs.drop("mix_topic", "mix_weight", "mix_probability", *(f"mix_{d}_{kind}" for d in DIMENSIONS for kind in ("target", "reached")))
    topic = text_topic(F.col("text")) if topic is None else topic
    marked = docs.withColumn("mix_topic", topic)
    narrow = marked.select("source", "lang", F.col("mix_topic").alias("topic"), count_tokens(F.col("text")).alias("tokens"))
    cells = materialize(narrow.groupBy(*DIMENSIONS).agg(F.sum("tokens").alias("tokens")).where("tokens > 0"), "mix-cells")
    raked = rake(cells, tempered_targets(cells) if targets is None else targets, share)
    expected = F.col("tokens") * F.col("probability")
    reached = [(F.sum(expected).over(Window.partitionBy(d)) / F.sum(expected).over(Window.partitionBy())).alias(f"mix_{d}_reached") for d in DIMENSIONS]
    chances = raked.select(
        F.col("source").alias("mix_source"),
        F.col("lang").alias("mix_lang"),
        F.col("topic").alias("mix_of"),
        F.col("weight").alias("mix_weight"),
        F.col("probability").alias("mix_probability"),
        *(F.col(f"{d}_share").alias(f"mix_{d}_target") for d in DIMENSIONS),
        *reached,
    )
    same = marked["source"].eqNullSafe(F.col("mix_source")) & marked["lang"].eqNullSafe(F.col("mix_lang")) & marked["mix_topic"].eqNullSafe(F.col("mix_of"))
    draw = F.when(F.col("doc_id").isNull(), F.xxhash64("text", F.lit(seed))).otherwise(F.xxhash64("doc_id", F.lit(seed)))
    uniform = F.shiftrightunsigned(draw, 11) / float(1 << 53)
    worded = count_tokens(F.col("text")) > 0
    return marked.join(chances, same).where(worded & (uniform < F.col("mix_probability"))).drop("mix_source", "mix_lang", "mix_of")
