"""Mix sources to target weights by entropy balancing.

Every source gets a target number of words.  Each document then gets a *rate*, the
expected number of copies, between 0 and ``max_copies``.  Among all rates that meet the
targets, the ones closest to taking every document once, by relative entropy, have the form
``rate = max_copies * sigmoid(a + tilt * size)``: an exponential tilt with one unknown per
source.  The unknowns solve a convex dual problem, found by Newton iterations whose gradient
and curvature are distributed sums over the corpus.

Rates become whole copies in a repeatable way.  Documents are ranked by a hash that
their rate scales, and each source takes those up to a threshold that brings its words
to the target.  Long documents are settled first; shorter ones absorb what is left, so
the error ends near the size of a short document.

Everything is built-in DataFrame functions.  Sums are combined before each shuffle, so a
source holding most of the corpus is no bottleneck, and only tables with one row per
source or per (source, size) pair are iterated on.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from heatwise.llm.tables import read_table
from heatwise.session import cut_lineage

WEIGHTS = (5.0, 2.0, 1.0)
TOTAL_SHARE = 1.5
MAX_COPIES = 2
NEWTON_STEPS = 12
#: No tilt is sought beyond this many units at a source's typical document size.
TILT_RANGE = 400.0
#: Documents of at least so many words are settled before shorter ones.
SIZE_TIERS = (4096, 1024, 256, 64, 0)
BUCKETS = 4096


def word_count(text: Column) -> Column:
    """Number of runs of characters other than ASCII white space; null counts as none."""
    words = F.regexp_count(F.coalesce(text, F.lit("")), F.lit(r"[^\x20\x09-\x0D]+"))
    return words.cast("long")


def stable_sum(value: Column) -> Column:
    """Sum of fractions that comes out the same in whatever order Spark adds them.

    Each is rounded to six decimals and added as a whole number of millionths.  Without
    this, two runs may round a tie between two thresholds differently.
    """
    return F.sum(value.cast("decimal(38,6)"))


def source_targets(sizes: DataFrame, weights: Sequence[float] = WEIGHTS, total_share: float = TOTAL_SHARE,
                   max_copies: int = MAX_COPIES) -> DataFrame:
    """Target words per source from ``(source, size, n)``: ``source, source_size, typical_size, target``.

    Sources in code-point order (null last) get the weights in turn and share
    ``total_share`` of all words by weight.  No target exceeds ``max_copies`` times its
    source; the excess is shared among the others by weight until none is above.
    With the sources ordered by cap per weight, the capped ones are a prefix, so the
    common level of the others follows from running sums over one row per source.
    The typical size is that of the document in which an average word stands.
    """
    words = F.col("size") * F.col("n")
    typical = F.coalesce(F.try_divide(F.sum(F.col("size") * words.cast("decimal(38,0)")), F.sum(words)).cast("double"), F.lit(1.0))
    totals = sizes.groupBy("source").agg(F.sum(words).cast("long").alias("source_size"), typical.alias("typical_size"))
    by_name = Window.orderBy(F.col("source").isNull(), F.col("source").cast("binary"))
    table = F.array(*[F.lit(float(w)) for w in weights])
    totals = totals.withColumn("weight", F.get(table, (F.row_number().over(by_name) - 1) % len(weights)))
    cap = F.col("source_size") * F.lit(float(max_copies))
    by_cap = Window.orderBy(cap / F.col("weight"), F.col("source").isNull(), F.col("source"))
    before = by_cap.rowsBetween(Window.unboundedPreceding, -1)
    rest = by_cap.rowsBetween(0, Window.unboundedFollowing)
    everything = Window.partitionBy(F.lit(1)).rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    level = ((F.sum("source_size").over(everything) * F.lit(total_share) - F.coalesce(F.sum(cap).over(before), F.lit(0.0)))
             / F.sum("weight").over(rest))
    totals = totals.withColumn("cap", cap).withColumn("level", level)
    capped = F.col("level") > F.col("cap") / F.col("weight")
    # the level of the first source that stays under its cap holds for all later ones
    final = F.min(F.when(~capped, F.struct(F.col("cap") / F.col("weight"), F.col("level")))).over(everything)["level"]
    target = F.when(final.isNull(), F.col("cap")).otherwise(F.least(F.col("cap"), final * F.col("weight")))
    return totals.select("source", "source_size", "typical_size", target.alias("target"))


def _rate(tilt: Column, size: Column, max_copies: int) -> Column:
    """The tilted rate; at no tilt every document is taken once."""
    start = -math.log(max_copies - 1) if max_copies > 1 else 20.0
    return F.lit(float(max_copies)) / (1 + F.exp(-(F.lit(start) + tilt * size)))


def balance(sizes: DataFrame, targets: DataFrame, max_copies: int = MAX_COPIES, steps: int = NEWTON_STEPS) -> DataFrame:
    """Solve the dual: ``source, source_size, target, tilt``.

    ``tilt`` is null where the target asks for every copy allowed.  Each step sums the
    words taken and their slope per source, moves the tilt by a damped Newton step and
    keeps it inside the bracket that earlier steps have proved.
    """
    widest = F.lit(TILT_RANGE) / F.col("typical_size")
    state = targets.select("source", "source_size", "target", F.lit(0.0).alias("tilt"), (-widest).alias("low"), widest.alias("high"))
    for step in range(steps):
        size, tilt = F.col("size"), F.col("tilt")
        rate = _rate(tilt, size, max_copies)
        words = stable_sum(rate * size * F.col("n")).cast("double")
        slope = stable_sum(rate * (1 - rate / max_copies) * F.pow(size, 2) * F.col("n")).cast("double")
        low = F.when(F.col("gap") < 0, tilt).otherwise(F.col("low"))
        high = F.when(F.col("gap") < 0, F.col("high")).otherwise(tilt)
        newton = tilt - F.try_divide("gap", "slope")  # a source without words has no slope
        # a tilt that meets the target is an end of its bracket and stays
        inside = (F.col("slope") > 0) & newton.between(F.col("low"), F.col("high"))
        sums = (_with_source(sizes, state)
                .groupBy("source", "source_size", "target", "tilt", "low", "high")
                .agg(words.alias("words"), slope.alias("slope"))
                .withColumn("gap", F.col("words") - F.col("target")))
        state = (sums.withColumn("low", low).withColumn("high", high)
                 .withColumn("tilt", F.when(inside, newton).otherwise((F.col("low") + F.col("high")) / 2))
                 .select("source", "source_size", "target", "tilt", "low", "high"))
        if step % 3 == 2 or step == steps - 1:
            state = cut_lineage(state)
    full = F.col("target") >= F.col("source_size") * F.lit(float(max_copies))
    return state.select("source", "source_size", "target", F.when(~full, F.col("tilt")).alias("tilt"))


def mix(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source",
        weights: Sequence[float] = WEIGHTS, total_share: float = TOTAL_SHARE, max_copies: int = MAX_COPIES) -> DataFrame:
    """Copies of every document in the mix: ``<id>, source, size, source_size, target, copies, taken``.

    One row per input row.  Documents without words are never taken.  A null source is a
    source of its own.  The same rows always give the same copies, in any order.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.col(source_col).alias("source"), word_count(F.col(text_col)).alias("size"))
    rows = cut_lineage(rows)
    sizes = cut_lineage(rows.groupBy("source", "size").agg(F.count(F.lit(1)).alias("n")))
    solved = balance(sizes, source_targets(sizes, weights, total_share, max_copies), max_copies)

    limits = _thresholds(_rated(_with_source(rows, solved), max_copies), solved)
    # all that is known of a source in one table: the documents are joined once, and a common source's can be split
    known = cut_lineage(_with_source(solved, limits, "left").select(*solved.columns, "limits"))
    extra = F.coalesce(F.col("bucket") <= F.element_at("limits", F.col("tier") + 1), F.lit(False)).cast("long")
    copies = F.when(F.col("size") > 0, F.col("base") + extra).otherwise(0).cast("long")
    return (_rated(_with_source(rows, known), max_copies).withColumn("copies", copies)
            .select(F.col("id").alias(id_col), "source", "size", "source_size", "target", "copies", (F.col("copies") * F.col("size")).alias("taken")))


def _rated(rows: DataFrame, max_copies: int) -> DataFrame:
    """Add each document's sure copies (``base``), its chance of one more, and its size tier and bucket in the draw."""
    rate = F.when(F.col("tilt").isNull(), F.lit(float(max_copies))).otherwise(_rate(F.col("tilt"), F.col("size"), max_copies))
    rated = rows.withColumn("rate", rate).withColumn("base", F.least(F.floor("rate"), F.lit(max_copies)))
    chance = F.col("rate") - F.col("base")
    draw = (F.pmod(F.xxhash64(F.col("id"), F.lit("mix")), F.lit(1 << 40)) + 0.5) / float(1 << 40)
    # below 1/2 when the draw is under the document's chance; a source's threshold ends near that
    key = draw / (draw + chance)
    tier = F.lit(len(SIZE_TIERS) - 1)
    for k in reversed(range(len(SIZE_TIERS) - 1)):
        tier = F.when(F.col("size") >= SIZE_TIERS[k], k).otherwise(tier)
    return (rated.withColumn("chance", chance).withColumn("tier", tier)
            .withColumn("bucket", F.when(F.col("chance") > 0, F.floor(key * BUCKETS).cast("int"))))


def _with_source(rows: DataFrame, per_source: DataFrame, how: str = "inner") -> DataFrame:
    """Attach a table with one row per source; null is a source like any other."""
    named = per_source.withColumnRenamed("source", "name")
    return rows.join(named, F.col("source").eqNullSafe(F.col("name")), how).drop("name")


def _thresholds(rated: DataFrame, solved: DataFrame) -> DataFrame:
    """Per source, the last bucket taken in each size tier: ``source, limits``.

    Tiers are settled from long to short documents.  Each stops at the bucket edge
    nearest to its expected words plus what earlier tiers left over.
    """
    words = F.sum(F.col("base") * F.col("size"))
    buckets = cut_lineage(rated.where("size > 0").groupBy("source", "tier", "bucket")
                          .agg(F.sum("size").alias("words"), stable_sum(F.col("chance") * F.col("size")).alias("expected"), words.alias("sure")))
    sure = buckets.groupBy("source").agg(F.sum("sure").alias("sure"), stable_sum(F.col("expected")).cast("double").alias("expected"))
    # what rounding must make up for at the start: the solver's own small error
    state = _with_source(sure, solved.select("source", "target")).select(
        "source", (F.col("target") - F.col("sure") - F.col("expected")).alias("carry"), F.array().cast("array<int>").alias("limits"))
    for k in range(len(SIZE_TIERS)):
        tier = buckets.where((F.col("tier") == k) & F.col("bucket").isNotNull())
        upto = Window.partitionBy("source").orderBy("bucket")
        all_of_it = Window.partitionBy("source")
        edges = tier.select("source", "bucket", F.sum("words").over(upto).alias("cum"), stable_sum(F.col("expected")).over(all_of_it).cast("double").alias("due"), "words")
        # the edge after each bucket, and the one before the first
        edges = edges.select("source", "due", F.explode(F.array(
            F.struct(F.col("bucket"), F.col("cum").cast("double").alias("cum")),
            F.struct((F.col("bucket") - 1).alias("bucket"), (F.col("cum") - F.col("words")).cast("double").alias("cum")))).alias("edge"))
        joined = _with_source(edges, state.select("source", "carry"))
        left = F.col("carry") + F.col("due") - F.col("edge.cum")
        best = joined.groupBy("source").agg(F.min(F.struct(F.abs(left).alias("miss"), F.col("edge.bucket").alias("bucket"), left.alias("left"))).alias("best"))
        state = (_with_source(state, best, "left")
                 .select("source", F.coalesce("best.left", "carry").alias("carry"),
                         F.concat("limits", F.array(F.coalesce("best.bucket", F.lit(-1)))).alias("limits")))
        state = cut_lineage(state)
    return state.select("source", "limits")


def document_mix(spark: SparkSession, base_dir: str) -> DataFrame:
    """Copies of every document in a mix of all sources."""
    return mix(read_table(spark, base_dir, "documents", "doc_id", "text", "source"))
