"""Deciding which web addresses to keep: by rules where one fits, else by a character language model.

Two smoothed variable-order Markov models learn the characters of the addresses
that the rules allow and of those that they block. An address that no rule fits
is judged by the difference of its log likelihoods, divided by its length. The
threshold is calibrated on addresses that the models have not seen. Everything
is a DataFrame expression; the models are one array, looked up by position.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from contrail.llm.work import lower_ascii, stored

#: The characters that the models tell apart. All others, and the start of an address, count as one more.
SYMBOLS = "abcdefghijklmnopqrstuvwxyz0123456789-./_~%?&=#:+"
KINDS = len(SYMBOLS) + 1
#: Scores are counted in steps of 1/STEPS, and those beyond +-RANGE steps together.
STEPS, RANGE = 50, 500


def url_host(url: Column) -> Column:
    """What stands between the first ``://`` and the next ``/``, ``?`` or ``#``, in lower case. Empty without ``://``."""
    return lower_ascii(F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), F.lit("")))


def url_path(url: Column) -> Column:
    """What follows the host up to ``?`` or ``#``."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def fitting_rule(host: Column, path: Column, rules: dict[str, str]) -> Column:
    """The longest rule that fits, like ``example.com/en/``: its host or a subdomain, and paths that start with its path."""
    found = []
    for rule in sorted(rules, key=lambda r: (-len(r), r)):
        domain, slash, start = rule.partition("/")
        fits = ((host == domain) | host.endswith(f".{domain}")) & path.startswith(slash + start)
        found.append(F.when(fits, F.lit(rule)))
    return F.coalesce(*found, F.lit(None).cast("string"))


def _runs(url: Column, order: int) -> Column:
    """A number for each character of an address together with the ``order - 1`` characters before it."""
    text = lower_ascii(F.regexp_replace(F.coalesce(url, F.lit("")), r"(?s)^.*?://", ""))
    kinds = F.transform(F.filter(F.split(text, ""), lambda c: c != ""), lambda c: F.instr(F.lit(SYMBOLS), c))
    padded = F.concat(F.array_repeat(F.lit(0), order - 1), kinds)
    return F.transform(
        kinds, lambda _, k: F.aggregate(F.slice(padded, k + 1, order), F.lit(0), lambda run, kind: run * KINDS + kind)
    )


def markov_weights(urls: DataFrame, order: int) -> DataFrame:
    """One row with an array: for each run of characters, how much more likely its last one is in allowed addresses.

    ``urls`` has ``url`` and ``blocked``. A model of each length trusts what it has
    counted after a context as far as the context is frequent and has few different
    successors, and the model of the next shorter context for the rest.
    """
    seen = stored(
        urls.select("blocked", F.explode(_runs(F.col("url"), order)).alias("run"))
        .groupBy("run")
        .agg(F.count_if("blocked").alias("blocked"), F.count_if(~F.col("blocked")).alias("allowed")),
        "character-runs",
    )
    spark, model = urls.sparkSession, None
    for length in range(1, order + 1):
        counts = seen.groupBy((F.col("run") % KINDS**length).alias("run")).agg(F.sum("blocked").alias("blocked"), F.sum("allowed").alias("allowed"))
        runs = spark.range(KINDS**length).select(F.col("id").alias("run")).join(counts, "run", "left").na.fill(0)
        context = Window.partitionBy(F.floor(F.col("run") / KINDS))
        if model is None:
            runs = runs.withColumns({"p_blocked": F.lit(1 / KINDS), "p_allowed": F.lit(1 / KINDS)})
        else:
            runs = runs.withColumn("shorter", F.col("run") % KINDS ** (length - 1)).join(model, "shorter")
        likelihood = {}
        for side in ("blocked", "allowed"):
            total, successors = F.sum(side).over(context), F.count_if(F.col(side) > 0).over(context)
            likelihood[side] = F.when(total == 0, F.col(f"p_{side}")).otherwise(
                (F.col(side) + successors * F.col(f"p_{side}")) / (total + successors)
            )
        model = runs.select(F.col("run").alias("shorter"), *[p.alias(f"p_{side}") for side, p in likelihood.items()])
    weight = F.struct("shorter", F.ln(F.col("p_allowed") / F.col("p_blocked")).cast("float").alias("weight"))
    return stored(model.agg(F.array_sort(F.collect_list(weight)).getField("weight").alias("weights")), "character-weights")


def with_url_score(urls: DataFrame, weights: DataFrame, order: int) -> DataFrame:
    """Adds ``score``, the mean weight of an address's characters: above 0 it looks more like the allowed ones.

    It is null for an empty address.
    """
    runs = _runs(F.col("url"), order)
    total = F.aggregate(runs, F.lit(0.0), lambda sum_, run: sum_ + F.get("weights", run))
    return urls.withColumn("weights", weights.scalar()).withColumn("score", F.try_divide(total, F.size(runs))).drop("weights")


def _threshold(scored: DataFrame) -> DataFrame:
    """One row: the score from which on addresses are allowed, with the fewest errors among ``scored``, both kinds weighing alike."""
    step = F.greatest(F.least(F.floor(F.col("score") * STEPS), F.lit(RANGE)), F.lit(-RANGE))
    steps = scored.groupBy(step.alias("step")).agg(F.count_if("blocked").alias("blocked"), F.count_if(~F.col("blocked")).alias("allowed"))
    everything, above = Window.partitionBy(), Window.orderBy("step").rowsBetween(Window.currentRow, Window.unboundedFollowing)
    share = {k: F.sum(k).over(above) / F.greatest(F.sum(k).over(everything), F.lit(1)) for k in ("blocked", "allowed")}
    # Halfway between two scores that occur, so that a wide gap is split evenly.
    cut = (F.col("step") + F.coalesce(F.lag("step").over(Window.orderBy("step")), F.col("step"))) / 2
    errors = steps.select(cut.alias("cut"), (share["blocked"] - share["allowed"]).alias("errors"))
    best = errors.agg(F.min(F.struct("errors", F.abs("cut"), "cut")).getField("cut").alias("cut"))
    return best.select((F.col("cut") / STEPS).alias("threshold"))


def judge_urls(
    pages: DataFrame, rules: dict[str, str], id_col: str = "page_id", url_col: str = "url", order: int = 3
) -> DataFrame:
    """Allow or block every address.

    ``rules`` maps a host and path such as ``example.com/en/`` to ``allow`` or
    ``block``. They are tested one by one, so keep them to a few hundred. The
    models count runs of up to ``order`` characters, which bounds their size.

    Returns ``page_id``, ``host``, ``path``, ``rule`` (null if none fits), ``score``
    and ``verdict``. An address without ``://`` has an empty host and path, so only
    the models judge it. A null or empty one has no score and is allowed, as is
    every address when the rules fit none. Repeated rows give a row each, an empty
    table gives none, and other columns are ignored.
    """
    urls = pages.select(F.col(id_col).alias("page_id"), F.col(url_col).alias("url"))
    parsed = urls.withColumns({"host": url_host(F.col("url")), "path": url_path(F.col("url"))})
    parsed = parsed.withColumn("rule", fitting_rule(F.col("host"), F.col("path"), rules))
    blocking = [r for r, verdict in rules.items() if verdict == "block"]
    ruled = parsed.where("rule IS NOT NULL").select("url", F.col("rule").isin(blocking).alias("blocked"))
    unseen = F.pmod(F.xxhash64("url"), F.lit(5)) == 0

    weights = markov_weights(ruled.where(~unseen), order)
    threshold = stored(_threshold(with_url_score(ruled.where(unseen), weights, order)), "url-threshold").scalar()

    by_rule = F.when(F.col("rule").isin(blocking), "block").otherwise("allow")
    by_model = F.when(F.col("score") < threshold, "block").otherwise("allow")
    verdict = F.when(F.col("rule").isNull(), by_model).otherwise(by_rule).alias("verdict")
    return with_url_score(parsed, weights, order).select("page_id", "host", "path", "rule", "score", verdict)
