"""URL filtering with explicit rules, falling back to gradient-boosted trees when none match.

The model uses only lexical features: lengths, depths, digit ratios, entropy, parameter counts,
and the block rates of labelled URLs with the same suffixes. Scoring is a single pass in the JVM.
"""

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_remove,
    arrays_overlap,
    avg,
    broadcast,
    coalesce,
    col,
    concat,
    explode,
    get,
    greatest,
    lit,
    log2,
    lower,
    pmod,
    regexp_count,
    regexp_extract,
    replace,
    split,
    substring_index,
    transform,
    when,
    xxhash64,
    zeroifnull,
)

from reelstream.llm.corpus import ScratchStore, hash_sample
from reelstream.llm.text import nested_literal, lower_ascii, null_to_empty
from reelstream.sources import files

ALLOW, BLOCK = "allow", "block"

# Hostname tokens that indicate gambling, adult, pharmacy, advertising and spam sites.
ABUSE_TERMS = (
    "ads",
    "adserver",
    "adult",
    "bet",
    "bets",
    "betting",
    "casino",
    "escort",
    "keygen",
    "lottery",
    "payday",
    "pills",
    "poker",
    "porn",
    "slots",
    "spam",
    "viagra",
    "warez",
    "xxx",
)

_HOST_AND_PATH_PATTERN = "://([^/?#]*)([^?#]*)"
_RULES_SCHEMA = (
    "array<struct<rule: string, verdict: string, host: string, path: string>>"
)
_HOST_SUFFIX_LABELS = (1, 2, 3)
_NUM_FOLDS = 5

# Pseudo-count for smoothing each suffix's block rate towards the global rate.
_PRIOR_WEIGHT = 10


class UrlModel(NamedTuple):
    """A GBT model and its suffix statistics. ``trees`` is None unless training saw both classes."""

    trees: GBTClassificationModel | None
    suffixes: DataFrame
    block_rate: float

    def save(self, folder: str) -> None:
        """Save the model to a new folder."""
        self.suffixes.write.parquet(f"{folder}/suffixes.parquet")
        if self.trees is not None:
            self.trees.save(f"{folder}/trees")
        metadata = {"block_rate": self.block_rate, "has_trees": self.trees is not None}
        files.write_json(self.suffixes.sparkSession, f"{folder}/model.json", metadata)

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "UrlModel":
        """Load a model written by :meth:`save`."""
        metadata = files.read_json(spark, f"{folder}/model.json")
        trees = (
            GBTClassificationModel.load(f"{folder}/trees")
            if metadata["has_trees"]
            else None
        )
        return cls(
            trees,
            spark.read.parquet(f"{folder}/suffixes.parquet"),
            metadata["block_rate"],
        )


def fit_url_model(
    labelled: DataFrame,
    *,
    sample_rows: int = 50_000,
    num_trees: int = 12,
    max_depth: int = 4,
    seed: int = 0,
) -> UrlModel:
    """Train a model on rows with a ``url`` and a ``blocked`` label, ignoring null labels.

    At most ``sample_rows`` distinct rows are sampled by hash, which also bounds the suffix table.
    Suffix statistics for training are computed out-of-fold to prevent target leakage.
    """
    valid_df = labelled.filter(col("blocked").isNotNull()).select("url", "blocked")
    scratch = ScratchStore(labelled.sparkSession, "url-model")
    sample = hash_sample(valid_df, sample_rows, seed).select(
        *_parse_url(col("url")),
        col("blocked").cast("int").alias("label"),
        pmod(xxhash64("url"), lit(_NUM_FOLDS)).alias("fold"),
    )
    sample = scratch.store("sample", sample)
    block_rate = sample.agg(avg("label")).first()[0] or 0.0

    def count_labels(df: DataFrame, *keys: str) -> DataFrame:
        return df.groupBy(*keys).agg(
            F.count("*").alias("seen"), F.sum("label").alias("blocked")
        )

    exploded = sample.select(
        explode(array(_suffix_hashes())).alias("suffix"), "fold", "label"
    )
    suffixes = scratch.store("suffixes", count_labels(exploded, "suffix"))
    if block_rate in (0, 1):
        return UrlModel(None, suffixes, block_rate)
    out_of_fold_counts = count_labels(exploded, "suffix", "fold").withColumns(
        {
            c: F.sum(c).over(Window.partitionBy("suffix")) - col(c)
            for c in ("seen", "blocked")
        }
    )
    train_df = _with_features(
        sample, scratch.store("elsewhere", out_of_fold_counts), block_rate
    )
    classifier = GBTClassifier(
        maxIter=num_trees,
        maxDepth=max_depth,
        stepSize=0.3,
        minInstancesPerNode=3,
        seed=seed,
    )
    gbt_model = classifier.fit(
        scratch.store("examples", train_df.select("features", "label"))
    )
    return UrlModel(gbt_model, suffixes, block_rate)


def classify_urls(
    pages: DataFrame,
    rules: Mapping[str, str],
    model: UrlModel,
    *,
    block_threshold: float = 0.5,
) -> DataFrame:
    """Return each page's ``host``, ``path``, matching ``rule``, ``verdict`` and ``block_score``.

    The host follows the first ``://``, has A-Z lowercased and ends at ``/``, ``?`` or ``#``; the
    path runs from there to ``?`` or ``#``. Both are empty for a null URL or one without ``://``,
    which is classified by the model. ``rules`` maps a host and path prefix, such as
    ``example.com/de/``, to ``allow`` or ``block``. Rules also match subdomains. The longest match
    takes precedence, with ties going to the rule that sorts last alphabetically. ``block_score``
    always comes from the model.
    """
    parsed = pages.select("page_id", *_parse_url(col("url")))
    if model.trees is None:
        scored = parsed.withColumn("block_score", lit(float(model.block_rate)))
    else:
        scored = model.trees.transform(
            _with_features(parsed, model.suffixes, model.block_rate)
        )
        scored = scored.withColumn("block_score", vector_to_array("probability")[1])
    model_verdict = when(col("block_score") >= block_threshold, BLOCK).otherwise(ALLOW)
    return scored.withColumn("fit", _best_matching_rule(rules)).select(
        "page_id",
        "host",
        "path",
        "fit.rule",
        coalesce("fit.verdict", model_verdict).alias("verdict"),
        "block_score",
    )


def generate_weak_labels(
    pages: DataFrame, rules: Mapping[str, str], abuse_terms: Sequence[str] = ABUSE_TERMS
) -> DataFrame:
    """Generate weak ``(url, blocked)`` labels for an unlabelled crawl.

    A matching rule sets the label. Otherwise, a URL is blocked if a host token is an abuse term.
    """
    has_abuse_term = arrays_overlap(split("host", "[^a-z]+"), lit(list(abuse_terms)))
    blocked = coalesce(_best_matching_rule(rules)["verdict"] == BLOCK, has_abuse_term)
    return pages.select(*_parse_url(col("url"))).select("url", blocked.alias("blocked"))


def entropy(text: Column) -> Column:
    """Return the character-level Shannon entropy in bits, or 0 for an empty string."""
    length = F.length(text)
    distinct_chars = array_remove(array_distinct(split(text, "")), "")
    probabilities = transform(
        distinct_chars, lambda c: 1 - F.length(replace(text, c)) / length
    )
    return aggregate(probabilities, lit(0.0), lambda acc, p: acc - p * log2(p))


def _parse_url(url: Column) -> list[Column]:
    url = null_to_empty(url)
    return [
        url.alias("url"),
        lower_ascii(regexp_extract(url, _HOST_AND_PATH_PATTERN, 1)).alias("host"),
        regexp_extract(url, _HOST_AND_PATH_PATTERN, 2).alias("path"),
    ]


def _best_matching_rule(rules: Mapping[str, str]) -> Column:
    """Return the longest ``rule`` matching a row's host and path with its ``verdict``, or null."""
    if not all(
        "/" in rule and verdict in (ALLOW, BLOCK) for rule, verdict in rules.items()
    ):
        raise ValueError(
            "a rule maps a host and path, like 'example.com/', to allow or block"
        )
    sorted_rules = [
        {
            "rule": rule,
            "verdict": rules[rule],
            "host": f".{host.lower()}",
            "path": f"/{path}",
        }
        for rule in sorted(rules, key=lambda rule: (len(rule), rule), reverse=True)
        for host, path in [rule.split("/", 1)]
    ]
    rules_col = nested_literal(sorted_rules, _RULES_SCHEMA)
    host = concat(lit("."), "host")
    path = col("path")
    matches = F.filter(
        rules_col, lambda r: host.endswith(r["host"]) & path.startswith(r["path"])
    )
    return get(matches, 0)


def _suffix_hashes() -> list[Column]:
    """Hash the host's domain suffixes and the path's file extension."""
    suffixes = [
        substring_index("host", ".", -num_labels) for num_labels in _HOST_SUFFIX_LABELS
    ]
    suffixes.append(lower(regexp_extract("path", r"\.(\w{1,8})$", 1)))
    return [xxhash64(lit(kind), suffix) for kind, suffix in enumerate(suffixes)]


def _with_features(
    urls: DataFrame, suffixes: DataFrame, block_rate: float
) -> DataFrame:
    url = col("url")
    host = col("host")
    path = col("path")
    query = regexp_extract(url, r"^[^?#]*\?([^#]*)", 1)

    def count(text: Column, pattern: str) -> Column:
        return regexp_count(text, lit(pattern))

    features = [
        *(F.length(text) for text in (url, host, path, query)),
        count(host, r"[^.]+"),
        count(path, r"[^/]+"),
        *(
            count(text, "[0-9]") / greatest(F.length(text), lit(1))
            for text in (url, host)
        ),
        *(entropy(text) for text in (url, host)),
        count(query, "[^&;]+"),
        count(host, "-"),
        count(url, "[%@~_+]"),
    ]
    join_keys = [name for name in ("suffix", "fold") if name in suffixes.columns]
    smoothed_rate = (zeroifnull("blocked") + _PRIOR_WEIGHT * block_rate) / (
        zeroifnull("seen") + _PRIOR_WEIGHT
    )
    for kind, suffix in enumerate(_suffix_hashes()):
        joined = urls.withColumn("suffix", suffix).join(
            broadcast(suffixes), join_keys, "left"
        )
        urls = joined.select(*urls.columns, smoothed_rate.alias(f"rate_{kind}"))
        features.append(col(f"rate_{kind}"))
    return urls.withColumn("features", array_to_vector(array(features)))
