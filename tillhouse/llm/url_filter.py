"""Allow or block URLs by rule, falling back to boosted trees over lexical features when no rule matches.

Everything, including training, runs in Spark SQL.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.boosted_trees import BoostedTrees, train_boosted_trees
from tillhouse.llm.corpus import stored
from tillhouse.operators.lookup import lookup_join

ALLOW, BLOCK = "allow", "block"

HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"
UPPER_CASE = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"

# Maps each suffix name to its URL component and extraction pattern.
SUFFIXES = {
    "top_domain": ("host", r"(?:\A|\.)([^.]*+)\z"),
    "domain": ("host", r"(?:\A|\.)([^.]*+\.[^.]*+)\z"),
    "extension": ("path", r"\.([^./]*+)\z"),
}

# Weight of the prior, in URLs, when smoothing a suffix's block rate towards the global rate.
SUFFIX_PRIOR_URLS = 20

COUNT_FEATURES = (
    "url_length",
    "host_length",
    "path_length",
    "host_depth",
    "path_depth",
    "host_hyphens",
    "parameters",
)
RATIO_FEATURES = (
    "digit_ratio",
    "host_digit_ratio",
    *(f"{suffix}_blocked" for suffix in SUFFIXES),
)


@dataclass(frozen=True)
class UrlRule:
    """A rule that assigns ``verdict`` to URLs on ``host`` or its subdomains whose path starts with ``path``."""

    verdict: str
    host: str
    path: str = "/"

    @property
    def name(self) -> str:
        return self.host + self.path

    def fits(self) -> Column:
        """Return a predicate for rows whose ``host`` and ``path`` match this rule."""
        host_matches = (F.col("host") == self.host) | F.col("host").endswith(
            f".{self.host}"
        )
        return host_matches & F.col("path").startswith(self.path)


@dataclass(frozen=True)
class UrlModel:
    """Boosted trees with a target-encoding table per suffix type and a default block rate for unseen suffixes."""

    trees: BoostedTrees
    suffix_tables: dict[str, DataFrame]
    blocked_share: float

    def score(self, features: DataFrame) -> DataFrame:
        """Add ``block_probability`` to the output of ``extract_lexical_features``."""
        binned = _with_binned_features(features, self.suffix_tables, self.blocked_share)
        return binned.select(
            *features.columns, self.trees.probability().alias("block_probability")
        )


def filter_urls(
    pages: DataFrame,
    rules: Sequence[UrlRule],
    model: UrlModel | None = None,
    threshold: float = 0.8,
) -> DataFrame:
    """Classify each page's ``url``. If no ``model`` is given, train one on the URLs labelled by the rules.

    Returns one row per input row: ``page_id``, ``host``, ``path``, ``rule`` (the longest match, or null), ``verdict``
    and ``block_probability``. If no rule matches, the URL is blocked when its probability exceeds ``threshold``; the
    default assumes that dropping a good page costs four times as much as keeping a bad one.

    A null URL is treated as empty, and a URL without ``://`` has an empty host and path; the model classifies both.
    URLs are never truncated. Among rules of equal length, the first takes precedence. Without training data, the
    probability is 0.5 and the URL is allowed. Ids may be null, and rows are not deduplicated for training. Other
    columns are ignored, and empty input produces empty output.
    """
    rule_matches = [
        F.when(
            rule.fits(),
            F.struct(
                F.lit(rule.name).alias("name"), F.lit(rule.verdict).alias("verdict")
            ),
        )
        for rule in sorted(rules, key=lambda rule: -len(rule.name))
    ]
    matched_rule = F.coalesce(
        *rule_matches, F.lit(None).cast("struct<name: string, verdict: string>")
    )
    features = stored(
        extract_lexical_features(pages, "page_id").withColumn("rule", matched_rule)
    )
    if model is None:
        model = _fit_model(
            features.filter(F.col("rule").isNotNull()).withColumn(
                "label", F.col("rule.verdict") == BLOCK
            )
        )
    prediction = F.when(F.col("block_probability") > threshold, BLOCK).otherwise(ALLOW)
    verdict = F.coalesce("rule.verdict", prediction).alias("verdict")
    scored = model.score(features)
    return scored.select(
        "page_id",
        "host",
        "path",
        F.col("rule.name").alias("rule"),
        verdict,
        "block_probability",
    )


def train_url_model(labelled_urls: DataFrame) -> UrlModel:
    """Train a model on ``url`` and the boolean ``blocked`` label, skipping rows with a null label."""
    examples = extract_lexical_features(
        labelled_urls.filter(F.col("blocked").isNotNull()),
        F.col("blocked").alias("label"),
    )
    return _fit_model(stored(examples))


def extract_lexical_features(
    urls: DataFrame, *passthrough_cols: Column | str
) -> DataFrame:
    """Return ``passthrough_cols`` plus the host, path, suffixes and numeric features of each ``url``."""
    url = F.col("url")
    host = F.col("host")
    path = F.col("path")
    parsed = urls.select(
        *passthrough_cols, F.coalesce("url", F.lit("")).alias("url")
    ).withColumns(
        {
            "host": F.translate(
                F.regexp_extract(url, HOST_AND_PATH_PATTERN, 1),
                UPPER_CASE,
                UPPER_CASE.lower(),
            ),
            "path": F.regexp_extract(url, HOST_AND_PATH_PATTERN, 2),
        }
    )
    numeric_features = {
        "url_length": F.length(url),
        "host_length": F.length(host),
        "path_length": F.length(path),
        "host_depth": F.regexp_count(host, F.lit("[^.]+")),
        "path_depth": F.regexp_count(path, F.lit("[^/]+")),
        "host_hyphens": F.regexp_count(host, F.lit("-")),
        "parameters": F.regexp_count(
            F.regexp_extract(url, r"\A[^?#]*+\?([^#]*)", 1), F.lit("[^&]+")
        ),
        "digit_ratio": _digit_ratio(url),
        "host_digit_ratio": _digit_ratio(host),
        "entropy": _entropy(url),
    }
    suffixes = {
        name: F.regexp_extract(component, pattern, 1)
        for name, (component, pattern) in SUFFIXES.items()
    }
    return parsed.withColumns(numeric_features | suffixes).drop("url")


def _fit_model(examples: DataFrame) -> UrlModel:
    url_count, blocked_count = examples.agg(F.count("*"), F.count_if("label")).first()
    global_rate = blocked_count / max(url_count, 1)
    smoothed_rate = (F.count_if("label") + SUFFIX_PRIOR_URLS * global_rate) / (
        F.count("*") + SUFFIX_PRIOR_URLS
    )
    suffix_tables = {}
    for suffix in SUFFIXES:
        suffix_stats = examples.groupBy(suffix).agg(
            F.count("*").alias("urls"), smoothed_rate.alias(f"{suffix}_blocked")
        )
        # Drop rare suffixes to limit target leakage: their rates mostly reveal their own labels, so trees would overfit.
        suffix_tables[suffix] = stored(
            suffix_stats.filter(F.col("urls") >= SUFFIX_PRIOR_URLS).drop("urls")
        )
    trees = train_boosted_trees(
        _with_binned_features(examples, suffix_tables, global_rate),
        list(_build_feature_bins()),
    )
    return UrlModel(trees, suffix_tables, global_rate)


def _with_binned_features(
    features: DataFrame, suffix_tables: dict[str, DataFrame], default_rate: float
) -> DataFrame:
    for suffix, table in suffix_tables.items():
        features = lookup_join(features, table, suffix).fillna(
            {f"{suffix}_blocked": default_rate}
        )
    return features.withColumns(_build_feature_bins())


def _build_feature_bins() -> dict[str, Column]:
    """Discretize each feature into at most a few hundred fixed bins: log-scale for counts, equal-width otherwise."""
    scaled = {name: 8 * F.log2(F.col(name) + 1) for name in COUNT_FEATURES}
    scaled |= {name: 32 * F.col(name) for name in RATIO_FEATURES} | {
        "entropy": 8 * F.col("entropy")
    }
    return {f"{name}_bin": value.cast("int") for name, value in scaled.items()}


def _digit_ratio(text: Column) -> Column:
    return F.length(F.regexp_replace(text, "[^0-9]+", "")) / F.greatest(
        F.length(text), F.lit(1)
    )


def _entropy(text: Column) -> Column:
    """Return the Shannon entropy of ``text`` in bits per character."""

    def add_entropy_term(acc: Column, char: Column) -> Column:
        probability = 1 - F.length(F.replace(text, char)) / F.length(text)
        return acc - probability * F.log2(probability)

    return F.when(
        text != "",
        F.aggregate(F.array_distinct(F.split(text, "")), F.lit(0.0), add_entropy_term),
    ).otherwise(0.0)
