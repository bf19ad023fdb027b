"""URL filtering: allow and block rules first, then gradient-boosted trees on lexical features.

Rows with a null `page_id` are dropped, and the rest are deduplicated by `page_id`, keeping the
greatest `url`. Other columns are ignored, and empty input produces an empty result. A null URL, or
one without `://`, has an empty host and path, matches no rule and is classified by the model.
"""

from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_remove,
    avg,
    coalesce,
    col,
    concat,
    count,
    explode,
    greatest,
    inline,
    lit,
    log2,
    lower,
    pmod,
    posexplode,
    regexp_count,
    regexp_extract,
    regexp_extract_all,
    replace,
    size,
    split,
    startswith,
    struct,
    substring_index,
    when,
    xxhash64,
)

from reeltally.llm.corpus import lookup, lower_ascii, deduplicate_by_key
from reeltally.storage.scratch import materialize, materialize_lookup

HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"
# Pseudo-count that smooths each suffix's block rate toward the global block rate.
PRIOR_URLS = 10
# Target encoding is out-of-fold; otherwise a rare suffix would leak the example's label.
NUM_FOLDS = 5


def create_rule_table(
    spark: SparkSession, rules: Iterable[tuple[str, str, str]]
) -> DataFrame:
    """Build the table for `match_rules` from a short list of (`verdict`, `host`, `path`) tuples."""
    entries = array(*[struct(*map(lit, rule)) for rule in rules])
    typed_entries = entries.cast(
        "array<struct<verdict:string,host:string,path:string>>"
    )
    return spark.range(0, 1, 1, 1).select(inline(typed_entries))


def match_rules(pages: DataFrame, rules: DataFrame) -> DataFrame:
    """Materialize `page_id`, `url`, `host` and `path` with any matching `rule` and its `verdict`.

    A rule matches its host and all subdomains if its path is a prefix of the URL's path. The
    longest rule takes precedence, then "block" over "allow". Rules containing nulls are ignored.
    """
    rules = rules.select(
        "verdict", lower("host").alias("domain"), col("path").alias("prefix")
    )
    rules = lookup(rules.dropna().distinct(), "url-rules")
    max_depth = rules.agg(F.max(size(split("domain", r"\.")))).first()[0] or 1
    urls = _with_host_and_path(
        deduplicate_by_key(pages.select("page_id", "url"), "page_id")
    )
    domains = array(
        *[substring_index("host", ".", -n) for n in range(1, max_depth + 1)]
    )
    rule = concat("domain", "prefix")
    best_matches = (
        urls.select("page_id", "path", explode(array_distinct(domains)).alias("domain"))
        .join(rules, "domain")
        .filter(startswith("path", "prefix"))
        .groupBy("page_id")
        .agg(F.max(struct(F.length(rule), "verdict", rule.alias("rule"))).alias("best"))
        .select("page_id", "best.rule", "best.verdict")
    )
    return materialize(urls.join(best_matches, "page_id", "left"), "ruled-urls")


@dataclass(frozen=True)
class UrlModel:
    """A gradient-boosted tree model with its suffix target encodings and training block rate."""

    trees: GBTClassificationModel | None
    suffixes: DataFrame
    blocked_share: float

    @classmethod
    def fit(
        cls,
        labeled_urls: DataFrame,
        max_examples: int = 100_000,
        trees: int = 20,
        depth: int = 4,
    ) -> "UrlModel":
        """Train on rows with a `url` and a boolean `blocked` label.

        At most `max_examples` distinct rows are sampled by hash. If only one class is present,
        no trees are trained and that class is always predicted. With no examples, every URL is
        allowed.
        """
        examples = labeled_urls.select(
            "url", col("blocked").cast("double").alias("label")
        )
        examples = examples.dropna().distinct().orderBy(xxhash64("url"), "url", "label")
        examples = examples.limit(max_examples).withColumn(
            "fold", pmod(F.hash("url"), NUM_FOLDS)
        )
        examples = materialize(_with_host_and_path(examples), "url-examples")
        block_rate = examples.agg(avg("label")).first()[0] or 0.0
        # Size is bounded by the examples. A larger broadcast avoids a shuffle skewed on "com".
        suffixes = materialize_lookup(
            _target_encode_suffixes(examples, block_rate), "url-suffixes"
        )
        if block_rate in (0, 1):
            return cls(None, suffixes, block_rate)
        classifier = GBTClassifier(maxIter=trees, maxDepth=depth, stepSize=0.3, seed=0)
        train_df = _with_features(examples, suffixes, block_rate).select(
            "label", "features"
        )
        return cls(
            classifier.fit(materialize(train_df, "url-features")), suffixes, block_rate
        )

    def score(self, urls: DataFrame) -> DataFrame:
        """Add `block_probability` to rows with a `url`."""
        if self.trees is None:
            return urls.withColumn("block_probability", lit(self.blocked_share))
        inputs = _with_host_and_path(urls.select("url", struct("*").alias("row")))
        inputs = inputs.withColumn("fold", lit(NUM_FOLDS))
        scored = self.trees.transform(
            _with_features(inputs, self.suffixes, self.blocked_share)
        )
        row = col("row").withField(
            "block_probability", vector_to_array(col("probability"))[1]
        )
        return scored.select(row.alias("row")).select("row.*")


def classify_urls(
    pages: DataFrame, rules: DataFrame, labeled_urls: DataFrame | None = None
) -> DataFrame:
    """Add `block_probability` to the `match_rules` output and use it to classify unmatched URLs.

    The model is trained on `labeled_urls`, which defaults to the URLs that match a rule.
    """
    rule_results = match_rules(pages, rules)
    if labeled_urls is None:
        labeled_urls = rule_results.select(
            "url", (col("verdict") == "block").alias("blocked")
        )
    predicted = when(col("block_probability") > 0.5, "block").otherwise("allow")
    scored = UrlModel.fit(labeled_urls).score(rule_results)
    return scored.withColumn("verdict", coalesce("verdict", predicted))


def lexical_features() -> dict[str, Column]:
    """Return the model features of `url`, `host` and `path`, excluding suffix target encodings."""
    url = coalesce("url", lit(""))
    length = greatest(F.length(url), lit(1))

    def add_entropy_term(entropy: Column, character: Column) -> Column:
        probability = 1 - F.length(replace(url, character)) / length
        return entropy - probability * log2(probability)

    characters = array_distinct(regexp_extract_all(url, lit("(?s)."), 0))
    query = regexp_extract(url, r"^[^?#]*\?([^#]*)", 1)
    return {
        "length": F.length(url),
        "host_length": F.length("host"),
        "path_length": F.length("path"),
        "host_depth": regexp_count("host", lit(r"[^.]+")),
        "path_depth": regexp_count("path", lit(r"[^/]+")),
        "host_hyphens": regexp_count("host", lit("-")),
        "digit_ratio": regexp_count(url, lit("[0-9]")) / length,
        "entropy": aggregate(characters, lit(0.0), add_entropy_term),
        "parameters": regexp_count(query, lit(r"[^&;]+")),
    }


def _with_host_and_path(urls: DataFrame) -> DataFrame:
    url = coalesce("url", lit(""))
    host, path = (regexp_extract(url, HOST_AND_PATH_PATTERN, group) for group in (1, 2))
    return urls.withColumns({"host": lower_ascii(host), "path": path})


def _suffixes() -> list[Column]:
    """Return the host's last label, its last two labels, and the path's file extension."""
    extension = regexp_extract("path", r"\.([A-Za-z0-9]+)$", 1)
    return [
        substring_index("host", ".", -1),
        substring_index("host", ".", -2),
        extension,
    ]


def _target_encode_suffixes(examples: DataFrame, block_rate: float) -> DataFrame:
    """Compute each suffix's smoothed out-of-fold block rate.

    The last `fold` has no examples, so its encodings cover the whole training set.
    """
    smoothed_rate = (F.sum("label") + PRIOR_URLS * block_rate) / (
        count("*") + PRIOR_URLS
    )
    other_folds = array_remove(lit(list(range(NUM_FOLDS + 1))), col("fold"))
    return (
        examples.select("*", posexplode(array(*_suffixes())).alias("kind", "suffix"))
        .withColumn("fold", explode(other_folds))
        .groupBy("kind", "suffix", "fold")
        .agg(smoothed_rate.alias("risk"))
    )


def _with_features(
    urls: DataFrame, suffixes: DataFrame, block_rate: float
) -> DataFrame:
    features = list(lexical_features().values())
    for kind, suffix in enumerate(_suffixes()):
        encodings = suffixes.filter(col("kind") == kind)
        encodings = encodings.select(
            "suffix", "fold", col("risk").alias(f"risk_{kind}")
        )
        urls = urls.withColumn("suffix", suffix).join(
            encodings, ["suffix", "fold"], "left"
        )
        features.append(coalesce(f"risk_{kind}", lit(block_rate)))
    return urls.withColumn("features", array_to_vector(array(*features)))
