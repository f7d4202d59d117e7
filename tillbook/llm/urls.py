"""Classify URLs with allow and block rules, falling back to a model when no rule matches.

The model is a logistic regression on hashed character n-grams of the host and path. Host and path
features are L2-normalised separately, so padding a path cannot dilute the host features.
"""

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.llm.learning import bottom_k_sample, sigmoid
from tillbook.llm.texts import (
    code_points,
    decoded,
    lower_ascii,
    apply_text_udf,
    rolling_hashes,
)
from tillbook.operators.joins import lookup
from tillbook.sources.scratch import materialise

ALLOW, BLOCK = "allow", "block"

_HOST_AND_PATH = "://([^/?#]*)([^?#]*)"
_GRAM_LENGTHS = (3, 4, 5)
# Safe as a boundary marker because it cannot appear in a host or path.
_END = "#"
_DESCENT_STEPS = 2_000


class _Features(NamedTuple):
    """Sparse matrix in COO format, with one row per URL and one column per hash bucket."""

    rows: np.ndarray
    buckets: np.ndarray
    values: np.ndarray
    count: int

    def times(self, weights: np.ndarray) -> np.ndarray:
        return np.bincount(self.rows, self.values * weights[self.buckets], self.count)


@dataclass(frozen=True)
class UrlModel:
    """Model `weights` for the sorted hash `buckets` seen in training. All other weights are 0."""

    hash_bits: int
    buckets: np.ndarray
    weights: np.ndarray
    intercept: float

    def scores(self, host_paths: list[bytes]) -> np.ndarray:
        """Return the probability that each URL should be blocked."""
        weights = np.zeros(1 << self.hash_bits)
        weights[self.buckets] = self.weights
        return sigmoid(
            _hash_ngram_features(host_paths, self.hash_bits).times(weights)
            + self.intercept
        )


def host_of(url: Column) -> Column:
    """Extract the ASCII-lowercased text from the first `://` to the next `/`, `?` or `#`, or ''."""
    return lower_ascii(F.regexp_extract(F.coalesce(url, F.lit("")), _HOST_AND_PATH, 1))


def path_of(url: Column) -> Column:
    """Extract the text after the host up to the next `?` or `#`, or '' if there is no `://`."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), _HOST_AND_PATH, 2)


def normalise_url(url: Column) -> Column:
    """Normalise a URL so that equivalent forms cannot bypass a rule or the classifier.

    Removes the user info, port, trailing dots of the host, query and fragment. The path gets a
    leading slash and repeated slashes are collapsed. Percent-escapes are decoded unless any is
    malformed; `/`, `?` and `#` stay encoded. The `.` and `..` segments are then resolved, never
    above the root. A null URL, or one without `://`, is returned unchanged.
    """
    host = F.regexp_replace(F.substring_index(host_of(url), "@", -1), r":[0-9]*+\z", "")
    path = F.regexp_replace(F.concat(F.lit("/"), path_of(url)), "/+", "/")
    escaped = F.regexp_replace(
        F.regexp_replace(path, "(?i)%(2f|3f|23)", "%25$1"), r"\+", "%2B"
    )
    parts = F.rtrim(host, F.lit(".")), _remove_dot_segments(
        F.coalesce(F.try_url_decode(escaped), path)
    )
    normalised = F.concat(F.substring_index(url, "://", 1), F.lit("://"), *parts)
    return F.when(url.contains("://"), normalised).otherwise(url)


def fit_urls(
    labelled: DataFrame,
    sample_size: int = 50_000,
    hash_bits: int = 20,
    penalty: float = 0.1,
    sample_bytes: int = 4 << 20,
) -> UrlModel:
    """Train a URL classifier on `url` and `label` (1 to block, 0 to allow).

    Uses a deterministic sample of distinct host-path pairs, capped at `sample_size` rows and
    `sample_bytes` bytes. Pairs larger than 1% of `sample_bytes` are excluded, as are rows with a
    null URL or an invalid label. Duplicates count once, and conflicting labels give a target of
    0.5. `penalty` is the L2 regularisation strength relative to the summed logistic loss. With a
    single class the model always predicts that class; with no examples it allows every URL.
    """
    url = F.col("url")
    label = F.col("label").cast("int")
    examples = (
        labelled.filter(url.isNotNull() & label.isin(0, 1))
        .groupBy(
            _concat_host_path(host_of(url), path_of(url)).cast("binary").alias("place")
        )
        .agg(((F.min(label) + F.max(label)) / 2).alias("target"))
    )
    sample = _sample(examples, sample_size, sample_bytes)
    targets = sample["target"].to_numpy()
    if not 0 < targets.sum() < len(targets):
        intercept = np.inf if targets.any() else -np.inf
        return UrlModel(hash_bits, np.empty(0, np.int64), np.empty(0), intercept)
    features = _hash_ngram_features(sample["place"].to_pylist(), hash_bits)
    buckets, indices = np.unique(features.buckets, return_inverse=True)
    coefficients = _fit_gradient_descent(
        features._replace(buckets=indices), len(buckets), targets, penalty
    )
    return UrlModel(hash_bits, buckets, coefficients[:-1], coefficients[-1])


def judge_urls(
    pages: DataFrame, rules: DataFrame, model: UrlModel, block_threshold: float = 0.5
) -> DataFrame:
    """Add the `host`, `path`, `rule`, `verdict` and model `score` of each `url` to `pages`.

    The verdict comes from the rule matched by `with_rules`. If none matches, scores at or above
    `block_threshold` are blocked. A null URL, or one without `://`, has an empty host and path and
    is scored by the model's intercept. URLs are never truncated. Returns one row per input row,
    replacing any existing columns with these five names.
    """
    url = F.col("url")
    parsed_urls = pages.select(
        F.struct("*").alias("page"),
        host_of(url).alias("host"),
        path_of(url).alias("path"),
    )
    score = apply_text_udf(
        model.scores, "double", _concat_host_path(F.col("host"), F.col("path"))
    )
    model_verdict = F.when(F.col("score") >= block_threshold, BLOCK).otherwise(ALLOW)
    classified = with_rules(parsed_urls, rules).withColumn("score", score)
    classified = classified.withColumn("verdict", F.coalesce("verdict", model_verdict))
    new_cols = ["host", "path", "rule", "verdict", "score"]
    other_cols = (name for name in pages.columns if name.lower() not in new_cols)
    return classified.select(
        *(F.col("page")[name].alias(name) for name in other_cols), *new_cols
    )


def with_rules(
    urls: DataFrame, rules: DataFrame, max_inline_rules: int = 64
) -> DataFrame:
    """Add the best matching `rule` and its `verdict` for each `host` and `path`, or nulls if none.

    `rules` has `verdict`, `host` and `path` columns; a null `path` matches all paths. A rule
    matches URLs on its host or any subdomain whose path starts with the rule's path. The longest
    rule takes precedence, with ties broken by the longer host and then in favour of blocking.
    Rules without a host or a valid verdict are ignored.

    Up to `max_inline_rules` rules are inlined as one expression to avoid a shuffle. Larger rule
    sets use a join, with the same result.
    """
    host = lower_ascii(F.col("host"))
    path = F.coalesce("path", F.lit(""))
    ranked_rules = rules.filter(
        F.col("verdict").isin(ALLOW, BLOCK) & (host != "")
    ).select(
        F.length(F.concat(host, path)).alias("length"),
        F.length(host).alias("host_length"),
        "verdict",
        host.alias("domain"),
        path.alias("prefix"),
    )
    collected_rules = ranked_rules.limit(max_inline_rules + 1).collect()
    if len(collected_rules) > max_inline_rules:
        matched = lookup(
            urls, _match_rules_by_join(urls, ranked_rules), ["host", "path"]
        )
    else:
        best = F.when(F.lit(False), _outcome(F.lit(""), F.lit("")))
        for *_, verdict, domain, prefix in sorted(collected_rules, reverse=True):
            host_matches = (F.col("host") == domain) | F.col("host").endswith(
                f".{domain}"
            )
            rule_matches = host_matches & F.col("path").startswith(prefix)
            best = best.when(
                rule_matches, _outcome(F.lit(domain + prefix), F.lit(verdict))
            )
        matched = urls.withColumn("best", best)
    return matched.select(*urls.columns, "best.*")


def _match_rules_by_join(urls: DataFrame, ranked_rules: DataFrame) -> DataFrame:
    """Return the `best` rule for each distinct host and path that has a match.

    Each URL is expanded into join keys: its domain suffixes, paired with only the path prefixes
    whose lengths occur in that domain's rules. This keeps every join an equi-join, however many
    rules a host has.
    """
    ranked_rules = materialise(ranked_rules.distinct(), "url-rules")
    max_depth = ranked_rules.agg(F.max(F.size(F.split("domain", r"\.")))).head()[0] or 1
    domains = F.array(
        *(F.substring_index("host", ".", -depth) for depth in range(1, max_depth + 1))
    )
    lengths = ranked_rules.groupBy("domain").agg(
        F.collect_set(F.length("prefix")).alias("lengths")
    )
    candidates = urls.select("host", "path").distinct()
    candidates = candidates.withColumn("domain", F.explode(F.array_distinct(domains)))
    candidates = lookup(
        candidates, materialise(lengths, "prefix-lengths"), "domain", "inner"
    )
    prefixes = F.transform("lengths", lambda length: F.left("path", length))
    candidates = candidates.select(
        "host", "path", "domain", F.explode(prefixes).alias("prefix")
    )
    outcome = _outcome(F.concat("best.domain", "best.prefix"), F.col("best.verdict"))
    best = (
        lookup(
            materialise(candidates, "url-prefixes"),
            ranked_rules,
            ["domain", "prefix"],
            "inner",
        )
        .groupBy("host", "path")
        .agg(F.max(F.struct(*ranked_rules.columns)).alias("best"))
    )
    return materialise(best.withColumn("best", outcome), "best-rules")


def _remove_dot_segments(path: Column) -> Column:
    """Resolve `.` and `..` in a path. Scanning right to left, each `..` skips one named segment."""

    def make_state(tail: Column, skip_count: Column) -> Column:
        return F.struct(tail.alias("tail"), skip_count.alias("cancelled"))

    def merge_segment(acc: Column, segment: Column) -> Column:
        tail, skip_count = acc["tail"], acc["cancelled"]
        return (
            F.when(segment == ".", acc)
            .when(segment == "..", make_state(tail, skip_count + 1))
            .when(skip_count > 0, make_state(tail, skip_count - 1))
            .otherwise(make_state(F.concat(F.lit("/"), segment, tail), skip_count))
        )

    segments = F.split(
        F.substr(F.regexp_replace(path, r"/\.\.?\z", "$0/"), F.lit(2)), "/"
    )
    resolved = F.aggregate(
        F.reverse(segments), make_state(F.lit(""), F.lit(0)), merge_segment
    )["tail"]
    return F.when(path.contains("/."), resolved).otherwise(path)


def _sample(examples: DataFrame, max_rows: int, max_bytes: int) -> pa.Table:
    """Sample the lowest-hash examples, collecting sizes first to stay within `max_bytes`."""
    hash_key = F.xxhash64("place")
    size = F.octet_length("place")
    examples = examples.filter(size <= max_bytes // 100)
    sizes_df = examples.select(hash_key.alias("draw"), size.alias("size"))
    sizes = bottom_k_sample(
        sizes_df, F.col("draw"), count := sizes_df.count(), max_rows
    ).toArrow()["size"]
    row_limit = int(np.count_nonzero(np.cumsum(sizes.to_numpy()) <= max_bytes))
    return bottom_k_sample(examples, hash_key, count, row_limit).toArrow()


def _outcome(rule: Column, verdict: Column) -> Column:
    return F.struct(rule.alias("rule"), verdict.alias("verdict"))


def _concat_host_path(host: Column, path: Column) -> Column:
    return F.concat(host, F.lit(_END), path)


def _hash_ngram_features(host_paths: list[bytes], hash_bits: int) -> _Features:
    """Build case-insensitive n-gram presence features, hashing hosts and paths differently."""
    parts = (
        part
        for host_path in host_paths
        for part in decoded(host_path).lower().split(_END)
    )
    fields = [f"{_END}{part}{_END}" for part in parts]
    characters = code_points("".join(fields)).astype(np.uint64)
    char_fields = np.repeat(
        np.arange(len(fields), dtype=np.uint64), list(map(len, fields))
    )
    characters |= (char_fields & 1) << 32
    keys = []
    for length in _GRAM_LENGTHS:
        buckets = rolling_hashes(characters, length) >> (64 - hash_bits)
        start_fields = char_fields[: len(buckets)]
        end_fields = char_fields[length - 1 :]
        keys.append((start_fields << hash_bits | buckets)[start_fields == end_fields])
    keys = np.sort(np.concatenate(keys)).astype(np.int64)
    field_ids, buckets = np.divmod(keys[np.diff(keys, prepend=-1) > 0], 1 << hash_bits)
    return _Features(
        field_ids // 2,
        buckets,
        np.bincount(field_ids)[field_ids] ** -0.5,
        len(host_paths),
    )


def _fit_gradient_descent(
    features: _Features, num_features: int, targets: np.ndarray, penalty: float
) -> np.ndarray:
    """Return the weights followed by the intercept, fitted using Nesterov momentum with restarts.

    Each coefficient's step size is the inverse of a bound on its curvature, so rare n-grams
    converge as fast as frequent ones.
    """
    rows, buckets, values, num_rows = features

    def transpose_dot(per_row: np.ndarray) -> np.ndarray:
        return np.append(
            np.bincount(buckets, values * per_row[rows], num_features), per_row.sum()
        )

    ridge = np.append(np.full(num_features, penalty), 0)
    curvature = transpose_dot(np.bincount(rows, values, num_rows) + 1) / 4 + ridge
    current = lookahead = np.zeros(num_features + 1)
    momentum_steps = 0
    for _ in range(_DESCENT_STEPS):
        errors = sigmoid(features.times(lookahead) + lookahead[-1]) - targets
        gradient = transpose_dot(errors) + ridge * lookahead
        previous = current
        current = lookahead - gradient / curvature
        if np.abs(gradient).max() < 1e-3:
            break
        momentum_steps = (
            0 if gradient @ (current - previous) > 0 else momentum_steps + 1
        )
        lookahead = current + momentum_steps / (momentum_steps + 3) * (
            current - previous
        )
    return current
