"""Rule-based URL classification, falling back to a model of the words in the host and path.

Host names concatenate words, so they are segmented into the most likely words under a unigram model
(Viterbi; Norvig, "Natural Language Corpus Data", 2009). Multinomial naive Bayes then scores the host
and path words. The vocabulary, rules and model are all DataFrames, so none has a size limit. Each
distinct name and address (host and path) is processed once, however many pages a host has.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    exp,
    explode,
    expr,
    greatest,
    left,
    lit,
    log,
    lower,
    posexplode,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    size,
    struct,
    translate,
    udf,
    when,
    xxhash64,
    zeroifnull,
)

from terracut.llm.rows import column, unwrap_rows, wrap_rows
from terracut.operators.joins import prepare_lookup_table
from terracut.session import create_local_dataframe
from terracut.sources.scratch import materialize, store_with_metrics

MAX_WORD_LENGTH = 24

# Words that mark a host as gambling, adult, drug-selling, advertising or spam.
BLOCKED_WORDS = (
    "ads",
    "adult",
    "bets",
    "betting",
    "casino",
    "escort",
    "gambling",
    "jackpot",
    "lottery",
    "malware",
    "payday",
    "phishing",
    "pills",
    "poker",
    "porn",
    "slots",
    "spam",
    "viagra",
    "warez",
    "xxx",
)

_ADDRESS_KEYS = ["site", "address"]
_LETTERS = r"\p{L}+"


def url_parts(url: Column) -> dict[str, Column]:
    """Extract the ``host``, with A-Z lowercased, and the ``path``. Both are empty if the URL is null or lacks ``://``.

    ``site`` is a hash of the host, and ``address`` is a hash of the host and path. They serve as
    join keys to avoid shuffling the strings.
    """
    host, path = (
        regexp_extract(coalesce(url, lit("")), "://([^/?#]*)([^?#]*)", group)
        for group in (1, 2)
    )
    host = translate(host, ascii_uppercase, ascii_lowercase)
    return {
        "host": host,
        "path": path,
        "site": xxhash64(host),
        "address": xxhash64(host, path),
    }


def _extract_letter_runs(text: Column | str) -> Column:
    return regexp_extract_all(lower(text), lit(_LETTERS), 0)


def extract_visible_text(html: Column) -> Column:
    """Strip tags, scripts and styles from HTML. This is approximate, but sufficient for word counts."""
    return regexp_replace(
        html, r"(?is)<(?:(script|style)\b.*?(?:</\1\s*>|\z)|[^<>]*>)", " "
    )


def viterbi_split(
    name: str, known_words: Sequence[tuple[int, int, float]], unknown_cost: float
) -> list[str]:
    """Return the minimum-cost segmentation of a name into words.

    ``known_words`` holds the start, length and cost of each substring in the vocabulary. An
    out-of-vocabulary substring costs ``unknown_cost`` plus ``log(10)`` per letter.
    """
    words_by_end: list[list[tuple[int, float]]] = [[] for _ in range(len(name) + 1)]
    for start, length, cost in known_words:
        words_by_end[start + length].append((start, cost))
    best, best_unknown = [(0.0, 0)], (math.inf, 0)
    for end in range(1, len(name) + 1):
        cost, start = min(best_unknown, (best[end - 1][0] + unknown_cost, end - 1))
        best_unknown = cost + math.log(10), start
        best.append(
            min(
                [
                    best_unknown,
                    *(
                        (best[start][0] + cost, start)
                        for start, cost in words_by_end[end]
                    ),
                ]
            )
        )
    words, end = [], len(name)
    while end:
        words.append(name[best[end][1] : end])
        end = best[end][1]
    return words[::-1]


class Segmenter:
    """A unigram word segmenter trained on the ``text`` of ``rows``. ``extra_words`` are treated as common words."""

    def __init__(
        self, rows: DataFrame, text: Column, extra_words: Sequence[str] = BLOCKED_WORDS
    ):
        words_df = rows.select(
            explode(_extract_letter_runs(text)).alias("word"),
            lit(False).alias("is_extra"),
        )
        extra_df = create_local_dataframe(
            rows.sparkSession,
            [(word, True) for word in extra_words],
            "word string, is_extra boolean",
        )
        grouped = words_df.union(extra_df).groupBy("word")
        counts = grouped.agg(
            count("*").alias("count"), F.max("is_extra").alias("is_extra")
        )
        counts, metrics = store_with_metrics(materialize, counts, total=F.sum("count"))
        total = metrics["total"] or 1
        probability = greatest(col("count") / total, when(col("is_extra"), 1e-4))
        self._costs = counts.select("word", (-log(probability)).alias("cost"))
        self._unknown_cost = math.log(total)

    def split(self, names: DataFrame) -> DataFrame:
        """Segment each distinct ``name`` into ``words``, looking up its substrings with a join on the vocabulary."""
        unknown_cost = self._unknown_cost

        @udf("array<string>", useArrow=True)
        def segment_name(
            name: str, starts: list, lengths: list, costs: list
        ) -> list[str]:
            return viterbi_split(name, list(zip(starts, lengths, costs)), unknown_cost)

        names = materialize(
            names.select("name", xxhash64("name").alias("name_key")).distinct()
        )
        windows = regexp_extract_all("name", lit(f"(?=(.{{1,{MAX_WORD_LENGTH}}}))."), 1)
        substrings = (
            names.select("name_key", posexplode(windows).alias("start", "ahead"))
            .withColumn("length", expr("explode(sequence(1, length(ahead)))"))
            .selectExpr("name_key", "start", "length", "left(ahead, length) AS word")
        )
        matches = self._costs.join(prepare_lookup_table(substrings), "word").groupBy(
            "name_key"
        )
        matches = matches.agg(
            collect_list(struct("start", "length", "cost")).alias("known")
        )
        fields = (
            coalesce(f"known.{field}", array()) for field in ("start", "length", "cost")
        )
        return names.join(matches, "name_key", "left").select(
            "name", segment_name("name", *fields).alias("words")
        )

    def tokens(self, addresses: DataFrame) -> DataFrame:
        """Tokenize each distinct address from ``url_parts`` into one row per ``word``, with an ``in_host`` flag."""
        addresses = materialize(
            addresses.select(*_ADDRESS_KEYS, "host", "path").distinct()
        )
        names = addresses.select(
            *_ADDRESS_KEYS, explode(_extract_letter_runs("host")).alias("name")
        )
        segmented = names.join(prepare_lookup_table(self.split(names)), "name")
        host_tokens = segmented.selectExpr(
            *_ADDRESS_KEYS, "true AS in_host", "explode(words) AS word"
        )
        return host_tokens.union(
            addresses.select(
                *_ADDRESS_KEYS, lit(False), explode(_extract_letter_runs("path"))
            )
        )


def label_by_words(
    tokens: DataFrame, blocklist: Sequence[str] = BLOCKED_WORDS
) -> DataFrame:
    """Generate weak labels for unlabeled data: an address is ``blocked`` if its host contains a blocklisted word."""
    return tokens.groupBy(*_ADDRESS_KEYS).agg(
        F.max(col("in_host") & col("word").isin(*blocklist)).alias("blocked")
    )


class UrlModel:
    """Multinomial naive Bayes trained on ``tokens`` and ``labels`` (``url_parts`` columns plus a ``blocked`` flag).

    Each host has a total weight of 1, split among its addresses, so that large sites do not dominate.
    The same word in a host and in a path counts as two different tokens. Null labels are ignored.
    """

    def __init__(self, tokens: DataFrame, labels: DataFrame, smoothing: float = 0.01):
        labels = materialize(
            labels.filter("blocked IS NOT NULL").select(*_ADDRESS_KEYS, "blocked")
        )
        labels = labels.join(
            prepare_lookup_table(
                labels.groupBy("site").agg((1 / count("*")).alias("share"))
            ),
            "site",
        )
        class_filters = {"block": col("blocked"), "allow": ~col("blocked")}
        class_sums = {
            name: zeroifnull(F.sum(when(condition, col("share"))))
            for name, condition in class_filters.items()
        }
        agg_exprs = [total.alias(name) for name, total in class_sums.items()]
        class_counts = labels.agg(*agg_exprs).first()
        counts = (
            tokens.join(labels, _ADDRESS_KEYS)
            .groupBy("in_host", "word")
            .agg(*agg_exprs)
        )
        counts, totals = store_with_metrics(
            materialize,
            counts,
            **{name: F.sum(col(name) + smoothing) for name in class_sums},
        )
        log_p_block, log_p_allow = (
            log((col(name) + smoothing) / (totals[name] or 1)) for name in class_sums
        )
        # If either class has no examples, tokens carry no signal, so predict from the prior alone.
        weight = log_p_block - log_p_allow if all(class_counts) else lit(0.0)
        self._weights = prepare_lookup_table(
            counts.select("in_host", "word", weight.alias("weight"))
        )
        self.prior = math.log(
            (class_counts["block"] + smoothing) / (class_counts["allow"] + smoothing)
        )

    def log_odds(self, tokens: DataFrame) -> DataFrame:
        """Return the ``log_odds`` of blocking for each address with at least one known token."""
        weighted_tokens = tokens.join(self._weights, ["in_host", "word"])
        return weighted_tokens.groupBy(*_ADDRESS_KEYS).agg(
            (F.sum("weight") + self.prior).alias("log_odds")
        )


def match_url_rules(addresses: DataFrame, rules: DataFrame) -> DataFrame:
    """Return the longest matching ``rule`` and its ``rule_verdict`` for each address that has a match.

    ``rules`` has the columns ``host``, ``path`` and ``verdict``. A rule matches its host and all subdomains
    when its path is a prefix of the address's path. Among equally long rules, block takes precedence over allow.
    """
    rules = rules.selectExpr(
        "lower(host) AS domain",
        "coalesce(path, '') AS prefix",
        "verdict AS rule_verdict",
    )
    prefix_lengths = rules.select(
        "domain", F.length("prefix").alias("length")
    ).distinct()
    max_labels = rules.agg(F.max(size(F.split("domain", r"\.")))).first()[0] or 1
    host_labels = (
        addresses.select(*_ADDRESS_KEYS, "host", "path")
        .distinct()
        .withColumn("labels", F.split("host", r"\."))
    )
    domains = f"transform(sequence(1, least(size(labels), {max_labels})), n -> array_join(slice(labels, -n, n), '.'))"
    matches = (
        host_labels.selectExpr(*_ADDRESS_KEYS, "path", f"explode({domains}) AS domain")
        .join(prepare_lookup_table(prefix_lengths), "domain")
        .withColumn("prefix", left("path", "length"))
        .join(prepare_lookup_table(rules), ["domain", "prefix"])
        .withColumn("rule", concat("domain", "prefix"))
    )
    longest_matches = matches.groupBy(*_ADDRESS_KEYS).agg(
        F.max(struct(F.length("rule"), "rule_verdict", "rule")).alias("fit")
    )
    return longest_matches.select(*_ADDRESS_KEYS, "fit.rule", "fit.rule_verdict")


def classify_urls(
    pages: DataFrame,
    rules: DataFrame,
    segmenter: Segmenter,
    model: UrlModel | None = None,
    url_column: str = "url",
) -> DataFrame:
    """Add each page's ``host``, ``path``, matching ``rule``, ``block_probability`` and ``verdict``.

    A matching rule determines the verdict. Otherwise it is ``block`` if the model rates that more likely
    than ``allow``. If no model is given, one is trained on these pages using ``label_by_words``.

    URLs that are null, malformed or have no known words are scored with the model's prior. Every row is
    classified, including duplicates. Result columns overwrite input columns with the same name, and
    empty input produces empty output.
    """
    wrapped = wrap_rows(pages, **url_parts(column(url_column)))
    tokens = segmenter.tokens(wrapped)
    model = model or UrlModel(tokens, label_by_words(tokens))
    scores_and_rules = model.log_odds(tokens).join(
        match_url_rules(wrapped, rules), _ADDRESS_KEYS, "full"
    )
    log_odds = coalesce("log_odds", lit(model.prior))
    result_columns = {
        **{name: col(name) for name in ("host", "path", "rule")},
        "block_probability": 1 / (1 + exp(-log_odds)),
        "verdict": coalesce(
            "rule_verdict", when(log_odds > 0, "block").otherwise("allow")
        ),
    }
    return unwrap_rows(
        wrapped.join(prepare_lookup_table(scores_and_rules), _ADDRESS_KEYS, "left"),
        result_columns,
    )
