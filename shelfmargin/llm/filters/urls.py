"""URL allow/block filtering, using an inverted index to limit the rules evaluated per URL.

Each rule is indexed by its literal token that occurs in the fewest URLs. An equi-join on token
selects the candidate rules for a URL, and only those regular expressions are evaluated. Rules are
held in a DataFrame, so this scales to millions of them. No Python runs on the executors.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfmargin.llm.base.rows import lower_ascii, unwrap_rows, wrap_rows
from shelfmargin.llm.base.steps import store
from shelfmargin.operators.skew import Lookup, hot_key_join
from shelfmargin.session import create_small_df

ALLOW, BLOCK = "allow", "block"

_HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"
_ADDRESS_COLUMNS = ["host", "path"]
# Added to every URL's tokens; serves as the join key for rules with no literal token.
_WILDCARD_TOKEN = ""


def create_rule_table(spark: SparkSession, verdicts: Mapping[str, str]) -> DataFrame:
    """Build the rules DataFrame for :func:`classify_urls` from a small rule-to-verdict mapping."""
    return create_small_df(spark, verdicts.items(), "rule string, verdict string")


def classify_urls(
    pages_df: DataFrame, rules: DataFrame, default: str = ALLOW
) -> DataFrame:
    """Add each ``url``'s ``host`` and ``path``, plus the best matching ``rule`` and ``verdict``.

    ``rules`` has the columns ``rule`` and ``verdict``. A rule is a host followed by an optional
    path, such as ``example.com/de/``, and ``*`` is a wildcard within either part. It matches URLs
    on that host or its subdomains whose path starts with the rule's path. Host matching is ASCII
    case-insensitive; path matching is case-sensitive. The longest rule takes precedence, with ties
    going to block rules and then to the lexicographically last rule. If no rule matches, ``rule``
    is null and the verdict is ``default``.

    Returns one row per input row, including duplicates. Other columns are preserved unless an
    output column has the same name. A URL that is null or has no ``://`` gets an empty host and
    path. Rules with a null field are ignored; a verdict other than allow or block raises an error.
    """
    if default not in (ALLOW, BLOCK):
        raise ValueError(f"Unknown verdict: {default}")
    url = F.coalesce("url", F.lit(""))
    parsed_df = wrap_rows(
        pages_df,
        host=lower_ascii(F.regexp_extract(url, _HOST_AND_PATH_PATTERN, 1)),
        path=F.regexp_extract(url, _HOST_AND_PATH_PATTERN, 2),
    )
    tokens_df = _tokenize_addresses(
        store(parsed_df.select(_ADDRESS_COLUMNS).distinct())
    )
    rule_index_df = store(index_rules(rules, tokens_df))
    candidates_df = hot_key_join(tokens_df, Lookup(rule_index_df, ["token"], "inner"))
    precedence = F.struct(
        F.length("rule"), F.col("verdict") == BLOCK, "rule", "verdict"
    )
    best_matches_df = store(
        candidates_df.filter(F.regexp_like(F.concat(*_ADDRESS_COLUMNS), "pattern"))
        .groupBy(_ADDRESS_COLUMNS)
        .agg(F.max(precedence).alias("winner"))
    )
    classified_df = hot_key_join(
        parsed_df,
        Lookup(best_matches_df.hint("shuffle_hash"), _ADDRESS_COLUMNS, unique=True),
    )
    verdict = F.coalesce("winner.verdict", F.lit(default))
    return unwrap_rows(
        classified_df, *_ADDRESS_COLUMNS, rule=F.col("winner.rule"), verdict=verdict
    )


def index_rules(rules: DataFrame, tokens_df: DataFrame) -> DataFrame:
    """Return each distinct rule with its ``pattern`` and its rarest ``token`` in ``tokens_df``."""
    rule_tokens_df = (
        _compile_rules(rules)
        .withColumn("token", F.explode_outer("tokens"))
        .drop("tokens")
    )
    token_counts_df = tokens_df.groupBy("token").count()
    sort_key = F.struct(F.coalesce("count", F.lit(0)), -F.length("token"), "token")
    return (
        rule_tokens_df.join(token_counts_df.hint("merge"), "token", "left")
        .groupBy("rule", "verdict", "pattern")
        .agg(
            F.coalesce(F.min(sort_key)["token"], F.lit(_WILDCARD_TOKEN)).alias("token")
        )
    )


def _tokenize_addresses(addresses_df: DataFrame) -> DataFrame:
    tokens = F.regexp_extract_all(F.concat(*_ADDRESS_COLUMNS), F.lit("[A-Za-z0-9]+"), 0)
    return addresses_df.withColumn(
        "token", F.explode(F.array_append(F.array_distinct(tokens), _WILDCARD_TOKEN))
    )


def _compile_rules(rules: DataFrame) -> DataFrame:
    """Add each rule's regular expression and the tokens that any matching URL must contain."""
    host = lower_ascii(F.substring_index("rule", "/", 1))
    path = F.substring("rule", F.length(host) + 1, F.length("rule"))
    pattern = F.concat(
        F.lit(r"(?s)\A(?:[^/]*\.)?"),
        _wildcards_to_regex(host, "[^/]*"),
        F.lit("(?![^/])"),
        _wildcards_to_regex(path, ".*"),
    )
    # Skip tokens next to a wildcard or at the end of the path: they may be part of a longer token
    # in the URL.
    rule_glob = F.concat(host, path, F.when(path != "", "*").otherwise(""))
    tokens = F.regexp_extract_all(
        rule_glob, F.lit(r"(?<![A-Za-z0-9*])[A-Za-z0-9]++(?!\*)"), 0
    )
    verdict_error = F.raise_error(F.concat(F.lit("Unknown verdict: "), "verdict"))
    verdict = F.when(F.col("verdict").isin(ALLOW, BLOCK), F.col("verdict")).otherwise(
        verdict_error
    )
    return rules.dropna(subset=["rule", "verdict"]).select(
        "rule",
        verdict.alias("verdict"),
        pattern.alias("pattern"),
        tokens.alias("tokens"),
    )


def _wildcards_to_regex(glob: Column, wildcard_regex: str) -> Column:
    escaped = F.regexp_replace(glob, r"[\p{Punct}&&[^*]]", r"\\$0")
    return F.regexp_replace(escaped, r"\*+", wildcard_regex)
