"""URL filtering for large rule sets, using an inverted index to evaluate only a few rules per URL.

Each rule is indexed by one of its required literal tokens: the one that is least frequent across the
URLs. A URL's tokens are then used to look up candidate rules, and only their regexes are evaluated.
"""

import re
from collections import Counter, defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import cached_property
from string import ascii_lowercase, ascii_uppercase
from typing import Literal

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwise.llm.batches import apply_text_udf, sanitize_text

Verdict = Literal["allow", "block"]

_TOKEN_PATTERN = "[a-z0-9]+"
_LOWER_CASE = str.maketrans(ascii_uppercase, ascii_lowercase)
_URL_PARTS_PATTERN = r"(?s)://([^/?#]*)([^?#]*)(.*)"


@dataclass(frozen=True)
class Rule:
    """A regex matched against a URL without its scheme, and the complete tokens that any match must contain."""

    text: str
    verdict: Verdict
    is_site: bool
    regex: str
    tokens: tuple[str, ...]

    def precedence(self) -> tuple:
        """Return a sort key: site rules before patterns, longer rules before shorter ones, then block before allow."""
        return not self.is_site, -len(self.text), self.verdict != "block", self.text

    @cached_property
    def compiled(self) -> re.Pattern:
        return re.compile(self.regex, re.ASCII | re.DOTALL)


def make_site_rule(text: str, verdict: Verdict) -> Rule:
    """Build a rule matching a host and its subdomains, with an optional path prefix, e.g. ``example.org/en/``."""
    host, slash, path = text.partition("/")
    prefix = host.translate(_LOWER_CASE) + slash + path
    regex = r"^(?:[^/?#]*\.)?" + re.escape(prefix) + ("" if slash else "(?![^/?#])")
    return Rule(
        text,
        verdict,
        True,
        regex,
        _extract_complete_tokens(f"^{prefix}" if slash else f"^{prefix}^"),
    )


def make_pattern_rule(text: str, verdict: Verdict) -> Rule:
    """Build an unanchored, case-insensitive rule. ``*`` matches any text and ``^`` matches a token boundary."""
    wildcards = {"*": ".*", "^": "(?:(?<![a-z0-9])|(?![a-z0-9]))"}
    regex = "(?i)" + "".join(
        wildcards.get(character) or re.escape(character)
        for character in text.strip("*")
    )
    return Rule(text, verdict, False, regex, _extract_complete_tokens(text))


def _extract_complete_tokens(pattern: str) -> tuple[str, ...]:
    """Extract the tokens that cannot be extended by a wildcard or an unanchored end of the pattern."""
    return tuple(
        re.findall(
            f"(?<=[^a-z0-9*]){_TOKEN_PATTERN}(?=[^a-z0-9*])",
            pattern.translate(_LOWER_CASE),
        )
    )


# Keywords that indicate gambling, adult, pharmacy-spam and advertising sites.
BLOCKLIST_PATTERNS = (
    "^casino^",
    "^bets^",
    "^adult^",
    "^porn^",
    "^xxx^",
    "^cheap^*^pills^",
    "^spam^",
    "^ads^*^track",
)
BLOCKLIST_RULES = tuple(
    make_pattern_rule(pattern, "block") for pattern in BLOCKLIST_PATTERNS
)


class RuleIndex:
    """Inverted index keyed by each rule's rarest token in the URLs, with ties broken by frequency in the rules."""

    def __init__(self, rules: Sequence[Rule], url_token_counts: Mapping[str, int]):
        self.rules = sorted(rules, key=Rule.precedence)
        rule_token_counts = Counter(token for rule in rules for token in rule.tokens)
        self._filed: dict[str | None, list[int]] = defaultdict(list)
        for rule_id, rule in enumerate(self.rules):
            rarest_token = min(
                rule.tokens,
                key=lambda token: (
                    url_token_counts.get(token, 0),
                    rule_token_counts[token],
                ),
                default=None,
            )
            self._filed[rarest_token].append(rule_id)

    def candidates(self, url: str) -> list[Rule]:
        """Return candidate rules in precedence order. Rules without a complete token are always included."""
        tokens = {None, *re.findall(_TOKEN_PATTERN, url.translate(_LOWER_CASE))}
        rule_ids = sorted(
            rule_id for token in tokens for rule_id in self._filed.get(token, ())
        )
        return [self.rules[rule_id] for rule_id in rule_ids]

    def winner(self, url: str) -> Rule | None:
        return next(
            (rule for rule in self.candidates(url) if rule.compiled.search(url)), None
        )


def classify_urls(
    pages: DataFrame, rules: Sequence[Rule], default: Verdict = "allow"
) -> DataFrame:
    """Add ``host``, ``path``, the matched site ``rule`` or fallback ``pattern``, and the ``verdict`` for each ``url``.

    The host extends from the first ``://`` to the next ``/``, ``?`` or ``#``, with ASCII letters lowercased. The path
    extends to the next ``?`` or ``#``. Both are empty if the URL is null or has no ``://``. If no rule matches,
    the verdict is ``default``. Rows are classified independently; only the counts of rule tokens are shuffled.
    """
    host, path, query_and_fragment = (
        F.regexp_extract(sanitize_text("url"), _URL_PARTS_PATTERN, group)
        for group in (1, 2, 3)
    )
    host = F.translate(host, ascii_uppercase, ascii_lowercase)
    broadcast_index = pages.sparkSession.sparkContext.broadcast(
        RuleIndex(rules, _count_rule_tokens(pages, rules))
    )

    def match_rules(urls: pa.Array) -> pa.Array:
        matched_rules = map(broadcast_index.value.winner, urls.to_pylist())
        result_type = pa.struct(
            [("text", pa.string()), ("verdict", pa.string()), ("is_site", pa.bool_())]
        )
        return pa.array(
            [
                rule and (rule.text, rule.verdict, rule.is_site)
                for rule in matched_rules
            ],
            result_type,
        )

    schemeless_url = F.concat(host, path, query_and_fragment)
    matched_rule = apply_text_udf(
        pages.sparkSession,
        match_rules,
        "text string, verdict string, is_site boolean",
        schemeless_url,
    )
    return pages.withColumns(
        {
            "host": host,
            "path": path,
            "rule": F.when(matched_rule["is_site"], matched_rule["text"]),
            "pattern": F.when(~matched_rule["is_site"], matched_rule["text"]),
            "verdict": F.coalesce(matched_rule["verdict"], F.lit(default)),
        }
    )


def _count_rule_tokens(pages: DataFrame, rules: Sequence[Rule]) -> dict[str, int]:
    """Count occurrences of each rule token across all URLs. The result size is bounded by the rule set."""
    tokens = pa.array({token for rule in rules for token in rule.tokens}, pa.string())
    rule_tokens = pages.sparkSession.createDataFrame(pa.table({"token": tokens}))
    url_tokens = pages.select(
        F.explode(F.regexp_extract_all("url", F.lit(f"(?i){_TOKEN_PATTERN}"), 0)).alias(
            "token"
        )
    )
    counts = (
        url_tokens.select(F.lower("token").alias("token"))
        .join(F.broadcast(rule_tokens), "token")
        .groupBy("token")
        .count()
    )
    return dict(counts.collect())
