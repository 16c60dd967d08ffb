"""URL filtering using rules, plus trust and distrust scores propagated over the link graph from rule-matched hosts.

Trust propagates forward from allowed hosts, as personalised PageRank. Distrust propagates backward from blocked hosts
to the hosts that link to them; an inbound link *from* a blocked host carries no penalty. No Python UDFs are used.
"""

from __future__ import annotations

import string
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockwright.operators.checkpoints import materialize
from stockwright.operators.joins import materialize_with_size
from stockwright.operators.skew import SkewedFrame

URL_PARTS_PATTERN = r"://([^/?#]*)([^?#]*)"
HIDDEN_MARKUP_PATTERN = r"(?is)<(?:!--.*?(?:-->|\z)|script\b.*?(?:</script|\z))"
LINK_HOST_PATTERN = (
    r"""(?i)<a\s(?:[^<>]*?\s)?href\s*=\s*["']?(?:https?:)?//([^/?#\s"'<>]+)"""
)
SEED_VERDICTS = {"trust": "allow", "distrust": "block"}


@dataclass(frozen=True)
class PropagationConfig:
    """Score propagation settings and thresholds for blocking a host.

    Each host propagates ``damping`` times its incoming score to its neighbours, in proportion to edge weight, until
    the total residual trust and distrust are both below ``tolerance``. The total underestimate for each score type is
    then less than ``tolerance * damping / (1 - damping)``, regardless of graph size. A host whose pages all have the
    same rule verdict is seeded with 1, so the thresholds are also independent of graph size. A host is blocked if its
    distrust is at least ``min_distrust`` and exceeds ``distrust_ratio`` times its trust.
    """

    damping: float = 0.85
    tolerance: float = 0.001
    min_distrust: float = 0.1
    distrust_ratio: float = 2.0


def classify_urls(
    pages: DataFrame, rules: DataFrame, config: PropagationConfig = PropagationConfig()
) -> DataFrame:
    """Allow or block pages (``page_id``, ``url``, ``html``) using rules (``host``, ``path``, ``verdict``) and links.

    A rule matches its host and all subdomains, by path prefix. The longest matching rule takes precedence, and
    ``block`` wins ties. Each host is seeded with the fractions of its pages allowed and blocked by rules, and the
    propagated scores classify pages with no matching rule. Returns one row per input row: ``page_id``, ``host``,
    ``path``, ``rule``, ``verdict`` and the host's ``trust`` and ``distrust``.

    The host follows the first ``://``, with A-Z lowercased. A null URL, or one without ``://``, has an empty host and
    path, is excluded from the graph and is allowed. Null or empty HTML has no links, and long HTML is not truncated.
    Rows with null or duplicate ids and duplicate rows are classified individually. Rules without a host or a valid
    verdict are ignored, and a null rule path matches every path. Empty input returns no rows, and extra columns are
    ignored.
    """
    urls = pages.select("page_id", url_host().alias("host"), _url_part(2).alias("path"))
    urls_with_rules = materialize(_match_rules(urls, rules))
    rule_verdict = F.col("rule.verdict")
    seed_cols = [
        (F.count_if(rule_verdict == verdict) / F.count("*")).alias(kind)
        for kind, verdict in SEED_VERDICTS.items()
    ]
    scores = materialize_with_size(
        propagate_trust(
            extract_host_links(pages),
            urls_with_rules.groupBy("host").agg(*seed_cols),
            config,
        )
    )
    trust, distrust = (F.coalesce(score, F.lit(0.0)) for score in ("trust", "distrust"))
    is_blocked = (distrust >= config.min_distrust) & (
        distrust > config.distrust_ratio * trust
    )
    return (
        SkewedFrame(urls_with_rules, "host")
        .join(scores, "left")
        .select(
            "page_id",
            "host",
            "path",
            F.col("rule.name").alias("rule"),
            F.coalesce(
                rule_verdict, F.when(is_blocked, "block").otherwise("allow")
            ).alias("verdict"),
            trust.alias("trust"),
            distrust.alias("distrust"),
        )
    )


def url_host() -> Column:
    """Extract the host from the ``url`` column, or an empty string if there is none."""
    return _ascii_lower(_url_part(1))


def extract_host_links(pages: DataFrame) -> DataFrame:
    """Build cross-host edges (``source``, ``target``, ``weight``) from visible markup, weighted by linking page count."""
    visible_html = F.regexp_replace(
        F.col("html").cast("string"), HIDDEN_MARKUP_PATTERN, ""
    )
    targets = F.array_distinct(
        F.transform(
            F.regexp_extract_all(visible_html, F.lit(LINK_HOST_PATTERN)), _ascii_lower
        )
    )
    links = pages.withColumn("source", url_host()).select(
        "source", F.explode(targets).alias("target")
    )
    return (
        links.filter("source NOT IN ('', target)")
        .groupBy("source", "target")
        .agg(F.count("*").alias("weight"))
    )


def propagate_trust(
    links: DataFrame, seeds: DataFrame, config: PropagationConfig = PropagationConfig()
) -> DataFrame:
    """Propagate seed hosts' ``trust`` and ``distrust`` over links in the format of :func:`extract_host_links`.

    Returns ``host``, ``trust`` and ``distrust`` for every host reached. Each score solves ``score = seed + damping *
    received``, which is personalised PageRank up to a constant factor. In each iteration, every host propagates its
    residual, however small, because small contributions accumulate where paths converge. The total residual decays by
    at least the damping factor per iteration, so the iteration count is logarithmic in the total seed score.
    """
    if not 0 <= config.damping < 1 or config.tolerance <= 0:
        raise ValueError("The damping must lie in [0, 1) and the tolerance above 0.")
    bidirectional_expr = "stack(2, 'trust', source, target, 'distrust', target, source) AS (kind, host, neighbour)"
    edges = materialize(links).selectExpr(bidirectional_expr, "weight")
    node_keys = ["kind", "host"]
    out_weights = materialize_with_size(
        edges.groupBy(node_keys).agg(F.sum("weight").alias("total"))
    )
    transitions = (
        SkewedFrame(edges, *node_keys)
        .join(out_weights)
        .selectExpr(*node_keys, "neighbour", "weight / total AS share")
    )
    graph = SkewedFrame(materialize(transitions), *node_keys)
    seed_scores = seeds.unpivot("host", list(SEED_VERDICTS), "kind", "score").filter(
        "score > 0"
    )
    is_active = "pending > 0"
    state = materialize_with_size(
        seed_scores.withColumn("pending", F.col("score")), is_active
    )
    while state.rows and _max_residual_mass(state.frame) >= config.tolerance:
        contribution = config.damping * F.col("share") * F.col("pending")
        messages = graph.join(state).select(
            "kind",
            F.col("neighbour").alias("host"),
            contribution.alias("score"),
            contribution.alias("pending"),
        )
        current_scores = state.frame.withColumn("pending", F.lit(0.0))
        sum_cols = [F.sum(name).alias(name) for name in ("score", "pending")]
        state = materialize_with_size(
            current_scores.unionByName(messages).groupBy(node_keys).agg(*sum_cols),
            is_active,
        )
    score_cols = [
        F.expr(f"sum(if(kind = '{kind}', score, 0)) AS {kind}")
        for kind in SEED_VERDICTS
    ]
    return state.frame.groupBy("host").agg(*score_cols)


def _max_residual_mass(state: DataFrame) -> float:
    """Return the larger of the total residual trust and total residual distrust across all hosts."""
    return max(
        state.selectExpr(
            *[f"sum(if(kind = '{kind}', pending, 0))" for kind in SEED_VERDICTS]
        ).first()
    )


def _match_rules(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """Add a ``rule`` struct with the ``name`` and ``verdict`` of the best matching rule, or null if none matches."""
    domain = _ascii_lower(F.col("host"))
    prefix = F.coalesce("path", F.lit(""))
    name = F.concat(domain, prefix)
    # Structs compare field by field, so the maximum is the longest rule; 'block' sorts after 'allow' and wins ties.
    rule = F.struct(
        F.length(name).alias("length"),
        "verdict",
        name.alias("name"),
        prefix.alias("prefix"),
    )
    valid_rules = rules.filter("host != '' AND verdict IN ('allow', 'block')")
    domain_rules = materialize_with_size(
        valid_rules.select(domain.alias("domain"), rule.alias("rule"))
    )
    max_depth = (
        domain_rules.frame.select(F.max(F.size(F.split("domain", r"\.")))).first()[0]
        or 1
    )
    host_suffixes = F.expr(
        f"array_distinct(transform(sequence(1, {max_depth}), labels -> substring_index(host, '.', -labels)))"
    )
    rules_by_host = (
        urls.select("host")
        .distinct()
        .withColumn("domain", F.explode(host_suffixes))
        .join(domain_rules.join_side, "domain")
        .groupBy("host")
        .agg(F.collect_set("rule").alias("rules"))
    )
    best_rule = F.array_max(
        F.filter("rules", lambda rule: F.col("path").startswith(rule["prefix"]))
    )
    return (
        SkewedFrame(urls, "host")
        .join(materialize_with_size(rules_by_host), "left")
        .withColumn("rule", best_rule)
        .drop("rules")
    )


def _url_part(group: int) -> Column:
    return F.regexp_extract(
        F.coalesce(F.col("url").cast("string"), F.lit("")), URL_PARTS_PATTERN, group
    )


def _ascii_lower(text: Column) -> Column:
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
