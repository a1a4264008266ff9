"""URL filtering based on rules and the host link graph, using only built-in Spark functions.

A matching rule always takes precedence, and hosts that the rules mostly allow or block become seeds.
Trust propagates from allowed seeds along links (personalised PageRank). Distrust propagates from
blocked seeds along reversed links, since a host controls its outlinks but not its inlinks. Both run
over distinct host-to-host edges, so a host's page count is irrelevant after the first aggregation.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, struct

from liftline.functions.expressions import with_columns, let, named_columns
from liftline.llm.frames import broadcast_if_small, unique_column_name, with_lookup
from liftline.operators.combine import union_shards
from liftline.runtime import collect_bounded, materialize
from liftline.schema import require_columns

ALLOW, BLOCK = "allow", "block"

# Sum the per-iteration results once this many accumulate, to bound how many are retained.
STEPS_PER_SUM = 16

_URL_PATTERN = r"://([^/?#]*)([^?#]*)"
_LINK_HOST_PATTERN = (
    r"(?i)<a\s(?:[^<>]*?\s)?href\s*=\s*[\x22\x27]?(?:https?:)?//([^/?#\x22\x27\s<>]+)"
)


@dataclass(frozen=True)
class PropagationConfig:
    """Score propagation settings and the threshold for blocking a host.

    Each seed starts with a score of 1, regardless of the number of seeds. Trust and distrust each
    propagate until the total error across all hosts is at most ``tolerance``. A host is blocked
    if its distrust is at least ``min_distrust`` and exceeds its trust.
    """

    damping: float = 0.85
    tolerance: float = 1e-3
    min_distrust: float = 0.1

    def __post_init__(self) -> None:
        if not 0 <= self.damping < 1 or self.tolerance <= 0:
            raise ValueError(
                "damping must lie in [0, 1), and the tolerance must be positive"
            )


def with_url_verdict(
    pages: DataFrame,
    rules: DataFrame,
    seeds: DataFrame | None = None,
    config: PropagationConfig = PropagationConfig(),
) -> DataFrame:
    """Add ``host``, ``path``, ``rule``, the host's ``trust`` and ``distrust``, and the ``verdict``.

    ``rules`` has columns ``host``, ``path`` and ``verdict``. A rule matches its host and all
    subdomains when its path is a prefix of the URL's path. The longest match wins; ties go to a
    blocking rule, then to the last in code-point order. Rules containing a null are ignored.
    ``seeds`` (``host``, ``verdict``) supplements the seeds derived from the rules: hosts with most
    of their pages blocked, or with more pages allowed than blocked.

    A URL that is null or lacks ``://`` gets an empty host and path, and is allowed unless a rule
    blocks it. A page with null or empty ``html`` has no links, and long pages are not truncated.
    Duplicate rows are preserved, and duplicate links count once.
    """
    require_columns(pages, ["url", "html"], "the pages")
    parsed = _with_host_and_path(pages)
    info_col = unique_column_name(pages, "known")
    host_counts = materialize(parsed.groupBy("host").count())
    host_rules = materialize(_rules_by_host(host_counts, rules))
    rule_seeds = _derive_seed_hosts(
        _apply_rules(parsed.select("host", "path"), host_counts, host_rules, info_col)
    )
    seeds = (
        rule_seeds
        if seeds is None
        else rule_seeds.union(seeds.select("host", "verdict"))
    )
    scores = propagate_host_scores(extract_host_links(pages), seeds, config)
    scored = with_columns(
        _apply_rules(
            parsed, host_counts, host_rules.join(scores, "host", "full"), info_col
        ),
        trust=f"coalesce({info_col}.trust, 0)",
        distrust=f"coalesce({info_col}.distrust, 0)",
    )
    is_distrusted = f"distrust >= {config.min_distrust}D AND distrust > trust"
    verdict = f"coalesce(verdict, IF({is_distrusted}, '{BLOCK}', '{ALLOW}'))"
    return with_columns(scored, verdict=verdict).drop(info_col)


def with_url_rule(pages: DataFrame, rules: DataFrame) -> DataFrame:
    """Apply only the rule matching of ``with_url_verdict``; ``verdict`` is null if no rule matches.

    Rules are looked up once per distinct host and parent domain, so this scales to millions of rules.
    """
    require_columns(pages, ["url"], "the pages")
    parsed = _with_host_and_path(pages)
    info_col = unique_column_name(pages, "known")
    host_counts = materialize(parsed.groupBy("host").count())
    return _apply_rules(
        parsed, host_counts, _rules_by_host(host_counts, rules), info_col
    ).drop(info_col)


def extract_host_links(pages: DataFrame) -> DataFrame:
    """Return the distinct (``source``, ``target``) host edges, excluding self-links."""
    linked_hosts = (
        f"array_distinct(regexp_extract_all(html, r'{_LINK_HOST_PATTERN}', 1))"
    )
    targets = let(
        "found", linked_hosts, f"transform(found, linked -> {_ascii_lower('linked')})"
    )
    links = pages.selectExpr(
        f"{_extract_host('url')} AS source", f"explode({targets}) AS target"
    )
    return links.filter("source NOT IN ('', target)").distinct()


def propagate_host_scores(
    links: DataFrame, seeds: DataFrame, config: PropagationConfig = PropagationConfig()
) -> DataFrame:
    """Compute ``trust`` and ``distrust`` for each ``host`` reached from a seed.

    Each iteration propagates only the previous iteration's delta, so a score is the sum of all
    deltas. The total delta decays by at least the damping factor, which bounds the residual no
    matter how many hosts share it. With the defaults, convergence takes at most 54 iterations,
    plus about 14 for each tenfold increase in the number of seeds.

    Contributions to a high-degree host are aggregated before the shuffle. Both sides of each join
    are materialized, so Spark can split a skewed host's edges across tasks. An iteration with a
    small frontier uses a broadcast join and does not shuffle the edges.
    """
    edge_expr = f"stack(2, '{ALLOW}', source, target, '{BLOCK}', target, source)"
    edges = materialize(links.selectExpr(f"{edge_expr} AS (verdict, host, next)"))
    keys = ["verdict", "host"]
    damping = config.damping
    degrees = materialize(edges.groupBy(*keys).agg(*named_columns(degree="count(*)")))
    edges = materialize(edges.join(degrees, keys))
    valid_seeds = (
        seeds.select(*keys)
        .dropna()
        .filter(col("verdict").isin(ALLOW, BLOCK))
        .distinct()
    )
    deltas = [materialize(with_columns(valid_seeds, score="1D"))]
    residual_bound = f"sum(score) * {damping / (1 - damping)}D"
    while True:
        residuals = (
            deltas[-1]
            .groupBy("verdict")
            .agg(*named_columns(n_hosts="count(*)", rest=residual_bound))
        )
        unconverged = collect_bounded(
            residuals.filter(col("rest") > config.tolerance), "flows", 2
        )
        if not unconverged:
            break
        frontier = deltas[-1].filter(
            col("verdict").isin([row.verdict for row in unconverged])
        )
        frontier = broadcast_if_small(frontier, sum(row.n_hosts for row in unconverged))
        contribs = edges.join(frontier, keys).groupBy(
            "verdict", col("next").alias("host")
        )
        if len(deltas) == STEPS_PER_SUM:
            deltas = [
                materialize(
                    union_shards(deltas)
                    .groupBy(*keys)
                    .agg(*named_columns(score="sum(score)"))
                )
            ]
        deltas.append(
            materialize(
                contribs.agg(*named_columns(score=f"sum({damping}D * score / degree)"))
            )
        )
    # Round so that floating-point summation order cannot push a host over a threshold.
    total_expr = "round(sum(IF(verdict = '{}', score, 0)), 9)".format
    by_host = union_shards(deltas).groupBy("host")
    return by_host.agg(
        *named_columns(trust=total_expr(ALLOW), distrust=total_expr(BLOCK))
    )


def _derive_seed_hosts(page_verdicts: DataFrame) -> DataFrame:
    n_allowed, n_blocked = (
        f"count_if(verdict = '{verdict}')" for verdict in (ALLOW, BLOCK)
    )
    verdict = (
        f"CASE WHEN 2 * {n_blocked} > count(*) THEN '{BLOCK}'"
        f" WHEN {n_allowed} > {n_blocked} THEN '{ALLOW}' END"
    )
    return (
        page_verdicts.filter("host != ''")
        .groupBy("host")
        .agg(*named_columns(verdict=verdict))
    )


def _with_host_and_path(pages: DataFrame) -> DataFrame:
    return with_columns(
        pages,
        host=_extract_host("url"),
        path=f"regexp_extract(nvl(url, ''), r'{_URL_PATTERN}', 2)",
    )


def _rules_by_host(hosts: DataFrame, rules: DataFrame) -> DataFrame:
    """Collect the ``rules`` matching each ``host`` or a parent domain, omitting hosts with none."""
    require_columns(rules, ["host", "path", "verdict"], "the rules")
    rules = rules.select("host", "path", "verdict").dropna()
    max_labels, n_invalid = rules.selectExpr(
        r"coalesce(max(size(split(host, r'\.'))), 1)",
        f"count_if(verdict NOT IN ('{ALLOW}', '{BLOCK}'))",
    ).first()
    if n_invalid:
        raise ValueError(f"a rule's verdict must be {ALLOW} or {BLOCK}")
    rule_struct = (
        "struct(length(host || path) AS length, verdict, host || path AS name, path)"
    )
    domain_rules = rules.select(
        *named_columns(domain=_ascii_lower("host"), entry=rule_struct)
    )
    domains = (
        f"transform(sequence(1, {max_labels}), n -> substring_index(host, '.', -n))"
    )
    hosts = hosts.selectExpr("host", f"explode(array_distinct({domains})) AS domain")
    return (
        hosts.join(domain_rules, "domain")
        .groupBy("host")
        .agg(*named_columns(rules="collect_set(entry)"))
    )


def _apply_rules(
    pages: DataFrame, host_counts: DataFrame, host_info: DataFrame, info_col: str
) -> DataFrame:
    """Join ``host_info`` to each page as the struct ``info_col``, and add the best matching rule.

    ``host_counts`` holds the page ``count`` of each host.
    """
    lookup = host_info.select(
        "host", struct(*host_info.drop("host").columns).alias(info_col)
    )
    enriched = with_lookup(pages, lookup, host_counts)
    best_rule = f"array_max(filter({info_col}.rules, r -> startswith(path, r.path)))"
    return with_columns(
        enriched, rule=f"{best_rule}.name", verdict=f"{best_rule}.verdict"
    )


def _extract_host(url: str) -> str:
    return _ascii_lower(f"regexp_extract(nvl({url}, ''), r'{_URL_PATTERN}', 1)")


def _ascii_lower(expr: str) -> str:
    """Return SQL that lowercases only A-Z, matching the case rules of domain names."""
    return (
        f"translate({expr}, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
    )
