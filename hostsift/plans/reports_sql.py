"""Reference SQL (DuckDB dialect) for the compile reports, used to test the Spark queries.

The SQL states each result independently of the Spark operators: the three line syntaxes are
tried in order with plain (non-possessive) regexes, and wildcard rules are matched with
``ends_with`` instead of suffix joins.  Views are named after the stored tables.
"""

from __future__ import annotations

from hostsift.functions.domains import LABEL
from hostsift.functions.text import LOCALHOST_PREFIXES, WHITESPACE_CHARS, WHITESPACE_CLASS

__all__ = ["WHITESPACE_CHARS", "line_parse_ctes"]

_NAME = LABEL + r"(?:\." + LABEL + r")*"
_ADBLOCK = r"^\|\|(" + _NAME + r")\^"
_HOSTS = r"^(?:0\.0\.0\.0|127\.0\.0\.1|::1?)" + WHITESPACE_CLASS + "+(" + _NAME + ")"
_BARE = "^(" + _NAME + r")\z"
_WS = WHITESPACE_CHARS
_NOISE = " OR ".join(["s = ''", "starts_with(s, '#')", "starts_with(s, '!')", "starts_with(s, '[')"] + [
    f"starts_with(s, '{p}')" for p in LOCALHOST_PREFIXES
])

# Catalog, latest bodies, parsed lines, extracted domains, rules and survivors.
_COMPILE_CTES = f"""
catalog AS (
  SELECT name AS source_name, CAST(source_id AS BIGINT) AS source_id, url,
         coalesce(nsfw, false) AS nsfw, coalesce(preserve, false) AS preserve
  FROM (SELECT *, row_number() OVER (PARTITION BY name ORDER BY source_id DESC) AS rn FROM feed_sources)
  WHERE rn = 1),
latest AS (
  SELECT source_name, fetch_id, fetched_at FROM (
    SELECT source_name, fetch_id, fetched_at,
           row_number() OVER (PARTITION BY source_name ORDER BY fetched_at DESC, fetch_id DESC) AS rn
    FROM feed_fetches WHERE error IS NULL) WHERE rn = 1),
bodies AS (
  SELECT c.source_id, c.source_name, NOT c.nsfw AS is_general, l.fetch_id
  FROM latest l JOIN catalog c ON l.source_name = c.source_name),
body_lines AS (
  SELECT b.source_id, b.is_general, fl.source_name, fl.fetch_id, fl.line_no, fl.line, trim(fl.line, '{_WS}') AS s
  FROM feed_lines fl JOIN bodies b ON fl.fetch_id = b.fetch_id),
{{PARSE}}rules AS (
  SELECT DISTINCT CASE WHEN starts_with(s, '*.') THEN substr(s, 3) ELSE s END AS rule_domain,
         starts_with(s, '*.') AS is_wildcard
  FROM (SELECT lower(trim(line, '{_WS}')) AS s FROM allowlist_lines)
  WHERE s <> '' AND NOT starts_with(s, '#')),
domains AS (SELECT DISTINCT domain FROM extracted),
allowlisted AS (
  SELECT d.domain,
         bool_or(NOT r.is_wildcard) AS exact_hit,
         CAST(count(*) FILTER (WHERE r.is_wildcard) AS BIGINT) AS wildcard_hits
  FROM domains d JOIN rules r
    ON (NOT r.is_wildcard AND d.domain = r.rule_domain)
    OR (r.is_wildcard AND (d.domain = r.rule_domain OR ends_with(d.domain, '.' || r.rule_domain)))
  GROUP BY d.domain),
survivors AS (SELECT domain FROM domains WHERE domain NOT IN (SELECT domain FROM allowlisted)),
listing AS (
  SELECT e.domain, count(DISTINCT e.source_id) AS k_all,
         count(DISTINCT e.source_id) FILTER (WHERE e.is_general) AS k_general
  FROM extracted e JOIN survivors s ON e.domain = s.domain GROUP BY e.domain),
tiers AS (
  SELECT 'all' AS tier, domain FROM listing
  UNION ALL SELECT 'general' AS tier, domain FROM listing WHERE k_general > 0)
"""


def line_parse_ctes(lines_cte: str) -> str:
    """CTEs ``parsed``, ``named`` and ``extracted`` over a CTE of stripped lines (column ``s``)."""
    return _PARSE_TEMPLATE.replace("FROM body_lines)", f"FROM {lines_cte})")


_PARSE_TEMPLATE = f"""parsed AS (
  SELECT *,
    CASE WHEN {_NOISE} THEN 'noise'
         WHEN regexp_matches(s, '{_ADBLOCK}') THEN 'adblock'
         WHEN regexp_matches(s, '{_HOSTS}') THEN 'hosts'
         WHEN regexp_matches(s, '{_BARE}') THEN 'bare' END AS syntax
  FROM body_lines),
named AS (
  SELECT *,
    CASE syntax WHEN 'adblock' THEN regexp_extract(s, '{_ADBLOCK}', 1)
                WHEN 'hosts' THEN regexp_extract(s, '{_HOSTS}', 1)
                WHEN 'bare' THEN s END AS name
  FROM parsed),
extracted AS (
  SELECT source_id, is_general, source_name, fetch_id, line_no, lower(name) AS domain, syntax AS format
  FROM named WHERE name IS NOT NULL AND contains(name, '.') AND length(name) <= 253),
"""

# Catalog, latest bodies, parsed lines, extracted domains, rules and survivors.
COMPILE_CTES_SQL = _COMPILE_CTES.replace("{PARSE}", line_parse_ctes("body_lines"))


def _with(body: str) -> str:
    return "WITH " + COMPILE_CTES_SQL + body


EXTRACT_DOMAINS_SQL = _with("SELECT source_name, fetch_id, line_no, domain, format FROM extracted")

DROP_NOISE_LINES_SQL = _with(
    "SELECT source_name, fetch_id, line_no, s AS line FROM parsed WHERE syntax IS DISTINCT FROM 'noise'"
)

FORMAT_MIX_SQL = _with("""
SELECT source_name,
  CAST(count(*) FILTER (WHERE k = 'adblock') AS BIGINT) AS adblock_lines,
  CAST(count(*) FILTER (WHERE k = 'hosts') AS BIGINT) AS hosts_lines,
  CAST(count(*) FILTER (WHERE k = 'bare') AS BIGINT) AS bare_lines,
  CAST(count(*) FILTER (WHERE k = 'noise') AS BIGINT) AS noise_lines,
  CAST(count(*) FILTER (WHERE k = 'unparsed') AS BIGINT) AS unparsed_lines
FROM (SELECT n.source_name,
        CASE WHEN n.syntax = 'noise' THEN 'noise'
             WHEN n.name IS NOT NULL AND contains(n.name, '.') AND length(n.name) <= 253 THEN n.syntax
             ELSE 'unparsed' END AS k
      FROM named n)
GROUP BY source_name""")

VALIDATE_DOMAINS_SQL = _with(f"""
SELECT candidate,
  length(candidate) <= 253 AND contains(candidate, '.')
  AND list_bool_and(list_transform(string_split(candidate, '.'),
        lambda x: length(x) BETWEEN 1 AND 63 AND NOT starts_with(x, '-') AND NOT ends_with(x, '-'))) AS is_valid
FROM (SELECT DISTINCT s AS candidate FROM body_lines
      WHERE s <> '' AND NOT regexp_matches(s, '{WHITESPACE_CLASS}'))""")

ANNOTATE_OBSERVATIONS_SQL = _with(
    "SELECT domain, source_id, is_general, CAST(count(*) AS BIGINT) AS n FROM extracted GROUP BY ALL"
)

DOMAIN_MEMBERSHIP_SQL = _with("""
SELECT domain, bool_or(is_general) AS in_general,
  CASE WHEN count(DISTINCT source_id) = 1 THEN min(source_id) END AS sole_source_all,
  CASE WHEN count(DISTINCT source_id) FILTER (WHERE is_general) = 1
       THEN min(source_id) FILTER (WHERE is_general) END AS sole_source_general
FROM extracted GROUP BY domain""")

SOURCE_TOTALS_SQL = _with("""
SELECT c.source_name, CAST(count(e.domain) AS BIGINT) AS total_domains
FROM catalog c LEFT JOIN extracted e ON e.source_id = c.source_id GROUP BY c.source_name""")

UNIQUE_CONTRIBUTION_SQL = _with("""
, sole AS (
  SELECT e.domain,
    CASE WHEN count(DISTINCT e.source_id) = 1 THEN min(e.source_id) END AS s_all,
    CASE WHEN count(DISTINCT e.source_id) FILTER (WHERE e.is_general) = 1
         THEN min(e.source_id) FILTER (WHERE e.is_general) END AS s_general
  FROM extracted e JOIN survivors v ON e.domain = v.domain GROUP BY e.domain)
SELECT c.source_name, t.tier,
  CAST((SELECT count(*) FROM sole WHERE (t.tier = 'all' AND s_all = c.source_id)
                               OR (t.tier = 'general' AND s_general = c.source_id)) AS BIGINT) AS unique_contribution
FROM catalog c, (SELECT 'all' AS tier UNION ALL SELECT 'general') t""")

COMPILE_SUMMARY_SQL = _with("""
SELECT CAST((SELECT count(*) FROM listing) AS BIGINT) AS all_count,
       CAST((SELECT count(*) FROM listing WHERE k_general > 0) AS BIGINT) AS general_count,
       CAST((SELECT count(*) FROM allowlisted) AS BIGINT) AS allowlisted_count""")

COMPILE_BLOCKLISTS_SQL = _with("SELECT tier, domain FROM tiers")

SORTED_TIERS_SQL = _with(
    "SELECT tier, domain, CAST(row_number() OVER (PARTITION BY tier ORDER BY encode(domain)) AS BIGINT) AS position FROM tiers"
)

ALLOWLISTED_DOMAINS_SQL = _with("SELECT domain, exact_hit, wildcard_hits FROM allowlisted")

READ_ALLOWLIST_SQL = _with("SELECT rule_domain, is_wildcard FROM rules")

TLD_DISTRIBUTION_SQL = _with("""
SELECT tier, string_split(domain, '.')[-1] AS tld, CAST(count(*) AS BIGINT) AS domains FROM tiers GROUP BY ALL""")

LISTING_COUNT_HISTOGRAM_SQL = _with("""
SELECT tier, k, CAST(count(*) AS BIGINT) AS domains FROM (
  SELECT 'all' AS tier, CAST(k_all AS BIGINT) AS k FROM listing
  UNION ALL SELECT 'general', CAST(k_general AS BIGINT) FROM listing WHERE k_general > 0) GROUP BY ALL""")

FEED_REDUNDANCY_SQL = _with("""
SELECT c.source_name, CAST(count(DISTINCT e.domain) AS BIGINT) AS survivors,
  CAST(count(DISTINCT e.domain) FILTER (WHERE l.k_all = 1) AS BIGINT) AS unique_domains,
  CAST(count(DISTINCT e.domain) FILTER (WHERE l.k_all >= 3) AS BIGINT) AS redundant,
  CASE WHEN count(DISTINCT e.domain) > 0
       THEN count(DISTINCT e.domain) FILTER (WHERE l.k_all >= 3) / count(DISTINCT e.domain) END AS redundant_share
FROM catalog c LEFT JOIN (extracted e JOIN listing l ON e.domain = l.domain) ON e.source_id = c.source_id
GROUP BY c.source_name""")

NSFW_ONLY_DOMAINS_SQL = _with("SELECT domain, CAST(k_all AS BIGINT) AS feeds FROM listing WHERE k_general = 0")

DOMAIN_PROVENANCE_SQL = _with("""
SELECT e.domain, list_sort(list(DISTINCT c.source_name)) AS sources, bool_or(e.is_general) AS in_general
FROM extracted e JOIN survivors v ON e.domain = v.domain JOIN catalog c ON c.source_id = e.source_id
GROUP BY e.domain""")

TOP_PARENT_DOMAINS_SQL = _with("""
SELECT CAST(row_number() OVER (ORDER BY domains DESC, encode(parent)) AS INT) AS rank, parent, domains FROM (
  SELECT array_to_string(string_split(domain, '.')[-2:], '.') AS parent, CAST(count(*) AS BIGINT) AS domains
  FROM survivors GROUP BY 1)
QUALIFY rank <= 100""")

SOURCE_DUPLICATION_SQL = _with("""
SELECT b.source_name, CAST(count(e.domain) AS BIGINT) AS total_domains,
  CAST(count(DISTINCT e.domain) AS BIGINT) AS distinct_domains,
  CAST(count(e.domain) - count(DISTINCT e.domain) AS BIGINT) AS repeated,
  CASE WHEN count(e.domain) > 0 THEN count(DISTINCT e.domain) / count(e.domain) END AS ratio
FROM bodies b LEFT JOIN extracted e ON e.source_id = b.source_id GROUP BY b.source_name""")

ALLOWLIST_IMPACT_PER_SOURCE_SQL = _with("""
SELECT c.source_name, CAST(count(DISTINCT e.domain) AS BIGINT) AS distinct_domains,
  CAST(count(DISTINCT e.domain) FILTER (WHERE e.domain IN (SELECT domain FROM allowlisted)) AS BIGINT) AS allowlisted
FROM catalog c LEFT JOIN extracted e ON e.source_id = c.source_id GROUP BY c.source_name""")

ALLOWLIST_RULE_HITS_SQL = _with("""
, hits AS (
  SELECT r.rule_domain, r.is_wildcard, d.domain FROM rules r JOIN domains d
    ON (NOT r.is_wildcard AND d.domain = r.rule_domain)
    OR (r.is_wildcard AND (d.domain = r.rule_domain OR ends_with(d.domain, '.' || r.rule_domain))))
SELECT r.rule_domain, r.is_wildcard,
  CAST((SELECT count(*) FROM hits h WHERE h.rule_domain = r.rule_domain AND h.is_wildcard = r.is_wildcard) AS BIGINT)
    AS matched_domains,
  CAST((SELECT count(DISTINCT e.source_id) FROM hits h JOIN extracted e ON e.domain = h.domain
        WHERE h.rule_domain = r.rule_domain AND h.is_wildcard = r.is_wildcard) AS BIGINT) AS listing_feeds
FROM rules r""")

SOURCE_REPORT_SQL = _with("""
, sole AS (
  SELECT e.domain,
    CASE WHEN count(DISTINCT e.source_id) = 1 THEN min(e.source_id) END AS s_all,
    CASE WHEN count(DISTINCT e.source_id) FILTER (WHERE e.is_general) = 1
         THEN min(e.source_id) FILTER (WHERE e.is_general) END AS s_general
  FROM extracted e JOIN survivors v ON e.domain = v.domain GROUP BY e.domain),
rows AS (
  SELECT c.source_id, c.source_name, c.url, CASE WHEN c.nsfw THEN 'nsfw' ELSE 'general' END AS section,
    CAST((SELECT count(*) FROM extracted e WHERE e.source_id = c.source_id) AS BIGINT) AS total_domains,
    CAST((SELECT count(*) FROM sole WHERE (c.nsfw AND s_all = c.source_id)
                                    OR (NOT c.nsfw AND s_general = c.source_id)) AS BIGINT) AS unique_contribution
  FROM catalog c)
SELECT section, CAST(row_number() OVER (PARTITION BY section ORDER BY unique_contribution DESC, source_id) AS INT) AS rank,
       source_name, url, total_domains, unique_contribution
FROM rows""")


def compile_ctes_as_of(as_of: str) -> str:
    """The compile CTEs with each feed's body taken as of a past instant (UTC text)."""
    return COMPILE_CTES_SQL.replace(
        "FROM feed_fetches WHERE error IS NULL)",
        f"FROM feed_fetches WHERE error IS NULL AND fetched_at <= TIMESTAMPTZ '{as_of}+00:00')",
    )


REPLAY_COMPILE_SQL = "WITH " + compile_ctes_as_of("2026-03-01 00:00:00") + "SELECT tier, domain FROM tiers"

TIER_DIFF_SQL = (
    "WITH a AS (WITH " + compile_ctes_as_of("2026-02-01 00:00:00") + "SELECT tier, domain FROM tiers), "
    "b AS (WITH " + compile_ctes_as_of("2026-03-01 00:00:00") + "SELECT tier, domain FROM tiers) "
    "SELECT tier, domain, 'added' AS change FROM (SELECT * FROM b EXCEPT SELECT * FROM a) "
    "UNION ALL SELECT tier, domain, 'removed' FROM (SELECT * FROM a EXCEPT SELECT * FROM b)"
)

# Survivor sets per catalog feed with a latest body: (source_name, domain).
_FEED_SETS = """
, feed_sets AS (SELECT DISTINCT e.source_name, e.source_id, e.is_general, e.domain
                FROM extracted e JOIN survivors s ON e.domain = s.domain),
sizes AS (SELECT source_name, count(*) AS n FROM feed_sets GROUP BY source_name),
pairs AS (
  SELECT a.source_name AS source_a, b.source_name AS source_b, count(*) AS shared
  FROM feed_sets a JOIN feed_sets b ON a.domain = b.domain AND encode(a.source_name) < encode(b.source_name)
  GROUP BY 1, 2)"""

SOURCE_OVERLAP_PAIRS_SQL = _with(_FEED_SETS + """
SELECT p.source_a, p.source_b, CAST(p.shared AS BIGINT) AS shared,
       p.shared / (sa.n + sb.n - p.shared) AS jaccard
FROM pairs p JOIN sizes sa ON sa.source_name = p.source_a JOIN sizes sb ON sb.source_name = p.source_b""")

HOSTS_HEADER_SQL = _with("""
, totals AS (SELECT c.source_id, count(e.domain) AS total FROM catalog c LEFT JOIN extracted e ON e.source_id = c.source_id
             GROUP BY c.source_id),
sizes AS (SELECT (SELECT count(*) FROM listing) AS all_count,
                 (SELECT count(*) FROM listing WHERE k_general > 0) AS general_count),
files AS (SELECT 'hosts' AS file, c.* FROM catalog c WHERE NOT c.nsfw
          UNION ALL SELECT 'hosts_nsfw' AS file, c.* FROM catalog c)
SELECT f.file, CAST(row_number() OVER (PARTITION BY f.file ORDER BY f.source_id) AS INT) AS position,
       f.source_name, f.nsfw AS is_nsfw, CAST(t.total AS BIGINT) AS total_domains, f.url,
       CAST(CASE WHEN f.file = 'hosts' THEN s.general_count ELSE s.all_count END AS BIGINT) AS tier_count
FROM files f JOIN totals t ON t.source_id = f.source_id, sizes s""")

INVALID_DOMAIN_REPORT_SQL = _with("""
SELECT source_name, lower(name) AS name, CAST(count(*) AS BIGINT) AS n FROM named
WHERE name IS NOT NULL AND name <> '' AND NOT (contains(name, '.') AND length(name) <= 253)
GROUP BY 1, 2""")
