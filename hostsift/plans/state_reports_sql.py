"""Reference SQL (DuckDB dialect) for the fetch, snapshot and state reports, used in tests.

Bodies are hashed here by aggregating the lines into one string per fetch, a formulation
independent of the streaming hasher the Spark jobs use.  Session time zone must be UTC.
"""

from __future__ import annotations

_CATALOG = """
catalog AS (
  SELECT name AS source_name, CAST(source_id AS BIGINT) AS source_id, url,
         coalesce(nsfw, false) AS nsfw, coalesce(preserve, false) AS preserve
  FROM (SELECT *, row_number() OVER (PARTITION BY name ORDER BY source_id DESC) AS rn FROM feed_sources)
  WHERE rn = 1)"""

_RECORDS = """
records AS (SELECT DISTINCT * FROM feed_fetches)"""

_PARSE_DATE = """CASE WHEN trim({c}) = '' THEN NULL
  ELSE TRY_CAST(CASE WHEN regexp_matches(trim({c}), '(?i)(z|[+-][0-9]{{2}}(:?[0-9]{{2}})?)$') THEN trim({c})
                     ELSE trim({c}) || '+00:00' END AS TIMESTAMPTZ) END"""

_STATE = f"""
state AS (
  SELECT source_name, url, content_hash,
         {_PARSE_DATE.format(c="last_fetch_date")} AS last_fetch_at,
         {_PARSE_DATE.format(c="last_changed_date")} AS last_changed_at,
         fetch_count, change_count
  FROM source_state)"""


def _hashed(as_of: str | None) -> str:
    cut = f"AND fetched_at <= TIMESTAMPTZ '{as_of}+00:00'" if as_of else ""
    return f"""
ok AS (SELECT DISTINCT fetch_id, source_name, url, fetched_at FROM feed_fetches WHERE error IS NULL {cut}),
bodies AS (
  SELECT fetch_id, sha256(string_agg(line, chr(10) ORDER BY line_no)) AS content_hash
  FROM feed_lines WHERE fetch_id IN (SELECT fetch_id FROM ok) GROUP BY fetch_id),
hashed AS (
  SELECT ok.*, coalesce(b.content_hash, sha256('')) AS content_hash FROM ok LEFT JOIN bodies b USING (fetch_id)),
changes AS (
  SELECT h.fetch_id, h.source_name, h.url, h.fetched_at, h.content_hash,
    CASE WHEN row_number() OVER w = 1 THEN s.content_hash ELSE lag(h.content_hash) OVER w END AS previous_hash
  FROM hashed h LEFT JOIN state s USING (source_name)
  WINDOW w AS (PARTITION BY h.source_name ORDER BY h.fetched_at, h.fetch_id))"""


def _merged(as_of: str | None) -> str:
    return f"""WITH {_STATE}, {_hashed(as_of)},
flagged AS (SELECT *, previous_hash IS NULL OR previous_hash <> content_hash AS changed FROM changes),
per AS (
  SELECT source_name, count(*) AS n, count(*) FILTER (WHERE changed) AS n_changed,
         arg_max(content_hash, (fetched_at, fetch_id)) AS last_hash, max(fetched_at) AS last_at,
         max(fetched_at) FILTER (WHERE changed) AS changed_at, arg_min(url, (fetched_at, fetch_id)) AS first_url
  FROM flagged GROUP BY source_name)
SELECT coalesce(s.source_name, p.source_name) AS source_name,
  CASE WHEN s.source_name IS NOT NULL THEN s.url ELSE p.first_url END AS url,
  CASE WHEN p.n IS NOT NULL THEN p.last_hash ELSE s.content_hash END AS content_hash,
  CASE WHEN p.n IS NOT NULL THEN p.last_at ELSE s.last_fetch_at END AS last_fetch_at,
  coalesce(p.changed_at, s.last_changed_at) AS last_changed_at,
  CAST(coalesce(s.fetch_count, 0) + coalesce(p.n, 0) AS BIGINT) AS fetch_count,
  CAST(coalesce(s.change_count, 0) + coalesce(p.n_changed, 0) AS BIGINT) AS change_count
FROM state s FULL OUTER JOIN per p ON s.source_name = p.source_name"""


DETECT_CHANGES_SQL = f"""WITH {_STATE}, {_hashed(None)}
SELECT fetch_id, source_name, fetched_at, content_hash, previous_hash,
       previous_hash IS NULL OR previous_hash <> content_hash AS changed
FROM changes"""

MERGE_SOURCE_STATE_SQL = _merged(None)

STATE_AS_OF_SQL = _merged("2026-02-15 00:00:00")

SOURCE_CHANGE_RATE_SQL = f"""WITH {_STATE}, {_hashed(None)}
SELECT source_name, CAST(count(*) AS BIGINT) AS fetches,
  CAST(count(*) FILTER (WHERE previous_hash IS NULL OR previous_hash <> content_hash) AS BIGINT) AS changes,
  count(*) FILTER (WHERE previous_hash IS NULL OR previous_hash <> content_hash) / count(*) AS change_rate,
  min(fetched_at) AS first_fetch_at, max(fetched_at) AS last_fetch_at
FROM changes GROUP BY source_name"""

INGEST_SNAPSHOTS_SQL = f"""WITH {_RECORDS},
bodies AS (
  SELECT fetch_id, sha256(string_agg(line, chr(10) ORDER BY line_no)) AS content_hash,
         count(*) AS line_count, strlen(string_agg(line, chr(10) ORDER BY line_no)) AS body_bytes
  FROM feed_lines GROUP BY fetch_id)
SELECT r.fetch_id, r.source_name, r.url, r.fetched_at, CAST(r.http_status AS INT) AS http_status, r.error,
  r.error IS NULL AS is_success,
  CASE WHEN r.error IS NULL THEN coalesce(b.content_hash, sha256('')) END AS content_hash,
  CASE WHEN r.error IS NULL THEN CAST(coalesce(b.line_count, 0) AS BIGINT) END AS line_count,
  CASE WHEN r.error IS NULL THEN CAST(coalesce(b.body_bytes, 0) AS BIGINT) END AS body_bytes
FROM records r LEFT JOIN bodies b USING (fetch_id)"""

LATEST_SNAPSHOTS_SQL = """
WITH latest AS (
  SELECT source_name, fetch_id, fetched_at, url FROM (
    SELECT *, row_number() OVER (PARTITION BY source_name ORDER BY fetched_at DESC, fetch_id DESC) AS rn
    FROM feed_fetches WHERE error IS NULL) WHERE rn = 1)
SELECT l.source_name, l.fetch_id, l.fetched_at, l.url,
  CAST((SELECT count(*) FROM feed_lines f WHERE f.fetch_id = l.fetch_id) AS BIGINT) AS line_count
FROM latest l"""

SNAPSHOT_COVERAGE_SQL = f"""WITH {_CATALOG}
SELECT c.source_name, max(f.fetched_at) IS NOT NULL AS is_available, max(f.fetched_at) AS fetched_at
FROM catalog c LEFT JOIN feed_fetches f ON f.source_name = c.source_name AND f.error IS NULL
GROUP BY c.source_name"""

PURGE_STALE_SOURCES_SQL = f"""WITH {_CATALOG}, {_STATE}
SELECT c.source_name, d AS days_unchanged, NOT c.preserve AND coalesce(d > 180, false) AS purged
FROM catalog c LEFT JOIN (
  SELECT source_name, CAST(floor(epoch_us(TIMESTAMPTZ '2026-04-06 01:00:00+00:00') / 86400000000.0
                                - epoch_us(last_changed_at) / 86400000000.0) AS BIGINT) AS d
  FROM state) s USING (source_name)"""

COMPILE_GATE_SQL = """
WITH instants AS (
  SELECT unnest(generate_series(TIMESTAMPTZ '2026-04-01 00:00:00+00:00', TIMESTAMPTZ '2026-04-14 23:00:00+00:00',
                                INTERVAL 1 HOUR)) AS instant),
lc AS (
  SELECT i.instant, (SELECT max(run_at) FROM compile_log WHERE compiled AND run_at <= i.instant) AS last_compile_at
  FROM instants i)
SELECT instant, last_compile_at,
  (epoch_us(instant) - epoch_us(last_compile_at)) / 3600000000.0 AS hours_since,
  last_compile_at IS NULL OR (epoch_us(instant) - epoch_us(last_compile_at)) / 3600000000.0 >= 168
  OR (dayofweek(instant) = 0 AND hour(instant) = 0) AS due
FROM lc"""

RUN_COUNTERS_SQL = """
SELECT mode, CAST(count(*) AS BIGINT) AS runs,
  CAST(count(*) FILTER (WHERE compiled) AS BIGINT) AS compiled,
  CAST(count(*) FILTER (WHERE NOT compiled) AS BIGINT) AS skipped,
  CAST(count(*) FILTER (WHERE compiled IS NULL) AS BIGINT) AS unknown,
  max(run_at) FILTER (WHERE compiled) AS last_compile_at
FROM compile_log GROUP BY mode"""

FETCH_FAILURE_REPORT_SQL = f"""WITH {_RECORDS},
last_ok AS (
  SELECT source_name, max((fetched_at, fetch_id)) AS k FROM records WHERE error IS NULL GROUP BY source_name)
SELECT r.source_name, CAST(count(*) AS BIGINT) AS attempts,
  CAST(count(*) FILTER (WHERE r.error IS NOT NULL) AS BIGINT) AS failures,
  count(*) FILTER (WHERE r.error IS NOT NULL) / count(*) AS failure_rate,
  arg_max(r.error, (r.fetched_at, r.fetch_id)) FILTER (WHERE r.error IS NOT NULL) AS last_error,
  CAST(count(*) FILTER (WHERE l.k IS NULL OR (r.fetched_at, r.fetch_id) > l.k) AS BIGINT) AS trailing_failures
FROM records r LEFT JOIN last_ok l USING (source_name) GROUP BY r.source_name"""

CATALOG_DUPLICATES_SQL = """
SELECT name, CAST(count(*) AS BIGINT) AS copies, CAST(max(source_id) AS BIGINT) AS winning_source_id,
  CAST(count(DISTINCT url) AS BIGINT) AS distinct_urls
FROM feed_sources GROUP BY name HAVING count(*) >= 2"""

CATALOG_FEED_HEALTH_SQL = f"""WITH {_CATALOG}
SELECT c.source_name, c.source_name IN (SELECT source_name FROM source_state) AS has_state,
  max(f.fetched_at) AS last_attempt_at, max(f.fetched_at) FILTER (WHERE f.error IS NULL) AS last_success_at,
  arg_max(f.error IS NULL, (f.fetched_at, f.fetch_id)) AS last_ok
FROM catalog c LEFT JOIN feed_fetches f ON f.source_name = c.source_name GROUP BY c.source_name"""

UNCATALOGUED_FETCHES_SQL = """
WITH names AS (SELECT source_name FROM feed_fetches UNION SELECT source_name FROM source_state)
SELECT n.source_name,
  CAST((SELECT count(DISTINCT fetch_id) FROM feed_fetches f WHERE f.source_name = n.source_name) AS BIGINT) AS fetches,
  n.source_name IN (SELECT source_name FROM source_state) AS in_state
FROM names n WHERE n.source_name NOT IN (SELECT name FROM feed_sources)"""

URL_MISMATCHES_SQL = f"""WITH {_CATALOG}, {_RECORDS}
SELECT r.fetch_id, r.source_name, r.url AS fetch_url, c.url AS catalog_url
FROM records r JOIN catalog c ON r.source_name = c.source_name WHERE r.url IS DISTINCT FROM c.url"""

STALE_SOURCE_CANDIDATES_SQL = f"""WITH {_CATALOG}, merged AS ({_merged(None)})
SELECT c.source_name, m.last_changed_at, d AS days_unchanged, NOT c.preserve AND coalesce(d > 180, false) AS would_purge
FROM catalog c LEFT JOIN (
  SELECT source_name, last_changed_at,
    CAST(floor((epoch_us(TIMESTAMPTZ '2026-07-01 00:00:00+00:00') - epoch_us(last_changed_at)) / 86400000000.0) AS BIGINT) AS d
  FROM merged) m USING (source_name)"""


def _sets_ctes() -> str:
    from hostsift.plans.reports_sql import WHITESPACE_CHARS, line_parse_ctes

    return f"""
ok AS (SELECT DISTINCT fetch_id, source_name, fetched_at FROM feed_fetches WHERE error IS NULL),
all_lines AS (
  SELECT CAST(NULL AS BIGINT) AS source_id, CAST(NULL AS BOOLEAN) AS is_general, fl.source_name, fl.fetch_id,
         fl.line_no, fl.line, trim(fl.line, '{WHITESPACE_CHARS}') AS s
  FROM feed_lines fl WHERE fl.fetch_id IN (SELECT fetch_id FROM ok)),
{line_parse_ctes("all_lines")}
sets AS (SELECT DISTINCT fetch_id, domain FROM extracted),
seq AS (SELECT *, lag(fetch_id) OVER (PARTITION BY source_name ORDER BY fetched_at, fetch_id) AS previous_fetch_id FROM ok)"""


SNAPSHOT_DIFFS_SQL = f"""WITH {_sets_ctes()},
cur AS (SELECT q.fetch_id, s.domain FROM seq q JOIN sets s ON s.fetch_id = q.fetch_id WHERE q.previous_fetch_id IS NOT NULL),
prv AS (SELECT q.fetch_id, s.domain FROM seq q JOIN sets s ON s.fetch_id = q.previous_fetch_id),
j AS (SELECT coalesce(c.fetch_id, p.fetch_id) AS fetch_id, c.domain IS NOT NULL AS in_c, p.domain IS NOT NULL AS in_p
      FROM cur c FULL OUTER JOIN prv p ON c.fetch_id = p.fetch_id AND c.domain = p.domain)
SELECT q.fetch_id, q.previous_fetch_id, q.source_name,
  CAST(count(*) FILTER (WHERE in_c AND NOT in_p) AS BIGINT) AS added,
  CAST(count(*) FILTER (WHERE in_p AND NOT in_c) AS BIGINT) AS removed,
  CAST(count(*) FILTER (WHERE in_c AND in_p) AS BIGINT) AS kept
FROM seq q LEFT JOIN j ON j.fetch_id = q.fetch_id
WHERE q.previous_fetch_id IS NOT NULL GROUP BY q.fetch_id, q.previous_fetch_id, q.source_name"""

DOMAIN_HISTORY_SQL = f"""WITH {_sets_ctes()},
latest AS (SELECT source_name, arg_max(fetch_id, (fetched_at, fetch_id)) AS latest_id FROM ok GROUP BY source_name)
SELECT q.source_name, s.domain, min(q.fetched_at) AS first_seen, max(q.fetched_at) AS last_seen,
  CAST(count(*) AS BIGINT) AS snapshots, bool_or(q.fetch_id = l.latest_id) AS in_latest
FROM sets s JOIN seq q ON q.fetch_id = s.fetch_id JOIN latest l ON l.source_name = q.source_name
GROUP BY q.source_name, s.domain"""

FEED_SHRINK_ALERTS_SQL = f"""WITH {_sets_ctes()},
sizes AS (SELECT fetch_id, count(*) AS n FROM sets GROUP BY fetch_id),
ranked AS (SELECT *, row_number() OVER (PARTITION BY source_name ORDER BY fetched_at DESC, fetch_id DESC) AS age
           FROM seq WHERE source_name IN (SELECT name FROM feed_sources))
SELECT r.source_name, r.fetch_id, CAST(coalesce(p.n, 0) AS BIGINT) AS previous_domains,
       CAST(coalesce(c.n, 0) AS BIGINT) AS latest_domains
FROM ranked r LEFT JOIN sizes c ON c.fetch_id = r.fetch_id LEFT JOIN sizes p ON p.fetch_id = r.previous_fetch_id
WHERE r.age = 1 AND r.previous_fetch_id IS NOT NULL AND coalesce(p.n, 0) > 0 AND coalesce(c.n, 0) < 0.5 * coalesce(p.n, 0)"""

FRESHNESS_LAPSES_SQL = f"""WITH {_CATALOG},
rec AS (
  SELECT DISTINCT fetch_id, source_name, fetched_at, error FROM feed_fetches
  WHERE fetched_at <= TIMESTAMPTZ '2026-04-06 01:00:00+00' AND source_name IN (SELECT source_name FROM catalog)),
ok AS (
  SELECT source_name, fetch_id, fetched_at,
    lead(fetched_at) OVER (PARTITION BY source_name ORDER BY fetched_at, fetch_id) AS nxt,
    lead(fetch_id) OVER (PARTITION BY source_name ORDER BY fetched_at, fetch_id) AS nxt_id
  FROM rec WHERE error IS NULL),
lapses AS (
  SELECT o.source_name, o.fetched_at AS last_success_at,
    o.fetched_at + INTERVAL 168 HOUR AS stale_from, o.nxt AS stale_until,
    (epoch_us(coalesce(o.nxt, TIMESTAMPTZ '2026-04-06 01:00:00+00')) - epoch_us(o.fetched_at + INTERVAL 168 HOUR))
      / 3600000000.0 AS stale_hours,
    CAST((SELECT count(*) FROM rec f WHERE f.source_name = o.source_name AND f.error IS NOT NULL
      AND (f.fetched_at, f.fetch_id) > (o.fetched_at, o.fetch_id)
      AND (o.nxt IS NULL OR (f.fetched_at, f.fetch_id) < (o.nxt, o.nxt_id))) AS BIGINT) AS failed_attempts,
    o.nxt IS NULL AS ongoing
  FROM ok o
  WHERE epoch_us(coalesce(o.nxt, TIMESTAMPTZ '2026-04-06 01:00:00+00')) - epoch_us(o.fetched_at) > 168 * 3600000000)
SELECT * FROM lapses
UNION ALL
SELECT c.source_name, NULL, NULL, NULL, NULL,
  CAST((SELECT count(*) FROM rec f WHERE f.source_name = c.source_name AND f.error IS NOT NULL) AS BIGINT), true
FROM catalog c WHERE c.source_name NOT IN (SELECT source_name FROM ok)"""

FEED_LEAD_TIME_SQL = f"""WITH {_CATALOG}, {_sets_ctes()},
listings AS (
  SELECT q.source_name, s.domain, min(q.fetched_at) AS first_seen
  FROM sets s JOIN ok q ON q.fetch_id = s.fetch_id
  WHERE q.source_name IN (SELECT source_name FROM catalog) GROUP BY q.source_name, s.domain),
d AS (SELECT domain, min(first_seen) AS t1, count(*) AS feeds FROM listings GROUP BY domain),
nf AS (SELECT l.domain, count(*) AS n_first FROM listings l JOIN d USING (domain) WHERE l.first_seen = d.t1 GROUP BY l.domain),
nx AS (SELECT l.domain, min(l.first_seen) AS t2 FROM listings l JOIN d USING (domain) WHERE l.first_seen > d.t1 GROUP BY l.domain),
marked AS (
  SELECT l.source_name, l.first_seen = d.t1 AND nf.n_first = 1 AS sole_first, l.first_seen = d.t1 AND nf.n_first > 1 AS tied,
         (epoch_us(nx.t2) - epoch_us(d.t1)) / 3600000000.0 AS lead
  FROM listings l JOIN d USING (domain) JOIN nf USING (domain) LEFT JOIN nx USING (domain) WHERE d.feeds >= 2)
SELECT c.source_name, CAST(count(m.source_name) AS BIGINT) AS shared_domains,
  CAST(count(*) FILTER (WHERE m.sole_first) AS BIGINT) AS first_listed,
  CAST(count(*) FILTER (WHERE m.tied) AS BIGINT) AS tied_first,
  avg(m.lead) FILTER (WHERE m.sole_first) AS avg_lead_hours
FROM catalog c LEFT JOIN marked m ON m.source_name = c.source_name GROUP BY c.source_name"""
