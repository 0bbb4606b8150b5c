"""Reference SQL (DuckDB dialect) for observation files and catalog drafts, used in tests."""

from __future__ import annotations

from hostsift.plans.reports_sql import READ_ALLOWLIST_SQL

_FIELDS = """
f AS (SELECT file_id, line_no, string_split(line, chr(9)) AS p FROM observation_files),
g AS (SELECT file_id, line_no, p, len(p) = 3 AS ok, trim(p[2], ' ') AS idt FROM f),
bad AS (SELECT DISTINCT file_id FROM g WHERE ok AND NOT regexp_matches(idt, '^[+-]?[0-9]+$')),
imported AS (
  SELECT file_id, line_no, p[1] AS domain, TRY_CAST(idt AS BIGINT) AS source_id, p[3] = '1' AS is_general
  FROM g WHERE ok AND file_id NOT IN (SELECT file_id FROM bad))"""

IMPORT_OBSERVATIONS_SQL = f"WITH {_FIELDS} SELECT * FROM imported"

OBSERVATION_FILE_ERRORS_SQL = f"""WITH {_FIELDS}
SELECT file_id, CAST(count(*) AS BIGINT) AS lines, CAST(count(*) FILTER (WHERE NOT ok) AS BIGINT) AS dropped,
  file_id IN (SELECT file_id FROM bad) AS rejected,
  CAST(count(*) FILTER (WHERE ok AND p[3] NOT IN ('1', '0')) AS BIGINT) AS bad_flags
FROM g GROUP BY file_id"""

_RULES_CTE = READ_ALLOWLIST_SQL[len("WITH "):READ_ALLOWLIST_SQL.index("SELECT rule_domain, is_wildcard FROM rules")]

COMPILE_FROM_OBSERVATIONS_SQL = f"""WITH {_FIELDS}, {_RULES_CTE.rstrip().rstrip(',')},
o AS (SELECT domain, source_id, is_general FROM imported WHERE domain <> ''),
d AS (SELECT DISTINCT domain FROM o),
surv AS (SELECT domain FROM d WHERE NOT EXISTS (
  SELECT 1 FROM rules r WHERE (NOT r.is_wildcard AND r.rule_domain = d.domain)
     OR (r.is_wildcard AND (d.domain = r.rule_domain OR ends_with(d.domain, '.' || r.rule_domain))))),
sole AS (
  SELECT o.domain,
    CASE WHEN count(DISTINCT source_id) = 1 THEN min(source_id) END AS s_all,
    CASE WHEN count(DISTINCT source_id) FILTER (WHERE is_general) = 1 THEN min(source_id) FILTER (WHERE is_general) END AS s_gen
  FROM o JOIN surv USING (domain) GROUP BY o.domain)
SELECT t.source_id, CAST(t.total AS BIGINT) AS total,
  CAST((SELECT count(*) FROM sole WHERE s_all = t.source_id) AS BIGINT) AS unique_all,
  CAST((SELECT count(*) FROM sole WHERE s_gen = t.source_id) AS BIGINT) AS unique_general
FROM (SELECT source_id, count(*) AS total FROM o GROUP BY source_id) t"""

READ_CATALOG_DRAFTS_SQL = """
WITH d AS (
  SELECT draft_id, body, v, CASE WHEN v THEN json_type(body) END AS jt
  FROM (SELECT draft_id, body, json_valid(body) AND body <> '' AS v FROM catalog_drafts)),
e AS (
  SELECT draft_id, unnest(CASE WHEN jt = 'ARRAY' THEN json_extract(body, '$[*]') ELSE [] END) AS e FROM d),
bad_entries AS (
  SELECT DISTINCT draft_id FROM e
  WHERE json_type(e) <> 'OBJECT' OR NOT json_exists(e, '$.name') OR NOT json_exists(e, '$.url')
     OR (json_exists(e, '$.nsfw') AND json_type(e, '$.nsfw') <> 'BOOLEAN'))
SELECT draft_id,
  coalesce(jt = 'ARRAY', false) AND draft_id NOT IN (SELECT draft_id FROM bad_entries) AS is_valid,
  CASE WHEN jt = 'ARRAY' AND draft_id NOT IN (SELECT draft_id FROM bad_entries)
       THEN CAST(json_array_length(CASE WHEN jt = 'ARRAY' THEN body END) AS INT) END AS entry_count
FROM d"""
