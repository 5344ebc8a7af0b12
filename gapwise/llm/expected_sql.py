"""Naive DuckDB reference SQL for validating the results of corpus queries."""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from gapwise.llm.queries import PATTERN_RULES, SITE_RULES

# Brute force: evaluate every rule against every page, without an index or the rules' regexes.
URL_VERDICTS_SQL = f"""
WITH rules AS (
    SELECT action, name, split_part(name, '/', 1) AS site, regexp_extract(name, '/.*') AS start,
        name[1] NOT IN ('*', '~') AS for_site
    FROM (VALUES {", ".join(map(str, SITE_RULES + PATTERN_RULES))}) listed(action, name)
), cut AS (
    SELECT row_number() OVER () AS number, page_id,
        regexp_extract(coalesce(url, ''), '://([^/?#]*)([^?#]*)', ['host', 'path']) AS piece
    FROM pages
), parsed AS (
    SELECT number, page_id, piece.path AS path,
        translate(piece.host, '{ascii_uppercase}', '{ascii_lowercase}') AS host
    FROM cut
)
SELECT page_id, host, path, CASE WHEN for_site THEN name END AS rule,
    coalesce(action, 'allow') AS verdict, CASE WHEN NOT for_site THEN name END AS pattern
FROM parsed LEFT JOIN rules ON path GLOB (start || '*') AND CASE site[1]
    WHEN '*' THEN true
    WHEN '~' THEN list_contains(regexp_extract_all(host, '[a-z0-9]+'), site[2:])
    ELSE ends_with('.' || host, '.' || site) END
QUALIFY row_number() OVER (
    PARTITION BY number ORDER BY for_site DESC, length(name) DESC, action DESC, name DESC
) = 1
"""
