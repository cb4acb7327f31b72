"""What the reports return, as SQL (DuckDB dialect) over the results they build on.

Besides the stored tables, the statements read: ``data_rows`` (code, modifier and value text
of each release's rows), ``release_rows`` (unmodified rows with effective dates),
``comparable`` (of these, decimal values of releases that list no code twice),
``rebuilt`` and ``rebuilt_open`` (the histories rebuilt under both merge rules), ``links``,
``classified`` (release links), ``catalog``, ``landed`` and ``discovered`` (pending releases).
"""

LANDED_VS_PUBLISHED_SQL = """
SELECT l.release, l.file_name, (SELECT min(c.release) FROM catalog c WHERE lower(c.release) = lower(l.release)) AS case_match
FROM landed l WHERE l.release NOT IN (SELECT release FROM catalog)
"""

LINK_INVENTORY_SQL = """
SELECT p.page_id, p.url, p.html IS NOT NULL AS fetched,
       (SELECT count(*) FROM links l WHERE l.page_id = p.page_id) AS anchors,
       (SELECT count(*) FROM classified c WHERE c.page_id = p.page_id AND c.status = 'kept') AS release_links,
       (SELECT count(*) FROM classified c WHERE c.page_id = p.page_id AND c.status = 'rejected') AS rejected_links
FROM fee_pages p
"""

MISSING_ARCHIVES_SQL = """
SELECT release, CASE WHEN page_id IS NULL THEN 'no_page' WHEN archive_url IS NULL THEN 'no_zip_link' ELSE 'no_archive' END AS reason
FROM discovered
WHERE archive_url IS NULL
   OR NOT EXISTS (SELECT 1 FROM release_archives a WHERE split_part(a.path, '/', -1) = release || '.zip')
"""

RELEASE_ROW_COUNTS_SQL = """
SELECT release, count(*) AS data_rows, count(modifier) AS modifier_rows, count(*) - count(modifier) AS unmodified_rows,
       count(DISTINCT code) FILTER (WHERE modifier IS NULL) AS distinct_codes,
       count(*) FILTER (WHERE modifier IS NULL AND try_cast(raw_value AS DECIMAL(38, 6)) IS NULL) AS bad_values
FROM data_rows GROUP BY release
"""

MODIFIER_SUMMARY_SQL = "SELECT release, modifier, count(*) AS rows FROM data_rows GROUP BY release, modifier"

DUPLICATE_ARCHIVES_SQL = """
SELECT path, length, min(path) OVER same AS group_first, count(*) OVER same AS copies
FROM release_archives WINDOW same AS (PARTITION BY content)
QUALIFY count(*) OVER same > 1
"""

HISTORY_AS_OF_SQL = """
SELECT code, unit_value, start_date, end_date FROM rebuilt
WHERE yr = 2020 AND start_date <= TIMESTAMP '2020-08-15' AND coalesce(end_date > TIMESTAMP '2020-08-15', true)
"""

CODE_RVU_BY_YEAR_SQL = """
WITH priced AS (
  SELECT c.code, year(c.service_at) AS yr, c.quantity,
         (SELECT h.unit_value FROM rebuilt h
          WHERE h.code = c.code AND h.yr = year(c.service_at) AND h.start_date <= c.service_at
            AND (h.end_date IS NULL OR h.end_date > c.service_at)
          ORDER BY h.start_date DESC, h.unit_value DESC LIMIT 1) AS unit_value
  FROM charge_detail c
  WHERE c.code IS NOT NULL AND c.accounting_unit IN (SELECT au FROM accounting_units WHERE au IS NOT NULL)
)
SELECT code, yr, count(*) AS lines, sum(quantity) AS quantity, sum(unit_value * quantity) AS rvu,
       count(*) FILTER (WHERE unit_value IS NULL) AS unpriced_lines
FROM priced GROUP BY code, yr
"""

RELEASE_DIFF_SQL = """
WITH ordered AS (
  SELECT release, lag(release) OVER (ORDER BY day, release) AS previous
  FROM (SELECT DISTINCT release, effective_date AS day FROM comparable)
), pairs AS (
  SELECT o.release, o.previous, c.code,
         (SELECT unit_value FROM comparable x WHERE x.release = o.previous AND x.code = c.code) AS old_value,
         (SELECT unit_value FROM comparable x WHERE x.release = o.release AND x.code = c.code) AS new_value
  FROM ordered o JOIN (SELECT DISTINCT release, code FROM comparable) c ON c.release IN (o.release, o.previous)
  WHERE o.previous IS NOT NULL
)
SELECT DISTINCT release, previous, code,
       CASE WHEN old_value IS NULL THEN 'added' WHEN new_value IS NULL THEN 'dropped' ELSE 'changed' END AS change,
       old_value, new_value
FROM pairs WHERE old_value IS DISTINCT FROM new_value
"""

CODE_VERSION_COUNTS_SQL = """
SELECT o.yr, o.code, coalesce(a.n, 0) AS versions_any, coalesce(a.open, 0) AS open_any, o.n AS versions_open, o.open AS open_open
FROM (SELECT yr, code, count(*) AS n, count(*) - count(end_date) AS open FROM rebuilt_open GROUP BY ALL) o
LEFT JOIN (SELECT yr, code, count(*) AS n, count(*) - count(end_date) AS open FROM rebuilt GROUP BY ALL) a USING (yr, code)
"""

YEAR_OVER_YEAR_CHANGE_SQL = """
WITH firsts AS (
  SELECT code, year(effective_date) AS yr, arg_min(unit_value, (effective_date, release)) AS v FROM comparable GROUP BY ALL
)
SELECT n.code, n.yr, o.v AS old_value, n.v AS new_value, n.v - o.v AS change,
       CASE WHEN o.v <> 0 THEN CAST(n.v AS DOUBLE) / CAST(o.v AS DOUBLE) END AS ratio
FROM firsts n JOIN firsts o ON n.code = o.code AND n.yr = o.yr + 1
"""

CODE_LIFECYCLE_SQL = """
SELECT code, arg_min(release, (effective_date, release)) AS first_release, arg_max(release, (effective_date, release)) AS last_release,
       min(effective_date) AS first_date, max(effective_date) AS last_date, count(DISTINCT release) AS releases
FROM release_rows WHERE code IS NOT NULL GROUP BY code
"""

BILLED = """
WITH billed AS (
  SELECT code, count(*) AS lines FROM charge_detail JOIN accounting_units ON accounting_unit = au WHERE code IS NOT NULL GROUP BY code
)
"""

RELEASE_BILLED_COVERAGE_SQL = BILLED + """
SELECT release, count(DISTINCT b.code) AS listed, (SELECT count(*) FROM billed) - count(DISTINCT b.code) AS missing,
       (SELECT count(*) FROM billed) AS billed
FROM release_rows r LEFT JOIN billed b ON r.code = b.code GROUP BY release
"""

UNPRICED_BILLED_CODES_SQL = BILLED + """
SELECT code, lines FROM billed WHERE code NOT IN (SELECT code FROM release_rows WHERE code IS NOT NULL)
"""
