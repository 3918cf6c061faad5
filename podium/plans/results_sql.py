r"""DuckDB SQL stating what the result-file reports return.

Each constant is one complete statement over the input tables registered as
views under their own names (result_files, result_rows, ...). They are
written independently of the Spark plans and serve as test oracles.
`FILES_CTE` and `CLEAN_CTE` are the shared first steps: the manifest with
round keys and current flags, and the cleaned lines.
"""

# Outer white space (tabs included) of a text value.
_TRIM = r"regexp_replace({}, '^\s+|\s+$', '', 'g')"


def trim_ws(expr: str) -> str:
    return _TRIM.format(expr)


FILES_CTE = rf"""
files AS (
  SELECT file_id, path, header, modified,
         {trim_ws("string_split(path, '/')[1]")} AS case_name,
         TRY_CAST(NULLIF(regexp_extract(string_split(path, '/')[2], 'Heat (\d+)', 1), '') AS INTEGER) AS heat,
         string_split(path, '/')[-1] AS file_name,
         COALESCE(TRY_CAST(NULLIF(regexp_extract(string_split(path, '/')[-1],
                  '(?i)(?:SH|Sub |_s)(\d+)', 1), '') AS INTEGER), 1) AS sub_heat,
         first_value(file_id) OVER (PARTITION BY path ORDER BY modified DESC, file_id DESC) AS newest,
         list_transform(header, lambda h: lower({trim_ws("h")})) AS norm_header
  FROM result_files
)"""

CLEAN_CTE = FILES_CTE + rf""",
current_lines AS (
  SELECT r.row_id, r.file_id, r.source_row, f.path, f.header, f.norm_header, f.case_name, f.heat, f.sub_heat,
         r.trader_id AS raw_trader_id,
         NULLIF(upper(regexp_replace({trim_ws("regexp_replace(r.trader_id, '[\\x{200B}-\\x{200D}\\x{FEFF}]', '', 'g')")},
                                     '\s*-\s*', '-', 'g')), '') AS trader_id,
         r.first_name, r.last_name, r.nlv AS nlv_text,
         COALESCE(TRY_CAST({trim_ws("r.nlv")} AS DECIMAL(28,10)), 0) AS nlv_strict,
         COALESCE(TRY_CAST(regexp_replace(regexp_replace(r.nlv, '[\s$,]', '', 'g'), '^\((.*)\)$', '-\1')
                  AS DECIMAL(28,10)), 0) AS nlv_lenient,
         list_has_all(f.header, ['TraderID', 'FirstName', 'LastName', 'NLV']) AS exact_header
  FROM result_rows r JOIN files f ON r.file_id = f.file_id AND f.file_id = f.newest
),
clean AS (
  SELECT *, CASE WHEN split_part(trader_id, '-', 1) = '' THEN 'TRADERS'
                 ELSE split_part(trader_id, '-', 1) END AS team
  FROM current_lines WHERE trader_id IS NOT NULL
)"""

RESULT_MANIFEST = "WITH " + FILES_CTE + """
SELECT file_id, path, case_name, heat, sub_heat, file_name, modified,
       file_id = newest AS current,
       CASE WHEN file_id <> newest THEN newest END AS superseded_by
FROM files"""

CLEAN_RESULTS = "WITH " + CLEAN_CTE + """
SELECT row_id, file_id, case_name, heat, sub_heat, raw_trader_id, trader_id, team, first_name, last_name,
       nlv_strict, nlv_lenient, exact_header
FROM clean"""

INGEST_REPORT = "WITH " + FILES_CTE + rf""",
per_file AS (
  SELECT file_id, count(*) AS lines,
         count(*) FILTER (WHERE trader_id IS NULL OR
                          regexp_replace(regexp_replace(trader_id, '[\x{{200B}}-\x{{200D}}\x{{FEFF}}]', '', 'g'),
                                         '\s+', '', 'g') = '') AS lines_without_id,
         count(*) FILTER (WHERE nlv IS NOT NULL AND {trim_ws("nlv")} <> ''
                          AND TRY_CAST({trim_ws("nlv")} AS DECIMAL(28,10)) IS NULL) AS unreadable_money
  FROM result_rows GROUP BY file_id
),
labelled AS (
  SELECT f.*, list_has_all(header, ['TraderID', 'FirstName', 'LastName', 'NLV']) AS exact,
         list_filter(['TraderID', 'FirstName', 'LastName', 'NLV'], lambda h: NOT list_contains(header, h)) AS missing
  FROM files f
)
SELECT l.file_id, l.path,
       CASE WHEN l.file_id <> l.newest THEN 'superseded' WHEN l.exact THEN 'loaded' ELSE 'skipped_header' END AS status,
       CASE WHEN l.file_id <> l.newest THEN 'replaced by later upload ' || CAST(l.newest AS VARCHAR)
            WHEN l.exact THEN NULL
            ELSE 'header lacks ' || array_to_string(l.missing, ', ') END AS reason,
       COALESCE(p.lines, 0) AS lines, COALESCE(p.lines_without_id, 0) AS lines_without_id,
       COALESCE(p.unreadable_money, 0) AS unreadable_money
FROM labelled l LEFT JOIN per_file p USING (file_id)"""

_HEADER_CELLS = """
cells AS (
  SELECT file_id, h, i, lower(""" + trim_ws("h") + """) AS nh
  FROM (SELECT file_id, unnest(header) AS h, generate_subscripts(header, 1) AS i FROM result_files)
)"""

HEADER_MAPPING = "WITH " + _HEADER_CELLS + """,
id_pick AS (
  SELECT file_id, arg_min(h, [p, i]) AS id_header FROM (
    SELECT c.file_id, c.h, c.i, a.p FROM cells c
    JOIN (VALUES ('traderid', 1), ('trader id', 2), ('trader_id', 3), ('id', 4), ('teamid', 5), ('team id', 6),
                 ('team_id', 7)) a(alias, p) ON c.nh = a.alias
  ) GROUP BY file_id
),
value_pick AS (
  SELECT file_id, arg_min(h, [tier, CASE WHEN tier = 0 THEN 0 ELSE length(h) END, i]) AS value_header FROM (
    SELECT file_id, h, i, CASE WHEN nh = 'nlv' THEN 0 WHEN contains(nh, 'nlv') THEN 1 ELSE 2 END AS tier
    FROM cells
    WHERE contains(nh, 'nlv') OR contains(nh, 'pnl') OR contains(nh, 'p&l') OR contains(nh, 'p&nl')
  ) GROUP BY file_id
),
modes AS (
  SELECT file_id,
         CASE WHEN bool_or(nh IN ('firstname', 'first name', 'first_name'))
                   AND bool_or(nh IN ('lastname', 'last name', 'last_name', 'surname')) THEN 'split'
              WHEN bool_or(nh IN ('tradername', 'trader name', 'name', 'fullname', 'full name')) THEN 'full'
              ELSE 'none' END AS name_mode
  FROM cells GROUP BY file_id
)
SELECT f.file_id, COALESCE(i.id_header, f.header[1]) AS id_header, v.value_header,
       COALESCE(m.name_mode, 'none') AS name_mode
FROM result_files f LEFT JOIN id_pick i USING (file_id) LEFT JOIN value_pick v USING (file_id)
LEFT JOIN modes m USING (file_id)"""

# Name resolution per line, shared by the name reports.
NAMES_CTE = "WITH " + _HEADER_CELLS + """,
modes AS (
  SELECT file_id,
         CASE WHEN bool_or(nh IN ('firstname', 'first name', 'first_name'))
                   AND bool_or(nh IN ('lastname', 'last name', 'last_name', 'surname')) THEN 'split'
              WHEN bool_or(nh IN ('tradername', 'trader name', 'name', 'fullname', 'full name')) THEN 'full'
              ELSE 'none' END AS name_mode
  FROM cells GROUP BY file_id
),
resolved AS (
  SELECT r.row_id,
         CASE WHEN m.name_mode = 'full' THEN regexp_split_to_array(""" + trim_ws("r.first_name") + """, '\\s+')[1]
              ELSE """ + trim_ws("r.first_name") + """ END AS f,
         CASE WHEN m.name_mode = 'full' THEN regexp_split_to_array(""" + trim_ws("r.first_name") + """, '\\s+')[-1]
              ELSE """ + trim_ws("r.last_name") + """ END AS l
  FROM result_rows r LEFT JOIN modes m USING (file_id)
),
names AS (
  SELECT row_id,
         CASE WHEN f IS NULL OR """ + trim_ws("f") + """ = '' THEN 'Unknown' ELSE f END AS first_name,
         CASE WHEN l IS NULL OR """ + trim_ws("l") + """ = '' THEN 'Unknown' ELSE l END AS last_name
  FROM resolved
)"""

TRADER_NAMES = NAMES_CTE + """
SELECT row_id, first_name, last_name FROM names"""

UNREADABLE_MONEY = f"""
SELECT row_id, file_id, nlv,
       TRY_CAST(regexp_replace(regexp_replace(nlv, '[\\s$,]', '', 'g'), '^\\((.*)\\)$', '-\\1') AS DECIMAL(28,10))
         AS lenient
FROM result_rows
WHERE nlv IS NOT NULL AND {trim_ws("nlv")} <> '' AND TRY_CAST({trim_ws("nlv")} AS DECIMAL(28,10)) IS NULL"""

TRADER_ID_FORMS = rf"""
WITH ids AS (SELECT DISTINCT trader_id FROM result_rows WHERE trader_id IS NOT NULL),
forms AS (
  SELECT trader_id,
         upper(regexp_replace({trim_ws("regexp_replace(trader_id, '[\\x{200B}-\\x{200D}\\x{FEFF}]', '', 'g')")},
                              '\s*-\s*', '-', 'g')) AS canonical
  FROM ids
)
SELECT trader_id, canonical,
       CASE WHEN split_part(canonical, '-', 1) = '' THEN 'TRADERS' ELSE split_part(canonical, '-', 1) END
         AS team_canonical,
       split_part(trader_id, '-', 1) AS team_prefix,
       CASE WHEN contains(trader_id, '-') THEN regexp_extract(trader_id, '(?s)^(.*)-[^-]*$', 1)
            ELSE trader_id END AS split_team,
       CASE WHEN contains(trader_id, '-') THEN string_split(trader_id, '-')[-1] ELSE 'Unknown' END AS split_role
FROM forms"""

FOLDER_LABELS = r"""
WITH folders AS (
  SELECT DISTINCT string_split(path, '/')[1] AS case_folder, string_split(path, '/')[2] AS heat_folder
  FROM result_files
)
SELECT case_folder, heat_folder,
       CASE WHEN contains(lower(case_folder), 'arb') THEN 'Stats Arb'
            WHEN contains(lower(case_folder), 'etf') THEN 'ETF Arb' ELSE 'Unknown' END AS team_rule,
       CASE WHEN contains(lower(case_folder), 'lt3') THEN 'LT3'
            WHEN contains(lower(case_folder), 'algo2') THEN 'Algo2' ELSE 'Unknown' END AS trader_rule,
       CASE WHEN contains(lower(case_folder), 'arb') AND contains(lower(case_folder), 'etf') THEN 'ETF Arb'
            WHEN contains(lower(case_folder), 'arb') THEN 'Stats Arb' ELSE case_folder END AS penalty_rule,
       TRY_CAST(COALESCE(NULLIF(regexp_extract(heat_folder, '(?i)heat[\s_-]*(\d+)', 1), ''),
                         NULLIF(regexp_extract(heat_folder, '(\d+)\D*$', 1), '')) AS INTEGER) AS heat_number
FROM folders"""

ROUND_LABELS = "WITH " + FILES_CTE + r"""
SELECT DISTINCT case_name, heat, sub_heat,
       'Heat ' || CAST(heat AS VARCHAR) AS heat_label,
       'H' || CAST(heat AS VARCHAR) || 'S' || CAST(sub_heat AS VARCHAR) AS subheat_label,
       CASE WHEN regexp_replace(case_name, '[^A-Za-z0-9]', '', 'g') = '' THEN 'UnknownCase'
            ELSE regexp_replace(case_name, '[^A-Za-z0-9]', '', 'g') END AS case_slug
FROM files"""

# The weight of a case: first rule by priority whose pattern, as written,
# is a case-insensitive substring of the case name; else 25.
CASE_WEIGHT_ASSIGNMENT = "WITH " + FILES_CTE + """,
cases AS (SELECT DISTINCT case_name FROM files),
matches AS (
  SELECT c.case_name, arg_min(w.pattern, w.priority) AS matched_pattern, arg_min(w.weight, w.priority) AS weight
  FROM cases c JOIN case_weights w ON contains(lower(c.case_name), lower(w.pattern))
  GROUP BY c.case_name
)
SELECT c.case_name, m.matched_pattern, COALESCE(m.weight, 25) AS weight
FROM cases c LEFT JOIN matches m USING (case_name)"""

DUPLICATE_TRADER_LINES = "WITH " + CLEAN_CTE + """
SELECT file_id, trader_id, count(*) AS lines, count(DISTINCT nlv_strict) AS distinct_values,
       sum(nlv_strict) AS total
FROM clean GROUP BY file_id, trader_id HAVING count(*) >= 2"""

FIELD_SUMMARY = "WITH " + CLEAN_CTE + """
SELECT case_name, count(*) AS lines, count(DISTINCT file_id) AS files, count(DISTINCT team) AS teams,
       count(DISTINCT trader_id) AS traders, count(DISTINCT heat) AS heats,
       count(*) FILTER (WHERE nlv_strict = 0) AS zero_lines
FROM clean GROUP BY case_name
UNION ALL
SELECT NULL, count(*), count(DISTINCT file_id), count(DISTINCT team), count(DISTINCT trader_id),
       count(DISTINCT (case_name, heat)), count(*) FILTER (WHERE nlv_strict = 0)
FROM clean"""

CASE_ROSTERS = "WITH " + CLEAN_CTE + """,
in_case AS (SELECT case_name, count(DISTINCT heat) AS heats_in_case FROM clean GROUP BY case_name),
played AS (SELECT case_name, team, count(DISTINCT heat) AS heats_played FROM clean GROUP BY case_name, team)
SELECT p.case_name, p.team, i.heats_in_case, p.heats_played, i.heats_in_case - p.heats_played AS heats_missed
FROM played p JOIN in_case i USING (case_name)"""

NAME_CONFLICTS = NAMES_CTE + ", " + CLEAN_CTE + """
SELECT c.trader_id, count(DISTINCT (n.first_name, n.last_name)) AS spellings, count(*) AS lines
FROM clean c JOIN names n USING (row_id)
GROUP BY c.trader_id HAVING count(DISTINCT (n.first_name, n.last_name)) >= 2"""

TEAM_ROSTERS = "WITH " + CLEAN_CTE + """
SELECT team, count(DISTINCT trader_id) AS members,
       COALESCE(list_sort(list_distinct(list(substr(trader_id, strpos(trader_id, '-') + 1))
                                         FILTER (WHERE contains(trader_id, '-')))), []) AS roles,
       count(DISTINCT case_name) AS cases, count(*) AS lines
FROM clean GROUP BY team"""


# Lines of every upload, replaced ones too, that have a trader id.
IDENTIFIED_LINES = rf"""
SELECT *, CASE WHEN split_part(trader_id, '-', 1) = '' THEN 'TRADERS' ELSE split_part(trader_id, '-', 1) END AS team
FROM (
  SELECT file_id, row_id,
         NULLIF(upper(regexp_replace({trim_ws("regexp_replace(trader_id, '[\\x{200B}-\\x{200D}\\x{FEFF}]', '', 'g')")},
                                     '\s*-\s*', '-', 'g')), '') AS trader_id,
         COALESCE(TRY_CAST({trim_ws("nlv")} AS DECIMAL(28,10)), 0) AS nlv_strict,
         COALESCE(TRY_CAST(regexp_replace(regexp_replace(nlv, '[\s$,]', '', 'g'), '^\((.*)\)$', '-\1')
                  AS DECIMAL(28,10)), 0) AS nlv_lenient
  FROM result_rows
) WHERE trader_id IS NOT NULL"""

REUPLOAD_CHANGES = """
WITH uploads AS (
  SELECT file_id, path, lag(file_id) OVER (PARTITION BY path ORDER BY modified, file_id) AS previous_file_id FROM result_files
),
sums AS (SELECT file_id, trader_id, CAST(sum(nlv_lenient) AS DECIMAL(38,10)) AS nlv FROM (""" + IDENTIFIED_LINES + """) GROUP BY 1, 2),
new_sums AS (SELECT u.*, s.trader_id, s.nlv FROM uploads u JOIN sums s USING (file_id) WHERE u.previous_file_id IS NOT NULL),
old_sums AS (SELECT u.*, s.trader_id, s.nlv FROM uploads u JOIN sums s ON s.file_id = u.previous_file_id)
SELECT COALESCE(n.file_id, o.file_id) AS file_id, COALESCE(n.previous_file_id, o.previous_file_id) AS previous_file_id,
       COALESCE(n.path, o.path) AS path, COALESCE(n.trader_id, o.trader_id) AS trader_id, o.nlv AS old_nlv, n.nlv AS new_nlv,
       CASE WHEN o.nlv IS NULL THEN 'added' WHEN n.nlv IS NULL THEN 'removed' ELSE 'changed' END AS change
FROM new_sums n FULL JOIN old_sums o ON o.file_id = n.file_id AND o.trader_id = n.trader_id
WHERE n.nlv IS DISTINCT FROM o.nlv"""
