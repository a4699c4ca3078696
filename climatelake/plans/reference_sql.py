"""Reference SQL (DuckDB dialect) that states what several jobs return.

Each statement runs over the input tables registered as views of the same names
(``survey_messages``, ``svi_tracts``, ...). The test suite runs them in DuckDB and
compares the rows with the Spark jobs. They follow the jobs' definitions, not their
code: JSON fields are read with DuckDB's JSON functions and typed with its casts.
"""

from __future__ import annotations


def _text_field(path: str) -> str:
    """A JSON field read as text: strings as given, other values as JSON text."""
    return (f"CASE json_type(j, '{path}') WHEN 'VARCHAR' THEN json_extract_string(j, '{path}') "
            f"WHEN 'NULL' THEN NULL ELSE json_extract(j, '{path}')::VARCHAR END")


def _int_field(path: str, sql_type: str = "INTEGER") -> str:
    return (f"CASE WHEN json_type(j, '{path}') IN ('BIGINT', 'UBIGINT') "
            f"THEN TRY_CAST(json_extract(j, '{path}') AS {sql_type}) END")


def _double_field(path: str) -> str:
    return (f"CASE WHEN json_type(j, '{path}') IN ('BIGINT', 'UBIGINT', 'DOUBLE') "
            f"THEN json_extract(j, '{path}')::DOUBLE "
            f"WHEN json_type(j, '{path}') = 'VARCHAR' AND json_extract_string(j, '{path}') = 'NaN' "
            f"THEN 'NaN'::DOUBLE END")


def _rate(text: str) -> str:
    stripped = f"regexp_replace({text}, '^\\s+|\\s+$', '', 'g')"
    return (f"CASE WHEN regexp_matches({stripped}, '^[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)([eE][+-]?[0-9]+)?$') "
            f"THEN TRY_CAST({stripped} AS DOUBLE) WHEN {stripped} = 'NaN' THEN 'NaN'::DOUBLE END")


def _mean(x: str) -> str:
    """Order-independent mean: exact decimal sum, one double division; NaN wins."""
    return (f"CASE WHEN bool_or(isnan({x})) THEN 'NaN'::DOUBLE "
            f"ELSE CAST(sum(CAST(CASE WHEN NOT isnan({x}) THEN {x} END AS DECIMAL(38,12))) AS DOUBLE)"
            f" / NULLIF(count(CASE WHEN NOT isnan({x}) THEN {x} END), 0) END")


def _district(code: str) -> str:
    return (f"CASE WHEN regexp_matches(substr({code}, 1, 2), '^[0-9]{{2}}$') "
            f"THEN CAST(substr({code}, 1, 2) AS INTEGER) END")


def _borough(code: str) -> str:
    return (f"CASE substr({code}, 3, 1) WHEN 'M' THEN 'Manhattan' WHEN 'X' THEN 'Bronx' "
            f"WHEN 'K' THEN 'Brooklyn' WHEN 'Q' THEN 'Queens' WHEN 'R' THEN 'Staten Island' END")


# Tract vulnerability rows: code padded to 11, -999 masked, overall bucket.
TRACT_VULNERABILITY_CTE = """
tracts AS (
  SELECT CASE WHEN length(FIPS) < 11 THEN lpad(FIPS, 11, '0') ELSE FIPS END AS tract_fips,
         CASE WHEN RPL_THEMES = -999 THEN NULL ELSE RPL_THEMES END AS svi_overall_score,
         CASE WHEN RPL_THEME1 = -999 THEN NULL ELSE RPL_THEME1 END AS rpl_theme1,
         CASE WHEN RPL_THEME2 = -999 THEN NULL ELSE RPL_THEME2 END AS rpl_theme2,
         CASE WHEN RPL_THEME3 = -999 THEN NULL ELSE RPL_THEME3 END AS rpl_theme3,
         CASE WHEN RPL_THEME4 = -999 THEN NULL ELSE RPL_THEME4 END AS rpl_theme4
  FROM svi_tracts
), tract_vulnerability AS (
  SELECT tract_fips, svi_overall_score,
         CASE WHEN svi_overall_score IS NULL THEN 'Unknown' WHEN svi_overall_score < 0.33 THEN 'Low'
              WHEN svi_overall_score < 0.66 THEN 'Moderate' ELSE 'High' END AS svi_overall_bucket,
         rpl_theme1, rpl_theme2, rpl_theme3, rpl_theme4
  FROM tracts
)"""

TRACT_VULNERABILITY_SQL = f"WITH {TRACT_VULNERABILITY_CTE} SELECT * FROM tract_vulnerability"

BUCKET_DISTRIBUTION_SQL = f"""WITH {TRACT_VULNERABILITY_CTE}
SELECT svi_overall_bucket, count(DISTINCT tract_fips) AS tract_count
FROM tract_vulnerability GROUP BY svi_overall_bucket"""

AREA_VULNERABILITY_DISTRICT_SQL = f"""WITH {TRACT_VULNERABILITY_CTE}
SELECT d.district_number, count(*) AS tract_count, {_mean("t.svi_overall_score")} AS avg_svi_overall_score
FROM tract_vulnerability t JOIN tract_districts d ON t.tract_fips = d.tract_fips
GROUP BY d.district_number"""

AREA_VULNERABILITY_BOROUGH_SQL = f"""WITH {TRACT_VULNERABILITY_CTE}
SELECT d.borough, count(*) AS tract_count, {_mean("t.svi_overall_score")} AS avg_svi_overall_score
FROM tract_vulnerability t JOIN tract_districts d ON t.tract_fips = d.tract_fips
GROUP BY d.borough"""

TRACT_PREVIEW_SQL = f"""WITH {TRACT_VULNERABILITY_CTE}
SELECT * FROM tract_vulnerability
ORDER BY tract_fips, svi_overall_score NULLS FIRST, svi_overall_bucket NULLS FIRST,
         rpl_theme1 NULLS FIRST, rpl_theme2 NULLS FIRST, rpl_theme3 NULLS FIRST,
         rpl_theme4 NULLS FIRST
LIMIT 5"""

# Parsed yearly-score records and the latest one per (dbn, year).
YEARLY_SCORES_CTE = f"""
score_records AS (
  SELECT "partition" AS p, "offset" AS o, "timestamp" AS ts,
         CASE WHEN json_valid(TRY(decode(value))) AND json_type(TRY(decode(value))) = 'OBJECT'
              THEN TRY(decode(value)) END AS j
  FROM survey_messages WHERE topic = 'climate-scores'
), scores AS (
  SELECT p, o, ts, {_text_field('$.dbn')} AS dbn, {_text_field('$.school_name')} AS school_name,
         {_int_field('$.year')} AS year, {_double_field('$.climate_score')} AS climate_score,
         {_text_field('$.borough')} AS borough, {_text_field('$.tract_fips')} AS tract_fips
  FROM score_records
), yearly_scores AS (
  SELECT dbn, school_name, year, climate_score, borough, tract_fips FROM scores
  WHERE dbn IS NOT NULL AND year IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY dbn, year ORDER BY ts DESC, p DESC, o DESC,
      school_name DESC NULLS LAST, climate_score DESC NULLS LAST, borough DESC NULLS LAST,
      tract_fips DESC NULLS LAST) = 1
)"""

YEARLY_SCORES_LATEST_SQL = f"WITH {YEARLY_SCORES_CTE} SELECT * FROM yearly_scores"

SCHOOL_VULNERABILITY_CTE = f"""{TRACT_VULNERABILITY_CTE}, {YEARLY_SCORES_CTE},
school_vulnerability AS (
  SELECT s.dbn, s.school_name, s.borough, s.year, s.climate_score, t.svi_overall_score,
         t.svi_overall_bucket, t.rpl_theme1, t.rpl_theme2, t.rpl_theme3, t.rpl_theme4
  FROM yearly_scores s LEFT JOIN tract_vulnerability t ON s.tract_fips = t.tract_fips
)"""

CLIMATE_BY_BUCKET_SQL = f"""WITH {SCHOOL_VULNERABILITY_CTE}
SELECT svi_overall_bucket, {_mean("climate_score")} AS avg_climate_score, count(*) AS record_count
FROM school_vulnerability WHERE year = 2024
GROUP BY svi_overall_bucket
ORDER BY avg_climate_score DESC NULLS LAST, svi_overall_bucket NULLS FIRST LIMIT 50"""

CLIMATE_BY_BOROUGH_SQL = f"""WITH {SCHOOL_VULNERABILITY_CTE}
SELECT borough, {_mean("climate_score")} AS avg_climate_score, count(*) AS record_count
FROM school_vulnerability WHERE year = 2024
GROUP BY borough
ORDER BY avg_climate_score DESC NULLS LAST, borough NULLS FIRST LIMIT 50"""

SCORE_YEAR_INVENTORY_SQL = f"""WITH {YEARLY_SCORES_CTE}, pairs AS (
  SELECT DISTINCT year, borough FROM yearly_scores)
SELECT CAST(row_number() OVER (ORDER BY year DESC, borough ASC NULLS LAST) AS INTEGER) AS position,
       year, borough FROM pairs"""

DISTRICT_CLIMATE_TREND_SQL = f"""WITH {YEARLY_SCORES_CTE}, g AS (
  SELECT {_district('dbn')} AS district_number, year, count(*) AS school_count,
         {_mean("climate_score")} AS avg_climate_score
  FROM yearly_scores WHERE {_district('dbn')} IS NOT NULL GROUP BY 1, 2)
SELECT district_number, year, school_count, avg_climate_score,
       avg_climate_score - lag(avg_climate_score) OVER (PARTITION BY district_number ORDER BY year)
         AS change
FROM g"""

# Silver survey rows (the columns the checks need) and the one-row-per-school snapshot.
SILVER_CTE = f"""
survey_records AS (
  SELECT "partition" AS kafka_partition, "offset" AS kafka_offset, "timestamp" AS event_ts,
         CASE WHEN json_valid(TRY(decode(value))) AND json_type(TRY(decode(value))) = 'OBJECT'
              THEN TRY(decode(value)) END AS j
  FROM survey_messages WHERE topic = 'survey-responses'
), silver AS (
  SELECT kafka_partition, kafka_offset, event_ts,
         {_text_field('$.dbn')} AS dbn, {_text_field('$.school_name')} AS school_name,
         {_rate(_text_field('$.total_parent_response_rate'))} AS parent_response_rate,
         {_rate(_text_field('$.total_teacher_response_rate'))} AS teacher_response_rate,
         {_rate(_text_field('$.total_student_response_rate'))} AS student_response_rate,
         to_timestamp({_int_field('$.":updated_at"', 'BIGINT')}) AS updated_at,
         {_district(_text_field('$.dbn'))} AS district_number,
         {_borough(_text_field('$.dbn'))} AS borough
  FROM survey_records
), snapshot AS (
  SELECT dbn, school_name, borough, district_number, student_response_rate,
         teacher_response_rate, parent_response_rate
  FROM silver WHERE dbn IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY dbn ORDER BY updated_at DESC NULLS LAST,
      event_ts DESC NULLS LAST, kafka_partition DESC NULLS LAST, kafka_offset DESC NULLS LAST,
      school_name DESC NULLS LAST, borough DESC NULLS LAST, district_number DESC NULLS LAST,
      student_response_rate DESC NULLS LAST, teacher_response_rate DESC NULLS LAST,
      parent_response_rate DESC NULLS LAST) = 1
)"""

SCHOOL_SNAPSHOT_SQL = f"WITH {SILVER_CTE} SELECT * FROM snapshot"

DISTRICT_METRICS_SQL = f"""WITH {SILVER_CTE}
SELECT district_number, {_mean("parent_response_rate")} AS avg_parent_response_rate,
       {_mean("teacher_response_rate")} AS avg_teacher_response_rate,
       {_mean("student_response_rate")} AS avg_student_response_rate,
       count(DISTINCT dbn) AS school_count
FROM snapshot WHERE district_number IS NOT NULL GROUP BY district_number"""

DISTRICT_SUMMARY_SQL = f"""WITH {SILVER_CTE}
SELECT borough, district_number, count(*) AS schools_count,
       {_mean("student_response_rate")} AS avg_student_response_rate,
       {_mean("teacher_response_rate")} AS avg_teacher_response_rate,
       {_mean("parent_response_rate")} AS avg_parent_response_rate
FROM snapshot GROUP BY borough, district_number"""

BOROUGH_SUMMARY_SQL = f"""WITH {SILVER_CTE}
SELECT borough, count(*) AS schools_count,
       {_mean("student_response_rate")} AS avg_student_response_rate,
       {_mean("teacher_response_rate")} AS avg_teacher_response_rate,
       {_mean("parent_response_rate")} AS avg_parent_response_rate
FROM snapshot GROUP BY borough"""

OVERALL_KPIS_SQL = f"""WITH {SILVER_CTE}
SELECT count(*) AS school_count, {_mean("student_response_rate")} AS avg_student_response_rate,
       {_mean("teacher_response_rate")} AS avg_teacher_response_rate,
       {_mean("parent_response_rate")} AS avg_parent_response_rate
FROM snapshot"""

CLEAN_SCHOOL_CODES_SQL = f"""WITH {SILVER_CTE}, codes AS (
  SELECT dbn AS raw_dbn, upper(regexp_replace(dbn, '^\\s+|\\s+$', '', 'g')) AS clean_dbn,
         count(*) AS record_count
  FROM silver WHERE dbn IS NOT NULL GROUP BY dbn)
SELECT raw_dbn, clean_dbn, {_district('clean_dbn')} AS district_number,
       {_borough('clean_dbn')} AS borough, record_count FROM codes"""

ENGAGEMENT_BANDS_SQL = f"""WITH {SILVER_CTE}, long AS (
  SELECT dbn, district_number, borough, 'student' AS respondent_group, student_response_rate AS rate FROM snapshot
  UNION ALL SELECT dbn, district_number, borough, 'teacher', teacher_response_rate FROM snapshot
  UNION ALL SELECT dbn, district_number, borough, 'parent', parent_response_rate FROM snapshot)
SELECT dbn, district_number, borough, respondent_group, rate,
       CASE WHEN rate IS NULL OR isnan(rate) THEN 'Unknown' WHEN rate < 0.5 THEN 'Low'
            WHEN rate < 0.8 THEN 'Medium' ELSE 'High' END AS band
FROM long"""

RATE_RANGE_CHECK_SQL = f"""WITH {SILVER_CTE}, hits AS (
  SELECT kafka_partition, kafka_offset, 'parent_response_rate' AS check_column, dbn, parent_response_rate AS rate
  FROM silver WHERE isnan(parent_response_rate) OR parent_response_rate < 0 OR parent_response_rate > 1
  UNION ALL
  SELECT kafka_partition, kafka_offset, 'teacher_response_rate', dbn, teacher_response_rate
  FROM silver WHERE isnan(teacher_response_rate) OR teacher_response_rate < 0 OR teacher_response_rate > 1
  UNION ALL
  SELECT kafka_partition, kafka_offset, 'student_response_rate', dbn, student_response_rate
  FROM silver WHERE isnan(student_response_rate) OR student_response_rate < 0 OR student_response_rate > 1
  UNION ALL
  SELECT kafka_partition, kafka_offset, 'district_number', dbn, NULL::DOUBLE
  FROM silver WHERE district_number IS NULL AND dbn IS NOT NULL)
SELECT DISTINCT * FROM hits"""

PERCENTILE_IN_DISTRICT_SQL = f"""WITH {SILVER_CTE}
SELECT dbn, district_number, student_response_rate AS rate,
       CASE WHEN count(*) OVER (PARTITION BY district_number) = 1 THEN 0.0
            ELSE (rank() OVER (PARTITION BY district_number ORDER BY student_response_rate) - 1)
                 / (count(*) OVER (PARTITION BY district_number) - 1) END AS percentile
FROM snapshot
WHERE district_number IS NOT NULL AND student_response_rate IS NOT NULL
  AND NOT isnan(student_response_rate)"""

REPUBLISH_REPORT_SQL = """
SELECT topic, count(*) AS landed_rows,
       count(DISTINCT ("partition", "offset")) AS distinct_records,
       count(DISTINCT value) AS distinct_payloads,
       count(DISTINCT CASE WHEN json_valid(TRY(decode(value))) AND json_type(TRY(decode(value))) = 'OBJECT'
             THEN CASE json_type(TRY(decode(value)), '$.dbn') WHEN 'VARCHAR'
                  THEN json_extract_string(TRY(decode(value)), '$.dbn')
                  WHEN 'NULL' THEN NULL ELSE json_extract(TRY(decode(value)), '$.dbn')::VARCHAR END END)
         AS distinct_schools,
       count(DISTINCT ("partition", "offset")) / count(DISTINCT value) AS republish_factor
FROM survey_messages GROUP BY topic"""

SCHEMA_DRIFT_REPORT_SQL = """WITH r AS (
  SELECT "timestamp" AS ts, TRY(decode(value)) AS v FROM survey_messages
  WHERE topic = 'survey-responses'
), k AS (
  SELECT DISTINCT rowid_key, ts, field_name FROM (
    SELECT row_number() OVER () AS rowid_key, ts, unnest(json_keys(v)) AS field_name
    FROM r WHERE json_valid(v) AND json_type(v) = 'OBJECT'))
SELECT field_name, count(*) AS record_count, min(ts) AS first_seen, max(ts) AS last_seen
FROM k
WHERE field_name NOT IN (':sid', ':id', ':position', ':created_at', ':created_meta',
  ':updated_at', ':updated_meta', ':meta', 'dbn', 'school_name', 'total_parent_response_rate',
  'total_teacher_response_rate', 'total_student_response_rate')
GROUP BY field_name"""

LATE_RECORD_REPORT_SQL = """WITH d AS (
  SELECT DISTINCT topic, "partition", "offset", "timestamp" AS ts FROM survey_messages
), m AS (
  SELECT topic, "partition", "offset", ts,
         max(ts) OVER (PARTITION BY topic, "partition" ORDER BY "offset"
                       ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS max_before
  FROM d
), l AS (
  SELECT topic, "partition",
         greatest(coalesce(epoch_us(max_before) - epoch_us(ts), 0), 0) AS lateness_us
  FROM m)
SELECT topic, "partition", count(*) AS record_count,
       count(*) FILTER (WHERE lateness_us > 600000000) AS late_count,
       CAST(floor(max(lateness_us) / 1000000) AS BIGINT) AS max_lateness_seconds
FROM l GROUP BY topic, "partition"
"""

DISTRICT_METRICS_CTE = f"""{SILVER_CTE}, district_metrics AS (
  SELECT district_number, {_mean("parent_response_rate")} AS avg_parent_response_rate,
         {_mean("teacher_response_rate")} AS avg_teacher_response_rate,
         {_mean("student_response_rate")} AS avg_student_response_rate,
         count(DISTINCT dbn) AS school_count
  FROM snapshot WHERE district_number IS NOT NULL GROUP BY district_number
), district_summary AS (
  SELECT borough, district_number, count(*) AS schools_count,
         {_mean("student_response_rate")} AS avg_student_response_rate,
         {_mean("teacher_response_rate")} AS avg_teacher_response_rate,
         {_mean("parent_response_rate")} AS avg_parent_response_rate
  FROM snapshot GROUP BY borough, district_number
), metric_long AS (
  SELECT district_number, 1 AS ordinal, 'Average Parent Response Rate' AS metric_name,
         avg_parent_response_rate AS value FROM district_metrics
  UNION ALL SELECT district_number, 2, 'Average Teacher Response Rate', avg_teacher_response_rate
  FROM district_metrics
  UNION ALL SELECT district_number, 3, 'Average Student Response Rate', avg_student_response_rate
  FROM district_metrics
  UNION ALL SELECT district_number, 4, 'Number of Schools in Snapshot', school_count::DOUBLE
  FROM district_metrics
)"""

TOP_DISTRICTS_BY_RATE_SQL = f"""WITH {DISTRICT_METRICS_CTE}, top AS (
  SELECT borough, district_number, avg_student_response_rate AS metric_value FROM district_summary
  ORDER BY metric_value DESC NULLS LAST, borough ASC NULLS LAST, district_number ASC NULLS LAST
  LIMIT 50)
SELECT CAST(row_number() OVER (ORDER BY metric_value DESC NULLS LAST, borough ASC NULLS LAST,
                               district_number ASC NULLS LAST) AS INTEGER) AS position,
       borough, district_number, metric_value
FROM top"""

RATE_HISTOGRAM_SQL = f"""WITH {SILVER_CTE}, v AS (
  SELECT student_response_rate AS r FROM snapshot
  WHERE student_response_rate IS NOT NULL AND NOT isnan(student_response_rate)
    AND student_response_rate >= 0 AND student_response_rate <= 1
), bins AS (
  SELECT CAST(b AS INTEGER) AS bin, (b - 1)::DOUBLE / 10 AS lower, b::DOUBLE / 10 AS upper
  FROM range(1, 11) t(b))
SELECT bins.bin, bins.lower, bins.upper, count(v.r) AS school_count
FROM bins LEFT JOIN v ON (v.r >= bins.lower AND v.r < bins.upper) OR (bins.bin = 10 AND v.r = 1.0)
GROUP BY bins.bin, bins.lower, bins.upper"""

DISTRICT_RANK_SQL = f"""WITH {DISTRICT_METRICS_CTE}
SELECT metric_name, district_number, value,
       CAST(rank() OVER (PARTITION BY metric_name ORDER BY value DESC) AS INTEGER) AS district_rank
FROM metric_long WHERE value IS NOT NULL AND NOT isnan(value)"""

SCHOOL_LEADERBOARD_SQL = f"""WITH {SILVER_CTE}, v AS (
  SELECT district_number, dbn, school_name, student_response_rate AS rate FROM snapshot
  WHERE district_number IS NOT NULL AND student_response_rate IS NOT NULL
    AND NOT isnan(student_response_rate)
), ranked AS (
  SELECT district_number, 'top' AS direction,
         CAST(row_number() OVER (PARTITION BY district_number ORDER BY rate DESC, dbn) AS INTEGER)
           AS position, dbn, school_name, rate FROM v
  UNION ALL
  SELECT district_number, 'bottom',
         CAST(row_number() OVER (PARTITION BY district_number ORDER BY rate ASC, dbn) AS INTEGER),
         dbn, school_name, rate FROM v)
SELECT * FROM ranked WHERE position <= 10"""

EQUITY_GAP_SQL = f"""WITH {DISTRICT_METRICS_CTE}, {TRACT_VULNERABILITY_CTE}, area AS (
  SELECT d.district_number, {_mean("t.svi_overall_score")} AS avg_svi_overall_score
  FROM tract_vulnerability t JOIN tract_districts d ON t.tract_fips = d.tract_fips
  GROUP BY d.district_number)
SELECT m.district_number, m.avg_student_response_rate AS response_rate, a.avg_svi_overall_score,
       m.avg_student_response_rate - a.avg_svi_overall_score AS equity_gap
FROM district_metrics m LEFT JOIN area a ON m.district_number = a.district_number"""

ORPHAN_TRACT_CHECK_SQL = f"""WITH {SCHOOL_VULNERABILITY_CTE}, children AS (
  SELECT 'yearly_scores.tract_fips' AS check_name, tract_fips AS value FROM yearly_scores
  UNION ALL SELECT 'tract_districts.tract_fips', tract_fips FROM tract_districts)
SELECT check_name, value, count(*) AS occurrences FROM children
WHERE value IS NOT NULL AND value NOT IN (SELECT tract_fips FROM tract_vulnerability
                                          WHERE tract_fips IS NOT NULL)
GROUP BY check_name, value"""

DIMENSION_NULL_CHECK_SQL = f"""WITH {TRACT_VULNERABILITY_CTE}, checks AS (
  SELECT 'climate_metrics' AS check_table, 'metric_name' AS check_column, metric_name::VARCHAR AS row_key
  FROM climate_metrics WHERE metric_name IS NULL
  UNION ALL SELECT 'climate_metrics', 'metric_label', metric_name FROM climate_metrics WHERE metric_label IS NULL
  UNION ALL SELECT 'climate_metrics', 'is_active', metric_name FROM climate_metrics WHERE is_active IS NULL
  UNION ALL SELECT 'climate_questions', 'question_id', question_id FROM climate_questions WHERE question_id IS NULL
  UNION ALL SELECT 'climate_questions', 'short_question_text', question_id FROM climate_questions WHERE short_question_text IS NULL
  UNION ALL SELECT 'climate_questions', 'survey_group', question_id FROM climate_questions WHERE survey_group IS NULL
  UNION ALL SELECT 'climate_questions', 'response_scale', question_id FROM climate_questions WHERE response_scale IS NULL
  UNION ALL SELECT 'climate_questions', 'is_active', question_id FROM climate_questions WHERE is_active IS NULL
  UNION ALL SELECT 'svi_definitions', 'theme_id', theme_id FROM svi_definitions WHERE theme_id IS NULL
  UNION ALL SELECT 'svi_definitions', 'theme_name', theme_id FROM svi_definitions WHERE theme_name IS NULL
  UNION ALL SELECT 'svi_definitions', 'metric_name', theme_id FROM svi_definitions WHERE metric_name IS NULL
  UNION ALL SELECT 'svi_definitions', 'is_active', theme_id FROM svi_definitions WHERE is_active IS NULL
  UNION ALL SELECT 'bronze_tracts', 'tract_fips', tract_fips FROM tract_vulnerability WHERE tract_fips IS NULL
  UNION ALL SELECT 'silver_tracts', 'tract_fips', tract_fips FROM tract_vulnerability WHERE tract_fips IS NULL
  UNION ALL SELECT 'silver_tracts', 'svi_overall_bucket', tract_fips FROM tract_vulnerability WHERE svi_overall_bucket IS NULL)
SELECT * FROM checks"""

DIMENSION_UNIQUE_CHECK_SQL = f"""WITH {TRACT_VULNERABILITY_CTE}, vals AS (
  SELECT 'climate_metrics' AS check_table, 'metric_name' AS check_column, metric_name AS value FROM climate_metrics
  UNION ALL SELECT 'climate_questions', 'question_id', question_id FROM climate_questions
  UNION ALL SELECT 'svi_definitions', 'theme_id', theme_id FROM svi_definitions
  UNION ALL SELECT 'bronze_tracts', 'tract_fips', tract_fips FROM tract_vulnerability)
SELECT check_table, check_column, value, count(*) AS occurrences FROM vals
WHERE value IS NOT NULL GROUP BY ALL HAVING count(*) > 1"""

ACCEPTED_VALUES_CHECK_SQL = """WITH vals AS (
  SELECT 'climate_questions' AS check_table, 'survey_group' AS check_column, survey_group AS value
  FROM climate_questions WHERE survey_group NOT IN ('Student', 'Teacher', 'Parent')
  UNION ALL SELECT 'climate_questions', 'is_active', is_active::VARCHAR FROM climate_questions
  WHERE is_active NOT IN (true, false)
  UNION ALL SELECT 'climate_metrics', 'is_active', is_active::VARCHAR FROM climate_metrics
  WHERE is_active NOT IN (true, false)
  UNION ALL SELECT 'svi_definitions', 'is_active', is_active::VARCHAR FROM svi_definitions
  WHERE is_active NOT IN (true, false))
SELECT check_table, check_column, value, count(*) AS occurrences FROM vals
WHERE value IS NOT NULL GROUP BY ALL"""

BUCKET_RESPONSE_RATES_SQL = f"""WITH {SCHOOL_VULNERABILITY_CTE}, {SILVER_CTE.strip()},
latest_tract AS (
  SELECT dbn, arg_max(tract_fips, year) AS tract_fips FROM yearly_scores
  WHERE tract_fips IS NOT NULL GROUP BY dbn
), school_bucket AS (
  SELECT DISTINCT s.dbn, b.svi_overall_bucket
  FROM snapshot s LEFT JOIN latest_tract l ON s.dbn = l.dbn
  LEFT JOIN (SELECT DISTINCT tract_fips, svi_overall_bucket FROM tract_vulnerability) b
    ON l.tract_fips = b.tract_fips)
SELECT sb.svi_overall_bucket, count(DISTINCT sb.dbn) AS school_count,
       {_mean("s.student_response_rate")} AS avg_student_response_rate,
       {_mean("s.teacher_response_rate")} AS avg_teacher_response_rate,
       {_mean("s.parent_response_rate")} AS avg_parent_response_rate
FROM school_bucket sb JOIN snapshot s ON s.dbn = sb.dbn
GROUP BY sb.svi_overall_bucket"""

CORPUS_DOCUMENTS_SQL = f"""WITH {TRACT_VULNERABILITY_CTE}, docs AS (
  SELECT 'climate_question::' || question_id AS id, 'climate_question' AS source_type,
         question_id AS source_id,
         '[' || survey_group || ' / ' || domain || '] ' || short_question_text || ' (scale: '
           || response_scale || ')' AS text
  FROM climate_questions WHERE is_active
  UNION ALL
  SELECT 'climate_metric::' || metric_name, 'climate_metric', metric_name,
         metric_label || ' – ' || definition_text || ' Formula: ' || formula_text
  FROM climate_metrics WHERE is_active
  UNION ALL
  SELECT 'svi_definition::' || theme_id, 'svi_definition', theme_id,
         '[SVI ' || theme_id || '] ' || theme_name || ': ' || theme_description || ' Metric: '
           || metric_name || ' – ' || metric_description
           || CASE WHEN bucket_definition IS NULL OR bucket_definition = '' THEN ''
                   ELSE ' Buckets: ' || bucket_definition END
  FROM svi_definitions WHERE is_active
  UNION ALL
  SELECT 'svi_tract::' || tract_fips, 'svi_tract', tract_fips,
         'Census tract ' || tract_fips || ' has SVI overall score '
           || coalesce(printf('%.4f', svi_overall_score), 'n/a') || ' (bucket: ' || svi_overall_bucket
           || '), themes: [RPL_THEME1=' || coalesce(printf('%.4f', rpl_theme1), 'n/a')
           || ', RPL_THEME2=' || coalesce(printf('%.4f', rpl_theme2), 'n/a')
           || ', RPL_THEME3=' || coalesce(printf('%.4f', rpl_theme3), 'n/a')
           || ', RPL_THEME4=' || coalesce(printf('%.4f', rpl_theme4), 'n/a') || ']'
  FROM tract_vulnerability)
SELECT DISTINCT id, source_type, source_id, NULL::INTEGER AS district_id, NULL::VARCHAR AS school_id, text
FROM docs WHERE text IS NOT NULL"""

HASH_EMBEDDINGS_SQL = f"""WITH corpus AS ({CORPUS_DOCUMENTS_SQL})
SELECT id, list_transform(range(64), lambda i: ('0x' || substr(sha256(text), (i % 32) * 2 + 1, 2))::INTEGER
                          / 255 * 2 - 1) AS embedding
FROM corpus"""

DISTRICT_METRIC_ROWS_SQL = f"""WITH {DISTRICT_METRICS_CTE}, asked AS (
  SELECT request_id, district_id FROM rag_requests WHERE district_id IS NOT NULL
), rates AS (
  SELECT a.request_id, a.district_id, m.ordinal, m.metric_name, m.value
  FROM asked a JOIN metric_long m ON a.district_id = m.district_number
  WHERE m.ordinal < 4 AND m.value IS NOT NULL
), counts AS (
  SELECT a.request_id, a.district_id, 4 AS ordinal, 'Number of Schools in Snapshot' AS metric_name,
         coalesce(m.value, 0.0) AS value
  FROM asked a LEFT JOIN (SELECT * FROM metric_long WHERE ordinal = 4) m
    ON a.district_id = m.district_number)
SELECT request_id, district_id, CAST(ordinal AS INTEGER) AS ordinal, metric_name, value,
       NULL::INTEGER AS district_rank, NULL::INTEGER AS year, 'school_snapshot' AS source
FROM (SELECT * FROM rates UNION ALL SELECT * FROM counts)"""

DISTRICT_VULNERABILITY_PROFILE_SQL = f"""WITH {TRACT_VULNERABILITY_CTE}, j AS (
  SELECT d.district_number, t.svi_overall_bucket
  FROM tract_vulnerability t JOIN tract_districts d ON t.tract_fips = d.tract_fips)
SELECT district_number,
       count(*) FILTER (WHERE svi_overall_bucket = 'Low') AS low_tracts,
       count(*) FILTER (WHERE svi_overall_bucket = 'Moderate') AS moderate_tracts,
       count(*) FILTER (WHERE svi_overall_bucket = 'High') AS high_tracts,
       count(*) FILTER (WHERE svi_overall_bucket = 'Unknown') AS unknown_tracts,
       count(*) AS tract_count
FROM j GROUP BY district_number"""

SURVEY_COMPLETENESS_SQL = """WITH r AS (
  SELECT "timestamp" AS ts, TRY(decode(value)) AS v FROM survey_messages
  WHERE topic = 'survey-responses'
), o AS (
  SELECT ts, CASE WHEN json_valid(v) AND json_type(v) = 'OBJECT' THEN v END AS j FROM r
), f AS (
  SELECT ts, j,
    CASE json_type(j, '$.dbn') WHEN 'VARCHAR' THEN json_extract_string(j, '$.dbn')
         WHEN 'NULL' THEN NULL ELSE json_extract(j, '$.dbn')::VARCHAR END AS dbn,
    list_filter(['dbn', 'school_name', 'total_parent_response_rate',
                 'total_teacher_response_rate', 'total_student_response_rate'],
      lambda k: coalesce(CASE json_type(j, '$.' || k) WHEN 'VARCHAR' THEN json_extract_string(j, '$.' || k)
                      WHEN 'NULL' THEN NULL ELSE json_extract(j, '$.' || k)::VARCHAR END, '') IN ('', 'NULL'))
      AS missing
  FROM o
), g AS (
  SELECT CASE WHEN regexp_matches(substr(dbn, 1, 2), '^[0-9]{2}$')
              THEN CAST(substr(dbn, 1, 2) AS INTEGER) END AS district_number,
         CAST(date_trunc('month', CAST(ts AS DATE)) AS DATE) AS month,
         CASE WHEN j IS NULL THEN 'unparsable' WHEN len(missing) > 0 THEN 'missing_fields' END AS reason
  FROM f)
SELECT district_number, month, count(*) AS records,
       count(*) FILTER (WHERE reason = 'unparsable') AS unparsable,
       count(*) FILTER (WHERE reason = 'missing_fields') AS missing_fields,
       (count(*) - count(reason)) / count(*) AS complete_share
FROM g GROUP BY district_number, month"""

# Schools more than two population standard deviations from their district's mean
# student rate.
RATE_OUTLIERS_SQL = f"""WITH {SILVER_CTE},
rates AS (
  SELECT dbn, school_name, district_number, student_response_rate AS rate FROM snapshot
  WHERE district_number IS NOT NULL AND student_response_rate IS NOT NULL
    AND NOT isnan(student_response_rate)),
stats AS (
  SELECT district_number, count(*) AS district_schools, {_mean("rate")} AS district_mean,
         {_mean("(rate * rate)")} AS mean_square
  FROM rates GROUP BY district_number),
scored AS (
  SELECT r.dbn, r.school_name, r.district_number, r.rate, s.district_mean,
         sqrt(greatest(s.mean_square - s.district_mean * s.district_mean, 0.0)) AS district_stddev,
         s.district_schools
  FROM rates r JOIN stats s USING (district_number))
SELECT dbn, school_name, district_number, rate, district_mean, district_stddev, district_schools,
       (rate - district_mean) / district_stddev AS z_score
FROM scored
WHERE district_stddev > 0 AND abs((rate - district_mean) / district_stddev) > 2.0"""

# Type-2 history per school: a version starts at the first row and wherever name,
# district or borough differ from the previous row (NULL equal to NULL).
SCHOOL_HISTORY_SQL = f"""WITH {SILVER_CTE},
h AS (
  SELECT dbn, updated_at, event_ts, kafka_partition, kafka_offset, school_name,
         district_number, borough, row_number() OVER w AS rn,
         lag(school_name) OVER w AS p_name, lag(district_number) OVER w AS p_district,
         lag(borough) OVER w AS p_borough
  FROM silver WHERE dbn IS NOT NULL AND updated_at IS NOT NULL
  WINDOW w AS (PARTITION BY dbn ORDER BY updated_at ASC NULLS FIRST, event_ts ASC NULLS FIRST,
               kafka_partition ASC NULLS FIRST, kafka_offset ASC NULLS FIRST)),
starts AS (
  SELECT * FROM h
  WHERE rn = 1 OR school_name IS DISTINCT FROM p_name
     OR district_number IS DISTINCT FROM p_district OR borough IS DISTINCT FROM p_borough)
SELECT dbn, CAST(row_number() OVER v AS INTEGER) AS version, school_name, district_number,
       borough, updated_at AS valid_from, lead(updated_at) OVER v AS valid_to,
       row_number() OVER v = count(*) OVER (PARTITION BY dbn) AS is_current
FROM starts
WINDOW v AS (PARTITION BY dbn ORDER BY updated_at ASC NULLS FIRST, event_ts ASC NULLS FIRST,
             kafka_partition ASC NULLS FIRST, kafka_offset ASC NULLS FIRST)"""

# The eight index documents nearest to each request's hash-embedded question, by exact
# squared Euclidean distance, ties by id.
NEAREST_DOCUMENTS_SQL = """WITH q AS (
  SELECT request_id,
         list_transform(range(64), lambda i: ('0x' || substr(sha256(question), (i % 32) * 2 + 1, 2))::INTEGER
                        / 255 * 2 - 1) AS v
  FROM rag_requests WHERE question IS NOT NULL
), d AS (
  SELECT id, CAST(embedding AS DOUBLE[]) AS e, metadata.source_type AS source_type,
         metadata.source_id AS source_id, text
  FROM doc_vectors
), scored AS (
  SELECT q.request_id, d.id, d.source_type, d.source_id, d.text,
         list_sum(list_transform(range(1, len(d.e) + 1),
                                 lambda i: (q.v[i] - d.e[i]) * (q.v[i] - d.e[i]))) AS distance
  FROM q CROSS JOIN d
)
SELECT request_id, CAST(rank AS INTEGER) AS rank, id, source_type, source_id, text, distance
FROM (SELECT *, row_number() OVER (PARTITION BY request_id ORDER BY distance, id) AS rank
      FROM scored)
WHERE rank <= 8"""

# Each hit as a citation in rank order.
REQUEST_CITATIONS_SQL = f"""WITH hits AS ({NEAREST_DOCUMENTS_SQL})
SELECT request_id, rank,
       coalesce(id, CASE WHEN source_id IS NULL OR source_id = '' THEN 'unknown' ELSE source_id END)
         AS citation_id,
       coalesce(source_type, 'unknown') AS source_type,
       CASE WHEN source_id = '' THEN NULL ELSE source_id END AS source_id
FROM hits"""

# Each request's hits as tagged context lines in rank order.
REQUEST_CONTEXT_SQL = f"""WITH hits AS ({NEAREST_DOCUMENTS_SQL}), lines AS (
  SELECT request_id,
         string_agg('- [' || CASE WHEN lower(source_type) IN ('climate_question', 'climate_metric',
                                                             'svi_definition', 'svi_tract')
                                  THEN upper(source_type) ELSE 'CONTEXT' END
                    || CASE WHEN source_id IS NULL OR source_id = '' THEN '' ELSE ' ' || source_id END
                    || '] ' || coalesce(text, ''), chr(10) ORDER BY rank) AS context
  FROM hits GROUP BY request_id)
SELECT r.request_id, coalesce(l.context, '[no semantic context found]') AS context
FROM rag_requests r LEFT JOIN lines l USING (request_id)"""

# Survey records set aside: not a JSON object, or missing a required field.
SURVEY_QUARANTINE_SQL = """WITH r AS (
  SELECT "partition" AS kafka_partition, "offset" AS kafka_offset, TRY(decode(value)) AS v
  FROM survey_messages WHERE topic = 'survey-responses'
), o AS (
  SELECT kafka_partition, kafka_offset,
         CASE WHEN json_valid(v) AND json_type(v) = 'OBJECT' THEN v END AS j FROM r
), f AS (
  SELECT kafka_partition, kafka_offset, j,
    CASE WHEN j IS NULL THEN []::VARCHAR[] ELSE
    list_filter(['dbn', 'school_name', 'total_parent_response_rate',
                 'total_teacher_response_rate', 'total_student_response_rate'],
      lambda k: coalesce(CASE json_type(j, '$.' || k) WHEN 'VARCHAR' THEN json_extract_string(j, '$.' || k)
                      WHEN 'NULL' THEN NULL ELSE json_extract(j, '$.' || k)::VARCHAR END, '') IN ('', 'NULL'))
    END AS missing
  FROM o)
SELECT DISTINCT kafka_partition, kafka_offset,
       CASE WHEN j IS NULL THEN 'unparsable' ELSE 'missing_fields' END AS reason,
       missing AS missing_fields
FROM f WHERE j IS NULL OR len(missing) > 0"""

# Every climate-score record typed, repeats included.
SCORE_STREAM_LANDING_SQL = f"""WITH {YEARLY_SCORES_CTE}
SELECT dbn, school_name, year, climate_score, borough, tract_fips FROM scores"""

# District metric rows per request side: the primary district always, the other district
# too for requests comparing two non-zero districts.
COMPARE_DISTRICTS_SQL = f"""WITH {DISTRICT_METRICS_CTE}, sides AS (
  SELECT request_id, 'primary' AS side, district_id FROM rag_requests
  UNION ALL
  SELECT request_id, 'comparison', other_district_id FROM rag_requests
  WHERE lower(mode) = 'compare_districts' AND district_id IS NOT NULL AND district_id <> 0
    AND other_district_id IS NOT NULL AND other_district_id <> 0
), asked AS (
  SELECT * FROM sides WHERE district_id IS NOT NULL
), rates AS (
  SELECT a.request_id, a.side, a.district_id, m.ordinal, m.metric_name, m.value
  FROM asked a JOIN metric_long m ON a.district_id = m.district_number
  WHERE m.ordinal < 4 AND m.value IS NOT NULL
), counts AS (
  SELECT a.request_id, a.side, a.district_id, 4 AS ordinal,
         'Number of Schools in Snapshot' AS metric_name, coalesce(m.value, 0.0) AS value
  FROM asked a LEFT JOIN (SELECT * FROM metric_long WHERE ordinal = 4) m
    ON a.district_id = m.district_number)
SELECT request_id, side, district_id, CAST(ordinal AS INTEGER) AS ordinal, metric_name, value
FROM (SELECT * FROM rates UNION ALL SELECT * FROM counts)"""

# The lightly typed survey table: every survey record with its school fields, record
# time and parsed rates, repeats included.
LIGHT_SURVEY_SQL = f"""WITH {SILVER_CTE}
SELECT dbn, school_name, event_ts AS kafka_timestamp, parent_response_rate,
       teacher_response_rate, student_response_rate
FROM silver"""

# Rows loaded per dimension table: every input row, unchanged.
DIMENSION_SEED_LOAD_SQL = """
SELECT 'climate_questions' AS table_name, count(*) AS row_count FROM climate_questions
UNION ALL SELECT 'climate_metrics', count(*) FROM climate_metrics
UNION ALL SELECT 'svi_definitions', count(*) FROM svi_definitions"""

ENGAGEMENT_CTE = f"""{SCHOOL_VULNERABILITY_CTE}, {SILVER_CTE.strip()},
latest_tract AS (
  SELECT dbn, arg_max(tract_fips, year) AS tract_fips FROM yearly_scores
  WHERE tract_fips IS NOT NULL GROUP BY dbn
), tract_scores AS (
  SELECT tract_fips, {_mean("svi_overall_score")} AS svi_overall_score
  FROM tract_vulnerability GROUP BY tract_fips
), school_tracts AS (
  SELECT l.dbn, t.svi_overall_score FROM latest_tract l LEFT JOIN tract_scores t USING (tract_fips)
), valid_rates AS (
  SELECT dbn, district_number, borough,
         list_filter([CASE WHEN student_response_rate BETWEEN 0 AND 1 AND NOT isnan(student_response_rate)
                           THEN student_response_rate END,
                      CASE WHEN teacher_response_rate BETWEEN 0 AND 1 AND NOT isnan(teacher_response_rate)
                           THEN teacher_response_rate END,
                      CASE WHEN parent_response_rate BETWEEN 0 AND 1 AND NOT isnan(parent_response_rate)
                           THEN parent_response_rate END], lambda x: x IS NOT NULL) AS ok
  FROM snapshot
), school_index AS (
  SELECT v.dbn, v.district_number, v.borough,
         CASE WHEN len(v.ok) > 0 THEN list_sum(v.ok) / len(v.ok) END AS engagement,
         CAST(len(v.ok) AS INTEGER) AS valid_rates, s.svi_overall_score,
         (CASE WHEN len(v.ok) > 0 THEN list_sum(v.ok) / len(v.ok) END)
           * (1.0 + coalesce(s.svi_overall_score, 0.0)) AS engagement_index
  FROM valid_rates v LEFT JOIN school_tracts s USING (dbn)
)"""

# Engagement per school (mean of its valid rates) scaled by its tract's vulnerability.
ENGAGEMENT_INDEX_SQL = f"""WITH {ENGAGEMENT_CTE}
SELECT dbn, district_number, borough, engagement, valid_rates, svi_overall_score, engagement_index
FROM school_index"""

# District scorecard: latest-year climate, engagement, equity-weighted engagement and
# tract vulnerability, with composite = equity-weighted engagement x climate / 5 and its rank.
EQUITY_SCORECARD_SQL = f"""WITH {ENGAGEMENT_CTE}, climate_year AS (
  SELECT district_number, year, {_mean("climate_score")} AS avg_climate
  FROM (SELECT {_district("dbn")} AS district_number, year, climate_score FROM yearly_scores)
  WHERE district_number IS NOT NULL GROUP BY district_number, year
), latest_climate AS (
  SELECT district_number, max(year) AS latest_year, arg_max(avg_climate, year) AS latest_climate
  FROM climate_year GROUP BY district_number
), engagement AS (
  SELECT district_number, count(*) AS school_count, {_mean("engagement")} AS engagement,
         {_mean("engagement_index")} AS equity_weighted_engagement
  FROM school_index WHERE district_number IS NOT NULL GROUP BY district_number
), area AS (
  SELECT d.district_number, {_mean("t.svi_overall_score")} AS avg_svi_overall_score
  FROM tract_vulnerability t JOIN tract_districts d ON t.tract_fips = d.tract_fips
  GROUP BY d.district_number
), card AS (
  SELECT coalesce(e.district_number, c.district_number) AS district_number,
         coalesce(e.school_count, 0) AS school_count, c.latest_year, c.latest_climate,
         e.engagement, e.equity_weighted_engagement,
         e.equity_weighted_engagement * c.latest_climate / 5.0 AS composite
  FROM engagement e FULL JOIN latest_climate c ON e.district_number = c.district_number
)
SELECT card.district_number, school_count, latest_year, latest_climate, engagement,
       equity_weighted_engagement, a.avg_svi_overall_score, composite,
       CASE WHEN composite IS NOT NULL
            THEN CAST(rank() OVER (ORDER BY composite DESC NULLS LAST, card.district_number ASC)
                      AS INTEGER) END AS composite_rank
FROM card LEFT JOIN area a ON card.district_number = a.district_number"""

# Latest yearly school scores left-joined to tract vulnerability.
SCHOOL_VULNERABILITY_SQL = f"WITH {SCHOOL_VULNERABILITY_CTE} SELECT * FROM school_vulnerability"

# Open-data records: one per object of an array body, or per data row of a
# {meta, data} body named by the column field names; values as text (JSON text for
# non-strings), later repeated names winning; the required fields that are missing.
OPEN_DATA_RECORDS_SQL = """WITH d AS (
  SELECT doc_id, body FROM open_data_docs WHERE json_valid(body)
), arr AS (
  SELECT doc_id, CAST(body AS JSON[]) AS elems FROM d WHERE json_type(body) = 'ARRAY'
), arr_rows AS (
  SELECT doc_id, CAST(i AS INTEGER) AS row_index, elems[i + 1] AS e
  FROM (SELECT doc_id, elems, unnest(range(len(elems))) AS i FROM arr)
  WHERE json_type(elems[i + 1]) = 'OBJECT'
), obj_pairs AS (
  SELECT a.doc_id, a.row_index,
         list({'k': je.key, 'v': CASE je.type WHEN 'VARCHAR' THEN json_extract_string(je.value, '$')
                                  WHEN 'NULL' THEN NULL ELSE je.value::VARCHAR END} ORDER BY je.id) AS pairs
  FROM arr_rows a, json_each(a.e) je
  GROUP BY a.doc_id, a.row_index
  UNION ALL
  SELECT doc_id, row_index, CAST([] AS STRUCT(k VARCHAR, v VARCHAR)[]) FROM arr_rows
  WHERE len(json_keys(e)) = 0
), views AS (
  SELECT doc_id, json_extract(body, '$.meta.view.columns') AS cols, CAST(json_extract(body, '$.data') AS JSON[]) AS data
  FROM d WHERE json_type(body) = 'OBJECT' AND json_type(body, '$.data') = 'ARRAY'
    AND json_type(body, '$.meta') IS NOT NULL AND json_type(body, '$.meta') <> 'NULL'
), view_rows AS (
  SELECT doc_id, CAST(i AS INTEGER) AS row_index,
         list_transform(CAST(cols AS JSON[]), lambda c: json_extract_string(c, '$.fieldName')) AS names,
         CASE WHEN json_type(data[i + 1]) = 'ARRAY' THEN CAST(data[i + 1] AS JSON[]) ELSE []::JSON[] END AS vals
  FROM (SELECT doc_id, cols, data, unnest(range(len(data))) AS i FROM views)
), view_pairs AS (
  SELECT doc_id, row_index,
         list_transform(range(1, least(len(names), len(vals)) + 1), lambda j: {'k': names[j],
           'v': CASE json_type(vals[j]) WHEN 'VARCHAR' THEN json_extract_string(vals[j], '$')
                WHEN 'NULL' THEN NULL ELSE vals[j]::VARCHAR END}) AS pairs
  FROM view_rows
), all_pairs AS (
  SELECT * FROM obj_pairs UNION ALL SELECT * FROM view_pairs
), kept AS (
  SELECT doc_id, row_index,
         list_filter(pairs, lambda p, i: p.k IS NOT NULL
                     AND NOT list_contains(list_transform(pairs[i + 1:], lambda q: q.k), p.k)) AS pairs
  FROM all_pairs
)
SELECT doc_id, row_index, map_from_entries(list_transform(pairs, lambda p: {'key': p.k, 'value': p.v})) AS record,
       list_filter(['dbn', 'school_name', 'total_parent_response_rate', 'total_teacher_response_rate',
                    'total_student_response_rate'],
                   lambda n: coalesce(list_filter(pairs, lambda p: p.k = n)[1].v, '') IN ('', 'NULL')) AS missing_fields
FROM kept"""

def _shortest_text(x: str) -> str:
    """The shortest decimal text that reads back to the double ``x``, without exponent
    ('nan' for NaN): the fewest significant digits that round-trip, then the exponent
    written out."""
    sci = (f"list_filter(list_transform(range(0, 17), lambda p: printf('%.' || p || 'e', {x})), "
           f"lambda t: CAST(t AS DOUBLE) = {x})[1]")
    pattern = "'^(-?)([0-9]+)(?:\\.([0-9]*))?[eE]([+-]?[0-9]+)$'"
    parts = (f"{{'sign': regexp_extract(t, {pattern}, 1), 'whole': regexp_extract(t, {pattern}, 2), "
             f"'digits': coalesce(nullif(rtrim(regexp_extract(t, {pattern}, 2) || "
             f"regexp_extract(t, {pattern}, 3), '0'), ''), '0'), "
             f"'ex': CAST(regexp_extract(t, {pattern}, 4) AS INTEGER)}}")
    point = "(length(g.whole) + g.ex)"
    plain = (f"CASE WHEN {point} <= 0 THEN g.sign || '0.' || repeat('0', -{point}) || g.digits "
             f"WHEN {point} >= length(g.digits) "
             f"THEN g.sign || g.digits || repeat('0', {point} - length(g.digits)) || '.0' "
             f"ELSE g.sign || substr(g.digits, 1, {point}) || '.' || substr(g.digits, {point} + 1) END")
    return (f"CASE WHEN isnan({x}) THEN 'nan' ELSE "
            f"list_transform([{sci}], lambda t: list_transform([{parts}], lambda g: {plain})[1])[1] END")


# Each request's district metrics as text lines, with a headed block per district for
# comparison requests.
REQUEST_METRICS_TEXT_SQL = f"""WITH sides AS ({COMPARE_DISTRICTS_SQL}), texts AS (
  SELECT request_id, side, ordinal, metric_name,
         CASE WHEN ordinal = 4 THEN CAST(CAST(value AS BIGINT) AS VARCHAR)
              ELSE {_shortest_text("value")} END AS value_text
  FROM sides
), lines AS (
  SELECT request_id, side,
         string_agg('- ' || metric_name || ': ' || value_text || ' (source=school_snapshot)',
                    chr(10) ORDER BY ordinal) AS text
  FROM texts GROUP BY request_id, side
)
SELECT r.request_id,
       CASE WHEN lower(r.mode) = 'compare_districts' AND r.district_id IS NOT NULL
                 AND r.district_id <> 0 AND r.other_district_id IS NOT NULL
                 AND r.other_district_id <> 0
            THEN 'Primary district metrics (district_id=' || r.district_id || '):' || chr(10)
                 || coalesce(p.text, '[no metrics for primary district]') || chr(10) || chr(10)
                 || 'Comparison district metrics (district_id=' || r.other_district_id || '):'
                 || chr(10) || coalesce(c.text, '[no metrics for comparison district]')
            ELSE coalesce(p.text, '[no numeric climate metrics found]') END AS metrics
FROM rag_requests r
LEFT JOIN lines p ON p.request_id = r.request_id AND p.side = 'primary'
LEFT JOIN lines c ON c.request_id = r.request_id AND c.side = 'comparison'"""

def _trimmed(text: str) -> str:
    return f"regexp_replace({text}, '^\\s+|\\s+$', '', 'g')"


# Survey records staged for the warehouse: payload fields flattened to lower-case names,
# text trimmed, school codes cleaned, rates and epochs typed, envelope renamed.
STAGED_SURVEY_RECORDS_SQL = f"""WITH r AS (
  SELECT topic, "partition", "offset", "timestamp",
         CASE WHEN json_valid(TRY(decode(value))) AND json_type(TRY(decode(value))) = 'OBJECT'
              THEN TRY(decode(value)) END AS j
  FROM survey_messages WHERE topic = 'survey-responses'
), s AS (
  SELECT {_trimmed(_text_field('$.":sid"'))} AS record_sid,
         {_trimmed(_text_field('$.":id"'))} AS record_id,
         {_int_field('$.":position"')} AS record_position,
         to_timestamp({_int_field('$.":created_at"', 'BIGINT')}) AS created_at,
         to_timestamp({_int_field('$.":updated_at"', 'BIGINT')}) AS updated_at,
         upper({_trimmed(_text_field('$.dbn'))}) AS dbn,
         {_trimmed(_text_field('$.school_name'))} AS school_name,
         {_rate(_text_field('$.total_parent_response_rate'))} AS parent_response_rate,
         {_rate(_text_field('$.total_teacher_response_rate'))} AS teacher_response_rate,
         {_rate(_text_field('$.total_student_response_rate'))} AS student_response_rate,
         lower({_trimmed('topic')}) AS topic, CAST("partition" AS INTEGER) AS kafka_partition,
         CAST("offset" AS BIGINT) AS kafka_offset, "timestamp" AS event_ts
  FROM r)
SELECT *, {_borough('dbn')} AS borough FROM s"""

# Unbroken offset ranges per topic partition.
LANDED_OFFSET_RANGES_SQL = """WITH d AS (
  SELECT topic, "partition" AS partition, "offset" AS o, min("timestamp") AS a, max("timestamp") AS b
  FROM survey_messages GROUP BY ALL
), n AS (
  SELECT *, o - row_number() OVER (PARTITION BY topic, partition ORDER BY o) AS g FROM d
), r AS (
  SELECT topic, partition, min(o) AS first_offset, max(o) AS last_offset, count(*) AS record_count,
         min(a) AS first_timestamp, max(b) AS last_timestamp
  FROM n GROUP BY topic, partition, g)
SELECT topic, partition, first_offset, last_offset, record_count,
       first_offset - lag(last_offset) OVER (PARTITION BY topic, partition ORDER BY first_offset) - 1
         AS missing_before, first_timestamp, last_timestamp
FROM r"""

# Records per topic and UTC hour.
INGEST_MONITOR_SQL = """WITH r AS (SELECT *, TRY(decode(value)) AS v FROM survey_messages)
SELECT topic, date_trunc('hour', "timestamp") AS hour_start, count(*) AS record_count,
       CAST(sum(octet_length(value)) AS BIGINT) AS value_bytes,
       count(*) - count(CASE WHEN json_valid(v) AND json_type(v) = 'OBJECT' THEN 1 END) AS unparsable_count,
       max("timestamp") AS last_timestamp
FROM r GROUP BY 1, 2"""

# One row per cleaned school code over messages and returns; the latest counts per school and year.
SCHOOLS_CTE = f"""
messages AS (
  SELECT topic, "partition" AS p, "offset" AS o, "timestamp" AS ts,
         CASE WHEN json_valid(TRY(decode(value))) AND json_type(TRY(decode(value))) = 'OBJECT'
              THEN TRY(decode(value)) END AS j
  FROM survey_messages
), seen AS (
  SELECT {_text_field('$.dbn')} AS dbn, {_text_field('$.school_name')} AS name, topic, p, o, ts FROM messages
  UNION ALL SELECT dbn, NULL, NULL, NULL, NULL, reported_at FROM response_counts
), coded AS (
  SELECT *, upper({_trimmed('dbn')}) AS school_code FROM seen WHERE dbn IS NOT NULL
), school_dimension AS (
  SELECT school_code,
         (list(name ORDER BY ts DESC, topic DESC, p DESC, o DESC)
          FILTER (WHERE {_trimmed('name')} <> ''))[1] AS school_name,
         {_district('school_code')} AS district_number, {_borough('school_code')} AS borough,
         count(DISTINCT dbn) AS code_spellings, min(ts) AS first_seen, max(ts) AS last_seen
  FROM coded WHERE {_district('school_code')} IS NOT NULL AND {_borough('school_code')} IS NOT NULL
  GROUP BY school_code
), returns AS (
  SELECT upper({_trimmed('dbn')}) AS school_code, * FROM response_counts
  WHERE dbn IS NOT NULL AND year IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY upper({_trimmed('dbn')}), year
                             ORDER BY reported_at DESC, return_id DESC) = 1)"""

SCHOOL_DIMENSION_SQL = f"WITH {SCHOOLS_CTE} SELECT * FROM school_dimension"

RESPONSE_RATE_SQL = f"""WITH {SCHOOLS_CTE}, g AS (
  SELECT school_code, year, 'student' AS respondent_group, student_responses AS responses,
         students_enrolled AS eligible FROM returns
  UNION ALL SELECT school_code, year, 'teacher', teacher_responses, teachers_invited FROM returns
  UNION ALL SELECT school_code, year, 'parent', parent_responses, parents_invited FROM returns)
SELECT *, responses / nullif(eligible, 0) AS response_rate FROM g"""

SCHOOL_YEAR_FACTS_SQL = f"""WITH {SCHOOLS_CTE}, {TRACT_VULNERABILITY_CTE.strip()}, {YEARLY_SCORES_CTE.strip()}, latest AS (
  SELECT upper({_trimmed('dbn')}) AS school_code, year, climate_score, tract_fips FROM scores
  WHERE dbn IS NOT NULL AND year IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY upper({_trimmed('dbn')}), year
                             ORDER BY ts DESC, p DESC, o DESC) = 1
), area AS (
  SELECT tract_fips, {_mean('svi_overall_score')} AS svi_overall_score FROM tract_vulnerability GROUP BY tract_fips)
SELECT school_code, year, d.district_number, d.borough, l.climate_score,
       r.student_responses / nullif(r.students_enrolled, 0) AS student_response_rate,
       r.teacher_responses / nullif(r.teachers_invited, 0) AS teacher_response_rate,
       r.parent_responses / nullif(r.parents_invited, 0) AS parent_response_rate,
       l.tract_fips, a.svi_overall_score
FROM latest l FULL JOIN returns r USING (school_code, year) JOIN school_dimension d USING (school_code)
LEFT JOIN area a ON a.tract_fips = l.tract_fips"""

SCHOOL_CODE_REPAIR_SQL = f"""WITH {SCHOOLS_CTE}, r AS (
  SELECT DISTINCT topic, p, o, {_text_field('$.dbn')} AS raw_dbn, {_text_field('$.school_name')} AS school_name
  FROM messages WHERE j IS NOT NULL
), c AS (
  SELECT *, upper({_trimmed('raw_dbn')}) AS code, nullif(lower({_trimmed('school_name')}), '') AS name FROM r
), u AS (
  SELECT *, {_district('code')} IS NOT NULL AND {_borough('code')} IS NOT NULL AS usable FROM c
), n AS (
  SELECT name, count(DISTINCT code) AS n, min(code) AS code FROM u WHERE usable AND name IS NOT NULL GROUP BY name)
SELECT topic, p AS partition, o AS offset, raw_dbn, school_name, coalesce(n.n, 0) AS candidate_count,
       CASE WHEN n.n = 1 THEN n.code END AS school_code
FROM u LEFT JOIN n USING (name) WHERE NOT coalesce(usable, false)"""

MONTHLY_SCHOOL_RATES_SQL = f"""WITH {SILVER_CTE}, s AS (
  SELECT *, CAST(date_trunc('month', event_ts) AS DATE) AS month FROM silver WHERE dbn IS NOT NULL
), spine AS (
  SELECT f.dbn, m.month FROM (SELECT dbn, min(month) AS first FROM s GROUP BY dbn) f
  JOIN (SELECT DISTINCT month FROM s) m ON m.month >= f.first
), latest AS (
  SELECT spine.month AS at_month, s.* FROM spine JOIN s ON s.dbn = spine.dbn AND s.month <= spine.month
  QUALIFY row_number() OVER (PARTITION BY s.dbn, spine.month ORDER BY updated_at DESC NULLS LAST,
      event_ts DESC NULLS LAST, kafka_partition DESC, kafka_offset DESC) = 1
), counts AS (
  SELECT dbn, month, count(DISTINCT (kafka_partition, kafka_offset)) AS n FROM s GROUP BY dbn, month)
SELECT l.dbn, l.at_month AS month, l.school_name, l.borough, l.district_number, l.student_response_rate,
       l.teacher_response_rate, l.parent_response_rate, coalesce(c.n, 0) AS record_count
FROM latest l LEFT JOIN counts c ON c.dbn = l.dbn AND c.month = l.at_month"""

INDEX_DRIFT_SQL = f"""WITH corpus AS ({CORPUS_DOCUMENTS_SQL}), c AS (
  SELECT id, count(*) AS corpus_count, max(source_type) AS source_type, list(text) AS texts FROM corpus GROUP BY id)
SELECT coalesce(c.id, v.id) AS id, coalesce(c.source_type, v.metadata.source_type) AS source_type,
       CASE WHEN v.id IS NULL THEN 'missing' WHEN c.id IS NULL THEN 'retired'
            WHEN list_contains(c.texts, v.text) THEN 'current' ELSE 'outdated' END AS state,
       coalesce(c.corpus_count, 0) AS corpus_count, v.updated_at AS indexed_at
FROM c FULL JOIN doc_vectors v ON v.id = c.id"""

OPEN_DATA_CHANGES_SQL = f"""WITH records AS ({OPEN_DATA_RECORDS_SQL}), f AS (
  SELECT r.doc_id, r.row_index, r.record['dbn'] AS dbn, r.record, d.fetched_at,
         [r.record['school_name'], r.record['total_parent_response_rate'],
          r.record['total_teacher_response_rate'], r.record['total_student_response_rate']] AS fields
  FROM records r JOIN open_data_docs d USING (doc_id) WHERE NOT list_contains(r.missing_fields, 'dbn')
), p AS (
  SELECT *, lag(fields) OVER (PARTITION BY dbn ORDER BY fetched_at, doc_id, row_index) AS before FROM f
), c AS (
  SELECT *, list_filter(['school_name', 'total_parent_response_rate', 'total_teacher_response_rate',
                         'total_student_response_rate'],
                        lambda n, i: before IS NOT NULL AND fields[i] IS DISTINCT FROM before[i]) AS changed_fields
  FROM p)
SELECT doc_id, row_index, dbn, CASE WHEN before IS NULL THEN 'new' ELSE 'changed' END AS change,
       changed_fields, record
FROM c WHERE before IS NULL OR len(changed_fields) > 0"""

# Query name -> reference SQL.
REFERENCE_SQL = {
    "tract_vulnerability": TRACT_VULNERABILITY_SQL,
    "bucket_distribution": BUCKET_DISTRIBUTION_SQL,
    "area_vulnerability_district": AREA_VULNERABILITY_DISTRICT_SQL,
    "area_vulnerability_borough": AREA_VULNERABILITY_BOROUGH_SQL,
    "tract_preview": TRACT_PREVIEW_SQL,
    "yearly_scores_latest": YEARLY_SCORES_LATEST_SQL,
    "climate_by_bucket": CLIMATE_BY_BUCKET_SQL,
    "climate_by_borough": CLIMATE_BY_BOROUGH_SQL,
    "score_year_inventory": SCORE_YEAR_INVENTORY_SQL,
    "district_climate_trend": DISTRICT_CLIMATE_TREND_SQL,
    "school_snapshot": SCHOOL_SNAPSHOT_SQL,
    "district_metrics": DISTRICT_METRICS_SQL,
    "district_summary": DISTRICT_SUMMARY_SQL,
    "borough_summary": BOROUGH_SUMMARY_SQL,
    "overall_kpis": OVERALL_KPIS_SQL,
    "clean_school_codes": CLEAN_SCHOOL_CODES_SQL,
    "engagement_bands": ENGAGEMENT_BANDS_SQL,
    "percentile_in_district": PERCENTILE_IN_DISTRICT_SQL,
    "republish_report": REPUBLISH_REPORT_SQL,
    "late_record_report": LATE_RECORD_REPORT_SQL,
    "top_districts_by_rate": TOP_DISTRICTS_BY_RATE_SQL,
    "rate_histogram": RATE_HISTOGRAM_SQL,
    "district_rank": DISTRICT_RANK_SQL,
    "school_leaderboard": SCHOOL_LEADERBOARD_SQL,
    "equity_gap": EQUITY_GAP_SQL,
    "bucket_response_rates": BUCKET_RESPONSE_RATES_SQL,
    "corpus_documents": CORPUS_DOCUMENTS_SQL,
    "district_metric_rows": DISTRICT_METRIC_ROWS_SQL,
    "hash_embeddings": HASH_EMBEDDINGS_SQL,
    "district_vulnerability_profile": DISTRICT_VULNERABILITY_PROFILE_SQL,
    "rate_outliers": RATE_OUTLIERS_SQL,
    "school_history": SCHOOL_HISTORY_SQL,
    "nearest_documents": NEAREST_DOCUMENTS_SQL,
    "request_citations": REQUEST_CITATIONS_SQL,
    "request_context": REQUEST_CONTEXT_SQL,
    "compare_districts": COMPARE_DISTRICTS_SQL,
    "dimension_seed_load": DIMENSION_SEED_LOAD_SQL,
    "engagement_index": ENGAGEMENT_INDEX_SQL,
    "equity_scorecard": EQUITY_SCORECARD_SQL,
    "vulnerability_refresh": SCHOOL_VULNERABILITY_SQL,
    "open_data_publish": OPEN_DATA_RECORDS_SQL,
    "request_metrics_text": REQUEST_METRICS_TEXT_SQL,
    "stage_survey_columns": STAGED_SURVEY_RECORDS_SQL,
    "landed_offset_ranges": LANDED_OFFSET_RANGES_SQL,
    "school_dimension": SCHOOL_DIMENSION_SQL,
    "response_rate": RESPONSE_RATE_SQL,
    "equity_mart_refresh": SCHOOL_YEAR_FACTS_SQL,
    "index_drift_report": INDEX_DRIFT_SQL,
    "open_data_changes": OPEN_DATA_CHANGES_SQL,
    "school_code_repair": SCHOOL_CODE_REPAIR_SQL,
    "monthly_school_rates": MONTHLY_SCHOOL_RATES_SQL,
}
