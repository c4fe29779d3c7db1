"""Reference SQL (DuckDB dialect) for the queries whose result SQL can state.

Each constant is a complete query over views named like the stored tables
(``user_visit_action``, ``user_info``, ``product_info``, ``ad_click_log``,
``ad_blacklist``, ``person``, ``profile_records``). They are written
independently of the Spark plans and serve as test oracles: the Spark query
of the same name must return the same rows. The standard task is assumed:
2024-01-01 to 2024-01-30, ages 20 to 50, other filters off.
"""

# Raw actions of the standard date range.
_RANGE = """
raw AS (
  SELECT * FROM user_visit_action
  WHERE date BETWEEN '2024-01-01' AND '2024-01-30'
    AND TRY_CAST(date AS DATE) BETWEEN DATE '2024-01-01' AND DATE '2024-01-30'
)"""


def _id_list(col: str) -> str:
    return f"""list_filter(
      list_transform(
        list_filter(
          list_transform(string_split(regexp_replace(regexp_replace({col}, '^,', ''), ',$', ''), ','), lambda x: trim(x)),
          lambda x: regexp_full_match(x, '-?[0-9]+')),
        lambda x: TRY_CAST(x AS BIGINT)),
      lambda x: x IS NOT NULL)"""


_TIME = """CASE WHEN regexp_full_match(action_time, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{1,2}:[0-9]{1,2}:[0-9]{1,2}')
                THEN try_strptime(action_time, '%Y-%m-%d %H:%M:%S') END"""


def _clean(source: str) -> str:
    return f"""
clean AS (
  SELECT TRY_CAST(date AS DATE) AS date,
         NULLIF(user_id, -1) AS user_id,
         session_id,
         NULLIF(page_id, -1) AS page_id,
         {_TIME} AS action_time,
         NULLIF(search_keyword, '') AS search_keyword,
         NULLIF(click_category_id, -1) AS click_category_id,
         NULLIF(click_product_id, -1) AS click_product_id,
         {_id_list('order_category_ids')} AS order_category_ids,
         {_id_list('order_product_ids')} AS order_product_ids,
         {_id_list('pay_category_ids')} AS pay_category_ids,
         {_id_list('pay_product_ids')} AS pay_product_ids,
         NULLIF(city_id, -1) AS city_id
  FROM {source}
  WHERE session_id IS NOT NULL AND session_id <> ''
)"""


_SESSIONS = """
sessions AS (
  SELECT session_id,
         min(user_id) AS user_id,
         min(action_time) AS start_time,
         max(action_time) AS end_time,
         date_diff('second', min(action_time), max(action_time)) AS visit_length,
         count(*) AS step_length,
         coalesce(list_sort(list_distinct(list(search_keyword) FILTER (WHERE search_keyword IS NOT NULL))), []) AS search_keywords,
         coalesce(list_sort(list_distinct(list(click_category_id) FILTER (WHERE click_category_id IS NOT NULL))), []) AS click_category_ids
  FROM clean GROUP BY session_id
)"""

_USERS = """
users AS (
  SELECT * FROM (SELECT DISTINCT * FROM user_info)
  WHERE user_id IN (SELECT user_id FROM (SELECT DISTINCT * FROM user_info) GROUP BY user_id HAVING count(*) = 1)
)"""

_PROFILES = """
profiles AS (
  SELECT s.session_id, s.user_id, s.start_time, s.end_time, s.visit_length, s.step_length,
         s.search_keywords, s.click_category_ids, u.age, u.professional, u.sex, u.city
  FROM sessions s JOIN users u ON s.user_id = u.user_id
)"""

_KEPT = """
kept AS (SELECT * FROM profiles WHERE age BETWEEN 20 AND 50)"""

_EVENTS = """
events AS (
  SELECT session_id, 'click' AS kind, click_category_id AS category_id FROM clean WHERE click_category_id IS NOT NULL
  UNION ALL
  SELECT session_id, 'order', unnest(order_category_ids) FROM clean WHERE order_category_ids IS NOT NULL
  UNION ALL
  SELECT session_id, 'pay', unnest(pay_category_ids) FROM clean WHERE pay_category_ids IS NOT NULL
)"""

_KEPT_COUNTS = """
kept_counts AS (
  SELECT category_id,
         count(*) FILTER (WHERE kind = 'click') AS click_count,
         count(*) FILTER (WHERE kind = 'order') AS order_count,
         count(*) FILTER (WHERE kind = 'pay') AS pay_count
  FROM events WHERE session_id IN (SELECT session_id FROM kept) AND category_id IS NOT NULL
  GROUP BY category_id
)"""

_CLEAN_RANGE = _RANGE + "," + _clean("raw")
_PROFILE_CHAIN = _CLEAN_RANGE + "," + _SESSIONS + "," + _USERS + "," + _PROFILES
_KEPT_CHAIN = _PROFILE_CHAIN + "," + _KEPT
_COUNT_CHAIN = _KEPT_CHAIN + "," + _EVENTS + "," + _KEPT_COUNTS

_ACTION_COLUMNS = (
    "date, user_id, session_id, page_id, action_time, search_keyword, click_category_id, "
    "click_product_id, order_category_ids, order_product_ids, pay_category_ids, pay_product_ids, city_id"
)

SCAN_ACTIONS_BY_DATE = "WITH" + _RANGE + " SELECT * FROM raw"

SCAN_RELATIVE_DAY = "SELECT * FROM user_visit_action WHERE date = '2024-01-30'"

SCAN_USERS = "SELECT user_id, username, name, age, professional, city, sex FROM user_info"

NORMALIZE_ACTIONS = "WITH" + _clean("user_visit_action") + f" SELECT {_ACTION_COLUMNS} FROM clean"

NORMALIZE_ACTION_TIMES = f"""
SELECT action_time, strftime({_TIME}, '%Y-%m-%d %H:%M:%S') AS action_time_padded
FROM user_visit_action"""

SESSION_AGGREGATES = "WITH" + _CLEAN_RANGE + "," + _SESSIONS + """
SELECT session_id, user_id, start_time, end_time, visit_length, step_length FROM sessions"""

SESSION_KEYWORDS = "WITH" + _CLEAN_RANGE + "," + _SESSIONS + " SELECT session_id, search_keywords FROM sessions"

SESSION_CLICKED_CATEGORIES = (
    "WITH" + _CLEAN_RANGE + "," + _SESSIONS + " SELECT session_id, click_category_ids FROM sessions"
)

ADD_DATE_HOUR = "WITH" + _CLEAN_RANGE + "," + _SESSIONS + """
SELECT session_id, strftime(start_time, '%Y-%m-%d_%H') AS date_hour FROM sessions"""

SESSION_PROFILES = "WITH" + _PROFILE_CHAIN + " SELECT * FROM profiles"

FILTER_AGE_RANGE = "WITH" + _PROFILE_CHAIN + " SELECT session_id, age FROM profiles WHERE age BETWEEN 20 AND 50"

FILTER_PROFESSIONALS = "WITH" + _PROFILE_CHAIN + """
SELECT session_id, professional FROM profiles WHERE professional IN ('engineer', 'teacher', '教师')"""

FILTER_CITIES = "WITH" + _PROFILE_CHAIN + """
SELECT session_id, city FROM profiles WHERE city IN ('Bobo', 'Bolo')"""

FILTER_SEX = "WITH" + _PROFILE_CHAIN + " SELECT session_id, sex FROM profiles WHERE sex = 'female'"

FILTER_KEYWORDS = "WITH" + _PROFILE_CHAIN + """
SELECT session_id, search_keywords FROM profiles
WHERE list_contains(search_keywords, 'laptop') OR list_contains(search_keywords, '蓝牙耳机')"""

FILTER_CLICKED_CATEGORIES = "WITH" + _PROFILE_CHAIN + """
SELECT session_id, click_category_ids FROM profiles
WHERE list_contains(click_category_ids, 17) OR list_contains(click_category_ids, 23)"""

FILTER_SESSIONS_BY_TASK = "WITH" + _KEPT_CHAIN + " SELECT * FROM kept"

ACTIONS_OF_FILTERED_SESSIONS = "WITH" + _KEPT_CHAIN + f"""
SELECT {_ACTION_COLUMNS} FROM clean WHERE session_id IN (SELECT session_id FROM kept)"""

SESSION_COUNT = "WITH" + _KEPT_CHAIN + " SELECT count(*) AS session_count FROM kept"

_VISIT_BUCKET = """CASE
  WHEN visit_length BETWEEN 1 AND 3 THEN '1s_3s'
  WHEN visit_length BETWEEN 4 AND 6 THEN '4s_6s'
  WHEN visit_length BETWEEN 7 AND 9 THEN '7s_9s'
  WHEN visit_length BETWEEN 10 AND 30 THEN '10s_30s'
  WHEN visit_length BETWEEN 31 AND 60 THEN '30s_60s'
  WHEN visit_length BETWEEN 61 AND 180 THEN '1m_3m'
  WHEN visit_length BETWEEN 181 AND 600 THEN '3m_10m'
  WHEN visit_length BETWEEN 601 AND 1800 THEN '10m_30m'
  WHEN visit_length >= 1801 THEN '30m' END"""

_STEP_BUCKET = """CASE
  WHEN step_length BETWEEN 1 AND 3 THEN '1_3'
  WHEN step_length BETWEEN 4 AND 6 THEN '4_6'
  WHEN step_length BETWEEN 7 AND 9 THEN '7_9'
  WHEN step_length BETWEEN 10 AND 30 THEN '10_30'
  WHEN step_length BETWEEN 31 AND 60 THEN '30_60'
  WHEN step_length >= 61 THEN '60' END"""

VISIT_LENGTH_HISTOGRAM = "WITH" + _KEPT_CHAIN + f"""
SELECT bucket, count(*) AS session_count FROM (SELECT {_VISIT_BUCKET} AS bucket FROM kept)
WHERE bucket IS NOT NULL GROUP BY bucket"""

STEP_LENGTH_HISTOGRAM = "WITH" + _KEPT_CHAIN + f"""
SELECT bucket, count(*) AS session_count FROM (SELECT {_STEP_BUCKET} AS bucket FROM kept)
WHERE bucket IS NOT NULL GROUP BY bucket"""

SESSION_LENGTH_REPORT = "WITH" + _KEPT_CHAIN + f"""
SELECT 'all' AS measure, 'session_count' AS bucket, count(*) AS session_count FROM kept
UNION ALL
SELECT 'visit', bucket, count(*) FROM (SELECT {_VISIT_BUCKET} AS bucket FROM kept)
WHERE bucket IS NOT NULL GROUP BY bucket
UNION ALL
SELECT 'step', bucket, count(*) FROM (SELECT {_STEP_BUCKET} AS bucket FROM kept)
WHERE bucket IS NOT NULL GROUP BY bucket"""

DAILY_SESSION_REPORT_JOB = SESSION_LENGTH_REPORT.replace("'2024-01-01'", "'2024-01-30'").replace(
    "DATE '2024-01-01'", "DATE '2024-01-30'"
)

EXPLODE_CATEGORY_EVENTS = "WITH" + _CLEAN_RANGE + "," + _EVENTS + """
SELECT session_id, kind, category_id FROM events WHERE category_id IS NOT NULL"""

CATEGORY_FULL_COUNTS = "WITH" + _COUNT_CHAIN + " SELECT * FROM kept_counts"

DISTINCT_CATEGORIES = "WITH" + _COUNT_CHAIN + " SELECT category_id FROM kept_counts"

CATEGORY_CLICK_COUNTS = "WITH" + _COUNT_CHAIN + """
SELECT category_id, click_count FROM kept_counts WHERE click_count > 0"""

CATEGORY_ORDER_COUNTS = "WITH" + _COUNT_CHAIN + """
SELECT category_id, order_count FROM kept_counts WHERE order_count > 0"""

CATEGORY_PAY_COUNTS = "WITH" + _COUNT_CHAIN + """
SELECT category_id, pay_count FROM kept_counts WHERE pay_count > 0"""

CATEGORY_COUNT_RECORDS = "WITH" + _COUNT_CHAIN + """
SELECT category_id,
       'categoryid=' || category_id || '|clickCount=' || click_count || '|orderCount=' || order_count
       || '|payCount=' || pay_count AS record
FROM kept_counts"""

_RANKED = """
ranked AS (
  SELECT CAST(row_number() OVER (ORDER BY click_count DESC, order_count DESC, pay_count DESC, category_id) AS INTEGER) AS rank,
         category_id, click_count, order_count, pay_count
  FROM kept_counts
)"""

RANK_CATEGORIES = "WITH" + _COUNT_CHAIN + "," + _RANKED + " SELECT * FROM ranked"

TOP_TEN_CATEGORIES = "WITH" + _COUNT_CHAIN + "," + _RANKED + " SELECT * FROM ranked WHERE rank <= 10"

CATEGORY_TOP_SESSIONS = "WITH" + _COUNT_CHAIN + "," + _RANKED + """,
session_clicks AS (
  SELECT session_id, category_id, count(*) AS click_count FROM events
  WHERE kind = 'click' AND session_id IN (SELECT session_id FROM kept) GROUP BY 1, 2
),
ordered AS (
  SELECT category_id, session_id, click_count,
         row_number() OVER (PARTITION BY category_id ORDER BY click_count DESC, session_id) AS pos
  FROM session_clicks WHERE category_id IN (SELECT category_id FROM ranked WHERE rank <= 10)
)
SELECT category_id, CAST(pos AS INTEGER) AS rank, session_id, click_count FROM ordered WHERE pos <= 10"""

_PER_HOUR = """
per_hour AS (
  SELECT CAST(start_time AS DATE) AS start_date, CAST(hour(start_time) AS INTEGER) AS start_hour,
         count(*) AS session_count
  FROM kept WHERE start_time IS NOT NULL GROUP BY 1, 2
)"""

SESSIONS_PER_HOUR = "WITH" + _KEPT_CHAIN + "," + _PER_HOUR + " SELECT * FROM per_hour"


def _quota(budget: int) -> str:
    return f"""
quota AS (
  SELECT start_date, start_hour, session_count,
         least(session_count,
               (session_count * ({budget} // (SELECT count(DISTINCT start_date) FROM per_hour)))
               // sum(session_count) OVER (PARTITION BY start_date)) AS quota
  FROM per_hour
)"""


HOURLY_SAMPLE_QUOTA = "WITH" + _KEPT_CHAIN + "," + _PER_HOUR + "," + _quota(100) + " SELECT * FROM quota"

PRODUCT_STATUS = """
SELECT product_id,
       CASE WHEN json_valid(extend_info) AND json_type(extend_info) = 'OBJECT'
                 AND json_type(json_extract(extend_info, '$.product_status')) IN ('UBIGINT', 'BIGINT')
            THEN TRY_CAST(json_extract(extend_info, '$.product_status') AS INTEGER) END AS product_status
FROM product_info"""

_LOADED_PRODUCTS = """
loaded_products AS (
  SELECT p.*,
         CASE WHEN json_valid(extend_info) AND json_type(extend_info) = 'OBJECT'
                   AND json_type(json_extract(extend_info, '$.product_status')) IN ('UBIGINT', 'BIGINT')
              THEN TRY_CAST(json_extract(extend_info, '$.product_status') AS INTEGER) END AS product_status
  FROM (SELECT DISTINCT * FROM product_info) p
  WHERE product_id IN (SELECT product_id FROM (SELECT DISTINCT * FROM product_info) GROUP BY product_id HAVING count(*) = 1)
)"""

LOAD_PRODUCTS_JOB = "WITH" + _LOADED_PRODUCTS + """
SELECT product_id, product_name, extend_info, product_status FROM loaded_products"""

PRODUCT_FULL_COUNTS = "WITH" + _CLEAN_RANGE + "," + _LOADED_PRODUCTS + """,
product_events AS (
  SELECT 'click' AS kind, click_product_id AS product_id FROM clean WHERE click_product_id IS NOT NULL
  UNION ALL SELECT 'order', unnest(order_product_ids) FROM clean WHERE order_product_ids IS NOT NULL
  UNION ALL SELECT 'pay', unnest(pay_product_ids) FROM clean WHERE pay_product_ids IS NOT NULL
),
counts AS (
  SELECT product_id,
         count(*) FILTER (WHERE kind = 'click') AS click_count,
         count(*) FILTER (WHERE kind = 'order') AS order_count,
         count(*) FILTER (WHERE kind = 'pay') AS pay_count
  FROM product_events WHERE product_id IS NOT NULL GROUP BY product_id
)
SELECT c.product_id, c.click_count, c.order_count, c.pay_count, l.product_name, l.product_status
FROM counts c LEFT JOIN loaded_products l ON c.product_id = l.product_id"""

LOAD_USERS_JOB = "WITH" + _USERS + " SELECT user_id, username, name, age, professional, city, sex FROM users"

GROUP_MEMBER_LABELS = """
SELECT addr,
       list_sort(list('addr: ' || coalesce(addr, 'null') || ' name: ' || coalesce(name, 'null')
                      || ' age: ' || coalesce(age, 'null'))) AS labels
FROM person GROUP BY addr"""

# Valid ad-click messages, one per (partition, offset).
_AD_CLICKS = """
messages AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY kafka_partition, kafka_offset) AS copy
    FROM ad_click_log) WHERE copy = 1
),
split AS (
  SELECT kafka_partition, kafka_offset, ingest_time, value,
         CASE WHEN regexp_full_match(trim(value), '[0-9]+ [0-9]+ [0-9]+ [0-9]+ [0-9]+')
              THEN string_split(trim(value), ' ') END AS f
  FROM messages
),
typed AS (
  SELECT kafka_partition, kafka_offset, ingest_time, value,
         TRY_CAST(f[1] AS BIGINT) AS event_millis, TRY_CAST(f[2] AS INTEGER) AS province,
         TRY_CAST(f[3] AS INTEGER) AS city, TRY_CAST(f[4] AS BIGINT) AS user_id, TRY_CAST(f[5] AS BIGINT) AS ad_id
  FROM split
),
clicks AS (
  SELECT kafka_partition, kafka_offset, event_millis, make_timestamp(event_millis * 1000) AS event_time,
         province, city, user_id, ad_id
  FROM typed
  WHERE event_millis IS NOT NULL AND event_millis <= 9223372036854775 AND province IS NOT NULL
    AND city IS NOT NULL AND user_id IS NOT NULL AND ad_id IS NOT NULL
)"""

STREAM_PARSE_AD_CLICKS = "WITH" + _AD_CLICKS + """
SELECT kafka_partition, kafka_offset, event_time, province, city, user_id, ad_id FROM clicks"""

STREAM_BLACKLIST_FILTER = "WITH" + _AD_CLICKS + """
SELECT kafka_partition, kafka_offset, event_time, province, city, user_id, ad_id FROM clicks
WHERE user_id NOT IN (SELECT user_id FROM ad_blacklist WHERE user_id IS NOT NULL)"""

AD_USER_DAILY_CLICKS = "WITH" + _AD_CLICKS + """
SELECT CAST(event_time AS DATE) AS date, user_id, ad_id, count(*) AS click_count
FROM clicks GROUP BY 1, 2, 3"""

AD_BLACKLIST_CANDIDATES = "WITH" + _AD_CLICKS + """,
daily AS (SELECT CAST(event_time AS DATE) AS date, user_id, ad_id, count(*) AS n FROM clicks GROUP BY 1, 2, 3)
SELECT user_id, count(DISTINCT date) AS offending_days, max(n) AS max_daily_clicks,
       user_id IN (SELECT user_id FROM ad_blacklist WHERE user_id IS NOT NULL) AS already_listed
FROM daily WHERE n > 20 GROUP BY user_id"""

AD_PROVINCE_CITY_DAILY_CLICKS = "WITH" + _AD_CLICKS + """
SELECT CAST(event_time AS DATE) AS date, province, city, ad_id, count(*) AS click_count
FROM clicks GROUP BY 1, 2, 3, 4"""

CONVERT_EPOCH_TIMES = "WITH" + _AD_CLICKS + """
SELECT kafka_partition, kafka_offset, event_millis,
       strftime(event_time, '%Y-%m-%d %H:%M:%S') AS event_text,
       CAST(epoch(date_trunc('second', event_time)) AS BIGINT) * 1000 AS back_millis
FROM clicks"""

PUBLISH_AD_CLICKS = "WITH" + _AD_CLICKS + """
SELECT concat_ws(' ', event_millis, province, city, user_id, ad_id) AS value FROM clicks"""

STREAM_AD_SOURCE = "SELECT kafka_partition, kafka_offset, ingest_time, value FROM ad_click_log"

JDBC_READ_BLACKLIST = "SELECT DISTINCT user_id FROM ad_blacklist WHERE user_id IS NOT NULL"

UPDATE_KV_FIELD = """
WITH pieces AS (
  SELECT record_id, record,
         string_split(regexp_replace(record, '[|]+$', ''), '|') AS p
  FROM profile_records
),
located AS (
  SELECT record_id, record, p,
         list_position(list_transform(p, lambda x: CASE WHEN strpos(x, '=') > 0 THEN split_part(x, '=', 1) ELSE x END), 'sex') AS pos
  FROM pieces
)
SELECT record_id,
       CASE WHEN record IS NULL THEN NULL
            ELSE array_to_string(list_transform(p, lambda x, i: CASE WHEN i = pos THEN 'sex=unknown' ELSE x END), '|') END AS record
FROM located"""

PAGE_CONVERSION_RATE = "WITH" + _RANGE + "," + _clean("raw") + """,
ordered AS (
  SELECT session_id, page_id,
         lag(page_id) OVER (PARTITION BY session_id ORDER BY action_time, page_id) AS prev_page
  FROM clean WHERE action_time IS NOT NULL AND page_id IS NOT NULL
),
steps AS (
  SELECT * FROM (VALUES (1, 1, 2, '1_2'), (2, 2, 3, '2_3'), (3, 3, 4, '3_4')) t(k, a, b, step)
),
counted AS (
  SELECT s.k, s.step,
         (SELECT count(*) FROM ordered o WHERE o.prev_page = s.a AND o.page_id = s.b) AS pair_count
  FROM steps s
),
firsts AS (SELECT count(*) AS n FROM ordered WHERE page_id = 1)
SELECT step, pair_count,
       CAST(pair_count AS DOUBLE) / NULLIF(CASE WHEN k = 1 THEN (SELECT n FROM firsts)
                                                ELSE lag(pair_count) OVER (ORDER BY k) END, 0) AS rate
FROM counted"""

# Every query above, by the name of the Spark query it checks.
DAILY_TOP_KEYWORDS = "WITH" + _CLEAN_RANGE + """,
counts AS (
  SELECT date, search_keyword, count(DISTINCT user_id) AS user_count, count(*) AS search_count
  FROM clean WHERE search_keyword IS NOT NULL GROUP BY ALL
)
SELECT date,
       row_number() OVER (PARTITION BY date ORDER BY user_count DESC, search_count DESC, search_keyword) AS rank,
       search_keyword, user_count, search_count
FROM counts QUALIFY rank <= 10"""

USER_RETENTION_JOB = "WITH" + _CLEAN_RANGE + """,
firsts AS (SELECT user_id, min(date) AS cohort_date FROM clean WHERE user_id IS NOT NULL GROUP BY user_id),
sizes AS (SELECT cohort_date, count(*) AS users FROM firsts GROUP BY cohort_date)
SELECT cohort_date, date - cohort_date AS day_number, count(DISTINCT user_id) AS active_users,
       count(DISTINCT user_id) / any_value(users) AS retention
FROM clean JOIN firsts USING (user_id) JOIN sizes USING (cohort_date)
GROUP BY cohort_date, day_number"""

CITY_TOP_PRODUCTS_JOB = "WITH" + _CLEAN_RANGE + "," + _LOADED_PRODUCTS + """,
ranked AS (
  SELECT city_id, click_product_id AS product_id, count(*) AS click_count,
         row_number() OVER (PARTITION BY city_id ORDER BY count(*) DESC, click_product_id) AS rank
  FROM clean WHERE city_id IS NOT NULL AND click_product_id IS NOT NULL GROUP BY city_id, click_product_id
)
SELECT r.city_id, r.rank, r.product_id, r.click_count, l.product_name, l.product_status
FROM ranked r LEFT JOIN loaded_products l ON r.product_id = l.product_id
WHERE r.rank <= 3"""

CATEGORY_FUNNEL_JOB = "WITH" + _CLEAN_RANGE + """,
clicked AS (
  SELECT session_id, click_category_id AS category_id, min(action_time) AS first_click
  FROM clean WHERE action_time IS NOT NULL AND click_category_id IS NOT NULL GROUP BY ALL
),
ordered AS (
  SELECT c.session_id, c.category_id, min(a.action_time) AS first_order
  FROM clicked c JOIN clean a ON a.session_id = c.session_id AND a.action_time >= c.first_click
                              AND list_contains(a.order_category_ids, c.category_id)
  GROUP BY ALL
),
paid AS (
  SELECT DISTINCT o.session_id, o.category_id
  FROM ordered o JOIN clean a ON a.session_id = o.session_id AND a.action_time >= o.first_order
                              AND list_contains(a.pay_category_ids, o.category_id)
)
SELECT category_id, count(*) AS clicked_sessions, count(o.first_order) AS ordered_sessions,
       count(p.session_id) AS paid_sessions, count(o.first_order) / count(*) AS order_rate,
       count(p.session_id) / nullif(count(o.first_order), 0) AS pay_rate
FROM clicked LEFT JOIN ordered o USING (session_id, category_id) LEFT JOIN paid p USING (session_id, category_id)
GROUP BY category_id"""

AD_PAYMENT_ATTRIBUTION_JOB = "WITH" + _CLEAN_RANGE + "," + _AD_CLICKS + """,
kept_clicks AS (
  SELECT * FROM (%s)
),
payments AS (
  SELECT row_number() OVER () AS payment, user_id, action_time FROM clean
  WHERE user_id IS NOT NULL AND action_time IS NOT NULL AND len(pay_category_ids) > 0
),
credited AS (
  SELECT ad_id, count(*) AS payments, count(DISTINCT user_id) AS users FROM (
    SELECT p.user_id, c.ad_id,
           row_number() OVER (PARTITION BY p.payment ORDER BY c.event_time DESC, c.ad_id) AS place
    FROM payments p JOIN kept_clicks c ON c.user_id = p.user_id
      AND c.event_time BETWEEN p.action_time - INTERVAL 24 HOUR AND p.action_time
  ) WHERE place = 1 GROUP BY ad_id
)
SELECT ad_id, click_count, coalesce(payments, 0) AS credited_payments, coalesce(users, 0) AS paying_users
FROM (SELECT ad_id, count(*) AS click_count FROM kept_clicks GROUP BY ad_id) LEFT JOIN credited USING (ad_id)
""" % STREAM_BLACKLIST_FILTER

PAGE_FLOW_SESSIONS = "WITH" + _CLEAN_RANGE + """,
views AS (
  SELECT DISTINCT session_id, action_time, page_id FROM clean WHERE action_time IS NOT NULL AND page_id BETWEEN 1 AND 4
),
one AS (SELECT session_id, min(action_time) AS reached FROM views WHERE page_id = 1 GROUP BY session_id),
two AS (SELECT session_id, min(action_time) AS reached FROM views JOIN one USING (session_id)
        WHERE page_id = 2 AND action_time >= reached GROUP BY session_id),
three AS (SELECT session_id, min(action_time) AS reached FROM views JOIN two USING (session_id)
          WHERE page_id = 3 AND action_time >= reached GROUP BY session_id),
four AS (SELECT session_id, min(action_time) AS reached FROM views JOIN three USING (session_id)
         WHERE page_id = 4 AND action_time >= reached GROUP BY session_id)
SELECT session_id, one.reached AS start_time, four.reached AS end_time, date_diff('second', one.reached, four.reached) AS flow_seconds
FROM one JOIN four USING (session_id)
"""

PRODUCTS_BOUGHT_TOGETHER = "WITH" + _CLEAN_RANGE + """,
payments AS (
  SELECT row_number() OVER () AS payment, pay_product_ids AS ids FROM clean WHERE len(pay_product_ids) > 0
),
items AS (SELECT DISTINCT payment, unnest(ids) AS id FROM payments),
sold AS (SELECT id, count(*) AS n FROM items GROUP BY id)
SELECT a.id AS product_id, b.id AS other_product_id, count(*) AS payment_count,
       count(*)::DOUBLE * (SELECT count(*) FROM payments) / (any_value(x.n)::DOUBLE * any_value(y.n)) AS lift
FROM items a JOIN items b ON a.payment = b.payment AND a.id < b.id
JOIN sold x ON x.id = a.id JOIN sold y ON y.id = b.id
GROUP BY a.id, b.id
"""

ACTIVE_USERS_JOB = "WITH" + _clean("user_visit_action") + """,
active AS (SELECT DISTINCT date, user_id FROM clean WHERE user_id IS NOT NULL AND date IS NOT NULL),
days AS (SELECT unnest(generate_series(DATE '2024-01-01', DATE '2024-01-30', INTERVAL 1 DAY))::DATE AS date),
counts AS (
  SELECT d.date, count(DISTINCT a.user_id) FILTER (WHERE a.date = d.date) AS daily_users,
         count(DISTINCT a.user_id) FILTER (WHERE a.date > d.date - 7) AS weekly_users,
         count(DISTINCT a.user_id) AS monthly_users
  FROM days d LEFT JOIN active a ON a.date BETWEEN d.date - 29 AND d.date GROUP BY d.date
)
SELECT *, daily_users / nullif(monthly_users, 0)::DOUBLE AS stickiness FROM counts
"""

AD_BLACKLIST_UPDATE_JOB = "WITH" + _AD_CLICKS + """,
offenders AS (
  SELECT DISTINCT user_id FROM (
    SELECT user_id FROM clicks GROUP BY CAST(event_time AS DATE), user_id, ad_id HAVING count(*) > 20)
),
stored AS (SELECT DISTINCT user_id FROM ad_blacklist WHERE user_id IS NOT NULL)
SELECT user_id, false AS added FROM stored
UNION ALL SELECT user_id, true FROM offenders WHERE user_id NOT IN (SELECT user_id FROM stored)"""

AD_STREAM_AUDIT_JOB = "WITH" + _AD_CLICKS + """,
delivered AS (SELECT kafka_partition, count(*) AS delivered_rows FROM ad_click_log GROUP BY 1),
outcomes AS (
  SELECT m.kafka_partition, c.user_id IS NULL AS malformed,
         c.user_id IN (SELECT user_id FROM ad_blacklist WHERE user_id IS NOT NULL) AS listed
  FROM messages m LEFT JOIN clicks c USING (kafka_partition, kafka_offset)
)
SELECT kafka_partition, any_value(delivered_rows) AS delivered_rows, count(*) AS message_count,
       count(*) FILTER (WHERE malformed) AS malformed_count,
       count(*) FILTER (WHERE NOT malformed AND listed) AS blacklisted_count,
       count(*) FILTER (WHERE NOT malformed AND NOT listed) AS emitted_count
FROM outcomes JOIN delivered USING (kafka_partition) GROUP BY kafka_partition"""

AD_HOURLY_CLICK_TREND = "WITH" + _AD_CLICKS + """,
timely AS (
  SELECT ad_id, date_trunc('minute', event_time) AS minute
  FROM clicks JOIN messages USING (kafka_partition, kafka_offset)
  WHERE event_time >= CAST(ingest_time AT TIME ZONE 'UTC' AS TIMESTAMP) - INTERVAL 6 HOUR
)
SELECT minute + to_minutes(ahead) AS window_end, ad_id, count(*) AS click_count
FROM timely, range(1, 61) t(ahead) GROUP BY 1, 2"""

PROVINCE_TOP_ADS_JOB = "WITH" + _AD_CLICKS + """,
counts AS (
  SELECT CAST(event_time AS DATE) AS date, province, ad_id, count(*) AS click_count FROM clicks
  WHERE user_id NOT IN (SELECT user_id FROM ad_blacklist WHERE user_id IS NOT NULL) GROUP BY 1, 2, 3
)
SELECT date, province, row_number() OVER (PARTITION BY date, province ORDER BY click_count DESC, ad_id) AS rank,
       ad_id, click_count
FROM counts QUALIFY rank <= 3"""

SESSION_PROFILES_INCREMENTAL = "WITH" + _CLEAN_RANGE + "," + _USERS + """,
touched AS (SELECT DISTINCT date, session_id FROM clean),
states AS (
  SELECT t.date, t.session_id, min(user_id) AS user_id, min(action_time) AS start_time, max(action_time) AS end_time,
         date_diff('second', min(action_time), max(action_time)) AS visit_length, count(*) AS step_length,
         coalesce(list_sort(list_distinct(list(search_keyword) FILTER (WHERE search_keyword IS NOT NULL))), []) AS search_keywords,
         coalesce(list_sort(list_distinct(list(click_category_id) FILTER (WHERE click_category_id IS NOT NULL))), []) AS click_category_ids
  FROM touched t JOIN clean c ON c.session_id = t.session_id AND c.date <= t.date
  GROUP BY t.date, t.session_id
)
SELECT s.*, u.age, u.professional, u.sex, u.city FROM states s JOIN users u ON s.user_id = u.user_id"""

_BAD_ITEM = " OR ".join(
    f"""coalesce(len(list_filter(
      list_transform(string_split(regexp_replace(regexp_replace({c}, '^,', ''), ',$', ''), ','), lambda x: trim(x)),
      lambda x: x <> '' AND NOT regexp_full_match(x, '-?[0-9]+'))) > 0, false)"""
    for c in ("order_category_ids", "order_product_ids", "pay_category_ids", "pay_product_ids")
)

ACTION_QUALITY_REPORT_JOB = f"""
WITH timed AS (SELECT *, {_TIME} AS parsed FROM user_visit_action),
repeats AS (SELECT date, count(*) AS n FROM (SELECT DISTINCT * FROM user_visit_action) GROUP BY date)
SELECT t.date, count(*) AS row_count, count(*) - any_value(n) AS repeated_rows,
       count(*) FILTER (WHERE coalesce(session_id, '') = '') AS no_session_rows,
       count(*) FILTER (WHERE parsed IS NULL) AS bad_time_rows,
       count(*) FILTER (WHERE strftime(parsed, '%Y-%m-%d') <> t.date) AS other_day_rows,
       count(*) FILTER (WHERE user_id <> -1 AND user_id NOT IN (SELECT user_id FROM user_info)) AS unknown_user_rows,
       count(*) FILTER (WHERE click_product_id <> -1 AND click_product_id NOT IN (SELECT product_id FROM product_info)) AS unknown_product_rows,
       count(*) FILTER (WHERE {_BAD_ITEM}) AS bad_list_rows
FROM timed t JOIN repeats r ON t.date IS NOT DISTINCT FROM r.date GROUP BY t.date"""

ORACLES = {
    "action_quality_report_job": ACTION_QUALITY_REPORT_JOB,
    "session_profiles_incremental": SESSION_PROFILES_INCREMENTAL,
    "daily_top_keywords": DAILY_TOP_KEYWORDS,
    "user_retention_job": USER_RETENTION_JOB,
    "city_top_products_job": CITY_TOP_PRODUCTS_JOB,
    "category_funnel_job": CATEGORY_FUNNEL_JOB,
    "scan_actions_by_date": SCAN_ACTIONS_BY_DATE,
    "scan_relative_day": SCAN_RELATIVE_DAY,
    "scan_users": SCAN_USERS,
    "normalize_actions": NORMALIZE_ACTIONS,
    "normalize_action_times": NORMALIZE_ACTION_TIMES,
    "session_aggregates": SESSION_AGGREGATES,
    "session_keywords": SESSION_KEYWORDS,
    "session_clicked_categories": SESSION_CLICKED_CATEGORIES,
    "add_date_hour": ADD_DATE_HOUR,
    "session_profiles": SESSION_PROFILES,
    "filter_age_range": FILTER_AGE_RANGE,
    "filter_professionals": FILTER_PROFESSIONALS,
    "filter_cities": FILTER_CITIES,
    "filter_sex": FILTER_SEX,
    "filter_keywords": FILTER_KEYWORDS,
    "filter_clicked_categories": FILTER_CLICKED_CATEGORIES,
    "filter_sessions_by_task": FILTER_SESSIONS_BY_TASK,
    "actions_of_filtered_sessions": ACTIONS_OF_FILTERED_SESSIONS,
    "session_count": SESSION_COUNT,
    "visit_length_histogram": VISIT_LENGTH_HISTOGRAM,
    "step_length_histogram": STEP_LENGTH_HISTOGRAM,
    "session_length_report": SESSION_LENGTH_REPORT,
    "daily_session_report_job": DAILY_SESSION_REPORT_JOB,
    "explode_category_events": EXPLODE_CATEGORY_EVENTS,
    "category_full_counts": CATEGORY_FULL_COUNTS,
    "distinct_categories": DISTINCT_CATEGORIES,
    "category_click_counts": CATEGORY_CLICK_COUNTS,
    "category_order_counts": CATEGORY_ORDER_COUNTS,
    "category_pay_counts": CATEGORY_PAY_COUNTS,
    "rank_categories": RANK_CATEGORIES,
    "category_count_records": CATEGORY_COUNT_RECORDS,
    "top_ten_categories": TOP_TEN_CATEGORIES,
    "category_top_sessions": CATEGORY_TOP_SESSIONS,
    "sessions_per_hour": SESSIONS_PER_HOUR,
    "hourly_sample_quota": HOURLY_SAMPLE_QUOTA,
    "product_status": PRODUCT_STATUS,
    "load_products_job": LOAD_PRODUCTS_JOB,
    "product_full_counts": PRODUCT_FULL_COUNTS,
    "load_users_job": LOAD_USERS_JOB,
    "group_member_labels": GROUP_MEMBER_LABELS,
    "stream_parse_ad_clicks": STREAM_PARSE_AD_CLICKS,
    "stream_blacklist_filter": STREAM_BLACKLIST_FILTER,
    "load_actions_job": NORMALIZE_ACTIONS,
    "ad_user_daily_clicks": AD_USER_DAILY_CLICKS,
    "convert_epoch_times": CONVERT_EPOCH_TIMES,
    "ad_blacklist_candidates": AD_BLACKLIST_CANDIDATES,
    "ad_province_city_daily_clicks": AD_PROVINCE_CITY_DAILY_CLICKS,
    "publish_ad_clicks": PUBLISH_AD_CLICKS,
    "jdbc_read_blacklist": JDBC_READ_BLACKLIST,
    "update_kv_field": UPDATE_KV_FIELD,
    "page_conversion_rate": PAGE_CONVERSION_RATE,
    "ad_payment_attribution_job": AD_PAYMENT_ATTRIBUTION_JOB,
    "page_flow_sessions": PAGE_FLOW_SESSIONS,
    "products_bought_together": PRODUCTS_BOUGHT_TOGETHER,
    "active_users_job": ACTIVE_USERS_JOB,
}
