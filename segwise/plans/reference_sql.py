"""Reference SQL (DuckDB dialect) stating what the jobs return.

Each constant is a self-contained query over the stored tables registered as
views under their own names (``works``, ``signup_rows``, ``walkin_rows``,
``row_edits``). Tests run them in DuckDB and compare with the Spark jobs.
They restate the rules independently, in plain SQL.
"""

# Unicode white space as Python's str.strip() understands it (RE2 syntax).
_WS = r"[\t\n\x0B\f\r \x1C-\x1F\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"


def _strip(expr: str) -> str:
    return f"regexp_replace({expr}, '^{_WS}+|{_WS}+$', '', 'g')"


def _label(expr: str) -> str:
    return f"coalesce(translate({_strip(expr)}, '<>\"''', ''), '')"


_AMOUNT = r"""CASE WHEN regexp_full_match(amount, '-?[0-9]+([.][0-9]{1,2})?')
         THEN TRY_CAST(amount AS DECIMAL(18,2)) END"""

_TIME = r"""CASE WHEN regexp_full_match(order_time, '[0-9]{4}-[0-9]{2}-[0-9]{2} ([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]')
           OR regexp_full_match(order_time, '[0-9]{4}/[0-9]{1,2}/[0-9]{1,2} ([0-9]|[01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]')
         THEN TRY_CAST(
           regexp_extract(order_time, '^([0-9]{4})', 1) || '-' ||
           lpad(regexp_extract(order_time, '^[0-9]{4}[-/]([0-9]+)', 1), 2, '0') || '-' ||
           lpad(regexp_extract(order_time, '^[0-9]{4}[-/][0-9]+[-/]([0-9]+)', 1), 2, '0') || ' ' ||
           lpad(regexp_extract(order_time, ' ([0-9]+):', 1), 2, '0') || ':' ||
           regexp_extract(order_time, ':([0-9]{2}:[0-9]{2})$', 1)
           AS TIMESTAMP) END"""

_VALID = """(email IS NOT NULL AND email <> '' AND coalesce(pay_status = '已付款', false)
      AND (coalesce(amount_value > 0, false) OR coalesce(pay_method = '現場付款', false)))"""

_CURRENT_ROWS = """
{p}images AS (SELECT * FROM signup_rows UNION ALL SELECT * FROM row_edits),
{p}current_rows AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY sheet, row_num ORDER BY synced_at DESC) AS rn FROM {p}images
  ) WHERE rn = 1
)"""


def valid_orders_ctes(p: str = "", online: str = "signup_rows") -> str:
    """CTEs {p}raw, {p}typed, {p}valid_orders, {p}scored_orders."""
    return f"""
{p}raw AS (
  SELECT sheet, row_num, email, name, phone, order_time, amount, pay_status, pay_method, synced_at,
         'online' AS layout FROM {online}
  UNION ALL
  SELECT sheet, row_num, email, name, NULL::VARCHAR AS phone, order_time, amount, pay_status, pay_method, synced_at,
         'onsite' AS layout FROM walkin_rows
),
{p}typed AS (
  SELECT *, {_label('sheet')} AS source_label, {_AMOUNT} AS amount_value, {_TIME} AS order_ts
  FROM {p}raw
),
{p}valid_orders AS (
  SELECT source_label AS source, CAST(row_num AS BIGINT) AS source_row, lower(email) AS email,
         name, phone, order_ts AS order_time, amount_value AS amount, pay_status, pay_method, synced_at
  FROM {p}typed WHERE {_VALID}
),
{p}scored_orders AS (SELECT * FROM {p}valid_orders WHERE amount IS NOT NULL)
"""


def metrics_cte(p: str, orders: str, as_of: str) -> str:
    return f"""
{p}metrics AS (
  SELECT email,
    first(name ORDER BY (order_time IS NULL) DESC, order_time DESC, source DESC, source_row DESC, name DESC)
      FILTER (WHERE name IS NOT NULL) AS name,
    coalesce(first(phone ORDER BY (order_time IS NULL) DESC, order_time DESC, source DESC, source_row DESC, phone DESC)
      FILTER (WHERE phone IS NOT NULL), '') AS phone,
    CAST(date_diff('day', CAST(max(order_time) AS DATE), DATE '{as_of}') AS INTEGER) AS recency,
    CAST(count(DISTINCT source) AS BIGINT) AS frequency,
    CAST(sum(amount) AS DOUBLE) AS monetary,
    CAST(count(*) AS BIGINT) AS times,
    CAST(sum(amount) AS DOUBLE) / count(*) AS average
  FROM {orders}
  GROUP BY email
)"""


def quartile_ctes(p: str) -> str:
    """Exact linearly interpolated quartiles and fitted edges of {p}metrics."""
    return f"""
{p}vals AS (
  SELECT 'R' AS m, CAST(recency AS DOUBLE) AS x FROM {p}metrics WHERE recency IS NOT NULL
  UNION ALL SELECT 'M', monetary FROM {p}metrics
  UNION ALL SELECT 'T', CAST(times AS DOUBLE) FROM {p}metrics
  UNION ALL SELECT 'A', average FROM {p}metrics
),
{p}ranked AS (
  SELECT m, x, row_number() OVER (PARTITION BY m ORDER BY x) - 1 AS rk, count(*) OVER (PARTITION BY m) AS n FROM {p}vals
),
{p}positions AS (
  SELECT m, n, p, CAST(floor((n - 1) * p) AS BIGINT) AS lo,
         least(CAST(floor((n - 1) * p) AS BIGINT) + 1, n - 1) AS hi,
         (n - 1) * p - floor((n - 1) * p) AS t
  FROM (SELECT DISTINCT m, n FROM {p}ranked), (SELECT unnest([0.0, 0.25, 0.5, 0.75, 1.0]) AS p)
),
{p}quartiles AS (
  SELECT pos.m, pos.p,
    CASE WHEN t >= 0.5 THEN b.x - (b.x - a.x) * (1 - t) ELSE a.x + (b.x - a.x) * t END AS v
  FROM {p}positions pos
  JOIN {p}ranked a ON a.m = pos.m AND a.rk = pos.lo
  JOIN {p}ranked b ON b.m = pos.m AND b.rk = pos.hi
),
{p}stats AS (SELECT m, min(x) AS mn, max(x) AS mx FROM {p}vals GROUP BY m),
{p}raw_edges AS (
  SELECT q.m, list_sort(list_distinct(list(q.v))) AS d, any_value(s.mn) AS mn, any_value(s.mx) AS mx
  FROM {p}quartiles q JOIN {p}stats s ON s.m = q.m GROUP BY q.m
),
{p}edges AS (
  SELECT m,
    CASE
      WHEN m = 'R' THEN d
      WHEN mn = mx THEN [mn - 0.1, mn + 0.1]
      WHEN len(d) < 4 THEN [mn, 1 * ((mx + 1 - mn) / 4) + mn, 2 * ((mx + 1 - mn) / 4) + mn,
                            3 * ((mx + 1 - mn) / 4) + mn, mx + 1]
      ELSE d
    END AS e
  FROM {p}raw_edges
)"""


def _bin(x: str, e: str) -> str:
    return f"""CASE WHEN {x} IS NULL OR len({e}) < 2 OR {x} < {e}[1] OR {x} > {e}[len({e})] THEN NULL
       ELSE greatest(1, len(list_filter({e}, lambda y: y < {x}))) END"""


def scoring_ctes(p: str) -> str:
    return f"""
{p}edge_row AS (
  SELECT
    coalesce(max(e) FILTER (WHERE m = 'R'), [0.0, 'inf'::DOUBLE]) AS re,
    count(*) FILTER (WHERE m = 'R') = 0 AS r_unknown,
    max(e) FILTER (WHERE m = 'M') AS me,
    max(e) FILTER (WHERE m = 'T') AS te,
    max(e) FILTER (WHERE m = 'A') AS ae
  FROM {p}edges
),
{p}binned AS (
  SELECT mt.*, er.r_unknown,
    {_bin("CAST(recency AS DOUBLE)", "re")} AS rbin,
    {_bin("monetary", "me")} AS m_score,
    {_bin("CAST(times AS DOUBLE)", "te")} AS t_score,
    {_bin("average", "ae")} AS a_score
  FROM {p}metrics mt, {p}edge_row er
),
{p}occupied AS (SELECT count(DISTINCT rbin) AS k FROM {p}binned),
{p}segments AS (
  SELECT email, name, phone, recency, frequency, monetary, times, average,
    CAST(CASE WHEN r_unknown THEN 1 ELSE coalesce(k + 1 - rbin, -1) END AS INTEGER) AS r_score,
    CAST(least(frequency, 4) AS INTEGER) AS f_score,
    CAST(m_score AS INTEGER) AS m_score, CAST(t_score AS INTEGER) AS t_score, CAST(a_score AS INTEGER) AS a_score,
    CAST(CASE WHEN r_unknown THEN 1 ELSE coalesce(k + 1 - rbin, -1) END AS VARCHAR) || CAST(least(frequency, 4) AS VARCHAR)
      || CAST(m_score AS VARCHAR) || CAST(t_score AS VARCHAR) || CAST(a_score AS VARCHAR) AS segment_code
  FROM {p}binned, {p}occupied
)"""


def segmentation_ctes(p: str = "", orders: str = "scored_orders", as_of: str = "2026-07-01") -> str:
    """CTEs ending in {p}segments (scores) and {p}edges, over an orders relation."""
    return ",".join([metrics_cte(p, orders, as_of), quartile_ctes(p), scoring_ctes(p)])


def with_segments(select: str, as_of: str = "2026-07-01") -> str:
    return f"WITH {valid_orders_ctes()}, {segmentation_ctes(as_of=as_of)} {select}"


def with_orders(select: str) -> str:
    return f"WITH {valid_orders_ctes()} {select}"


_FIXED = ["email", "name", "phone", "recency", "frequency", "monetary", "times", "average",
          "r_score", "f_score", "m_score", "t_score", "a_score", "segment_code"]

# ---------------------------------------------------------------- loading

UNION_SOURCES_SQL = """
SELECT sheet, row_num, email, name, phone, order_time, amount, pay_status, pay_method, ticket, note,
       NULL::VARCHAR AS seat, synced_at FROM signup_rows
UNION ALL
SELECT sheet, row_num, email, name, NULL::VARCHAR, order_time, amount, pay_status, pay_method, NULL::VARCHAR,
       NULL::VARCHAR, seat, synced_at FROM walkin_rows
"""

LOAD_ORDERS_SQL = with_orders(
    "SELECT source, source_row, email, name, phone, order_time, amount, pay_status, pay_method FROM valid_orders")

QUARANTINE_REJECTED_ROWS_SQL = with_orders(f"""
SELECT source_label AS source, CAST(row_num AS BIGINT) AS source_row, email, amount, pay_status, pay_method,
  CASE WHEN email IS NULL OR email = '' THEN 'no_email'
       WHEN NOT coalesce(pay_status = '已付款', false) THEN 'not_paid'
       ELSE 'bad_amount' END AS reason
FROM typed WHERE NOT {_VALID}
""")

PARSE_AUDIT_SQL = with_orders(f"""
SELECT source_label AS source, count(*) AS raw_rows,
  count(*) FILTER (WHERE email IS NULL OR email = '') AS blank_email,
  count(*) FILTER (WHERE amount_value IS NULL) AS bad_amount,
  count(*) FILTER (WHERE order_ts IS NULL) AS bad_time,
  count(*) FILTER (WHERE pay_status IS NOT NULL AND (pay_status <> {_strip('pay_status')} OR pay_status = '')) AS odd_status,
  count(*) FILTER (WHERE {_VALID}) AS valid_orders
FROM typed GROUP BY source_label
""")

LOAD_REPORT_SQL = with_orders(f"""
, counts AS (
  SELECT sheet, layout, count(*) AS raw_rows, count(*) FILTER (WHERE {_VALID}) AS valid_orders
  FROM typed GROUP BY sheet, layout
)
SELECT w.work_id, {_label('w.sheet')} AS source, w.layout,
  CAST(coalesce(c.raw_rows, 0) AS BIGINT) AS raw_rows, CAST(coalesce(c.valid_orders, 0) AS BIGINT) AS valid_orders,
  CASE WHEN coalesce(c.raw_rows, 0) = 0 THEN 'empty' ELSE 'loaded' END AS status
FROM works w LEFT JOIN counts c ON c.sheet = w.sheet AND c.layout = w.layout
""".replace("WITH ", "WITH ", 1)).replace("\n, counts AS", ", counts AS")

# ---------------------------------------------------------------- catalog

CLEAN_SOURCE_LABELS_SQL = f"SELECT work_id, sheet, {_label('sheet')} AS source FROM works"

VALIDATE_SHEET_HEADERS_SQL = f"""
WITH needed AS (
  SELECT unnest(['Email', '姓名', '訂單時間', '實際付款金額', '付款狀態', '付款方式']) AS hdr,
         unnest(range(1, 7)) AS pos
),
miss AS (
  SELECT w.work_id, list(n.hdr ORDER BY n.pos) AS missing
  FROM works w, needed n WHERE NOT list_contains(w.headers, n.hdr) GROUP BY w.work_id
),
h AS (SELECT work_id, unnest(headers) AS hdr, generate_subscripts(headers, 1) AS pos FROM works),
rep AS (SELECT work_id, hdr, min(pos) AS first_pos FROM h GROUP BY work_id, hdr HAVING count(*) > 1),
reps AS (SELECT work_id, list(hdr ORDER BY first_pos) AS repeated FROM rep GROUP BY work_id)
SELECT w.work_id, {_label('w.sheet')} AS source,
  coalesce(m.missing, []::VARCHAR[]) AS missing, coalesce(r.repeated, []::VARCHAR[]) AS repeated,
  m.missing IS NULL AND r.repeated IS NULL AS valid
FROM works w LEFT JOIN miss m USING (work_id) LEFT JOIN reps r USING (work_id)
"""

SOURCE_LABEL_COLLISIONS_SQL = f"""
WITH labels AS (SELECT work_id, {_label('sheet')} AS source FROM works),
fixed AS (SELECT unnest({_FIXED!r}) AS c)
SELECT DISTINCT * FROM (
  SELECT a.work_id, a.source, b.source AS clash FROM labels a JOIN labels b
    ON lower(a.source) = lower(b.source) AND a.work_id <> b.work_id
  UNION ALL SELECT work_id, source, c FROM labels JOIN fixed ON lower(source) = c
  UNION ALL SELECT work_id, source, '' FROM labels WHERE source = ''
)
"""

SHEET_SYNC_STATUS_SQL = """
WITH r AS (SELECT sheet, synced_at FROM signup_rows UNION ALL SELECT sheet, synced_at FROM walkin_rows),
rs AS (SELECT sheet, count(*) AS n, max(synced_at) AS t FROM r GROUP BY sheet),
es AS (SELECT sheet, count(*) AS n, max(synced_at) AS t FROM row_edits GROUP BY sheet)
SELECT w.work_id, CAST(coalesce(rs.n, 0) AS BIGINT) AS rows, CAST(coalesce(es.n, 0) AS BIGINT) AS edits,
  CASE WHEN rs.t IS NULL THEN es.t WHEN es.t IS NULL THEN rs.t ELSE greatest(rs.t, es.t) END AS last_synced_at
FROM works w LEFT JOIN rs ON rs.sheet = w.sheet LEFT JOIN es ON es.sheet = w.sheet
"""

WORK_KIND_SUMMARY_SQL = with_orders(f"""
, cat AS (SELECT work_id, kind, {_label('sheet')} AS source FROM works),
per AS (
  SELECT c.kind, count(DISTINCT c.work_id) AS wwo, count(DISTINCT o.email) AS customers, count(*) AS orders,
         sum(o.amount) AS amount
  FROM scored_orders o JOIN cat c ON c.source = o.source GROUP BY c.kind
),
kinds AS (SELECT kind, count(*) AS works FROM works GROUP BY kind)
SELECT k.kind, CAST(k.works AS BIGINT) AS works, CAST(coalesce(p.wwo, 0) AS BIGINT) AS works_with_orders,
  CAST(coalesce(p.customers, 0) AS BIGINT) AS customers, CAST(coalesce(p.orders, 0) AS BIGINT) AS orders,
  CAST(coalesce(p.amount, 0) AS DECIMAL(28,2)) AS amount
FROM kinds k LEFT JOIN per p USING (kind)
""").replace("\n, cat AS", ", cat AS")

ONSITE_TO_ONLINE_CONVERSION_SQL = with_orders(f"""
, cat AS (SELECT {_label('sheet')} AS source, layout FROM works),
o AS (SELECT s.*, c.layout FROM scored_orders s JOIN cat c USING (source) WHERE s.order_time IS NOT NULL),
firsts AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY email ORDER BY order_time, source, source_row) AS rn FROM o)
  WHERE rn = 1
),
flags AS (
  SELECT f.email, f.layout = 'onsite' AS onsite_first,
    f.layout = 'onsite' AND EXISTS (SELECT 1 FROM o WHERE o.email = f.email AND o.layout = 'online'
                                    AND o.order_time > f.order_time) AS converted
  FROM firsts f
)
SELECT CAST(count(*) FILTER (WHERE onsite_first) AS BIGINT) AS onsite_first,
  CAST(count(*) FILTER (WHERE converted) AS BIGINT) AS converted,
  CASE WHEN count(*) FILTER (WHERE onsite_first) > 0
       THEN count(*) FILTER (WHERE converted) / count(*) FILTER (WHERE onsite_first) END AS rate
FROM flags
""").replace("\n, cat AS", ", cat AS")

LATE_ROW_REPORT_SQL = with_orders("""
SELECT source_label AS source, CAST(count(*) AS BIGINT) AS rows,
  CAST(count(*) FILTER (WHERE epoch_us(synced_at) - epoch_us(order_ts) > 604800000000) AS BIGINT) AS late_rows,
  CAST(floor(max(epoch_us(synced_at) - epoch_us(order_ts)) / 86400000000) AS BIGINT) AS max_lag_days
FROM typed WHERE order_ts IS NOT NULL GROUP BY source_label
""")

# ---------------------------------------------------------------- reports over orders

DATASET_OVERVIEW_SQL = with_orders("""
SELECT CAST(count(*) AS BIGINT) AS orders, CAST(count(DISTINCT email) AS BIGINT) AS customers,
  CAST(count(DISTINCT source) AS BIGINT) AS sources,
  CAST(count(*) FILTER (WHERE amount IS NOT NULL) AS BIGINT) AS scored_orders,
  CAST(count(DISTINCT email) FILTER (WHERE amount IS NOT NULL) AS BIGINT) AS scored_customers,
  CAST(count(DISTINCT source) FILTER (WHERE amount IS NOT NULL) AS BIGINT) AS scored_sources
FROM valid_orders
""")

SOURCE_COUNTS_SQL = with_orders("""
SELECT source, CAST(count(*) AS BIGINT) AS orders,
  CAST(row_number() OVER (ORDER BY count(*) DESC, source) AS INTEGER) AS position
FROM valid_orders GROUP BY source
""")

LIST_SOURCES_SQL = with_orders("""
SELECT CAST(row_number() OVER (ORDER BY source) AS INTEGER) AS position, source
FROM (SELECT DISTINCT source FROM scored_orders)
""")

PARTICIPATION_PAIRS_SQL = with_orders(
    "SELECT DISTINCT email, source, CAST(1 AS INTEGER) AS participated FROM scored_orders")

PARTICIPATION_COUNTS_SQL = with_orders(
    "SELECT email, source, CAST(count(*) AS BIGINT) AS orders FROM scored_orders GROUP BY email, source")

_LATEST = "ORDER BY (order_time IS NULL) DESC, order_time DESC, source DESC, source_row DESC, {c} DESC"

LATEST_PROFILE_SQL = with_orders(f"""
SELECT email,
  first(name {_LATEST.format(c='name')}) FILTER (WHERE name IS NOT NULL) AS name,
  first(phone {_LATEST.format(c='phone')}) FILTER (WHERE phone IS NOT NULL) AS phone,
  first(pay_method {_LATEST.format(c='pay_method')}) FILTER (WHERE pay_method IS NOT NULL) AS pay_method,
  first(source {_LATEST.format(c='source')}) FILTER (WHERE source IS NOT NULL) AS source,
  max(order_time) AS latest_order_time
FROM scored_orders GROUP BY email
""")

_PREFERRED = """first(name ORDER BY (name NOT LIKE '%參加者%') DESC, (order_time IS NULL) DESC, order_time DESC,
                       source DESC, source_row DESC, name DESC) FILTER (WHERE name IS NOT NULL)"""

PREFERRED_DISPLAY_NAME_SQL = with_orders(f"SELECT email, {_PREFERRED} AS name FROM scored_orders GROUP BY email")

PLACEHOLDER_NAME_CUSTOMERS_SQL = with_orders(f"""
SELECT * FROM (
  SELECT email, first(name {_LATEST.format(c='name')}) FILTER (WHERE name IS NOT NULL) AS name,
         {_PREFERRED} AS display_name
  FROM scored_orders GROUP BY email
) WHERE name LIKE '%參加者%' AND display_name NOT LIKE '%參加者%'
""")

SOURCE_SUMMARY_SQL = with_orders("""
SELECT source, CAST(count(*) AS BIGINT) AS orders, CAST(count(DISTINCT email) AS BIGINT) AS customers,
  CAST(sum(amount) AS DECIMAL(28,2)) AS amount, CAST(sum(amount) AS DOUBLE) / count(*) AS average_amount,
  min(order_time) AS first_order_time, max(order_time) AS last_order_time
FROM scored_orders GROUP BY source
""")

MONTHLY_SOURCE_REVENUE_SQL = with_orders("""
SELECT source, strftime(order_time, '%Y-%m') AS month, CAST(count(*) AS BIGINT) AS orders,
  CAST(count(DISTINCT email) AS BIGINT) AS customers, CAST(sum(amount) AS DECIMAL(28,2)) AS amount
FROM scored_orders WHERE order_time IS NOT NULL GROUP BY ALL
""")

HEAVY_CUSTOMER_KEYS_SQL = with_orders("""
SELECT email, CAST(n AS BIGINT) AS orders, n / total AS share FROM (
  SELECT email, count(*) AS n, sum(count(*)) OVER () AS total FROM valid_orders GROUP BY email
) WHERE n > total * 0.01
""")

DUPLICATE_ORDER_GROUPS_SQL = with_orders("""
SELECT source, email, order_time, amount, pay_method, CAST(count(*) AS BIGINT) AS rows,
  list(source_row ORDER BY source_row) AS source_rows
FROM valid_orders GROUP BY source, email, order_time, amount, pay_method HAVING count(*) > 1
""")

EMAIL_CASE_VARIANTS_SQL = with_orders(f"""
SELECT lower(email) AS key, list_sort(list(DISTINCT email)) AS spellings, CAST(count(*) AS BIGINT) AS orders
FROM typed WHERE {_VALID} GROUP BY lower(email) HAVING count(DISTINCT email) > 1
""")

TOP_CUSTOMERS_PER_SOURCE_SQL = with_orders("""
SELECT source, CAST(rank AS INTEGER) AS rank, email, amount, orders FROM (
  SELECT source, email, CAST(sum(amount) AS DECIMAL(28,2)) AS amount, CAST(count(*) AS BIGINT) AS orders,
    row_number() OVER (PARTITION BY source ORDER BY sum(amount) DESC, email) AS rank
  FROM scored_orders GROUP BY source, email
) WHERE rank <= 10
""")

SOURCE_OVERLAP_SQL = with_orders("""
, pairs AS (SELECT DISTINCT email, source FROM scored_orders)
SELECT a.source AS source_a, b.source AS source_b, CAST(count(*) AS BIGINT) AS shared_customers
FROM pairs a JOIN pairs b ON a.email = b.email AND a.source < b.source GROUP BY ALL
""").replace("\n, pairs AS", ", pairs AS")

COHORT_RETENTION_SQL = with_orders("""
, d AS (SELECT email, year(order_time) * 12 + month(order_time) - 1 AS mi FROM scored_orders WHERE order_time IS NOT NULL),
c AS (SELECT email, min(mi) AS cohort FROM d GROUP BY email),
sizes AS (SELECT cohort, count(*) AS cohort_size FROM c GROUP BY cohort),
act AS (SELECT c.cohort, d.mi - c.cohort AS months_since, count(DISTINCT d.email) AS active FROM d JOIN c USING (email) GROUP BY ALL)
SELECT strftime(make_date(CAST(act.cohort // 12 AS BIGINT), CAST(act.cohort % 12 + 1 AS BIGINT), 1), '%Y-%m') AS cohort,
  CAST(months_since AS INTEGER) AS months_since, CAST(active AS BIGINT) AS active, CAST(cohort_size AS BIGINT) AS cohort_size
FROM act JOIN sizes USING (cohort)
""").replace("\n, d AS", ", d AS")

REPEAT_RATE_BY_FIRST_SOURCE_SQL = with_orders("""
, o AS (SELECT * FROM scored_orders WHERE order_time IS NOT NULL),
f AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY email ORDER BY order_time, source, source_row) AS rn FROM o) WHERE rn = 1),
flags AS (
  SELECT f.source AS first_source,
    EXISTS (SELECT 1 FROM o WHERE o.email = f.email AND o.source <> f.source AND o.order_time > f.order_time) AS back
  FROM f
)
SELECT first_source, CAST(count(*) AS BIGINT) AS customers, CAST(count(*) FILTER (WHERE back) AS BIGINT) AS "returning",
  count(*) FILTER (WHERE back) / count(*) AS rate
FROM flags GROUP BY first_source
""").replace("\n, o AS", ", o AS")

ORDER_GAPS_SQL = with_orders("""
SELECT email, source, source_row, order_time, prev AS previous_order_time,
  CAST(date_diff('second', prev, order_time) AS BIGINT) AS gap_seconds
FROM (
  SELECT *, lag(order_time) OVER (PARTITION BY email ORDER BY order_time, source, source_row) AS prev
  FROM scored_orders WHERE order_time IS NOT NULL
)
""")

# ---------------------------------------------------------------- scores

CUSTOMER_METRICS_SQL = f"WITH {valid_orders_ctes()}, {metrics_cte('', 'scored_orders', '2026-07-01')} SELECT * FROM metrics"

SEGMENT_CUSTOMERS_SQL = with_segments("SELECT * FROM segments")

DEIDENTIFIED_SCORES_SQL = with_segments(
    "SELECT recency, frequency, monetary, times, average, r_score, f_score, m_score, t_score, a_score, segment_code FROM segments")

QUALITY_REPORT_SQL = with_segments("""
SELECT
  (SELECT CAST(count(*) FILTER (WHERE amount IS NULL) AS BIGINT) FROM valid_orders) AS bad_amounts,
  (SELECT CAST(count(*) FILTER (WHERE amount IS NOT NULL AND order_time IS NULL) AS BIGINT) FROM valid_orders) AS undated_orders,
  CAST(count(*) FILTER (WHERE r_score = -1) AS BIGINT) AS r_missing,
  CAST(count(*) AS BIGINT) AS customers,
  CAST(count(*) FILTER (WHERE phone <> '') AS BIGINT) AS with_phone
FROM segments
""")

SCORE_PREVIEW_SQL = with_segments("""
SELECT CAST(position AS INTEGER) AS position, segment_code FROM (
  SELECT segment_code, row_number() OVER (ORDER BY email) AS position FROM segments
) WHERE position <= 5
""")

SCORE_DISTRIBUTION_SQL = with_segments("""
, longs AS (
  SELECT 'R' AS measure, r_score AS score FROM segments UNION ALL SELECT 'F', f_score FROM segments
  UNION ALL SELECT 'M', m_score FROM segments UNION ALL SELECT 'T', t_score FROM segments
  UNION ALL SELECT 'A', a_score FROM segments
),
counts AS (SELECT measure, score, count(*) AS customers FROM longs GROUP BY ALL),
domain AS (SELECT m AS measure, CAST(unnest(range(1, len(e))) AS INTEGER) AS score FROM edges WHERE m IN ('M', 'T', 'A'))
SELECT measure, CAST(score AS INTEGER) AS score, CAST(coalesce(customers, 0) AS BIGINT) AS customers
FROM counts FULL OUTER JOIN domain USING (measure, score)
""").replace("\n, longs AS", ", longs AS")

FITTED_EDGES_SQL = with_segments("""
, all_edges AS (
  SELECT m, e FROM edges UNION ALL SELECT 'F', [0.5, 1.5, 2.5, 3.5, 'inf'::DOUBLE]
  UNION ALL SELECT 'R', [0.0, 'inf'::DOUBLE] WHERE NOT EXISTS (SELECT 1 FROM edges WHERE m = 'R')
)
SELECT m AS measure, CAST(generate_subscripts(e, 1) - 1 AS INTEGER) AS position, unnest(e) AS edge FROM all_edges
""").replace("\n, all_edges AS", ", all_edges AS")

QUANTILE_EDGES_SQL = with_segments("""
SELECT CASE m WHEN 'R' THEN 'recency' WHEN 'M' THEN 'monetary' WHEN 'T' THEN 'times' ELSE 'average' END AS measure,
  CAST(p AS DOUBLE) AS p, v AS value
FROM quartiles
""")

SEGMENT_SIZES_SQL = with_segments("""
SELECT segment_code, CAST(count(*) AS BIGINT) AS customers,
  CAST(sum(CAST(monetary AS DECIMAL(28,2))) AS DOUBLE) AS monetary,
  count(*) / sum(count(*)) OVER () AS share
FROM segments GROUP BY segment_code
""")

TOP_CUSTOMERS_BY_MONETARY_SQL = with_segments("""
SELECT CAST(rank AS INTEGER) AS rank, email, monetary, times, frequency, segment_code FROM (
  SELECT *, row_number() OVER (ORDER BY monetary DESC, email) AS rank FROM segments
) WHERE rank <= 100
""")

WIN_BACK_CANDIDATES_SQL = with_segments("""
SELECT email, name, phone, recency, monetary, segment_code FROM segments
WHERE r_score = 1 AND m_score = (SELECT len(e) - 1 FROM edges WHERE m = 'M')
""")

# ---------------------------------------------------------------- sheet edits

MERGE_SHEET_EDITS_SQL = "WITH " + _CURRENT_ROWS.format(p="") + " SELECT * FROM current_rows"

_FIRST_CURRENT = """
fc AS (
  SELECT sheet, row_num,
    arg_min(pay_status, synced_at) AS first_status, arg_max(pay_status, synced_at) AS current_status
  FROM (SELECT * FROM signup_rows UNION ALL SELECT * FROM row_edits) GROUP BY sheet, row_num
)"""

STATUS_CHANGES_SQL = f"""WITH {_FIRST_CURRENT}
SELECT first_status AS from_status, current_status AS to_status, CAST(count(*) AS BIGINT) AS rows
FROM fc WHERE first_status <> current_status GROUP BY ALL
"""

REFUND_SUMMARY_SQL = f"""WITH {_FIRST_CURRENT}
SELECT {_label('sheet')} AS source, CAST(count(*) AS BIGINT) AS rows,
  CAST(count(*) FILTER (WHERE current_status = '已付款') AS BIGINT) AS paid_now,
  CAST(count(*) FILTER (WHERE first_status = '已付款' AND current_status = '已退款') AS BIGINT) AS refunded_after_paid,
  CAST(count(*) FILTER (WHERE first_status = '已付款' AND current_status = '已取消') AS BIGINT) AS cancelled_after_paid
FROM fc GROUP BY ALL
"""

SEGMENT_AFTER_EDITS_SQL = (
    "WITH " + _CURRENT_ROWS.format(p="") + ", "
    + valid_orders_ctes("", "(SELECT * EXCLUDE (ticket, note) FROM current_rows)") + ", "
    + segmentation_ctes() + " SELECT * FROM segments"
)

SEGMENT_CHANGES_AFTER_EDITS_SQL = (
    "WITH " + _CURRENT_ROWS.format(p="") + ", "
    + valid_orders_ctes("", "signup_rows") + ", " + segmentation_ctes() + ", "
    + valid_orders_ctes("x_", "(SELECT * EXCLUDE (ticket, note) FROM current_rows)") + ", "
    + segmentation_ctes("x_", "x_scored_orders") + """
SELECT coalesce(b.email, a.email) AS email, b.segment_code AS code_before, a.segment_code AS code_after
FROM segments b FULL OUTER JOIN x_segments a ON a.email = b.email
WHERE b.segment_code IS DISTINCT FROM a.segment_code
"""
)

SEGMENT_TRANSITIONS_SQL = (
    "WITH " + valid_orders_ctes() + ", " + segmentation_ctes() + ", "
    + "early_orders AS (SELECT * FROM scored_orders WHERE order_time IS NOT NULL AND order_time < TIMESTAMP '2025-07-01 00:00:00'), "
    + segmentation_ctes("b_", "early_orders", "2025-07-01") + """
SELECT b.segment_code AS code_before, a.segment_code AS code_after, CAST(count(*) AS BIGINT) AS customers
FROM segments a LEFT JOIN b_segments b ON a.email = b.email GROUP BY ALL
"""
)

# ---------------------------------------------------------------- streaming results (final state)

STREAM_CUSTOMER_MEASURES_SQL = with_orders("""
SELECT email, CAST(count(*) AS BIGINT) AS times, CAST(count(DISTINCT source) AS BIGINT) AS frequency,
  CAST(sum(amount) AS DOUBLE) AS monetary, min(order_time) AS first_order_time,
  max(order_time) AS last_order_time, max(synced_at) AS last_synced_at
FROM scored_orders GROUP BY email
""")

STREAM_DAILY_SOURCE_REVENUE_SQL = with_orders("""
SELECT source, CAST(order_time AS DATE) AS order_date,
  CAST(count(*) FILTER (WHERE NOT late) AS BIGINT) AS orders,
  CAST(coalesce(sum(amount) FILTER (WHERE NOT late), 0) AS DECIMAL(28,2)) AS amount,
  CAST(count(*) FILTER (WHERE late) AS BIGINT) AS late_orders
FROM (SELECT *, epoch_us(synced_at) - epoch_us(order_time) > 604800000000 AS late
      FROM scored_orders WHERE order_time IS NOT NULL)
GROUP BY ALL
""")

STREAM_FIRST_ORDERS_SQL = with_orders("""
SELECT email, source, source_row, order_time, synced_at FROM (
  SELECT *, row_number() OVER (PARTITION BY email ORDER BY synced_at, source, source_row) AS rn FROM valid_orders
) WHERE rn = 1
""")

STREAM_APPLY_EDITS_SQL = MERGE_SHEET_EDITS_SQL
