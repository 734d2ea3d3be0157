"""SQL (DuckDB dialect) stating what the marketplace queries return.

Each constant computes the same rows as the function of the same purpose in
:mod:`lapse.plans.marketplace`, over the tables registered as views under
their names.  The tests run both and compare; the SQL is written
independently of the DataFrame code, in plain joins, windows and
aggregates.
"""

from __future__ import annotations

AS_OF = "DATE '2017-05-31'"


def _bucket(x: str) -> str:
    return (
        f"CASE WHEN {x} <= 10 THEN {x} WHEN {x} <= 15 THEN 11 "
        f"WHEN {x} <= 30 THEN 16 WHEN {x} > 30 THEN 31 END"
    )


def _tier(p: str, tier2: str = ">=") -> str:
    return (
        f"CASE WHEN {p} > 900 THEN 0 WHEN {p} >= 800 THEN 1 "
        f"WHEN {p} {tier2} 700 THEN 2 END"
    )


# Usable postings: a shipper and a day of exactly eight digits that is a
# real yyyyMMdd date.
_ACTIVITY = """
act AS (
  SELECT post_id, shipper_id, CAST(try_strptime(day, '%Y%m%d') AS DATE) AS day
  FROM cargo_posts
  WHERE shipper_id IS NOT NULL
    AND regexp_full_match(day, '[0-9]{8}')
    AND try_strptime(day, '%Y%m%d') IS NOT NULL
)"""

_GAPS = (
    "WITH"
    + _ACTIVITY
    + """,
days AS (SELECT DISTINCT shipper_id, day FROM act),
gaps AS (
  SELECT shipper_id, day,
         CAST(date_diff('day', lag(day) OVER (PARTITION BY shipper_id ORDER BY day), day) - 1
              AS INTEGER) AS gap
  FROM days
)"""
)

ACTIVE_DAYS = "WITH" + _ACTIVITY + "\nSELECT DISTINCT shipper_id, day FROM act"

LAST_ACTIVE = (
    "WITH" + _ACTIVITY + "\nSELECT shipper_id, max(day) AS last_day FROM act GROUP BY shipper_id"
)

ACTIVITY_GAPS = _GAPS + "\nSELECT shipper_id, day, gap FROM gaps"

GAP_BUCKETS = _GAPS + f"\nSELECT shipper_id, day, gap, {_bucket('gap')} AS bucket FROM gaps"

GAP_HISTOGRAM = (
    _GAPS
    + f"""
SELECT shipper_id, {_bucket('gap')} AS bucket, count(*) AS gap_count
FROM gaps WHERE gap IS NOT NULL GROUP BY 1, 2"""
)

GAP_SHARES = (
    _GAPS
    + f""",
hist AS (
  SELECT shipper_id, {_bucket('gap')} AS bucket, count(*) AS gap_count
  FROM gaps WHERE gap IS NOT NULL GROUP BY 1, 2
),
tot AS (SELECT shipper_id, sum(gap_count) AS total FROM hist GROUP BY 1)
SELECT h.shipper_id, h.bucket, h.gap_count,
       CAST((2000 * h.gap_count + t.total) // (2 * t.total) AS INTEGER) AS share_milli
FROM hist h JOIN tot t USING (shipper_id)"""
)

IDLE_DAYS = (
    "WITH"
    + _ACTIVITY
    + f"""
SELECT shipper_id, max(day) AS last_day,
       CAST(date_diff('day', max(day), {AS_OF}) - 1 AS INTEGER) AS idle_days
FROM act GROUP BY shipper_id"""
)

CARGO_OWNERS = (
    "SELECT DISTINCT user_id FROM shippers WHERE user_type = '2' AND user_id IS NOT NULL"
)

BACKFILL_WINDOW_ROWS = (
    "WITH"
    + _ACTIVITY
    + """
SELECT post_id, shipper_id, day FROM act
WHERE day > DATE '2017-05-02' AND day <= DATE '2017-05-15'"""
)

TRAILING_WINDOW_ROWS = (
    "WITH"
    + _ACTIVITY
    + """
SELECT post_id, shipper_id, day FROM act
WHERE day > DATE '2017-05-01' AND day <= DATE '2017-05-31'"""
)

CARGO_OWNER_ACTIVITY = (
    "WITH"
    + _ACTIVITY
    + """
SELECT post_id, shipper_id, day FROM act
WHERE shipper_id IN (SELECT user_id FROM shippers WHERE user_type = '2')"""
)

PARSED_POST_DAYS = """
SELECT post_id, day AS day_text,
       CASE WHEN regexp_full_match(day, '[0-9]{8}')
            THEN CAST(try_strptime(day, '%Y%m%d') AS DATE) END AS day
FROM cargo_posts"""

LATE_ROWS = """
WITH p AS (
  SELECT dt, CAST(strptime(CAST(dt AS VARCHAR), '%Y%m%d') AS DATE) AS part_day,
         CASE WHEN regexp_full_match(day, '[0-9]{8}')
              THEN CAST(try_strptime(day, '%Y%m%d') AS DATE) END AS day
  FROM cargo_posts
)
SELECT dt, count(*) AS rows,
       count(CASE WHEN day < part_day THEN 1 END) AS late_rows,
       CAST(max(CASE WHEN day < part_day THEN date_diff('day', day, part_day) END) AS INTEGER)
         AS max_lag_days
FROM p GROUP BY dt"""

MERGED_LAST_ACTIVE = (
    "WITH"
    + _ACTIVITY
    + """,
recent AS (
  SELECT shipper_id AS user_id, max(day) AS last_day FROM act
  WHERE day > DATE '2017-05-01' AND day <= DATE '2017-05-31'
    AND shipper_id IN (SELECT user_id FROM shippers WHERE user_type = '2')
  GROUP BY 1
)
SELECT user_id, max(last_day) AS last_day
FROM (SELECT user_id, last_day FROM recent
      UNION ALL SELECT user_id, last_day FROM gap_history)
GROUP BY user_id"""
)

# Scoring of stored profiles: the tail is the stored shares (NULL as 0) of
# entries at or above the bucket of the idle days; NULL for no entries.
_HISTORY_TAILS = f"""
WITH s AS (
  SELECT user_id, last_day, buckets,
         CAST(date_diff('day', last_day, {AS_OF}) - 1 AS INTEGER) AS idle_days
  FROM gap_history
),
t AS (
  SELECT user_id, last_day, idle_days,
         CASE WHEN len(buckets) > 0 THEN CAST(COALESCE(list_sum(list_transform(
                list_filter(buckets, lambda e: e.bucket >= {_bucket('idle_days')}),
                lambda e: COALESCE(e.share_milli, 0))), 0) AS INTEGER) END AS tail_milli
  FROM s
),
p AS (
  SELECT *, CAST(CASE WHEN tail_milli = 1000 AND idle_days >= 90 THEN 1000
                      ELSE 1000 - tail_milli END AS INTEGER) AS pm
  FROM t
)"""

TAIL_SHARES = _HISTORY_TAILS + "\nSELECT user_id, last_day, idle_days, tail_milli FROM p"

CHURN_PROBABILITY = (
    _HISTORY_TAILS
    + "\nSELECT user_id, idle_days, tail_milli,"
    + " CAST(1000 - tail_milli AS DOUBLE) / 1000 AS probability FROM p"
)

DORMANCY_OVERRIDE = (
    _HISTORY_TAILS
    + "\nSELECT user_id, idle_days, tail_milli, CAST(pm AS DOUBLE) / 1000 AS probability FROM p"
)

RISK_TIERS = (
    _HISTORY_TAILS
    + f"\nSELECT user_id, CAST(pm AS DOUBLE) / 1000 AS probability, {_tier('pm')} AS tier FROM p"
)

LEGACY_RISK_TIERS = (
    _HISTORY_TAILS
    + "\nSELECT user_id, CAST(pm AS DOUBLE) / 1000 AS probability, "
    + _tier("pm", ">")
    + " AS tier FROM p"
)

ALL_HISTORY_SCORES = (
    _HISTORY_TAILS
    + "\nSELECT user_id, last_day, idle_days, CAST(pm AS DOUBLE) / 1000 AS probability, "
    + _tier("pm")
    + " AS tier FROM p"
)

AT_RISK_HISTORY = f"SELECT * FROM ({ALL_HISTORY_SCORES}) WHERE tier IS NOT NULL"

HISTORY_SCORES = AT_RISK_HISTORY

TIER_COUNTS = f"SELECT tier, count(*) AS records FROM ({AT_RISK_HISTORY}) GROUP BY tier"

SCORE_SERIES = f"""
WITH d AS (
  SELECT CAST(x AS DATE) AS as_of
  FROM generate_series(DATE '2017-05-01', DATE '2017-05-31', INTERVAL 1 DAY) g(x)
),
s AS (
  SELECT d.as_of, h.user_id, h.last_day, h.buckets,
         CAST(date_diff('day', h.last_day, d.as_of) - 1 AS INTEGER) AS idle_days
  FROM gap_history h CROSS JOIN d
),
t AS (
  SELECT *, CASE WHEN len(buckets) > 0 THEN CAST(COALESCE(list_sum(list_transform(
                list_filter(buckets, lambda e: e.bucket >= {_bucket('idle_days')}),
                lambda e: COALESCE(e.share_milli, 0))), 0) AS INTEGER) END AS tail_milli
  FROM s
),
p AS (
  SELECT *, CAST(CASE WHEN tail_milli = 1000 AND idle_days >= 90 THEN 1000
                      ELSE 1000 - tail_milli END AS INTEGER) AS pm
  FROM t
)
SELECT as_of, user_id, last_day, idle_days, CAST(pm AS DOUBLE) / 1000 AS probability,
       {_tier('pm')} AS tier
FROM p WHERE {_tier('pm')} IS NOT NULL"""


def _profile_scores(activity: str, as_of: str) -> str:
    """Build profiles from ``act(user_id, day)`` and score them at
    ``as_of``: the whole build and score in flat SQL."""
    return f"""
WITH act AS ({activity}),
days AS (SELECT DISTINCT user_id, day FROM act),
gaps AS (
  SELECT user_id,
         date_diff('day', lag(day) OVER (PARTITION BY user_id ORDER BY day), day) - 1 AS gap
  FROM days
),
hist AS (
  SELECT user_id, {_bucket('gap')} AS bucket, count(*) AS c
  FROM gaps WHERE gap IS NOT NULL GROUP BY 1, 2
),
tot AS (SELECT user_id, sum(c) AS total FROM hist GROUP BY 1),
sh AS (
  SELECT h.user_id, h.bucket, (2000 * h.c + t.total) // (2 * t.total) AS share
  FROM hist h JOIN tot t USING (user_id)
),
sc AS (
  SELECT d.user_id, max(d.day) AS last_day,
         CAST(date_diff('day', max(d.day), {as_of}) - 1 AS INTEGER) AS idle_days
  FROM days d JOIN tot USING (user_id) GROUP BY d.user_id
),
tl AS (
  SELECT sc.*, COALESCE((SELECT sum(sh.share) FROM sh
                         WHERE sh.user_id = sc.user_id
                           AND sh.bucket >= {_bucket('sc.idle_days')}), 0) AS tail
  FROM sc
),
pm AS (
  SELECT *, CASE WHEN tail = 1000 AND idle_days >= 90 THEN 1000 ELSE 1000 - tail END AS pm
  FROM tl
)
SELECT user_id, last_day, idle_days, CAST(pm AS DOUBLE) / 1000 AS probability,
       CAST({_tier('pm')} AS INTEGER) AS tier
FROM pm WHERE {_tier('pm')} IS NOT NULL"""


ORDERS_CHURN = _profile_scores(
    """SELECT o_custkey AS user_id, CAST(o_orderdate AS DATE) AS day FROM orders
       WHERE o_custkey IS NOT NULL AND o_orderdate IS NOT NULL
         AND CAST(o_orderdate AS DATE) < DATE '2001-08-02'
         AND o_custkey IN (SELECT c_custkey FROM customer WHERE c_mktsegment = 'BUILDING')""",
    "DATE '2001-08-02'",
)

PURCHASES_CHURN = _profile_scores(
    """SELECT user_id, CAST(ts AS DATE) AS day FROM events
       WHERE event_type = 'purchase' AND user_id IS NOT NULL AND ts IS NOT NULL
         AND CAST(ts AS DATE) < DATE '2024-01-31'""",
    "DATE '2024-01-31'",
)

SUPPLIERS_CHURN = _profile_scores(
    """SELECT l_suppkey AS user_id, CAST(l_shipdate AS DATE) AS day FROM lineitem
       WHERE l_suppkey IS NOT NULL AND l_shipdate IS NOT NULL
         AND CAST(l_shipdate AS DATE) < DATE '2001-10-01'""",
    "DATE '2001-10-01'",
)

FULL_HISTORY_CHURN = _profile_scores(
    """SELECT shipper_id AS user_id, CAST(try_strptime(day, '%Y%m%d') AS DATE) AS day
       FROM cargo_posts
       WHERE shipper_id IS NOT NULL
         AND regexp_full_match(day, '[0-9]{8}')
         AND try_strptime(day, '%Y%m%d') IS NOT NULL
         AND shipper_id IN (SELECT user_id FROM shippers WHERE user_type = '2')""",
    AS_OF,
)


# Posting lines: split on '#', keeping trailing empty fields; a line is used
# with at least 14 fields, a non-empty user (field 3) and a real day (13).
FEED_LINE_FIELDS = """
WITH f AS (SELECT line, dt, string_split(line, '#') AS p FROM cargo_post_lines),
r AS (
  SELECT line, dt, p,
         CASE WHEN regexp_full_match(line, '\\s*') THEN 'blank'
              WHEN len(p) < 14 THEN 'short'
              WHEN p[4] = '' THEN 'no_user'
              WHEN NOT regexp_full_match(p[14], '[0-9]{8}')
                   OR try_strptime(p[14], '%Y%m%d') IS NULL THEN 'bad_day'
         END AS reason
  FROM f
)"""

FEED_ACTIVITY = (
    FEED_LINE_FIELDS
    + """
SELECT p[4] AS shipper_id, CAST(strptime(p[14], '%Y%m%d') AS DATE) AS day
FROM r WHERE reason IS NULL"""
)

FEED_LINE_REJECTS = FEED_LINE_FIELDS + "\nSELECT line, dt, reason FROM r WHERE reason IS NOT NULL"

FEED_USERS = """
SELECT p[1] AS user_id, p[5] AS user_type
FROM (SELECT line, string_split(line, '#') AS p FROM shipper_lines)
WHERE line <> '' AND len(p) >= 5"""

_LEGACY_HIST = (
    _GAPS
    + f""",
raw AS (
  SELECT shipper_id, {_bucket('gap')} AS bucket, count(*) AS c
  FROM gaps WHERE gap IS NOT NULL GROUP BY 1, 2
),
hist AS (
  SELECT shipper_id, bucket, CASE WHEN bucket = 11 THEN least(c, 1) ELSE c END AS gap_count
  FROM raw
),
tot AS (SELECT shipper_id, sum(gap_count) AS total FROM hist GROUP BY 1)"""
)

LEGACY_GAP_HISTOGRAM = _LEGACY_HIST + "\nSELECT shipper_id, bucket, gap_count FROM hist"

# Shares of the legacy form: a single-precision quotient, rounded to three
# decimals, in thousandths.
LEGACY_GAP_SHARES = (
    _LEGACY_HIST
    + """
SELECT h.shipper_id, h.bucket, h.gap_count,
       CAST(round(round(CAST(CAST(h.gap_count AS FLOAT) / CAST(t.total AS FLOAT) AS DOUBLE), 3)
                  * 1000) AS INTEGER) AS share_milli
FROM hist h JOIN tot t USING (shipper_id)"""
)


def _label(x: str) -> str:
    return (
        f"CASE WHEN {x} <= 10 THEN CAST({x} AS VARCHAR) WHEN {x} <= 15 THEN '[11,15]' "
        f"WHEN {x} <= 30 THEN '[16,30]' ELSE '[31,)' END"
    )


_LEGACY_TAILS = f"""
WITH s AS (
  SELECT user_id, last_day, buckets,
         CAST(date_diff('day', last_day, {AS_OF}) - 1 AS INTEGER) AS idle_days
  FROM gap_history
),
t AS (
  SELECT user_id, last_day, idle_days,
         CASE WHEN len(buckets) > 0 THEN CAST(COALESCE(list_sum(list_transform(
                list_filter(buckets, lambda e: ({_label('e.bucket')})
                                               >= ({_label('idle_days')})),
                lambda e: COALESCE(e.share_milli, 0))), 0) AS INTEGER) END AS tail_milli
  FROM s
),
p AS (
  SELECT *, CAST(CASE WHEN tail_milli = 1000 AND idle_days >= 90 THEN 1000
                      ELSE 1000 - tail_milli END AS INTEGER) AS pm
  FROM t
)"""

LEGACY_TAIL_SHARES = _LEGACY_TAILS + "\nSELECT user_id, last_day, idle_days, tail_milli FROM p"

LEGACY_SCORES = (
    _LEGACY_TAILS
    + "\nSELECT user_id, last_day, idle_days, CAST(pm AS DOUBLE) / 1000 AS probability, "
    + _tier("pm", ">")
    + " AS tier FROM p WHERE "
    + _tier("pm", ">")
    + " IS NOT NULL"
)


# The update's merge in flat form: a user with one record keeps its entries
# and stored shares; a user with several gets summed counts and new shares.
_MERGE = (
    "WITH"
    + _ACTIVITY
    + f""",
days AS (
  SELECT DISTINCT shipper_id AS user_id, day FROM act
  WHERE day > DATE '2017-05-01' AND day <= DATE '2017-05-31'
    AND shipper_id IN (SELECT user_id FROM shippers WHERE user_type = '2')
),
gaps AS (
  SELECT user_id,
         date_diff('day', lag(day) OVER (PARTITION BY user_id ORDER BY day), day) - 1 AS gap
  FROM days
),
hist AS (
  SELECT user_id, {_bucket('gap')} AS bucket, count(*) AS c
  FROM gaps WHERE gap IS NOT NULL GROUP BY 1, 2
),
tot AS (SELECT user_id, sum(c) AS total FROM hist GROUP BY 1),
recent AS (
  SELECT h.user_id, h.bucket, h.c AS gap_count,
         CAST((2000 * h.c + t.total) // (2 * t.total) AS INTEGER) AS share_milli
  FROM hist h JOIN tot t USING (user_id)
),
records AS (
  SELECT user_id, max(day) AS last_day FROM days GROUP BY 1
  UNION ALL SELECT user_id, last_day FROM gap_history
),
nrec AS (SELECT user_id, count(*) AS n, max(last_day) AS last_day FROM records GROUP BY 1),
stored AS (
  SELECT user_id, e.bucket AS bucket, e.gap_count AS gap_count, e.share_milli AS share_milli
  FROM (SELECT user_id, unnest(buckets) AS e FROM gap_history)
),
entries AS (SELECT * FROM recent UNION ALL SELECT * FROM stored),
single AS (
  SELECT e.user_id, e.bucket, e.gap_count, e.share_milli
  FROM entries e JOIN nrec USING (user_id) WHERE nrec.n = 1
),
summed AS (
  SELECT e.user_id, e.bucket, sum(e.gap_count) AS gap_count
  FROM entries e JOIN nrec USING (user_id) WHERE nrec.n > 1
  GROUP BY 1, 2 HAVING sum(e.gap_count) > 0
),
mtot AS (SELECT user_id, sum(gap_count) AS total FROM summed GROUP BY 1),
merged AS (
  SELECT user_id, bucket, gap_count, share_milli FROM single
  UNION ALL
  SELECT s.user_id, s.bucket, s.gap_count,
         CAST((2000 * s.gap_count + m.total) // (2 * m.total) AS INTEGER)
  FROM summed s JOIN mtot m USING (user_id)
)"""
)

MERGED_HISTOGRAM = (
    _MERGE + "\nSELECT user_id, bucket, gap_count, share_milli FROM merged"
)

# The daily run: the merged profiles scored at the run date, at-risk only.
DAILY_RUN = (
    _MERGE
    + f""",
sc AS (
  SELECT user_id, last_day, CAST(date_diff('day', last_day, {AS_OF}) - 1 AS INTEGER) AS idle_days
  FROM nrec WHERE user_id IN (SELECT user_id FROM merged)
),
tl AS (
  SELECT sc.*, COALESCE((SELECT sum(COALESCE(g.share_milli, 0)) FROM merged g
                         WHERE g.user_id = sc.user_id
                           AND g.bucket >= {_bucket('sc.idle_days')}), 0) AS tail
  FROM sc
),
pm AS (
  SELECT *, CASE WHEN tail = 1000 AND idle_days >= 90 THEN 1000 ELSE 1000 - tail END AS pm
  FROM tl
)
SELECT user_id, last_day, idle_days, CAST(pm AS DOUBLE) / 1000 AS probability,
       CAST({_tier('pm')} AS INTEGER) AS tier
FROM pm WHERE {_tier('pm')} IS NOT NULL"""
)


# Profile text of every history record: entries in label-text order, shares
# with three decimals (NULL as 0.000), an empty field for no entries.
PROFILE_LINES = f"""
WITH g AS (SELECT row_number() OVER () AS rid, user_id, buckets, last_day FROM gap_history),
e AS (SELECT rid, unnest(buckets) AS x FROM g),
l AS (
  SELECT rid, {_label('x.bucket')} AS label, x.gap_count AS c, COALESCE(x.share_milli, 0) AS m
  FROM e
),
j AS (
  SELECT rid,
         string_agg('(' || label || ',' || CAST(c AS VARCHAR) || ','
                    || printf('%d.%03d', m // 1000, m % 1000) || ')', chr(9) ORDER BY label)
           AS entries
  FROM l GROUP BY rid
)
SELECT g.user_id || '#' || COALESCE(j.entries, '') || '#' || strftime(g.last_day, '%Y%m%d') AS line
FROM g LEFT JOIN j USING (rid)"""

# Score text of the at-risk records: the probability as the shortest
# decimal with at least one fractional digit.
SCORE_LINES = (
    _HISTORY_TAILS
    + f"""
SELECT user_id || '#' || strftime(last_day, '%Y%m%d') || '#' || CAST(idle_days AS VARCHAR) || '#'
       || CASE WHEN pm % 1000 = 0 THEN CAST(pm // 1000 AS VARCHAR) || '.0'
               ELSE rtrim(printf('%d.%03d', pm // 1000, pm % 1000), '0') END
       || '#' || CAST({_tier('pm')} AS VARCHAR) AS line
FROM p WHERE {_tier('pm')} IS NOT NULL"""
)


# One profile entry: a label, a positive count and a share from 0 to 1.
_ENTRY = (
    r"\(([0-9]|10|\[11,15\]|\[16,30\]|\[31,\)),(0*[1-9][0-9]{0,17}),([01](\.[0-9]{1,17})?)\)"
)

# What the import reads: any whole count and any plain decimal share.
_READ = r"\(([0-9]|10|\[11,15\]|\[16,30\]|\[31,\)),([0-9]+),([0-9]+(\.[0-9]+)?)\)"
_UNREADABLE = f"""(NOT regexp_full_match(x, '{_READ}')
  OR TRY_CAST(regexp_extract(x, '{_READ}', 2) AS BIGINT) IS NULL
  OR TRY_CAST(round(TRY_CAST(regexp_extract(x, '{_READ}', 3) AS DECIMAL(38, 17)) * 1000) AS INTEGER) IS NULL)"""

_PROFILE_FIELDS = f"""
WITH f AS (
  SELECT row_number() OVER () AS rid, line, string_split(line, '#') AS p FROM profile_lines
),
r AS (
  SELECT rid, line, p, list_filter(string_split(p[2], chr(9)), lambda x: x <> '') AS pieces,
         CASE WHEN regexp_full_match(line, '\\s*') THEN 'blank'
              WHEN len(p) <> 3 OR p[1] = '' THEN 'fields'
              WHEN NOT regexp_full_match(p[3], '[0-9]{{8}}')
                   OR try_strptime(p[3], '%Y%m%d') IS NULL THEN 'bad_day'
              WHEN len(list_filter(list_filter(string_split(p[2], chr(9)), lambda x: x <> ''),
                       lambda x: NOT regexp_full_match(x, '{_ENTRY}')
                                 OR TRY_CAST(regexp_extract(x, '{_ENTRY}', 3) AS DECIMAL(20, 17)) > 1))
                   > 0 THEN 'bad_entry'
         END AS reason,
         len(p) = 3 AND p[1] <> '' AND regexp_full_match(p[3], '[0-9]{{8}}')
           AND try_strptime(p[3], '%Y%m%d') IS NOT NULL
           AND len(list_filter(list_filter(string_split(p[2], chr(9)), lambda x: x <> ''),
                               lambda x: {_UNREADABLE})) = 0 AS readable
  FROM f
)"""

PROFILE_LINE_REJECTS = _PROFILE_FIELDS + "\nSELECT line, reason FROM r WHERE reason IS NOT NULL"

# Importable records whose stored shares are more than 0.005 away from
# count / total, by exact decimal comparison.
SHARE_MISMATCHES = (
    _PROFILE_FIELDS
    + f""",
e AS (
  SELECT rid, p[1] AS user_id, CAST(strptime(p[3], '%Y%m%d') AS DATE) AS last_day,
         unnest(pieces) AS x
  FROM r WHERE readable
),
v AS (
  SELECT rid, user_id, last_day,
         CAST(regexp_extract(x, '{_READ}', 2) AS BIGINT) AS c,
         CAST(regexp_extract(x, '{_READ}', 3) AS DECIMAL(20, 6)) AS s
  FROM e
),
t AS (SELECT *, sum(c) OVER (PARTITION BY rid) AS total FROM v)
SELECT user_id, last_day, CAST(total AS BIGINT) AS gap_total,
       max(abs(CAST(s AS DOUBLE) - c / total)) AS max_error
FROM t
GROUP BY rid, user_id, last_day, total
HAVING bool_or(abs(s * total - c) > 0.005 * total)"""
)

BACKFILL_RUN = _profile_scores(
    """SELECT shipper_id AS user_id, CAST(try_strptime(day, '%Y%m%d') AS DATE) AS day
       FROM cargo_posts
       WHERE shipper_id IS NOT NULL
         AND regexp_full_match(day, '[0-9]{8}')
         AND try_strptime(day, '%Y%m%d') IS NOT NULL
         AND CAST(try_strptime(day, '%Y%m%d') AS DATE) > DATE '2017-05-02'
         AND CAST(try_strptime(day, '%Y%m%d') AS DATE) <= DATE '2017-05-15'
         AND shipper_id IN (SELECT user_id FROM shippers WHERE user_type = '2')""",
    "DATE '2017-05-16'",
)


def _profile_text(days: str) -> str:
    """Profile text lines built from ``days(user_id, day)`` (distinct)."""
    return f"""
gaps AS (
  SELECT user_id,
         date_diff('day', lag(day) OVER (PARTITION BY user_id ORDER BY day), day) - 1 AS gap
  FROM {days}
),
hist AS (
  SELECT user_id, {_bucket('gap')} AS bucket, count(*) AS c
  FROM gaps WHERE gap IS NOT NULL GROUP BY 1, 2
),
tot AS (SELECT user_id, sum(c) AS total FROM hist GROUP BY 1),
ent AS (
  SELECT h.user_id, {_label('h.bucket')} AS label, h.c,
         (2000 * h.c + t.total) // (2 * t.total) AS m
  FROM hist h JOIN tot t USING (user_id)
),
j AS (
  SELECT user_id,
         string_agg('(' || label || ',' || CAST(c AS VARCHAR) || ','
                    || printf('%d.%03d', m // 1000, m % 1000) || ')', chr(9) ORDER BY label)
           AS entries
  FROM ent GROUP BY user_id
),
last AS (SELECT user_id, max(day) AS last_day FROM {days} GROUP BY user_id)
SELECT l.user_id, l.user_id || '#' || COALESCE(j.entries, '') || '#'
                  || strftime(l.last_day, '%Y%m%d') AS line
FROM last l LEFT JOIN j USING (user_id)"""


# The build on the text feed: folders 20170502 < dt <= 20170515, cargo owners
# of the user text (field 4 exactly '2').
PROFILE_TEXT_BUILD = (
    FEED_LINE_FIELDS
    + """,
owners AS (
  SELECT DISTINCT p[1] AS user_id
  FROM (SELECT line, string_split(line, '#') AS p FROM shipper_lines)
  WHERE len(p) >= 5 AND p[5] = '2'
),
fdays AS (
  SELECT DISTINCT p[4] AS user_id, CAST(strptime(p[14], '%Y%m%d') AS DATE) AS day
  FROM r WHERE reason IS NULL AND dt > 20170502 AND dt <= 20170515
    AND p[4] IN (SELECT user_id FROM owners)
),"""
    + _profile_text("fdays")
)

# The score job on profile text: stored shares in thousandths (half up),
# at-risk records written as score lines.
PROFILE_TEXT_SCORES = (
    _PROFILE_FIELDS
    + f""",
e AS (
  SELECT rid, p[1] AS user_id, CAST(strptime(p[3], '%Y%m%d') AS DATE) AS last_day,
         unnest(pieces) AS x
  FROM r WHERE readable
),
v AS (
  SELECT rid, user_id, last_day,
         CAST(CASE WHEN regexp_extract(x, '{_READ}', 1) LIKE '[%'
                   THEN regexp_extract(regexp_extract(x, '{_READ}', 1), '\\[([0-9]+),', 1)
                   ELSE regexp_extract(x, '{_READ}', 1) END AS INTEGER) AS bucket,
         CAST(round(CAST(regexp_extract(x, '{_READ}', 3) AS DECIMAL(20, 6)) * 1000) AS INTEGER)
           AS m
  FROM e
),
rec AS (
  SELECT rid, user_id, last_day,
         CAST(date_diff('day', last_day, {AS_OF}) - 1 AS INTEGER) AS idle_days
  FROM v GROUP BY rid, user_id, last_day
),
tl AS (
  SELECT rec.*, COALESCE((SELECT sum(v.m) FROM v WHERE v.rid = rec.rid
                           AND v.bucket >= {_bucket('rec.idle_days')}), 0) AS tail
  FROM rec
),
pm AS (
  SELECT *, CASE WHEN tail = 1000 AND idle_days >= 90 THEN 1000 ELSE 1000 - tail END AS pm
  FROM tl
)
SELECT user_id,
       user_id || '#' || strftime(last_day, '%Y%m%d') || '#' || CAST(idle_days AS VARCHAR) || '#'
       || CASE WHEN pm % 1000 = 0 THEN CAST(pm // 1000 AS VARCHAR) || '.0'
               ELSE rtrim(printf('%d.%03d', pm // 1000, pm % 1000), '0') END
       || '#' || CAST({_tier('pm')} AS VARCHAR) AS line
FROM pm WHERE {_tier('pm')} IS NOT NULL"""
)


# The update on profile text: the text build's profiles folded into the
# historical profile lines (each importable line is one record).
PROFILE_TEXT_UPDATE = f"""
WITH fl AS (SELECT line, dt, string_split(line, '#') AS p FROM cargo_post_lines),
owners AS (
  SELECT DISTINCT p[1] AS user_id
  FROM (SELECT line, string_split(line, '#') AS p FROM shipper_lines)
  WHERE len(p) >= 5 AND p[5] = '2'
),
fdays AS (
  SELECT DISTINCT p[4] AS user_id, CAST(strptime(p[14], '%Y%m%d') AS DATE) AS day
  FROM fl
  WHERE dt > 20170502 AND dt <= 20170515 AND len(p) >= 14 AND p[4] <> ''
    AND regexp_full_match(p[14], '[0-9]{{8}}') AND try_strptime(p[14], '%Y%m%d') IS NOT NULL
    AND p[4] IN (SELECT user_id FROM owners)
),
gaps AS (
  SELECT user_id,
         date_diff('day', lag(day) OVER (PARTITION BY user_id ORDER BY day), day) - 1 AS gap
  FROM fdays
),
hist AS (
  SELECT user_id, {_bucket('gap')} AS bucket, count(*) AS c
  FROM gaps WHERE gap IS NOT NULL GROUP BY 1, 2
),
tot AS (SELECT user_id, sum(c) AS total FROM hist GROUP BY 1),
recent AS (
  SELECT h.user_id, h.bucket, h.c, (2000 * h.c + t.total) // (2 * t.total) AS m
  FROM hist h JOIN tot t USING (user_id)
),
pl AS (
  SELECT row_number() OVER () AS rid, line, string_split(line, '#') AS p FROM profile_lines
),
ok AS (
  SELECT rid, p[1] AS user_id, CAST(strptime(p[3], '%Y%m%d') AS DATE) AS last_day,
         list_filter(string_split(p[2], chr(9)), lambda x: x <> '') AS pieces
  FROM pl
  WHERE NOT regexp_full_match(line, '\\s*') AND len(p) = 3 AND p[1] <> ''
    AND regexp_full_match(p[3], '[0-9]{{8}}') AND try_strptime(p[3], '%Y%m%d') IS NOT NULL
    AND len(list_filter(list_filter(string_split(p[2], chr(9)), lambda x: x <> ''),
            lambda x: {_UNREADABLE})) = 0
),
stored AS (
  SELECT user_id,
         CAST(CASE WHEN regexp_extract(x, '{_READ}', 1) LIKE '[%'
                   THEN regexp_extract(regexp_extract(x, '{_READ}', 1), '\\[([0-9]+),', 1)
                   ELSE regexp_extract(x, '{_READ}', 1) END AS INTEGER) AS bucket,
         CAST(regexp_extract(x, '{_READ}', 2) AS BIGINT) AS c,
         CAST(round(CAST(regexp_extract(x, '{_READ}', 3) AS DECIMAL(20, 6)) * 1000) AS INTEGER)
           AS m
  FROM (SELECT user_id, unnest(pieces) AS x FROM ok)
),
records AS (
  SELECT user_id, max(day) AS last_day FROM fdays GROUP BY 1
  UNION ALL SELECT user_id, last_day FROM ok
),
nrec AS (SELECT user_id, count(*) AS n, max(last_day) AS last_day FROM records GROUP BY 1),
entries AS (SELECT user_id, bucket, c, m FROM recent UNION ALL SELECT user_id, bucket, c, m FROM stored),
single AS (
  SELECT e.user_id, e.bucket, e.c, e.m FROM entries e JOIN nrec USING (user_id) WHERE nrec.n = 1
),
summed AS (
  SELECT e.user_id, e.bucket, sum(e.c) AS c
  FROM entries e JOIN nrec USING (user_id) WHERE nrec.n > 1
  GROUP BY 1, 2 HAVING sum(e.c) > 0
),
mtot AS (SELECT user_id, sum(c) AS total FROM summed GROUP BY 1),
merged AS (
  SELECT user_id, bucket, c, m FROM single
  UNION ALL
  SELECT s.user_id, s.bucket, s.c, (2000 * s.c + t.total) // (2 * t.total)
  FROM summed s JOIN mtot t USING (user_id)
),
j AS (
  SELECT user_id,
         string_agg('(' || {_label('bucket')} || ',' || CAST(c AS VARCHAR) || ','
                    || printf('%d.%03d', m // 1000, m % 1000) || ')', chr(9)
                    ORDER BY {_label('bucket')}) AS entries
  FROM merged GROUP BY user_id
)
SELECT n.user_id, n.user_id || '#' || COALESCE(j.entries, '') || '#'
                  || strftime(n.last_day, '%Y%m%d') AS line
FROM nrec n LEFT JOIN j USING (user_id)"""


def _float_share(c: str, t: str) -> str:
    return (
        f"CAST(round(round(CAST(CAST({c} AS FLOAT) / CAST({t} AS FLOAT) AS DOUBLE), 3) * 1000)"
        " AS INTEGER)"
    )


# The legacy merge: recent profiles built with the capped 11-15 bucket and
# single-precision shares; users with several records keep only buckets a
# historical record has.
LEGACY_MERGED_HISTOGRAM = (
    "WITH"
    + _ACTIVITY
    + f""",
days AS (
  SELECT DISTINCT shipper_id AS user_id, day FROM act
  WHERE day > DATE '2017-05-01' AND day <= DATE '2017-05-31'
    AND shipper_id IN (SELECT user_id FROM shippers WHERE user_type = '2')
),
gaps AS (
  SELECT user_id,
         date_diff('day', lag(day) OVER (PARTITION BY user_id ORDER BY day), day) - 1 AS gap
  FROM days
),
raw AS (
  SELECT user_id, {_bucket('gap')} AS bucket, count(*) AS c
  FROM gaps WHERE gap IS NOT NULL GROUP BY 1, 2
),
hist AS (SELECT user_id, bucket, CASE WHEN bucket = 11 THEN least(c, 1) ELSE c END AS c FROM raw),
tot AS (SELECT user_id, sum(c) AS total FROM hist GROUP BY 1),
recent AS (
  SELECT h.user_id, h.bucket, h.c AS gap_count, {_float_share('h.c', 't.total')} AS share_milli,
         false AS is_history
  FROM hist h JOIN tot t USING (user_id)
),
records AS (
  SELECT DISTINCT user_id FROM days
  UNION ALL SELECT user_id FROM gap_history
),
nrec AS (SELECT user_id, count(*) AS n FROM records GROUP BY 1),
stored AS (
  SELECT user_id, e.bucket AS bucket, e.gap_count AS gap_count, e.share_milli AS share_milli,
         true AS is_history
  FROM (SELECT user_id, unnest(buckets) AS e FROM gap_history)
),
entries AS (SELECT * FROM recent UNION ALL SELECT * FROM stored),
single AS (
  SELECT e.user_id, e.bucket, e.gap_count, e.share_milli
  FROM entries e JOIN nrec USING (user_id) WHERE nrec.n = 1
),
summed AS (
  SELECT e.user_id, e.bucket, sum(e.gap_count) AS gap_count
  FROM entries e JOIN nrec USING (user_id) WHERE nrec.n > 1
  GROUP BY 1, 2 HAVING bool_or(e.is_history)
),
mtot AS (SELECT user_id, sum(gap_count) AS total FROM summed GROUP BY 1)
SELECT user_id, bucket, gap_count, share_milli FROM single
UNION ALL
SELECT s.user_id, s.bucket, s.gap_count, {_float_share('s.gap_count', 'm.total')}
FROM summed s JOIN mtot m USING (user_id)"""
)


REPEATED_HISTORY_RECORDS = """
WITH r AS (
  SELECT user_id, last_day, updated_at,
         CAST(COALESCE(list_sum(list_transform(buckets, lambda e: COALESCE(e.gap_count, 0))), 0)
              AS BIGINT) AS gaps
  FROM gap_history
)
SELECT user_id, count(*) AS records, min(gaps) AS min_gaps, max(gaps) AS max_gaps,
       max(last_day) AS last_day, max(updated_at) AS latest_update
FROM r GROUP BY user_id HAVING count(*) > 1"""


TIER_SERIES = f"SELECT as_of, tier, count(*) AS records FROM ({SCORE_SERIES}) GROUP BY as_of, tier"


# Drift of the update: each user's latest stored record against the merged
# profile, share changes summed over buckets (missing or NULL as 0).
UPDATE_DRIFT = (
    _MERGE
    + """,
latest AS (
  SELECT user_id, arg_max(buckets, updated_at) AS buckets, arg_max(last_day, updated_at) AS last_day
  FROM gap_history GROUP BY user_id
),
old AS (
  SELECT user_id, e.bucket AS bucket, COALESCE(e.gap_count, 0) AS c, COALESCE(e.share_milli, 0) AS m
  FROM (SELECT user_id, unnest(buckets) AS e FROM latest)
),
new AS (
  SELECT user_id, bucket, COALESCE(gap_count, 0) AS c, COALESCE(share_milli, 0) AS m FROM merged
),
shift AS (
  SELECT COALESCE(o.user_id, n.user_id) AS user_id,
         sum(abs(COALESCE(n.m, 0) - COALESCE(o.m, 0))) AS s
  FROM old o FULL OUTER JOIN new n ON o.user_id = n.user_id AND o.bucket = n.bucket
  GROUP BY 1
)
SELECT l.user_id,
       CAST(COALESCE((SELECT sum(c) FROM old WHERE old.user_id = l.user_id), 0) AS BIGINT)
         AS gaps_before,
       CAST(COALESCE((SELECT sum(c) FROM new WHERE new.user_id = l.user_id), 0) AS BIGINT)
         AS gaps_after,
       CAST(COALESCE(shift.s, 0) AS INTEGER) AS share_shift_milli,
       l.last_day AS last_day_before,
       nrec.last_day AS last_day_after
FROM latest l JOIN nrec USING (user_id) LEFT JOIN shift USING (user_id)"""
)


def _owners_on(dates: str) -> str:
    """Cargo owners' shares (sh) and scores (sc) on each of ``dates``."""
    return (
        "WITH"
        + _ACTIVITY
        + f""",
own AS (SELECT DISTINCT shipper_id AS user_id, day FROM act
        WHERE shipper_id IN (SELECT user_id FROM shippers WHERE user_type = '2')),
runs AS ({dates}),
g AS (
  SELECT as_of, user_id, day,
         date_diff('day', lag(day) OVER (PARTITION BY as_of, user_id ORDER BY day), day) - 1 AS gap
  FROM own JOIN runs ON day <= as_of
),
h AS (
  SELECT as_of, user_id, {_bucket('gap')} AS bucket, count(*) AS c
  FROM g WHERE gap IS NOT NULL GROUP BY 1, 2, 3
),
tot AS (SELECT as_of, user_id, sum(c) AS total FROM h GROUP BY 1, 2),
sh AS (
  SELECT as_of, user_id, bucket, (2000 * c + total) // (2 * total) AS share
  FROM h JOIN tot USING (as_of, user_id)
),
seen AS (
  SELECT as_of, user_id, max(day) AS last_day,
         CAST(date_diff('day', max(day), as_of) - 1 AS INTEGER) AS idle_days
  FROM g GROUP BY as_of, user_id
),
tails AS (
  SELECT seen.as_of, seen.user_id, last_day, idle_days,
         sum(CASE WHEN bucket >= {_bucket('idle_days')} THEN share WHEN share IS NOT NULL THEN 0 END) AS tail
  FROM seen LEFT JOIN sh ON sh.as_of = seen.as_of AND sh.user_id = seen.user_id
  GROUP BY 1, 2, 3, 4
),
pm AS (
  SELECT *, CASE WHEN tail = 1000 AND idle_days >= 90 THEN 1000 ELSE 1000 - tail END AS pm FROM tails
),
sc AS (
  SELECT *, CAST(pm AS DOUBLE) / 1000 AS probability, CAST({_tier('pm')} AS INTEGER) AS tier FROM pm
)"""
    )


def _series(first: str, last: str, step: str) -> str:
    return (
        f"SELECT CAST(unnest(generate_series(DATE '{first}', DATE '{last}', INTERVAL 1 {step})) AS DATE) AS as_of"
    )


CHURN_BACKTEST = (
    _owners_on(_series("2016-04-01", "2017-03-01", "MONTH"))
    + """
SELECT as_of,
       CASE WHEN pm IS NULL THEN 'unscored' ELSE COALESCE(CAST(tier AS VARCHAR), 'none') END AS band,
       count(*) AS users, count(back) AS returned, count(back) / count(*) AS return_rate
FROM sc LEFT JOIN (
  SELECT DISTINCT as_of, user_id, 1 AS back FROM own JOIN runs ON day > as_of AND day <= as_of + 90
) USING (as_of, user_id)
GROUP BY 1, 2"""
)

# A silence is reported on the first date that gives it a tier.
CHURN_ALERTS = (
    _owners_on(_series("2017-05-01", "2017-05-31", "DAY"))
    + """
SELECT as_of, user_id, last_day, idle_days, probability, tier FROM sc WHERE tier IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY user_id, last_day ORDER BY as_of) = 1"""
)

WINBACK_LIST = (
    _owners_on(f"SELECT {AS_OF} AS as_of")
    + """,
contact AS (
  SELECT user_id, nickname, city, phone_masked FROM shippers
  QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY updated_at DESC) = 1
),
post AS (
  SELECT shipper_id, status, price_yuan FROM cargo_posts
  QUALIFY row_number() OVER (PARTITION BY post_id ORDER BY updated_at DESC) = 1
),
worth AS (
  SELECT shipper_id AS user_id, count(*) AS n, sum(COALESCE(price_yuan, 0)) AS yuan
  FROM post WHERE status = 'completed' GROUP BY 1
)
SELECT user_id, tier, probability, last_day, nickname, city, phone_masked,
       COALESCE(n, 0) AS completed_posts, COALESCE(yuan, 0) AS completed_value
FROM sc LEFT JOIN contact USING (user_id) LEFT JOIN worth USING (user_id)
WHERE tier IS NOT NULL"""
)

# Scores every silence from -1 to 120 days; nothing changes after 90.
RISK_CALENDAR = (
    _owners_on(f"SELECT {AS_OF} AS as_of")
    + f""",
future AS (
  SELECT user_id, last_day, idle,
         sum(CASE WHEN bucket >= {_bucket('idle')} THEN share ELSE 0 END) AS tail
  FROM seen JOIN sh USING (user_id), (SELECT unnest(range(-1, 121)) AS idle)
  GROUP BY 1, 2, 3
),
risk AS (
  SELECT user_id, last_day, CAST(last_day + CAST(idle + 1 AS INTEGER) AS DATE) AS d,
         CASE WHEN tail = 1000 AND idle >= 90 THEN 1000 ELSE 1000 - tail END AS p
  FROM future
)
SELECT user_id, last_day, min(d) FILTER (p >= 700) AS tier2_from,
       min(d) FILTER (p >= 800) AS tier1_from, min(d) FILTER (p > 900) AS tier0_from
FROM risk GROUP BY 1, 2"""
)

_OWNER_DAYS = (
    "WITH"
    + _ACTIVITY
    + f""",
own AS (
  SELECT DISTINCT shipper_id AS user_id, day FROM act
  WHERE day <= {AS_OF} AND shipper_id IN (SELECT user_id FROM shippers WHERE user_type = '2')
),
home AS (
  SELECT user_id, city FROM shippers QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY updated_at DESC) = 1
)"""
)

# Every length is compared with every silence of its city.
RETURN_CURVES = (
    _OWNER_DAYS
    + f""",
silence AS (
  SELECT user_id, after IS NOT NULL AS finished, date_diff('day', day, COALESCE(after, {AS_OF})) - 1 AS n
  FROM (SELECT *, lead(day) OVER (PARTITION BY user_id ORDER BY day) AS after FROM own)
),
placed AS (SELECT city, finished, n FROM silence JOIN home USING (user_id) WHERE n >= 0),
steps AS (
  SELECT a.city, a.n, (SELECT count(*) FROM placed b WHERE b.city IS NOT DISTINCT FROM a.city AND b.n >= a.n) AS silences,
         count(*) AS returned
  FROM placed a WHERE finished GROUP BY a.city, a.n
)
SELECT city, CAST(n AS INTEGER) AS silent_days, silences, returned,
       (SELECT product(1 - b.returned / b.silences) FROM steps b
        WHERE b.city IS NOT DISTINCT FROM a.city AND b.n <= a.n) AS still_silent
FROM steps a"""
)

COHORT_RETENTION = (
    _OWNER_DAYS
    + f""",
firsts AS (SELECT user_id, date_trunc('month', min(day)) AS cohort_month FROM own GROUP BY 1),
months AS (
  SELECT cohort_month, count(*) AS owners,
         unnest(range(0, date_diff('month', cohort_month, {AS_OF}) + 1)) AS months_after
  FROM firsts GROUP BY 1
),
seen AS (
  SELECT cohort_month, date_diff('month', cohort_month, day) AS months_after, count(DISTINCT user_id) AS active
  FROM own JOIN firsts USING (user_id) GROUP BY 1, 2
)
SELECT CAST(cohort_month AS DATE) AS cohort_month, CAST(months_after AS INTEGER) AS months_after, owners,
       COALESCE(active, 0) AS active, COALESCE(active, 0) / owners AS retention
FROM months LEFT JOIN seen USING (cohort_month, months_after)"""
)

CHURN_REPORT = (
    _owners_on(_series("2016-06-01", "2017-05-01", "MONTH"))
    + """,
home AS (
  SELECT user_id, city FROM shippers QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY updated_at DESC) = 1
),
banded AS (
  SELECT as_of, user_id, city,
         CASE WHEN pm IS NULL THEN 'unscored' ELSE COALESCE(CAST(tier AS VARCHAR), 'none') END AS band
  FROM sc JOIN home USING (user_id)
)
SELECT as_of, city, grouping(city) = 1 AS all_cities, band, count(DISTINCT user_id) AS users
FROM banded GROUP BY CUBE (as_of, city, band)"""
)

POSTINGS_WITH_USER_THEN = """
WITH post AS (
  SELECT post_id, shipper_id, post_time, status FROM cargo_posts
  QUALIFY row_number() OVER (PARTITION BY post_id ORDER BY updated_at DESC) = 1
)
SELECT post_id, shipper_id, post_time, status, user_type, cert_status, city, updated_at AS user_version
FROM post LEFT JOIN shippers ON user_id = shipper_id AND updated_at <= post_time
QUALIFY row_number() OVER (PARTITION BY post_id ORDER BY updated_at DESC NULLS LAST) = 1"""

# Exact numbers, which the estimates are compared with.
ACTIVE_SHIPPERS = (
    "WITH"
    + _ACTIVITY
    + """,
days AS (SELECT DISTINCT day FROM act)
SELECT d.day, count(DISTINCT shipper_id) FILTER (a.day = d.day) AS active_1,
       count(DISTINCT shipper_id) FILTER (a.day > d.day - 7) AS active_7,
       count(DISTINCT shipper_id) FILTER (a.day > d.day - 30) AS active_30,
       count(DISTINCT shipper_id) AS active_365
FROM days d JOIN act a ON a.day <= d.day AND a.day > d.day - 365 GROUP BY 1"""
)
