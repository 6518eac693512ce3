"""Reference SQL of the warehouse queries, for DuckDB over the same tables.

Each constant states in plain SQL what one query returns; the test suite
runs it with DuckDB on views named after the tables (``yellow_trips``,
``dim_payment_type``, ...) and compares the result with the Spark job.
Rounding is done on integer cents, half away from zero, so both engines
round exactly once from exact values.
"""

# avg2 of a decimal(10,2) column: exact mean rounded half away from zero to 2 places.
def _avg2(col: str) -> str:
    s = f"sum(CAST({col} * 100 AS HUGEINT))"
    n = f"count({col})"
    return f"(sign({s}) * ((2 * abs({s}) + {n}) // (2 * {n})) / 100.0)"


def _pct(part: str, whole: str) -> str:
    return f"(sign({part}) * ((2 * 10000 * abs({part}) + {whole}) // (2 * {whole})) / 100.0)"


# The valid staged trips, keyed, in the 21 fact columns.
FACT = """
fact AS (
  SELECT
    CAST(year(tpep_pickup_datetime) * 10000 + month(tpep_pickup_datetime) * 100 + day(tpep_pickup_datetime) AS INTEGER) AS pickup_date_id,
    CAST(hour(tpep_pickup_datetime) * 60 + minute(tpep_pickup_datetime) AS INTEGER) AS pickup_time_id,
    CAST(year(tpep_dropoff_datetime) * 10000 + month(tpep_dropoff_datetime) * 100 + day(tpep_dropoff_datetime) AS INTEGER) AS dropoff_date_id,
    CAST(hour(tpep_dropoff_datetime) * 60 + minute(tpep_dropoff_datetime) AS INTEGER) AS dropoff_time_id,
    vendor_id, payment_type AS payment_type_id, rate_code_id,
    pickup_longitude, pickup_latitude, dropoff_longitude, dropoff_latitude,
    passenger_count, trip_distance,
    CAST(epoch(tpep_dropoff_datetime - tpep_pickup_datetime) AS BIGINT) AS seconds,
    fare_amount, extra, mta_tax, tip_amount, tolls_amount, improvement_surcharge, total_amount
  FROM yellow_trips
  WHERE trip_distance > 0 AND trip_distance < 100
    AND fare_amount > 0
    AND passenger_count > 0
    AND pickup_longitude BETWEEN -74.3 AND -73.7 AND dropoff_longitude BETWEEN -74.3 AND -73.7
    AND pickup_latitude BETWEEN 40.5 AND 40.9 AND dropoff_latitude BETWEEN 40.5 AND 40.9
    AND tpep_dropoff_datetime > tpep_pickup_datetime
    AND rate_code_id IN (SELECT rate_code_id FROM dim_rate_code)
    AND payment_type IN (SELECT payment_type_id FROM dim_payment_type)
)"""

FACT_ROW_COUNT = f"WITH {FACT} SELECT count(*) AS n FROM fact"

REVENUE_BY_HOUR = f"""
WITH {FACT}
SELECT CAST(pickup_time_id // 60 AS INTEGER) AS hour,
       CAST(count(*) AS BIGINT) AS trips,
       {_avg2('total_amount')} AS avg_revenue,
       CAST(sign(sum(CAST(total_amount * 100 AS HUGEINT)))
            * ((2 * abs(sum(CAST(total_amount * 100 AS HUGEINT))) + 100) // 200) AS DOUBLE) AS total_revenue
FROM fact GROUP BY 1 ORDER BY 1
"""

TREND_BY_WEEKDAY = f"""
WITH {FACT}, d AS (SELECT *, make_date(pickup_date_id // 10000, pickup_date_id // 100 % 100, pickup_date_id % 100) AS dt FROM fact)
SELECT CAST(isodow(dt) AS INTEGER) AS day_of_week, dayname(dt) AS day_name, isodow(dt) IN (6, 7) AS is_weekend,
       CAST(count(*) AS BIGINT) AS trips, {_avg2('total_amount')} AS avg_revenue, {_avg2('tip_amount')} AS avg_tip
FROM d GROUP BY 1, 2, 3 ORDER BY 1
"""

PAYMENT_DISTRIBUTION = f"""
WITH {FACT}, g AS (
  SELECT p.payment_name, count(*) AS trips,
         {_avg2('total_amount')} AS avg_revenue, {_avg2('tip_amount')} AS avg_tip
  FROM fact f JOIN dim_payment_type p ON f.payment_type_id = p.payment_type_id
  GROUP BY 1)
SELECT payment_name, CAST(trips AS BIGINT) AS trips, {_pct('trips', '(SELECT sum(trips) FROM g)')} AS trip_pct,
       avg_revenue, avg_tip
FROM g ORDER BY trips DESC, payment_name
"""

SHARE_OF_TOTAL = f"""
WITH {FACT}, g AS (SELECT payment_type_id, count(*) AS trips FROM fact GROUP BY 1)
SELECT payment_type_id, CAST(trips AS BIGINT) AS trips, {_pct('trips', '(SELECT sum(trips) FROM g)')} AS trip_pct FROM g
"""

TIP_BY_VENDOR = f"""
WITH {FACT}, g AS (
  SELECT v.vendor_name, count(*) AS trips,
         sum(CAST(tip_amount * 100 AS HUGEINT)) AS st, count(tip_amount) AS nt,
         sum(CAST(total_amount * 100 AS HUGEINT)) AS sr, count(total_amount) AS nr,
         {_avg2('tip_amount')} AS avg_tip, {_avg2('trip_distance')} AS avg_distance, {_avg2('total_amount')} AS avg_revenue
  FROM fact f JOIN dim_vendor v ON f.vendor_id = v.vendor_id GROUP BY 1)
SELECT vendor_name, CAST(trips AS BIGINT) AS trips, avg_tip, avg_distance, avg_revenue,
       CASE WHEN sr = 0 OR nt = 0 THEN NULL
            ELSE sign(st * nr) * sign(sr * nt) * ((2 * 10000 * abs(st * nr) + abs(sr * nt)) // (2 * abs(sr * nt))) / 100.0
       END AS tip_pct
FROM g ORDER BY avg_tip DESC NULLS FIRST, vendor_name
"""

RUSH_HOUR_IMPACT = f"""
WITH {FACT}, s AS (
  SELECT (pickup_time_id // 60) IN (7, 8, 9, 16, 17, 18, 19) AS is_rush_hour, count(*) AS trips,
         sum(CAST(trip_distance * 100 AS HUGEINT)) AS sd, count(trip_distance) AS nd,
         sum(CAST(seconds AS HUGEINT)) AS ss, count(seconds) AS ns,
         {_avg2('trip_distance')} AS avg_distance, {_avg2('total_amount')} AS avg_revenue
  FROM fact WHERE seconds > 0 AND seconds < 180 * 60 GROUP BY 1)
SELECT is_rush_hour, CAST(trips AS BIGINT) AS trips, avg_distance,
       sign(ss) * ((2 * 100 * abs(ss) + 60 * ns) // (2 * 60 * ns)) / 100.0 AS avg_minutes,
       CASE WHEN ss = 0 THEN NULL
            ELSE sign(sd) * sign(ss) * ((2 * 1000 * 60 * abs(sd) * ns + 100 * nd * abs(ss)) // (2 * 100 * nd * abs(ss))) / 1000.0
       END AS miles_per_minute,
       avg_revenue
FROM s ORDER BY is_rush_hour DESC
"""

REVENUE_BY_DAY = f"""
WITH {FACT}
SELECT pickup_date_id, CAST(count(*) AS BIGINT) AS trips, CAST(sum(total_amount) AS DECIMAL(20,2)) AS revenue,
       {_avg2('total_amount')} AS avg_revenue
FROM fact GROUP BY 1
"""

PICKUP_GRID_COUNTS = f"""
WITH {FACT}
SELECT CAST(floor(pickup_longitude * 100) AS INTEGER) AS cell_lon, CAST(floor(pickup_latitude * 100) AS INTEGER) AS cell_lat,
       CAST(count(*) AS BIGINT) AS trips, {_avg2('fare_amount')} AS avg_fare
FROM fact GROUP BY 1, 2
"""

HIGH_WATER_SKIPPED = f"""
WITH {FACT}, mark AS (SELECT coalesce(max(pickup_date_id), 0) AS m FROM fact_trips_prior)
SELECT pickup_date_id, CAST(count(*) AS BIGINT) AS skipped
FROM fact WHERE pickup_date_id <= (SELECT m FROM mark) GROUP BY 1
"""

DATE_BOUNDS = """
SELECT least(min(CAST(tpep_pickup_datetime AS DATE)), min(CAST(tpep_dropoff_datetime AS DATE))) AS min_date,
       greatest(max(CAST(tpep_pickup_datetime AS DATE)), max(CAST(tpep_dropoff_datetime AS DATE))) AS max_date
FROM yellow_trips
"""

DUPLICATE_TRIPS = """
SELECT *, CAST(count(*) AS BIGINT) AS copies FROM yellow_trips
GROUP BY ALL HAVING count(*) > 1
"""

# Staged rows that keep one cleaning rule; NULL operands drop the row.
FILTER_DISTANCE = "SELECT * FROM yellow_trips WHERE trip_distance > 0 AND trip_distance < 100"
FILTER_FARE = "SELECT * FROM yellow_trips WHERE fare_amount > 0"
FILTER_PASSENGERS = "SELECT * FROM yellow_trips WHERE passenger_count > 0"
FILTER_BBOX = """SELECT * FROM yellow_trips
WHERE pickup_longitude BETWEEN -74.3 AND -73.7 AND dropoff_longitude BETWEEN -74.3 AND -73.7
  AND pickup_latitude BETWEEN 40.5 AND 40.9 AND dropoff_latitude BETWEEN 40.5 AND 40.9"""
FILTER_CHRONOLOGY = "SELECT * FROM yellow_trips WHERE tpep_dropoff_datetime > tpep_pickup_datetime"
SEMI_KNOWN_CODES = """SELECT * FROM yellow_trips
WHERE rate_code_id IN (SELECT rate_code_id FROM dim_rate_code)
  AND payment_type IN (SELECT payment_type_id FROM dim_payment_type)"""

TABLE_ROW_COUNTS = f"""
WITH {FACT}, b AS ({DATE_BOUNDS})
SELECT 'staging.yellow_trips' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM yellow_trips
UNION ALL SELECT 'dwh.fact_trips', CAST(count(*) AS BIGINT) FROM fact
UNION ALL SELECT 'dwh.dim_date', CAST(coalesce(max_date - min_date + 1, 0) AS BIGINT) FROM b
UNION ALL SELECT 'dwh.dim_time', CAST(1440 AS BIGINT)
"""

# The fact after builds, appends and repairs -----------------------------------

# Whole seconds as minutes to ten places, half away from zero; valid trips last longer than 0.
_TEN_PLACES = "((2 * CAST(seconds AS HUGEINT) * 10000000000 + 60) // 120)"
_MINUTES = (
    f"CAST(CAST({_TEN_PLACES} // 10000000000 AS VARCHAR) || '.' || "
    f"lpad(CAST({_TEN_PLACES} % 10000000000 AS VARCHAR), 10, '0') AS DECIMAL(20,10))"
)
_VALID = f"""{FACT}, valid AS (
  SELECT pickup_date_id, pickup_time_id, dropoff_date_id, dropoff_time_id, vendor_id, payment_type_id, rate_code_id,
         pickup_longitude, pickup_latitude, dropoff_longitude, dropoff_latitude, passenger_count, trip_distance,
         {_MINUTES} AS trip_duration_min,
         fare_amount, extra, mta_tax, tip_amount, tolls_amount, improvement_surcharge, total_amount
  FROM fact),
appended AS (
  SELECT * FROM fact_trips_prior
  UNION ALL SELECT * FROM valid WHERE pickup_date_id > (SELECT coalesce(max(pickup_date_id), 0) FROM fact_trips_prior)),
repaired AS (SELECT * FROM fact_trips_prior UNION ALL (SELECT * FROM valid EXCEPT ALL SELECT * FROM fact_trips_prior))"""

FACT_TRIPS = f"WITH {_VALID} SELECT * FROM valid"
FACT_INCREMENTAL = f"WITH {_VALID} SELECT * FROM appended"
FACT_BACKFILL = f"WITH {_VALID} SELECT * FROM repaired"
# The week of 8 to 14 March 2021 is issued again.
FACT_REISSUE = f"""WITH {_VALID}
SELECT * FROM fact_trips_prior WHERE pickup_date_id NOT BETWEEN 20210308 AND 20210314
UNION ALL SELECT * FROM valid WHERE pickup_date_id BETWEEN 20210308 AND 20210314"""

_SUMS = "CAST(count(*) AS BIGINT) AS trips, " + ", ".join(
    f"CAST(sum({c}) AS DECIMAL(20,2)) AS sum_{c}" for c in ("total_amount", "trip_distance", "fare_amount")
)
PUBLISHED_FACT_CHECKSUMS = f"""WITH {_VALID}
SELECT 'build' AS step, {_SUMS} FROM fact_trips_prior
UNION ALL SELECT 'append', {_SUMS} FROM appended
UNION ALL SELECT 'backfill', {_SUMS} FROM repaired
UNION ALL SELECT 'refresh', {_SUMS} FROM valid"""

_TIMED = "FILTER (trip_duration_min > 0 AND trip_duration_min < 180)"
REPORT_TOTALS = f"""WITH {_VALID}
SELECT pickup_date_id, CAST(pickup_time_id // 60 AS INTEGER) AS pickup_hour, vendor_id, payment_type_id,
       count(*) AS trips, coalesce(sum(total_amount), 0) AS revenue, count(total_amount) AS revenue_trips,
       coalesce(sum(tip_amount), 0) AS tips, count(tip_amount) AS tip_trips, coalesce(sum(trip_distance), 0) AS distance,
       count(*) {_TIMED} AS timed_trips, coalesce(sum(trip_distance) {_TIMED}, 0) AS timed_distance,
       coalesce(sum(trip_duration_min) {_TIMED}, 0) AS timed_minutes,
       coalesce(sum(total_amount) {_TIMED}, 0) AS timed_revenue, count(total_amount) {_TIMED} AS timed_revenue_trips
FROM repaired GROUP BY ALL"""

# Dimensions and joins -----------------------------------------------------------

_CALENDAR = """CAST(strftime(day, '%Y%m%d') AS INTEGER) AS date_id, CAST(day AS DATE) AS full_date,
  CAST(day(day) AS SMALLINT) AS day, CAST(month(day) AS SMALLINT) AS month, CAST(quarter(day) AS SMALLINT) AS quarter,
  CAST(year(day) AS SMALLINT) AS year, CAST(isodow(day) AS SMALLINT) AS day_of_week, rpad(dayname(day), 9, ' ') AS day_name,
  isodow(day) IN (6, 7) AS is_weekend"""
DIM_DATE = f"SELECT {_CALENDAR} FROM (SELECT unnest(generate_series(min_date, max_date, INTERVAL 1 DAY)) AS day FROM ({DATE_BOUNDS}))"
_KEY_DATE = "strptime(CAST({} AS VARCHAR), '%Y%m%d')"
DIM_DATE_COVER = f"""
WITH b AS ({DATE_BOUNDS} UNION ALL
  SELECT least(min({_KEY_DATE.format('pickup_date_id')}), min({_KEY_DATE.format('dropoff_date_id')})),
         greatest(max({_KEY_DATE.format('pickup_date_id')}), max({_KEY_DATE.format('dropoff_date_id')})) FROM fact_trips_prior)
SELECT {_CALENDAR} FROM (SELECT unnest(generate_series(min(min_date), max(max_date), INTERVAL 1 DAY)) AS day FROM b)"""

JOIN_TIME = f"""WITH {FACT}, h AS (SELECT *, CAST(pickup_time_id // 60 AS SMALLINT) AS hour FROM fact)
SELECT pickup_time_id, hour,
       CASE WHEN hour BETWEEN 5 AND 8 THEN 'Sáng sớm' WHEN hour BETWEEN 9 AND 11 THEN 'Sáng' WHEN hour IN (12, 13) THEN 'Trưa'
            WHEN hour BETWEEN 14 AND 17 THEN 'Chiều' WHEN hour BETWEEN 18 AND 21 THEN 'Tối' ELSE 'Đêm khuya' END AS time_period,
       hour IN (7, 8, 9, 16, 17, 18, 19) AS is_rush_hour, total_amount
FROM h"""
JOIN_DATE = f"""WITH {FACT}, d AS ({DIM_DATE})
SELECT pickup_date_id, full_date, day_of_week, day_name, is_weekend, total_amount FROM fact JOIN d ON pickup_date_id = date_id"""
JOIN_PAYMENT = f"WITH {FACT} SELECT payment_type_id, payment_name, total_amount, tip_amount FROM fact JOIN dim_payment_type USING (payment_type_id)"
JOIN_VENDOR = f"""WITH {FACT}
SELECT vendor_id, vendor_name, tip_amount, trip_distance, total_amount FROM fact JOIN dim_vendor USING (vendor_id)"""
JOIN_ROLE_PLAYING = f"""WITH {FACT}, d AS ({DIM_DATE})
SELECT pickup_date_id, pickup_time_id, dropoff_date_id, dropoff_time_id, p.full_date AS pickup_full_date, q.full_date AS dropoff_full_date,
       CAST(pickup_time_id // 60 AS SMALLINT) AS pickup_hour, CAST(dropoff_time_id // 60 AS SMALLINT) AS dropoff_hour,
       p.is_weekend AS pickup_is_weekend, q.is_weekend AS dropoff_is_weekend
FROM fact JOIN d p ON pickup_date_id = p.date_id JOIN d q ON dropoff_date_id = q.date_id"""
STAGING_RENAME = "SELECT * RENAME (payment_type AS payment_type_id) FROM yellow_trips"

REPORT_ORDER = " UNION ALL ".join(
    f"SELECT '{name}' AS report, CAST(row_number() OVER (ORDER BY {order}) AS INTEGER) AS position, CAST({group} AS VARCHAR) AS grp FROM ({sql})"
    for name, sql, group, order in [
        ("revenue_by_hour", REVENUE_BY_HOUR, "hour", "hour"),
        ("trend_by_weekday", TREND_BY_WEEKDAY, "day_of_week", "day_of_week"),
        ("payment_distribution", PAYMENT_DISTRIBUTION, "payment_name", "trips DESC, payment_name"),
        ("tip_by_vendor", TIP_BY_VENDOR, "vendor_name", "avg_tip DESC NULLS FIRST, vendor_name"),
        ("rush_hour_impact", RUSH_HOUR_IMPACT, "is_rush_hour", "is_rush_hour DESC"),
    ]
)

# Checks -------------------------------------------------------------------------

_FACT_KEYS = ("pickup_date_id", "pickup_time_id", "dropoff_date_id", "dropoff_time_id", "vendor_id", "payment_type_id", "rate_code_id")
_NAMED_KEYS = [
    ("dim_date", "date_id"), ("dim_date", "full_date"), ("dim_time", "time_id"),
    ("dim_vendor", "vendor_id"), ("dim_payment_type", "payment_type_id"), ("dim_rate_code", "rate_code_id"),
]
_DIMENSIONS = f"{FACT}, dim_date AS ({DIM_DATE}), dim_time AS (SELECT CAST(unnest(range(1440)) AS INTEGER) AS time_id)"
CHECK_NOT_NULL = f"WITH {_DIMENSIONS} " + " UNION ALL ".join(
    f"SELECT '{label}' AS table_name, '{column}' AS column_name, count(*) FILTER ({column} IS NULL) AS failures FROM {table}"
    for label, table, column in [("fact_trips", "fact", c) for c in _FACT_KEYS] + [(t, t, c) for t, c in _NAMED_KEYS]
)
CHECK_UNIQUE = f"WITH {_DIMENSIONS} " + " UNION ALL ".join(
    f"SELECT '{table}' AS table_name, '{column}' AS column_name, count(*) AS failures FROM "
    f"(SELECT {column} FROM {table} WHERE {column} IS NOT NULL GROUP BY 1 HAVING count(*) > 1)"
    for table, column in _NAMED_KEYS if column != "full_date"
)
CHECK_RELATIONSHIPS = f"WITH {_DIMENSIONS} " + " UNION ALL ".join(
    f"SELECT '{column}' AS column_name, '{table}.{key}' AS parent, "
    f"count(*) FILTER ({column} IS NOT NULL AND {column} NOT IN (SELECT {key} FROM {table})) AS failures FROM fact"
    for column, table, key in [
        ("pickup_date_id", "dim_date", "date_id"), ("dropoff_date_id", "dim_date", "date_id"),
        ("pickup_time_id", "dim_time", "time_id"), ("dropoff_time_id", "dim_time", "time_id"),
        ("vendor_id", "dim_vendor", "vendor_id"), ("payment_type_id", "dim_payment_type", "payment_type_id"),
        ("rate_code_id", "dim_rate_code", "rate_code_id"),
    ]
)

# Landing files --------------------------------------------------------------------

CSV_PROFILE = """
SELECT file_name, count(*) AS line_count, string_split(max(line) FILTER (line_no = 1), ',') AS header,
       count(*) FILTER (line_no <> 1 AND trim(line) <> '') AS data_rows
FROM trip_lines GROUP BY file_name"""
# Quoted fields hold no commas here.
LATE_FILE_ROWS = r"""
WITH raw AS (
  SELECT file_name, nullif(string_split(line, ',')[2], '') AS pickup FROM trip_lines
  WHERE line_no <> 1 AND trim(line) <> '' AND len(string_split(line, ',')) = 19),
months AS (
  SELECT regexp_extract(file_name, '[0-9]{4}-[0-9]{2}') AS file_month, strftime(try_cast(pickup AS TIMESTAMP), '%Y-%m') AS pickup_month
  FROM raw WHERE regexp_full_match(pickup, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}'))
SELECT file_month, pickup_month, count(*) AS trips FROM months WHERE pickup_month <> file_month GROUP BY ALL"""
LOAD_RECONCILE = "SELECT count(*) AS rows_sent, count(*) AS rows_in_target, true AS matches FROM yellow_trips"
STAGED = "SELECT * FROM yellow_trips"
