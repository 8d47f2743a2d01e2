"""DuckDB reference queries for the feature tables and profiles."""

_LOG_COLUMNS = (
    "user_id, merchant_id, coupon_id, discount_rate, distance, date_received, date_used"
)
_NUMBER = r"[0-9]+(\.[0-9]+)?"

# Only multiples of 1/8 are exact ties at two decimals; printf rounds all other doubles exactly.
DISCOUNTS = f"""
SELECT discount_rate,
       CASE WHEN share IS NOT NULL THEN 'threshold'
            WHEN rate IS NOT NULL THEN 'rate' ELSE 'unreadable' END AS kind,
       coalesce(CASE WHEN share * 8 = floor(share * 8) THEN round(share, 2)
                     ELSE printf('%.2f', share)::DOUBLE END, rate) AS stated
FROM (
  SELECT discount_rate,
         CASE WHEN regexp_full_match(discount_rate, ' *{_NUMBER}:{_NUMBER} *')
              THEN 1 - try_cast(split_part(discount_rate, ':', 2) AS DOUBLE)
                     / nullif(try_cast(split_part(discount_rate, ':', 1) AS DOUBLE), 0)
              END AS share,
         CASE WHEN regexp_full_match(discount_rate, ' *{_NUMBER} *')
              THEN try_cast(discount_rate AS DOUBLE) END AS rate
  FROM (SELECT discount_rate FROM coupon_log UNION SELECT discount_rate FROM candidates)
  WHERE discount_rate IS NOT NULL
)"""


def _safe_ratio_sql(numerator: str, denominator: str) -> str:
    return f"coalesce({numerator} / nullif({denominator}, 0), 0)::DOUBLE"


PAIR_FEATURES = f"""f1, f2, {_safe_ratio_sql("f2", "f1")} AS f3, f4, {_safe_ratio_sql("f4", "f2")} AS f5, f6,
  (f2 + f6 >= 1)::INT AS f7, (f2 + f6 >= 2)::INT AS f8"""
USER_FEATURES = f"""u1, u2, {_safe_ratio_sql("u2", "u1")} AS u3, u4,
  (CASE WHEN u4 = 0 THEN 0 WHEN u2 = 0 THEN 100 ELSE least(u4 / u2, 100) END)::DOUBLE AS u5,
  u6, {_safe_ratio_sql("u6", "u2")} AS u7"""
MERCHANT_FEATURES = f"m1, m2, m3, {_safe_ratio_sql('m2', 'm3')} AS m4, {_safe_ratio_sql('m2', 'm1 + m2')} AS m5"


def counts(history_sql: str, keys: str, cutoff: str = "DATE 'infinity'") -> str:
    """Build a query for the four event counts per key, up to and including ``cutoff``."""
    return f"""
    SELECT {keys},
      count(*) FILTER (coupon_id IS NOT NULL AND date_received <= {cutoff}) AS received,
      count(*) FILTER (coupon_id IS NOT NULL AND date_used <= {cutoff}) AS redeemed,
      count(*) FILTER (coupon_id IS NOT NULL AND date_used <= {cutoff}
                       AND date_used - date_received <= 15) AS fast_redeemed,
      count(*) FILTER (coupon_id IS NULL AND date_used <= {cutoff}) AS plain
    FROM ({history_sql}) WHERE coupon_id IS NOT NULL OR date_used IS NOT NULL GROUP BY {keys}"""


def _split_window_sql(start: str, label_start: str, label_end: str) -> str:
    return f"""
    SELECT {_LOG_COLUMNS} FROM coupon_log
    WHERE date_used BETWEEN {start} AND {label_end}
       OR (coupon_id IS NOT NULL AND date_used IS NULL
           AND date_received BETWEEN {start} AND {label_start})"""


def _join_counts_sql(
    base_sql: str, pairs_sql: str, users_sql: str, merchants_sql: str, also: str = ""
) -> str:
    return f"""
    SELECT * EXCLUDE (f1, f2, f4, f6, f9, f10, u1, u2, u4, u6, m1, m2, m3),
           {PAIR_FEATURES}, f9, f10, {USER_FEATURES}, {MERCHANT_FEATURES}
    FROM (
      SELECT r.*,
        coalesce(p.received, 0) AS f1, coalesce(p.redeemed, 0) AS f2,
        coalesce(p.fast_redeemed, 0) AS f4, coalesce(p.plain, 0) AS f6,
        coalesce(r.distance, 5) AS f9, coalesce(d.stated, 0.91::DOUBLE) AS f10,
        coalesce(u.received, 0) AS u1, coalesce(u.redeemed, 0) AS u2,
        coalesce(u.plain, 0) AS u4, coalesce(u.fast_redeemed, 0) AS u6,
        coalesce(m.plain, 0) AS m1, coalesce(m.redeemed, 0) AS m2, coalesce(m.received, 0) AS m3
      FROM ({base_sql}) r
      LEFT JOIN ({pairs_sql}) p USING (user_id, merchant_id{also})
      LEFT JOIN ({users_sql}) u USING (user_id{also})
      LEFT JOIN ({merchants_sql}) m USING (merchant_id{also})
      LEFT JOIN ({DISCOUNTS}) d USING (discount_rate)
    )"""


_GROUPING_KEYS = ("user_id, merchant_id", "user_id", "merchant_id")


def _add_features_sql(base_sql: str, history_sql: str, cutoff: str) -> str:
    return _join_counts_sql(
        base_sql, *(counts(history_sql, keys, cutoff) for keys in _GROUPING_KEYS)
    )


def _add_label_sql(base_sql: str, condition: str) -> str:
    return f"SELECT *, (({condition}) IS TRUE)::INT AS label FROM ({base_sql})"


def shifted_validation_sql(shift_days: int) -> str:
    """Build the validation table query with its four split dates offset by ``shift_days``."""
    start, cutoff, label_start, label_end = (
        f"(DATE '2016-{month_day}' + {shift_days})"
        for month_day in ("02-01", "05-01", "05-15", "06-15")
    )
    window_sql = _split_window_sql(start, label_start, label_end)
    return _add_label_sql(
        _add_features_sql(window_sql, window_sql, cutoff), f"date_used >= {label_start}"
    )


_FULL_LOG = f"SELECT {_LOG_COLUMNS} FROM coupon_log"
_ISSUED_COUPONS = (
    f"{_FULL_LOG} WHERE coupon_id IS NOT NULL AND date_received IS NOT NULL"
)
_IS_FAST_REDEMPTION = "date_used - date_received <= 15"
_SCORING_HISTORY = _split_window_sql(
    "DATE '2016-03-15'", "DATE '2016-07-01'", "DATE '2016-07-01'"
)
_SCORING_CUTOFF = "DATE '2016-06-15'"


def _point_in_time_counts_sql(keys: str) -> str:
    history_sql = f"""
    SELECT * FROM coupon_log
    JOIN (SELECT DISTINCT {keys}, date_received AS receipt FROM ({_ISSUED_COUPONS})) USING ({keys})"""
    counts_sql = counts(history_sql, f"{keys}, receipt", "receipt - 1")
    return f"SELECT * EXCLUDE (receipt), receipt AS date_received FROM ({counts_sql})"


VALIDATION_WINDOW = _split_window_sql(
    "DATE '2016-02-01'", "DATE '2016-05-15'", "DATE '2016-06-15'"
)

TRAINING_TABLE = _add_label_sql(
    _add_features_sql(
        _split_window_sql("DATE '-infinity'", "DATE '2016-04-15'", "DATE '2016-05-15'"),
        _FULL_LOG,
        "DATE '2016-04-01'",
    ),
    "date_used >= DATE '2016-04-15'",
)

VALIDATION_TABLE = shifted_validation_sql(0)

SCORING_TABLE = _add_features_sql(
    "SELECT * FROM candidates", _SCORING_HISTORY, _SCORING_CUTOFF
)

SCORING_TABLE_CANDIDATE_HISTORY = _add_features_sql(
    "SELECT * FROM candidates",
    f"SELECT * FROM ({_SCORING_HISTORY}) SEMI JOIN candidates USING (user_id, merchant_id)",
    _SCORING_CUTOFF,
)

_SCORING_WITH_KNOWN = f"""
WITH history AS ({_SCORING_HISTORY})
SELECT s.*,
  CASE WHEN EXISTS (FROM history h WHERE h.user_id = s.user_id AND h.merchant_id = s.merchant_id)
       THEN 'pair'
       WHEN user_id IN (SELECT user_id FROM history)
       THEN if(merchant_id IN (SELECT merchant_id FROM history), 'both', 'user')
       ELSE if(merchant_id IN (SELECT merchant_id FROM history), 'merchant', 'neither') END AS known
FROM ({SCORING_TABLE}) s"""

WARM_CANDIDATES = (
    f"SELECT * EXCLUDE (known) FROM ({_SCORING_WITH_KNOWN}) WHERE known = 'pair'"
)

COLD_START_FEATURES = f"SELECT * FROM ({_SCORING_WITH_KNOWN}) WHERE known <> 'pair'"

CANDIDATE_COVERAGE = f"""
SELECT known, count(*) AS n_rows, count(DISTINCT (user_id, merchant_id)) AS pairs,
       count(DISTINCT user_id) AS users, count(DISTINCT merchant_id) AS merchants,
       count(*) / (SELECT count(*) FROM candidates) AS share
FROM ({_SCORING_WITH_KNOWN}) GROUP BY known"""

PAIR_PROFILES = f"""
SELECT user_id, merchant_id, {PAIR_FEATURES}
FROM ({counts(_SCORING_HISTORY, "user_id, merchant_id", _SCORING_CUTOFF)})
  AS c(user_id, merchant_id, f1, f2, f4, f6)"""

USER_PROFILES = f"""
SELECT user_id, {USER_FEATURES}
FROM ({counts(_SCORING_HISTORY, "user_id", _SCORING_CUTOFF)}) AS c(user_id, u1, u2, u6, u4)"""

MERCHANT_PROFILES = f"""
SELECT merchant_id, {MERCHANT_FEATURES}
FROM ({counts(_SCORING_HISTORY, "merchant_id", _SCORING_CUTOFF)}) AS c(merchant_id, m3, m2, fast, m1)"""

MERCHANT_DAILY_COUNTS = """
SELECT merchant_id, event_day, count(*) FILTER (kind = 'issued') AS issued,
       count(*) FILTER (kind = 'redeemed') AS redeemed, count(*) FILTER (kind = 'plain') AS plain
FROM (
  SELECT merchant_id, date_received AS event_day, 'issued' AS kind
  FROM coupon_log WHERE coupon_id IS NOT NULL
  UNION ALL
  SELECT merchant_id, date_used, if(coupon_id IS NULL, 'plain', 'redeemed') FROM coupon_log
)
WHERE event_day IS NOT NULL GROUP BY merchant_id, event_day"""

MERCHANT_TRAILING_PROFILES = f"""
WITH daily AS ({MERCHANT_DAILY_COUNTS})
SELECT merchant_id, as_of, {MERCHANT_FEATURES}
FROM (
  SELECT d.merchant_id, d.event_day AS as_of,
         sum(e.plain)::BIGINT AS m1, sum(e.redeemed)::BIGINT AS m2, sum(e.issued)::BIGINT AS m3
  FROM daily d JOIN daily e
    ON d.merchant_id = e.merchant_id AND e.event_day BETWEEN d.event_day - 89 AND d.event_day
  GROUP BY ALL
)"""

FIFTEEN_DAY_TRAINING_TABLE = _add_label_sql(
    _add_features_sql(
        f"{_ISSUED_COUPONS} AND date_received BETWEEN DATE '2016-04-15' AND DATE '2016-05-15'",
        _FULL_LOG,
        "DATE '2016-04-01'",
    ),
    _IS_FAST_REDEMPTION,
)

FIFTEEN_DAY_TEST_TABLE = _add_label_sql(
    _add_features_sql(
        f"{_ISSUED_COUPONS} AND date_received BETWEEN DATE '2016-05-16' AND DATE '2016-06-15'",
        _FULL_LOG,
        "DATE '2016-05-01'",
    ),
    _IS_FAST_REDEMPTION,
)

FEATURES_AT_RECEIPT = _add_label_sql(
    _join_counts_sql(
        _ISSUED_COUPONS,
        *map(_point_in_time_counts_sql, _GROUPING_KEYS),
        also=", date_received",
    ),
    _IS_FAST_REDEMPTION,
)
