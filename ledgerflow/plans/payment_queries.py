"""Customer, date and transaction questions over the warehouse payments."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from ledgerflow.operators import payments as P
from ledgerflow.schemas import PAYMENT_COLUMNS
from ledgerflow.sources.tables import read_table, spread

ALL = ", ".join(f'"{c}"' for c in PAYMENT_COLUMNS)


def _payments(spark: SparkSession, root: str) -> DataFrame:
    return _by_day(spark, root).select(*PAYMENT_COLUMNS)


def _by_day(spark: SparkSession, root: str) -> DataFrame:
    """The payments with ``event_date``, if they are stored in day folders, for jobs on a range of time."""
    return read_table(spark, root, "payments")


def customer_history(spark, root, customer="CUST000001"):
    """Everything stored for one customer (exact id match)."""
    return P.for_customer(_payments(spark, root), customer)


CUSTOMER_HISTORY_SQL = f"SELECT {ALL} FROM payments WHERE customer_id = 'CUST000001'"


def customer_day_type(spark, root, customer="CUST000001", day="2024-01-15", payment_type="WIRE"):
    """One customer's payments of one type on one UTC day."""
    return P.customer_day_type(_by_day(spark, root), customer, day, payment_type).select(*PAYMENT_COLUMNS)


CUSTOMER_DAY_TYPE_SQL = f"""SELECT {ALL} FROM payments WHERE customer_id = 'CUST000001'
 AND payment_type = 'WIRE' AND "timestamp" >= TIMESTAMPTZ '2024-01-15 00:00:00+00'
 AND "timestamp" < TIMESTAMPTZ '2024-01-16 00:00:00+00'"""


def customer_date_range(spark, root, customer="CUST000001", first="2024-01-10", last="2024-01-20"):
    """One customer's payments between two days, both included."""
    return P.customer_date_range(_by_day(spark, root), customer, first, last).select(*PAYMENT_COLUMNS)


CUSTOMER_DATE_RANGE_SQL = f"""SELECT {ALL} FROM payments WHERE customer_id = 'CUST000001'
 AND "timestamp" >= TIMESTAMPTZ '2024-01-10 00:00:00+00' AND "timestamp" < TIMESTAMPTZ '2024-01-21 00:00:00+00'"""


def customer_type_range(spark, root, customer="CUST000001", payment_type="ACH",
                        first="2024-01-10", last="2024-01-20"):
    """One customer's payments of one type between two days, with row-key parts."""
    return P.customer_type_range(_by_day(spark, root), customer, payment_type, first, last)


CUSTOMER_TYPE_RANGE_SQL = """SELECT customer_id || '#' || strftime(timezone('UTC', "timestamp"), '%Y-%m-%dT%H:%M:%S')
   || '#' || payment_type AS row_key, customer_id, CAST(timezone('UTC', "timestamp") AS DATE) AS event_date,
   payment_type, transaction_id, amount, currency, status, "timestamp"
 FROM payments WHERE customer_id = 'CUST000001' AND payment_type = 'ACH'
 AND "timestamp" >= TIMESTAMPTZ '2024-01-10 00:00:00+00' AND "timestamp" < TIMESTAMPTZ '2024-01-21 00:00:00+00'"""


def lookup_transactions(spark, root, ids=None):
    """Fetch the stored rows of a set of transaction ids.

    Without ``ids``, the set is the three smallest stored ids, one of them
    twice, plus an id that does not exist: a lookup over real keys that also
    shows repeats and misses.
    """
    df = _payments(spark, root)
    if ids is None:
        sample = df.select("transaction_id").distinct().orderBy("transaction_id").limit(3)
        extra = df.sparkSession.createDataFrame([("NO_SUCH_TRANSACTION",)], "transaction_id string")
        ids = sample.unionByName(sample.limit(1)).unionByName(extra)
    return P.lookup_transactions(df, ids)


LOOKUP_TRANSACTIONS_SQL = f"""SELECT {ALL} FROM payments WHERE transaction_id IN
 (SELECT DISTINCT transaction_id FROM payments ORDER BY transaction_id LIMIT 3)"""


def daily_active_customers(spark, root, day="2024-01-15"):
    """Distinct customers who paid on a day, with their number."""
    return P.active_customers(_by_day(spark, root), day)


DAILY_ACTIVE_CUSTOMERS_SQL = """WITH d AS (SELECT DISTINCT customer_id FROM payments
 WHERE "timestamp" >= TIMESTAMPTZ '2024-01-15 00:00:00+00' AND "timestamp" < TIMESTAMPTZ '2024-01-16 00:00:00+00')
 SELECT customer_id, (SELECT count(*) FROM d) AS active_customers FROM d"""


def payment_type_volume(spark, root, payment_type="ACH", first="2024-01-01", last="2024-01-31"):
    """Number of payments of one type over a period of days."""
    return P.type_volume(_by_day(spark, root), payment_type, first, last)


PAYMENT_TYPE_VOLUME_SQL = """SELECT 'ACH' AS payment_type, count(*) AS payment_count FROM payments
 WHERE payment_type = 'ACH' AND "timestamp" >= TIMESTAMPTZ '2024-01-01 00:00:00+00'
 AND "timestamp" < TIMESTAMPTZ '2024-02-01 00:00:00+00'"""


def date_range_activity(spark, root, first="2024-01-10", last="2024-01-12"):
    """All payments in a range of days, both end days included."""
    return P.in_days(_by_day(spark, root), first, last).select(*PAYMENT_COLUMNS)


DATE_RANGE_ACTIVITY_SQL = f"""SELECT {ALL} FROM payments WHERE "timestamp" >= TIMESTAMPTZ '2024-01-10 00:00:00+00'
 AND "timestamp" < TIMESTAMPTZ '2024-01-13 00:00:00+00'"""


def relative_range(spark, root, period="last_7_days", as_of="2024-01-31T12:00:00"):
    """Payments of the last seven days, or of the month to date."""
    return P.relative_range(_by_day(spark, root), period, as_of).select(*PAYMENT_COLUMNS)


RELATIVE_RANGE_SQL = f"""SELECT {ALL} FROM payments WHERE "timestamp" >= TIMESTAMPTZ '2024-01-24 00:00:00+00'
 AND "timestamp" < TIMESTAMPTZ '2024-02-01 00:00:00+00'"""


def amount_band(spark, root, high=10000, micro_low=0, micro_high=10):
    """Payments in the high-value band or the micro band."""
    return P.amount_band(_payments(spark, root), high, micro_low, micro_high)


AMOUNT_BAND_SQL = """SELECT transaction_id, customer_id, amount, currency, "timestamp", status,
 CASE WHEN amount >= 10000 THEN 'high_value' ELSE 'micro' END AS band
 FROM payments WHERE amount >= 10000 OR amount BETWEEN 0 AND 10"""


def customer_high_value(spark, root, customer="CUST000001", minimum=10000, as_of="2024-02-01T00:00:00"):
    """One customer's payments of at least a minimum amount in the last 30 days."""
    return P.customer_high_value(_by_day(spark, root), customer, minimum, as_of).select(*PAYMENT_COLUMNS)


CUSTOMER_HIGH_VALUE_SQL = f"""SELECT {ALL} FROM payments WHERE customer_id = 'CUST000001' AND amount >= 10000
 AND "timestamp" >= TIMESTAMPTZ '2024-01-02 00:00:00+00' AND "timestamp" <= TIMESTAMPTZ '2024-02-01 00:00:00+00'"""


def failed_of_type(spark, root, payment_type="ACH"):
    """Failed payments of one type."""
    return P.failed_of_type(_payments(spark, root), payment_type)


FAILED_OF_TYPE_SQL = f"SELECT {ALL} FROM payments WHERE payment_type = 'ACH' AND status = 'FAILED'"


def customer_latest_status(spark, root, customer="CUST000001"):
    """A customer's payments, each with only its latest status."""
    return P.latest_status(_payments(spark, root), customer)


CUSTOMER_LATEST_STATUS_SQL = """SELECT transaction_id, max("timestamp") AS latest_timestamp,
 arg_max(status, struct_pack(t := "timestamp", s := status)) AS status, count(*) AS row_count
 FROM payments WHERE customer_id = 'CUST000001' GROUP BY transaction_id"""


def daily_summary(spark, root, day="2024-01-15"):
    """A day's payment counts and exact totals by type and currency."""
    return P.daily_totals(_by_day(spark, root), day)


DAILY_SUMMARY_SQL = """SELECT payment_type, currency, count(*) AS payment_count,
 CAST(sum(round(CAST(CAST(amount AS VARCHAR) AS DECIMAL(38,10)), 2)) AS DECIMAL(18,2)) AS total_amount
 FROM payments WHERE "timestamp" >= TIMESTAMPTZ '2024-01-15 00:00:00+00'
 AND "timestamp" < TIMESTAMPTZ '2024-01-16 00:00:00+00' GROUP BY payment_type, currency"""


def month_of_type(spark, root, month="2024-01", payment_type="WIRE"):
    """Amount and status of one month's payments of one type."""
    return P.month_of_type(_by_day(spark, root), month, payment_type)


MONTH_OF_TYPE_SQL = """SELECT transaction_id, amount, status, "timestamp" FROM payments WHERE payment_type = 'WIRE'
 AND "timestamp" >= TIMESTAMPTZ '2024-01-01 00:00:00+00' AND "timestamp" < TIMESTAMPTZ '2024-02-01 00:00:00+00'"""


def repeat_customers(spark, root, day="2024-01-15"):
    """Customers who made several distinct payments on one day."""
    return P.repeat_customers(_by_day(spark, root), day)


REPEAT_CUSTOMERS_SQL = """SELECT customer_id, count(DISTINCT transaction_id) AS payment_count FROM payments
 WHERE "timestamp" >= TIMESTAMPTZ '2024-01-15 00:00:00+00' AND "timestamp" < TIMESTAMPTZ '2024-01-16 00:00:00+00'
 GROUP BY customer_id HAVING count(DISTINCT transaction_id) > 1"""


def check_transactions(spark, root, prefixes=("STREAM_00", "WIRE0")):
    """Status, amount and currency of payments whose ids start with given prefixes."""
    rows = P.with_id_prefix(_payments(spark, root), list(prefixes))
    return rows.select("transaction_id", "status", "amount", "currency")


CHECK_TRANSACTIONS_SQL = """SELECT transaction_id, status, amount, currency FROM payments
 WHERE starts_with(transaction_id, 'STREAM_00') OR starts_with(transaction_id, 'WIRE0')"""


def customer_amounts(spark, root, customer="CUST000001"):
    """Amount, type and status of each of one customer's payments."""
    return P.for_customer(_payments(spark, root), customer).select(
        "transaction_id", "amount", "payment_type", "status")


CUSTOMER_AMOUNTS_SQL = """SELECT transaction_id, amount, payment_type, status FROM payments
 WHERE customer_id = 'CUST000001'"""


def recent_large(spark, root, minimum=50000, lookback=dt.timedelta(hours=1), as_of="2024-01-31T15:00:00"):
    """Payments of at least a large amount in the last hour."""
    return P.recent_large(_by_day(spark, root), minimum, as_of, lookback).select(*PAYMENT_COLUMNS)


RECENT_LARGE_SQL = f"""SELECT {ALL} FROM payments WHERE amount >= 50000
 AND "timestamp" >= TIMESTAMPTZ '2024-01-31 14:00:00+00' AND "timestamp" <= TIMESTAMPTZ '2024-01-31 15:00:00+00'"""


def high_value_of_type(spark, root, payment_type="ACH", minimum=10000):
    """Payments of one type from a minimum amount."""
    return P.high_value_of_type(_payments(spark, root), payment_type, minimum)


HIGH_VALUE_OF_TYPE_SQL = f"SELECT {ALL} FROM payments WHERE payment_type = 'ACH' AND amount >= 10000"


def high_value_or_status(spark, root, minimum=50000, status="FLAGGED_FOR_REVIEW"):
    """Payments from a minimum amount or with a given status."""
    return P.high_value_or_status(_payments(spark, root), minimum, status)


HIGH_VALUE_OR_STATUS_SQL = f"SELECT {ALL} FROM payments WHERE amount >= 50000 OR status = 'FLAGGED_FOR_REVIEW'"


def payments_of_types(spark, root, types=("WIRE", "ACH")):
    """Payments of any of a list of types."""
    return P.of_types(_payments(spark, root), list(types))


PAYMENTS_OF_TYPES_SQL = f"SELECT {ALL} FROM payments WHERE payment_type IN ('WIRE', 'ACH')"


def problem_payments(spark, root):
    """Payments failed, pending too long, or suspected of fraud."""
    return P.problem_payments(_payments(spark, root))


PROBLEM_PAYMENTS_SQL = f"SELECT {ALL} FROM payments WHERE status IN ('FAILED', 'PENDING_LONG', 'FRAUD_SUSPECT')"


def detail_by_amount(spark, root, minimum=10000):
    """All details for high-value payments; amount, status and type for the rest."""
    return P.detail_by_amount(_payments(spark, root), minimum)


DETAIL_BY_AMOUNT_SQL = """SELECT transaction_id, payment_type,
 CASE WHEN amount >= 10000 THEN customer_id END AS customer_id, amount,
 CASE WHEN amount >= 10000 THEN currency END AS currency,
 CASE WHEN amount >= 10000 THEN sender_account END AS sender_account,
 CASE WHEN amount >= 10000 THEN receiver_account END AS receiver_account,
 CASE WHEN amount >= 10000 THEN "timestamp" END AS "timestamp", status,
 CASE WHEN amount >= 10000 THEN error_message END AS error_message,
 CASE WHEN amount >= 10000 THEN metadata END AS metadata FROM payments"""


def detail_by_status(spark, root):
    """Error details for failed payments; status and type for the rest."""
    return P.detail_by_status(_payments(spark, root))


DETAIL_BY_STATUS_SQL = """SELECT transaction_id, amount,
 CASE WHEN status = 'FAILED' THEN NULL ELSE status END AS status,
 CASE WHEN status = 'FAILED' THEN NULL ELSE payment_type END AS payment_type,
 CASE WHEN status = 'FAILED' THEN error_message END AS error_message FROM payments"""


def detail_by_tier(spark, root):
    """All details for premium customers' payments; a few columns for the rest."""
    return P.detail_by_tier(spread(_payments(spark, root)))


def processing_delay(spark, root, as_of="2024-02-01T00:00:00"):
    """Milliseconds from each payment's event time to the processing time."""
    return P.processing_delay(_payments(spark, root), as_of)


PROCESSING_DELAY_SQL = """SELECT transaction_id, "timestamp",
 CAST(trunc((epoch_us(TIMESTAMPTZ '2024-02-01 00:00:00+00') - epoch_us("timestamp")) / 1000.0) AS BIGINT)
 AS processing_delay_ms FROM payments"""


def amount_metrics(spark, root):
    """Amount category, high-value flag and truncated cents of each payment."""
    return P.amount_metrics(_payments(spark, root))


AMOUNT_METRICS_SQL = """SELECT transaction_id, amount,
 CASE WHEN amount < 100 THEN 'small' WHEN amount < 1000 THEN 'medium' ELSE 'large' END AS amount_category,
 CAST(trunc(amount * 100.0) AS BIGINT) AS amount_cents, amount >= 1000 AS is_high_value FROM payments"""


def account_analysis(spark, root):
    """Sender and receiver account comparison of each payment."""
    return P.account_analysis(_payments(spark, root))


ACCOUNT_ANALYSIS_SQL = """SELECT transaction_id, sender_account, receiver_account,
 sender_account = receiver_account AS accounts_match, substring(sender_account, 1, 3) AS account_prefix,
 substring(sender_account, 1, 3) = substring(receiver_account, 1, 3) AS is_internal FROM payments"""


def build_row_keys(spark, root, pattern=("customer_id", "timestamp", "payment_type")):
    """Each payment's row key from named parts joined with '#'."""
    return P.build_row_keys(_payments(spark, root), list(pattern))


BUILD_ROW_KEYS_SQL = """SELECT transaction_id, customer_id || '#' ||
 strftime(timezone('UTC', "timestamp"), '%Y-%m-%dT%H:%M:%S') || '#' || payment_type AS row_key FROM payments"""


def answer_lookup_requests(spark, root):
    """Validate each lookup request and return its matching payments with a match count."""
    from ledgerflow.operators.requests import answer
    return answer(read_table(spark, root, "lookup_requests"), _payments(spark, root))


ANSWER_LOOKUP_REQUESTS_SQL = """WITH r AS (SELECT request_id, customer_id, transaction_types AS types,
   CASE WHEN regexp_full_match(start_date, '\\d{4}-\\d{2}-\\d{2}T\\d{2}:\\d{2}:\\d{2}')
        THEN try_strptime(start_date, '%Y-%m-%dT%H:%M:%S') END AS s,
   CASE WHEN regexp_full_match(end_date, '\\d{4}-\\d{2}-\\d{2}T\\d{2}:\\d{2}:\\d{2}')
        THEN try_strptime(end_date, '%Y-%m-%dT%H:%M:%S') END AS e, query_type FROM lookup_requests),
 v AS (SELECT *, coalesce(s IS NOT NULL AND e IS NOT NULL AND query_type IN ('by_customer', 'by_date'), false) AS valid FROM r),
 m AS (SELECT v.request_id, p.transaction_id, p.payment_type, p.amount, p."timestamp" FROM v JOIN payments p
   ON p.customer_id = v.customer_id AND timezone('UTC', p."timestamp") >= v.s AND timezone('UTC', p."timestamp") < v.e
   AND (v.types IS NULL OR len(v.types) = 0 OR list_contains(v.types, p.payment_type)) WHERE v.valid),
 c AS (SELECT request_id, count(*) AS n FROM m GROUP BY 1)
 SELECT m.request_id, true AS valid, c.n AS match_count, m.transaction_id, m.payment_type, m.amount, m."timestamp"
 FROM m JOIN c USING (request_id)
 UNION ALL SELECT request_id, true, 0, NULL, NULL, NULL, NULL FROM v WHERE valid AND request_id NOT IN (SELECT request_id FROM c)
 UNION ALL SELECT request_id, false, NULL, NULL, NULL, NULL, NULL FROM v WHERE NOT valid"""


def current_payments(spark, root):
    """The warehouse reduced to one row per payment, its newest row winning."""
    return P.current_payments(_payments(spark, root))


CURRENT_PAYMENTS_SQL = f"""SELECT {ALL}, count(*) OVER (PARTITION BY transaction_id) AS stored_rows FROM payments
 QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY "timestamp" DESC NULLS LAST, status DESC NULLS LAST,
 payment_type DESC NULLS LAST, customer_id DESC NULLS LAST, amount DESC NULLS LAST, currency DESC NULLS LAST,
 sender_account DESC NULLS LAST, receiver_account DESC NULLS LAST, error_message DESC NULLS LAST,
 metadata DESC NULLS LAST) = 1"""


def duplicate_inserts(spark, root):
    """Payments stored more than once, with their repeats and distinct times and statuses."""
    return P.duplicate_inserts(_payments(spark, root))


DUPLICATE_INSERTS_SQL = f"""WITH r AS (SELECT {ALL}, count(*) AS copies FROM payments GROUP BY ALL)
 SELECT transaction_id, sum(copies)::BIGINT AS stored_rows, sum(copies - 1)::BIGINT AS exact_repeats,
 count(DISTINCT "timestamp") AS distinct_times, count(DISTINCT status) AS distinct_statuses,
 min("timestamp") AS first_seen, max("timestamp") AS last_seen FROM r GROUP BY transaction_id HAVING sum(copies) > 1"""


def customer_daily_velocity(spark, root):
    """Per customer and day: payment counts, exact total, largest amount, receivers and failures."""
    return P.customer_daily_velocity(_payments(spark, root))


CUSTOMER_DAILY_VELOCITY_SQL = """SELECT customer_id, CAST(timezone('UTC', "timestamp") AS DATE) AS day, count(*) AS payment_rows,
 count(DISTINCT transaction_id) AS payments,
 CAST(sum(round(CAST(CAST(amount AS VARCHAR) AS DECIMAL(38,10)), 2)) AS DECIMAL(18,2)) AS total_amount,
 max(amount) AS max_amount, count(DISTINCT receiver_account) AS receivers,
 count(*) FILTER (WHERE status = 'FAILED') AS failed_rows FROM payments GROUP BY 1, 2"""
