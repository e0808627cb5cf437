"""Jobs over the wide-column cell table (all layouts and the stream state)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.operators import cells as C
from ledgerflow.operators import layouts as L
from ledgerflow.schemas import CELL_COLUMNS
from ledgerflow.session import work_path
from ledgerflow.sources.tables import read_table

CELLS = "write_id, table_name, row_key, family, qualifier, value, ts"

# Retention of the bulk layouts' column families, in days.
FAMILY_RETENTION_DAYS = {"party_info": 180, "processing_info": 90, "metadata": 30}

DEFAULT_WINDOW = ("2024-01-01T00:00:00", "2024-02-01T00:00:00")


def _cells(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "payment_cells").select(*CELL_COLUMNS)


def _newest(alias: str = "c") -> str:
    return (f"(SELECT * FROM payment_cells QUALIFY row_number() OVER (PARTITION BY table_name, row_key, family, "
            f"qualifier ORDER BY ts DESC, write_id DESC) = 1) {alias}")


def pass_all(spark, root):
    """Every cell, unchanged."""
    return C.pass_all(_cells(spark, root))


PASS_ALL_SQL = f"SELECT {CELLS} FROM payment_cells"


def block_all(spark, root):
    """No cells, same schema."""
    return C.block_all(_cells(spark, root))


BLOCK_ALL_SQL = f"SELECT {CELLS} FROM payment_cells WHERE false"


def key_lookup(spark, root, keys=None):
    """All cells of the stored rows with exactly the given keys.

    Without ``keys``: the three smallest stored keys (one repeated) and a
    key that is not stored.
    """
    cells = _cells(spark, root)
    if keys is None:
        first = cells.select("row_key").distinct().orderBy("row_key").limit(3)
        missing = cells.sparkSession.createDataFrame([("NO_SUCH_KEY",)], "row_key string")
        keys = first.unionByName(first.limit(1)).unionByName(missing)
    return C.key_lookup(cells, keys)


KEY_LOOKUP_SQL = f"""SELECT {CELLS} FROM payment_cells WHERE row_key IN
 (SELECT DISTINCT row_key FROM payment_cells ORDER BY row_key LIMIT 3)"""


def key_prefix(spark, root, prefix="CUST000001#"):
    """All cells of rows whose key starts with a prefix."""
    return C.key_prefix(_cells(spark, root), prefix)


KEY_PREFIX_SQL = f"SELECT {CELLS} FROM payment_cells WHERE starts_with(row_key, 'CUST000001#')"


def key_range(spark, root, start="CUST000001#2024-01-10", end="CUST000001#2024-01-20",
              start_closed=True, end_closed=False):
    """All cells of rows whose key lies in a byte-wise range."""
    return C.key_range(_cells(spark, root), start, end, start_closed, end_closed)


KEY_RANGE_SQL = f"""SELECT {CELLS} FROM payment_cells WHERE row_key >= 'CUST000001#2024-01-10'
 AND row_key < 'CUST000001#2024-01-20'"""


def key_regex(spark, root, pattern="CUST00000[1-5]#2024-01-1[0-9]T.*#(ACH|WIRE)"):
    """All cells of rows whose whole key matches a regular expression."""
    return C.key_regex(_cells(spark, root), pattern)


KEY_REGEX_SQL = f"""SELECT {CELLS} FROM payment_cells
 WHERE regexp_full_match(row_key, 'CUST00000[1-5]#2024-01-1[0-9]T.*#(ACH|WIRE)')"""


def family_regex(spark, root, pattern="party_info|type_specific"):
    """Cells whose whole family name matches a regular expression."""
    return C.family_regex(_cells(spark, root), pattern)


FAMILY_REGEX_SQL = f"SELECT {CELLS} FROM payment_cells WHERE regexp_full_match(family, 'party_info|type_specific')"


def qualifier_regex(spark, root, pattern="originator:.*|status"):
    """Cells whose whole qualifier matches a regular expression."""
    return C.qualifier_regex(_cells(spark, root), pattern)


QUALIFIER_REGEX_SQL = f"SELECT {CELLS} FROM payment_cells WHERE regexp_full_match(qualifier, 'originator:.*|status')"


def value_regex(spark, root, pattern="FAILED|PENDING"):
    """Cells whose whole value matches a regular expression."""
    return C.value_regex(_cells(spark, root), pattern)


VALUE_REGEX_SQL = f"SELECT {CELLS} FROM payment_cells WHERE regexp_full_match(value, 'FAILED|PENDING')"


def select_columns(spark, root, specs=("payment_header:status", "amount_info", "party_info:originator:party_id")):
    """Cells of whole families or of family:qualifier columns."""
    return C.select_columns(_cells(spark, root), list(specs))


SELECT_COLUMNS_SQL = f"""SELECT {CELLS} FROM payment_cells WHERE family = 'amount_info'
 OR (family = 'payment_header' AND qualifier = 'status') OR (family = 'party_info' AND qualifier = 'originator:party_id')"""


def qualifier_range(spark, root, start="amount", end="status", start_closed=True, end_closed=False):
    """Cells whose qualifier lies in a byte-wise range."""
    return C.qualifier_range(_cells(spark, root), start, end, start_closed, end_closed)


QUALIFIER_RANGE_SQL = f"SELECT {CELLS} FROM payment_cells WHERE qualifier >= 'amount' AND qualifier < 'status'"


def value_range(spark, root, start="10000.00", end=None, start_closed=True, end_closed=False):
    """Cells whose value text lies in a byte-wise range."""
    return C.value_range(_cells(spark, root), start, end, start_closed, end_closed)


VALUE_RANGE_SQL = f"SELECT {CELLS} FROM payment_cells WHERE value >= '10000.00'"


def timestamp_range(spark, root, ranges=(("2024-01-31T23:00:00", "2024-02-01T00:00:00"),
                                         ("2024-01-15T00:00:00", "2024-01-16T00:00:00"))):
    """Cells written within any of several time ranges."""
    return C.timestamp_range(_cells(spark, root), list(ranges))


TIMESTAMP_RANGE_SQL = f"""SELECT {CELLS} FROM payment_cells WHERE
 (ts >= TIMESTAMPTZ '2024-01-31 23:00:00+00' AND ts < TIMESTAMPTZ '2024-02-01 00:00:00+00')
 OR (ts >= TIMESTAMPTZ '2024-01-15 00:00:00+00' AND ts < TIMESTAMPTZ '2024-01-16 00:00:00+00')"""


def strip_values(spark, root):
    """Every cell with its value blanked."""
    return C.strip_values(_cells(spark, root))


STRIP_VALUES_SQL = "SELECT write_id, table_name, row_key, family, qualifier, '' AS value, ts FROM payment_cells"


def sample_rows(spark, root, p=0.1, seed=7):
    """Each whole stored row kept with probability p, reproducibly."""
    return C.sample_rows(_cells(spark, root), p, seed)


def _failed_value(c):
    return C.value_regex(c, "FAILED")


def _status_qualifier(c):
    return c.where(F.col("qualifier") == "status")


def chain_filters(spark, root, customer="CUST000001"):
    """A customer's newest header cells: prefix, then family, then newest version."""
    return C.chain(_cells(spark, root),
                   lambda c: C.key_prefix(c, f"{customer}#"),
                   lambda c: c.where(F.col("family") == "payment_header"),
                   C.newest_cells)


CHAIN_FILTERS_SQL = f"""SELECT {CELLS} FROM payment_cells WHERE starts_with(row_key, 'CUST000001#')
 AND family = 'payment_header' QUALIFY row_number() OVER (PARTITION BY table_name, row_key, family, qualifier
 ORDER BY ts DESC, write_id DESC) = 1"""


def interleave_filters(spark, root):
    """Bag union of FAILED-value cells and status cells."""
    return C.interleave(_cells(spark, root), _failed_value, _status_qualifier)


INTERLEAVE_FILTERS_SQL = f"""SELECT {CELLS} FROM payment_cells WHERE value = 'FAILED'
 UNION ALL SELECT {CELLS} FROM payment_cells WHERE qualifier = 'status'"""


def label_cells(spark, root):
    """The interleave of FAILED-value and status cells, each tagged with its branch."""
    return C.interleave(_cells(spark, root),
                        lambda c: C.apply_label(_failed_value(c), "failed"),
                        lambda c: C.apply_label(_status_qualifier(c), "status"))


LABEL_CELLS_SQL = f"""SELECT {CELLS}, 'failed' AS label FROM payment_cells WHERE value = 'FAILED'
 UNION ALL SELECT {CELLS}, 'status' AS label FROM payment_cells WHERE qualifier = 'status'"""


def condition_filter(spark, root):
    """Whole rows holding a FAILED status cell; only amount cells of other rows."""
    return C.condition(_cells(spark, root),
                       lambda c: c.where((F.col("qualifier") == "status") & (F.col("value") == "FAILED")),
                       C.pass_all,
                       lambda c: c.where(F.col("family") == "amount_info"))


CONDITION_FILTER_SQL = f"""WITH hit AS (SELECT DISTINCT table_name, row_key FROM payment_cells
 WHERE qualifier = 'status' AND value = 'FAILED')
 SELECT {CELLS} FROM payment_cells c WHERE EXISTS (SELECT 1 FROM hit h WHERE h.table_name = c.table_name
 AND h.row_key = c.row_key) OR family = 'amount_info'"""


def cells_per_row_limit(spark, root, n=3):
    """The first n cells of each stored row."""
    return C.cells_per_row_limit(_cells(spark, root), n)


CELLS_PER_ROW_LIMIT_SQL = f"""SELECT {CELLS} FROM payment_cells QUALIFY row_number() OVER (PARTITION BY
 table_name, row_key ORDER BY family, qualifier, ts DESC, write_id DESC) <= 3"""


def cells_per_row_offset(spark, root, n=3):
    """Each stored row without its first n cells."""
    return C.cells_per_row_offset(_cells(spark, root), n)


CELLS_PER_ROW_OFFSET_SQL = f"""SELECT {CELLS} FROM payment_cells QUALIFY row_number() OVER (PARTITION BY
 table_name, row_key ORDER BY family, qualifier, ts DESC, write_id DESC) > 3"""


def latest_versions(spark, root, n=1, skip=0):
    """Newest n versions of each column, after skipping the newest few."""
    return C.latest_versions(_cells(spark, root), n, skip)


LATEST_VERSIONS_SQL = f"""SELECT {CELLS} FROM payment_cells QUALIFY row_number() OVER (PARTITION BY
 table_name, row_key, family, qualifier ORDER BY ts DESC, write_id DESC) = 1"""


def current_cell_values(spark, root):
    """Each column's newest value, resolving versions last-write-wins."""
    return C.current_values(_cells(spark, root))


CURRENT_CELL_VALUES_SQL = """SELECT table_name, row_key, family, qualifier,
 arg_max(value, (ts, write_id)) AS value, max(ts) AS ts, arg_max(write_id, (ts, write_id)) AS write_id,
 count(*) AS versions FROM payment_cells GROUP BY table_name, row_key, family, qualifier"""


def cells_per_row(spark, root):
    """Cell count and sorted column names of each stored row."""
    return C.cells_per_row(_cells(spark, root))


CELLS_PER_ROW_SQL = """SELECT table_name, row_key, count(*) AS cell_count,
 list_sort(list_distinct(list(family || ':' || qualifier))) AS columns FROM payment_cells GROUP BY table_name, row_key"""


def head_rows(spark, root, table="payments_by_customer", n=10):
    """Whole first n stored rows of a table in key order."""
    return C.head_rows(_cells(spark, root), table, n)


HEAD_ROWS_SQL = f"""SELECT {CELLS} FROM payment_cells WHERE table_name = 'payments_by_customer' AND row_key IN
 (SELECT DISTINCT row_key FROM payment_cells WHERE table_name = 'payments_by_customer' ORDER BY row_key LIMIT 10)"""


def count_payments(spark, root):
    """Warehouse row count and distinct stored rows of the cell tables."""
    payments = read_table(spark, root, "payments")
    stored = C.count_stored_rows(_cells(spark, root))
    return spark.range(1).select(payments.agg(F.count("*")).scalar().alias("payment_rows"),
                                 stored.scalar().alias("stored_rows"))


COUNT_PAYMENTS_SQL = """SELECT (SELECT count(*) FROM payments) AS payment_rows,
 (SELECT count(*) FROM (SELECT DISTINCT table_name, row_key FROM payment_cells)) AS stored_rows"""


def expire_payment_cells(spark, root, as_of="2024-02-01T00:00:00", output=None):
    """Rewrite the cell table without cells past their family's retention.

    The kept cells are written to ``output`` (a fresh folder under the
    shared working root by default) and the written table is returned.
    """
    kept = C.expire_cells(_cells(spark, root), FAMILY_RETENTION_DAYS, as_of)
    output = output or work_path(spark, "expired-cells")
    kept.write.mode("errorifexists").parquet(output)
    return spark.read.parquet(output)


EXPIRE_PAYMENT_CELLS_SQL = f"""SELECT {CELLS} FROM payment_cells WHERE NOT (starts_with(table_name, 'payments_by_') AND (
 (family = 'party_info' AND ts < TIMESTAMPTZ '2023-08-05 00:00:00+00')
 OR (family = 'processing_info' AND ts < TIMESTAMPTZ '2023-11-03 00:00:00+00')
 OR (family = 'metadata' AND ts < TIMESTAMPTZ '2024-01-02 00:00:00+00')))"""


def id_date_range(spark, root, first="2024-01-10", last="2024-01-20"):
    """Cells of id#time rows whose key time falls in a range of days."""
    from ledgerflow.functions import times
    from ledgerflow.functions.keys import key_part
    cells = _cells(spark, root).where(F.col("table_name") == "payments_by_id_date")
    k = F.col("row_key")
    t = times.parse_key_time(key_part(k, 2))
    return cells.where(k.contains("#") & times.in_days(t, first, last))


ID_DATE_RANGE_SQL = f"""SELECT {CELLS} FROM payment_cells WHERE table_name = 'payments_by_id_date'
 AND contains(row_key, '#') AND regexp_full_match(split_part(row_key, '#', 2), '\\d{{4}}-\\d{{2}}-\\d{{2}}T\\d{{2}}:\\d{{2}}:\\d{{2}}')
 AND try_strptime(split_part(row_key, '#', 2), '%Y-%m-%dT%H:%M:%S') >= TIMESTAMP '2024-01-10 00:00:00'
 AND try_strptime(split_part(row_key, '#', 2), '%Y-%m-%dT%H:%M:%S') < TIMESTAMP '2024-01-21 00:00:00'"""


def split_row_keys(spark, root):
    """Customer, time, type and id parts of every stored key by its layout."""
    return L.split_row_keys(_cells(spark, root))


SPLIT_ROW_KEYS_SQL = """SELECT table_name, row_key,
 CASE table_name WHEN 'payments_by_customer' THEN split_part(row_key, '#', 1)
   WHEN 'payments_by_date' THEN split_part(row_key, '#', 3) WHEN 'payments_by_transaction' THEN split_part(row_key, '#', 2)
   WHEN 'payment_state' THEN split_part(row_key, '#', 1) END AS customer_id,
 CASE table_name WHEN 'payments_by_customer' THEN split_part(row_key, '#', 2)
   WHEN 'payments_by_date' THEN split_part(row_key, '#', 1) WHEN 'payments_by_transaction' THEN split_part(row_key, '#', 3)
   WHEN 'payments_by_id_date' THEN split_part(row_key, '#', 2) WHEN 'payment_state' THEN split_part(row_key, '#', 2) END AS event_time,
 CASE table_name WHEN 'payments_by_customer' THEN split_part(row_key, '#', 3)
   WHEN 'payments_by_date' THEN split_part(row_key, '#', 2) WHEN 'payment_state' THEN split_part(row_key, '#', 3) END AS payment_type,
 CASE table_name WHEN 'payments_by_transaction' THEN split_part(row_key, '#', 1) WHEN 'payments_by_id' THEN split_part(row_key, '#', 1)
   WHEN 'payments_by_id_date' THEN split_part(row_key, '#', 1) END AS transaction_id
 FROM (SELECT DISTINCT table_name, row_key FROM payment_cells)"""


def payments_by_customer(spark, root, customer="CUST000001", types=("WIRE", "ACH"),
                         start=DEFAULT_WINDOW[0], end=DEFAULT_WINDOW[1]):
    """One customer's payments of given types in a time range, from the customer#time#type layout."""
    return L.by_customer(_cells(spark, root), customer, list(types), start, end)


def payments_by_date(spark, root, customer="CUST000001", types=("WIRE", "ACH"),
                     start=DEFAULT_WINDOW[0], end=DEFAULT_WINDOW[1]):
    """The same question answered from the time#type#customer layout."""
    return L.by_date(_cells(spark, root), customer, list(types), start, end)


def payments_by_transaction(spark, root, customer="CUST000001", types=("WIRE", "ACH"),
                            start=DEFAULT_WINDOW[0], end=DEFAULT_WINDOW[1]):
    """The same question answered from the id#customer#time layout."""
    return L.by_transaction(_cells(spark, root), customer, list(types), start, end)


def payments_by_id(spark, root, customer="CUST000001", types=("WIRE", "ACH"),
                   start=DEFAULT_WINDOW[0], end=DEFAULT_WINDOW[1]):
    """The same question answered from the id-only layout."""
    return L.by_id(_cells(spark, root), customer, list(types), start, end)


def payments_by_id_date(spark, root, customer="CUST000001", types=("WIRE", "ACH"),
                        start=DEFAULT_WINDOW[0], end=DEFAULT_WINDOW[1]):
    """The same question answered from the id#time layout."""
    return L.by_id_date(_cells(spark, root), customer, list(types), start, end)


def _pivot_sql(table: str, where: str, cols: dict[str, tuple[str, str]]) -> str:
    sel = ", ".join(f"max(CASE WHEN family = '{f}' AND qualifier = '{q}' THEN value END) AS {n}"
                    for n, (f, q) in cols.items())
    return (f"(SELECT row_key, {sel} FROM (SELECT * FROM payment_cells WHERE table_name = '{table}' {where} "
            f"QUALIFY row_number() OVER (PARTITION BY row_key, family, qualifier ORDER BY ts DESC, write_id DESC) = 1) "
            f"GROUP BY row_key)")


_VALS = {"payment_id": L.PAYMENT_ID, "status": L.STATUS, "amount": L.AMOUNT, "currency": L.CURRENCY}
_KT = "try_strptime({}, '%Y-%m-%dT%H:%M:%S')"
_IN = ">= TIMESTAMP '2024-01-01 00:00:00' AND {} < TIMESTAMP '2024-02-01 00:00:00'"

PAYMENTS_BY_CUSTOMER_SQL = f"""SELECT row_key, payment_id, split_part(row_key, '#', 1) AS customer_id,
 {_KT.format("split_part(row_key, '#', 2)")} AT TIME ZONE 'UTC' AS event_time, split_part(row_key, '#', 3) AS payment_type,
 status, TRY_CAST(amount AS DOUBLE) AS amount, currency FROM {_pivot_sql('payments_by_customer', '', _VALS)}
 WHERE split_part(row_key, '#', 1) = 'CUST000001' AND split_part(row_key, '#', 3) IN ('WIRE', 'ACH')
 AND {_KT.format("split_part(row_key, '#', 2)")} {_IN.format(_KT.format("split_part(row_key, '#', 2)"))}"""

PAYMENTS_BY_DATE_SQL = f"""SELECT row_key, payment_id, split_part(row_key, '#', 3) AS customer_id,
 {_KT.format("split_part(row_key, '#', 1)")} AT TIME ZONE 'UTC' AS event_time, split_part(row_key, '#', 2) AS payment_type,
 status, TRY_CAST(amount AS DOUBLE) AS amount, currency FROM {_pivot_sql('payments_by_date', '', _VALS)}
 WHERE split_part(row_key, '#', 3) = 'CUST000001' AND split_part(row_key, '#', 2) IN ('WIRE', 'ACH')
 AND {_KT.format("split_part(row_key, '#', 1)")} {_IN.format(_KT.format("split_part(row_key, '#', 1)"))}"""

PAYMENTS_BY_TRANSACTION_SQL = f"""SELECT row_key, split_part(row_key, '#', 1) AS payment_id,
 split_part(row_key, '#', 2) AS customer_id,
 {_KT.format("split_part(row_key, '#', 3)")} AT TIME ZONE 'UTC' AS event_time, payment_type,
 status, TRY_CAST(amount AS DOUBLE) AS amount, currency FROM {_pivot_sql('payments_by_transaction', '',
 {"payment_type": L.TYPE, "status": L.STATUS, "amount": L.AMOUNT, "currency": L.CURRENCY})}
 WHERE split_part(row_key, '#', 2) = 'CUST000001' AND payment_type IN ('WIRE', 'ACH')
 AND {_KT.format("split_part(row_key, '#', 3)")} {_IN.format(_KT.format("split_part(row_key, '#', 3)"))}"""

PAYMENTS_BY_ID_SQL = f"""SELECT row_key, row_key AS payment_id, customer_id,
 {_KT.format("created")} AT TIME ZONE 'UTC' AS event_time, payment_type,
 status, TRY_CAST(amount AS DOUBLE) AS amount, currency FROM {_pivot_sql('payments_by_id', '',
 {"customer_id": L.PARTY, "created": L.CREATED, "payment_type": L.TYPE, "status": L.STATUS,
  "amount": L.AMOUNT, "currency": L.CURRENCY})}
 WHERE customer_id = 'CUST000001' AND payment_type IN ('WIRE', 'ACH')
 AND {_KT.format("created")} {_IN.format(_KT.format("created"))}"""

PAYMENTS_BY_ID_DATE_SQL = f"""SELECT row_key, split_part(row_key, '#', 1) AS payment_id, customer_id,
 {_KT.format("split_part(row_key, '#', 2)")} AT TIME ZONE 'UTC' AS event_time, payment_type,
 status, TRY_CAST(amount AS DOUBLE) AS amount, currency FROM {_pivot_sql('payments_by_id_date', "AND contains(row_key, '#')",
 {"customer_id": L.PARTY, "payment_type": L.TYPE, "status": L.STATUS, "amount": L.AMOUNT, "currency": L.CURRENCY})}
 WHERE customer_id = 'CUST000001' AND payment_type IN ('WIRE', 'ACH')
 AND {_KT.format("split_part(row_key, '#', 2)")} {_IN.format(_KT.format("split_part(row_key, '#', 2)"))}"""


def decode_json_cells(spark, root):
    """Each id#customer#time row as one typed record, JSON cells decoded."""
    return L.decode_json_cells(_cells(spark, root))


def current_payment_state(spark, root):
    """Snapshot of the stream-state table: newest transaction values per key."""
    return L.current_payment_state(_cells(spark, root))


CURRENT_PAYMENT_STATE_SQL = f"""SELECT row_key, split_part(row_key, '#', 1) AS customer_id,
 {_KT.format("split_part(row_key, '#', 2)")} AT TIME ZONE 'UTC' AS event_time, split_part(row_key, '#', 3) AS payment_type,
 transaction_id, TRY_CAST(amount AS DOUBLE) AS amount, currency, status, amount_category
 FROM {_pivot_sql('payment_state', '', {"transaction_id": ("transaction_info", "transaction_id"),
 "amount": ("transaction_info", "amount"), "currency": ("transaction_info", "currency"),
 "status": ("transaction_info", "status"), "amount_category": ("metadata", "payment_analysis:amount_category")})}"""
