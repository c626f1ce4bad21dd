"""Reference SQL for the jobs of ``cobasket.plans.tables``.

Plain SQL over the same tables registered as views under their names
(``order_products``, ``order_lines``, ``pair_reports``).  Each statement is a
brute-force statement of what the job returns, written independently of the
Spark plan, so tests can compare the two on small tables.
"""

ITEMS = """
items AS (
  SELECT order_id, product_id FROM order_products
  WHERE order_id IS NOT NULL AND product_id IS NOT NULL
)"""

PAIR_COUNT_ROWS = f"""
WITH {ITEMS},
counts AS (
  SELECT a.product_id AS product1, b.product_id AS product2, CAST(count(*) AS BIGINT) AS pair_count
  FROM items a JOIN items b ON a.order_id = b.order_id AND a.product_id < b.product_id
  GROUP BY 1, 2
)"""

PAIR_COUNTS_SQL = PAIR_COUNT_ROWS + "\nSELECT product1, product2, pair_count FROM counts"

BASKETS_SQL = f"""
WITH {ITEMS}
SELECT order_id, list(product_id ORDER BY product_id) AS products FROM items GROUP BY order_id
"""

ROW_PAIRS_SQL = f"""
WITH {ITEMS}
SELECT a.product_id AS product1, b.product_id AS product2
FROM items a JOIN items b ON a.order_id = b.order_id
"""

CANONICAL_PAIRS_SQL = f"""
WITH {ITEMS}
SELECT a.product_id AS product1, b.product_id AS product2
FROM items a JOIN items b ON a.order_id = b.order_id AND a.product_id < b.product_id
"""

HIGHEST_PAIR_COUNT_SQL = PAIR_COUNT_ROWS + "\nSELECT CAST(max(pair_count) AS BIGINT) AS max_count FROM counts"

MOST_BOUGHT_PAIRS_SQL = PAIR_COUNT_ROWS + """
SELECT product1, product2, pair_count FROM counts
WHERE pair_count = (SELECT max(pair_count) FROM counts)"""

PAIR_REPORT_TEXT_SQL = PAIR_COUNT_ROWS + """
SELECT concat_ws(',', CAST(product1 AS VARCHAR), CAST(product2 AS VARCHAR), CAST(pair_count AS VARCHAR)) AS value
FROM counts"""

REPLICATED_ITEMS_SQL = """
SELECT order_id, product_id, loaded_at FROM order_products
UNION ALL SELECT order_id, product_id, loaded_at FROM order_products
UNION ALL SELECT order_id, product_id, loaded_at FROM order_products
"""

WEAK_SCALING_PAIR_COUNTS_SQL = f"""
WITH {ITEMS},
stacked AS (SELECT * FROM items UNION ALL SELECT * FROM items)
SELECT a.product_id AS product1, b.product_id AS product2, CAST(count(*) AS BIGINT) AS pair_count
FROM stacked a JOIN stacked b ON a.order_id = b.order_id AND a.product_id < b.product_id
GROUP BY 1, 2
"""

ITEMS_BY_ORDER_SQL = "SELECT order_id, product_id, loaded_at FROM order_products"

ITEMS_PROFILE_SQL = f"""
WITH {ITEMS},
keys AS (SELECT order_id, product_id, count(*) AS m FROM items GROUP BY ALL),
orders AS (SELECT order_id, sum(m) AS n, sum(m * m) AS sq FROM keys GROUP BY order_id)
SELECT
  (SELECT CAST(count(*) AS BIGINT) FROM order_products) AS n_rows,
  (SELECT CAST(count(*) AS BIGINT) FROM order_products WHERE order_id IS NULL OR product_id IS NULL) AS n_null_rows,
  (SELECT CAST(count(*) AS BIGINT) FROM orders) AS n_orders,
  (SELECT CAST(count(DISTINCT product_id) AS BIGINT) FROM items) AS n_products,
  (SELECT CAST(max(n) AS BIGINT) FROM orders) AS largest_basket,
  (SELECT CAST(count(*) AS BIGINT) FROM orders WHERE n = 1) AS single_row_baskets,
  (SELECT CAST(count(*) AS BIGINT) FROM keys WHERE m >= 2) AS repeated_keys,
  (SELECT CAST(coalesce(sum((n * n - sq) // 2), 0) AS BIGINT) FROM orders) AS total_pairs
"""

CHECKED_INPUT_ITEMS_SQL = """
SELECT src_file, line_no,
  CAST(split_part(value, ',', 1) AS BIGINT) AS order_id,
  CAST(split_part(value, ',', 2) AS BIGINT) AS product_id
FROM order_lines WHERE starts_with(src_file, 'input/')
"""

STAPLE_LINES_SQL = """
SELECT src_file, line_no, value FROM order_lines WHERE suffix(value, ',27413')
"""

LINES_PER_FILE_SQL = """
SELECT src_file, CAST(count(*) AS BIGINT) AS n_lines FROM order_lines GROUP BY src_file
"""

DOUBLED_FILE_LINES_SQL = """
WITH scaled AS (SELECT * FROM order_lines WHERE starts_with(src_file, 'scaled/')),
first AS (SELECT src_file, value FROM scaled WHERE line_no = 1)
SELECT s.src_file, s.line_no FROM scaled s JOIN first f ON s.src_file = f.src_file AND s.value = f.value
"""

REPORT_COUNT_ROWS = r"""
WITH parsed AS (
  SELECT report_dir, part_file, value,
    regexp_full_match(value, '[+-]?[0-9]+,[+-]?[0-9]+,[+-]?[0-9]+') AS shaped,
    TRY_CAST(split_part(value, ',', 1) AS BIGINT) AS p1,
    TRY_CAST(split_part(value, ',', 2) AS BIGINT) AS p2,
    TRY_CAST(split_part(value, ',', 3) AS BIGINT) AS c
  FROM pair_reports
),
good AS (
  SELECT report_dir, part_file, p1 AS product1, p2 AS product2, c AS pair_count FROM parsed
  WHERE shaped AND p1 IS NOT NULL AND p2 IS NOT NULL AND c IS NOT NULL
)"""

STORED_REPORT_COUNTS_SQL = REPORT_COUNT_ROWS + "\nSELECT report_dir, product1, product2, pair_count FROM good"

STORED_REPORT_TOP_PAIRS_SQL = REPORT_COUNT_ROWS + """
SELECT g.report_dir, g.product1, g.product2, g.pair_count FROM good g
JOIN (SELECT report_dir, max(pair_count) AS mx FROM good GROUP BY 1) m
  ON g.report_dir = m.report_dir AND g.pair_count = m.mx"""

STORED_REPORT_HEALTH_SQL = REPORT_COUNT_ROWS + """,
lines AS (SELECT report_dir, count(DISTINCT part_file) AS n_parts, count(*) AS n_lines FROM pair_reports GROUP BY 1),
stats AS (
  SELECT report_dir, count(*) AS n_good, count(DISTINCT (product1, product2)) AS n_pairs,
    count(*) FILTER (WHERE product1 >= product2) AS n_not_canonical,
    count(*) FILTER (WHERE pair_count < 1) AS n_nonpositive,
    max(pair_count) AS max_count
  FROM good GROUP BY 1
)
SELECT l.report_dir, CAST(l.n_parts AS BIGINT) AS n_parts, CAST(l.n_lines AS BIGINT) AS n_lines,
  CAST(l.n_lines - coalesce(s.n_good, 0) AS BIGINT) AS n_bad,
  CAST(coalesce(s.n_pairs, 0) AS BIGINT) AS n_pairs,
  CAST(coalesce(s.n_good, 0) - coalesce(s.n_pairs, 0) AS BIGINT) AS n_repeated,
  CAST(coalesce(s.n_not_canonical, 0) AS BIGINT) AS n_not_canonical,
  CAST(coalesce(s.n_nonpositive, 0) AS BIGINT) AS n_nonpositive,
  CAST(s.max_count AS BIGINT) AS max_count
FROM lines l LEFT JOIN stats s ON l.report_dir = s.report_dir"""

STORED_REPORT_CHANGES_SQL = REPORT_COUNT_ROWS + r""",
tagged AS (
  SELECT *, regexp_matches(report_dir, '-[0-9A-Fa-f]{8}-[0-9A-Fa-f]{4}-[0-9A-Fa-f]{4}-[0-9A-Fa-f]{4}-[0-9A-Fa-f]{12}$') AS is_archive,
    regexp_replace(report_dir, '-[0-9A-Fa-f]{8}-[0-9A-Fa-f]{4}-[0-9A-Fa-f]{4}-[0-9A-Fa-f]{4}-[0-9A-Fa-f]{12}$', '') AS job
  FROM good
),
archive_dirs AS (
  SELECT DISTINCT report_dir AS archive_dir,
    regexp_replace(report_dir, '-[0-9A-Fa-f]{8}-[0-9A-Fa-f]{4}-[0-9A-Fa-f]{4}-[0-9A-Fa-f]{4}-[0-9A-Fa-f]{12}$', '') AS job
  FROM pair_reports
  WHERE regexp_matches(report_dir, '-[0-9A-Fa-f]{8}-[0-9A-Fa-f]{4}-[0-9A-Fa-f]{4}-[0-9A-Fa-f]{4}-[0-9A-Fa-f]{12}$')
),
a AS (SELECT report_dir AS archive_dir, product1, product2, max(pair_count) AS archive_count
      FROM tagged WHERE is_archive GROUP BY ALL),
c AS (SELECT d.archive_dir, t.product1, t.product2, max(t.pair_count) AS current_count
      FROM tagged t JOIN archive_dirs d ON t.report_dir = d.job GROUP BY ALL)
SELECT coalesce(a.archive_dir, c.archive_dir) AS archive_dir,
  coalesce(a.product1, c.product1) AS product1, coalesce(a.product2, c.product2) AS product2,
  CAST(a.archive_count AS BIGINT) AS archive_count, CAST(c.current_count AS BIGINT) AS current_count
FROM a FULL OUTER JOIN c ON a.archive_dir = c.archive_dir AND a.product1 = c.product1 AND a.product2 = c.product2
WHERE a.archive_count IS NULL OR c.current_count IS NULL OR a.archive_count <> c.current_count"""

WRITTEN_PAIR_REPORT_SQL = PAIR_REPORT_TEXT_SQL
REPORT_ROUND_TRIP_SQL = PAIR_COUNTS_SQL


def order_line_checks(where: str) -> str:
    """CTEs ``parsed`` and ``valid_items`` over the order_lines rows matching ``where``.

    A line is split on ','; each of its first two fields must be an optional
    sign and decimal digits (non-ASCII decimal digits read by value) within the
    signed 32-bit range.  ``parsed`` keeps every line with an ``ok`` flag.
    """
    from cobasket.functions.grammar import NON_ASCII_DIGIT_VALUES, NON_ASCII_DIGITS

    return f"""
WITH fields AS (
  SELECT src_file, line_no, value,
    translate(split_part(value, ',', 1), '{NON_ASCII_DIGITS}', '{NON_ASCII_DIGIT_VALUES}') AS f1,
    translate(split_part(value, ',', 2), '{NON_ASCII_DIGITS}', '{NON_ASCII_DIGIT_VALUES}') AS f2,
    length(value) - length(replace(value, ',', '')) AS commas
  FROM order_lines WHERE {where}
),
parsed AS (
  SELECT src_file, line_no, value,
    TRY_CAST(f1 AS INTEGER) AS order_id, TRY_CAST(f2 AS INTEGER) AS product_id,
    commas >= 1 AND regexp_full_match(f1, '[+-]?[0-9]+') AND regexp_full_match(f2, '[+-]?[0-9]+')
      AND TRY_CAST(f1 AS INTEGER) IS NOT NULL AND TRY_CAST(f2 AS INTEGER) IS NOT NULL AS ok
  FROM fields
),
valid_items AS (
  SELECT CAST(order_id AS BIGINT) AS order_id, CAST(product_id AS BIGINT) AS product_id FROM parsed WHERE ok
)"""


def line_pair_counts(where: str) -> str:
    """SQL of the pair counts of the valid order-item lines matching ``where``."""
    return order_line_checks(where) + """,
counts AS (
  SELECT a.product_id AS product1, b.product_id AS product2, CAST(count(*) AS BIGINT) AS pair_count
  FROM valid_items a JOIN valid_items b ON a.order_id = b.order_id AND a.product_id < b.product_id
  GROUP BY 1, 2
)"""


DELIVERED = "(starts_with(src_file, 'input/') OR starts_with(src_file, 'landing/'))"

QUARANTINED_LINES_SQL = order_line_checks(DELIVERED) + """
SELECT src_file, line_no, value FROM parsed WHERE NOT ok
"""

PUBLISHED_REPORT_VERSIONS_SQL = """
WITH items AS (
  SELECT order_id, product_id, loaded_at FROM order_products
  WHERE order_id IS NOT NULL AND product_id IS NOT NULL
),
first_items AS (SELECT * FROM items WHERE loaded_at < TIMESTAMPTZ '2024-07-01 00:00:00+00'),
archive AS (
  SELECT a.product_id AS product1, b.product_id AS product2, CAST(count(*) AS BIGINT) AS pair_count
  FROM first_items a JOIN first_items b ON a.order_id = b.order_id AND a.product_id < b.product_id
  GROUP BY 1, 2
),
current AS (
  SELECT a.product_id AS product1, b.product_id AS product2, CAST(count(*) AS BIGINT) AS pair_count
  FROM items a JOIN items b ON a.order_id = b.order_id AND a.product_id < b.product_id
  GROUP BY 1, 2
)
SELECT 'archive' AS version, * FROM archive
UNION ALL
SELECT 'current' AS version, * FROM current
"""

# Pair counts with the latest UTC day on which a row completing the pair
# arrived: per order and product the latest arrival day, then per pair the
# later of the two products' days, maximised over orders.
DAILY_PAIR_COUNTS_SQL = """
WITH weighted AS (
  SELECT order_id, product_id, count(*) AS m,
         max(CAST(timezone('UTC', loaded_at) AS DATE)) AS day
  FROM order_products
  WHERE order_id IS NOT NULL AND product_id IS NOT NULL
  GROUP BY 1, 2
)
SELECT a.product_id AS product1, b.product_id AS product2,
       CAST(sum(a.m * b.m) AS BIGINT) AS pair_count,
       max(greatest(a.day, b.day)) AS last_day
FROM weighted a JOIN weighted b ON a.order_id = b.order_id AND a.product_id < b.product_id
GROUP BY 1, 2
"""

RUN_DIFFERENCES_SQL = r"""
WITH parsed AS (
  SELECT run_id, regexp_extract(value, '^([+-]?[0-9]+),([+-]?[0-9]+),([+-]?[0-9]+)$', ['a', 'b', 'c']) AS f
  FROM run_report_lines
), typed AS (
  SELECT run_id, try_cast(f.a AS BIGINT) AS product1, try_cast(f.b AS BIGINT) AS product2, try_cast(f.c AS BIGINT) AS n FROM parsed
), counts AS (
  SELECT run_id, product1, product2, sum(n)::BIGINT AS n FROM typed
  WHERE product1 IS NOT NULL AND product2 IS NOT NULL AND n IS NOT NULL GROUP BY ALL
), compared AS (
  SELECT DISTINCT run_id, base_run_id, input_copies FROM report_runs WHERE run_id IS NOT NULL AND base_run_id IS NOT NULL
), expected AS (
  SELECT r.run_id, product1, product2, n AS base_count, n * input_copies * input_copies AS expected_count
  FROM compared r JOIN counts c ON c.run_id = r.base_run_id
), found AS (
  SELECT run_id, product1, product2, n AS run_count FROM counts WHERE run_id IN (SELECT run_id FROM compared)
)
SELECT run_id, product1, product2, base_count, expected_count, run_count
FROM expected FULL JOIN found USING (run_id, product1, product2)
WHERE expected_count IS DISTINCT FROM run_count
"""

PRODUCT_RECOMMENDATIONS_SQL = PAIR_COUNT_ROWS + """,
ways AS (
  SELECT product1 AS product_id, product2 AS companion_id, pair_count FROM counts
  UNION ALL SELECT product2, product1, pair_count FROM counts
)
SELECT product_id, CAST(row_number() OVER (PARTITION BY product_id ORDER BY pair_count DESC, companion_id) AS INTEGER) AS rank,
  companion_id, pair_count
FROM ways
QUALIFY rank <= 10"""

RECOMMENDATION_BACKTEST_SQL = """
WITH items AS (
  SELECT order_id, product_id, loaded_at < TIMESTAMPTZ '2024-10-01 00:00:00+00' AS early FROM order_products
  WHERE order_id IS NOT NULL AND product_id IS NOT NULL
),
learned AS (
  SELECT a.product_id, b.product_id AS companion_id
  FROM items a JOIN items b ON a.order_id = b.order_id AND a.product_id <> b.product_id AND a.early AND b.early
  GROUP BY 1, 2
  QUALIFY row_number() OVER (PARTITION BY a.product_id ORDER BY count(*) DESC, b.product_id) <= 10
),
tested AS (
  SELECT DISTINCT order_id, product_id FROM items
  WHERE order_id NOT IN (SELECT order_id FROM items WHERE early)
),
hits AS (
  SELECT DISTINCT b.order_id, b.product_id
  FROM tested a JOIN learned l ON a.product_id = l.product_id
  JOIN tested b ON a.order_id = b.order_id AND b.product_id = l.companion_id
)
SELECT order_id, count(*) AS n_products, count(h.product_id) AS n_hits
FROM tested t LEFT JOIN hits h USING (order_id, product_id)
GROUP BY order_id HAVING count(*) > 1"""

CUSTOMER_RECOMMENDATIONS_SQL = """
WITH items AS (SELECT l_orderkey AS order_id, l_partkey AS product_id FROM lineitem WHERE l_partkey IS NOT NULL),
counts AS (
  SELECT a.product_id, b.product_id AS companion_id, count(*) AS pair_count
  FROM items a JOIN items b ON a.order_id = b.order_id AND a.product_id <> b.product_id
  GROUP BY 1, 2
),
bought AS (
  SELECT DISTINCT o_custkey AS customer_id, product_id
  FROM items JOIN orders ON order_id = o_orderkey WHERE o_custkey IS NOT NULL
),
scores AS (
  SELECT customer_id, companion_id AS product_id, CAST(sum(pair_count) AS BIGINT) AS score
  FROM bought JOIN counts USING (product_id) GROUP BY 1, 2
)
SELECT customer_id, CAST(row_number() OVER (PARTITION BY customer_id ORDER BY score DESC, product_id) AS INTEGER) AS rank, product_id, score
FROM scores ANTI JOIN bought USING (customer_id, product_id)
QUALIFY rank <= 10"""

PRODUCT_AFFINITIES_SQL = f"""
WITH {ITEMS},
held AS (SELECT DISTINCT order_id, product_id FROM items),
total AS (SELECT count(DISTINCT order_id) AS n FROM held),
holding AS (SELECT product_id, count(*) AS n FROM held GROUP BY 1),
cells AS (
  SELECT a.product_id AS product1, b.product_id AS product2, count(*) AS n_both,
    any_value(x.n) AS n1, any_value(y.n) AS n2, any_value(total.n) AS n
  FROM held a JOIN held b ON a.order_id = b.order_id AND a.product_id < b.product_id
  JOIN holding x ON x.product_id = a.product_id JOIN holding y ON y.product_id = b.product_id, total
  GROUP BY 1, 2
),
scores AS (
  SELECT product1, product2, n_both, n1 * n2 / n AS expected,
    2 * list_sum(list_transform(
      [[n_both, n1, n2], [n1 - n_both, n1, n - n2], [n2 - n_both, n - n1, n2], [n - n1 - n2 + n_both, n - n1, n - n2]],
      lambda c: CASE WHEN c[1] > 0 THEN c[1] * ln(c[1] * n / (c[2] * c[3])) ELSE 0 END)) AS score
  FROM cells
)
SELECT product1, product2, n_both, expected, score FROM scores WHERE n_both > expected AND score >= 10.828"""
