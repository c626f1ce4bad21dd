"""Table jobs against their reference SQL, run in DuckDB on the same tables.

Each job runs on the smallest scale and on the odd tables (nulls, repeated
rows and repeated keys).  Results are compared as bags of rows.
"""

from __future__ import annotations

import pytest

from cobasket.plans import tables
from cobasket.plans import tables_sql
from conftest import rows_of, same_bag, sql_rows

JOBS = [
    (tables.order_pair_counts, tables_sql.PAIR_COUNTS_SQL),
    (tables.order_baskets, tables_sql.BASKETS_SQL),
    (tables.order_row_pairs, tables_sql.ROW_PAIRS_SQL),
    (tables.order_canonical_pairs, tables_sql.CANONICAL_PAIRS_SQL),
    (tables.highest_pair_count, tables_sql.HIGHEST_PAIR_COUNT_SQL),
    (tables.most_bought_pairs, tables_sql.MOST_BOUGHT_PAIRS_SQL),
    (tables.pair_report_text, tables_sql.PAIR_REPORT_TEXT_SQL),
    (tables.written_pair_report, tables_sql.WRITTEN_PAIR_REPORT_SQL),
    (tables.replicated_items, tables_sql.REPLICATED_ITEMS_SQL),
    (tables.weak_scaling_pair_counts, tables_sql.WEAK_SCALING_PAIR_COUNTS_SQL),
    (tables.items_by_order, tables_sql.ITEMS_BY_ORDER_SQL),
    (tables.items_profile, tables_sql.ITEMS_PROFILE_SQL),
    (tables.checked_input_items, tables_sql.CHECKED_INPUT_ITEMS_SQL),
    (tables.staple_lines, tables_sql.STAPLE_LINES_SQL),
    (tables.lines_per_file, tables_sql.LINES_PER_FILE_SQL),
    (tables.doubled_file_lines, tables_sql.DOUBLED_FILE_LINES_SQL),
    (tables.stored_report_counts, tables_sql.STORED_REPORT_COUNTS_SQL),
    (tables.stored_report_top_pairs, tables_sql.STORED_REPORT_TOP_PAIRS_SQL),
    (tables.stored_report_health, tables_sql.STORED_REPORT_HEALTH_SQL),
    (tables.stored_report_changes, tables_sql.STORED_REPORT_CHANGES_SQL),
    (tables.run_differences, tables_sql.RUN_DIFFERENCES_SQL),
    (tables.report_round_trip, tables_sql.REPORT_ROUND_TRIP_SQL),
    (tables.quarantined_lines, tables_sql.QUARANTINED_LINES_SQL),
    (tables.published_report_versions, tables_sql.PUBLISHED_REPORT_VERSIONS_SQL),
    (tables.daily_pair_counts, tables_sql.DAILY_PAIR_COUNTS_SQL),
    (tables.product_recommendations, tables_sql.PRODUCT_RECOMMENDATIONS_SQL),
    (tables.recommendation_backtest, tables_sql.RECOMMENDATION_BACKTEST_SQL),
    (tables.customer_recommendations, tables_sql.CUSTOMER_RECOMMENDATIONS_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("job,sql", JOBS, ids=[job.__name__ for job, _ in JOBS])
def test_job_matches_sql(spark, data_dir, scale, job, sql):
    folder = f"{data_dir}/{scale}"
    got = rows_of(job(spark, folder))
    assert same_bag(got, sql_rows(folder, sql))
