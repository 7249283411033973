"""Data-check reports agree with their SQL statements; the full report covers every rule."""

from __future__ import annotations

import pytest

from newslens.plans import checks as C
from tests.compare import assert_same_rows, rows_of_duck, rows_of_spark
from tests.conftest import data_dir, duck

CASES = [
    (C.run_check_required_fields, C.CHECK_REQUIRED_FIELDS_SQL),
    (C.run_check_unique_keys, C.CHECK_UNIQUE_KEYS_SQL),
    (C.run_check_accepted_values, C.CHECK_ACCEPTED_VALUES_SQL),
    (C.run_check_content_orphans, C.CHECK_CONTENT_ORPHANS_SQL),
    (C.run_check_enrichment_orphans, C.CHECK_ENRICHMENT_ORPHANS_SQL),
    (C.run_check_mart_ranges, C.CHECK_MART_RANGES_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("run, sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, folder, run, sql):
    root = data_dir(folder)
    assert_same_rows(rows_of_spark(run(spark, root)), rows_of_duck(duck(root), sql), run.__name__)


def test_full_report_has_every_rule(spark, odd):
    rows = C.run_data_checks(spark, odd).collect()
    assert len(rows) == len({(r.table_name, r.rule, r.column_name) for r in rows})
    rules = {r.rule for r in rows}
    assert rules == {"not_null", "unique", "accepted_values", "relationship", "non_negative", "between_0_100", "pct_sum"}
    # The odd tables hold planted violations: some rule must fail.
    assert any(r.failures > 0 for r in rows)
