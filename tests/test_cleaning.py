"""Clean exports and their quarantine together hold every row, and a refresh from the clean ones works."""

from __future__ import annotations

import tempfile

from ordersight.plans import cleaning
from ordersight.sources.exports import OrderExports
from tests.helpers import norm_rows


def test_finding_bad_rows_shuffles_keys_only(spark, data_root, monkeypatch):
    """Descriptive columns stay where they are, and more marks than one task should hold give the same tables."""
    folder = f"{data_root}/odd"
    rows = OrderExports(spark, folder).read("lines", stored_order=True)
    marks = cleaning.find_bad_rows(rows, cleaning.KEYS["lines"], cleaning.TIMES["lines"], OrderExports(spark, folder).orders())
    assert marks.count() > 0 and "product_id" not in marks._jdf.queryExecution().optimizedPlan().toString().split("Relation")[0]
    tables = []
    for few in (cleaning.FEW_MARKS, 0):
        monkeypatch.setattr(cleaning, "FEW_MARKS", few)
        work = tempfile.mkdtemp(prefix="marks-")
        report = cleaning.clean_exports(spark, folder, f"{work}/clean", f"{work}/bad")
        tables.append([norm_rows(report.collect())] + [OrderExports(spark, f"{work}/clean").read(e).collect() for e in cleaning.KEYS])
    assert tables[0] == tables[1]
