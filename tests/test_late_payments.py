"""Late payments settle unpaid sales once, and leave all other rows as they are."""

from __future__ import annotations

import datetime as dt
import tempfile
from collections import Counter, defaultdict

import brute_force as bf

from tillwright.plans import late_payments, sales
from tillwright.plans import warehouse as W


def rows(df, columns=None):
    return Counter(tuple(r) for r in df.select(columns or df.columns).collect())


def test_settled_sales(spark, table_root):
    warehouse = W.Warehouse(spark, tempfile.mkdtemp(prefix="wh-", dir=W.shared_folder(spark)))
    late_payments.daily_history(warehouse, table_root)
    staged, final = rows(warehouse.staged()), rows(warehouse.final())
    added = late_payments.settle_late_payments(warehouse, table_root).persist()

    own = {(r["banner"], r["drop_day"], r["flow_no"]) for r in bf.clean_items(table_root)}
    late = defaultdict(list)
    for p in bf.clean_payments(table_root):
        if (p["banner"], p["drop_day"], p["flow_no_m"]) not in own:
            late[p["banner"], p["drop_day"] - dt.timedelta(days=1), p["flow_no_m"]].append(p["pay_type"])
    columns = warehouse.staged().columns
    at = {c: n for n, c in enumerate(columns)}
    want, settled = Counter(), Counter()
    for row, n in staged.items():
        types = late.get((row[at["banner"]], row[at["drop_day"]], row[at["flow_no"]])) if row[at["is_useful"]] is None else None
        if not types:
            want[row] += n
        for pay_type in types or ():
            new = list(row)
            new[at["pay_type"]], new[at["is_useful"]] = pay_type, 1
            want[tuple(new)] += n
            settled[tuple(new)] += n
    assert rows(warehouse.staged()) == want and settled
    # What the final table gained is what the settled rows give, and what was returned.
    line = ["banner", "drop_day", "file_name", "line_no", "pay_type"]
    assert set(rows(added, line)) == {tuple(r[at[c]] for c in line) for r in settled}
    assert rows(warehouse.final()) == final + rows(added, warehouse.final().columns)
    assert all((r["payment_drop_day"] - r["drop_day"]).days == 1 for r in added.collect())

    before = rows(warehouse.staged()), rows(warehouse.final())
    assert late_payments.settle_late_payments(warehouse, table_root).count() == 0
    assert (rows(warehouse.staged()), rows(warehouse.final())) == before


def test_history_joins_lines_to_tenders_once(spark, small_root, monkeypatch):
    joins, build = [], sales.build_staged_rows
    monkeypatch.setattr(sales, "build_staged_rows", lambda *args, **options: joins.append(1) or build(*args, **options))
    warehouse = W.Warehouse(spark, tempfile.mkdtemp(prefix="wh-", dir=W.shared_folder(spark)))
    late_payments.daily_history(warehouse, small_root)
    assert len(joins) == 1
    assert rows(warehouse.final()) == rows(sales.daily_final_sales(spark, small_root), warehouse.final().columns)
