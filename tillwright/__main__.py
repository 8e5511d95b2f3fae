"""Command line: run a load or a report over a folder of drop tables.

Examples::

    python -m tillwright load-range --tables /data/pos --warehouse /wh/pos --banner BN11 --start 20240603 --end 20240609
    python -m tillwright catch-up --tables /data/pos --warehouse /wh/pos --as-of 20240617
    python -m tillwright report daily_shop_sales --tables /data/pos --out /reports/daily_shop_sales

The session comes from ``SparkSession.builder`` (so ``spark-submit`` settings
apply), with the web UI off, and gets the job settings of
:func:`tillwright.session.configure`.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession

from tillwright.plans import analytics, feeds, ledger_jobs, lines, promotion_jobs, sales, shops, withdrawals
from tillwright.plans import warehouse as wh
from tillwright.session import configure

# Reports that take only (spark, folder) and return a DataFrame.
REPORTS = {
    "clean_sale_items": feeds.clean_sale_items,
    "quarantine_sale_items": feeds.quarantine_sale_items,
    "clean_payments": feeds.clean_payments,
    "clean_products": feeds.clean_products,
    "quarantine_payment_product_lines": feeds.quarantine_payment_product_lines,
    "feed_quality_report": feeds.feed_quality_report,
    "reject_reasons_by_day": feeds.reject_reasons_by_day,
    "duplicate_line_report": feeds.duplicate_line_report,
    "unreadable_bytes_report": feeds.unreadable_bytes_report,
    "drop_completeness_check": feeds.drop_completeness_check,
    "late_lines_report": feeds.late_lines_report,
    "unpaid_receipts": feeds.unpaid_receipts,
    "receipt_number_collisions": feeds.receipt_number_collisions,
    "returns_by_shop_day": feeds.returns_by_shop_day,
    "pay_type_mix": feeds.pay_type_mix,
    "product_barcode_conflicts": feeds.product_barcode_conflicts,
    "dimension_duplicate_keys": feeds.dimension_duplicate_keys,
    "normalize_promotions": promotion_jobs.normalize_promotions,
    "quarantine_promotions": feeds.quarantine_promotions,
    "promotion_overlap_report": promotion_jobs.promotion_overlap_report,
    "merge_promotion_windows": promotion_jobs.merge_promotion_windows,
    "promotion_snapshot_changes": promotion_jobs.promotion_snapshot_changes,
    "daily_staged_sales": sales.daily_staged_sales,
    "daily_final_sales": sales.daily_final_sales,
    "paid_lines_once": lines.paid_lines_once,
    "daily_shop_sales": lines.daily_shop_sales,
    "good_daily_sales": lines.good_daily_sales,
    "receipt_baskets": lines.receipt_baskets,
    "hourly_traffic": lines.hourly_traffic,
    "top_goods_by_shop": lines.top_goods_by_shop,
    "promotion_share_by_day": lines.promotion_share_by_day,
    "promotion_effect_by_good": lines.promotion_effect_by_good,
    "canonical_shop_daily_sales": lines.canonical_shop_daily_sales,
    "join_coverage_report": lines.join_coverage_report,
    "reconcile_staged_final": lines.reconcile_staged_final,
    "tender_overcount_audit": lines.tender_overcount_audit,
    "unmapped_goods_report": lines.unmapped_goods_report,
    "unmapped_shops_report": lines.unmapped_shops_report,
    "promotion_match_audit": lines.promotion_match_audit,
    "approx_distinct_receipts": analytics.approx_distinct_receipts,
    "approx_amount_quantiles": analytics.approx_amount_quantiles,
    "approx_top_goods": analytics.approx_top_goods,
    "forecast_good_demand": analytics.forecast_good_demand,
    "detect_anomalous_receipts": analytics.detect_anomalous_receipts,
    "ledger_run_history": ledger_jobs.ledger_run_history,
    "gross_margin_by_shop_day": shops.gross_margin_by_shop_day,
    "out_of_stock_suspects": shops.out_of_stock_suspects,
}


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="tillwright", description=__doc__.splitlines()[0])
    sub = parser.add_subparsers(dest="command", required=True)

    def common(p, warehouse=True):
        p.add_argument("--tables", required=True, help="folder of drop line tables, maps and ledger")
        if warehouse:
            p.add_argument("--warehouse", required=True, help="warehouse folder (staged, promotions, final, ledger)")

    p = sub.add_parser("init-ledger", help="seed the warehouse ledger from the tables' run ledger")
    common(p)
    p = sub.add_parser("load-range", help="load one retailer's drops of a date range")
    common(p)
    p.add_argument("--banner", required=True)
    p.add_argument("--start", required=True)
    p.add_argument("--end", required=True)
    p.add_argument("--folders", help="read <folders>/<banner>/<yyyyMMdd>/ instead of the line tables")
    p = sub.add_parser("load-incremental", help="load every retailer's pending range from the ledger")
    common(p)
    p.add_argument("--as-of", required=True)
    p = sub.add_parser("catch-up", help="load pending days one at a time until every retailer is current")
    common(p)
    p.add_argument("--as-of", required=True)
    p = sub.add_parser("backfill", help="rebuild one retailer's final sales for a trade-day range")
    common(p)
    p.add_argument("--banner", required=True)
    p.add_argument("--start", required=True)
    p.add_argument("--end", required=True)
    p = sub.add_parser("withdraw", help="take one retailer's drops of a date range back out of all sales tables")
    common(p)
    p.add_argument("--banner", required=True)
    p.add_argument("--start", required=True)
    p.add_argument("--end", required=True)
    p = sub.add_parser("refresh-promotions", help="set a retailer's promotions to a drop's snapshot")
    common(p)
    p.add_argument("--banner", required=True)
    p.add_argument("--day", required=True)
    p = sub.add_parser("report", help="compute a report and write it as Parquet")
    p.add_argument("name", choices=sorted(REPORTS))
    common(p, warehouse=False)
    p.add_argument("--out", required=True, help="output folder (overwritten)")
    return parser


def main(argv: list[str] | None = None) -> int:
    args = _parser().parse_args(argv)
    spark = configure(
        SparkSession.builder.appName(f"tillwright {args.command}")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )
    if args.command == "report":
        REPORTS[args.name](spark, args.tables).write.mode("overwrite").parquet(args.out)
        return 0
    warehouse = wh.Warehouse(spark, args.warehouse)
    if args.command == "init-ledger":
        warehouse.seed_ledger(ledger_jobs.read_ledger(spark, args.tables))
    elif args.command == "load-range":
        try:
            scope = (args.tables, args.banner, args.start, args.end)
            if args.folders:
                wh.load_drop_folders(warehouse, args.folders, *scope)
                return 0
            _, rows = wh.load_date_range(warehouse, *scope)
        except wh.LoadFailed as exc:
            print(f"load failed: {exc}", file=sys.stderr)
            return 1
        print(f"staged rows: {rows}")
    elif args.command == "load-incremental":
        wh.load_incremental(warehouse, args.tables, args.as_of).show(truncate=False)
    elif args.command == "catch-up":
        wh.catch_up_until_current(warehouse, args.tables, args.as_of).show(truncate=False)
    elif args.command == "backfill":
        wh.backfill_final_sales(warehouse, args.tables, args.banner, args.start, args.end)
    elif args.command == "withdraw":
        withdrawals.withdraw_drops(warehouse, args.tables, args.banner, args.start, args.end)
    elif args.command == "refresh-promotions":
        wh.refresh_promotions(warehouse, args.tables, args.banner, args.day)
    return 0


if __name__ == "__main__":
    sys.exit(main())
