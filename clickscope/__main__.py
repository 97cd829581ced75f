"""Command-line entry: ``spark-submit -m clickscope <command> ...`` or ``python -m clickscope``.

Commands:

* ``search-history`` - count one day's searches per term and append them, with hash, run time
  and site id, to the search-history table (files or JDBC).
* ``ip-hits`` - hits per client address of one website on one day, written as report files.
* ``user-activity`` - pages viewed on one day by visitors whose id contains a fragment, with
  their number logged (or a no-result notice).
* ``url-hits`` - hits on exactly one URL between two instants, both ends exclusive.
* ``merchant-clicks`` - how many products of a merchant's list (a text file of ids) were clicked, and how often.
* ``append-keywords`` - append one day's search-phrase counts to the keyword table.
* ``report`` - run any named job and write its rows as report files.
"""

from __future__ import annotations

import argparse
import datetime as dt
import inspect
import logging
import sys

from clickscope.plans import approx, behavior, history, keywords, merchants, search, store, traffic
from clickscope.session import build_session
from clickscope.sources import append_rows, export_report
from clickscope.sources import tables as load_tables

log = logging.getLogger("clickscope")


def _is_job(fn) -> bool:
    """A job takes (spark, tables) and has defaults for everything else."""
    if not inspect.isfunction(fn):
        return False
    params = list(inspect.signature(fn).parameters.values())
    return [p.name for p in params[:2]] == ["spark", "tables"] and all(
        p.default is not inspect.Parameter.empty for p in params[2:]
    )


# Jobs that ``report`` can run, by name.
JOBS = {
    name: fn
    for module in (search, traffic, merchants, history, keywords, store, behavior, approx)
    for name, fn in vars(module).items()
    if not name.startswith("_") and getattr(fn, "__module__", "") == module.__name__ and _is_job(fn)
}


def _instant(text: str) -> dt.datetime:
    value = dt.datetime.fromisoformat(text)
    if value.tzinfo is None:
        raise argparse.ArgumentTypeError("times need a UTC offset, e.g. 2025-06-01T00:00:00+07:00")
    return value


def _options(pairs: list[str]) -> dict[str, str]:
    return dict(p.split("=", 1) for p in pairs)


def parser() -> argparse.ArgumentParser:
    p = argparse.ArgumentParser(prog="clickscope", description=__doc__.split("\n\n")[0])
    sub = p.add_subparsers(dest="command", required=True)

    h = sub.add_parser("search-history", help="append one day's term counts to the history table")
    h.add_argument("--tables", required=True)
    h.add_argument("--day", type=int, required=True)
    h.add_argument("--run-time", type=_instant, default=None)
    h.add_argument("--site", default=search.SITE_ORIGIN)
    h.add_argument("--web-id", type=int, default=1)
    h.add_argument("--target", default=None, help="folder of the history table (file formats)")
    h.add_argument("--format", default="parquet")
    h.add_argument("--option", action="append", default=[], help="sink option key=value (JDBC url, dbtable, ...)")

    i = sub.add_parser("ip-hits", help="hits per address of one website on one day")
    i.add_argument("--tables", required=True)
    i.add_argument("--day", type=int, required=True)
    i.add_argument("--website", type=int, required=True)
    i.add_argument("--out", required=True)
    i.add_argument("--format", default="csv")

    u = sub.add_parser("user-activity", help="pages viewed by matching visitors on one day")
    u.add_argument("--tables", required=True)
    u.add_argument("--day", type=int, required=True)
    u.add_argument("--fragment", required=True)
    u.add_argument("--out", default=None)
    u.add_argument("--format", default="csv")

    r = sub.add_parser("url-hits", help="hits on one URL between two instants")
    r.add_argument("--tables", required=True)
    r.add_argument("--start", type=_instant, required=True)
    r.add_argument("--end", type=_instant, required=True)
    r.add_argument("--uri", required=True)

    m = sub.add_parser("merchant-clicks", help="clicks on the products listed in a text file")
    m.add_argument("--tables", required=True)
    m.add_argument("--merchant", type=int, required=True, help="named in the log")
    m.add_argument("--ids", required=True, help="text file with one product id per line")

    k = sub.add_parser("append-keywords", help="append one day's phrase counts to the keyword table")
    k.add_argument("--tables", required=True)
    k.add_argument("--day", type=int, required=True)
    k.add_argument("--target", default=None, help="folder of the keyword table (file formats)")
    k.add_argument("--format", default="parquet")
    k.add_argument("--option", action="append", default=[], help="sink option key=value (JDBC url, dbtable, ...)")

    a = sub.add_parser("report", help="run a named job and write its rows")
    a.add_argument("job", choices=sorted(JOBS))
    a.add_argument("--tables", required=True)
    a.add_argument("--out", required=True)
    a.add_argument("--format", default="parquet")
    return p


def main(argv: list[str] | None = None) -> int:
    args = parser().parse_args(argv)
    logging.basicConfig(level=logging.INFO, format="%(asctime)s %(levelname)s %(message)s")
    spark = build_session(f"clickscope-{args.command}")
    if args.command == "search-history":
        run_time = args.run_time or dt.datetime.now(dt.timezone.utc)
        rows = search.daily_search_history(spark, args.tables, args.day, args.site, run_time, args.web_id)
        written = append_rows(rows, fmt=args.format, path=args.target, options=_options(args.option))
        log.info("search history: %d rows appended for day %d", written, args.day)
    elif args.command == "ip-hits":
        export_report(traffic.daily_ip_hits(spark, args.tables, args.day, args.website), args.out, args.format)
    elif args.command == "user-activity":
        activity = traffic.user_day_activity(spark, args.tables, args.day, args.fragment)
        if traffic.report_user_activity(activity) and args.out:
            export_report(activity, args.out, args.format)
    elif args.command == "url-hits":
        traffic.log_count(
            traffic.url_hits_in_range(spark, args.tables, args.start, args.end, args.uri), "url hits"
        )
    elif args.command == "merchant-clicks":
        counts = merchants.product_click_counts_of(load_tables.tracking(spark, args.tables))
        clicked = merchants.merchant_product_clicks_of(counts, load_tables.read_id_list(spark, args.ids))
        merchants.report_merchant_summary(merchants.summarize_merchant_clicks(clicked), args.merchant)
    elif args.command == "append-keywords":
        rows = keywords.append_keywords(spark, args.tables, args.day)
        written = keywords.append_keywords_to(rows, args.format, args.target, _options(args.option))
        log.info("keywords: %d rows appended for day %d", written, args.day)
    elif args.command == "report":
        export_report(JOBS[args.job](spark, args.tables), args.out, args.format)
    return 0


if __name__ == "__main__":
    sys.exit(main())
