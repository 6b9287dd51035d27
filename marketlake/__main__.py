"""Command line: ``python -m marketlake list`` or ``python -m marketlake run NAME DATA_DIR [--out PATH]``.

``run`` executes one named query or job over the raw tables in DATA_DIR and
either shows the first rows or writes the result as Parquet to ``--out``.
"""

from __future__ import annotations

import argparse
import inspect

from marketlake.plans import daily, hourly, logs, paper_trading, research, streams, tables, trading

MODULES = (hourly, daily, trading, paper_trading, research, logs, tables, streams)


def named_queries() -> dict:
    """Public plan functions taking (spark, data_dir), by name."""
    out = {}
    for module in MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if name.startswith("_") or fn.__module__ != module.__name__:
                continue
            params = list(inspect.signature(fn).parameters)
            if params[:2] == ["spark", "data_dir"]:
                out[name] = fn
    return out


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="marketlake")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the named queries and jobs")
    run = sub.add_parser("run", help="run one query or job")
    run.add_argument("name")
    run.add_argument("data_dir")
    run.add_argument("--out", help="write the result as Parquet here instead of showing it")
    run.add_argument("--show", type=int, default=20)
    run.add_argument("--master", default=None)
    args = parser.parse_args(argv)
    queries = named_queries()
    if args.command == "list":
        for name in sorted(queries):
            doc = (inspect.getdoc(queries[name]) or "").split("\n")[0]
            print(f"{name:28s} {doc}")
        return
    from marketlake.session import build_session
    spark = build_session("marketlake-cli", master=args.master)
    df = queries[args.name](spark, args.data_dir)
    if args.out:
        df.write.mode("overwrite").parquet(args.out)
    else:
        df.show(args.show, truncate=False)
    spark.stop()


if __name__ == "__main__":
    main()
