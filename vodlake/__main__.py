"""Command line: ``python -m vodlake <query> <folder> [--out PATH] [--param key=value ...]``.

Runs one named query over a delivery folder and writes the result as Parquet to ``--out``,
or shows the first rows when no output is given.
"""

from __future__ import annotations

import argparse
import inspect

from vodlake import queries
from vodlake.session import build_session


def main(argv: list[str] | None = None) -> None:
    names = sorted(n for n, f in vars(queries).items()
                   if inspect.isfunction(f) and f.__module__ == queries.__name__
                   and not n.startswith("_"))
    parser = argparse.ArgumentParser(prog="vodlake")
    parser.add_argument("query", choices=names)
    parser.add_argument("folder")
    parser.add_argument("--out")
    parser.add_argument("--param", action="append", default=[])
    args = parser.parse_args(argv)
    params = {k: int(v) if v.isdigit() else v
              for k, v in (p.split("=", 1) for p in args.param)}
    spark = build_session()
    df = getattr(queries, args.query)(spark, args.folder, **params)
    if args.out:
        df.write.mode("errorifexists").parquet(args.out)
    else:
        df.show(20, truncate=False)


if __name__ == "__main__":
    main()
