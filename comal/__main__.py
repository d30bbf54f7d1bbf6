"""Command line: run one batch job over the tables below a folder and write
its result as Parquet.

    spark-submit comal/__main__.py daily_plan_vs_actual /data/kitchen --out /data/out/summary
    python -m comal kitchen_board /data/kitchen --day 2026-04-08 --room Frío --out /data/board

The session is taken from the environment (spark-submit settings); scratch
files go below its ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from comal.plans import catalog, changes, kitchen, quality, sales
from comal.session import build_session

MODULES = (kitchen, sales, quality, changes, catalog)
OPTIONAL = ("day", "room", "start", "end", "q", "n")


def jobs() -> dict:
    """Public jobs taking (spark, root, ...) and returning a DataFrame."""
    found = {}
    for module in MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if name.startswith("_") or fn.__module__ != module.__name__:
                continue
            sig = inspect.signature(fn)
            params = list(sig.parameters.values())
            extra = params[2:]
            suppliable = all(
                p.name in OPTIONAL or p.default is not inspect.Parameter.empty for p in extra
            )
            if [p.name for p in params[:2]] == ["spark", "root"] and suppliable and (
                sig.return_annotation == "DataFrame"
            ):
                found[name] = fn
    return found


def main(argv: list[str] | None = None) -> int:
    available = jobs()
    parser = argparse.ArgumentParser(prog="comal", description=__doc__.splitlines()[0])
    parser.add_argument("job", choices=sorted(available))
    parser.add_argument("root", help="folder holding the <table>.parquet datasets")
    parser.add_argument("--out", required=True, help="where the result is written (Parquet)")
    for opt in OPTIONAL:
        parser.add_argument(f"--{opt}")
    args = parser.parse_args(argv)
    fn = available[args.job]
    accepted = inspect.signature(fn).parameters
    kwargs = {k: getattr(args, k) for k in OPTIONAL if getattr(args, k) is not None and k in accepted}
    if "n" in kwargs:
        kwargs["n"] = int(kwargs["n"])
    spark = build_session("comal-" + args.job)
    fn(spark, args.root, **kwargs).write.parquet(args.out)
    return 0


if __name__ == "__main__":
    sys.exit(main())
