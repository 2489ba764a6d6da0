"""Command line: run one job over a folder of tables and write its result.

    python -m gridlens list
    python -m gridlens run cluster_slice_rollup --tables /data/telemetry --out /data/out/slices
    python -m gridlens run host_metric_read --tables ... --out ... --param host=gw00 --param limit=100

Results are written as Parquet (``--format text`` writes a single string
column as lines); an existing ``--out`` folder is an error unless
``--overwrite`` is given.  ``--checkpoint-dir`` names the shared folder for jobs
that cut lineage; it defaults to the session's ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import argparse
import inspect
import json

from gridlens.plans import cluster, entities, history, io, keyed, logs, metrics, resources, tagged

MODULES = (metrics, io, tagged, entities, history, cluster, resources, logs, keyed)


def jobs() -> dict:
    """Every public job ``name(spark, tables_dir, **params)`` of the plan modules."""
    out = {}
    for mod in MODULES:
        for name, fn in vars(mod).items():
            if name.startswith("_") or not inspect.isfunction(fn) or fn.__module__ != mod.__name__:
                continue
            params = list(inspect.signature(fn).parameters)
            if params[:2] == ["spark", "tables_dir"]:
                out[name] = fn
    return out


def _value(text: str):
    try:
        return json.loads(text)
    except ValueError:
        return text


def main(argv=None) -> None:
    parser = argparse.ArgumentParser(prog="gridlens")
    sub = parser.add_subparsers(dest="cmd", required=True)
    sub.add_parser("list")
    run = sub.add_parser("run")
    run.add_argument("job")
    run.add_argument("--tables", required=True)
    run.add_argument("--out", required=True)
    run.add_argument("--format", default="parquet", choices=["parquet", "text"])
    run.add_argument("--param", action="append", default=[], help="name=value (JSON values allowed)")
    run.add_argument("--checkpoint-dir")
    run.add_argument("--overwrite", action="store_true", help="replace an existing --out folder")
    args = parser.parse_args(argv)
    registry = jobs()
    if args.cmd == "list":
        for name in sorted(registry):
            doc = (registry[name].__doc__ or "").strip().splitlines()
            print(f"{name:32s} {doc[0] if doc else ''}")
        return
    from gridlens.session import build_session
    spark = build_session(checkpoint_dir=args.checkpoint_dir)
    params = dict(p.split("=", 1) for p in args.param)
    df = registry[args.job](spark, args.tables, **{k: _value(v) for k, v in params.items()})
    mode = "overwrite" if args.overwrite else "errorifexists"
    if args.format == "text":
        df.write.mode(mode).text(args.out)
    else:
        df.write.mode(mode).parquet(args.out)


if __name__ == "__main__":
    main()
