"""Command line: run a job, a full refresh, or the audit gate.

    python -m strata job build_gold_municipality_indicator /data/raw --out /data/out/gold
    python -m strata refresh manifest.json /data/lake    # exit status 1 when any check fails
    python -m strata gate /data/raw            # exit status 1 when any check fails

A manifest is a JSON list of sources: {"name", "path", "encoding", "delimiter",
"leading_lines", "positional", "schema" (DDL text, optional)}.
"""

from __future__ import annotations

import argparse
import inspect
import json
import sys

from strata.session import build_session


def _job(args) -> int:
    from strata.plans import jobs

    fn = getattr(jobs, args.name, None)
    if fn is None or not callable(fn) or args.name.startswith("_") or list(inspect.signature(fn).parameters)[:2] != ["spark", "source_dir"]:
        print(f"unknown job {args.name!r}", file=sys.stderr)
        return 2
    spark = build_session(master=args.master)
    df = fn(spark, args.source_dir)
    if args.out:
        df.write.mode("overwrite").parquet(args.out)
    else:
        df.show(args.rows, truncate=False)
    return 0


def _refresh(args) -> int:
    from strata.operators.quality import summarize
    from strata.plans.refresh import refresh
    from strata.sources.files import Source
    from strata.sources.lake import Lake

    with open(args.manifest) as fh:
        sources = [Source(**entry) for entry in json.load(fh)]
    spark = build_session(master=args.master)
    lake = Lake(spark, args.lake)
    refresh(spark, lake, sources).show(truncate=False)
    results = lake.read("audit", "resultados_silver").unionByName(lake.read("audit", "resultados_gold"))
    return _verdict(summarize(results))


def _gate(args) -> int:
    from strata.plans import jobs

    return _verdict(jobs.run_audit_gate(build_session(master=args.master), args.source_dir))


def _verdict(summary) -> int:
    """Print the audit's verdict; 1 if a check failed."""
    from strata.operators.quality import AuditFailed, enforce

    try:
        print(enforce(summary))
    except AuditFailed as exc:
        print(f"audit failed: {exc}", file=sys.stderr)
        return 1
    return 0


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="strata")
    parser.add_argument("--master", default="local[*]")
    sub = parser.add_subparsers(dest="command", required=True)
    j = sub.add_parser("job")
    j.add_argument("name")
    j.add_argument("source_dir")
    j.add_argument("--out")
    j.add_argument("--rows", type=int, default=20)
    j.set_defaults(run=_job)
    r = sub.add_parser("refresh")
    r.add_argument("manifest")
    r.add_argument("lake")
    r.set_defaults(run=_refresh)
    g = sub.add_parser("gate")
    g.add_argument("source_dir")
    g.set_defaults(run=_gate)
    args = parser.parse_args(argv)
    return args.run(args)


if __name__ == "__main__":
    sys.exit(main())
