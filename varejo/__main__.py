"""Command line: run one job over a folder of tables, or the nightly job over deliveries.

    python -m varejo list
    python -m varejo run JOB BASE_DIR [--show N] [--output PATH] [--publish-to DIR] [--master URL]
    python -m varejo nightly ARCHIVE_DIR OUT_DIR [--quarantine] [--master URL]

``--output`` writes the job's result as Parquet; otherwise the first rows are
shown. ``--publish-to`` names the folder for the reports and tables that a job
publishes. ``nightly`` loads a folder of ZIP deliveries into ``OUT_DIR``, the same
one every night; malformed receipt keys stop it unless ``--quarantine`` is given.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from varejo import jobs
from varejo.plans import nightly
from varejo.session import OUTPUT_SETTING, build_session


def available_jobs() -> dict[str, object]:
    """Public functions of ``varejo.jobs`` taking (spark, base_dir)."""
    out = {}
    for name, fn in inspect.getmembers(jobs, inspect.isfunction):
        if name.startswith("_") or fn.__module__ != jobs.__name__:
            continue
        if list(inspect.signature(fn).parameters) == ["spark", "base_dir"]:
            out[name] = fn
    return out


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="varejo")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list")
    run = sub.add_parser("run")
    run.add_argument("job")
    run.add_argument("base_dir")
    run.add_argument("--show", type=int, default=20)
    run.add_argument("--output")
    run.add_argument("--publish-to")
    run.add_argument("--master")
    night = sub.add_parser("nightly")
    night.add_argument("archive_dir")
    night.add_argument("out_dir")
    night.add_argument("--quarantine", action="store_true")
    night.add_argument("--master")
    args = parser.parse_args(argv)
    registry = available_jobs()
    if args.command == "list":
        for name, fn in sorted(registry.items()):
            doc = (inspect.getdoc(fn) or "").splitlines()
            print(f"{name}" + (f"  {doc[0]}" if doc else ""))
        return 0
    if args.command == "nightly":
        nightly.run_archives(build_session(args.master), args.archive_dir, args.out_dir,
                             nightly.NightlyOptions(quarantine=args.quarantine)).show(truncate=False)
        return 0
    if args.job not in registry:
        parser.error(f"unknown job {args.job!r}; see 'python -m varejo list'")
    spark = build_session(args.master)
    if args.publish_to:
        spark.conf.set(OUTPUT_SETTING, args.publish_to)
    result = registry[args.job](spark, args.base_dir)
    if args.output:
        result.write.mode("errorifexists").parquet(args.output)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
