"""Run one job from the command line.

    python -m courtline JOB FOLDER [name=value ...] [--show N | --out PATH [--format parquet]]

JOB is any function of ``courtline.jobs`` taking (spark, folder); name=value pairs are
passed as keyword parameters (numbers are converted). Without --out the first N rows
are shown; with --out the whole result is written as a new folder.
"""

from __future__ import annotations

import argparse
import inspect

from courtline import jobs
from courtline.session import build_session


def job_names() -> list[str]:
    """Functions of courtline.jobs that take (spark, folder) and return a DataFrame."""
    out = []
    for name, f in vars(jobs).items():
        if not inspect.isfunction(f) or f.__module__ != jobs.__name__ or name.startswith("_"):
            continue
        sig = inspect.signature(f)
        if list(sig.parameters)[:2] == ["spark", "folder"] and "DataFrame" in str(sig.return_annotation):
            out.append(name)
    return sorted(out)


def parse_value(text: str):
    for cast in (int, float):
        try:
            return cast(text)
        except ValueError:
            pass
    return text


def main(argv: list[str] | None = None) -> None:
    ap = argparse.ArgumentParser(prog="python -m courtline", description=__doc__,
                                 formatter_class=argparse.RawDescriptionHelpFormatter)
    ap.add_argument("job", choices=job_names())
    ap.add_argument("folder", help="folder holding <table>.parquet for each stored table")
    ap.add_argument("params", nargs="*", help="name=value keyword parameters of the job")
    ap.add_argument("--show", type=int, default=20)
    ap.add_argument("--out")
    ap.add_argument("--format", default="parquet")
    ap.add_argument("--master")
    args = ap.parse_args(argv)
    params = dict(p.split("=", 1) for p in args.params)
    spark = build_session(master=args.master)
    df = getattr(jobs, args.job)(spark, args.folder, **{k: parse_value(v) for k, v in params.items()})
    if args.out:
        df.write.mode("error").format(args.format).save(args.out)
    else:
        df.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
