"""Run one job from the command line.

    python -m tundra JOB DATA_DIR [--set NAME=VALUE ...] [--out FOLDER] [--show N] [--explain]
    python -m tundra forecast DATA_DIR --lat 58.4274 --lon 14.826 --date 2013-11-04 \
        [--widths 100 50 3] [--combine sum|product] [--swap-axes] [--times 04:00:00 ...]
    spark-submit --py-files tundra.zip -m tundra ...   (or a small driver script)

``DATA_DIR`` holds the input tables as ``<table>.parquet``.  ``--set`` gives a parameter of
the job's function, such as ``years=1990,2014``, ``threshold=12.5`` or the folder in which a
restartable job goes on.  With ``--out`` the result is
written there as ``;``-separated text part files (the folder must not exist yet);
otherwise its first rows are shown.  ``python -m tundra --list`` lists the jobs.
"""

from __future__ import annotations

import argparse
import ast
import inspect
import sys

from tundra.plans import (backtest, batch, climate, feeds, kernel, maintenance, maps, model, neighbours, quality, quantiles, retail, series,
                          storage, textfiles, trends, versions)
from tundra.streaming import extremes, ingest, spells

_MODULES = (climate, kernel, backtest, model, quality, versions, quantiles, series, neighbours, maps, feeds, retail, storage,
            maintenance, textfiles, trends, batch, ingest, extremes, spells)


def jobs() -> dict:
    """Every job function taking ``(spark, data_dir)``, by name."""
    found = {}
    for mod in _MODULES:
        for name, fn in inspect.getmembers(mod, inspect.isfunction):
            if fn.__module__ != mod.__name__ or name.startswith("_"):
                continue
            params = list(inspect.signature(fn).parameters.values())
            names = [p.name for p in params]
            optional = all(p.default is not inspect.Parameter.empty for p in params[2:])
            if names[:2] == ["spark", "data_dir"] and optional:
                found[name] = fn
    return found


def job_options(job, given: list[str]) -> dict:
    """Arguments for ``job`` from texts ``NAME=VALUE``; a value is read as a number, a tuple
    or the like where it is one."""
    known, options = list(inspect.signature(job).parameters)[2:], {}
    for item in given:
        name, _, text = item.partition("=")
        if name not in known:
            raise ValueError(f"{job.__name__} has no parameter {name!r}; it takes: {', '.join(known) or 'none'}")
        try:
            options[name] = ast.literal_eval(text)
        except (ValueError, SyntaxError):
            options[name] = text
    return options


def forecast_main(argv: list[str]) -> int:
    """``forecast``: a kernel forecast for any place, date, widths and combination."""
    parser = argparse.ArgumentParser(prog="tundra forecast")
    parser.add_argument("data_dir")
    parser.add_argument("--lat", type=float, required=True)
    parser.add_argument("--lon", type=float, required=True)
    parser.add_argument("--date", required=True, help="target date YYYY-MM-DD")
    parser.add_argument("--widths", type=float, nargs=3, default=(100.0, 50.0, 3.0),
                        metavar=("KM", "DAYS", "HOURS"))
    parser.add_argument("--combine", choices=("sum", "product"), default="sum")
    parser.add_argument("--swap-axes", action="store_true",
                        help="use the legacy exchanged-axes distance of the standard presets")
    parser.add_argument("--times", nargs="+", help="target times HH:MM:SS (default: 11 times)")
    args = parser.parse_args(argv)
    from tundra.plans.kernel import TARGET_TIMES, KernelSpec, kernel_forecast
    from tundra.session import build_session
    from tundra.sources.tables import load

    spec = KernelSpec(args.lat, args.lon, args.date, *args.widths, combine=args.combine,
                      swap_axes=args.swap_axes, times=tuple(args.times or TARGET_TIMES))
    spark = build_session("tundra-forecast")
    result = kernel_forecast(load(spark, args.data_dir, "temp_readings"),
                             load(spark, args.data_dir, "weather_stations"), spec)
    result.show(len(spec.times), truncate=False)
    return 0


def main(argv: list[str] | None = None) -> int:
    argv = sys.argv[1:] if argv is None else argv
    if argv[:1] == ["forecast"]:
        return forecast_main(argv[1:])
    parser = argparse.ArgumentParser(prog="tundra", description=__doc__.split("\n")[0])
    parser.add_argument("job", nargs="?")
    parser.add_argument("data_dir", nargs="?")
    parser.add_argument("--set", action="append", default=[], metavar="NAME=VALUE", help="a parameter of the job")
    parser.add_argument("--out", help="write the result as ';'-separated text into this new folder")
    parser.add_argument("--show", type=int, default=20, help="rows to show when not writing")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    parser.add_argument("--explain", action="store_true",
                        help="print the job's formatted physical plan instead of running it")
    args = parser.parse_args(argv)
    available = jobs()
    if args.list or not args.job:
        for name in sorted(available):
            doc = (available[name].__doc__ or "").strip().split("\n")[0]
            print(f"{name:40s} {doc}")
        return 0
    if args.job not in available or not args.data_dir:
        parser.error(f"unknown job {args.job!r} or missing data folder; see --list")
    try:
        options = job_options(available[args.job], args.set)
    except ValueError as error:
        parser.error(str(error))
    from tundra.session import build_session, fit_to_input
    from tundra.sources.text import write_delimited

    spark = build_session(f"tundra-{args.job}")
    fit_to_input(spark, args.data_dir)
    result = available[args.job](spark, args.data_dir, **options)
    if args.explain:
        result.explain(mode="formatted")
        return 0
    if args.out:
        write_delimited(result, args.out)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
