"""Run one job over a folder of stored tables: ``python -m quarry <job> <dir>``.

``<job>`` is the name of a ``run_<job>`` function in one of the plan modules
(for example ``event_types_daily`` or ``top_brands_per_category``). The result
is shown (``--show N`` rows) or written as Parquet to ``--out``.
"""

from __future__ import annotations

import argparse
import importlib

PLAN_MODULES = ["events", "rollup", "reports", "charts", "skew", "calls", "profile", "products", "similar"]


def find_job(name: str):
    for module_name in PLAN_MODULES:
        module = importlib.import_module(f"quarry.plans.{module_name}")
        job = getattr(module, f"run_{name}", None)
        if job is not None:
            return job
    raise SystemExit(f"no job named {name!r}")


def main() -> None:
    parser = argparse.ArgumentParser(prog="python -m quarry", description=__doc__)
    parser.add_argument("job")
    parser.add_argument("base_dir", help="folder holding <table>.parquet inputs")
    parser.add_argument("--show", type=int, default=20, help="rows to print")
    parser.add_argument("--out", help="write the result here as Parquet instead of printing")
    args = parser.parse_args()

    from quarry.session import get_session

    spark = get_session(f"quarry-{args.job}")
    result = find_job(args.job)(spark, args.base_dir)
    if args.out:
        result.write.mode("overwrite").parquet(args.out)
    else:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
