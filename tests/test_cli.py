"""The command-line entry points drive the same loads as the functions."""

import os

from adfunnel import cli
from adfunnel.operators.sinks import read_days
from adfunnel.plans import loads
from adfunnel.schema import SUBJECTS
from compare import normalise_rows


def rows_of(df):
    return normalise_rows(tuple(r) for r in df.collect())


def test_cli_backfill_and_split(spark, odd, scratch, capsys):
    target = os.path.join(scratch, "click")
    assert cli.main(["--tables", odd, "backfill", "--subject", "click", "--begin", "2024-03-05",
                     "--end", "2024-03-08", "--target", target]) == 0
    assert "click 2024-03-05..2024-03-08" in capsys.readouterr().out
    want = loads.backfill_subject(spark, odd, "click", "2024-03-05", "2024-03-08", os.path.join(scratch, "ref"))
    assert rows_of(read_days(spark, target, SUBJECTS["click"].schema)) == rows_of(want)
    targets = [f"{n}={os.path.join(scratch, 'split_' + n)}" for n in SUBJECTS]
    assert cli.main(["--tables", odd, "--as-of", "2024-12-31", "split", "--begin", "2024-03-05",
                     "--end", "2024-03-06", "--targets", *targets]) == 0
    assert "customer 2024-03-05" in capsys.readouterr().out
