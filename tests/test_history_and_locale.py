"""The table as of a time, and case mapping under another machine locale."""

import os
import subprocess
import sys

from pyspark.sql import functions as F

from keyledger.operators.history import as_of, as_of_revision
from keyledger.schemas import HISTORY_COLUMNS, TABLES


def test_only_deletes_leave_the_table_as_of_a_time(spark):
    def row(route, rev, revtype):
        values = dict.fromkeys(HISTORY_COLUMNS) | {"id": route, "rev": rev, "revtype": revtype}
        return tuple(values[f.name] for f in TABLES["route_audit"].fields)

    history = spark.createDataFrame([row("a", 1, 0), row("a", 2, None), row("b", 1, 0), row("b", 2, 2),
                                     row("c", 1, 0), row("c", 3, 2)], TABLES["route_audit"])
    revisions = spark.createDataFrame([(1, 100, "u"), (2, 200, None), (3, 300, "u")], TABLES["revision_info"])
    got = as_of(history, revisions, F.lit(250)).collect()
    assert {(r.id, r.as_of_rev) for r in got} == {("a", 2), ("c", 1)}
    after = {rev: {(r.id, r.as_of_rev) for r in as_of_revision(history, F.lit(rev)).collect()} for rev in (0, 1, 3)}
    assert after == {0: set(), 1: {("a", 1), ("b", 1), ("c", 1)}, 3: {("a", 2)}}


def test_upper_case_ignores_the_machine_locale():
    code = ("from pyspark.sql import SparkSession, functions as F\n"
            "from keyledger.functions.text import upper_root\n"
            "s = SparkSession.builder.master('local[1]').config('spark.ui.enabled', 'false').getOrCreate()\n"
            "print('UPPER', ascii(s.range(1).select(upper_root(F.lit('i\\u00df\\u0131'))).first()[0]))\n")
    options = "--driver-java-options '-Duser.language=tr -Duser.country=TR' pyspark-shell"
    run = subprocess.run([sys.executable, "-c", code], env=os.environ | {"PYSPARK_SUBMIT_ARGS": options},
                         capture_output=True, text=True, timeout=120)
    assert "UPPER 'ISSI'" in run.stdout, run.stderr[-500:]
