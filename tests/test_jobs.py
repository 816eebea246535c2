"""The command-line launcher runs a job by name."""

import json

from haulwise import paths
from haulwise.plans import jobs
from haulwise.sources.stores import LedgerStore


def test_cleanup_job_by_name(spark, sf0001, capsys):
    state = paths.new_run_dir(spark, "test-cli")
    assert jobs.main(["cleanup", "--sources", sf0001, "--state", state]) == 0
    rows = [json.loads(line) for line in capsys.readouterr().out.splitlines() if line.startswith("{")]
    counts = {r["pipeline"]: r["deleted"] for r in rows}
    assert set(counts) == {"trace", "milestone", "total"}
    assert counts["total"] == counts["trace"] + counts["milestone"]
    assert LedgerStore(spark, f"{state}/ledger").current().count() > 0


def test_customer_codes_are_trimmed():
    assert jobs._codes(" BLUPK, ,CRSTLN ,") == ("BLUPK", "CRSTLN")
    assert jobs._codes("") == ()
