"""Physical plans of the hot paths: pruned row-table scans, broadcast semi
joins for the allow-list and the delivery catalog, no Python evaluation."""

import contextlib
import io

from ledgerline import layout
from ledgerline.plans import history
from ledgerline.sources.tables import Tables
from support import data_dir


def plan_of(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


def scan_schemas(plan: str) -> list[str]:
    return [line.split(":", 1)[1] for line in plan.splitlines() if line.startswith("ReadSchema:")]


def test_history_scans_only_needed_columns(spark):
    t = Tables(spark, data_dir("sf0.001"))
    acc = history.listed_accounts(t.account_list, "core_pl")
    cur = history.current_of_feed(t.feed_files, layout.REALIZED)
    sums = history.delivery_account_sums(t.realized_rows, layout.REALIZED, layout.REALIZED_MEASURES, acc, cur)
    plan = plan_of(sums)
    row_scans = [s for s in scan_schemas(plan) if "Account:" in s and "delivery_id" in s]
    assert row_scans, plan
    for s in row_scans:
        assert "YTDPrincipalPaydown" not in s and "CUSIP" not in s and "source_file" not in s
    assert "BroadcastHashJoin LeftSemi" in plan
    assert "EvalPython" not in plan and "ArrowEvalPython" not in plan
