"""Command lines: every analysis is listed with a description; bad arguments are refused."""

from __future__ import annotations

import pytest

from ledgerscope import __main__ as cli
from ledgerscope.streaming import __main__ as stream_cli


def test_list_names_every_analysis_with_a_description(capsys):
    assert cli.main(["list"]) == 0
    lines = capsys.readouterr().out.strip().splitlines()
    names = {line.split()[0] for line in lines}
    assert {"monthly_tx_count", "top_contracts", "scam_fund_tracing", "merge_transaction_batch"} <= names
    assert all(len(line.split()) > 1 for line in lines)
    assert names == set(cli.available())


def test_unknown_job_is_refused():
    with pytest.raises(SystemExit):
        cli.main(["no_such_analysis", "/tmp"])


def test_streaming_job_needs_its_static_table():
    with pytest.raises(SystemExit):
        stream_cli.main(["contract_gas", "--source", "/tmp/a", "--out", "/tmp/b", "--checkpoint", "/tmp/c"])
