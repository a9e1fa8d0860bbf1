"""The command line: audit exit codes and plan printing."""

import os

import pytest

from ledgerline.__main__ import main
from ledgerline.session import recommended_conf

HEADER = ("event_id,event_ts,seller_id,event_type,currency,amount,signed_amount,"
          "direction,source_system\n")


@pytest.fixture
def restored_conf(spark):
    saved = {k: spark.conf.get(k, None) for k in recommended_conf()}
    yield
    for k, v in saved.items():
        if v is None:
            spark.conf.unset(k)
        else:
            spark.conf.set(k, v)


def test_audit_exit_codes(spark, scratch, restored_conf):
    clean = os.path.join(scratch, "clean.csv")
    with open(clean, "w") as f:
        # Made-up delivered file with two clean events.
        f.write(HEADER)
        f.write("e1,2026-06-01 10:00:00,S1,order,USD,1.00,1.00,in,checkout\n")
        f.write("e2,2026-06-01 11:00:00,S2,fee,USD,0.50,-0.50,out,billing\n")
    dirty = os.path.join(scratch, "dirty.csv")
    with open(dirty, "w") as f:
        f.write(HEADER)
        f.write("e1,2026-06-01 10:00:00,S1,order,USD,1.00,1.00,in,checkout\n")
        f.write("e1,2026-06-01 10:00:00,S1,order,USD,abc,1.00,in,checkout\n")
    assert main(["audit", clean]) == 0
    assert main(["audit", dirty]) == 1


def test_explain_prints_plan(spark, data_dir, restored_conf, capsys):
    assert main(["dq_report", os.path.join(data_dir, "sf0.001"), "--explain"]) == 0
    assert "Physical Plan" in capsys.readouterr().out
