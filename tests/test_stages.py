"""Jobs that store their results delete the stages that they wrote on the way."""

import os

import pytest

from ledgerlake.plans import builds
from ledgerlake.session import checkpoint_root, cut_lineage, drop_stage, passing_stages
from ledgerlake.sinks.store import TableStore
from ledgerlake.sources.tables import Tables


def stages(spark):
    folder = os.path.join(checkpoint_root(spark), "ledgerlake-stages")
    return set(os.listdir(folder)) if os.path.isdir(folder) else set()


def test_only_kept_stages_stay(spark):
    before = stages(spark)
    with passing_stages() as kept:
        first = cut_lineage(spark.range(3), "first")
        kept.append(cut_lineage(first, "second"))
        with passing_stages():
            cut_lineage(first, "inner")
        assert sorted(n.split("-")[0] for n in stages(spark) - before) == ["first", "second"]
    assert kept[0].count() == 3 and [n.split("-")[0] for n in stages(spark) - before] == ["second"]
    with pytest.raises(ZeroDivisionError), passing_stages():
        cut_lineage(spark.range(2), "failed")
        raise ZeroDivisionError
    drop_stage(kept[0])
    drop_stage(spark.range(1))
    assert stages(spark) == before


@pytest.mark.parametrize("build", [builds.statements_build, builds.ratios_build, builds.prices_build, builds.screener_build])
def test_builds_leave_no_stage(spark, data_root, tmp_path, build):
    before = stages(spark)
    store = TableStore(spark, str(tmp_path))
    assert build(spark, Tables(spark, os.path.join(data_root, "sf0.001")), store).count() > 0
    assert stages(spark) == before
